"""Jobs over raw trades as they arrive: daily bars, bursts of trading and price percentiles.

The streams run until they have caught up; with the ``work_dir`` of an earlier run they resume
where it stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.plans.price_summaries import SUMMARY, period_percentiles, summarize_days
from quotelake.plans.ticks import pick
from quotelake.schemas import DAILY_BARS, DAY_BURSTS, OPEN_BARS
from quotelake.session import fresh_dir
from quotelake.sources.files import read_table, stream_table
from quotelake.streaming import trade_streams as ts
from quotelake.streaming.feed_streams import run_until_caught_up


def store_rejected(raw: DataFrame, work_dir: str) -> str:
    """Write the stream's unusable lines, each trade id once, to a quarantine table; return its path."""
    path = f"{work_dir}/quarantine"
    writer = ts.rejected_trades(raw).writeStream.option("checkpointLocation", f"{work_dir}/_chk/quarantine")
    run_until_caught_up(writer.trigger(availableNow=True).format("parquet").option("path", path).start())
    return path


def ticks_daily_bars_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Build each ticker's daily bar from raw trades as they arrive; return the bars so far.

    Lines without a usable symbol or price go to ``<work_dir>/quarantine``.
    """
    work_dir = work_dir or fresh_dir(spark, "ticks_daily_bars_stream")
    raw = stream_table(spark, data_dir, "trade_ticks", files_per_batch)
    store_rejected(raw, work_dir)
    run_until_caught_up(ts.store_bars(ts.new_trades(raw), f"{work_dir}/bars", f"{work_dir}/_chk/bars"))
    return _stored(spark, f"{work_dir}/bars", OPEN_BARS).select(*DAILY_BARS.names)


def ticks_trading_bursts_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                pause: dt.timedelta = ts.PAUSE, files_per_batch: int | None = None) -> DataFrame:
    """Group each ticker's trades into bursts, ended by more than ``pause`` without a trade; return the bursts so far."""
    work_dir = work_dir or fresh_dir(spark, "ticks_trading_bursts_stream")
    raw = stream_table(spark, data_dir, "trade_ticks", files_per_batch)
    run_until_caught_up(ts.store_bursts(ts.new_trades(raw), f"{work_dir}/bursts", f"{work_dir}/_chk/bursts", pause))
    return ts.bursts(_stored(spark, f"{work_dir}/bursts", DAY_BURSTS), pause)


def _stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or no rows where nothing has been stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def add_price_summaries(spark: SparkSession, raw: DataFrame, path: str, since: dt.date | None = None) -> None:
    """Add a price summary per ticker and day to the table at ``path``, for days from ``since`` on.

    By default these are the days after the latest one stored; the scan then reads no older
    trades. Days summarised before are replaced, so ``since`` also takes in late trades.
    """
    if since is None:
        latest = _stored(spark, path, SUMMARY).agg(F.max("trade_date")).first()[0]
        since = latest + dt.timedelta(days=1) if latest else None
    if since is not None:
        raw = raw.where(F.col("traded_at") >= F.lit(dt.datetime.combine(since, dt.time(), dt.timezone.utc)))
    trades = pick(raw, F.col("reject_reason").isNull(), ["tick_id", "traded_at", "ticker", "price"]).distinct()
    (summarize_days(trades).repartition("trade_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("trade_date").parquet(path))


def ticks_price_percentiles(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """Price percentiles of every ticker per month and over all time, read from stored daily summaries.

    ``summaries`` names the table of summaries; days it lacks are added first.
    """
    summaries = summaries or fresh_dir(spark, "price-summaries")
    add_price_summaries(spark, read_table(spark, data_dir, "trade_ticks"), summaries)
    return period_percentiles(spark.read.schema(SUMMARY).parquet(summaries))
