"""Streams over raw trades: daily price bars and bursts of trading, corrected as late trades arrive.

A trade counts once and on the day it was traded, however late it comes. The stream passes on
each trade id once; the ids seen so far are its only state (RocksDB, a few bytes each). Every
micro-batch is then summed up per ticker and day and merged into the stored table, which holds
summaries that can be merged: only the days a micro-batch touches are read and written again,
and no trade is read twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.functions.dates import utc_date
from quotelake.operators.sets import merge_feeds
from quotelake.plans.ticks import TICK_COLUMNS, pick
from quotelake.schemas import DAY_BURSTS, OPEN_BARS
from quotelake.session import ensure_checkpoint_dir
from quotelake.sinks.tables import rewrite_touched

PAUSE = dt.timedelta(minutes=5)
BURST_COLUMNS = ["ticker", "started_at", "ended_at", "n_trades", "volume", "low", "high"]


def new_trades(raw: DataFrame) -> DataFrame:
    """Accepted trades of a stream of raw lines, each id once over the life of the stream."""
    return pick(raw, F.col("reject_reason").isNull(), TICK_COLUMNS).dropDuplicates(["tick_id"])


def rejected_trades(raw: DataFrame) -> DataFrame:
    """Lines without a usable symbol or price, each id once, with the reason."""
    bad = pick(raw, F.col("reject_reason").isNotNull(), ["tick_id", "traded_at", "line", "reject_reason"])
    return bad.dropDuplicates(["tick_id"])


def merge_bars(bars: DataFrame) -> DataFrame:
    """Partial bars of the same ticker and day to one."""
    first, last = F.struct("first_at", "first_id"), F.struct("last_at", "last_id")
    merged = bars.groupBy("ticker", "trade_date").agg(
        F.min_by("open", first).alias("open"), F.max_by("close", last).alias("close"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.sum("volume").alias("volume"), F.min(first).alias("f"), F.max(last).alias("l"))
    return merged.select("ticker", "open", "close", "high", "low", "volume", "f.*", "l.*", "trade_date")


def trade_bars(trades: DataFrame) -> DataFrame:
    """Bars of a batch of trades: opened by the first, closed by the last, equal times in order of id."""
    one = trades.select(
        "ticker", *[F.col("price").alias(c) for c in ["open", "close", "high", "low"]],
        F.coalesce("qty", F.lit(0)).cast("bigint").alias("volume"), F.col("traded_at").alias("first_at"),
        F.col("tick_id").alias("first_id"), F.col("traded_at").alias("last_at"), F.col("tick_id").alias("last_id"),
        utc_date("traded_at").alias("trade_date"))
    return merge_bars(one)


def _sum_bursts(pieces: DataFrame, by: list[str]) -> DataFrame:
    return pieces.groupBy(*by).agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_trades").alias("n_trades"),
        F.sum("volume").alias("volume"), F.min("low").alias("low"), F.max("high").alias("high"))


def join_bursts(pieces: DataFrame, by: list[str], pause: dt.timedelta = PAUSE) -> DataFrame:
    """Join pieces of bursts that are at most ``pause`` apart, within each group of ``by``.

    A window partition holds a group's pieces, never its trades.
    """
    w = Window.partitionBy(*by).orderBy("started_at", "ended_at")
    ended = F.max("ended_at").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce((F.col("started_at") > ended + F.lit(pause)).cast("int"), F.lit(1))
    numbered = pieces.withColumn("_starts", starts).withColumn(
        "_burst", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return _sum_bursts(numbered, [*by, "_burst"]).drop("_burst")


def trade_bursts(trades: DataFrame, pause: dt.timedelta = PAUSE) -> DataFrame:
    """Bursts of a batch of trades per ticker and day.

    Trades of the same stretch of one pause belong together, so they are summed per task
    first: even the busiest ticker brings a window few rows.
    """
    stretch = F.floor(F.unix_micros("traded_at") / F.lit(pause // dt.timedelta(microseconds=1)))
    one = trades.select("ticker", utc_date("traded_at").alias("trade_date"), stretch.alias("_stretch"),
                        F.col("traded_at").alias("started_at"), F.col("traded_at").alias("ended_at"),
                        F.lit(1).cast("bigint").alias("n_trades"), F.coalesce("qty", F.lit(0)).cast("bigint").alias("volume"),
                        F.col("price").alias("low"), F.col("price").alias("high"))
    return join_bursts(_sum_bursts(one, ["ticker", "trade_date", "_stretch"]).drop("_stretch"), ["ticker", "trade_date"], pause)


def _store(trades: DataFrame, summarize: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame],
           schema: StructType, path: str, checkpoint: str, trigger: dict | None):
    """Start merging the summaries of each micro-batch into the table at ``path``, in folders by day."""
    spark = trades.sparkSession
    ensure_checkpoint_dir(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        found = summarize(batch).select(*schema.names).checkpoint()
        if not found.isEmpty():
            rewrite_touched(spark, found, path, ["trade_date"], lambda stored, new: merge(merge_feeds(stored, new)), schema,
                            (f"{checkpoint}-merges", batch_id))

    writer = trades.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def store_bars(trades: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Start the query that keeps each ticker's daily bar up to date in the table at ``path``."""
    return _store(trades, trade_bars, merge_bars, OPEN_BARS, path, checkpoint, trigger)


def store_bursts(trades: DataFrame, path: str, checkpoint: str, pause: dt.timedelta = PAUSE, trigger: dict | None = None):
    """Start the query that keeps bursts of trading in the table at ``path``, cut at midnight; see ``bursts``."""
    return _store(trades, lambda t: trade_bursts(t, pause), lambda b: join_bursts(b, ["ticker", "trade_date"], pause),
                  DAY_BURSTS, path, checkpoint, trigger)


def bursts(stored: DataFrame, pause: dt.timedelta = PAUSE) -> DataFrame:
    """Whole bursts of a stored table, those that run past midnight in one piece."""
    return join_bursts(stored.drop("trade_date"), ["ticker"], pause).select(*BURST_COLUMNS)
