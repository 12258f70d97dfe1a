"""Streams of portfolio valuations: value complete days, publish them, and store the history.

``value_portfolios`` keeps each portfolio's exact daily totals per market (in cents) in state. A
new day is valued against the latest earlier day; when a late day lands between two days
already published, the following day is published again with its corrected change and a
higher ``revision``. The latest revision of every day therefore equals valuing all
complete days in date order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from quotelake.functions.messages import decode_json, encode_json
from quotelake.functions.numeric import exact_percent
from quotelake.functions.text import valid_name
from quotelake.operators.joins import broadcast_if_small
from quotelake.schemas import STORED_PCT, STORED_VALUE, VALUATION_HISTORY_REVISED, VALUATION_MESSAGE
from quotelake.sinks.tables import merge_partitions
from quotelake.sinks.topics import to_topic_rows
from quotelake.executors import ship_by_value

ship_by_value(__name__)

VALUATION_SCHEMA = ("investor_id string, portfolio_id string, trade_date date, total_value double, "
                    "daily_change double, percentage_change double, total_exact string, change_exact string, "
                    "revision bigint")
VALUATION_COLUMNS = [c.split()[0] for c in VALUATION_SCHEMA.split(", ")]
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SERIES = ["investor_id", "portfolio_id"]
# The stored history: one row per portfolio and day, with the revision it came from, in
# folders by investor and portfolio. A folder holds a few hundred short rows per year.
HISTORY_PARTITIONS = SERIES
HISTORY_TABLE = StructType(VALUATION_HISTORY_REVISED.fields + [StructField("year", IntegerType())])
KEY = SERIES + ["trade_date"]


def _money(cents: int) -> str:
    return str(Decimal(cents).scaleb(-2))


def _valuation_row(key, day: int, total: int, prev: int, revision: int) -> tuple:
    change = total - prev
    pct = (change / 100) / (total / 100) * 100 if total != 0 else None
    return (key[0], key[1], dt.date.fromordinal(day), total / 100, change / 100, pct,
            _money(total), _money(change), revision)


class DailyValuation(StatefulProcessor):
    """Per portfolio: value each new day against the latest earlier day, in date order.

    A portfolio can hold tickers of several markets, whose totals for a day may arrive apart.
    State is the list of (day, topic, exact total in cents) seen so far, plus the latest day,
    its value and a revision counter. Days after the latest one are appended without reading
    the list. Anything else (a late day, another market's total, a replay) reads it: totals
    already held add nothing, and a day whose value is new or changed is published again
    together with the day after it.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getListState("days", "day int, topic string, cents bigint")
        self.latest = handle.getValueState("latest", "day int, cents bigint, revision bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        arrived: dict[tuple[int, str], int] = {}
        for chunk in rows:
            days = [d.toordinal() for d in pd.to_datetime(chunk["trade_date"]).dt.date]
            for day, topic, cents in zip(days, chunk["topic"].fillna(""), chunk["value_cents"]):
                arrived[day, topic] = arrived.get((day, topic), 0) + int(cents)
        if not arrived:
            return
        latest, known = self.latest.get(), {}
        if latest is not None and min(arrived)[0] <= latest[0]:
            known = {(int(day), topic): int(cents) for day, topic, cents in self.days.get()}
        new = {k: cents for k, cents in arrived.items() if k not in known}
        if not new:
            return
        revision = (latest[2] if latest else 0) + 1
        values: dict[int, int] = {}
        for (day, _), cents in [*known.items(), *new.items()]:
            values[day] = values.get(day, 0) + cents
        changed = {day for day, _ in new}
        previous, after_change, out = latest[1] if latest and not known else None, False, []
        for day in sorted(values):
            if day in changed or after_change:
                out.append(_valuation_row(key, day, values[day], values[day] if previous is None else previous, revision))
            previous, after_change = values[day], day in changed
        self.days.appendList([(day, topic, cents) for (day, topic), cents in new.items()])
        self.latest.update((max(values), previous, revision))
        yield pd.DataFrame(out, columns=VALUATION_COLUMNS)

    def close(self) -> None:
        pass


def sum_positions(day_quotes: DataFrame, holdings: DataFrame, max_broadcast_rows: int = 500_000) -> DataFrame:
    """Exact total per (portfolio, day, topic) in cents of complete-day quotes (a batch) held by ``holdings``.

    A batch aggregation: positions are summed per task before the shuffle, so a portfolio
    with very many holdings still reaches the state function as one row per day.
    """
    held = broadcast_if_small(holdings.select(*SERIES, F.col("ticker").alias("_t"), "quantity"), max_broadcast_rows)
    pos = day_quotes.join(held, day_quotes["ticker"] == held["_t"], "inner").select(
        *KEY, "topic", (F.col("price_cents") * F.col("quantity").cast("bigint")).alias("value_cents"))
    return pos.groupBy(*KEY, "topic").agg(F.sum("value_cents").alias("value_cents"))


def daily_totals_writer(holdings: DataFrame, path: str, max_broadcast_rows: int = 500_000):
    """``foreachBatch`` function writing each micro-batch's portfolio-day totals to ``path/batch-<id>``.

    A retried batch overwrites its own folder, so every total is written exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        totals = sum_positions(batch, holdings, max_broadcast_rows)
        totals.write.mode("overwrite").parquet(f"{path}/batch-{batch_id:012d}")
    return write


def value_portfolios(day_totals: DataFrame) -> DataFrame:
    """Streaming valuations from portfolio-day totals in cents (see ``sum_positions``).

    Totals, changes and percentages are computed per portfolio by ``DailyValuation``, in
    date order; a late day republishes the day after it with a higher revision. The
    processor's state needs the RocksDB state store, which the session is switched to
    when it uses another (a checkpoint keeps the store it was started with).
    """
    spark = day_totals.sparkSession
    if spark.conf.get(STATE_STORE_CONF, "") != ROCKSDB:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB)
    return day_totals.groupBy(*SERIES).transformWithStateInPandas(
        DailyValuation(), VALUATION_SCHEMA, "Append", "None")


def publish_valuations(valuations: DataFrame, topic: str = "portfolios", twice: bool = True) -> DataFrame:
    """Valuations as unkeyed messages for the valuation topic, the JSON value wrapped again when ``twice``."""
    body = F.struct(*[F.col(c) for c in VALUATION_MESSAGE.names])
    return to_topic_rows(valuations, topic, encode_json(body, twice=twice))


def decode_valuations(messages: DataFrame) -> DataFrame:
    """Valuation messages (``value`` column) back to typed rows; undecodable ones are dropped."""
    v = decode_json(F.col("value").cast("string"), VALUATION_MESSAGE)
    # Dropped within a generator: a filter over the decoded value would decode every message again.
    return messages.select(F.inline(F.filter(F.array(v), lambda m: m["trade_date"].isNotNull())))


def latest_valuations(valuations: DataFrame) -> DataFrame:
    """The latest revision of each (investor, portfolio, day): the final valuation as doubles."""
    best = F.max_by(F.struct("total_value", "daily_change", "percentage_change"), F.col("revision"))
    return valuations.groupBy(*KEY).agg(best.alias("v")).select(*KEY, "v.*")


def to_stored(valuations: DataFrame) -> DataFrame:
    """Valuations at stored precision, each rounded from its exact value; percentages from exact values."""
    total = F.col("total_exact").cast("decimal(24,2)")
    change = F.col("change_exact").cast("decimal(24,2)")
    pct = exact_percent(change, total)
    return valuations.select(*KEY, total.cast(STORED_VALUE).alias("total_value"),
                             change.cast(STORED_VALUE).alias("daily_change"),
                             pct.cast(STORED_PCT).alias("percentage_change"), "revision")


def store_history(spark: SparkSession, valuation_messages: DataFrame, table_path: str, checkpoint: str,
                  trigger: dict | None = None):
    """Start the query that stores published valuations in the history table at ``table_path``.

    Each micro-batch decodes the messages, sets rows whose investor or portfolio cannot name
    a folder aside in ``<table_path>-rejected``, keeps the latest revision per key and merges it into the table, which is
    partitioned by investor and portfolio. A merge rewrites only the portfolios it touches,
    and merging on the key makes repeats and replays after a restart leave the table as it
    is. Merged rows are kept beside the checkpoint until later batches replace them, so a
    crash during a rewrite loses nothing.
    """
    schema = HISTORY_TABLE

    def merge(batch: DataFrame, batch_id: int) -> None:
        valued = decode_valuations(batch).persist()  # decoding costs more than all that follows
        try:
            named = valid_name("investor_id") & valid_name("portfolio_id")
            rejected = valued.where(~named)
            if not rejected.isEmpty():
                rejected.write.mode("overwrite").parquet(f"{table_path}-rejected/batch-{batch_id:012d}")
            rows = to_stored(valued.where(named))
            if rows.isEmpty():
                return
            rows = rows.withColumn("year", F.year("trade_date"))
            merge_partitions(spark, rows, table_path, HISTORY_PARTITIONS, KEY, "revision", schema,
                             (f"{checkpoint}-merges", batch_id))
        finally:
            valued.unpersist()

    writer = valuation_messages.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
