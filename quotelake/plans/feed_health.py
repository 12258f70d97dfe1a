"""Monthly health of every exchange's quote feed against the market calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.plans.feed import EXCHANGES, used_envelopes, with_latest_day_before


def monthly_health(messages: DataFrame, holidays: DataFrame) -> DataFrame:
    """Expected, missing, off-calendar and late days and unpriced quotes per topic, exchange and month.

    Each topic's span, from its first to its last reported day on either exchange, is laid out
    day by day, so that months without any envelope are reported too. Days are expected when
    they fall on Monday to Friday and on no holiday.
    """
    used = with_latest_day_before(used_envelopes(messages)).where(F.col("part_no").isin(*EXCHANGES)).select(
        "topic", "part_no", "trade_date", F.coalesce(F.col("_latest_before") > F.col("trade_date"), F.lit(False)).alias("late"),
        F.size(F.filter("tickers", lambda q: q["PRICE"].isNull())).alias("unpriced"))
    spans = used.groupBy("topic").agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
    days = spans.select("topic", F.explode(F.sequence("first", "last")).alias("trade_date"),
                        F.array(*[F.lit(p) for p in EXCHANGES]).alias("parts"))
    closed = holidays.select(F.col("holiday").alias("trade_date"), F.lit(True).alias("closed")).distinct()
    days = days.join(closed, "trade_date", "left").select(
        "topic", "trade_date", F.explode("parts").alias("part_no"),
        (F.col("closed").isNull() & (F.weekday("trade_date") < 5)).alias("expected"))
    rows = days.join(used.withColumn("reported", F.lit(True)), ["topic", "part_no", "trade_date"], "left")
    reported = F.col("reported").isNotNull()

    def count(condition) -> F.Column:
        return F.count(F.when(condition, 1))

    return rows.groupBy("topic", F.col("part_no").cast("int").alias("part_no"), F.date_format("trade_date", "yyyy-MM").alias("month")).agg(
        count(F.col("expected")).alias("expected_days"), count(F.col("expected") & ~reported).alias("missing_days"),
        count(~F.col("expected") & reported).alias("extra_days"), count(F.col("late")).alias("late_days"),
        F.coalesce(F.sum("unpriced"), F.lit(0)).alias("unpriced_quotes"))
