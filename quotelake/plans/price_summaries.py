"""Price percentiles from small daily summaries, which add up to any longer period.

A summary holds at most ``POINTS`` prices of a ticker's day: those at which the share of trades
at or below the price passes another step of 1 / ``POINTS``. It gives that share to within half
a step for every price, and so do any number of days together, since their errors are weighted
as their trades are. With 200 points, ranks are off by at most a quarter of a percentage point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.dates import utc_date

POINTS = 200
PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.50, "p75": 0.75, "p95": 0.95}
SUMMARY = "ticker string, n_ticks bigint, steps bigint, points array<struct<price: double, reached: bigint>>, trade_date date"


def summarize_days(ticks: DataFrame, points: int = POINTS) -> DataFrame:
    """One summary per ticker and day of trades with ``traded_at``, ``ticker`` and ``price``.

    Trades at the same price are counted per task first, so a busy ticker brings a window one
    row per price. A day with no more trades than points is kept exactly.
    """
    day = ["ticker", "trade_date"]
    counted = ticks.groupBy("ticker", utc_date("traded_at").alias("trade_date"), "price").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*day)
    so_far = w.orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = counted.withColumn("n_ticks", F.sum("n").over(w)).withColumn("upto", F.sum("n").over(so_far))
    rows = rows.withColumn("steps", F.least("n_ticks", F.lit(points).cast("bigint")))

    def reached(count):
        """The step nearest to ``count`` trades, in whole numbers."""
        return F.floor((2 * count * F.col("steps") + F.col("n_ticks")) / (2 * F.col("n_ticks"))).cast("bigint")

    rows = rows.withColumn("reached", reached(F.col("upto"))).where(F.col("reached") > reached(F.col("upto") - F.col("n")))
    return rows.groupBy(*day).agg(
        F.max("n_ticks").alias("n_ticks"), F.max("steps").alias("steps"),
        F.sort_array(F.collect_list(F.struct("price", "reached"))).alias("points")).select(
        "ticker", "n_ticks", "steps", "points", "trade_date")


def period_percentiles(summaries: DataFrame) -> DataFrame:
    """Trades and price percentiles of every ticker per month (``yyyy-MM``) and over all days (NULL), from summaries."""
    step = F.posexplode(F.transform("points", lambda p, i: F.struct(
        p["price"].alias("price"), (p["reached"] - F.when(i > 0, F.col("points")[i - 1]["reached"]).otherwise(0)).alias("taken"))))
    points = summaries.select("ticker", "n_ticks", "steps", F.date_format("trade_date", "yyyy-MM").alias("month"), step.alias("i", "p"))
    points = points.select("ticker", "month", "p.price", (F.col("p.taken") * F.col("n_ticks") / F.col("steps")).alias("weight"),
                           F.when(F.col("i") == 0, F.col("n_ticks")).otherwise(0).alias("n"))
    sets = [["ticker", "month", "price"], ["ticker", "price"]]
    weighed = points.groupingSets(sets, "ticker", "month", "price").agg(
        F.sum("weight").alias("weight"), F.sum("n").alias("n"), F.grouping("month").alias("_all"))
    w = Window.partitionBy("ticker", "month", "_all")
    ranked = weighed.withColumn("_upto", F.sum("weight").over(w.orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    ranked = ranked.withColumn("_total", F.sum("n").over(w))
    found = [F.min(F.when(F.col("_upto") >= F.col("_total") * share, F.col("price"))).alias(name) for name, share in PERCENTILES.items()]
    return ranked.groupBy("ticker", "month", "_all").agg(F.max("_total").alias("n_ticks"), *found).select(
        "ticker", F.col("month").alias("period"), "n_ticks", *PERCENTILES)
