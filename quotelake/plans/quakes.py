"""Earthquake reports: typed rows with real timestamps, counts per period and strongest events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.dates import date_parts, parse_datetime, year_range
from quotelake.functions.numeric import round_half_up
from quotelake.operators.aggregates import to_wide
from quotelake.operators.filters import in_box
from quotelake.operators.topk import top_k

QUAKE_COLUMNS = ["quake_id", "origin_ts", "lat", "lon", "depth_km", "magnitude", "agency"]
# Default search box: latitude 37.5 to 39.0, longitude 23.35 to 23.55 (edges included).
ATHENS_BOX = (37.5, 39.0, 23.35, 23.55)
MONTH_COLUMNS = [f"m{m:02d}" for m in range(1, 13)]


def parse_quakes(raw: DataFrame) -> DataFrame:
    """Reports with ``origin_ts`` parsed month first as UTC and a ``reject_reason`` (NULL when it parsed)."""
    ts = parse_datetime("origin_time")
    return raw.select("quake_id", ts.alias("origin_ts"), "lat", "lon", "depth_km", "magnitude", "agency",
                      "origin_time", F.when(ts.isNull(), F.lit("bad_time")).alias("reject_reason"))


def readable(parsed: DataFrame) -> DataFrame:
    """Parsed quakes, repeated rows included."""
    return parsed.where(F.col("reject_reason").isNull()).select(*QUAKE_COLUMNS)


def once(quakes: DataFrame) -> DataFrame:
    """Each quake once. Repeated rows are identical, so analyses filter first and shuffle only what they count."""
    return quakes.dropDuplicates(["quake_id"])


def accepted(parsed: DataFrame) -> DataFrame:
    """Parsed quakes, each once."""
    return once(readable(parsed))


def _strongest_order():
    return [F.col("magnitude").desc(), F.col("quake_id").asc()]


def strongest(quakes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest magnitudes, ties to the smaller id, with time and date."""
    top = top_k(once(quakes.where(F.col("magnitude").isNotNull())), k, _strongest_order())
    return top.select("place", "quake_id", "origin_ts", F.to_date("origin_ts").alias("origin_date"), "magnitude")


def monthly_count(quakes: DataFrame, since: int = 2010) -> DataFrame:
    """Quakes per ``yyyy-MM`` from year ``since`` on."""
    v = once(quakes.where(year_range("origin_ts", since, None)))
    return v.groupBy(date_parts("origin_ts")["year_month"].alias("month")).agg(F.count(F.lit(1)).alias("n_quakes"))


def yearly_count(quakes: DataFrame, since: int = 2000) -> DataFrame:
    """Quakes and the largest magnitude per year from ``since`` on."""
    v = once(quakes.where(year_range("origin_ts", since, None)))
    return v.groupBy(F.year("origin_ts").alias("year")).agg(
        F.count(F.lit(1)).alias("num_earthquakes"), F.max("magnitude").alias("max_magnitude"))


def yearly_stats(quakes: DataFrame, lo: int = 2010, hi: int = 2020) -> DataFrame:
    """Smallest, largest and mean magnitude per year in ``[lo, hi]``; the mean, exact whatever the order of rows, rounded to 2 places."""
    v = once(quakes.where(year_range("origin_ts", lo, hi) & F.col("magnitude").isNotNull()))
    return v.groupBy(F.year("origin_ts").alias("year")).agg(
        F.min("magnitude").alias("min_magnitude"), F.max("magnitude").alias("max_magnitude"),
        F.round(F.avg(F.col("magnitude").cast("decimal(12,6)")), 2).cast("double").alias("avg_magnitude"))


def strongest_in_box(quakes: DataFrame, box=ATHENS_BOX, k: int = 5) -> DataFrame:
    """The ``k`` strongest quakes inside the box, as whole rows."""
    inside = in_box(quakes, "lat", "lon", box).where(F.col("magnitude").isNotNull())
    return top_k(once(inside), k, _strongest_order()).select("place", *QUAKE_COLUMNS)


def year_month_pivot(quakes: DataFrame) -> DataFrame:
    """Quake counts with one row per year and one column per month, plus the year's total."""
    parts = date_parts("origin_ts")
    v = once(quakes).select(parts["year"].alias("year"), parts["month"].alias("month"))
    wide = to_wide(v, ["year"], "month", list(range(1, 13)), F.count(F.lit(1)), MONTH_COLUMNS, fill=0)
    total = sum((F.col(c) for c in MONTH_COLUMNS[1:]), F.col(MONTH_COLUMNS[0]))
    return wide.select("year", *[F.col(c).cast("bigint").alias(c) for c in MONTH_COLUMNS], total.cast("bigint").alias("total"))
