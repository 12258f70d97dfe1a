"""Daily fund prices: typed rows with real dates and per-fund statistics.

Dates are ``d-MMM-yy`` text; two-digit years 69 to 99 are read as 19xx. Each fund is
analysed on its own and NULL values are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.dates import parse_short_date, year_range
from quotelake.operators.aggregates import by_period, extremes, mean_std

FUND_COLUMNS = ["fund_code", "nav_date", "nav", "daily_change", "pct_change"]


def parse_navs(raw: DataFrame) -> DataFrame:
    """Rows with a parsed ``nav_date`` and a ``reject_reason`` (NULL when the date parsed)."""
    parsed = raw.withColumn("nav_date_text", F.col("nav_date")).withColumn("nav_date", parse_short_date("nav_date"))
    return parsed.select(*FUND_COLUMNS, "nav_date_text",
                         F.when(F.col("nav_date").isNull(), F.lit("bad_date")).alias("reject_reason"))


def accepted(parsed: DataFrame) -> DataFrame:
    """Parsed rows, one per fund and day.

    De-duplicating on the key (rather than on every column) lets unused columns be pruned
    from the scan; the remaining numeric columns still aggregate by hash.
    """
    return parsed.where(F.col("reject_reason").isNull()).select(*FUND_COLUMNS).dropDuplicates(["fund_code", "nav_date"])


def change_extremes(navs: DataFrame) -> DataFrame:
    """Largest and smallest supplied daily change and percentage change per fund."""
    return extremes(navs, ["daily_change", "pct_change"], ["fund_code"])


def nav_mean_std(navs: DataFrame) -> DataFrame:
    """Mean and population standard deviation of each fund's NAV."""
    out = mean_std(navs.where(F.col("nav").isNotNull()), "nav", ["fund_code"], sample=False)
    return out.select("fund_code", F.col("avg_value").alias("avg_nav"), F.col("std_value").alias("std_nav"))


def nav_std_year(navs: DataFrame, year: int = 2020) -> DataFrame:
    """Population standard deviation of each fund's NAV within one calendar year."""
    v = navs.where(year_range("nav_date", year, year) & F.col("nav").isNotNull())
    return v.groupBy("fund_code").agg(F.stddev_pop("nav").alias("std_nav"))


def monthly_nav(navs: DataFrame, grain: str = "year_month") -> DataFrame:
    """Mean NAV per fund and month: ``yyyy-MM`` (``year_month``) or 1-12 pooled over years (``month_of_year``)."""
    return by_period(navs.where(F.col("nav").isNotNull()), "nav_date", grain, [F.avg("nav").alias("avg_nav")],
                     ["fund_code"], name="month")
