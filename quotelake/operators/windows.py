"""Window operators over each series' own history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.numeric import exact_percent


def with_change(df: DataFrame, by: list[str], order: str, value: str, base: str = "current",
                change: str = "daily_change", pct: str = "percentage_change",
                previous: str | None = None) -> DataFrame:
    """Difference from the previous row of the same series, and that difference in percent.

    The first row of a series has change 0. ``base="current"`` divides by the current
    value (the stored definition); ``base="previous"`` divides by the previous value (the
    usual return). A zero divisor gives NULL. Exact for decimal input; the percentage is
    cut off (not rounded) after ten decimals, so rounding it to fewer rounds the true value.

    One series is one portfolio's days, so a window partition holds at most one row per
    calendar day of that series.
    """
    w = Window.partitionBy(*by).orderBy(order)
    prev = F.coalesce(F.lag(value).over(w), F.col(value))
    out = df.withColumn("_prev", prev).withColumn(change, F.col(value) - F.col("_prev"))
    divisor = F.col(value) if base == "current" else F.col("_prev")
    if dict(df.dtypes)[value].startswith("decimal"):
        ratio = exact_percent(F.col(change), divisor)
    else:
        ratio = F.try_divide(F.col(change).cast("double"), divisor.cast("double")) * F.lit(100.0)
    out = out.withColumn(pct, ratio)
    if previous:
        return out.withColumnRenamed("_prev", previous)
    return out.drop("_prev")
