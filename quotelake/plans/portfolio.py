"""Portfolio valuation and the statistics reported on its stored history.

A portfolio's value on a complete market day is the sum of price x quantity over the
quotes whose ticker equals a held ticker. Its daily change is measured against the
portfolio's previous valued day; the stored percentage divides that change by the
current day's value. Stored values keep one decimal (percentages five), rounded half
away from zero from the exact values, and the statistics read those stored values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.dates import year_range
from quotelake.functions.numeric import to_stored_pct, to_stored_value
from quotelake.operators.aggregates import by_period, extremes, mean_std, weighted_sum
from quotelake.operators.joins import positions
from quotelake.operators.windows import with_change
from quotelake.plans.feed import complete_day_quotes

SERIES = ["investor_id", "portfolio_id"]
KEY = SERIES + ["trade_date"]


def holding_positions(quotes: DataFrame, holdings: DataFrame) -> DataFrame:
    """Each holding's exact value on each complete day, one row per matching quote."""
    pos = positions(quotes, holdings)
    return pos.select(*KEY, F.col("part_no").cast("int").alias("part_no"), "ticker", "price", "quantity",
                      F.col("position_value").cast("decimal(29,2)").alias("position_value"))


def portfolio_positions(messages: DataFrame, holdings: DataFrame) -> DataFrame:
    """Positions of every holding on every complete market day of the feed."""
    return holding_positions(complete_day_quotes(messages), holdings)


def daily_totals(positions_df: DataFrame) -> DataFrame:
    """Exact total value (sum of price x quantity) per portfolio and day, summed per task before the shuffle."""
    return weighted_sum(positions_df, KEY, "price", "quantity", name="total_exact")


def valuation_exact(messages: DataFrame, holdings: DataFrame, base: str = "current") -> DataFrame:
    """Exact totals with change and percentage change, before rounding to the stored precision.

    The quotes of a market's day lie in one task, so positions are first summed there, per
    market. These sums are then dealt by portfolio, once for both the totals and the changes.
    """
    markets = weighted_sum(positions(complete_day_quotes(messages), holdings), KEY + ["topic"], "price", "quantity",
                           name="total_exact")
    totals = (markets.repartition(*SERIES).groupBy(*KEY)
              .agg(F.sum("total_exact").cast(markets.schema["total_exact"].dataType).alias("total_exact")))
    return with_change(totals, SERIES, "trade_date", "total_exact", base=base,
                       change="change_exact", pct="pct_exact", previous="previous_exact")


def valuation(messages: DataFrame, holdings: DataFrame) -> DataFrame:
    """Daily valuation of every portfolio at the stored precision."""
    v = valuation_exact(messages, holdings)
    return v.select(*KEY, to_stored_value("total_exact").alias("total_value"),
                    to_stored_value("change_exact").alias("daily_change"),
                    to_stored_pct("pct_exact").alias("percentage_change"))


def valuation_unrounded(messages: DataFrame, holdings: DataFrame) -> DataFrame:
    """Daily valuation as unrounded doubles, the form published on the valuation topic."""
    v = valuation_exact(messages, holdings)
    return v.select(*KEY, F.col("total_exact").cast("double").alias("total_value"),
                    F.col("change_exact").cast("double").alias("daily_change"),
                    (F.try_divide(F.col("change_exact").cast("double"), F.col("total_exact").cast("double"))
                     * F.lit(100.0)).alias("percentage_change"))


def daily_return(messages: DataFrame, holdings: DataFrame) -> DataFrame:
    """Change against the previous day's value (the usual return) next to the totals, as doubles."""
    v = valuation_exact(messages, holdings, base="previous")
    prev = F.col("previous_exact").cast("double")
    change = F.col("change_exact").cast("double")
    return v.select(*KEY, F.col("total_exact").cast("double").alias("total_value"), prev.alias("previous_value"),
                    change.alias("daily_change"), (F.try_divide(change, prev) * F.lit(100.0)).alias("return_pct"))


def change_extremes(valuations: DataFrame, by_year: bool = False) -> DataFrame:
    """Largest and smallest daily change and percentage change per portfolio (and year)."""
    keys = SERIES + (["year"] if by_year else [])
    v = valuations.withColumn("year", F.year("trade_date")) if by_year else valuations
    out = extremes(v, ["daily_change", "percentage_change"], keys)
    out = out.select(*keys, "max_daily_change", "min_daily_change",
                     F.col("max_percentage_change").alias("max_pct_change"),
                     F.col("min_percentage_change").alias("min_pct_change"))
    return out


def value_mean_std(valuations: DataFrame, lo: int | None = None, hi: int | None = None,
                   by_year: bool = False) -> DataFrame:
    """Mean and sample standard deviation of the stored total value per portfolio (and year in ``[lo, hi]``)."""
    v = valuations
    if lo is not None or hi is not None:
        v = v.where(year_range("trade_date", lo, hi))
    keys = SERIES + (["year"] if by_year else [])
    if by_year:
        v = v.withColumn("year", F.year("trade_date"))
    return mean_std(v, "total_value", keys, sample=True)


def monthly_avg(valuations: DataFrame) -> DataFrame:
    """Mean stored total value per portfolio and ``yyyy-MM``."""
    return by_period(valuations, "trade_date", "year_month",
                     [F.avg(F.col("total_value").cast("double")).alias("avg_value")], SERIES, name="month")


REPORT_SECTIONS = ("change_extremes", "yearly_extremes", "mean_std", "yearly_mean_std", "monthly_avg")
REPORT_COLUMNS = ["max_daily_change", "min_daily_change", "max_pct_change", "min_pct_change", "avg_value", "std_value"]


def report_rows(valuations: DataFrame, pairs: DataFrame, lo: int = 2000, hi: int = 2002) -> DataFrame:
    """The five report sections for every portfolio in ``pairs``, in one long table.

    ``pairs`` holds ``(investor_id, portfolio_id)``; other portfolios' valuations are left
    out by a semi join first. One aggregation over three grouping sets (portfolio,
    portfolio and year, portfolio and month) computes every statistic in a single scan
    and shuffle. Each aggregated row then yields its section rows: extremes and mean/std
    per portfolio, the same per year (mean/std only for years in ``[lo, hi]``), and the
    monthly mean.
    """
    v = (valuations.join(pairs.select(*SERIES).distinct(), SERIES, "left_semi")
         .select(*SERIES, F.year("trade_date").alias("year"), F.date_format("trade_date", "yyyy-MM").alias("month"),
                 "daily_change", "percentage_change", F.col("total_value").cast("double").alias("value")))
    stats = v.groupingSets([SERIES, SERIES + ["year"], SERIES + ["month"]], *SERIES, "year", "month").agg(
        F.max("daily_change").cast("double").alias("max_daily_change"),
        F.min("daily_change").cast("double").alias("min_daily_change"),
        F.max("percentage_change").cast("double").alias("max_pct_change"),
        F.min("percentage_change").cast("double").alias("min_pct_change"),
        F.avg("value").alias("avg_value"), F.stddev_samp("value").alias("std_value"),
        F.grouping_id().alias("_set"))
    none = F.lit(None).cast("double")
    extremes_cols = ["max_daily_change", "min_daily_change", "max_pct_change", "min_pct_change"]

    def section(name, period, extremes: bool, mean: bool, std: bool = True):
        vals = [F.col(c) if extremes else none for c in extremes_cols]
        vals += [F.col("avg_value") if mean else none, F.col("std_value") if mean and std else none]
        return F.struct(F.lit(name).alias("section"), period.alias("period"),
                        *[x.alias(c) for x, c in zip(vals, REPORT_COLUMNS)])

    year_text = F.format_string("%04d", F.col("year"))
    in_range = F.col("year").between(lo, hi)
    by_portfolio, by_year, by_month = 3, 1, 2  # grouping ids: a set bit marks a column left out
    rows = (F.when(F.col("_set") == by_portfolio,
                   F.array(section("change_extremes", F.lit(None).cast("string"), True, False),
                           section("mean_std", F.lit(None).cast("string"), False, True)))
            .when((F.col("_set") == by_year) & in_range,
                  F.array(section("yearly_extremes", year_text, True, False),
                          section("yearly_mean_std", year_text, False, True)))
            .when(F.col("_set") == by_year, F.array(section("yearly_extremes", year_text, True, False)))
            .otherwise(F.array(section("monthly_avg", F.col("month"), False, True, std=False))))
    return stats.select(*SERIES, F.inline(rows))
