"""Daily stock bars: typed load and per-ticker and calendar statistics.

A row repeating a (ticker, trade_date) counts once; tickers compare as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.dates import year_range
from quotelake.functions.numeric import round_half_up
from quotelake.operators.aggregates import distinct_values
from quotelake.operators.joins import broadcast_if_small, rows_at_max

# Distinct days of a market's whole history, with room to spare.
MOST_DAYS = 200_000
BAR_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "volume"]


def unique_bars(bars: DataFrame) -> DataFrame:
    """One bar per (ticker, trade_date).

    De-duplicating on the key lets each analysis prune the columns it does not read, and
    the numeric columns left aggregate by hash, combined before the shuffle.
    """
    return bars.dropDuplicates(["ticker", "trade_date"])


def load_bars(bars: DataFrame) -> DataFrame:
    """Bars with a ``reject_reason``: unusable when the day, ticker or close is missing.

    Usable bars are kept once per ticker and day; every different unusable row is kept.
    """
    reason = (F.when(F.col("trade_date").isNull(), F.lit("no_date")).when(F.col("ticker").isNull(), F.lit("no_ticker"))
              .when(F.col("close").isNull(), F.lit("no_close")))
    judged = bars.select(*BAR_COLUMNS, reason.alias("reject_reason"))
    return unique_bars(judged.where("reject_reason is null")).union(judged.where("reject_reason is not null").distinct())


def peak_volume_days(bars: DataFrame) -> DataFrame:
    """Each ticker's day or days of largest volume, ties kept."""
    return rows_at_max(unique_bars(bars), ["ticker"], "volume").select("ticker", "trade_date", "volume")


def widest_spread_days(bars: DataFrame) -> DataFrame:
    """Each ticker's day or days of largest ``high - low`` (rounded to 2 places), ties kept."""
    spread = unique_bars(bars).where(F.col("high").isNotNull() & F.col("low").isNotNull()).select(
        "ticker", "trade_date", round_half_up(F.col("high") - F.col("low"), 2).alias("spread"))
    return rows_at_max(spread, ["ticker"], "spread")


def volume_by_month(bars: DataFrame) -> DataFrame:
    """Mean volume per month of the year, all years and tickers pooled."""
    return unique_bars(bars).groupBy(F.month("trade_date").alias("month")).agg(
        F.avg(F.col("volume").cast("double")).alias("avg_volume"))


def volume_by_ticker(bars: DataFrame) -> DataFrame:
    """Mean volume per ticker."""
    return unique_bars(bars).groupBy("ticker").agg(F.avg(F.col("volume").cast("double")).alias("avg_volume"))


def avg_close(bars: DataFrame, year: int = 2016) -> DataFrame:
    """Mean close per ticker within one calendar year."""
    return (unique_bars(bars.where(year_range("trade_date", year, year)))
            .groupBy("ticker").agg(F.avg("close").alias("avg_close")))


def tickers(bars: DataFrame) -> DataFrame:
    """Distinct ticker texts."""
    return distinct_values(bars.where(F.col("ticker").isNotNull()), ["ticker"])


def daily_returns(bars: DataFrame) -> DataFrame:
    """Each ticker's return since its bar before, where both closes are finite and above 0."""
    close = F.when((F.col("close") > 0) & (F.col("close") < F.lit(float("inf"))), F.col("close"))
    before = F.lag(close).over(Window.partitionBy("ticker").orderBy("trade_date"))
    return bars.select("ticker", "trade_date", (close / before - 1).alias("ret")).where(F.col("ret").isNotNull())


def market_beta(returns: DataFrame) -> DataFrame:
    """How each ticker moves with the mean return of all tickers: beta, alpha and the share of movement explained.

    The market is one row per day, joined to the returns without moving them where it is small.
    """
    market = returns.groupBy("trade_date").agg(F.avg("ret").alias("market"))
    both = returns.join(broadcast_if_small(market, MOST_DAYS), "trade_date")
    sums = both.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_returns"), F.avg("ret").alias("_r"), F.avg("market").alias("_m"),
        F.covar_samp("ret", "market").alias("_cov"), F.var_samp("market").alias("_vm"), F.var_samp("ret").alias("_vr"))
    beta = F.when(F.col("n_returns") > 1, F.try_divide("_cov", "_vm"))
    fit = F.when(F.col("n_returns") > 1, F.try_divide(F.col("_cov") * F.col("_cov"), F.col("_vm") * F.col("_vr")))
    return sums.select("ticker", "n_returns", beta.alias("beta"), (F.col("_r") - beta * F.col("_m")).alias("alpha"),
                       fit.alias("r_squared"))
