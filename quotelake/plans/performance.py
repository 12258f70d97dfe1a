"""How portfolios performed: falls from a peak, what moved them, unusual losses, and growth beside a fund."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField, StructType

from quotelake.executors import ship_by_value
from quotelake.operators.joins import as_of, broadcast_if_small
from quotelake.plans.portfolio import KEY, SERIES

ship_by_value(__name__)

# Distinct days of a market's whole history, with room to spare.
MOST_DAYS = 200_000
# Holdings that may be sent to all tasks, and positions that a task can sort in memory.
MOST_HOLDINGS = 500_000
POSITIONS_PER_TASK = 1_000_000


def _share_order(part: Column, whole: Column) -> list[Column]:
    """``part / whole`` of whole numbers as columns that order exactly as the fractions do.

    The quotient is written out in pieces of 18 digits. Two different fractions whose lower
    parts have up to 20 digits differ within the first 40.
    """
    digits, rest = [], part.cast("decimal(20,0)")
    whole = whole.cast("decimal(20,0)")
    for _ in range(4):
        left = rest % whole
        digits.append(F.try_divide(rest - left, whole).cast("decimal(20,0)"))
        rest = (left.cast("decimal(20,0)") * F.lit(10**18).cast("decimal(19,0)")).cast("decimal(38,0)")
    return digits


def drawdown(valuations: DataFrame) -> DataFrame:
    """Each portfolio's worst fall from its highest value so far, in percent, with its peak, trough and recovery.

    The running peak splits a portfolio's days into stretches, each starting on a day at the
    peak. The worst day of a stretch is its lowest, and the fall is made good where the next
    stretch starts. One row per stretch is left to compare, by exact fractions. All steps use
    one partitioning by portfolio, whose rows are bounded by the calendar.
    """
    w = Window.partitionBy(*SERIES).orderBy("trade_date")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = valuations.select(*KEY, "total_value", F.max("total_value").over(so_far).alias("peak_value"))
    at_peak = F.when(F.col("total_value") == F.col("peak_value"), F.col("trade_date"))
    days = days.withColumn("peak_date", F.last(at_peak, ignorenulls=True).over(so_far))
    stretches = days.groupBy(*SERIES, "peak_date", "peak_value").agg(
        F.min(F.struct("total_value", "trade_date")).alias("low"))
    next_peak = F.lead("peak_date").over(Window.partitionBy(*SERIES).orderBy("peak_date"))
    fall = F.when(F.col("peak_value") > 0, F.col("peak_value") - F.col("low.total_value")).otherwise(0)
    order = _share_order(fall * 10, F.when(F.col("peak_value") > 0, F.col("peak_value") * 10).otherwise(1))
    worst = F.min(F.struct(*[(-d).alias(f"d{i}") for i, d in enumerate(order)], F.col("low.trade_date").alias("trough_date"),
                           F.col("low.total_value").alias("trough_value"), "peak_date", "peak_value", "recovery_date"))
    found = stretches.withColumn("recovery_date", next_peak).groupBy(*SERIES).agg(worst.alias("w")).select(*SERIES, "w.*")
    fell = (F.col("peak_value") > 0) & (F.col("trough_value") < F.col("peak_value"))
    pct = (F.col("peak_value") - F.col("trough_value")).cast("double") / F.col("peak_value").cast("double") * 100
    return found.select(*SERIES, F.when(fell, pct).otherwise(F.lit(0.0)).alias("max_drawdown_pct"),
                        *[F.when(fell, F.col(c)).alias(c)
                          for c in ["peak_date", "peak_value", "trough_date", "trough_value", "recovery_date"]])


def change_attribution(positions: DataFrame) -> DataFrame:
    """What each holding added to its portfolio's daily change, holdings that appear or vanish included.

    Every position counts on its own day and, as the previous value, on the portfolio's next
    day, where both meet in one aggregation per portfolio, day and ticker. The list of a
    portfolio's days is the only thing gathered per portfolio; positions stay spread by day.
    """
    money = "decimal(38,2)"
    spread = positions.select(*KEY, "ticker", "position_value").repartition(*KEY)
    held = spread.groupBy(*KEY, "ticker").agg(F.sum("position_value").cast(money).alias("value"))
    totals = held.groupBy(*KEY).agg(F.sum("value").cast(money).alias("total"))
    w = Window.partitionBy(*SERIES).orderBy("trade_date")
    days = totals.select(*KEY, "total", F.lag("trade_date").over(w).isNull().alias("first_day"),
                         F.lead("trade_date").over(w).alias("next_date"), F.lead("total").over(w).alias("next_total"))
    none = F.lit(None).cast(money)
    today = F.struct(F.col("trade_date"), F.col("value").alias("position_value"), none.alias("previous_value"),
                     F.col("total"), F.col("first_day"))
    tomorrow = F.struct(F.col("next_date").alias("trade_date"), none.alias("position_value"),
                        F.col("value").alias("previous_value"), F.col("next_total").alias("total"), F.lit(False).alias("first_day"))
    # An outer join, though every day is there: an inner one would add a filter on one side only, and the two
    # sides could no longer share one exchange of the positions.
    both = held.join(days, KEY, "left").select(*SERIES, "ticker", F.inline(F.filter(F.array(today, tomorrow), lambda e: e["trade_date"].isNotNull())))
    met = both.groupBy(*KEY, "ticker").agg(
        F.max("position_value").alias("position_value"), F.max("previous_value").alias("previous_value"),
        F.max("total").alias("total"), F.max("first_day").alias("first_day"))
    zero = F.lit(0).cast(money)
    change = F.when(F.col("first_day"), zero).otherwise(
        F.coalesce("position_value", zero) - F.coalesce("previous_value", zero)).cast(money)
    return met.withColumn("contribution", change).select(
        *KEY, "ticker", "position_value", "previous_value", "contribution",
        (F.try_divide(F.col("contribution").cast("double"), F.col("total").cast("double")) * 100).alias("contribution_pct"))


def quote_change_attribution(quotes: DataFrame, holdings: DataFrame) -> DataFrame:
    """``change_attribution`` of the positions of ``holdings`` at ``quotes``, without shuffling any position.

    A portfolio's previous day is the latest earlier day on which one of its tickers was
    quoted. So each day's tickers first learn their own latest earlier quote, in a table of
    tickers and days that knows no portfolios. Dealt by day and joined with the holdings, it
    has all that a portfolio's day needs in one task.
    """
    money = "decimal(38,2)"
    held = holdings.groupBy(*SERIES, "ticker").agg(F.sum(F.col("quantity").cast("decimal(10,0)")).cast("decimal(10,0)").alias("quantity"))
    prices = (quotes.join(F.broadcast(held.select("ticker").distinct()), "ticker", "left_semi")
              .groupBy("ticker", "trade_date").agg(F.sum("price").cast("decimal(28,2)").alias("price")))
    grid = prices.select("ticker").distinct().crossJoin(prices.select("trade_date").distinct())
    quote = F.when(F.col("price").isNotNull(), F.struct("trade_date", "price"))
    earlier = Window.partitionBy("ticker").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    known = (grid.join(prices, ["ticker", "trade_date"], "left").withColumn("_last", F.last(quote, ignorenulls=True).over(earlier))
             .where(F.col("price").isNotNull() | F.col("_last").isNotNull()))
    holders = held.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
    n_positions = prices.groupBy("ticker").count().join(holders, "ticker").agg(F.sum(F.col("count") * F.col("n"))).first()[0] or 0
    days = known.repartition(max(n_positions // POSITIONS_PER_TASK, 1) + quotes.sparkSession.sparkContext.defaultParallelism, "trade_date")
    positions = days.join(broadcast_if_small(held, MOST_HOLDINGS), "ticker").select(
        *KEY, "ticker", (F.col("price") * F.col("quantity")).cast(money).alias("position_value"),
        F.col("_last.trade_date").alias("_last_date"), (F.col("_last.price") * F.col("quantity")).cast(money).alias("_last_value"))
    day = Window.partitionBy(*KEY)
    rows = positions.select("*", F.max("_last_date").over(day).alias("_previous"), F.sum("position_value").over(day).alias("_total"),
                            F.count("position_value").over(day).alias("_quoted")).where("_quoted > 0")
    rows = rows.withColumn("previous_value", F.when(F.col("_last_date") == F.col("_previous"), F.col("_last_value")))
    zero = F.lit(0).cast(money)
    change = F.when(F.col("_previous").isNull(), zero).otherwise(
        F.coalesce("position_value", zero) - F.coalesce("previous_value", zero)).cast(money)
    return (rows.where(F.col("position_value").isNotNull() | F.col("previous_value").isNotNull()).withColumn("contribution", change)
            .select(*KEY, "ticker", "position_value", "previous_value", "contribution",
                    (F.try_divide(F.col("contribution").cast("double"), F.col("_total").cast("double")) * 100).alias("contribution_pct")))


def least_before(values: np.ndarray, history: int, one_in: int) -> tuple[np.ndarray, np.ndarray]:
    """For each value: how many of up to ``history`` values lie before it, and the one that one in ``one_in`` of them doesn't exceed.

    Where none lies before, the second result is infinite.
    """
    counts = np.minimum(np.arange(len(values)), history)
    found = np.full(len(values), np.inf)
    padded = np.concatenate((np.full(history, np.inf), values))  # what fills up a short history comes last in order
    before = np.lib.stride_tricks.sliding_window_view(padded, history)[:len(values)]
    places = -(-counts // one_in) - 1
    for i in range(0, len(values), 4096):
        of = places[i:i + 4096]
        wanted = np.unique(of[of >= 0])
        if len(wanted):
            ordered = np.partition(before[i:i + 4096], wanted, axis=1)
            found[i:i + 4096] = np.where(of >= 0, ordered[np.arange(len(of)), of], np.inf)
    return counts, found


def value_at_risk(returns: DataFrame, history: int = 250, least: int = 20, one_in: int = 20) -> DataFrame:
    """The return that one in ``one_in`` of the last ``history`` returns fell to or below, and whether the day's is lower.

    ``returns`` holds ``return_pct`` per portfolio and day. Days with fewer than ``least``
    returns before them are left out. A portfolio's returns, one a day, are handled together.
    """
    def of_portfolio(table: pa.Table) -> pa.Table:
        table = table.sort_by("trade_date")
        values = table["return_pct"].to_numpy()
        counts, found = least_before(values, history, one_in)
        for name, column in [("history_days", counts.astype(np.int32)), ("var_pct", found), ("breached", values < found)]:
            table = table.append_column(name, pa.array(column))
        return table.filter(pa.array(counts >= max(least, 1)))

    rows = returns.select(*KEY, "return_pct")
    kind = StructType([*rows.schema.fields, StructField("history_days", IntegerType()), StructField("var_pct", DoubleType()),
                       StructField("breached", BooleanType())])
    return rows.groupBy(*SERIES).applyInArrow(of_portfolio, kind)


def fund_prices(navs: DataFrame) -> DataFrame:
    """Usable prices of every fund: finite and above 0, the largest of several for one day."""
    usable = navs.where((F.col("nav") > 0) & (F.col("nav") < F.lit(float("inf"))))
    return usable.groupBy("fund_code", "nav_date").agg(F.max("nav").alias("nav"))


def most_priced_fund(prices: DataFrame, days: DataFrame) -> str | None:
    """The fund with prices on most of the given ``trade_date`` values; among equals the first code."""
    on_days = days.select(F.col("trade_date").alias("nav_date"), F.lit(1).alias("_hit")).distinct()
    counted = prices.join(on_days, "nav_date", "left").groupBy("fund_code").agg(F.count("_hit").alias("n"))
    best = counted.orderBy(F.col("n").desc(), "fund_code").first()
    return best["fund_code"] if best else None


def fund_comparison(valuations: DataFrame, prices: DataFrame, fund_code: str | None) -> DataFrame:
    """Each valuation beside the fund's latest price by then, and both growths since the portfolio's base day.

    The base is the portfolio's first valuation above 0 for which the fund has a price. The
    fund's price is looked up once per day, not once per valuation.
    """
    fund = F.lit(fund_code).cast("string").alias("fund_code")
    days = valuations.select("trade_date", fund).distinct()
    priced = as_of(days, prices.where(F.col("fund_code") == F.lit(fund_code)), ["fund_code"], "trade_date", "nav_date")
    rows = valuations.select(*KEY, "total_value").join(broadcast_if_small(priced, MOST_DAYS), "trade_date")
    w = Window.partitionBy(*SERIES).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    usable = F.when(F.col("nav").isNotNull() & (F.col("total_value") > 0), F.struct("total_value", "nav"))
    rows = rows.withColumn("_base", F.first(usable, ignorenulls=True).over(w))
    own = (F.col("total_value").cast("double") / F.col("_base.total_value").cast("double") - 1) * 100
    funds = (F.col("nav") / F.col("_base.nav") - 1) * 100
    return rows.select(*KEY, "total_value", "fund_code", "nav_date", "nav", own.alias("portfolio_growth_pct"),
                       funds.alias("fund_growth_pct"), (own - funds).alias("excess_pct"))
