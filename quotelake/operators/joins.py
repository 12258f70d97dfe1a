"""Joins: group maxima with ties, ownership lookups and holdings against quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame is returned
    unmarked, so the planner keeps a shuffle join (and AQE may still broadcast it once
    the real size is known).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def rows_at_max(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the largest non-null ``value`` of their group; ties are all kept.

    ``rank() == 1`` plans as a window group limit: each task keeps only its local leaders
    before the shuffle, so the exchange carries a few rows per group.
    """
    w = Window.partitionBy(*by).orderBy(F.col(value).desc())
    keyed = df.where(F.col(value).isNotNull())
    for k in by:
        keyed = keyed.where(F.col(k).isNotNull())
    return keyed.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def portfolios_of(investors: DataFrame, bridge: DataFrame, portfolios: DataFrame,
                  investor: str | None = None) -> DataFrame:
    """Distinct ``(investor_id, portfolio_id)`` pairs of the bridge whose investor and portfolio exist.

    With ``investor`` set, only that investor's pairs (exact match). Carries the
    portfolio's ``name`` and ``cumulative`` flag.
    """
    pairs = bridge.select("investor_id", "portfolio_id")
    if investor is not None:
        pairs = pairs.where(F.col("investor_id") == F.lit(investor))
    pairs = pairs.distinct()
    known = investors.select("investor_id").distinct()
    pairs = pairs.join(known, "investor_id", "left_semi")
    ports = portfolios.select("portfolio_id", "name", "cumulative").dropDuplicates(["portfolio_id"])
    return pairs.join(ports, "portfolio_id", "inner").select("investor_id", "portfolio_id", "name", "cumulative")


def positions(quotes: DataFrame, holdings: DataFrame, max_broadcast_rows: int = 500_000) -> DataFrame:
    """Match holdings to quotes on the exact ticker; unmatched rows on either side drop out.

    ``position_value = price x quantity`` is exact (decimal). Holdings are broadcast when
    provably small, which also removes any skew on a popular ticker; otherwise the join
    shuffles on the ticker and AQE splits skewed partitions.
    """
    held = broadcast_if_small(
        holdings.select("investor_id", "portfolio_id", F.col("ticker").alias("_h_ticker"), "quantity"),
        max_broadcast_rows)
    joined = quotes.join(held, quotes["ticker"] == held["_h_ticker"], "inner").drop("_h_ticker")
    return joined.withColumn("position_value", F.col("price") * F.col("quantity").cast("decimal(10,0)"))


def as_of(left: DataFrame, right: DataFrame, by: list[str], left_on: str, right_on: str) -> DataFrame:
    """Each ``left`` row with the ``right`` row of its group that is latest at or before it; NULLs if there is none.

    Both sides are merged into one ordered series per group, along which the latest ``right``
    row is carried forward, so no pairs are formed. Rows of ``right`` that are alike in ``by``
    and ``right_on`` should be reduced to one beforehand. A window partition holds one group.
    """
    theirs = [c for c in right.columns if c not in by]
    row = F.struct(*[F.col(c) for c in left.columns])
    found = F.struct(*[F.col(c) for c in theirs])
    moments = (right.select(*by, F.col(right_on).alias("_at"), F.lit(0).alias("_side"), found.alias("_found"),
                            F.lit(None).cast(left.select(row).schema[0].dataType).alias("_row"))
               .unionByName(left.select(*by, F.col(left_on).alias("_at"), F.lit(1).alias("_side"),
                                        F.lit(None).cast(right.select(found).schema[0].dataType).alias("_found"),
                                        row.alias("_row"))))
    w = Window.partitionBy(*by).orderBy("_at", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = moments.withColumn("_found", F.last("_found", ignorenulls=True).over(w)).where(F.col("_side") == 1)
    return carried.select("_row.*", *[F.col("_found")[c].alias(c) for c in theirs])
