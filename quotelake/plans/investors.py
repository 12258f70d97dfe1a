"""Investor reference tables: ownership lookups, holdings maps, integrity checks and the stored database."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.envelopes import holdings_map
from quotelake.operators.joins import portfolios_of
from quotelake.schemas import VALUATION_HISTORY

VIOLATION_COLUMNS = ["table_name", "rule", "investor_id", "portfolio_id", "occurrences"]


def investor_portfolios(investors: DataFrame, portfolios: DataFrame, bridge: DataFrame,
                        investor: str | None = "Inv3") -> DataFrame:
    """Portfolios owned by ``investor`` through the bridge, with their name and flag."""
    return portfolios_of(investors, bridge, portfolios, investor)


def portfolio_holdings_map(holdings: DataFrame) -> DataFrame:
    """One row per portfolio with its holdings as a ticker to quantity map and the number of entries."""
    return (holdings.groupBy("investor_id", "portfolio_id").agg(holdings_map().alias("holdings"))
            .withColumn("n_holdings", F.size("holdings").cast("int")))


def _violations(df: DataFrame, table: str, rule: str, inv, port) -> DataFrame:
    inv_c = F.col("investor_id") if inv else F.lit(None).cast("string")
    port_c = F.col("portfolio_id") if port else F.lit(None).cast("string")
    return (df.select(inv_c.alias("investor_id"), port_c.alias("portfolio_id"))
            .groupBy("investor_id", "portfolio_id").agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "investor_id", "portfolio_id",
                    "occurrences"))


def integrity_violations(investors: DataFrame, portfolios: DataFrame, bridge: DataFrame,
                         holdings: DataFrame) -> DataFrame:
    """Rows that break a key, reference or not-null rule, counted per table, rule and key value.

    Key and reference checks skip NULL ids, which ``null_key`` reports instead.
    """
    inv_ids = investors.select("investor_id").where(F.col("investor_id").isNotNull()).distinct()
    port_ids = portfolios.select("portfolio_id").where(F.col("portfolio_id").isNotNull()).distinct()
    parts = []
    # Duplicate keys: groups of more than one row.
    for df, table, inv, port in ((investors, "investors", True, False), (portfolios, "portfolios", False, True),
                                 (bridge, "investor_portfolios", True, True)):
        keys = [c for c, on in (("investor_id", inv), ("portfolio_id", port)) if on]
        nonnull = reduce(lambda a, c: a & F.col(c).isNotNull(), keys, F.lit(True))
        dup = _violations(df.where(nonnull), table, "duplicate_key", inv, port).where(F.col("occurrences") > 1)
        parts.append(dup)
    # References to parents that do not exist.
    b = bridge.where(F.col("investor_id").isNotNull())
    parts.append(_violations(b.join(inv_ids, "investor_id", "left_anti"), "investor_portfolios",
                             "missing_investor", True, False))
    for df, table in ((bridge, "investor_portfolios"), (holdings, "holdings")):
        d = df.where(F.col("portfolio_id").isNotNull())
        parts.append(_violations(d.join(port_ids, "portfolio_id", "left_anti"), table, "missing_portfolio", False, True))
    # NULL ids.
    for df, table, cols in ((investors, "investors", ["investor_id"]), (portfolios, "portfolios", ["portfolio_id"]),
                            (bridge, "investor_portfolios", ["investor_id", "portfolio_id"]),
                            (holdings, "holdings", ["investor_id", "portfolio_id"])):
        anynull = reduce(lambda a, c: a | F.col(c).isNull(), cols, F.lit(False))
        parts.append(_violations(df.where(anynull), table, "null_key", "investor_id" in cols, "portfolio_id" in cols))
    return reduce(lambda a, c: a.unionByName(c), parts)


def database_frames(spark, investors: DataFrame, portfolios: DataFrame, bridge: DataFrame,
                    holdings: DataFrame) -> dict[str, DataFrame]:
    """The tables of the investor database as a relational store keeps them.

    One row per investor and portfolio id; each distinct ownership pair whose investor and
    portfolio exist; all holdings; and an empty valuation history with stored types.
    """
    one_investor = investors.where(F.col("investor_id").isNotNull()).groupBy("investor_id").agg(
        F.min(F.struct("name", "city")).alias("r")).select("investor_id", "r.name", "r.city")
    one_portfolio = portfolios.where(F.col("portfolio_id").isNotNull()).groupBy("portfolio_id").agg(
        F.min(F.struct("name", "cumulative")).alias("r")).select("portfolio_id", "r.name", "r.cumulative")
    pairs = (bridge.select("investor_id", "portfolio_id").distinct()
             .join(one_investor.select("investor_id"), "investor_id", "left_semi")
             .join(one_portfolio.select("portfolio_id"), "portfolio_id", "left_semi")
             .select("investor_id", "portfolio_id"))
    return {
        "investors": one_investor,
        "portfolios": one_portfolio,
        "investor_portfolios": pairs,
        "holdings": holdings,
        "valuation_history": spark.createDataFrame([], VALUATION_HISTORY),
    }
