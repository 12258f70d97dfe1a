"""Investor database jobs: setup, integrity report, ownership lookups and holdings maps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.plans import investors as inv
from quotelake.session import fresh_dir
from quotelake.sinks.tables import create_tables
from quotelake.sources.files import read_table
from quotelake.sources.jdbc import read_jdbc_query, read_jdbc_table

REFERENCE_TABLES = ("investors", "portfolios", "investor_portfolios", "holdings")


def _reference(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in REFERENCE_TABLES}


def investor_db_setup(spark: SparkSession, data_dir: str, database: str = "investor_db",
                      location: str | None = None) -> DataFrame:
    """Create the database, replace and seed its tables, and report each table's stored row count."""
    t = _reference(spark, data_dir)
    frames = inv.database_frames(spark, t["investors"], t["portfolios"], t["investor_portfolios"], t["holdings"])
    create_tables(spark, database, frames, location or fresh_dir(spark, "investor_db"))
    counts = [spark.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in frames]
    return reduce(lambda a, b: a.unionByName(b), counts)


def reference_integrity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the reference tables that break a key, reference or not-null rule."""
    t = _reference(spark, data_dir)
    return inv.integrity_violations(t["investors"], t["portfolios"], t["investor_portfolios"], t["holdings"])


def investor_portfolio_list(spark: SparkSession, data_dir: str, investor: str = "Inv3") -> DataFrame:
    """Portfolios owned by one investor through the ownership bridge."""
    t = _reference(spark, data_dir)
    return inv.investor_portfolios(t["investors"], t["portfolios"], t["investor_portfolios"], investor)


def portfolio_holdings_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each portfolio's holdings as one ticker to quantity map."""
    return inv.portfolio_holdings_map(read_table(spark, data_dir, "holdings"))


def portfolio_history_read(spark: SparkSession, url: str, investor: str, portfolio: str, *,
                           table: str = "valuation_history", first_day: str = "2000-01-01",
                           last_day: str = "2030-12-31", slices: int = 8, user: str | None = None,
                           password: str | None = None) -> DataFrame:
    """Load one portfolio's stored daily history from a relational database in parallel slices.

    The read is split into ``slices`` ranges of ``trade_date`` between ``first_day`` and
    ``last_day`` (rows outside still arrive, in the first or last slice), and the investor and
    portfolio filter is pushed into each slice's query. Credentials are passed in.
    """
    df = read_jdbc_table(spark, url, table, user=user, password=password, partition_column="trade_date",
                         lower_bound=first_day, upper_bound=last_day, num_partitions=slices)
    return df.where((F.col("investor_id") == investor) & (F.col("portfolio_id") == portfolio))


def investor_portfolios_in_database(spark: SparkSession, url: str, investor: str, *, user: str | None = None,
                                    password: str | None = None) -> DataFrame:
    """Let the database join investors, ownership and portfolios for one investor, and read the result."""
    sql = ("SELECT b.investor_id, b.portfolio_id, p.name, p.cumulative FROM investor_portfolios b "
           "JOIN investors i ON i.investor_id = b.investor_id "
           "JOIN portfolios p ON p.portfolio_id = b.portfolio_id")
    return read_jdbc_query(spark, url, sql, user=user, password=password).where(F.col("investor_id") == investor)
