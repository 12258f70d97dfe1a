"""Relational sources read in parallel slices through JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, *, user: str | None = None,
                    password: str | None = None, partition_column: str | None = None,
                    lower_bound=None, upper_bound=None, num_partitions: int = 8,
                    fetch_size: int = 10_000, driver: str | None = None) -> DataFrame:
    """Load a table; with ``partition_column`` and bounds it is read as ``num_partitions`` range slices in parallel.

    Credentials are passed in, never stored. Plain comparisons on the result are pushed
    into the database query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for key, value in (("user", user), ("password", password), ("driver", driver)):
        if value is not None:
            reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", num_partitions))
    return reader.load()


def read_jdbc_query(spark: SparkSession, url: str, sql: str, **kwargs) -> DataFrame:
    """Let the database run ``sql`` (for example a join) and read its result as a table."""
    return read_jdbc_table(spark, url, f"({sql}) AS q", **kwargs)
