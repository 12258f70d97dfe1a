"""Set operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Bag union of quote feeds by column name: a symbol quoted on two feeds counts twice."""
    return reduce(lambda a, b: a.unionByName(b), feeds)
