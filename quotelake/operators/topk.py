"""Sorts and top-k: global orders with explicit tie-breakers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Total order on the given keys (``F.desc`` for descending)."""
    return df.orderBy(*keys)


def top_k(df: DataFrame, k: int, order: list[Column], place: str | None = "place") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1.

    ``orderBy().limit(k)`` plans as a take-ordered: each task keeps its own best k and only
    those reach the final merge. The numbering window then runs over at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    if place is None:
        return top
    return top.withColumn(place, F.row_number().over(Window.orderBy(*order)).cast("int"))


def high_low(df: DataFrame, value: str, k: int = 10, label: str = "which", out: str = "values") -> DataFrame:
    """Two rows: the ``k`` lowest values ascending and the ``k`` highest descending; repeats fill places."""
    lowest = (df.where(F.col(value).isNotNull()).orderBy(F.col(value).asc()).limit(k)
              .agg(F.sort_array(F.collect_list(value), True).alias(out))
              .select(F.lit("lowest").alias(label), out))
    highest = (df.where(F.col(value).isNotNull()).orderBy(F.col(value).desc()).limit(k)
               .agg(F.sort_array(F.collect_list(value), False).alias(out))
               .select(F.lit("highest").alias(label), out))
    return lowest.unionByName(highest)


def nearest(df: DataFrame, value: str, k: int = 10, target: float = 0.0, place: str = "place") -> DataFrame:
    """The ``k`` values closest to ``target``, ties to the smaller signed value; the signed value is kept.

    Zero and negative zero compare equal, so their text orders them last (``-0.0`` first).
    """
    order = [F.abs(F.col(value) - F.lit(target)).asc(), F.col(value).asc(), F.col(value).cast("string").asc()]
    return top_k(df.where(F.col(value).isNotNull()), k, order, place)
