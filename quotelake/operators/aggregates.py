"""Aggregations: extremes, counts, summaries, periods, pivots and prime counts."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType
from quotelake.executors import ship_by_value


ship_by_value(__name__)

def extremes(df: DataFrame, cols: list[str], by: list[str] | tuple = ()) -> DataFrame:
    """Largest and smallest value of each column in one pass: ``max_<c>``, ``min_<c>``."""
    aggs = []
    for c in cols:
        aggs += [F.max(c).alias(f"max_{c}"), F.min(c).alias(f"min_{c}")]
    return df.groupBy(*by).agg(*aggs)


def min_max_by_file(df: DataFrame, file_col: str = "file_name", value: str = "value") -> DataFrame:
    """Per-file minimum and maximum plus an overall row whose file is NULL, from one aggregation."""
    return (df.rollup(file_col)
            .agg(F.min(value).alias("min_value"), F.max(value).alias("max_value"),
                 F.grouping(file_col).alias("_all"))
            .where((F.col("_all") == 1) | F.col(file_col).isNotNull())
            .drop("_all"))


def totals(df: DataFrame, by: list[str], value: str | Column) -> DataFrame:
    """Row count and sum of ``value`` per key."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.sum(v).alias("total"))


def summarize(df: DataFrame, value: str, by: list[str] | tuple = ()) -> DataFrame:
    """Minimum, maximum and mean of ``value`` on zero or more keys."""
    return df.groupBy(*by).agg(F.min(value).alias("min_value"), F.max(value).alias("max_value"),
                               F.avg(F.col(value).cast("double")).alias("avg_value"))


def mean_std(df: DataFrame, value: str, by: list[str] | tuple = (), *, sample: bool) -> DataFrame:
    """Mean and standard deviation; ``sample=False`` divides by n (0 for one value), ``True`` by n - 1 (NULL for one)."""
    v = F.col(value).cast("double")
    std = F.stddev_samp(v) if sample else F.stddev_pop(v)
    return df.groupBy(*by).agg(F.avg(v).alias("avg_value"), std.alias("std_value"))


_GRAINS = {
    "year": lambda c: F.year(c),
    "year_month": lambda c: F.date_format(c, "yyyy-MM"),
    "month_of_year": lambda c: F.month(c),
}


def by_period(df: DataFrame, date: str, grain: str, aggs: list[Column], by: list[str] | tuple = (),
              name: str = "period") -> DataFrame:
    """Aggregate per calendar period: ``year``, ``year_month`` (``yyyy-MM``) or ``month_of_year`` (1-12)."""
    return df.groupBy(*by, _GRAINS[grain](F.col(date)).alias(name)).agg(*aggs)


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct combinations of the columns."""
    return df.select(*cols).distinct()


def weighted_sum(df: DataFrame, by: list[str], value: str, weight: str, name: str = "total") -> DataFrame:
    """``sum(value x weight)`` per key, exact for decimal values."""
    return df.groupBy(*by).agg(F.sum(F.col(value) * F.col(weight)).alias(name))


def arg_max(df: DataFrame, label: str, value: str, tiebreak: str, by: list[str] | tuple = ()) -> DataFrame:
    """The label of the single largest row; ties go to the smaller ``tiebreak``.

    ``max_by`` with a struct ordering is a plain aggregate, so each task reduces its rows
    to one candidate before the exchange.
    """
    best = F.max_by(F.struct(F.col(label).alias(label), F.col(tiebreak).alias(tiebreak), F.col(value).alias(value)),
                    F.struct(F.col(value), F.negative(F.col(tiebreak))))
    return df.where(F.col(value).isNotNull()).groupBy(*by).agg(best.alias("_best")).select(*by, "_best.*")


def to_wide(df: DataFrame, index: list[str], column: str, values: list, value: Column,
            names: list[str] | None = None, fill=None) -> DataFrame:
    """Long to wide: one row per index, one column per listed value of ``column``.

    Listing the values up front saves the extra pass Spark would make to discover them.
    """
    wide = df.groupBy(*index).pivot(column, values).agg(value)
    if names:
        wide = wide.select(*index, *[F.col(f"`{v}`").alias(n) for v, n in zip(values, names)])
    if fill is not None:
        wide = wide.fillna(fill)
    return wide


# Bases that make Miller-Rabin exact for every 64-bit integer: the primes up to 37.
_WITNESSES = (2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37)


def _is_prime_int(n: int) -> bool:
    if n < 2:
        return False
    for p in _WITNESSES:
        if n % p == 0:
            return n == p
    d, s = n - 1, 0
    while d % 2 == 0:
        d //= 2
        s += 1
    for a in _WITNESSES:
        x = pow(a, d, n)
        if x in (1, n - 1):
            continue
        for _ in range(s - 1):
            x = x * x % n
            if x == n - 1:
                break
        else:
            return False
    return True


def _are_prime(n: np.ndarray) -> np.ndarray:
    """Exact primality of unsigned numbers below 2**32, whose products fit 64 bits.

    Miller-Rabin with the bases 2, 7 and 61 makes no mistake there: base ** (n - 1) must be 1,
    and no square on the way may be 1 unless it is that of 1 or -1.
    """
    prime, odd, exponent = (n == 2) | (n > 2) & (n % 2 == 1), n | np.uint64(1), n - np.uint64(1)
    for base in np.array([2, 7, 61], np.uint64):
        x = np.ones_like(n)
        for bit in np.arange(32, dtype=np.uint64)[::-1]:
            square = x * x % odd
            prime &= (square != 1) | (x == 1) | (x == exponent)
            x = np.where(exponent >> bit & np.uint64(1), square * base % odd, square)
        prime &= (x == 1) | (n == base) | (n == 2)
    return prime


@F.pandas_udf(BooleanType())
def _is_prime_batch(values: pd.Series) -> pd.Series:
    n = values.dropna().astype("int64")
    small, large = n[n < 2**32], n[n >= 2**32]  # few are large
    small = pd.Series(_are_prime(small.clip(lower=0).to_numpy(np.uint64)), small.index, "boolean")
    return pd.concat([small, large.map(_is_prime_int).astype("boolean")]).reindex(values.index)


def is_prime(c) -> Column:
    """Exact primality of a 64-bit integer column, tested a whole Arrow batch at a time."""
    return _is_prime_batch(F.col(c) if isinstance(c, str) else c)


SEGMENT = 1 << 20  # numbers sieved at a time


def _sieve(start: int, stop: int) -> np.ndarray:
    """Whether each number from ``start`` to before ``stop`` is prime."""
    prime, root = np.ones(stop - start, bool), math.isqrt(stop)
    prime[:max(0, 2 - start)] = False
    small = np.ones(root + 1, bool)
    for p in range(2, root + 1):
        if small[p]:
            small[p * p::p] = False
            prime[max(p * p, -(-start // p) * p) - start::p] = False
    return prime


def count_primes_below(limits: DataFrame, limit: str = "upper_limit") -> DataFrame:
    """``limits`` with ``n_primes``, the number of primes from 0 to before each limit (NULL for a NULL limit).

    The range up to the largest limit is sieved in segments, in parallel. Each segment returns
    its number of primes and those below each limit inside it, so what is added up in order is
    one row per segment and distinct limit.
    """
    spark = limits.sparkSession
    top = limits.agg(F.max(limit)).first()[0] or 0
    segments = max(top, 0) // SEGMENT + 1
    inside = (limits.select(F.col(limit).cast("bigint").alias("below")).where("below > 2").distinct()
              .groupBy(F.expr(f"below div {SEGMENT}").alias("segment")).agg(F.collect_list("below").alias("limits")))

    def sieve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for segment, below in zip(batch["segment"], batch["limits"]):
                start = int(segment) * SEGMENT
                counts = np.concatenate(([0], np.cumsum(_sieve(start, start + SEGMENT))))
                below = np.array([] if below is None else below, np.int64)
                yield pd.DataFrame({"segment": segment, "below": [*below, start + SEGMENT],
                                    "n": counts[[*(below - start), SEGMENT]], "whole": [False] * len(below) + [True]})

    counted = (spark.range(segments).withColumnRenamed("id", "segment").join(inside, "segment", "left")
               .repartition(min(segments, 4096), "segment")
               .mapInPandas(sieve, "segment bigint, below bigint, n bigint, whole boolean"))
    before = Window.orderBy("segment").rangeBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum(F.when(F.col("whole"), F.col("n"))).over(before), F.lit(0))
    found = counted.withColumn("n_primes", F.col("n") + earlier).where("not whole").select("below", "n_primes")
    n_primes = F.when(F.col(limit).isNotNull(), F.coalesce("n_primes", F.lit(0))).alias("n_primes")
    return limits.join(found, limits[limit] == found["below"], "left").select(*[limits[c] for c in limits.columns], n_primes)
