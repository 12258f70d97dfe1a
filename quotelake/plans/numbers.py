"""Text files of numbers: tokens, per-file extremes, top-k at both ends and nearest to zero.

A file under ``/delimited/`` holds integers each followed by a comma (whatever follows
the last comma does not count). Files under ``/ints/`` and ``/floats/`` hold integers and
decimals separated by runs of spaces or tabs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.numeric import is_integer_text, is_number_text
from quotelake.functions.text import split_tokens
from quotelake.operators.aggregates import is_prime, min_max_by_file
from quotelake.operators.topk import high_low, nearest

TOKEN_COLUMNS = ["line_id", "file_name", "line_no", "pos", "token", "value"]


def _kind(file_name: F.Column) -> F.Column:
    return (F.when(file_name.contains("/delimited/"), F.lit("delimited"))
            .when(file_name.contains("/ints/"), F.lit("ints"))
            .when(file_name.contains("/floats/"), F.lit("floats")))


def tokens(lines: DataFrame) -> DataFrame:
    """One row per token with its 1-based position, text, and value as a double (NULL if not a number)."""
    kind = _kind(F.col("file_name"))
    parts = (F.when(kind == "delimited", split_tokens("line_text", ","))
             .when(kind.isin("ints", "floats"), split_tokens("line_text")))
    exploded = lines.select("line_id", "file_name", "line_no", F.posexplode(parts).alias("p", "token"))
    return exploded.select(
        "line_id", "file_name", "line_no", (F.col("p") + 1).cast("int").alias("pos"), "token",
        F.when(is_number_text("token"), F.col("token").try_cast("double")).alias("value"))


def integers(lines: DataFrame, kind: str) -> DataFrame:
    """Integer tokens of one file kind as 64-bit values, with their file."""
    toks = tokens(lines.where(F.col("file_name").contains(f"/{kind}/")))
    return toks.where(is_integer_text("token")).select(
        "file_name", F.col("token").try_cast("bigint").alias("value")).where(F.col("value").isNotNull())


def file_min_max(lines: DataFrame) -> DataFrame:
    """Smallest and largest integer per delimited file and over all of them (file NULL)."""
    return min_max_by_file(integers(lines, "delimited"), "file_name", "value")


def high_low_10(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lowest (ascending) and ``k`` highest (descending) integers of the ``/ints/`` files."""
    return high_low(integers(lines, "ints"), "value", k)


def nearest_zero(lines: DataFrame, k: int = 10, target: float = 0.0) -> DataFrame:
    """The ``k`` decimals of the ``/floats/`` files closest to ``target``, ties to the smaller signed value."""
    vals = tokens(lines.where(F.col("file_name").contains("/floats/"))).select("value")
    return nearest(vals, "value", k, target).select("place", "value")


def prime_counts(lines: DataFrame, kind: str = "delimited") -> DataFrame:
    """Per number file of one kind: how many integer tokens it holds and how many of them are prime.

    The test is exact Miller-Rabin on 64-bit integers, a whole Arrow batch per call, run
    where the tokens are; only one partial count per file and task is shuffled.
    """
    ints = integers(lines, kind)
    return ints.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_values"),
                                         F.count_if(is_prime("value")).alias("n_primes"))
