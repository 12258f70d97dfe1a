"""Scratch space of operators that write their intermediate results down."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.session import fresh_dir

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def free_shuffles(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Have Spark remove each query's shuffle files at its end while ``operator`` runs.

    For operators on a DataFrame whose steps are written to the shared folder: no later step
    needs the shuffle files of an earlier one, and without this they stay until the driver
    happens to collect garbage. The session's own setting comes back afterwards.
    """
    @wraps(operator)
    def run(df: DataFrame, *args, **kwargs) -> DataFrame:
        conf = df.sparkSession.conf
        before = conf.get(CLEAN_UP)
        conf.set(CLEAN_UP, "true")
        try:
            return operator(df, *args, **kwargs)
        finally:
            conf.set(CLEAN_UP, before)
    return run


class Steps:
    """Intermediate tables of one run of an operator, in a new folder of its own."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder = spark, fresh_dir(spark, name)
        self.kept: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table down and return it read back."""
        df.write.option("compression", "zstd").parquet(f"{self.folder}/{name}")
        self.kept.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def keep_parts(self, parts: Iterable[DataFrame], name: str) -> DataFrame:
        """Write a table down part by part, so that only one part is shuffled at a time, and return it read back."""
        for part in parts:
            part.write.mode("append").option("compression", "zstd").parquet(f"{self.folder}/{name}")
        self.kept.add(name)
        return self.spark.read.schema(part.schema).parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        """Remove tables of this run that no later step reads."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self.kept.discard(name)

    def drop_all_but(self, *names: str) -> None:
        self.drop(*self.kept.difference(names))


def only_marked(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """The rows whose 64-bit hash in ``column`` is among the ``wanted`` ones, and a few others.

    To be used before a join, so that it shuffles little else. A bitmap of the wanted hashes
    goes to all tasks; it has at most 2**18 words of 64 bits, whatever the number of rows.
    """
    word, bit = F.shiftrightunsigned(column, 46), F.expr(f"shiftleft(1L, cast({column} & 63 as int))")
    bitmap = wanted.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    marked = rows.withColumn("_word", word).join(F.broadcast(bitmap), "_word")
    return marked.where(F.col("_bits").bitwiseAND(bit) != 0).select(rows.columns)
