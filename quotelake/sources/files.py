"""File sources: Parquet tables, CSV with headers, positional text, JSON lines and number files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.functions.numeric import is_integer_text, is_number_text
from quotelake.operators.filters import drop_headers
from quotelake.functions.text import split_tokens, strip_ws
from quotelake.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``, with its declared schema when known."""
    reader = spark.read
    schema = schema or TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any storage Spark can read."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hadoop) and fs.getFileStatus(hadoop).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` as a stream of its files, new ones as they land, ``files_per_batch`` at a time."""
    reader, path = spark.readStream.schema(TABLES[name]), f"{data_dir.rstrip('/')}/{name}.parquet"
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None) -> DataFrame:
    """CSV with a header row. A declared schema is used when given; otherwise types are inferred (an extra pass)."""
    reader = spark.read.option("header", True).option("mode", "FAILFAST")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_fields(spark: SparkSession, path: str | list[str], fields: dict[int, tuple[str, str]],
                header: str | None = None, sep: str = ",") -> DataFrame:
    """Pick fields by position from delimited text lines: ``{index: (name, type)}``.

    Each line is split on ``sep`` with no quote handling, each picked field trimmed and
    cast. Lines equal to ``header`` are dropped wherever they occur. A missing field is NULL.
    """
    lines = spark.read.text(path)
    if header is not None:
        lines = drop_headers(lines, "value", header)
    parts = F.split(F.col("value"), F.lit(sep), -1)
    cols = []
    for index, (name, dtype) in sorted(fields.items()):
        raw = F.get(parts, index)
        cols.append((strip_ws(raw) if dtype != "string" else raw).cast(dtype).alias(name))
    return lines.select(*cols)


def read_ticks(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """JSON lines of trades; ``PRICE`` may be a number or a numeric string, other keys are ignored."""
    raw = spark.read.schema("TICK string, PRICE string").json(path)
    return raw.select(F.col("TICK").alias("ticker"), strip_ws("PRICE").try_cast("double").alias("price"))


def read_tokens(spark: SparkSession, path: str | list[str], dtype: str = "bigint") -> DataFrame:
    """One row per token of text files whose tokens are separated by spaces or tabs."""
    lines = spark.read.text(path)
    token = F.col("token")
    integral = dtype in ("tinyint", "smallint", "int", "bigint")
    value = F.when(is_integer_text(token), token.try_cast(dtype)) if integral else \
        F.when(is_number_text(token), token.try_cast(dtype))
    return lines.select(F.explode(split_tokens("value")).alias("token")).select(value.alias("value"))


def read_delimited(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Integers of comma-terminated number files, with the file each came from.

    The files are read with the comma as line separator, so a file is streamed value by
    value and a single long line never has to fit in memory. Empty pieces (such as a
    trailing line break) are dropped.
    """
    raw = spark.read.option("lineSep", ",").text(path)
    token = strip_ws("value")
    return (raw.select(token.alias("token"), F.col("_metadata.file_path").alias("file_path"))
            .where(F.col("token") != "")
            .select(F.when(is_integer_text("token"), F.col("token").try_cast("bigint")).alias("value"), "file_path"))
