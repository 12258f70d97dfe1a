"""Turn a table of documents into token files for training, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes it to the
shared folder and hands what it reads back to the next. All but the last return the columns
of ``documents``:

1. languages: drops texts that fit no language known from the labelled rows;
2. near copies: keeps the document with the smallest id of each group;
3. benchmark passages: drops documents that hold words of a benchmark passage;
4. source mixture: repeats documents of small sources, for a more even mixture;
5. token files: writes the token ids in mixed order and returns each document's place in the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.decontamination import find_passages
from quotelake.llm.language_id import identify_languages, learn_languages
from quotelake.llm.mixing import mix_sources, restore_order
from quotelake.llm.near_copies import find_near_copies
from quotelake.llm.scratch import Steps, free_shuffles
from quotelake.llm.token_files import token_digests, write_token_files
from quotelake.session import fresh_dir
from quotelake.sources.files import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    judged = identify_languages(docs, learn_languages(docs))
    return judged.where("lang_accepted").select(docs.columns)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Add ``_key``: the id or, where it is null or not unique, a number above the ids, made of id and text."""
    key = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(2**62)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("_repeated"))
    if repeated.isEmpty():
        return docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), key))
    unique = F.col("doc_id").isNotNull() & F.col("_repeated").isNull()
    return docs.join(repeated, "doc_id", "left").select(*docs.columns, F.when(unique, F.col("doc_id").cast("long")).otherwise(key).alias("_key"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group: the smallest id, those that are null or not unique last. Equal rows are copies."""
    keyed = with_row_keys(docs)
    groups = find_near_copies(keyed, id_column="_key").withColumnRenamed("doc_id", "_key")
    dropped = groups.where("_key <> component_id").select("_key").distinct()
    left = keyed.join(dropped, "_key", "left_anti")
    repeated = groups.where("_key = component_id").groupBy("_key").count().where("count > 1").select("_key")
    once = left.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
    return left.join(repeated, "_key", "left_anti").select(docs.columns).union(once.select(docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts decide, not ids, which may be null or repeated."""
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    found = find_passages(keyed, read_table(spark, data_dir, "benchmark"), id_column="_text")
    hit = found.where("n_hit > 0").select(F.col("doc_id").alias("_text")).distinct()
    return keyed.join(hit, "_text", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mix_sources(docs).select(docs.columns)


@free_shuffles
def keep_in_order(docs: DataFrame) -> DataFrame:
    """Ids, texts and places of a mixture, written down so that the shuffle behind them is gone before the next one."""
    return Steps(docs.sparkSession, "corpus-order").keep(restore_order(docs).select("doc_id", "text", "mix_order"), "placed")


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(keep_in_order(docs), tokenizer_file, fresh_dir(spark, "corpus-tokens"), order=["mix_order"])
    return token_digests(files)


STAGES = [("languages", keep_known_languages), ("near copies", keep_one_of_near_copies),
          ("benchmark passages", drop_benchmark_passages), ("source mixture", mix), ("token files", write_tokens)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = read_table(spark, data_dir, "documents"), fresh_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        done = stage(spark, docs, data_dir)
        done.write.parquet(f"{folder}/{i}")
        docs = spark.read.schema(done.schema).parquet(f"{folder}/{i}")
    return docs
