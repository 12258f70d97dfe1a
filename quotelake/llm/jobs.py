"""The operators applied to the tables of a data folder, one function per job.

Each takes ``(spark, data_dir)`` and reads whole tables: ``documents``, ``embeddings``,
``pages``, ``benchmark`` and ``labels``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.decontamination import find_passages
from quotelake.llm.language_id import identify_languages, learn_languages
from quotelake.llm.main_text import extract_main_text, fit_node_trees
from quotelake.llm.mixing import mix_sources, word_count
from quotelake.llm.near_copies import find_near_copies
from quotelake.llm.near_vectors import find_near_vectors
from quotelake.llm.quality import judge_quality, learn_quality
from quotelake.llm.repeated_text import find_repeated_text
from quotelake.llm.secret_scan import count_kind, find_secrets, learn_secrets, listed_spans
from quotelake.llm.sharding import assign_shards
from quotelake.llm.source_divergence import audit_sources
from quotelake.llm.token_files import token_digests, write_token_files
from quotelake.llm.vector_clusters import cluster_vectors, with_inertia
from quotelake.session import fresh_dir
from quotelake.sources.files import read_table


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards with equal numbers of rows."""
    placed = assign_shards(read_table(spark, data_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "moved")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words inside passages of ten benchmark words, and the items these come from."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def token_files(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files and return each document's place, length and checksum, read from them."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file,
                                           fresh_dir(spark, "token-files")))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents' sources mixed as evenly as at most two uses of a document allow."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs)
    return mixed.select("doc_id", "source", "mix_pass", "mix_order")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return find_near_copies(read_table(spark, data_dir, "documents"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings linked at a cosine of 0.9 or more, and the one kept of each linked group."""
    return find_near_vectors(read_table(spark, data_dir, "embeddings"), least=0.9)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them; ``held_out`` marks the others."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = docs.withColumn("held_out", held_out)
    found = identify_languages(docs.drop("lang"), learn_languages(docs.where(~F.col("held_out"))))
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt from the labelled ones; a host is a source, a path its texts in one language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = learn_quality(docs.join(labels, "doc_id"))
    return judge_quality(docs, model, F.col("source"), F.col("lang"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    found = extract_main_text(pages, fit_node_trees(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps after removing strings of 50 bytes that earlier documents hold."""
    found = find_repeated_text(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the wording of each source is from other sources of its language, and the terms that set it apart."""
    found = audit_sources(read_table(spark, data_dir, "documents"))
    return found.select("lang", "source", "part", "item", "value", "rank")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable embeddings in eight clusters, with each vector's squared distance to its centroid."""
    return with_inertia(*cluster_vectors(read_table(spark, data_dir, "embeddings")))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document, by patterns and by a network trained on what these find."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, learn_secrets(docs))
    return found.select("doc_id", *[count_kind(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(listed_spans(by_pattern_only=True).cast("binary"), 256).alias("base_sha256"),
                        listed_spans(by_pattern_only=False).alias("spans"))
