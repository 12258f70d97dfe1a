"""How the wording of each source departs from other sources and from its language as a whole.

Every source and every language gives each kept term of the language a smoothed share of its
words, in billionths. Two sources are as far apart as the sum of the differences of their
shares. The terms that set a source apart are those it uses more than its language does. All
shares and sums are whole numbers, so results do not depend on how the work was split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.executors import ship_by_value
from quotelake.llm.byte_arrays import text_slices
from quotelake.llm.packed_terms import count_terms
from quotelake.session import fresh_dir

ship_by_value(__name__)

SCALE = 1_000_000_000
COUNTS = "lang string, source string, term string, n long, docs long"
TILE = 256  # sources compared at a time
BLOCK = 1024  # terms of a language compared at a time, about
SLICE = 4 << 20  # bytes of text counted at a time; a longer text is counted on its own


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang, source = batch.column(0).dictionary_encode(), batch.column(1).dictionary_encode()
        codes = np.asarray(lang.indices, np.int64) * len(source.dictionary) + np.asarray(source.indices, np.int64)
        _, sample, group = np.unique(codes, return_index=True, return_inverse=True)
        for first, after, data, offsets in text_slices(batch.column(2), SLICE):
            for terms, found, n, docs in count_terms(data, offsets, group[first:after]):
                rows = pa.array(sample[found])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(terms.tolist(), pa.binary()).cast(pa.string()),
                     pa.array(n, pa.int64()), pa.array(docs, pa.int64())], ["lang", "source", "term", "n", "docs"])


def _share(count: Column, total: Column) -> Column:
    """1 + floor(SCALE * (count + prior) / total), both counts with their priors; exact for any count."""
    scaled = count.cast("decimal(28,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.when(total > 0, ((scaled - scaled % total) / total).cast("long") + 1).otherwise(F.lit(1).cast("long"))


def _compare_tile(table: pa.Table) -> pa.Table:
    """Sums of differences between the sources of one tile pair over one block of terms.

    Rows without a term give a source's share of terms it lacks (``p``) and the number of terms
    of the language where the block is the first, so that terms no source of the tile has count too.
    """
    term = table.column("term").combine_chunks().dictionary_encode()
    number, p = (np.asarray(table.column(c), np.int64) for c in ("source_no", "p"))
    seen = np.asarray(term.is_valid())
    order = np.flatnonzero(~seen)
    order = order[np.argsort(number[order])]
    sources, base = number[order], p[order]
    lang, low, high = (table.column(c)[0].as_py() for c in ("lang", "tile", "other_tile"))
    rest = int(table.column("n_terms")[int(order[0])].as_py()) - len(term.dictionary)
    shares = np.repeat(base[:, None], len(term.dictionary), axis=1)
    shares[np.searchsorted(sources, number[seen]), np.asarray(term.indices.drop_null(), np.int64)] = p[seen]
    left, right = np.flatnonzero(sources // TILE == low), np.flatnonzero(sources // TILE == high)
    sums = np.stack([np.abs(shares[right] - shares[a]).sum(axis=1) + np.abs(base[right] - base[a]) * rest for a in left])
    one, two = np.repeat(sources[left], len(right)), np.tile(sources[right], len(left))
    value, apart = sums.ravel(), one != two
    one, two, value = one[apart], two[apart], value[apart]
    if low != high:
        one, two, value = np.concatenate((one, two)), np.concatenate((two, one)), np.concatenate((value, value))
    return pa.table({"lang": pa.array([lang] * len(one), pa.string()), "source_no": one, "other_no": two, "value": value})


def _pair_sums(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source_no, other_no, value) for all pairs of sources of a language.

    Sources are compared in tiles and terms in blocks, so a task holds a bounded piece of the
    table of shares. The sum over a language's blocks leaves every term counted once: the first
    block adds the terms it does not see, the others take off those they do see.
    """
    tiles = F.ceil(F.col("n_sources") / TILE).cast("int")
    own = F.floor(F.col("source_no") / TILE).cast("int")
    blocks = F.greatest(F.ceil(F.col("n_terms") / BLOCK), F.lit(1)).cast("int")
    meet = F.explode(F.transform(F.sequence(F.lit(0), tiles - 1), lambda t: F.struct(
        F.least(t, own).alias("tile"), F.greatest(t, own).alias("other_tile")))).alias("m")
    columns = ["lang", "block", "source_no", "term", "p", "n_terms"]
    seen = shares.select("*", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"))
    bases = groups.select("*", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.lit(None).cast("string").alias("term"),
                          F.col("base").alias("p"))
    bases = bases.withColumn("n_terms", F.when(F.col("block") == 0, F.col("n_terms")).otherwise(0))
    rows = seen.select(*columns, meet).unionByName(bases.select(*columns, meet))
    found = rows.select(*columns, "m.*").groupBy("lang", "block", "tile", "other_tile").applyInArrow(
        _compare_tile, "lang string, source_no long, other_no long, value long")
    return found.groupBy("lang", "source_no", "other_no").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_docs: int = 30, prior: int = 5, top: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the ``top`` terms that set each source apart.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as empty, and other columns are
    ignored. Terms are runs of ASCII letters (in lower case) and of all other characters beyond
    ASCII; a language keeps those that ``least_docs`` of its documents hold. Returns ``lang``,
    ``source``, ``part`` (``pair`` or ``term``), ``item`` (the other source or the term),
    ``value`` and ``rank``. Every source of a language is compared with every other, whatever
    it holds; without kept terms all distances are 0. An empty table gives no rows. Repeated
    rows count as often as they occur.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "source-divergence")
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = docs.mapInArrow(_count_batches, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts.write.parquet(f"{folder}/counts")
    counts = spark.read.schema(COUNTS).parquet(f"{folder}/counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("d"), F.sum("n").alias("lang_n")).where(F.col("d") >= least_docs)
    counts.drop("docs").join(kept.drop("d"), ["lang", "term"]).write.parquet(f"{folder}/kept")
    kept_counts = spark.read.schema("lang string, term string, source string, n long, lang_n long").parquet(f"{folder}/kept")

    in_lang = kept_counts.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"), F.sum("n").alias("lang_total"))
    in_source = kept_counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct()
    w = Window.partitionBy("lang")
    groups = sources.join(in_source, ["lang", "source"], "left").join(in_lang, "lang", "left").na.fill(0)
    groups = groups.select("*", (F.row_number().over(w.orderBy("source")) - 1).cast("long").alias("source_no"),
                           F.count(F.lit(1)).over(w).alias("n_sources"))

    def smoothed(total: str) -> Column:
        return F.col(total).cast("decimal(20,0)") + F.col("n_terms") * prior

    groups.withColumn("base", _share(F.lit(prior), smoothed("total"))).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    shares = kept_counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "source_no", "n_sources", "n_terms", _share(F.col("n") + prior, smoothed("total")).alias("p"),
        _share(F.col("lang_n") + prior, smoothed("lang_total")).alias("q"))

    names = groups.select("lang", "source_no", "source")
    pairs = (_pair_sums(shares.drop("source", "q"), groups).join(names, ["lang", "source_no"])
             .join(names.select("lang", F.col("source_no").alias("other_no"), F.col("source").alias("item")), ["lang", "other_no"])
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                         (F.col("p") - F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top))
