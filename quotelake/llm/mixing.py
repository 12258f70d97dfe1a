"""Mix sources towards target weights by temperature, as whole passes over permuted blocks.

A source's share of all tokens, raised to an exponent between 0 (all sources equal) and 1
(as they are) and normalised, is its weight in the mixture. Bisection finds the smallest
exponent, that is the most even mixture, in which no source is repeated more than
``max_repeats`` times as often as the least repeated one; with ``target_entropy``, the one
whose weights have that entropy.

The mixture is as large as it takes to use every source at least once in full, so no
document is dropped. Larger budgets are met with further passes: each source is cut into a
fixed number of blocks, each pass runs through them in an order of its own, and the last
pass ends at the block that meets the budget. Only sums per source and block are gathered,
and a source that holds most rows is joined block by block.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import fresh_dir

BLOCKS = 256
ADDED = ["mix_pass", "mix_order"]


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text.cast("string"), F.lit("")), F.lit(r"\S+")).cast("long")


def _source(column: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("null"))


def _block(seed: int, id_column: str, text_column: str) -> Column:
    key = F.coalesce(F.col(id_column).cast("string"), F.col(text_column).cast("string"))
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(BLOCKS)).cast("int")


def _turn(seed: int) -> Column:
    """Where a block comes in a pass."""
    return F.xxhash64(F.lit(seed), "block", "mix_pass")


def _order(id_column: str) -> Column:
    """A document's place in the mixture: its block's place, spread over the block's width."""
    spread = F.pmod(F.xxhash64(F.col(id_column), "mix_pass"), F.lit(1 << 20)) / float(1 << 20) - 0.5
    return F.least(F.greatest(F.col("place") + spread / (BLOCKS * F.col("repeats")), F.lit(0.0)), F.lit(1.0))


def mixture_stats(shares: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """For each exponent: (entropy of the weights in nats, repeats of the most against the least repeated source)."""
    columns = []
    for i, exponent in enumerate(exponents):
        w = F.pow("share", F.lit(exponent))
        columns += [F.sum(w).alias(f"z{i}"), F.sum(w * F.log(w)).alias(f"s{i}"),
                    F.min(w / F.col("share")).alias(f"low{i}"), F.max(w / F.col("share")).alias(f"high{i}")]
    r = shares.where("share > 0").agg(*columns).first()
    return [(math.log(r[f"z{i}"]) - r[f"s{i}"] / r[f"z{i}"], r[f"high{i}"] / r[f"low{i}"]) if r[f"z{i}"] else (0.0, 1.0)
            for i in range(len(exponents))]


def find_exponent(shares: DataFrame, max_repeats: float, target_entropy: float | None = None) -> float:
    """Narrow the exponent down to 1/16**4, sixteen parts in each pass over the shares."""
    low, high = 0.0, 1.0
    for _ in range(4):
        trials = [low + (high - low) * i / 16 for i in range(17)]
        # Entropy and repeats both fall as the exponent rises.
        fits = [entropy <= target_entropy if target_entropy is not None else repeats <= max_repeats
                for entropy, repeats in mixture_stats(shares, trials)]
        first = fits.index(True) if True in fits else 16
        if first == 0:
            return low
        low, high = trials[first - 1], trials[first]
    return high


def mix_sources(docs: DataFrame, max_repeats: float = 2.0, target_entropy: float | None = None, seed: int = 0,
                source_column: str = "source", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return the mixture: the input's columns, ``mix_pass`` and ``mix_order``, one row per use of a document.

    ``mix_pass`` counts the uses of a document from 0. Sorted by ``mix_order`` (0 to 1), the
    sources alternate at their weights. A null source counts as a source of its own; sources
    without tokens are used once. Repeated rows stay. An empty table gives no rows. Input
    columns that have the names of the new ones are replaced.
    """
    if max_repeats < 1:
        raise ValueError("max_repeats must be at least 1")
    spark = docs.sparkSession
    docs = docs.drop(*ADDED)
    source, block = _source(source_column), _block(seed, id_column, text_column)

    path = fresh_dir(spark, "mixing")
    (docs.groupBy(source.alias("of"), block.alias("block")).agg(F.sum(word_count(F.col(text_column))).alias("tokens"))
     .write.parquet(path))
    blocks = spark.read.schema("of string, block int, tokens long").parquet(path)
    sources = blocks.groupBy("of").agg(F.sum("tokens").alias("in_source"))
    total = sources.agg(F.sum("in_source")).first()[0] or 1
    shares = sources.withColumn("share", F.col("in_source") / F.lit(float(total)))
    exponent = find_exponent(shares, max_repeats, target_entropy)
    repeats = F.pow("share", F.lit(exponent - 1))
    least = shares.where("share > 0").agg(F.min(repeats)).first()[0] or 1.0
    budgets = shares.select("of", "in_source", F.when(F.col("share") > 0, repeats / least).otherwise(1.0).alias("repeats"))

    passes = F.sequence(F.lit(0), F.ceil(F.round("repeats", 9)).cast("int") - 1)
    in_pass = Window.partitionBy("of", "mix_pass").orderBy(_turn(seed), "block")
    before = F.coalesce(F.sum("tokens").over(in_pass.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    uses = (blocks.join(budgets, "of").withColumn("mix_pass", F.explode(passes))
            .withColumn("done", (before + F.col("tokens") / 2) / F.greatest("in_source", F.lit(1)) + F.col("mix_pass"))
            .where((F.col("mix_pass") == 0) | (F.col("done") <= F.col("repeats")))
            .select("of", "block", "mix_pass", (F.col("done") / F.col("repeats")).alias("place"), "repeats"))
    keyed = docs.select(F.struct("*").alias("doc"), source.alias("of"), block.alias("block"))
    return keyed.join(uses, ["of", "block"]).select("doc.*", "mix_pass", _order(f"doc.{id_column}").alias("mix_order"))


def restore_order(mixed: DataFrame, seed: int = 0, source_column: str = "source", id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Add ``mix_pass`` and ``mix_order`` to a mixture that was stored without them.

    Equal rows are the uses of one document. Within a source the order is that of
    ``mix_sources`` with the same seed; each source is spread evenly over the whole mixture.
    """
    spark, path = mixed.sparkSession, fresh_dir(mixed.sparkSession, "mixture-order")
    mixed = mixed.drop(*ADDED)
    keyed = mixed.select(F.struct("*").alias("doc"), _source(source_column).alias("of"), _block(seed, id_column, text_column).alias("block"),
                         F.col(id_column).alias("id"), F.xxhash64(F.col(text_column)).alias("text_hash"))
    document = ["of", "block", "id", "text_hash"]
    (keyed.select(*document, word_count(F.col(f"doc.{text_column}")).alias("tokens"))
     .groupBy(*document).agg(F.first("tokens").alias("tokens"), F.count("*").cast("int").alias("uses"))
     .select("of", "block", "tokens", F.explode(F.sequence(F.lit(0), F.col("uses") - 1)).alias("mix_pass"))
     .groupBy("of", "block", "mix_pass").agg(F.sum("tokens").alias("tokens")).write.parquet(path))
    blocks = spark.read.schema("of string, block int, mix_pass int, tokens long").parquet(path)

    source = Window.partitionBy("of")  # over blocks, not documents
    before = source.orderBy("mix_pass", _turn(seed), "block").rowsBetween(Window.unboundedPreceding, -1)
    total = F.greatest(F.sum("tokens").over(source), F.lit(1))
    once = F.greatest(F.sum(F.when(F.col("mix_pass") == 0, F.col("tokens"))).over(source), F.lit(1))
    places = blocks.select("of", "block", "mix_pass", (total / once).alias("repeats"),
                           ((F.coalesce(F.sum("tokens").over(before), F.lit(0)) + F.col("tokens") / 2) / total).alias("place"))
    use = F.row_number().over(Window.partitionBy(*document).orderBy("text_hash")) - 1
    return (keyed.withColumn("mix_pass", use).join(F.broadcast(places), ["of", "block", "mix_pass"])
            .select("doc.*", "mix_pass", _order(f"doc.{id_column}").alias("mix_order")))
