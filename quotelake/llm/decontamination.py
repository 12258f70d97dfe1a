"""Find benchmark passages in training documents by their rarest words.

Each window of consecutive benchmark words is looked up by its rarest term over the training
documents, so common words are never followed up. Wherever a document holds that term, the
neighbouring words are compared in the text, which gives the longest run shared with the
benchmark item around it: the union of all windows that hold this term and match here.

Benchmarks are the query side. They are searched in blocks of at most ``BLOCK_WORDS`` words,
which bounds what is broadcast; the documents are read once for each block, and once for
the counts of terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import fresh_dir

BLOCK_WORDS = 200_000
STRETCH = 1000  # words of a text that are searched with their surroundings at a time
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """A text's words with their case: runs of ASCII letters, digits and non-ASCII characters."""
    return F.regexp_extract_all(F.coalesce(text.cast("string"), F.lit("")), F.lit(WORD), F.lit(0))


def _term(word: Column) -> Column:
    """The spelling by which words are looked up. Words that differ only in A-Z share it; comparing decides the rest."""
    return F.lower(word)


def _exact(words: Column) -> Column:
    return F.transform(words, lambda w: F.translate(w, UPPER, LOWER))


def _agreeing(mine: Column, theirs: Column) -> Column:
    """How many leading elements two lists share."""
    same = F.zip_with(mine, theirs, lambda a, b: F.coalesce(a == b, F.lit(False)))
    first = F.array_position(same, F.lit(False))
    return F.when(first == 0, F.size(same)).otherwise(first - 1).cast("int")


def item_positions(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """One row per benchmark word: item_id, its words, its position from 0 and its term."""
    listed = items.select(F.col(id_column).alias("item_id"), _exact(_words(F.col(text_column))).alias("item_words"))
    return (listed.select("item_id", "item_words", F.posexplode("item_words").alias("at", "word"))
            .withColumn("term", _term(F.col("word"))).drop("word"))


def term_counts(docs: DataFrame, terms: DataFrame, text_column: str = "text") -> DataFrame:
    """How often each of the terms occurs in the documents."""
    found = docs.select(F.explode(_words(F.col(text_column))).alias("word")).select(_term(F.col("word")).alias("term"))
    return found.join(F.broadcast(terms), "term").groupBy("term").count()


def rarest_positions(positions: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """The positions that are the rarest in some window of their item: every window holds at least one."""
    weighed = positions.join(counts, "term", "left").fillna(0, ["count"])
    whole = F.least(F.size("item_words"), F.lit(window))
    item = Window.partitionBy("item_id", "item_words").orderBy("at")
    # The window that starts here; near an item's end it would be incomplete.
    rarest = F.min(F.struct("count", "term", "at")).over(item.rowsBetween(0, window - 1))["at"]
    starts = weighed.withColumn("rarest", rarest).where(F.col("at") + whole <= F.size("item_words"))
    chosen = starts.select("item_id", "item_words", F.col("rarest").alias("at")).distinct()
    chosen = chosen.withColumn("exact", F.element_at("item_words", (F.col("at") + 1).cast("int")))
    return chosen.withColumn("term", _term(F.col("exact")))


def _stretches(words: Column, around: int) -> Column:
    """The list of words cut into stretches: where each begins, how many words before it come along, and its words.

    Every found word is carried with its own stretch only, so memory doesn't grow with a text's length.
    """
    def cut(first: Column) -> Column:
        lead = F.least(first, F.lit(around))
        return F.struct((first - lead).alias("base"), lead.alias("lead"), F.slice(words, first - lead + 1, lead + STRETCH + around).alias("near"))
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(STRETCH)), cut)


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return, for each document, its words inside benchmark passages and the items they come from.

    A passage is any ``window`` consecutive words of an item, or the whole item if that is
    shorter. Columns: doc_id, n_words, n_hit (words inside passages, each once), hits (runs as
    structs of first and last word position, from 0; they may overlap) and items (ids, distinct).
    One row per input row, repeated or not. Texts without words, null ones included, hit nothing and items without
    words are never found.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "benchmark-terms")
    item_positions(items).write.parquet(path)
    positions = spark.read.parquet(path)
    blocks = positions.count() // BLOCK_WORDS + 1
    counted = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"),
                          _words(F.col(text_column)).alias("words"))
    counted = counted.select("row", "doc_id", F.size("words").alias("n_words"), F.inline(_stretches(F.col("words"), window - 1)))
    found = None
    for block in range(blocks):
        own = positions.where(F.pmod(F.xxhash64("item_id", "item_words"), F.lit(blocks)) == block)
        counts = term_counts(docs, own.select("term").distinct(), text_column)
        anchors = rarest_positions(own, counts, window).select(
            "term", "exact", "item_id", F.least(F.size("item_words"), F.lit(window)).alias("needed"),
            F.reverse(F.slice("item_words", F.greatest(F.col("at") - window + 2, F.lit(1)),
                              F.least(F.col("at"), F.lit(window - 1)))).alias("left"),
            F.slice("item_words", F.col("at") + 2, window - 1).alias("right"))
        postings = counted.select("row", "doc_id", "n_words", "base", "lead", "near",
                                  F.posexplode_outer(F.slice("near", F.col("lead") + 1, STRETCH)).alias("own", "word"))
        postings = postings.withColumn("pos", F.col("lead") + F.col("own"))
        at = postings.join(F.broadcast(anchors), _term(F.col("word")) == F.col("term"), "left")
        at = at.where(F.col("term").isNotNull() | F.coalesce(F.col("own") == 0, F.lit(True)))
        before = F.reverse(F.slice("near", F.greatest(F.col("pos") - F.size("left") + 1, F.lit(1)),
                                   F.least(F.col("pos"), F.size("left"))))
        after = F.slice("near", F.col("pos") + 2, F.size("right"))
        runs = at.select("row", "doc_id", "n_words", "item_id", "needed", (F.col("base") + F.col("pos")).alias("pos"),
                         (F.translate("word", UPPER, LOWER) == F.col("exact")).alias("same"),
                         F.when(F.col("term").isNotNull(), _agreeing(_exact(before), F.col("left"))).alias("l"),
                         F.when(F.col("term").isNotNull(), _agreeing(_exact(after), F.col("right"))).alias("r"))
        hit = F.col("same") & (F.col("l") + F.col("r") + 1 >= F.col("needed"))
        runs = runs.select("row", "doc_id", "n_words", F.when(hit, F.col("item_id")).alias("item_id"), F.when(
            hit, F.struct((F.col("pos") - F.col("l")).alias("first"), (F.col("pos") + F.col("r")).alias("last"))).alias("run"))
        found = runs if found is None else found.union(runs)
    return (found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                                     F.collect_set("run").alias("hits"), F.collect_set("item_id").alias("items"))
            .withColumn("n_hit", F.size(F.array_distinct(F.flatten(F.transform(
                "hits", lambda h: F.sequence(h["first"], h["last"]))))))
            .select("doc_id", "n_words", "n_hit", "hits", "items"))


def find_near(docs: DataFrame, items: DataFrame, terms: int = 4, within: int = 30,
              id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Proximity matches: (doc_id, item_id, pos) where an item's ``terms`` rarest terms all lie within
    ``within`` words of an occurrence of the rarest one. Finds passages that were reworded or reordered.

    Terms that no document holds are passed over. An item of several terms needs two that occur,
    as a single one is near nothing.
    """
    positions = item_positions(items)
    counts = term_counts(docs, positions.select("term").distinct(), text_column)
    occurring = F.when(F.col("count").isNotNull(), F.struct("count", "term"))
    ranked = (positions.select("item_id", "term").distinct().join(counts, "term", "left")
              .groupBy("item_id").agg(F.slice(F.array_sort(F.collect_list(occurring)), 1, terms).alias("rare"), F.count("*").alias("all"))
              .where(F.size("rare") >= F.least(F.lit(min(terms, 2)), F.col("all")))
              .select("item_id", F.col("rare.term").alias("rare")).withColumn("term", F.col("rare")[0]))
    listed = docs.select(F.col(id_column).alias("doc_id"), _words(F.col(text_column)).alias("words"))
    at = listed.select("doc_id", "words", F.posexplode("words").alias("pos", "word"))
    near = F.transform(F.slice("words", F.greatest(F.col("pos") + 1 - within, F.lit(1)), 2 * within + 1), _term)
    return (at.join(F.broadcast(ranked), _term(F.col("word")) == F.col("term"))
            .where(F.size(F.array_except("rare", near)) == 0).select("doc_id", "item_id", "pos"))
