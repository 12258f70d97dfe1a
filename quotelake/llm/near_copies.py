"""Link documents whose sets of word shingles are similar: a Jaccard join over the rarest shingles of each set.

1. Every text becomes its set of distinct shingles, as 61-bit hashes in one order for all
   documents: rare shingles first, those of widely shared passages last.
2. Two sets of the wanted similarity share at least one shingle of their prefixes, so each
   prefix shingle that several sets have is an inverted list of candidates. Lists, whole sets
   and pairs are made in slices, one after another, so that their shuffles never fill the
   disks together.
3. Lists that share a member chosen by hash are one group, so that the many lists of a group of
   near copies are searched once. Tasks compare the members of groups in blocks of bounded size:
   rare shingles come first, so the place of a first common shingle limits how many can follow,
   and sketches of a few bits per shingle limit it further. What a block returns doesn't grow
   with its pairs but with its members: the closest pairs that connect all that may be similar.
4. These pairs are compared in full. Then the groups are searched again for pairs that may be
   similar and are not connected yet, which are few, and these are compared too. So no link
   between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.executors import ship_by_value
from quotelake.llm.byte_arrays import Hashes, flat_ranges, lower_ascii, spaced_words, text_slices
from quotelake.llm.components import connected_components
from quotelake.llm.scratch import Steps, free_shuffles, only_marked

ship_by_value(__name__)

COMMON_KEPT = 1 << 16  # shingles whose order is adjusted; which ones only affects speed
BLOCK = 1024  # members of a group that are compared with as many others at a time
SLICES = 4  # a shuffle takes this fraction of the disk it would take in one piece
SKETCH = 1024  # bits at least; more only make the comparison of sketches rule out more pairs
ROWS = "doc_id long, text_hash long, n_shingles long, set_id long, shingles array<long>, sketch array<long>"


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all shingles, index of each text's first and the total). Shorter texts are one shingle."""
    data = lower_ascii(data)
    starts, ends, first = spaced_words(data, offsets)
    words = np.diff(first)
    counts = np.where(words >= width, words - width + 1, np.minimum(words, 1))
    at = np.concatenate(([0], np.cumsum(counts)))
    begins = np.repeat(first[:-1] - at[:-1], counts) + np.arange(at[-1])
    hashes = Hashes(Hashes(data).spans(starts, ends)).spans(begins, np.minimum(begins + width, np.repeat(first[1:], counts)))
    return hashes >> np.uint64(3), at


def common_shingles(texts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of the corpus and how common each is, from 1 to 3."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                values, counts = np.unique(shingle_hashes(data, offsets, width)[0], return_counts=True)
                often = counts >= 4
                yield pa.RecordBatch.from_arrays([pa.array(values[often].astype(np.int64)), pa.array(counts[often])], ["h", "n"])

    top = (texts.mapInArrow(count, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "h").limit(COMMON_KEPT).toPandas())
    top = top.sort_values("h")
    return top["h"].to_numpy(np.uint64), (1 + (top["n"] >= 64) + (top["n"] >= 1024)).to_numpy(np.uint64)


def parity_sketch(own: np.ndarray) -> np.ndarray:
    """Whether each of a power of two of classes of shingles, two to four for each, has an odd number of members.

    Two sets differ in at least as many shingles as their sketches of one length do in bits.
    """
    classes = max(SKETCH, 1 << (2 * len(own) - 1).bit_length())
    odd = np.bincount((own % np.uint64(classes)).astype(np.int64), minlength=classes) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def differing_bits(one: Column, two: Column) -> Column:
    """In how many bits two sketches differ, the longer one folded to the length of the other; it is at most twice as long."""
    def fold(own: Column, other: Column) -> Column:
        half = F.size(other)
        return F.when(F.size(own) > half, F.zip_with(F.slice(own, F.lit(1), half), F.slice(own, half + 1, half),
                                                     lambda x, y: x.bitwiseXOR(y))).otherwise(own)
    return F.aggregate(F.zip_with(fold(one, two), fold(two, one), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)


def shingle_sets(docs: DataFrame, width: int, common: tuple[np.ndarray, np.ndarray], percent: int | None = None) -> DataFrame:
    """One row per document (id, text_hash, text): its set's size, id (equal for equal sets) and ordered shingles.

    With ``percent``, only the prefix that sets of this similarity must share a shingle of.
    The shingles and their sketch are null where the same task has already given them for another document.
    """
    known, levels = common

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for a, b, data, offsets in text_slices(batch.column(2)):
                hashes, at = shingle_hashes(data, offsets, width)
                if len(known):
                    near = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    hashes |= np.where(known[near] == hashes, levels[near], np.uint64(0)) << np.uint64(61)
                sets, ids, sizes, sketches = [], [], [], []
                for i, j in zip(at[:-1], at[1:]):
                    own = np.unique(hashes[i:j])
                    n = len(own)
                    key = int(Hashes(own).spans(np.array([0]), np.array([n]))[0] >> np.uint64(1)) if n else None
                    ids.append(key)
                    sizes.append(n)
                    part = own if percent is None else own[:n + 1 + -n * percent // 100]
                    known_set = key is None or key in seen
                    sets.append(None if known_set else part.astype(np.int64))
                    sketches.append(None if known_set else parity_sketch(own))
                    seen.add(key)
                flat = [s for s in sets if s is not None]
                ends = np.cumsum([0] + [0 if s is None else len(s) for s in sets]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(flat) if flat else np.empty(0, np.int64)),
                                                 mask=pa.array([s is None for s in sets]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), pa.array(sizes, pa.int64()),
                     pa.array(ids, pa.int64()), lists, pa.array(sketches, pa.list_(pa.int64()))],
                    ["doc_id", "text_hash", "n_shingles", "set_id", "shingles", "sketch"])

    return docs.mapInArrow(make, ROWS)


def _shared(keys: DataFrame) -> DataFrame:
    """Only the rows whose key another set has too; of a set's repeated rows, one.

    Rows are sorted by key and passed on in one stream, so a key that very many sets have takes no memory.
    """
    def keep_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, joined = None, False  # the last row so far, and whether the one before has its key
        for batch in filter(len, batches):
            key, of = batch["key"].to_numpy(), batch["set_id"].to_numpy()
            before = (key[0], None) if last is None else (last["key"][0].as_py(), last["set_id"][0].as_py())
            new = np.concatenate(([(key[0], of[0]) != before], (key[1:] != key[:-1]) | (of[1:] != of[:-1])))
            batch, key = batch.filter(pa.array(new)), key[new]
            if not len(key):
                continue
            follows = np.concatenate(([last is not None and before[0] == key[0]], key[1:] == key[:-1]))
            if last is not None and (joined or follows[0]):
                yield last
            yield batch.slice(0, len(key) - 1).filter(pa.array(follows[:-1] | follows[1:]))
            last, joined = batch.slice(len(key) - 1), follows[-1]
        if joined:
            yield last

    return keys.repartition("key").sortWithinPartitions("key", "set_id").mapInArrow(keep_runs, keys.schema)


def groups_of_lists(lists: DataFrame) -> DataFrame:
    """One group for all lists with the same chosen member. No pair is lost, as ``most`` is the largest."""
    chosen = lists.groupBy("key").agg(F.min_by("set_id", F.xxhash64("set_id", F.lit("chosen"))).alias("of"))
    return lists.join(chosen, "key").groupBy("of", "set_id", "n_shingles").agg(F.max("most").alias("most"))


def in_blocks(groups: DataFrame) -> DataFrame:
    """Deal each group to blocks: any two members meet in one, on different sides or both on side 0."""
    size = groups.groupBy("of").agg(F.floor(F.count(F.lit(1)) / BLOCK).cast("int").alias("last"))
    own = F.pmod(F.xxhash64("set_id", F.lit("part")), F.col("last") + 1).cast("int")
    dealt = groups.join(size, "of").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
    return dealt.select(F.xxhash64("of", F.least("own", "other"), F.greatest("own", "other")).alias("block"),
                        F.signum(F.col("own") - F.col("other")).cast("int").alias("side"), "set_id", "n_shingles", "most")


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by block, in tables of a few thousand that split no block."""
    held = []
    for batch in filter(len, batches):
        held.append(batch)
        rows = pa.Table.from_batches(held)
        last = int(np.searchsorted(rows["block"].to_numpy(), rows["block"][-1].as_py()))
        if last >= BLOCK:
            yield rows.slice(0, last)
            held = rows.slice(last).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def pairs_in_blocks(rows: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows of a block and different components that may be similar, and their differing bits per shingle."""
    block, side, n, most, component = (rows[c].to_numpy() for c in ("block", "side", "n_shingles", "most", "component"))
    sketches = rows["sketch"].combine_chunks()
    words, flat = np.diff(sketches.offsets.to_numpy()), sketches.flatten().to_numpy().view(np.uint64)
    first = np.cumsum(words) - words
    after = np.searchsorted(block, block, "right")
    partners = after - np.arange(len(block)) - 1
    before = np.concatenate(([0], np.cumsum(partners)))
    found, a = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))], 0
    while a < len(block):
        b = max(a + 1, int(np.searchsorted(before, before[a] + (1 << 20), "right")) - 1)
        i, j = np.repeat(np.arange(a, b), partners[a:b]), flat_ranges(np.arange(a, b) + 1, partners[a:b])
        able = ((side[i] != side[j]) | (side[i] == 0)) & (component[i] != component[j])
        able &= np.minimum(most[i], most[j]) * (100 + percent) >= (n[i] + n[j]) * percent
        i, j = i[able], j[able]
        width = np.minimum(words[i], words[j])
        for w in np.unique(width):
            of_width = np.flatnonzero(width == w)
            used = np.unique(np.concatenate((i[of_width], j[of_width])))
            folded = np.stack([np.bitwise_xor.reduce(flat[first[k]:first[k] + words[k]].reshape(-1, w)) for k in used])
            for c in range(0, len(of_width), max(1, (1 << 20) // w)):
                k = of_width[c:c + max(1, (1 << 20) // w)]
                x, y = i[k], j[k]
                gap = np.bitwise_count(folded[np.searchsorted(used, x)] ^ folded[np.searchsorted(used, y)]).sum(1, dtype=np.int64)
                size = n[x] + n[y]
                near = (size - gap) * (100 + percent) >= 2 * percent * size
                found.append((x[near], y[near], gap[near] / size[near]))
        a = b
    return tuple(np.concatenate(c) for c in zip(*found))


def closest_connecting(i: np.ndarray, j: np.ndarray, gap: np.ndarray, n: int) -> np.ndarray:
    """Which of the pairs connect all that the pairs connect, the closest first: fewer than ``n``, the number of rows."""
    left = np.argsort(gap, kind="stable")
    root, chosen = np.arange(n), [np.empty(0, np.int64)]
    while len(left := left[root[i[left]] != root[j[left]]]):
        ends = np.stack((root[i[left]], root[j[left]]), axis=1).ravel()
        closest = left[np.unique(np.unique(ends, return_index=True)[1] // 2)]  # of each tree, to another one
        chosen.append(closest)
        x, y = root[i[closest]], root[j[closest]]
        while (root[x] != root[y]).any():
            low = np.minimum(root[x], root[y])
            np.minimum.at(root, x, low)
            np.minimum.at(root, y, low)
        while (root[root] != root).any():
            root = root[root]
    return np.concatenate(chosen)


def slices(rows: DataFrame, column: str) -> Iterator[DataFrame]:
    """The rows in ``SLICES`` parts by ``column``; equal values stay together."""
    for i in range(SLICES):
        yield rows.where(F.pmod(F.xxhash64(column, F.lit("slice")), F.lit(SLICES)) == i)


@free_shuffles
def find_near_copies(docs: DataFrame, percent: int = 80, width: int = 5,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (doc_id, n_shingles, component_id), one row per input row.

    Two documents link when their sets' intersection is at least ``percent`` % of their union.
    ``component_id`` is the smallest id reachable by links, the document's own included. Words
    are split at ASCII white space and compared with A-Z lowered. Texts with fewer than ``width`` words are one
    shingle; texts without words, null ones included, link with nothing. Repeated rows with
    words have equal sets, so they link. A null id takes part in links and gets the smallest
    non-null id of its component, or null.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must lie between 50 and 100")
    steps = Steps(docs.sparkSession, "near-copies")
    keep = steps.keep

    text = F.col(text_column).cast("string")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    common = common_shingles(texts.select("text"), width)
    rows = keep(shingle_sets(texts, width, common, percent), "rows")
    sets = rows.where("shingles is not null")

    # Inverted lists of prefix shingles. ``most``: how many shingles can be common if this is the first common one.
    prefixes = (sets.select("set_id", "n_shingles", F.posexplode("shingles").alias("at", "key"))
                .select("key", "set_id", "n_shingles", (F.col("n_shingles") - F.col("at")).alias("most")))
    lists = steps.keep_parts((_shared(part) for part in slices(prefixes, "key")), "lists")
    groups = keep(groups_of_lists(lists), "groups")
    steps.drop("lists")

    def full_sets(wanted: DataFrame) -> Iterator[DataFrame]:
        """The whole sets of the wanted ids and a few others, made again from one text each."""
        one = rows.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("text_hash").alias("text_hash"))
        for part in slices(one, "text_hash"):
            own = only_marked(texts, part, "text_hash").select("id", "text_hash", "text")
            yield (shingle_sets(own, width, common).where("shingles is not null").select("set_id", "shingles")
                   .join(part.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"]))

    sketches = sets.groupBy("set_id", "n_shingles").agg(F.first("sketch").alias("sketch"))
    found = compare_groups(groups, sketches, full_sets, percent, steps)
    of_set = connected_components(found).withColumnRenamed("vertex", "set_id")
    members = keep(rows.select("doc_id", "n_shingles", "set_id"), "members")
    steps.drop_all_but("members")  # the result is read later, so only what it needs stays
    grouped = members.join(of_set, "set_id", "left")
    group = F.coalesce("component", "set_id")
    smallest = grouped.where("set_id is not null").groupBy(group.alias("group")).agg(F.min("doc_id").alias("smallest"))
    return (grouped.withColumn("group", group).join(smallest, "group", "left")
            .select("doc_id", "n_shingles", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id")))


def compare_groups(groups: DataFrame, sketches: DataFrame, full_sets, percent: int, steps: Steps) -> DataFrame:
    """Links (a, b) between sets that connect all sets of the wanted similarity that share a group."""
    keep = steps.keep

    def similar(pairs: DataFrame, name: str) -> DataFrame:
        full = steps.keep_parts(full_sets(pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()), f"{name}-sets")
        a = full.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a"))
        b = full.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
        both = F.size(F.array_intersect("of_a", "of_b"))
        found = keep(pairs.join(a, "a").join(b, "b")
                     .where(both * 100 >= (F.size("of_a") + F.size("of_b") - both) * percent).select("a", "b"), name)
        steps.drop(f"{name}-sets")
        return found

    def possible(members: DataFrame, connecting: bool) -> DataFrame:
        """Pairs (a, b), a below b, that may be similar: all between components or, if ``connecting``, the closest that connect as much."""
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in whole_blocks(batches):
                i, j, gap = pairs_in_blocks(rows, percent)
                if connecting:
                    chosen = closest_connecting(i, j, gap, len(rows))
                    i, j = i[chosen], j[chosen]
                of, block = rows["set_id"].to_numpy(), rows["block"].to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.minimum(of[i], of[j]), np.maximum(of[i], of[j]), block[i])], ["a", "b", "block"])

        return (members.join(sketches.select("set_id", "sketch"), "set_id").repartition("block").sortWithinPartitions("block")
                .mapInArrow(search, "a long, b long, block long"))

    blocks = keep(in_blocks(groups), "blocks")
    closest = keep(possible(blocks.withColumn("component", F.col("set_id")), connecting=True), "closest")
    links = similar(closest.select("a", "b").distinct(), "links")
    # Where all these pairs are similar, no other pair can connect more.
    unlike = keep(closest.join(links, ["a", "b"], "left_anti"), "unlike")
    if unlike.isEmpty():
        return links
    of_set = keep(connected_components(links).withColumnRenamed("vertex", "set_id"), "components")
    again = (blocks.join(unlike.select("block").distinct(), "block", "left_semi").join(of_set, "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    others = keep(possible(again, connecting=False).select("a", "b").distinct().join(unlike, ["a", "b"], "left_anti"), "others")
    return links.union(similar(others, "more-links"))
