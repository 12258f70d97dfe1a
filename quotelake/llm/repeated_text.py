"""Remove text that repeats from earlier documents.

A repeat is a string of ``LENGTH`` bytes that also starts in a document with a smaller id.
Equal strings of that length contain the same anchor: the ``GRAM`` bytes with the smallest
hash. Anchors are therefore brought together with a hash of their surroundings, just wide
enough for every string that holds the anchor.

1. Where an earlier document has equal surroundings, all their strings repeat. Most repeats are
   found like this, many of them within one task, and no text is moved for them.
2. What is left are the edges of shared passages: an anchor in surroundings that no earlier
   document has, while other documents have it in others. Only there is text compared. The
   suffixes of the surroundings are ranked by their first ``LENGTH`` bytes, by doubling the
   length compared, and each rank's smallest document decides which strings repeat.

An anchor in ever new surroundings would make a group that grows with the corpus. Anchors with
``CROWDED`` surroundings, or ``DENSE`` ones in one chunk of text, are therefore judged string by
string: sums by Spark find the smallest document of each string, by a hash of 128 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.executors import ship_by_value
from quotelake.llm.byte_arrays import Hashes, text_slices
from quotelake.llm.scratch import Steps, free_shuffles, only_marked

ship_by_value(__name__)

LENGTH, GRAM = 50, 24
SIDE = LENGTH - GRAM
CROWDED = 10_000  # different surroundings of one anchor from which on it is judged string by string
DENSE = 1000  # the same in a single chunk
CHUNK = 8 << 20  # bytes of text whose anchors a task hands over together
BUCKET = 1 << 20  # bytes of text for each group of anchors, on average
WHOLE, EDGE, OPEN = 0, 1, 2  # surroundings that repeat as a whole, that are to be compared, the same for crowded anchors
FOUND = "doc long, text_hash int, at int, h long, kind int"
FIELDS = {"h": np.uint32, "around": np.int64, "doc": np.int64, "text_hash": np.int32, "at": np.int32}
IN_GROUP = 20_000  # surroundings that are ranked together, on average
LAST = 2**63 - 1


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``width`` neighbours, by their first."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out = pick(out[:-step], out[step:])
        done += step
    return out


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions of all anchors in the bytes, their hashes). Strings never cross texts; ties are all anchors."""
    grams = Hashes(data).windows(GRAM) | np.uint64(1)
    if len(data) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    smallest = _sliding(grams, SIDE + 1, np.minimum)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:len(smallest)]
    smallest = np.where(np.arange(len(smallest)) + LENGTH <= ends, smallest, np.uint64(0))
    pad = np.zeros(SIDE, np.uint64)
    around = _sliding(np.concatenate((pad, smallest, pad)), SIDE + 1, np.maximum)
    at = np.flatnonzero(around == grams)
    return at, grams[at] >> np.uint64(1)


def sort_out(h: np.ndarray, around: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor: whether an earlier document has equal surroundings, how many surroundings it has, and whether documents differ."""
    order = np.lexsort((doc, around, h))
    h, around, doc = h[order], around[order], doc[order]
    new_h = np.concatenate(([True], h[1:] != h[:-1]))
    new = new_h | np.concatenate(([True], around[1:] != around[:-1]))
    of, of_h = np.cumsum(new) - 1, np.cumsum(new_h) - 1
    starts = np.flatnonzero(new_h)
    counts, differ = np.add.reduceat(new.astype(np.int64), starts), np.minimum.reduceat(doc, starts) < np.maximum.reduceat(doc, starts)
    out = np.empty(len(h), bool), np.empty(len(h), np.int64), np.empty(len(h), bool)
    for values, sorted_ in zip(out, (doc > doc[np.flatnonzero(new)][of], counts[of_h], differ[of_h])):
        values[order] = sorted_
    return out


def by_place(values: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on: small or similar numbers compress far better like this."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_places(packed: list[bytes], kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.concatenate([np.frombuffer(p, np.uint8).reshape(size, -1).T for p in packed])).view(kind)[:, 0]


def packed_anchors(chunk: dict[str, np.ndarray], buckets: int) -> pa.RecordBatch:
    """A chunk's anchors packed into one row for each bucket they go to; those settled here go to one below 0."""
    later, surroundings, _ = sort_out(chunk["h"], chunk["around"], chunk["doc"])
    kind = np.where(later, WHOLE, np.where(surroundings >= DENSE, OPEN, EDGE))
    to = np.where(kind == EDGE, chunk["h"] % buckets, -1 - chunk["doc"][0] % buckets)
    # Other chunks may hold a few more places of a crowded anchor: a place of -1 tells its bucket.
    told = np.unique(chunk["h"][kind == OPEN])
    chunk = {name: np.concatenate((values, told if name == "h" else np.full(len(told), -1, values.dtype))) for name, values in chunk.items()}
    chunk["kind"] = np.concatenate((kind, np.full(len(told), EDGE))).astype(np.int8)
    to = np.concatenate((to, told % buckets))
    order = np.argsort(to, kind="stable")
    ends = np.flatnonzero(np.diff(to[order], append=np.iinfo(np.int64).max)) + 1
    chunk["h"] = (chunk["h"] // buckets).astype(np.uint32)  # the bucket tells the rest
    columns = [pa.array(to[order][ends - 1])]
    columns += [pa.array(map(by_place, np.split(values[order], ends[:-1])), pa.binary()) for values in chunk.values()]
    return pa.RecordBatch.from_arrays(columns, ["bucket", *chunk])


def settle(table: pa.Table, buckets: int) -> pa.Table:
    """One bucket's anchors whose surroundings repeat as a whole or have to be compared, as rows of ``FOUND``.

    Only anchors that are compared as a group keep their hash ``h``; the others have -1.
    """
    own = {name: from_places(table[name].to_pylist(), kind) for name, kind in (FIELDS | {"kind": np.int8}).items()}
    kind, bucket = own["kind"].astype(np.int32), table["bucket"][0].as_py()
    if bucket >= 0:
        told = own["at"] < 0
        crowded, own = np.unique(own["h"][told]), {name: values[~told] for name, values in own.items()}
        later, surroundings, differ = sort_out(own["h"], own["around"], own["doc"]) if len(own["h"]) else (np.empty(0, bool),) * 3
        elsewhere = np.isin(own["h"], crowded)
        kind = np.where(later, WHOLE, np.where(elsewhere | (surroundings >= CROWDED), OPEN, EDGE)).astype(np.int32)
        wanted = later | elsewhere | (surroundings > 1) & differ
        kind, own = kind[wanted], {name: values[wanted] for name, values in own.items()}
    return pa.table({"doc": own["doc"], "text_hash": own["text_hash"], "at": own["at"],
                     "h": np.where(kind == EDGE, own["h"].astype(np.int64) * buckets + bucket, -1), "kind": kind})


def earlier_strings(texts: list[bytes], docs: np.ndarray) -> np.ndarray:
    """For each text, as bits by start, which strings of ``LENGTH`` bytes a text of a smaller document holds."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    rank = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64)
    done = 1
    while done < LENGTH:  # strings that cross texts are ranked too, but never looked at
        step = min(done, LENGTH - done)
        pairs = rank[:-step] * (rank.max() + 1) + rank[step:]
        rank, done = np.unique(pairs, return_inverse=True)[1], done + step
    first = np.cumsum(lengths) - lengths
    counts = lengths - LENGTH + 1
    at = np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    doc, text = np.repeat(docs, counts), np.repeat(np.arange(len(texts)), counts)
    smallest = np.full(rank.max() + 1, LAST)
    np.minimum.at(smallest, rank[at], doc)
    bits = np.where(smallest[rank[at]] < doc, np.int64(1) << (at - first[text]), 0)
    return np.add.reduceat(bits, np.cumsum(counts) - counts)


def judge_strings(parts: DataFrame) -> DataFrame:
    """What ``earlier_strings`` finds, for any number of surroundings of one anchor."""
    starts = F.sequence(F.lit(0), F.length("part") - LENGTH)
    strings = (parts.select("h", "part_hash", "first", "part", F.explode(starts).alias("at"))
               .withColumn("string", F.substring("part", F.col("at") + 1, F.lit(LENGTH)))
               .select("h", "part_hash", "first", "at", F.xxhash64("string").alias("a"), F.xxhash64(F.lit(1), "string").alias("b")))
    smallest = strings.groupBy("a", "b").agg(F.min("first").alias("low"))
    bit = F.when(F.col("low") < F.col("first"), F.expr("shiftleft(1L, at)")).otherwise(F.lit(0))
    return strings.join(smallest, ["a", "b"]).groupBy("h", "part_hash", "first").agg(F.bit_or(bit).alias("strings"))


@free_shuffles
def find_repeated_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (doc_id, n_bytes, n_removed, n_spans, kept), one row per input row; ``kept`` is what is left, as bytes.

    Every byte covered by a repeat is removed; repeats are judged on the input. Rows of one id
    don't count as earlier than each other. Null texts are empty. Null ids come after all others.
    """
    steps = Steps(docs.sparkSession, "repeated-text")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(LAST)).alias("doc"), F.hash(text).alias("text_hash"), text.alias("text"))
    buckets = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def hand_over() -> pa.RecordBatch:
            return packed_anchors({name: np.concatenate([part[name] for part in held]) for name in FIELDS}, buckets)

        for batch in batches:
            doc, text_hash = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for a, _, data, offsets in text_slices(batch.column(2)):
                at, hashes = anchors(data, offsets)
                if len(at):
                    row = np.searchsorted(offsets, at, "right") - 1
                    around = Hashes(data).spans(np.maximum(at - SIDE, offsets[row]), np.minimum(at + LENGTH, offsets[row + 1]))
                    held.append({"h": (hashes % np.uint64(buckets << 32)).astype(np.int64), "around": (around >> np.uint64(1)).astype(np.int64), "doc": doc[row + a],
                                 "text_hash": text_hash[row + a], "at": (at - offsets[row]).astype(np.int32)})
                    size += len(data)
                if size >= CHUNK:
                    yield hand_over()
                    held, size = [], 0
        if held:
            yield hand_over()

    packed = rows.mapInArrow(find, "bucket long, " + ", ".join(f"{name} binary" for name in [*FIELDS, "kind"]))
    found = steps.keep(packed.groupBy("bucket").applyInArrow(lambda table: settle(table, buckets), FOUND), "found")
    start = F.greatest(F.col("at") - SIDE, F.lit(0))
    whole = (found.where(F.col("kind") == WHOLE).withColumn("start", start)
             .select("doc", "text_hash", "start", F.expr("shiftleft(1L, at - start + 1) - 1").alias("strings")))
    places = (found.where(F.col("kind") != WHOLE).groupBy("doc", "text_hash")
              .agg(F.collect_set(F.struct("at", start.alias("start"), "h", (F.col("kind") == OPEN).alias("crowded"))).alias("anchors")))
    row = F.xxhash64("doc", "text_hash").alias("row")
    around = steps.keep(only_marked(rows.select("*", row), places.select(row), "row").dropDuplicates(["doc", "text_hash"]).join(places, ["doc", "text_hash"])
                        .select("doc", "text_hash", F.col("text").cast("binary").alias("bytes"), F.explode("anchors").alias("a"))
                        .select("doc", "text_hash", F.col("a.h").alias("h"), F.col("a.crowded").alias("crowded"), F.col("a.start").alias("start"),
                                F.substring("bytes", F.col("a.start") + 1, F.col("a.at") + LENGTH - F.col("a.start")).alias("part")), "around")
    around = around.withColumn("part_hash", F.xxhash64("part"))

    def compare(table: pa.Table) -> pa.Table:
        found = earlier_strings(table["part"].to_pylist(), table["first"].to_numpy())
        return table.select(["h", "part_hash", "first"]).append_column("strings", pa.array(found))

    def parts(of: str) -> DataFrame:
        return around.where(of).groupBy("h", "part_hash").agg(F.first("part").alias("part"), F.min("doc").alias("first"))

    groups = around.count() // IN_GROUP + 1
    judged = (parts("not crowded").withColumn("bucket", F.pmod("h", F.lit(groups))).groupBy("bucket")
              .applyInArrow(compare, "h long, part_hash long, first long, strings long")).union(judge_strings(parts("crowded")))
    # A later document with equal surroundings, as crowded anchors can have, repeats all of them.
    every = F.expr(f"shiftleft(1L, length(part) - {LENGTH - 1}) - 1")
    strings = F.when(F.col("doc") > F.col("first"), every).otherwise(F.col("strings"))
    compared = around.join(judged, ["h", "part_hash"]).select("doc", "text_hash", "start", strings.alias("strings")).where("strings <> 0")
    repeats = steps.keep(whole.union(compared).groupBy("doc", "text_hash")
                         .agg(F.collect_list("start").alias("starts"), F.collect_list("strings").alias("strings")), "repeats")
    steps.drop("found", "around")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text_, starts, strings_ in zip(*(c.to_pylist() for c in batch.columns)):
                data = np.frombuffer(text_.encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if starts:
                    held = (np.array(strings_)[:, None] >> np.arange(SIDE + 1)) & 1 > 0
                    begin = (np.array(starts)[:, None] + np.arange(SIDE + 1))[held]
                    begin = begin[begin + LENGTH <= len(data)]
                    np.add.at(change, begin, 1)
                    np.add.at(change, begin + LENGTH, -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int((gone & ~np.concatenate(([False], gone[:-1]))).sum()) if len(gone) else 0
                out.append((None if doc == LAST else doc, len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(),) * 4 + (pa.binary(),))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]) if out else batch.slice(0, 0)

    joined = rows.join(repeats, ["doc", "text_hash"], "left").select("doc", "text", "starts", "strings")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
