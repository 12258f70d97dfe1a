"""Shards: equal numbers of rows, gapless slots, and rows that stay unless their shard is full."""

import zlib
from collections import Counter

import pytest

from quotelake.llm.sharding import assign_shards, flow, ring_nodes


@pytest.mark.parametrize("n", [0, 1, 7, 500])
def test_rows_are_dealt_evenly(spark, n):
    texts = [None, "", "é", "x" * 1000, "same"]
    rows = [(None if i % 3 == 0 else i // 2, texts[i % 5], i) for i in range(n)]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string, shard int"), 8).collect()
    assert Counter((r["doc_id"], r["text_crc32"], r["size"]) for r in got) == Counter(
        (d, zlib.crc32((t or "").encode()), len((t or "").encode()) + 1) for d, t, _ in rows)
    by = Counter(r["shard"] for r in got)
    counts = [by.get(s, 0) for s in range(8)]
    assert max(counts) - min(counts) <= 1
    for s in range(8):
        assert sorted(r["slot"] for r in got if r["shard"] == s) == list(range(counts[s]))


def test_overflow_goes_clockwise_and_all_else_stays():
    ring = ring_nodes(4, 3)
    owners = [s for _, s in ring]
    counts = [100] + [1] * (len(ring) - 1)
    pieces = flow(counts, owners, 4)
    assert sum(b - a for _, a, b, _, _ in pieces) == sum(counts)
    room = sum(counts) // 4 + 1
    assert all(shard == owners[arc] for arc, a, *_, shard, _ in pieces if arc and counts[arc] == 1 and owners[arc] != owners[0])
    assert max(Counter({s: sum(b - a for _, a, b, t, _ in pieces if t == s) for s in range(4)}).values()) <= room


def test_one_more_shard_moves_few_rows(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "cast(id as string) text")
    a = {r["doc_id"]: r["shard"] for r in assign_shards(docs, 8).collect()}
    b = {r["doc_id"]: r["shard"] for r in assign_shards(docs, 9).collect()}
    assert sum(a[i] != b[i] for i in a) < 0.4 * len(a)
