"""Near copies against comparing all pairs of texts."""

import random
import re
from glob import glob

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.llm import near_copies
from quotelake.llm.components import connected_components
from quotelake.llm.near_copies import differing_bits, find_near_copies, parity_sketch
from quotelake.llm.scratch import Steps
from quotelake.session import shared_dir


def groups(n, links):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in links:
        root[max(find(a), find(b))] = min(find(a), find(b))
    return [find(i) for i in range(n)]


def brute(docs, percent=80, width=5):
    sets = []
    for _, text in docs:
        words = [w for w in re.split("[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= percent * len(a | b)]
    found = groups(len(docs), links)
    smallest = {}
    for (doc_id, _), g in zip(docs, found):
        smallest[g] = min(x for x in (smallest.get(g), doc_id) if x is not None) if (smallest.get(g), doc_id) != (None, None) else None
    return [(doc_id, len(s), smallest[g]) for (doc_id, _), s, g in zip(docs, sets, found)]


def corpus(seed):
    """Made-up texts: chains of edited copies, a passage many share, and odd rows."""
    pick = random.Random(seed)
    word = lambda: pick.choice("abcdefgh") + str(pick.randrange(400))
    common = [word() for _ in range(25)]
    docs = [None, "", " \t", "One", "one", "a b c", "A b\x0bc", "É b c d e f", "é b c d e f", "x " * 3000]
    for _ in range(25):
        text = [word() for _ in range(pick.choice([6, 12, 40, 80, 200]))]
        if pick.random() < 0.6:
            text += common
        for _ in range(pick.choice([1, 1, 3, 12])):
            docs.append(" ".join(text))
            text = list(text)
            for _ in range(pick.choice([0, 1, 1, 2, 4])):
                text[pick.randrange(len(text))] = word()
    pick.shuffle(docs)
    rows = [(1000 - i, t) for i, t in enumerate(docs)]
    return rows + [rows[3], rows[20], (None, rows[20][1]), (None, "all alone here")]


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_all_pairs(spark, seed):
    docs = corpus(seed)
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, set_id int").repartition(3)
    got = [tuple(r) for r in find_near_copies(table).collect()]
    assert sorted(got, key=str) == sorted(brute(docs), key=str)


def test_sketches_never_differ_in_more_bits_than_sets_in_shingles(spark):
    """Sets of 400 to 5,000 shingles, some pairs with sketches of different lengths."""
    pick, rows = np.random.default_rng(3), []
    for n, m, common in [(400, 500, 390), (510, 520, 500), (1000, 1100, 950), (1024, 1025, 1024), (4000, 5000, 3900), (2000, 4000, 2000), (3000, 3000, 900)]:
        values = pick.integers(0, 2**61, n + m - common).astype(np.uint64)
        one, two = parity_sketch(values[:n]), parity_sketch(values[n - common:])
        rows.append((n + m - 2 * common, one.tolist(), two.tolist()))
    found = spark.createDataFrame(rows, "apart int, a array<long>, b array<long>")
    assert found.where("size(a) <> size(b)").count() >= 3
    for apart, bits, back in found.select("apart", differing_bits(F.col("a"), F.col("b")), differing_bits(F.col("b"), F.col("a"))).collect():
        assert bits == back and 0.4 * apart <= bits <= apart


def test_empty_table(spark):
    assert find_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_connected_components(spark):
    pick = random.Random(5)
    links = [(i, i + 1) for i in range(0, 60)] + [(pick.randrange(100, 300), pick.randrange(100, 300)) for _ in range(90)] + [(400, 400)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    expected = {i: g for i, g in enumerate(groups(401, links)) if any(i in x and x[0] != x[1] for x in links)}
    assert got == expected


def test_shingles_leave_the_disk_with_the_search(spark):
    """Made-up texts: only ids and sizes may stay for the result, which is read later."""
    def folders():
        return {f for f in glob(f"{shared_dir(spark)}/quotelake/near-copies-*/*")}
    before = folders()
    found = find_near_copies(spark.createDataFrame(corpus(4), "doc_id long, text string"))
    left = [f for f in folders() - before if "shingles" in spark.read.parquet(f).columns or "key" in spark.read.parquet(f).columns]
    assert left == [] and found.count() == len(corpus(4))


@pytest.mark.parametrize("block, most", [(1024, 5), (64, 15)])
def test_a_large_group_of_near_copies_takes_few_comparisons_in_full(spark, monkeypatch, block, most):
    """Made-up texts: one text with up to four words exchanged, so that most pairs share rare shingles but few are linked."""
    pick = random.Random(6)
    text = [f"w{i}" for i in range(150)]
    docs = []
    for i in range(400):
        own = list(text)
        for _ in range(pick.choice([1, 2, 3, 4])):
            own[pick.randrange(150)] = f"x{pick.randrange(10**9)}"
        docs.append((i, " ".join(own)))
    compared = []

    def counted(keep):
        def run(*args):
            kept = keep(*args)
            if {"a", "b"} <= set(kept.columns):
                compared.append(kept.count())
            return kept
        return run
    for name in ("keep", "keep_parts"):
        monkeypatch.setattr(Steps, name, counted(getattr(Steps, name)))
    monkeypatch.setattr(near_copies, "BLOCK", block, raising=False)
    got = [tuple(r) for r in find_near_copies(spark.createDataFrame(docs, "doc_id long, text string")).collect()]
    assert sorted(got) == sorted(brute(docs))
    assert max(compared) < most * len(docs)
