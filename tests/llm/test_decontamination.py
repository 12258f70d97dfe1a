"""Benchmark passages against a plain word-by-word search."""

import re

import pytest

from quotelake.llm import decontamination
from quotelake.llm.decontamination import find_near, find_passages

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, window):
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            n = min(window, len(w))
            for i in range(len(w) - n + 1 if n else 0):
                for at in range(len(own) - n + 1):
                    if own[at:at + n] == w[i:i + n]:
                        hit |= set(range(at, at + n))
                        found.add(item_id)
        out.append((doc_id, len(own), len(hit), sorted(found)))
    return out


# Made-up sentences: repeated words, short and empty items, letters whose case must and mustn't matter.
ITEM = "the cat sat on the mat and the dog sat on the rug by the door"
DOCS = [
    (1, "Intro. THE CAT sat, on the mat; and then left"), (2, None), (3, ""), (4, "... !!"), (5, ITEM + " " + ITEM),
    (6, "on the rug by the door"), (6, "on the rug by the door"), (7, "é É café x1y2"), (8, "É CAFÉ"), (9, "É cafÉ"),
    (None, "sat on the mat and the dog"), (10, "the " * 50), (11, "b c"), (12, "zz the dog sat on the mat"),
]
ITEMS = [(100, ITEM), (101, "É cafÉ"), (102, None), (103, "?!"), (104, "b c"), (105, "the the the the the the the"), (9, ITEM)]


@pytest.mark.parametrize("window, stretch", [(3, 1000), (5, 4), (10, 1), (10, 1000)])
def test_passages_match_a_plain_search(spark, monkeypatch, window, stretch):
    monkeypatch.setattr(decontamination, "STRETCH", stretch)
    docs = spark.createDataFrame([(*d, "x") for d in DOCS], "doc_id long, text string, words string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = [(r["doc_id"], r["n_words"], r["n_hit"], sorted(r["items"])) for r in find_passages(docs, items, window).collect()]
    assert sorted(got, key=str) == sorted(brute(DOCS, ITEMS, window), key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_passages(docs.limit(0), items).count() == 0
    found = find_passages(docs, items.limit(0))
    assert found.count() == len(DOCS) and found.where("n_hit > 0").count() == 0


def test_near_finds_reordered_passages(spark):
    docs = spark.createDataFrame([(1, "zebra met a yak near one xylophone"), (2, "zebra " + "and " * 50 + "yak xylophone"),
                                  (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "xylophone zebra yak")], "item_id long, text string")
    assert [tuple(r)[:2] for r in find_near(docs, items, terms=3, within=10).collect()] == [(1, 7)]


def test_near_passes_over_words_that_no_document_holds(spark):
    docs = spark.createDataFrame([(1, "a yak met one zebra near the xylophone"), (2, "a yak alone")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "xylophone quagga zebra yak"), (8, "yak quagga"), (9, "quagga")], "item_id long, text string")
    assert [tuple(r)[:2] for r in find_near(docs, items, terms=3, within=10).collect()] == [(1, 7)]


def test_a_text_of_a_million_words(spark):
    """Made-up text full of benchmark words, with the whole item once, far behind the start."""
    text = "the cat and the dog sat by " * 150_000 + ITEM + " the" * 1000
    found = find_passages(spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([(5, ITEM)], "item_id long, text string"))
    row = found.first()
    assert (row["n_words"], row["n_hit"], row["items"]) == (7 * 150_000 + 16 + 1000, 16, [5])
