"""Repeated text against looking up every string of 50 bytes."""

import random

from quotelake.llm import repeated_text
from quotelake.llm.repeated_text import find_repeated_text


def brute(rows, length=50):
    seen, out = {}, []
    texts = [((2**63 - 1 if d is None else d), d, (t or "").encode()) for d, t in rows]
    for key, _, t in texts:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = min(key, seen.get(t[i:i + length], key))
    for key, d, t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] < key:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((d, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def test_removed_bytes_match_a_plain_search(spark):
    pick = random.Random(7)
    # Made-up texts: passages of lengths around 50 bytes in new surroundings, periodic texts, copies and odd rows.
    words = lambda n: " ".join(pick.choice(["aé", "bc", "cab", "dd"]) + str(pick.randrange(99)) for _ in range(n))
    passages = [words(n) for n in (9, 10, 11, 40)]
    rows = [(i, words(pick.randrange(30)) + pick.choice(passages) + words(pick.randrange(30)) + pick.choice(passages)) for i in range(60)]
    rows += [(100, "ab" * 200), (101, "x" + "ab" * 30), (102, None), (103, ""), (104, "z" * 49), (105, "z" * 50), (106, "z" * 51)]
    rows += [rows[5], (5, "other " + rows[5][1]), (None, rows[9][1]), (None, rows[9][1])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, doc int").repartition(5)
    got = [(r[0], r[1], r[2], r[3], bytes(r[4])) for r in find_repeated_text(table).collect()]
    assert sorted(got, key=str) == sorted(brute(rows), key=str)


def test_empty_table(spark):
    assert find_repeated_text(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_phrase_in_ever_new_surroundings_makes_no_large_group(spark, monkeypatch):
    rank = repeated_text.earlier_strings

    def rank_few(texts, docs):
        assert len(texts) < 300
        return rank(texts, docs)

    monkeypatch.setattr(repeated_text, "earlier_strings", rank_few)
    monkeypatch.setattr(repeated_text, "CROWDED", 100, raising=False)
    monkeypatch.setattr(repeated_text, "IN_GROUP", 100, raising=False)
    pick = random.Random(3)
    # Made-up texts: one phrase between random letters, some of which come back.
    letters = ["".join(pick.choices("abcdefghij", k=40)) for _ in range(500)]
    rows = [(i, pick.choice(letters) + " a phrase that everybody writes at least once " + pick.choice(letters)) for i in range(600)]
    got = find_repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((*r[:4], bytes(r[4])) for r in got) == sorted(brute(rows))


def test_a_phrase_that_single_chunks_hold_often(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "DENSE", 20)
    pick = random.Random(4)
    # Made-up texts: one phrase between random letters, often in the first rows and rarely in the last ones.
    letters = ["".join(pick.choices("abcdefghij", k=40)) for _ in range(150)]
    phrase = " a phrase that everybody writes at least once "
    rows = [(i, pick.choice(letters) + (phrase if i < 200 or i % 20 == 0 else " ") + pick.choice(letters)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    got = find_repeated_text(table).collect()
    assert sorted((*r[:4], bytes(r[4])) for r in got) == sorted(brute(rows))
