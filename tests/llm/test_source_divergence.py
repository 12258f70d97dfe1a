"""Source distances and terms against counting with dictionaries."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import quotelake.llm.source_divergence as sd
from quotelake.llm.packed_terms import count_terms, radix_order

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(rows, least_docs, top=50):
    """The audit by its definition; rows are (text, lang, source)."""
    rows = [tuple(x or "" for x in r) for r in rows]
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall(text.translate(LOWER))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        sources = sorted({s for _, la, s in rows if la == lang})

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}
        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(o, sum(abs(p[s][t] - p[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, p[s][t] - q[t]) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, i, v, r + 1) for r, (i, v) in enumerate(found[:most])]
    return sorted(out)


def made_up_documents(n=400):
    rng = random.Random(2)
    words = (["the", "The", "A", "été", "日本語", "x" * 8, "y" * 9, "z" * 16, "w" * 17, "w" * 33, "v" * 300, "naïve"]
             + ["".join(rng.choices("abcdé", k=rng.randint(1, 20))) for _ in range(60)])
    rows = [(" ".join(rng.choices(words[i % 7:], k=rng.randint(0, 40))), ["en", "fr", None][i % 3 if i % 11 else 0],
             f"s{rng.randint(0, 6)}") for i in range(n)]
    rows += [(None, "en", "s1"), ("", "en", "only empty"), ("1 2 3 \x00 \x7f", "de", "none"), ("no", "de", None), ("no", "de", "")]
    return rows + [("same text here", "fr", "copies")] * 40 + [("long text " * 30_000 + "end", "en", "s2")]


@pytest.mark.parametrize("tile, block, piece", [(256, 1024, 4 << 20), (2, 8, 500)])
def test_audit_matches_plain_counting(spark, monkeypatch, tile, block, piece):
    for name, value in (("TILE", tile), ("BLOCK", block), ("SLICE", piece)):
        monkeypatch.setattr(sd, name, value)
    rows = made_up_documents()
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n long, term string")
    got = sorted(tuple(r) for r in sd.audit_sources(table.repartition(5), least_docs=10).collect())
    expected = plain(rows, 10)
    assert got == expected and len(expected) > 500


def test_empty_table(spark):
    assert sd.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_radix_order_is_stable_and_sorts_by_the_first_key_first():
    rng = np.random.default_rng(0)
    a, b = rng.integers(0, 2**63, 2000, dtype=np.uint64) % np.uint64(5) << np.uint64(40), rng.integers(0, 3, 2000).astype(np.uint32)
    assert (radix_order([a, b]) == np.lexsort((np.arange(2000), b, a))).all()


def test_terms_of_neighbouring_texts_stay_apart():
    data = np.frombuffer(b"abcdABCDef", np.uint8)
    found = {(bytes(t), int(g)): (int(n), int(d)) for part in count_terms(data, np.array([0, 4, 4, 8, 10]), np.array([0, 0, 0, 1]))
             for t, g, n, d in zip(*part)}
    assert found == {(b"abcd", 0): (2, 2), (b"ef", 1): (1, 1)}
