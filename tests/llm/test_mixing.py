"""Mixtures: every document used, budgets met, and the exponent that the limits ask for."""

import math
from collections import Counter

from quotelake.llm.mixing import find_exponent, mix_sources

SCHEMA = "doc_id long, source string, text string, mix_order int, of string"


def corpus(spark, sizes):
    rows = [(i * 1000 + j, s, "a few words here", 0, "x") for i, (s, n) in enumerate(sizes.items()) for j in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def test_small_sources_repeat_up_to_the_limit(spark):
    docs = corpus(spark, {"big": 900, None: 300, "small": 90})
    mixed = mix_sources(docs, max_repeats=2.0).collect()
    uses = Counter(r["doc_id"] for r in mixed)
    assert len(uses) == 1290 and set(uses.values()) <= {1, 2}
    rows = Counter(r["source"] for r in mixed)
    assert rows["big"] == 900 and 170 <= rows["small"] <= 180 and 300 < rows[None] < 600
    assert all(0 <= r["mix_order"] <= 1 for r in mixed)
    first_half = Counter(r["source"] for r in mixed if r["mix_order"] < 0.5)
    assert all(abs(first_half[s] / rows[s] - 0.5) < 0.1 for s in rows)


def test_target_entropy(spark):
    shares = spark.createDataFrame([("a", 0.7), ("b", 0.2), ("c", 0.1)], "of string, share double")
    exponent = find_exponent(shares, 99.0, target_entropy=1.0)
    w = [s ** exponent for s in (0.7, 0.2, 0.1)]
    assert abs(-sum(x / sum(w) * math.log(x / sum(w)) for x in w) - 1.0) < 1e-3


def test_odd_rows(spark):
    rows = [(1, "a", None, 0, "x"), (1, "a", None, 0, "x"), (None, None, "", 0, "x"), (2, "b", "w " * 100_000, 0, "x"), (3, "c", "w", 0, "x")]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA)).where("mix_pass = 0")
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter([1, 1, None, 2, 3])
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    blank = mix_sources(spark.createDataFrame(rows[:3], SCHEMA))
    assert blank.count() == 3
