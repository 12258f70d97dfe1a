"""Clusters against comparing all vectors with all centroids in Python's own numbers."""

import hashlib
import math

import numpy as np
import pytest

from quotelake.llm.vector_clusters import cluster_vectors, nearest, transform, with_inertia


def plain(rows, clusters=8, rounds=10):
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        own = assign()
        for i in range(len(centroids)):
            members = [v for (_, v), (_, c) in zip(kept, own) if c == i]
            if members:
                centroids[i] = [sum(x) // len(members) for x in zip(*members)]
    own = assign()
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, sum(e for e, o in own if o == c), sum(e for e, _ in own), digest[c]) for (i, _), (d, c) in zip(kept, own))


@pytest.mark.parametrize("spread", [1.0, 9000.0])
def test_clusters_match_plain_search(spark, spread):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 64)) * spread
    rows = [(i, (centres[i % 5] + rng.normal(size=64) * rng.choice([0.1, 0.6]) * spread).astype(np.float32).tolist()) for i in range(150)]
    rows += [(200 + i, rows[3][1]) for i in range(20)] + [(300, None), (301, []), (302, [1.0] * 63), (303, [None] + [1.0] * 63),
                                                         (304, [float("nan")] * 64), (305, [float("-inf")] * 64), (306, [0.0] * 64)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, cluster int").repartition(4)
    got = sorted(tuple(r) for r in with_inertia(*cluster_vectors(table)).collect())
    assert got == plain(rows)


def test_fewer_vectors_than_clusters_and_none_at_all(spark):
    schema = "vec_id long, embedding array<float>"
    few = [(7, [1.0] * 64), (8, [1.0] * 64), (9, [-1.0] * 64)]
    assert sorted(tuple(r) for r in with_inertia(*cluster_vectors(spark.createDataFrame(few, schema))).collect()) == plain(few)
    for rows in ([], [(1, None)]):
        assert with_inertia(*cluster_vectors(spark.createDataFrame(rows, schema))).count() == 0


def test_transform_keeps_distances_and_starts_coarse():
    rng = np.random.default_rng(1)
    x = rng.integers(-5000, 5000, (30, 64))
    t = transform(x)
    assert (t[:, 0] == x.sum(axis=1)).all() and (t[:, 1] == x[:, :32].sum(axis=1) - x[:, 32:].sum(axis=1)).all()
    assert (((t[:, None] - t[None]) ** 2).sum(axis=2) == 64 * ((x[:, None] - x[None]) ** 2).sum(axis=2)).all()


def test_ties_go_to_the_smaller_number():
    own, distance = nearest(np.array([[0] * 64, [3] * 64]), np.array([[1] * 64, [-1] * 64, [1] * 64]))
    assert own.tolist() == [0, 0] and distance.tolist() == [64, 256]
