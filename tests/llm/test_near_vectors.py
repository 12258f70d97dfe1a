"""Vector links against all cosines in double precision."""

import numpy as np
import pytest

import quotelake.llm.near_vectors as nv
from tests.llm.test_near_copies import groups


def brute(rows, least=0.9):
    ok = [v is not None and len(v) > 0 and None not in v and bool(np.isfinite(v).all()) and any(v) for _, v in rows]
    unit = [np.asarray(v, float) / np.linalg.norm(v) if good else None for (_, v), good in zip(rows, ok)]
    links = [(i, j) for i in range(len(rows)) for j in range(len(rows)) if i != j and ok[i] and ok[j]
             and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= least]
    found = groups(len(rows), links)
    out = []
    for i, (key, _) in enumerate(rows):
        low = min((rows[j][0] for j in range(len(rows)) if found[j] == found[i] and rows[j][0] is not None), default=None)
        out.append((key, sum(a == i for a, _ in links), low, key is not None and key == low))
    return out


@pytest.mark.parametrize("tile", [16, 2048])
def test_links_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(nv, "TILE", tile)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(size=16) * rng.choice([0.05, 0.3, 0.5])).astype(np.float32).tolist()) for i in range(300)]
    rows += [(500 + i, rows[7][1]) for i in range(40)] + [rows[3], (None, rows[4][1]), (600, None), (601, []), (602, [0.0] * 16)]
    rows += [(603, [float("nan")] + [1.0] * 15), (604, [None] + [1.0] * 15), (605, [float("inf")] * 16), (606, [1.0, 2.0]), (607, [1.0, 2.1])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, vertex int")
    got = [tuple(r) for r in nv.find_near_vectors(table).collect()]
    assert sorted(got, key=str) == sorted(brute(rows), key=str)


def test_undecided_pairs_are_computed_exactly():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    least = float(np.sort((x @ x.T).ravel())[-900])
    assert (nv.linked(x, x, least) == (np.einsum("ik,jk->ij", x, x) >= least)).mean() > 0.9999


def test_empty_table(spark):
    assert nv.find_near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_cells_are_dealt_to_rounds_of_bounded_size():
    rows = {i: 10 + i % 7 for i in range(50)} | {99: 500}
    rounds = nv.rounds_of_cells(rows, 100)
    assert sorted(c for cells in rounds for c in cells) == sorted(rows)
    assert all(sum(rows[c] for c in cells) <= 100 for cells in rounds if cells != [99])
    assert len(rounds) < 12


def test_evenly_spread_vectors_are_copied_to_few_tasks(spark, monkeypatch):
    monkeypatch.setattr(nv, "TILE", 128)
    copies, deal = [], nv.rounds_of_cells
    monkeypatch.setattr(nv, "rounds_of_cells", lambda rows, most: copies.append(sum(rows.values())) or deal(rows, most))
    rows = list(enumerate(np.random.default_rng(4).normal(size=(2000, 64)).tolist()))
    assert nv.find_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).where("n_links > 0").count() == 0
    assert copies[0] < 9 * len(rows)
