"""Hard negatives against a plain search, and the layout and bounds behind them."""

import itertools

import numpy as np
import pytest

from quarry.llm import hard_negatives as mining

SCHEMA = "id long, label int, vector array<double>, windows string, part int"


def plain_search(rows, anchors, share=(80, 100)):
    out = []
    for a, label, v in anchors:
        score = lambda r: sum(int(x) * int(y) for x, y in zip(r[2], v))
        ranked = sorted(((-score(r), r[0], r[1]) for r in rows if r[0] != a))
        for s, p, _ in [r for r in ranked if r[2] == label][:5]:
            hard = [r for r in ranked if r[2] != label and -s * share[0] <= -r[0] * share[1] <= -s * share[1]][:5]
            out += [(a, p, i, r[1], -s, -r[0]) for i, r in enumerate(hard, 1)]
    return sorted(out)


def test_the_curve_visits_neighbours(monkeypatch):
    monkeypatch.setattr(mining.np, "sqrt", np.ones_like)
    for dims in (1, 2, 3, 4):
        cells = np.array(list(itertools.product(range(4), repeat=dims)))
        keys = mining.hilbert_keys(np.array([-1.2, -0.3, 0.3, 1.2])[cells])
        along = cells[np.array(sorted(range(len(cells)), key=keys.__getitem__))]
        assert len(set(keys)) == 4**dims and (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_and_tell_clusters_apart():
    rng = np.random.default_rng(0)
    zones = [rng.integers(-50, 50, 6) + rng.integers(-5, 5, (40, 6)) for _ in range(30)]
    queries = rng.integers(-50, 50, (20, 6)).astype(float)
    low, high = (np.array([f(z, axis=0) for z in zones], float) for f in (np.min, np.max))
    least, most = mining.score_bounds(queries, low, high)
    scores = np.stack([queries @ z.T for z in zones], 1)
    assert (least[..., None] <= scores).all() and (scores <= most[..., None]).all()
    assert (most < np.sort(scores.max(axis=2), axis=1)[:, -1:]).mean() > 0.5


@pytest.mark.parametrize("shape", ["spread", "clusters", "copies"])
def test_equals_a_plain_search(spark, monkeypatch, shape):
    monkeypatch.setattr(mining, "BLOCK", 40)
    monkeypatch.setattr(mining, "GROUP", 7)
    monkeypatch.setattr(mining, "ZONES", 5)
    rng = np.random.default_rng(1)
    vectors = rng.integers(-60, 60, (400, 8))
    if shape == "clusters":
        vectors = np.repeat(rng.integers(-60, 60, (10, 8)), 40, axis=0) + rng.integers(-4, 4, (400, 8))
    if shape == "copies":
        vectors[100:300] = vectors[100]
    rows = [(i, int(rng.integers(0, 3)), v) for i, v in enumerate(vectors.tolist())]
    frame = spark.createDataFrame([(i, l, [float(x) for x in v], "w", 1) for i, l, v in rows], SCHEMA).repartition(4)
    got = mining.hard_negatives(frame, frame.where("id % 20 = 0")).collect()
    want = plain_search(rows, [r for r in rows if r[0] % 20 == 0])
    assert sorted(map(tuple, got)) == want and want


def test_odd_rows(spark):
    """Rows that cannot be scored take no part, a repeated row counts once, and short vectors end in zeros."""
    nan, inf = float("nan"), float("inf")
    sound = [(0, 1, [3.0, 4.0]), (1, 1, [3.0]), (2, 0, [2.0, 1.0]), (3, 0, [0.0, 2.0]), (4, 0, []), (5, 1, [1e6, 0.0])]
    odd = [(6, None, [3.0, 4.0]), (7, 0, None), (8, 0, [nan, 1.0]), (9, 0, [inf, 1.0]), (10, 0, [None, 1.0]), (None, 0, [3.0, 3.0])]
    frame = spark.createDataFrame([(*r, "w", 1) for r in sound + sound + odd], SCHEMA)
    padded = [(i, l, (v + [0.0, 0.0])[:2]) for i, l, v in sound]
    got = mining.hard_negatives(frame, frame, share=(10, 100)).collect()
    assert sorted(map(tuple, got)) == plain_search(padded, padded, (10, 100))
    assert mining.hard_negatives(frame.limit(0), frame.limit(0)).collect() == []
    assert mining.hard_negatives(frame, frame.limit(0)).collect() == []
