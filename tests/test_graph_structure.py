"""Ranks and triangles of the hero graph on small graphs with known answers."""

import itertools

import numpy as np
import pytest

from helpers import plan_text
from quarry.plans import graph

LINES = "line_no long, value string"


def _tables(spark, lines):
    return (spark.createDataFrame(list(enumerate(lines)), LINES),
            spark.createDataFrame([(1, '1 "ONE"'), (2, '2 "OLD"'), (3, '2 "TWO"')], LINES))


def _solved(lines, damping):
    """The ranks as the solution of their linear equations."""
    rows = [[int(p) for p in line.split() if p.lstrip("-").isdigit()] for line in lines if line.split() and line.split()[0].isdigit()]
    ids = sorted({i for row in rows for i in row})
    at = {i: k for k, i in enumerate(ids)}
    weight = np.zeros((len(ids), len(ids)))
    for first, *rest in rows:
        for other in rest:
            if other != first:
                weight[at[first], at[other]] += 1
                weight[at[other], at[first]] += 1
    total = weight.sum(axis=1, keepdims=True)
    give = np.where(total > 0, weight / np.maximum(total, 1), 1 / len(ids))
    rank = np.linalg.solve(np.eye(len(ids)) - damping * give.T, np.full(len(ids), (1 - damping) / len(ids)))
    return dict(zip(ids, rank))


@pytest.mark.parametrize("damping,lines", [
    (0.85, ["1 2 2 3 ", "2 3", "4", "5 5", "x 9", "", "6 7 5 y", "7 5"]),
    (0.5, [f"{i} {i + 1}" for i in range(60)]),
    (0.6, ["1 " + " ".join(map(str, range(2, 200))), "2 3", "500 501"]),
    (0.85, ["7"]),
], ids=["odd lines", "chain", "hub", "one node"])
def test_ranks_solve_their_equations(spark, damping, lines):
    got = {r["node_id"]: r["rank"] for r in graph.hero_rank(*_tables(spark, lines), damping).collect()}
    want = _solved(lines, damping)
    assert got.keys() == want.keys() and abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[i] / want[i] - 1) < 1e-4 for i in want)


def test_ranks_of_nothing(spark):
    assert graph.hero_rank(*_tables(spark, ["x 1", ""])).collect() == []


def test_triangles_around_a_hub(spark):
    """Node 1 is linked with all others; among those, 10, 11 and 12 are linked with each other, one link twice."""
    lines = ["1 " + " ".join(map(str, range(2, 300))), "10 11 12 10", "12 11 10", "900", "z 1"]
    links = {frozenset((1, i)) for i in range(2, 300)} | {frozenset(p) for p in itertools.combinations((10, 11, 12), 2)}
    near = {i: {j for link in links if i in link for j in link - {i}} for i in [*range(1, 300), 900]}
    want = {}
    for i, others in near.items():
        n = sum(frozenset(p) in links for p in itertools.combinations(sorted(others), 2))
        want[i] = (len(others), n, n / (len(others) * (len(others) - 1) / 2) if len(others) > 1 else None)
    rows = graph.hero_triangles(*_tables(spark, lines)).collect()
    assert {r["node_id"]: (r["neighbours"], r["triangles"], r["clustering"]) for r in rows} == want and len(rows) == len(want)
    assert {r["node_id"]: r["name"] for r in rows if r["name"]} == {1: "ONE", 2: "TWO"}


def test_triangles_cut_lines_once(spark):
    """What is left to do for the result reads the names, but not the lines again."""
    assert plan_text(graph.hero_triangles(*_tables(spark, ["1 2 3", "2 3"]))).count("Scan ExistingRDD") == 1
