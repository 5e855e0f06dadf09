"""Shortest ways in the hero graph against a plain search, and predictions for held-out samples."""

import pytest
from pyspark.sql import functions as F

from quarry.jobs import graph as graph_jobs
from quarry.plans import graph, samples


def test_hops_over_a_path_a_loop_and_an_island(spark):
    lines = ["1 2 2 1", "2 3 x", "4 3 ", "1 5", "5 4", "8 9", "7 ", "note 1 7"]
    links = spark.createDataFrame(list(enumerate(lines)), "line_no long, value string")
    names = spark.createDataFrame([(0, '4 "FOUR"')], "line_no long, value string")
    got = {r["node_id"]: (r["name"], r["hops"]) for r in graph.hero_separation(links, names, start=3).collect()}
    assert got == {1: (None, 2), 2: (None, 1), 3: (None, 0), 4: ("FOUR", 1), 5: (None, 2), 7: (None, None),
                   8: (None, None), 9: (None, None)}
    assert {r["hops"] for r in graph.hero_separation(links, names, start=99).collect()} == {None}
    assert graph.hero_separation(links.limit(0), names).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_hops_match_a_plain_search(spark, data_dir, size):
    near = {}
    for (value,) in spark.read.parquet(f"{data_dir}/{size}/hero_links.parquet").select("value").collect():
        ids = [int(p) if p.isdigit() else None for p in (value or "").split()]
        if ids and ids[0] is not None:
            for i in ids:
                if i is not None:
                    near.setdefault(ids[0], set()).add(i)
                    near.setdefault(i, set()).add(ids[0])
    got = {r["node_id"]: r["hops"] for r in graph_jobs.hero_separation(spark, f"{data_dir}/{size}").collect()}
    level, want = [i for i, h in got.items() if h == 0], dict.fromkeys(near)
    hops = 0
    while level:
        want.update(dict.fromkeys(level, hops))
        level, hops = {b for a in level for b in near[a] if want[b] is None}, hops + 1
    assert got == want


def test_predictions_follow_the_measurements_alone(spark, sf):
    table = spark.read.parquet(f"{sf}/labelled_samples.parquet")
    got = {r["sample_id"]: r for r in samples.sample_class_predictions(table).collect()}
    assert set(got) == {r[0] for r in table.where("sample_id % 5 = 0").select("sample_id").distinct().collect()}
    assert sum(r["label"] == r["prediction"] for r in got.values()) >= 0.9 * len(got)
    other = table.withColumn("clas", F.when(F.col("sample_id") % 5 == 0, 6 - F.col("clas")).otherwise(F.col("clas")))
    assert {r["sample_id"]: r["prediction"] for r in samples.sample_class_predictions(other).collect()} == {
        i: r["prediction"] for i, r in got.items()}
    assert {r["prediction"] for r in samples.sample_class_predictions(table.where("sample_id % 5 = 0")).collect()} == {0}
