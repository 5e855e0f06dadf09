"""The Merkle manifest against a plain tree over lists."""

import hashlib

import pytest
from pyspark.sql import functions as F

from quarry.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """Root of the leaves and the siblings of each, level by level."""
    nodes, places, proofs = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for leaf, place in enumerate(places):
            start = place - place % manifest.FAN
            proofs[leaf] += nodes[start:place] + nodes[place + 1 : start + manifest.FAN]
        nodes = [digest("".join(nodes[i : i + manifest.FAN])) for i in range(0, len(nodes), manifest.FAN)]
        places = [p // manifest.FAN for p in places]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "a": 16, "b": 17}, {"a": 300, "é": 2, "b": 257, **{f"s{i:02}": 1 for i in range(17)}}])
def test_equals_a_plain_tree(spark, sizes):
    rows = [(i, s) for s, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "doc_id long, source string").repartition(5).withColumn("leaf", manifest.row_digest(["doc_id", "source"]))
    leaf = lambda i, s: digest(f"{len(str(i))}:{i}" + ("-" if s is None else f"{len(s.encode())}:{s}"))
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf(i, s) for i in range(sizes[s])]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    want = {(i, s): (leaf(i, s), trees[s][0], root, "".join(trees[s][1][i] + up)) for s, up in zip(order, above) for i in range(sizes[s])}
    out = manifest.manifest(frame, "source", "doc_id", "leaf")
    got = out.select("*", manifest.proof_digests("proof").alias("all"), manifest.folded_root("leaf", "proof").alias("folded"),
                     manifest.folded_root(F.sha2(F.col("leaf").cast("binary"), 256), "proof").alias("other")).collect()
    assert {(r["doc_id"], r["source"]): (r["leaf"], r["subroot"], r["root"], r["all"]) for r in got} == want and len(got) == len(rows)
    assert all(r["folded"] == root != r["other"] for r in got)


def test_odd_rows(spark):
    """Repeated rows, null ids and columns named like the operator's own all stay; an empty table stays empty."""
    rows = [(1, None, "t", "r"), (1, None, "t", "r"), (None, None, "t", "r"), (2, "a", "t", "r")]
    frame = spark.createDataFrame(rows, "doc_id long, source string, tree string, row string").withColumn("leaf", manifest.row_digest(["doc_id"]))
    out = manifest.manifest(frame, "source", "doc_id", "leaf")
    assert out.columns == [*frame.columns, "subroot", "root", "proof"]
    assert sorted(map(repr, out.select(frame.columns).collect())) == sorted(map(repr, frame.collect()))
    assert out.where(manifest.folded_root("leaf", "proof") == F.col("root")).count() == 4
    assert manifest.manifest(frame.limit(0), "source", "doc_id", "leaf").collect() == []
