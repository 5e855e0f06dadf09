"""A Merkle manifest of a data set: one digest for all rows, one for each source, and a proof for every row.

A row's digest is a leaf. The leaves of a source, in order, are hashed in runs of ``FAN`` until one digest, the
subroot, remains; the subroots of all sources are hashed the same way to the root. Whoever holds a row, its proof
and the root can tell whether the row is unchanged, without any other row.

The tree is worked through in the order of its nodes' labels (level, tree, place), as in time-forward processing:
every node sends its digest to its parent's label, and a parent is hashed once all its messages have arrived.
Spark's shuffle by label, which sorts and spills to disk, is the queue that holds the messages. A second sweep
goes back from the root and hands every node the proof of its parent, which its own siblings complete. Both
sweeps take one step for each level, and each step has a ``FAN``-th of the rows of the one below.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import saved
from quarry.operators.ranking import with_position

FAN = 16
# So many sources are sent to every task; more are joined by a shuffle.
FEW_SOURCES = 100_000
STEP = "struct<before string, after string>"


def row_digest(values: Sequence[str | Column]) -> Column:
    """SHA-256 over ``values``, each as its length in bytes, a colon and the value, or as ``-`` where it is null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))
                  .cast("binary"), 256)


def _joined(digests: Column) -> Column:
    return F.array_join(F.transform(digests, lambda c: c["digest"]), "")


def _runs(nodes: DataFrame) -> DataFrame:
    """Parents of ``nodes`` (tree, place, many, digest, row): every run of ``FAN`` neighbours with its own digest.

    ``many`` is the number of nodes that a tree has on this level. A tree's only node is its root and is passed on.
    """
    children = F.array_sort(F.collect_list(F.struct("place", "digest", "row")))
    runs = nodes.groupBy("tree", F.floor(F.col("place") / FAN).alias("up"), "many").agg(children.alias("children"))
    digest = F.when(F.col("many") == 1, F.col("children")[0]["digest"]).otherwise(
        F.sha2(_joined(F.col("children")).cast("binary"), 256))
    return runs.withColumn("digest", digest)


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level, from the leaves up, and the root (tree, digest) of every tree."""
    levels, left = [], nodes.agg(F.max("many")).first()[0] or 0
    while True:
        levels.append(saved(_runs(nodes)))
        left = -(-left // FAN)
        # Parents carry no rows of their own.
        nodes = levels[-1].select("tree", F.col("up").alias("place"), F.ceil(F.col("many") / FAN).alias("many"), "digest",
                                  F.lit(None).cast("string").alias("row"))
        if left <= 1:
            return levels, nodes.select("tree", "digest")


def _descend(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """(tree, place, row, digest, proof, and what else ``roots`` holds) of every leaf.

    ``roots`` (tree, proof, ...) has the proof of each tree's root.
    """
    paths = roots.withColumn("place", F.lit(0).cast("long"))
    for runs in reversed(levels):
        siblings = F.transform("children", lambda child, i: F.struct(
            child["place"].alias("place"), child["digest"].alias("digest"), child["row"].alias("row"),
            F.when(F.col("many") == 1, F.array().cast(f"array<{STEP}>")).otherwise(F.array(F.struct(
                _joined(F.slice("children", 1, i)).alias("before"),
                _joined(F.slice("children", i + 2, FAN)).alias("after")))).alias("step")))
        above = paths.select("tree", F.col("place").alias("up"), *(c for c in paths.columns if c not in ("tree", "place", "digest", "row")))
        found = runs.select("tree", "up", siblings.alias("siblings")).join(above, ["tree", "up"])
        extra = [c for c in above.columns if c not in ("tree", "up", "proof")]
        paths = found.select("tree", "proof", *extra, F.explode("siblings").alias("s")).select(
            "tree", F.col("s.place").alias("place"), F.col("s.digest").alias("digest"), F.col("s.row").alias("row"),
            F.concat("s.step", "proof").alias("proof"), *extra)
    return paths


def manifest(rows: DataFrame, source: str, order: str, digest: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``: their digests in column ``digest``, hashed by source and overall.

    Leaves of a source are in the order of ``order``, sources in that of their bytes, null first in both; rows that
    are equal in ``order`` lie in the order of their digests. All columns of ``rows`` are kept; one named like a
    new column is replaced. ``proof`` has one entry for each level at which the row's branch is hashed, with the
    joined digests before and after it; ``folded_root`` follows it to the root. An empty table gives an empty one.
    Only digests and the columns of ``rows`` are moved, so pass the columns that are needed and not the texts.
    """
    rows = saved(rows)
    inner = rows.select(F.col(source).alias("source"), F.col(order).alias("at"), F.col(digest).alias("digest"), F.struct("*").alias("row"))
    placed = with_position(inner, [F.col(c).asc_nulls_first() for c in ("source", "at", "digest")], "pos")
    trees = saved(placed.groupBy("source").agg(F.min("pos").alias("tree"), F.count("*").alias("many")))
    few = trees if trees.count() > FEW_SOURCES else F.broadcast(trees)
    leaves = placed.join(few, placed["source"].eqNullSafe(trees["source"])).select(
        "tree", (F.col("pos") - F.col("tree")).alias("place"), "many", "digest", "row")
    levels, subroots = _climb(leaves)
    # The subroots are the leaves of one more tree, whose places follow the order of the sources.
    top = with_position(subroots, [F.col("tree")], "pos").select(
        F.lit(0).cast("long").alias("tree"), (F.col("pos") - 1).alias("place"), F.lit(trees.count()).alias("many"), "digest",
        F.col("tree").cast("string").alias("row"))
    top_levels, root = _climb(top)
    proofs = _descend(top_levels, root.select("tree", F.col("digest").alias("root"), F.array().cast(f"array<{STEP}>").alias("proof")))
    roots = saved(proofs.select(F.col("row").cast("long").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"))
    out = _descend(levels, roots)
    new = ["subroot", "root", "proof"]
    return out.select(*(F.col("row")[c].alias(c) for c in rows.columns if c not in new), *new)


def folded_root(digest: str | Column, proof: str | Column) -> Column:
    """The root that ``digest`` leads to with ``proof``; the row is unchanged if it equals the manifest's root."""
    return F.aggregate(proof, F.col(digest) if isinstance(digest, str) else digest, lambda node, step: F.sha2(
        F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def proof_digests(proof: str | Column) -> Column:
    """All digests of ``proof`` one after the other, from the leaf's siblings up."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")
