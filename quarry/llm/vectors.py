"""Near-duplicate embeddings found on flat proximity graphs.

Vectors are dealt to shards, each small enough for one task. In every shard each vector gets a robust-pruned
neighbour list: near vectors, but none that a closer neighbour already leads to, and a few far ones that keep the
graph in one piece. Every vector then searches the graph, greedily from the shard's medoid and from its own place,
and goes on from every vector within range until no new one turns up.

A label with too many vectors for one task is split into the cells of some of its vectors, the pivots. Links across
a cell's border are found by brute force: a vector is also a guest of every other cell that the angles to the pivots
do not rule out. All links are verified in double precision.

Equal vectors are one node, so copies cost nothing. Recall is audited against brute force.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import saved, spanning_forest, spans
from quarry.llm.components import connected_components

# Largest shard; a shard above it is split around up to PIVOTS of its own vectors.
SHARD = 8_192
PIVOTS = 64
NEAR, FAR, ALPHA = 16, 8, 1.2
# Best candidates a search goes on from, besides those in range.
BEAM = 12
QUERIES = 256


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows that can link at all: a label, and a vector of finite numbers that is not zero."""
    fine = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & fine
                         & F.exists("embedding", lambda v: v != 0))


def into_shards(nodes: DataFrame, cosine: float) -> DataFrame:
    """``nodes`` (node, label, embedding, copies) dealt to tasks, each a ``shard`` and a ``part`` of it.

    Every node is at home in one shard. Part -1 holds the nodes at home; the other parts hold them again, each with
    some of the shard's guests. Two nodes of different shards whose cosine is ``cosine`` or more meet in exactly one task.
    """
    held = nodes.select("node", "embedding", "copies", F.concat_ws("/", "label", F.size("embedding")).alias("shard"),
                        F.lit(False).alias("guest"))
    # The distance between two unit vectors that link, at most.
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine)))
    done = None
    while True:
        large = held.where("not guest").groupBy("shard").agg(F.count("*").alias("size")).where(F.col("size") > SHARD)
        if large.isEmpty():
            break
        small = held.join(large, "shard", "left_anti")
        done = small if done is None else done.unionByName(small)
        rest = held.join(large, "shard", "left_semi")
        # The pivots of a shard: its vectors with the smallest hashes. Each task passes on no more than that many.
        by_hash = Window.partitionBy("shard").orderBy(F.xxhash64("embedding", "shard"), "node")
        wanted = F.greatest(F.lit(4), F.ceil(2 * F.col("size") / SHARD)).cast("int")
        pivots = (rest.where("not guest").select("shard", "embedding", F.row_number().over(by_hash).alias("n"))
                  .where(F.col("n") <= PIVOTS).groupBy("shard")
                  .agg(F.sort_array(F.collect_list(F.struct("n", "embedding"))).alias("p"))
                  .join(large, "shard").select("shard", F.slice("p", F.lit(1), wanted).alias("p")))

        @F.pandas_udf("array<struct<c:int,guest:boolean>>")
        def cells(shards: pd.Series, nodes: pd.Series, vectors: pd.Series, guests: pd.Series, pivots: pd.Series) -> pd.Series:
            out, known = [], {}
            for shard, node, v, guest, p in zip(shards, nodes, vectors, guests, pivots):
                if shard not in known:
                    x = _unit(pd.Series([q["embedding"] for q in p]))
                    known[shard] = x, reach * np.linalg.norm(x[:, None] - x[None], axis=2)
                x, slack = known[shard]
                close = x @ (np.asarray(v, float) / np.linalg.norm(v))
                # A vector in a cell is nearest to the cell's pivot, so one that links with it is nearly so.
                near = np.flatnonzero((close[:, None] - close[None] + slack).min(axis=1) >= -1e-8)
                if guest:
                    out.append([{"c": int(c), "guest": True} for c in near])
                    continue
                # Pivots in one direction tie. Each vector ranks them in its own order, so that every split makes shards smaller.
                order = np.random.default_rng(abs(int(node))).permutation(len(x))
                home = int(order[np.argmax(np.round(close[order], 9))])
                # Of two vectors from different cells, the one from the later cell is the guest.
                out.append([{"c": home, "guest": False}, *({"c": int(c), "guest": True} for c in near if c < home)])
            return pd.Series(out)

        split = rest.join(pivots, "shard").withColumn("to", F.explode(cells("shard", "node", "embedding", "guest", "p")))
        held = saved(split.select("node", "embedding", "copies", F.concat_ws(".", "shard", "to.c").alias("shard"), "to.guest"))
    if done is None:
        return held.withColumn("part", F.lit(-1).cast("long"))
    held = saved(done.unionByName(held))
    parts = held.where("guest").groupBy("shard").agg(F.ceil(F.count("*") / SHARD).alias("parts"))
    own = F.when(F.col("guest"), F.array(F.pmod(F.xxhash64("node"), F.col("parts")))).otherwise(
        F.sequence(F.lit(-1).cast("long"), F.coalesce("parts", F.lit(0).cast("long")) - 1))
    return held.join(parts, "shard", "left").withColumn("part", F.explode(own)).drop("parts")


def pruned_lists(x: np.ndarray) -> list[np.ndarray]:
    """The neighbour list of every row of the unit vectors ``x``, reverse edges included."""
    n = len(x)
    rng = np.random.default_rng(n)
    edges = []
    for at in range(0, n, QUERIES):
        close = x[at : at + QUERIES] @ x.T
        rows = np.arange(len(close))
        close[rows, at + rows] = -np.inf
        k = min(3 * NEAR, n - 1)
        for some, keep in ((np.argpartition(-close, k - 1, axis=1)[:, :k], NEAR), (rng.integers(0, n, (len(close), k)), FAR)):
            own = np.take_along_axis(close, some, axis=1)
            order = np.argsort(-own, axis=1, kind="stable")
            some, own = np.take_along_axis(some, order, axis=1), np.take_along_axis(own, order, axis=1)
            among = np.einsum("qid,qjd->qij", x[some], x[some])
            open_, picked = np.isfinite(own), np.zeros(len(close), int)
            for i in range(k):
                take = open_[:, i] & (picked < keep)
                picked += take
                edges.append(np.c_[at + rows[take], some[take, i]])
                # A later candidate goes when the one just taken is clearly nearer to it than the vector itself.
                covered = ALPHA * (1 - among[:, i]) < 1 - own
                covered[:, : i + 1] = False
                open_ &= ~(covered & take[:, None])
    a, b = np.concatenate(edges).T
    both = np.unique(np.r_[a * n + b, b * n + a])
    a, b = np.divmod(both, n)
    return np.split(b, np.searchsorted(a, np.arange(1, n)))


def in_range(x: np.ndarray, lists: list[np.ndarray], cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query, found) positions of vectors whose cosine is ``cosine`` or more, block by block of queries."""
    n = len(x)
    sizes = np.fromiter(map(len, lists), np.int64, n)
    start, flat = np.cumsum(sizes) - sizes, np.concatenate(lists).astype(np.int64)
    medoid = int((x @ x.mean(axis=0)).argmax())
    for at in range(0, n, QUERIES):
        own = np.arange(at, min(at + QUERIES, n))
        q = len(own)
        close = np.full((q, n), -np.inf)
        open_ = np.zeros((q, n), bool)
        rows, cols = np.tile(np.arange(q), 2), np.r_[own, np.full(q, medoid)]
        while len(rows):
            key = np.unique(rows * n + cols)
            rows, cols = np.divmod(key, n)
            new = ~np.isfinite(close[rows, cols])
            rows, cols = rows[new], cols[new]
            close[rows, cols] = np.einsum("ij,ij->i", x[own[rows]], x[cols])
            open_[rows, cols] = True
            k = min(BEAM, n) - 1
            bar = np.minimum(cosine, -np.partition(-close, k, axis=1)[:, k])
            rows, cols = np.nonzero(open_ & (close >= bar[:, None]))
            open_[rows, cols] = False
            k = sizes[cols]
            rows, cols = np.repeat(rows, k), flat[np.repeat(start[cols], k) + spans(k)]
        a, b = np.nonzero(close >= cosine)
        other = own[a] != b
        yield own[a[other]], b[other]


def across(x: np.ndarray, guest: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like ``in_range``, by brute force and only between a guest and a vector at home."""
    own, guests = np.flatnonzero(~guest), np.flatnonzero(guest)
    home = x[own].T
    for at in range(0, len(guests), QUERIES):
        some = guests[at : at + QUERIES]
        a, b = np.nonzero(x[some] @ home >= cosine)
        yield np.r_[some[a], own[b]], np.r_[own[b], some[a]]


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93, audited: int = 200) -> DataFrame:
    """(vec_id, n_links, component_id, kept, exact_links) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors link when their labels are equal and their cosine is ``cosine`` or more. ``n_links`` counts the rows
    linked to this one, ``component_id`` is the smallest vec_id reachable over links, ``kept`` marks the rows with
    that id. ``exact_links`` is the count by brute force, given for ``audited`` vectors. Vectors that are null,
    empty, zero or hold null or non-finite numbers, and rows without label, link with nothing; so do vectors
    of different lengths. Repeated rows link like equal vectors. Other columns are ignored.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    good = usable(rows)
    nodes = saved(good.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))

    def search(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("node", ignore_index=True)
        ids, n = part["node"].to_numpy(), len(part)
        count, root = np.zeros(n, np.int64), np.arange(n)
        at_home = part["part"].iloc[0] < 0
        if n > 1:
            x, copies = _unit(part["embedding"]), part["copies"].to_numpy()
            for a, b in in_range(x, pruned_lists(x), cosine) if at_home else across(x, part["guest"].to_numpy(bool), cosine):
                np.add.at(count, a, copies[b])
                held = np.flatnonzero(root != np.arange(n))
                root = spanning_forest(n, np.r_[a, held], np.r_[b, root[held]])
        out = pd.DataFrame({"node": ids, "found": count, "root": ids[root]})
        return out if at_home else out[count > 0]

    found = saved(into_shards(nodes, cosine).groupBy("shard", "part").applyInPandas(search, "node long, found long, root long"))
    groups = connected_components(found.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    by_node = (found.groupBy("node").agg(F.sum("found").alias("found"))
               .join(groups, "node", "left").join(nodes, "node").select(
        F.col("label").alias("l"), F.col("embedding").alias("e"), (F.col("found") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")))
    exact = audit(good, cosine, audited)
    linked = good.join(by_node, (F.col("label") == F.col("l")) & (F.col("embedding") == F.col("e"))).select(
        F.col("vec_id").alias("v"), "n_links", "component_id").distinct()
    links = F.coalesce("n_links", F.lit(0))
    first = F.coalesce("component_id", "vec_id")
    return (rows.select("vec_id").join(linked, F.col("vec_id") == F.col("v"), "left").join(F.broadcast(exact), "vec_id", "left")
            .select("vec_id", links.cast("long").alias("n_links"), first.alias("component_id"),
                    F.coalesce(F.col("vec_id") == first, F.lit(True)).alias("kept"), "exact_links"))


def audit(vectors: DataFrame, cosine: float, sample: int) -> DataFrame:
    """(vec_id, exact_links): the links of ``sample`` vectors, the first by a hash of the id, against all rows."""
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vec_id", "label", "embedding").toPandas()
    if not len(chosen):
        return vectors.select("vec_id", F.lit(0).cast("long").alias("exact_links"))
    by_kind = {k: (g["vec_id"].to_numpy(), _unit(g["embedding"])) for k, g in
               chosen.groupby([chosen["label"], chosen["embedding"].map(len)])}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for kind, part in batch.groupby([batch["label"], batch["embedding"].map(len)]):
                if kind in by_kind:
                    ids, x = by_kind[kind]
                    yield pd.DataFrame({"vec_id": ids, "n": (x @ _unit(part["embedding"]).T >= cosine).sum(axis=1)})

    # Every vector also finds itself.
    return vectors.select("label", "embedding").mapInPandas(count, "vec_id long, n long").groupBy("vec_id").agg(
        (F.sum("n") - 1).alias("exact_links"))
