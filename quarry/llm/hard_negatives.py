"""Hard negatives: for an anchor and a positive, other-label vectors that score almost as high as the positive.

All vectors are laid out along a Hilbert curve and written as Parquet blocks of neighbours. Beside its vectors a
block has a zone map, the least and greatest value of every dimension. From it and an anchor's vector, interval
arithmetic bounds every score that the anchor can have in the block. A search asks for the best rows in windows
of scores; only the blocks whose bounds meet a window are read, and each is compared with many anchors at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.llm.common import saved
from quarry.session import fresh_path

# Vectors in a block, anchors that are compared with a block at once, and zone maps that are looked through at once.
BLOCK, GROUP, ZONES = 1024, 512, 2048
# Blocks that a task compares with a group, on average.
TOGETHER = 8
# Blocks that the first look for positives reads for each group of anchors.
FIRST = 4
PACKED = ("block long, dims int, wide boolean, ids binary, labels binary, vectors binary, low array<double>, high array<double>, "
          "n_windows int, from binary, upto binary")
FOUND = "anchor long, at int, score long, id long"


def hilbert_keys(vectors: np.ndarray) -> list[bytes]:
    """Place of each vector's direction on a Hilbert curve with four steps in every dimension, as sortable bytes."""
    if not vectors.shape[1]:
        return [b""] * len(vectors)
    scale = np.sqrt(np.maximum((vectors * vectors).mean(axis=1, keepdims=True), 1e-300))
    # Quartiles of a normal distribution, which the components of a random direction follow.
    axes = np.searchsorted([-0.6745, 0.0, 0.6745], vectors / scale).astype(np.uint8).T.copy()
    # Inside each half of an axis the curve is turned or mirrored; the lower bits are put straight, then Gray-coded.
    for axis in axes:
        upper = axis > 1
        swap = np.where(upper, 0, (axes[0] ^ axis) & 1).astype(np.uint8)
        axes[0] ^= np.where(upper, 1, swap).astype(np.uint8)
        axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    axes ^= axes[-1] >> 1
    return [row.tobytes() for row in np.packbits(np.concatenate([axes >> 1, axes & 1]).T, axis=1)]


def _matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors as rows; where they differ in length, the shorter ones end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` (id, label, vector, windows) in blocks of up to ``size`` neighbours on the curve, each id once."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, made, last = [], 0, 0, None

        def close(table: pa.Table) -> pa.RecordBatch:
            table = table.sort_by("id").combine_chunks()
            column = lambda name: table[name].chunk(0)
            values, ends = _matrix(column("vector")), column("windows").flatten()
            wide = bool(np.abs(values).max(initial=0) > 32767)
            row = {
                "block": (table["part"][0].as_py() << 32) + made, "dims": values.shape[1], "wide": wide,
                "ids": column("id").to_numpy().astype("<i8").tobytes(), "labels": column("label").to_numpy().astype("<i8").tobytes(),
                "vectors": values.astype("<f8" if wide else "<i2").tobytes(),
                "low": values.min(axis=0).tolist(), "high": values.max(axis=0).tolist(), "n_windows": len(ends) // len(table),
                "from": ends.field("from").to_numpy(zero_copy_only=False).astype("<f8").tobytes(),
                "upto": ends.field("upto").to_numpy(zero_copy_only=False).astype("<f8").tobytes()}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in filter(len, batches):
            ids = batch["id"].to_numpy()
            # Copies of a row are neighbours.
            batch = batch.filter(pa.array(ids != np.r_[ids[:1] - 1 if last is None else last, ids[:-1]]))
            last = ids[-1:]
            while len(batch):
                some = batch.slice(0, size - n)
                held.append(some)
                n += len(some)
                batch = batch.slice(len(some))
                if n == size:
                    yield close(pa.Table.from_batches(held))
                    held, n, made = [], 0, made + 1
        if n:
            yield close(pa.Table.from_batches(held))

    schema = to_arrow_schema(StructType.fromDDL(PACKED))
    key = F.arrow_udf(lambda v: pa.array(hilbert_keys(_matrix(v)), pa.binary()), "binary")("vector")
    laid = saved(rows.withColumn("key", key)).repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    return laid.select(F.spark_partition_id().cast("long").alias("part"), "id", "label", "vector", "windows").mapInArrow(pack, PACKED)


def _unpacked(row: dict) -> tuple[np.ndarray, ...]:
    ids, labels = (np.frombuffer(row[c], "<i8") for c in ("ids", "labels"))
    values = np.frombuffer(row["vectors"], "<f8" if row["wide"] else "<i2").astype(np.float64).reshape(len(ids), row["dims"])
    start, end = (np.frombuffer(row[c], "<f8").reshape(len(ids), row["n_windows"]) for c in ("from", "upto"))
    return ids, labels, values, start, end


def score_bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product that each vector can have with anything between ``low`` and ``high`` of each zone."""
    d = min(vectors.shape[1], low.shape[1])
    up, down = np.maximum(vectors[:, :d], 0), np.minimum(vectors[:, :d], 0)
    low, high = low[:, :d].T, high[:, :d].T
    # Room for rounding, which only values beyond 2**53 need.
    room = 1e-12 * (np.abs(vectors[:, :d]) @ np.maximum(np.abs(low), np.abs(high)))
    return up @ low + down @ high - room, up @ high + down @ low + room


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exact up to 2**53."""
    d = min(a.shape[1], b.shape[1])
    return np.clip(a[:, :d] @ b[:, :d].T, -9.2e18, 9.2e18).astype(np.int64)


def _zone_lists(blocks: DataFrame) -> tuple[DataFrame, int]:
    """The zone maps of ``blocks`` in lists of about ``ZONES``, and the number of lists."""
    n = max(1, math.ceil(blocks.count() / ZONES))
    part = F.pmod(F.xxhash64("block"), F.lit(n)).cast("int").alias("part")
    return blocks.select(part, F.struct("block", "low", "high").alias("zone")).groupBy("part").agg(
        F.collect_list("zone").alias("zones")), n


def _to_read(groups: DataFrame, zones: DataFrame, n: int, first: int | None) -> DataFrame:
    """(group, block) wherever a score in the block can lie in a window of the group's anchors.

    With ``first``, only so many blocks of each list and group: those with the highest bounds.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, _, values, start, end = _unpacked(row)
                dims = max((len(z["low"]) for z in row["zones"]), default=0)
                low, high = (np.array([z[c] + [0.0] * (dims - len(z[c])) for z in row["zones"]]).reshape(-1, dims) for c in ("low", "high"))
                least, most = score_bounds(values, low, high)
                meets = np.zeros(least.shape, bool)
                for w in range(start.shape[1]):
                    meets |= (most >= start[:, w : w + 1]) & (least <= end[:, w : w + 1]) & (start[:, w : w + 1] <= end[:, w : w + 1])
                at = np.flatnonzero(meets.any(axis=0))
                if first:
                    at = at[np.argsort(-most.mean(axis=0)[at], kind="stable")[:first]]
                yield pa.RecordBatch.from_pydict({"group": pa.array([row["block"]] * len(at), pa.int64()),
                                                  "block": pa.array([row["zones"][i]["block"] for i in at], pa.int64())})

    parts = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return parts.join(zones, "part").mapInArrow(choose, "group long, block long")


def _best(groups: DataFrame, blocks: DataFrame, pairs: DataFrame, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows of the blocks in each window (anchor, at, score, id, rank): of the anchor's label, or of others."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, anchors, scores, found = None, None, None, None

        def result() -> pa.RecordBatch:
            i, w, j = np.nonzero(scores != NONE)
            return pa.RecordBatch.from_pydict({"anchor": anchors[0][i], "at": w.astype(np.int32), "score": scores[i, w, j], "id": found[i, w, j]})

        for batch in batches:
            for row in batch.to_pylist():
                if row["g"]["block"] != group:
                    if anchors:
                        yield result()
                    group, anchors = row["g"]["block"], _unpacked(row["g"])
                    scores = np.full((*anchors[3].shape, k), NONE)
                    found = np.zeros(scores.shape, np.int64)
                ids, labels, values, _, _ = _unpacked(row["b"])
                own, own_labels, vectors, start, end = anchors
                # Anchors for which the block can still improve a window: its least score or the worst of k found.
                most = score_bounds(vectors, np.array([row["b"]["low"]]), np.array([row["b"]["high"]]))[1]
                some = np.flatnonzero((most >= np.maximum(start, scores[:, :, -1])).any(axis=1))
                if not len(some):
                    continue
                here = inner_products(vectors[some], values)
                here[((own_labels[some, None] == labels) != same) | (own[some, None] == ids)] = NONE
                # Rows lie in the order of their ids, which so decides between equal scores.
                order = np.argsort(-here, axis=1, kind="stable")
                ranked = np.take_along_axis(here, order, 1)
                for w in range(start.shape[1]):
                    place = (here > end[some, w : w + 1]).sum(axis=1)[:, None] + np.arange(k)
                    inside = place < here.shape[1]
                    place = np.minimum(place, here.shape[1] - 1)
                    new = np.take_along_axis(ranked, place, 1)
                    new[~inside | (new < start[some, w : w + 1])] = NONE
                    both = np.c_[scores[some, w], new]
                    both_ids = np.c_[found[some, w], ids[np.take_along_axis(order, place, 1)]]
                    top = np.lexsort((both_ids, -both), axis=1)[:, :k]
                    scores[some, w], found[some, w] = np.take_along_axis(both, top, 1), np.take_along_axis(both_ids, top, 1)
        if anchors:
            yield result()

    work = pairs.join(blocks.select("block", F.struct("*").alias("b")), "block").join(
        groups.select(F.col("block").alias("group"), F.struct("*").alias("g")), "group")
    # A task merges what it finds for a group in some blocks before it is shuffled.
    slices = max(1, math.ceil(pairs.count() / max(1, groups.count()) / TOGETHER))
    part = F.pmod(F.xxhash64("block"), F.lit(slices))
    rows = work.repartition("group", part).sortWithinPartitions("group", "block").select("g", "b").mapInArrow(search, FOUND)
    order = Window.partitionBy("anchor", "at").orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


# Stands for no score.
NONE = np.int64(-(2**63) + 1)
EVERY = "array(named_struct('from', double('-inf'), 'upto', double('inf')))"


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, share: tuple[int, int] = (80, 100)) -> DataFrame:
    """Hard negatives for ``anchors`` (id, label, vector) among ``vectors`` (the same columns), as one row each.

    Scores are inner products of vectors of whole numbers, exact up to 2**53. An anchor's positives are the ``positives`` other rows
    of its label with the highest scores; for each, the ``negatives`` best rows of other labels are returned whose
    score is at most the positive's and at least ``share`` (a fraction as two whole numbers) of it. The smaller id
    comes first among equal scores. Rows with a null id, label, vector or component or a component that is not
    finite take no part, a repeated row counts once, and a short vector counts as if it ended in zeros.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score), all long but ``rank``, which
    counts from 1 for each positive. The work grows with anchors times rows where bounds rule nothing out, and is
    done in blocks: no task holds more than a group of anchors, a block and a list of zone maps at a time.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>")).where(
            F.col("id").isNotNull() & F.col("label").isNotNull() & sound)

    path = fresh_path(spark, "vector-blocks")
    _packed(usable(vectors).withColumn("windows", F.expr(EVERY)), BLOCK).write.parquet(path)
    blocks = spark.read.parquet(path)
    zones, n = _zone_lists(blocks)
    zones = saved(zones)
    asking = saved(usable(anchors))

    def search(windows: DataFrame, same: bool, k: int, first: int | None = None) -> DataFrame:
        groups = saved(_packed(windows, GROUP))
        return saved(_best(groups, blocks, saved(_to_read(groups, zones, n, first)), same, k))

    # A look into the likeliest blocks gives a score that the positives must reach, which rules out other blocks.
    near = search(asking.withColumn("windows", F.expr(EVERY)), True, positives, FIRST)
    reached = near.where(F.col("rank") == positives).select(F.col("anchor").alias("id"), "score")
    window = lambda low, high: F.struct(low.cast("double").alias("from"), high.cast("double").alias("upto"))
    above = window(F.coalesce("score", F.lit(float("-inf"))), F.lit(float("inf")))
    best = search(asking.join(reached, "id", "left").select("id", "label", "vector", F.array(above).alias("windows")), True, positives)

    part, whole = share
    least = F.expr(f"(score * {part} + pmod(-score * {part}, {whole})) div {whole}")
    found = F.array_sort(F.collect_list(F.struct("rank", window(least, F.col("score")).alias("window"))))
    ranked = best.groupBy(F.col("anchor").alias("id")).agg(found.alias("found"))
    # Every anchor gets as many windows; those beyond its positives hold nothing.
    nothing = window(F.lit(1), F.lit(0))
    windows = F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda i: F.coalesce(F.get("found", i - 1)["window"], nothing))
    hard = search(asking.join(ranked, "id").select("id", "label", "vector", windows.alias("windows")), False, negatives)
    pairs = best.select("anchor", (F.col("rank") - 1).alias("at"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(pairs, ["anchor", "at"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
