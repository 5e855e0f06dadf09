"""Top-k, per-group ranking and global positions.

Global top-k is planned as ``TakeOrderedAndProject`` (each task keeps only its
k best rows). Per-group ranking filters on ``row_number``/``rank``/
``dense_rank`` so Spark inserts a partial ``WindowGroupLimit`` before the
shuffle: a category holding a large share of the rows still ships only its
leading rows from each task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, with their 1-based position."""
    head = df.orderBy(*order).limit(k)
    if rank_col is None:
        return head
    # The window runs over at most k rows.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str | None = None) -> DataFrame:
    """At most ``n`` rows per group, the first in ``order`` (ties broken by ``order``)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    if rank_col:
        return ranked.withColumnRenamed("_rn", rank_col)
    return ranked.drop("_rn")


def dense_top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """Every row whose value is among the ``n`` best distinct values of its group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_dr", F.dense_rank().over(w)).where(F.col("_dr") <= n).drop("_dr")


def max_rows_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Every row tied for first place in its group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1).drop("_r")


def with_position(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Globally sort ``df`` and number the rows 1..n without a single-task window.

    A row id is the last sort key, so rows equal in every key (re-sent copies,
    which stay adjacent) can still be split across range partitions. The
    sorted result is checkpointed to the shared checkpoint folder (a fixed
    partitioning that survives executor loss); per-partition row counts (one
    row per partition) give each partition its starting offset, and each row
    adds its index within the partition. The output keeps the sorted order.
    """
    spark = df.sparkSession
    from quarry.session import shared_dir

    shared_dir(spark)
    tagged = df.withColumn("_row", F.monotonically_increasing_id())
    ordered = tagged.orderBy(*order, F.col("_row")).checkpoint(eager=True)
    local = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    # One row per partition of the sorted data: a bounded broadcast.
    numbered = local.join(F.broadcast(offsets), "_pid")
    index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    cols = [c for c in df.columns]
    return numbered.select((F.col("_off") + index + 1).alias(pos_col), *cols)
