"""Explicit physical layouts: clustering by key, sorting inside partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cluster_by_key(df: DataFrame, key: str, n: int = 8, by: str = "range",
                   storage: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Lay rows out in ``n`` partitions by ``key`` and keep them for reuse.

    ``range`` gives non-overlapping, increasing key ranges per partition (nulls
    together in the first); ``hash`` spreads keys by hash. Either way all rows
    of one key share a partition.
    """
    if by == "range":
        laid = df.repartitionByRange(n, F.col(key).asc_nulls_first())
    elif by == "hash":
        laid = df.repartition(n, key)
    else:
        raise ValueError(f"by must be 'range' or 'hash', not {by!r}")
    # Rows kept by an earlier call may come from files that have changed since.
    return laid.unpersist().persist(storage)


def sorted_rows_per_group(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Each group in one partition, contiguous there and sorted by ``order``; no global sort."""
    return df.repartition(key).sortWithinPartitions(F.col(key), *order)


def distribute_and_sort(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Each group in one partition; partitions sorted by ``order`` alone, so groups may interleave."""
    return df.repartition(key).sortWithinPartitions(*order)
