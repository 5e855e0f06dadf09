"""Repeatable sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, key: str, n: int, seed: int = 0) -> DataFrame:
    """A fixed-size sample, the same for the same input, ``n`` and ``seed``.

    Rows are ranked by a seeded hash of ``key`` (then the key itself) and the
    first ``n`` are kept; each task keeps only its ``n`` best before merging.
    """
    rank = F.xxhash64(F.col(key), F.lit(seed))
    return df.orderBy(rank, F.col(key)).limit(n)
