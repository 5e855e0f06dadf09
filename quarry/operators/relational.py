"""Generic relational building blocks: de-duplication, unions, null handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key for tables whose repeated keys are exact copies.

    Planned as a partial then final aggregate, so copies collapse on the map
    side before the shuffle even when one key holds a large share of rows.
    """
    return df.dropDuplicates(list(keys))


def union_all(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Positional union that keeps duplicates."""
    out = first
    for other in others:
        out = out.union(other)
    return out


def require_not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows that lack any of ``cols``."""
    cond: Column = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)
