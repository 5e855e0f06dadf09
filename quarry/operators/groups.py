"""Per-group lists, their flattening, and simple keyed counts.

A list per group is one row per key by definition, so a key holding a large
share of the rows makes one large row; the collections are still built with
partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_by_key(df: DataFrame, key: str, fields: Sequence[str], name: str = "items") -> DataFrame:
    """Per key, every row as a struct of ``fields``, sorted by the fields in order."""
    return df.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(name))


def sorted_lists_per_group(df: DataFrame, key: str, value: str, tie: str, descending: bool = False,
                           name: str = "items") -> DataFrame:
    """Per key, a list of (``value``, ``tie``) sorted by ``value`` in either direction, ties by ``tie`` ascending.

    Rows with a null ``value`` are left out.
    """
    v = F.col(value)
    entries = F.array_sort(F.collect_list(F.struct((-v if descending else v).alias("k"), F.col(tie), v)))
    return df.where(v.isNotNull()).groupBy(key).agg(
        F.transform(entries, lambda e: F.struct(e[value].alias(value), e[tie].alias(tie))).alias(name)
    )


def flatten_groups(df: DataFrame, key: str, list_col: str, pos: str | None = "pos") -> DataFrame:
    """One row per list element (its struct fields as columns), with its 1-based position."""
    fields = df.schema[list_col].dataType.elementType.fieldNames()
    exploded = df.select(key, F.posexplode(list_col).alias("_idx", "_e"))
    cols = [F.col(key)] + [F.col(f"_e.{f}").alias(f) for f in fields]
    if pos:
        cols.append((F.col("_idx") + 1).cast("int").alias(pos))
    return exploded.select(*cols)


def interaction_counts(df: DataFrame, user: str, item: str, name: str = "rating") -> DataFrame:
    """Number of rows per (user, item), labelled ``name``."""
    return df.groupBy(user, item).agg(F.count(F.lit(1)).alias(name))


def parity_counts(df: DataFrame, col: str, distinct: bool = True) -> DataFrame:
    """Counts of even (``pair``) and odd (``impair``) values of ``col``, distinct values by default."""
    parity = F.when(F.col(col) % 2 == 0, F.lit("pair")).otherwise(F.lit("impair"))
    count = F.count_distinct(col) if distinct else F.count(F.lit(1))
    return df.where(F.col(col).isNotNull()).groupBy(parity.alias("parity")).agg(count.alias("count"))


def nest_columns(df: DataFrame, keep: Sequence[str], structs: dict[str, Sequence[str]]) -> DataFrame:
    """Keep ``keep`` columns and group others into named structs: ``{"header": ["a", "b"]}``."""
    nested: list[Column] = [F.struct(*cols).alias(name) for name, cols in structs.items()]
    return df.select(*keep, *nested)
