"""General column helpers: key/value splitting, normalising, token filters, casts, labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_key_value(c: ColumnOrName, sep: str) -> Column:
    """Split at the first separator only: a struct of ``key`` and ``value`` (null when absent)."""
    parts = F.split(_col(c), sep, 2)
    return F.struct(F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value"))


def normalize(c: ColumnOrName, case: str | None = "lower", trim: bool = True) -> Column:
    """Trim surrounding spaces and fold case (``lower``, ``upper`` or None)."""
    out = _col(c)
    if trim:
        out = F.trim(out)
    if case == "lower":
        out = F.lower(out)
    elif case == "upper":
        out = F.upper(out)
    return out


def filter_tokens(tokens: ColumnOrName, min_len: int = 0, stop_words: Sequence[str] = ()) -> Column:
    """Keep tokens longer than ``min_len`` and not in ``stop_words``; repeats are kept."""
    stops = F.array(*[F.lit(w) for w in stop_words]) if stop_words else None

    def keep(t: Column) -> Column:
        cond = F.length(t) > min_len
        if stops is not None:
            cond = cond & ~F.array_contains(stops, t)
        return cond

    return F.filter(_col(tokens), keep)


def cast_checked(c: ColumnOrName, type_name: str, strict: bool = False) -> Column:
    """Cast text to ``type_name``; unreadable text gives null, or fails the job when ``strict``."""
    src = _col(c)
    value = src.try_cast(type_name)
    if not strict:
        return value
    return F.when(src.isNotNull() & value.isNull(),
                  F.raise_error(F.concat(F.lit(f"cannot read as {type_name}: "), src))).otherwise(value)


def cast_columns(df: DataFrame, types: dict[str, str], strict: bool = False) -> DataFrame:
    """Cast the named columns, keeping the others."""
    return df.select(*[cast_checked(c, types[c], strict).alias(c) if c in types else F.col(c) for c in df.columns])


def binarize_labels(c: ColumnOrName, negative: int = 2, positive: int = 4, strict: bool = False) -> Column:
    """Map ``negative`` to 0 and ``positive`` to 1; anything else is null, or an error when ``strict``."""
    src = _col(c)
    other = F.raise_error(F.concat(F.lit("unknown label: "), src.cast("string"))) if strict else F.lit(None)
    return F.when(src == negative, F.lit(0)).when(src == positive, F.lit(1)).otherwise(other.cast("int"))


def register_binarize_function(spark: SparkSession, name: str = "binarize", negative: int = 2,
                               positive: int = 4) -> None:
    """Register ``name(x)`` for SQL callers: ``negative`` gives 0, ``positive`` gives 1, else an error."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(x INT) RETURNS INT RETURN "
        f"CASE WHEN x = {negative} THEN 0 WHEN x = {positive} THEN 1 "
        f"ELSE raise_error(concat('unknown label: ', CAST(x AS STRING))) END"
    )
