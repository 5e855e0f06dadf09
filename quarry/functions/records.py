"""Record-shaping expressions: JSON rendering and nested structures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_as_json(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One compact JSON object per row, keys in column order, null fields left out."""
    cols = columns or df.columns
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def format_report(template: str, *cols: Column | str) -> Column:
    """A report line from a ``%s``-style template (Java format rules; ``%.2f`` needs a double)."""
    return F.format_string(template, *[F.col(c) if isinstance(c, str) else c for c in cols])
