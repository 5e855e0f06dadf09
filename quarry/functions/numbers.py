"""Numeric column expressions: money, parsed amounts and temperatures."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Money is summed as an exact decimal with two places and returned as double.
MONEY = "decimal(18,2)"

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: ColumnOrName) -> Column:
    """A two-decimal money value as an exact decimal."""
    return _col(c).cast(MONEY)


def money_sum(c: ColumnOrName) -> Column:
    """Exact sum of a money column (nulls ignored; null if all are null)."""
    return F.sum(money(c))


def as_double(c: ColumnOrName) -> Column:
    return _col(c).cast("double")


def parse_amount(c: ColumnOrName, default: float | None = -1.0) -> Column:
    """Read amount text as a double.

    Surrounding white space is removed; a plain decimal number (``1e3`` too) is
    read, anything else (empty, null, ``NaN``, ``1,250.00``, ``$20.00``, ``-``)
    gives ``default``.
    """
    trimmed = F.regexp_replace(_col(c), r"^\s++|(?<!\s)\s++\z", "")
    value = F.when(trimmed.rlike(PLAIN_NUMBER), trimmed.try_cast("double"))
    if default is None:
        return value
    return F.coalesce(value, F.lit(float(default)))


def tenths_celsius_to_fahrenheit(c: ColumnOrName) -> Column:
    """Tenths of a degree Celsius to degrees Fahrenheit, exactly: x * 0.18 + 32."""
    return _col(c).cast("decimal(12,0)") * F.lit(Decimal("0.18")) + F.lit(Decimal(32))


def mean_half_up(total: Column, count: Column, scale: int = 2) -> Column:
    """``total / count`` as a double, rounded half up once.

    The narrowed types leave the quotient 15 decimal places, enough for up to 10^12 values; with wider ones
    the division itself would round to 6 places first.
    """
    return F.round(total.cast("decimal(24,2)") / count.cast("decimal(12,0)"), scale).cast("double")


def amount_sums(c: ColumnOrName) -> tuple[Column, Column]:
    """Two sums that together are the sum of a double column: one exact over ordinary amounts, one for the rest.

    An ordinary amount is below 10^9 and has at most 18 decimal places, so equal totals are equal whatever the
    order in which rows are added.
    """
    value = _col(c)
    exact = F.when(F.abs(value) < 1e9, value.cast("decimal(27,18)"))
    ordinary = exact.cast("double") == value
    return (F.coalesce(F.sum(F.when(ordinary, exact)), F.lit(0).cast("decimal(37,18)")),
            F.coalesce(F.sum(F.when(~F.coalesce(ordinary, F.lit(False)), value)), F.lit(0.0)))


def amount_sum(c: ColumnOrName) -> Column:
    """The sum of a column of amounts as a double (nulls count as 0)."""
    exact, rest = amount_sums(c)
    return exact.cast("double") + rest


def round_half_up(c: ColumnOrName, scale: int = 2) -> Column:
    """Round half up (on decimals this is exact)."""
    return F.round(_col(c), scale)
