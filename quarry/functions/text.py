"""String column expressions shared by the text, log, graph and catalog jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python worker.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters a JVM ``String.trim`` removes: every code point up to U+0020.
JVM_BLANK = r"[\x00-\x20]"

# A word of the index jobs: a maximal run of ASCII letters, digits and underscore.
ASCII_WORD = "[A-Za-z0-9_]+"

# Characters ``clean_text`` deletes: byte-order mark, carriage return, line feed,
# parentheses, apostrophe, double quote, comma, full stop and asterisk.
CLEAN_DELETED = "\ufeff\r\n()'\",.*"



def empty_strings() -> Column:
    """An empty ``array<string>``."""
    return F.array().cast("array<string>")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A separator of ``jvm_split``: one character (literal, escaped or a class), optionally repeated.
_SEPARATOR = re.compile(r"^(\\.|\[[^\]]+\]|[^\\\[\]+*?{}()|^$.])\+?$")


def jvm_split(c: ColumnOrName, pattern: str) -> Column:
    """Split on a separator the way ``java.lang.String.split`` does.

    Trailing empty pieces are dropped, an empty string gives one empty piece,
    and a string made only of separators gives no piece. Spark's ``split``
    keeps trailing empty pieces, which would inflate counts and degrees.

    ``pattern`` is one character, escaped character or character class,
    optionally followed by ``+`` (``","``, ``"\\|"``, ``"\\s+"``). The trailing
    run of separators is removed in linear time: the look-behind starts one
    attempt per run and the possessive quantifier never backtracks.
    """
    if not _SEPARATOR.match(pattern):
        raise ValueError(f"separator must be a single character or class, optionally with '+': {pattern!r}")
    unit = pattern[:-1] if pattern.endswith("+") else pattern
    s = _col(c)
    stripped = F.regexp_replace(s, f"(?<!{unit}){unit}++\\z", "")
    return (
        F.when(s == "", F.array(F.lit("")))
        .when(stripped == "", empty_strings())
        .otherwise(F.split(stripped, pattern, -1))
    )


def jvm_trim(c: ColumnOrName) -> Column:
    """Remove leading and trailing characters up to U+0020, as a JVM ``trim``."""
    return F.regexp_replace(_col(c), f"^{JVM_BLANK}++|(?<!{JVM_BLANK}){JVM_BLANK}++\\z", "")


def text_lines(c: ColumnOrName) -> Column:
    """The lines of a text: pieces between line feeds.

    The empty piece after a final line feed is not a line and an empty text has
    no lines; carriage returns stay part of their line.
    """
    s = _col(c)
    return F.when(s == "", empty_strings()).otherwise(
        F.split(F.regexp_replace(s, "\n\\z", ""), "\n", -1)
    )


def ascii_words(c: ColumnOrName) -> Column:
    """Maximal runs of ASCII letters, digits and underscore; any other character separates."""
    return F.regexp_extract_all(_col(c), F.lit(ASCII_WORD), 0)


def base_name(c: ColumnOrName) -> Column:
    """The text after the last slash of a path."""
    return F.substring_index(_col(c), "/", -1)


def clean_text(c: ColumnOrName) -> Column:
    """Tabs become spaces; the characters of ``CLEAN_DELETED`` are deleted."""
    return F.translate(_col(c), "\t" + CLEAN_DELETED, " ")


def strict_long(c: ColumnOrName) -> Column:
    """Read an optionally signed run of ASCII digits as a bigint, else null."""
    s = _col(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast("bigint"))


def field(parts: Column, index: int) -> Column:
    """Element ``index`` (0-based) of an array, null when the array is shorter."""
    return F.get(parts, index)


def pair_text(key: ColumnOrName, value: ColumnOrName) -> Column:
    """Render a key and value as ``(key,value)``, nulls printed as ``null``."""
    return F.format_string("(%s,%s)", _col(key), _col(value))
