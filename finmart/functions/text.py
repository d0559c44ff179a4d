"""Column expressions for raw text keys.

Source systems deliver names and codes with stray spaces and mixed case.  The
warehouse compares them *ignoring case and trailing spaces* (as a
case-insensitive, trailing-space-insensitive collation would) while a leading
space still makes a different value.  Only U+0020 counts as a space: tabs and
no-break spaces are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column) -> Column:
    """Comparison key: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(_col(c)))


def fold_trimmed(c: str | Column) -> Column:
    """Comparison key for trimmed members: lower case, spaces removed both sides."""
    return F.lower(F.trim(_col(c)))


def strip_trailing(c: str | Column) -> Column:
    """The spelling shown for untrimmed members: trailing spaces removed."""
    return F.rtrim(_col(c))


def strip_spaces(c: str | Column) -> Column:
    """The spelling shown for trimmed members: spaces removed both sides."""
    return F.trim(_col(c))


def currency_code(c: str | Column) -> Column:
    """Currency code as matched against rate tables: upper case, trailing spaces removed."""
    return F.upper(F.rtrim(_col(c)))
