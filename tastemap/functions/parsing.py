"""Strict parsing of delimited text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign, ASCII decimal digits, nothing else.
# \A and \z anchor the whole string (a plain $ would also match before a
# trailing line terminator).
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def strip_one_cr(col: Column) -> Column:
    """Remove exactly one trailing carriage return, if present."""
    return F.regexp_replace(col, r"\r\z", "")


def strict_long(col: Column) -> Column:
    """Parse a text field as a 64-bit integer, or null when it is not one.

    Only an optional sign and ASCII digits are accepted; values outside the
    64-bit range become null instead of wrapping.
    """
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("bigint"))
