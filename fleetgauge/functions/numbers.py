"""Parse and validate numeric strings. Invalid input parses to null and never raises, even in ANSI mode."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than a cast, which also accepts "NaN", "1d", hexadecimal numbers and tabs.
DECIMAL_PATTERN = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"
INTEGER_PATTERN = r"[+-]?[0-9]++"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, passing existing Columns through."""
    return F.col(column) if isinstance(column, str) else column


def matches_fully(column: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Anchoring with ``$`` would allow a trailing newline."""
    return as_column(column).rlike(rf"\A(?:{pattern})\z")


def is_finite(column: Column | str) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(column) <= sys.float_info.max


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(column), as_column(column))


def is_decimal(column: Column | str) -> Column:
    """Check whether the string is a finite decimal number, allowing surrounding spaces. Nulls propagate."""
    column = as_column(column)
    return matches_fully(column, DECIMAL_PATTERN) & is_finite(column.try_cast("double"))


def to_decimal(column: Column | str) -> Column:
    """Parse a decimal string as a DOUBLE, returning null if it is invalid or non-finite."""
    column = as_column(column)
    return F.when(is_decimal(column), column.try_cast("double"))


def to_integer(column: Column | str) -> Column:
    """Parse optionally signed ASCII digits as a BIGINT, returning null on invalid input or overflow."""
    column = as_column(column)
    return F.when(matches_fully(column, INTEGER_PATTERN), column.try_cast("bigint"))
