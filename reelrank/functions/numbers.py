"""Strict numeric parsers for string columns. Each returns null for input that does not match its format.

A plain cast is too lenient: it also accepts ``NaN``, ``1f`` and whitespace-padded text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for the accepted formats. Each must match the entire string.
SIGNED_INTEGER = "[+-]?[0-9]+"
UNSIGNED_ID = "[0-9]{1,18}"
DECIMAL_NUMBER = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
RATING = "[0-9]{1,2}([.][0-9]+)?"
YEAR = "[0-9]{4}"


def is_finite(number: Column) -> Column:
    """Return false for positive or negative infinity and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def int32(text: Column) -> Column:
    """Parse a signed 32-bit integer; ``02`` and ``+2`` both parse as 2."""
    return _cast_if_matches(text, SIGNED_INTEGER, "int")


def unsigned_id(text: Column) -> Column:
    """Parse an unsigned id of up to 18 digits, which always fits in a 64-bit integer."""
    return _cast_if_matches(text, UNSIGNED_ID, "bigint")


def finite_decimal(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent as a finite double."""
    return F.when(
        is_finite(text.try_cast("double")),
        _cast_if_matches(text, DECIMAL_NUMBER, "double"),
    )


def rating(text: Column) -> Column:
    """Parse an audience rating such as ``7.5``; ``n/a`` and ``7,5`` return null."""
    return _cast_if_matches(text, RATING, "double")


def calendar_year(text: Column) -> Column:
    """Parse a year of exactly four digits."""
    return _cast_if_matches(text, YEAR, "int")


def _cast_if_matches(text: Column, pattern: str, sql_type: str) -> Column:
    return F.when(text.rlike(f"\\A(?:{pattern})\\z"), text.try_cast(sql_type))
