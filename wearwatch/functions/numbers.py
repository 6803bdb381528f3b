"""Strict parsing of numbers from text."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, lit, substring_index, when

# Spark's cast also accepts "NaN", "inf", "1d" and "0x1p3". Restricted to these characters, it accepts
# exactly the decimal numbers, and checking the characters costs half as much as checking the grammar.
DECIMAL_CHARACTERS = r"[-+.0-9eE]+"
_WITHOUT_EXPONENT = r"[+-]?\d+(?:\.\d*)?"


def is_finite(number: Column) -> Column:
    """Return whether the number is finite: false for null, NaN and both infinities. Never returns null."""
    return coalesce(F.abs(number) < math.inf, lit(False))


def finite_or_null(number: Column) -> Column:
    """Return the number if it is finite, otherwise null."""
    return when(F.abs(number) < math.inf, number)


def parse_decimal(text: Column, as_type: str = "double") -> Column:
    """Parse ``text`` as a decimal number, ignoring surrounding ASCII whitespace. Return null if it is invalid.

    A number too large for the type overflows to infinity; check the result with `is_finite`.
    """
    return when(_matches_with_padding(text, DECIMAL_CHARACTERS), text.try_cast(as_type))


def parse_whole(text: Column) -> Column:
    """Parse ``text`` as a 32-bit integer, truncating any fractional part. Return null if it is invalid."""
    return when(
        _matches_with_padding(text, _WITHOUT_EXPONENT),
        substring_index(text, ".", 1).try_cast("int"),
    )


def null_to_zero(number: Column | str) -> Column:
    """Replace null with zero, for counts and sums with no matching rows."""
    return coalesce(number, lit(0))


def array_sum(numbers: Column | str) -> Column:
    """Sum an array of doubles."""
    return aggregate(numbers, lit(0.0), lambda total, number: total + number)


def _matches_with_padding(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^\s*{pattern}\s*\z")
