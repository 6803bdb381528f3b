"""Expressions for parsing the names and contents of flight sensor files."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    greatest,
    lit,
    octet_length,
    regexp_extract_all,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from wearwatch.functions.dates import parse_day
from wearwatch.functions.numbers import DECIMAL_CHARACTERS, is_finite, parse_decimal

# File name format, e.g. 050124-AMS-OSL-0417-QA-ABC.csv, and the (start, length) of each field after the date.
_FILE_NAME_PATTERN = r"^\d{6}-[A-Z]{3}-[A-Z]{3}-\d{4}-[A-Z]{2}-[A-Z]{3}\.csv\z"
NAME_PARTS = {
    "origin": (8, 3),
    "destination": (12, 3),
    "flight_no": (16, 4),
    "aircraft": (21, 6),
}

# Lines have the format "time;series;value". Means exclude the header and the last two lines of a file:
# the final reading and the empty string after the trailing newline.
HEADER = "date;series;value"
TIME_FIELD, SERIES_FIELD, VALUE_FIELD = range(3)
FIRST_BODY_LINE = 2
TAIL_LINES = 2

# Matches a newline, two fields, and a third with a candidate decimal number, optionally padded with whitespace.
_WHITESPACE_PATTERN = r"[ \t\r\x0b\f]*"
_VALUE_LINE_PATTERN = rf"\n[^;\n]*;[^;\n]*;{_WHITESPACE_PATTERN}({DECIMAL_CHARACTERS}){_WHITESPACE_PATTERN}(?![^;\n])"


def file_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def flight_day(name: Column) -> Column:
    """Parse the flight date from a file name, returning null if the name is malformed or the date is invalid."""
    return when(name.rlike(_FILE_NAME_PATTERN), parse_day(name.substr(1, 6)))


def split_lines(content: Column | str) -> Column:
    """Split the content on newlines, keeping empty strings."""
    return split(content, "\n")


def split_before_tail(content: Column) -> tuple[Column, Column]:
    """Split file content into (header and body, tail). The tail starts at the newline before the last two lines."""
    tail = substring_index(content, "\n", -TAIL_LINES)
    offset = greatest(octet_length(content) - octet_length(tail) - 1, lit(0))
    # Slice by bytes so that Spark does not have to count the characters of the whole string.
    raw_bytes = content.cast("binary")
    return substr(raw_bytes, lit(1), offset).cast("string"), substr(
        raw_bytes, offset + 1
    ).cast("string")


def finite_values(text: Column) -> Column:
    """Extract the finite values from all lines after the first, in one pass without splitting the text."""
    values = regexp_extract_all(text, lit(_VALUE_LINE_PATTERN)).try_cast(
        "array<double>"
    )
    return F.filter(values, is_finite)


def split_fields(line: Column) -> Column:
    """Split a line into time, series and value, where present. Any extra fields remain in one trailing element."""
    return split(line, ";", VALUE_FIELD + 2)


def line_value(line: Column) -> Column:
    """Parse a line's value field, returning null if it is missing or invalid. The result may be infinite."""
    return parse_decimal(get(split_fields(line), VALUE_FIELD))


def find_invalid_lines(body_lines: Column) -> Column:
    """Return an array of (``line_no``, ``line``) structs for the body lines that have no finite value."""
    numbered_lines = transform(
        body_lines,
        lambda line, index: struct(
            (index + FIRST_BODY_LINE).alias("line_no"), line.alias("line")
        ),
    )
    return F.filter(numbered_lines, lambda entry: ~is_finite(line_value(entry["line"])))


def line_error_reason(line: Column) -> Column:
    """Return the rejection reason for a line that has no finite value."""
    return (
        when(line.rlike(r"^\s*\z"), "blank_line")
        .when(line.contains(HEADER), "repeated_header")
        .when(get(split_fields(line), VALUE_FIELD).isNull(), "too_few_fields")
        .otherwise("bad_value")
    )
