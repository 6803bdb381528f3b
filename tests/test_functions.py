"""Tests for number, date and timestamp parsing."""

import math
import re
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, format_string

from wearwatch.functions import dates, flight_files, numbers
from wearwatch.sources.scratch import create_small_dataframe

# The malformed inputs in this module are synthetic test data.
CASES = {
    numbers.parse_decimal: {
        "33.81": 33.81,
        " \t-.5e1\r\n": -5.0,
        "+6.": 6.0,
        "1e999": float("inf"),
        **dict.fromkeys(
            [
                None,
                "",
                ".",
                "e5",
                "1e",
                "NaN",
                "inf",
                "1d",
                "0x10",
                "2,5",
                "1 2",
                "\x001",
                " 1",
            ]
        ),
    },
    numbers.parse_whole: {
        "-3.75": -3,
        " +4 ": 4,
        "2147483647.9": 2147483647,
        **dict.fromkeys([None, "", "two", ".5", "1e2", "2147483648"]),
    },
    dates.parse_day: {
        "290224": date(2024, 2, 29),
        "311268": date(2068, 12, 31),
        "010169": date(1969, 1, 1),
        "290200": date(2000, 2, 29),
        **dict.fromkeys(
            [None, "290223", "000124", "011324", "10124", "0101245", "010124\n"]
        ),
    },
    dates.parse_reading_time: {
        "2024-03-10 02:30:00.250": datetime(2024, 3, 10, 2, 30, 0, 250000),
        **dict.fromkeys(
            [
                "2024-03-10 02:30:00",
                "2024-03-10 02:30:60.000",
                "0000-01-01 00:00:00.000",
            ]
        ),
    },
    flight_files.flight_day: {
        "050124-AMS-OSL-0417-QA-ABC.csv": date(2024, 1, 5),
        **dict.fromkeys(
            ["050124-AMS-OSL-0417-QA-ABC_csv", "050124-AMS-0417-QA-ABC.csv"]
        ),
    },
    flight_files.line_value: {
        "t;s;1.5": 1.5,
        ";;2;more": 2.0,
        "t;1.5": None,
        "t;s;;1.5": None,
        "": None,
    },
}


@pytest.mark.parametrize("parse", CASES)
def test_parsers_accept_only_valid_formats(spark, parse):
    input_df = create_small_dataframe(
        spark, [{"text": text} for text in CASES[parse]], "text string"
    )
    assert dict(input_df.select("text", parse(col("text"))).collect()) == CASES[parse]


def test_parse_day_matches_strptime_for_six_digit_strings(spark):
    def parse_with_strptime(text):
        try:
            return datetime.strptime(
                f"{text[:2]} {text[2:4]} {text[4:]}", "%d %m %y"
            ).date()
        except ValueError:
            return None

    inputs = [
        f"{day:02}{month:02}{year:02}"
        for day in range(33)
        for month in range(14)
        for year in range(100)
    ]
    input_df = create_small_dataframe(
        spark, [{"text": text} for text in inputs], "text string"
    )
    assert dict(input_df.select("text", dates.parse_day(col("text"))).collect()) == {
        t: parse_with_strptime(t) for t in inputs
    }


def test_decimal_parsing_matches_grammar_for_short_strings(spark):
    decimal_pattern = re.compile(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    )
    inputs = [
        "".join(chars)
        for length in range(6)
        for chars in product("9.+-eEd ", repeat=length)
    ]
    expected = {
        text: float(text) if decimal_pattern.fullmatch(text) else None
        for text in inputs
    }
    input_df = create_small_dataframe(
        spark, [{"text": text} for text in inputs], "text string"
    ).repartition(8)
    assert (
        dict(input_df.select("text", numbers.parse_decimal(col("text"))).collect())
        == expected
    )

    file_values_col = flight_files.finite_values(
        format_string("header\ntime;series;%s\n", "text")
    )
    expected_finite = {
        text: [] if value in (None, math.inf) else [value]
        for text, value in expected.items()
    }
    assert dict(input_df.select("text", file_values_col).collect()) == expected_finite
