"""Tests for parsing numbers, dates and CSV fields. The malformed values are synthetic."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions import parsing
from tallyhouse.functions.csv_fields import split_fields
from tests.archives import csv_line


def apply_to_texts(spark, column_fn, texts):
    df = spark.range(1).select(
        F.explode(F.lit(list(texts)).cast("array<string>")).alias("text")
    )
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


@pytest.mark.parametrize(
    ("read", "readable", "unreadable"),
    [
        (
            parsing.read_int,
            {"7": 7, " -12 ": -12, "000000009": 9},
            ["", "+1", "1.0", "1234567890", "1\n", "\t1", "٣", None],
        ),
        (
            parsing.read_decimal,
            {"7": 7.0, " -0.25 ": -0.25},
            [".5", "5.", "1e3", "NaN", "Infinity", "1,5", "1d", None],
        ),
        (
            parsing.read_date,
            {" 2024-02-29 ": date(2024, 2, 29), "0001-01-01": date.min},
            [
                "2025-02-29",
                "2024-1-1",
                "2024-01",
                "2024-01-01 00:00:00",
                "0000-01-01",
                None,
            ],
        ),
        (
            parsing.read_timestamp,
            dict.fromkeys(
                ["2025-03-09 02:30:00", " 2025-03-09T02:30:00"],
                datetime(2025, 3, 9, 2, 30),
            ),
            [
                "2025-03-09",
                "2025-03-09 24:00:00",
                "2025-03-09 10:00:60",
                "2025-03-09 10:00:00Z",
            ],
        ),
    ],
)
def test_parsers_accept_only_supported_formats(spark, read, readable, unreadable):
    expected = [*readable.values(), *[None] * len(unreadable)]
    assert apply_to_texts(spark, read, [*readable, *unreadable]) == expected


def test_parse_strict_returns_null_on_whitespace_or_overflow(spark):
    texts = ["2147483647", "2147483648", " 1", "-0005"]
    assert apply_to_texts(
        spark, lambda text: parsing.parse_strict(text, "int"), texts
    ) == [
        2147483647,
        None,
        None,
        -5,
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\n\\é😀', max_size=5), min_size=1, max_size=5),
        min_size=20,
    )
)
def test_split_fields_round_trips_csv_records(spark, records):
    assert apply_to_texts(spark, split_fields, map(csv_line, records)) == records


def test_split_fields_preserves_malformed_quotes(spark):
    assert apply_to_texts(
        spark, split_fields, ['5" nail,x', '"open,x', '"a"b,"c"']
    ) == [
        ['5" nail', "x"],
        ['"open', "x"],
        ['"a"b', "c"],
    ]


def test_long_quoted_field_is_not_truncated(spark):
    field = 'say "hi", ' * 50_000
    assert apply_to_texts(spark, split_fields, [csv_line([field, "end"])]) == [
        [field, "end"]
    ]


def test_numbers_are_formatted_without_exponent_or_trailing_decimal_zeros(spark):
    texts = [
        "0",
        "7",
        "-12.5",
        "0.001",
        "0.00099",
        "693.79",
        "0.30000000000000004",
        None,
    ]
    texts += [
        "9999999",
        "9999999.5",
        "10000000",
        "12345678.25",
        "100000000000000000000",
    ]
    formatted = apply_to_texts(
        spark, lambda x: parsing.format_feed_value(x.cast("double"), "double"), texts
    )
    assert formatted == texts


def test_typical_numbers_bypass_number_format_pattern(spark, monkeypatch):
    monkeypatch.setattr(parsing, "_ALL_DIGITS", "0.000")
    texts = ["7", "-12.5", "693.79"]
    formatted = apply_to_texts(
        spark, lambda x: parsing.format_feed_value(x.cast("double"), "double"), texts
    )
    assert formatted == texts
