"""Tests for row-level SQL expressions."""

import csv
import io
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimrisk.functions import numbers, parsing, records, text
from claimrisk.functions.draws import RandomSampler
from claimrisk.functions.sql import assign, quoted
from claimrisk.schemas import MONEY
from tests.support import make_dataframe


def evaluate(spark, expression, inputs):
    """Evaluate a SQL expression for each input value, exposed as column ``x``."""
    return [
        row[0]
        for row in make_dataframe(spark, x=inputs).selectExpr(expression).collect()
    ]


def assert_evaluates_to(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, cases))) == cases


def test_quoted_literals_round_trip(spark):
    special_strings = [
        "it's",
        "back\\slash",
        "\\'",
        "\\u0041",
        "line\nbreak",
        "${spark.app.name}",
        "100%_",
        "😀",
        "",
    ]
    assert (
        list(spark.range(1).selectExpr(*map(quoted, special_strings)).first())
        == special_strings
    )


def test_trims_only_ascii_whitespace(spark):
    assert_evaluates_to(
        spark,
        text.non_blank("x"),
        {"\t a b \r\n": "a b", "\v\f": None, "\xa0a": "\xa0a", None: None},
    )


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            "int",
            {
                "007": 7,
                "-5": -5,
                "+5": None,
                " 5": None,
                "5\n": None,
                "5.0": None,
                "2147483648": None,
            },
        ),
        (
            MONEY,
            {
                "7": Decimal("7.00"),
                "-7.5": Decimal("-7.50"),
                "7.": None,
                ".5": None,
                "7.555": None,
                "1e2": None,
            },
        ),
        ("boolean", {"TRUE": True, "false": False, "yes": None, "1": None}),
        (
            "date",
            {
                "2024-02-29": date(2024, 2, 29),
                "2025-02-29": None,
                "2024-1-5": None,
                "0000-01-01": None,
            },
        ),
        (
            "timestamp_ntz",
            {
                "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
                "2024-03-10T02:30:00": None,
            },
        ),
    ],
)
def test_strict_cast_accepts_only_the_canonical_format(spark, kind, cases):
    assert_evaluates_to(spark, parsing.strict_cast("x", kind), cases)


def test_parse_compact_date(spark):
    cases = {
        "20240229": date(2024, 2, 29),
        "20240230": None,
        "00000000": None,
        "2024-02-29": None,
        None: None,
    }
    assert_evaluates_to(spark, parsing.parse_compact_date("x"), cases)


def test_invalid_numbers_parse_as_zero(spark):
    invalid_cases = dict.fromkeys(
        ["1,200", "$35.00", "NaN", "Infinity", "1e15", "", None], 0
    )
    assert_evaluates_to(
        spark,
        parsing.parse_number_or_zero("x"),
        {"12.7": 12.7, " 1.2e2 ": 120, "-.5": -0.5, **invalid_cases},
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a," \\\r\né', max_size=6), min_size=2, max_size=5),
        min_size=25,
        max_size=40,
    )
)
def test_split_fields_round_trips_csv_records(spark, rows):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    assert evaluate(spark, records.split_fields("x"), map(to_csv_line, rows)) == rows


def test_split_fields_rejects_malformed_quoting_and_handles_long_fields(spark):
    long_field = 'ab"' * 200_000
    lines = [
        'a,"b',
        'a,b"c',
        '"a"b,c',
        "a\nb",
        '"' + long_field.replace('"', '""') + '",',
    ]
    assert evaluate(spark, records.split_fields("x"), lines) == [
        None,
        None,
        None,
        None,
        [long_field, ""],
    ]


def test_first_digit_rounds_half_to_even(spark):
    cases = {"0.50": 0, "1.50": 2, "2.50": 2, "99.50": 1, "-899.49": 8}
    assert_evaluates_to(spark, numbers.first_digit(f"cast(x AS {MONEY})"), cases)


def test_round_columns_normalizes_negative_zero(spark):
    rounded_df = assign(
        make_dataframe(spark, x=[-1e-10, 0.125, 0.375]), **numbers.round_columns(2, "x")
    )
    assert [repr(row.x) for row in rounded_df.collect()] == ["0.0", "0.12", "0.38"]


def test_random_samples_are_independent_and_match_their_distributions(spark):
    sampler = RandomSampler(1, "id")
    samples_df = spark.range(20_000).selectExpr(
        sampler.choice("colour", {"red": 1, "blue": 3}),
        sampler.integer("die", 1, 2),
        sampler.uniform("size", 5, 20),
    )
    rows = samples_df.collect()
    expected = {
        ("red", 1): 2500,
        ("red", 2): 2500,
        ("blue", 1): 7500,
        ("blue", 2): 7500,
    }
    assert Counter(row[:2] for row in rows) == pytest.approx(expected, abs=250)
    assert (
        5 <= min(row[2] for row in rows) < 5.01
        and 19.99 < max(row[2] for row in rows) < 20
    )
