"""Edge-case tests for column expressions."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tastelab.functions import numeric, text, times
from tests.support import utc_timestamp, create_df, rows_of


def assert_cases(spark, column_fn, data_type, cases):
    """Assert that ``column_fn`` returns the expected value for each ``(input, expected)`` case."""
    input_df = create_df(
        spark, enumerate(value for value, _ in cases), f"n int, value {data_type}"
    )
    assert [
        result for _, result in rows_of(input_df.select("n", column_fn(F.col("value"))))
    ] == [case[1] for case in cases]


def test_first_listed_preserves_whitespace(spark):
    assert_cases(
        spark,
        text.first_listed,
        "string",
        [("a,b", "a"), (" a ,b", " a "), (",b", ""), ("", ""), (None, None)],
    )


def test_first_listed_bare_strips_list_punctuation(spark):
    assert_cases(
        spark,
        text.first_listed_bare,
        "string",
        [("['a', 'b']", "a"), ('["a"]', "a"), (" a'b ", "a'b"), ("[]", "")],
    )


def test_array_joins_handle_null_and_empty_elements(spark):
    assert_cases(
        spark,
        text.join_filled,
        "array<string>",
        [(["a", "", None, "a"], "a,a"), ([], ""), (None, "")],
    )
    assert_cases(
        spark,
        text.join_list,
        "array<string>",
        [(["a", "", None, " a"], "a,, a"), (None, "")],
    )


def test_parse_id_list_trims_unicode_whitespace(spark):
    cases = [
        ("a, b\t,, a\n", ["a", "b", "a"]),
        (" x y　", ["x y"]),
        (" , ", []),
        (None, []),
    ]
    assert_cases(spark, text.parse_id_list, "string", cases)


def test_parse_instant_handles_mixed_formats_and_invalid_values(spark):
    cases = [
        ("2024-03-10T02:30:00Z", utc_timestamp("2024-03-10 02:30")),
        ("2024-03-10T02:30:00", utc_timestamp("2024-03-10 02:30")),
        ("2024-03-10T02:30Z", utc_timestamp("2024-03-10 02:30")),
        ("2024-03-10T08:00:00.25+05:30", utc_timestamp("2024-03-10 02:30:00.25")),
        (
            "2024-03-10 02:30:00.000001-0300",
            utc_timestamp("2024-03-10 05:30:00.000001"),
        ),
    ]
    invalid_values = [
        "2024-02-30T00:00:00Z",
        "2024-01-01T25:61:00Z",
        "2024",
        "12:00",
        "now",
        "",
        None,
    ]
    assert_cases(
        spark,
        times.parse_instant,
        "string",
        cases + [(value, None) for value in invalid_values],
    )


def test_calendar_fields_are_utc(spark):
    monday = utc_timestamp("2024-04-01 00:00")
    sunday = utc_timestamp("2024-03-31 23:59:59.999999")
    before_epoch = utc_timestamp("1969-12-31 23:59:59.5")
    assert_cases(
        spark,
        times.utc_hour,
        "timestamp",
        [(monday, 0), (sunday, 23), (before_epoch, 23), (None, None)],
    )
    assert_cases(
        spark,
        times.utc_weekday,
        "timestamp",
        [(monday, 0), (sunday, 6), (before_epoch, 2)],
    )
    assert_cases(spark, times.utc_date, "timestamp", [(monday, date(2024, 4, 1))])
    assert_cases(
        spark, times.utc_month, "timestamp", [(monday, "2024-04"), (sunday, "2024-03")]
    )


def test_release_year_is_null_for_invalid_dates(spark):
    invalid_values = [
        "0000",
        "0000-01-01",
        "2021-02-29",
        "1999-13",
        "1999-5-1",
        "1999\n",
        " 1999",
        "unknown",
        None,
    ]
    cases = [("1999", 1999), ("1999-05", 1999), ("2020-02-29", 2020)]
    assert_cases(
        spark,
        times.release_year,
        "string",
        cases + [(value, None) for value in invalid_values],
    )


def test_finite_replaces_nan_and_infinity_with_null(spark):
    assert_cases(
        spark,
        numeric.finite,
        "double",
        [(0.0, 0.0), (math.nan, None), (-math.inf, None), (None, None)],
    )


def test_constant_column_has_zero_stddev_and_null_correlation(spark):
    df = spark.range(0, 1_000, 1, 7).selectExpr(
        "0.1D AS constant", "double(id) AS x", "double(-2 * id) AS y"
    )
    stats_df = df.agg(
        numeric.sample_stddev("constant"),
        numeric.pearson_corr("constant", "x"),
        numeric.pearson_corr("x", "y"),
    )
    assert tuple(stats_df.first()) == (0.0, None, pytest.approx(-1))
