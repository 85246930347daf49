"""Edge-case tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_date, utc_year
from halfstar.functions.numeric import rmse, round_for_display, log2_bucket
from halfstar.functions.stars import clip_to_scale, is_valid_rating
from halfstar.functions.text import extract_release_year, split_genres, split_fixed
from halfstar.sources.tables import create_small_table
from tests.support import collect_rows


def assert_expression_results(spark, expression, data_type, cases):
    df = create_small_table(
        spark, [(input_value,) for input_value, _ in cases], f"x {data_type}"
    )
    assert [value for (value,) in collect_rows(df.select(expression))] == [
        expected for _, expected in cases
    ]


def test_only_whole_and_half_stars_are_valid(spark):
    cases = [
        (0.5, True),
        (5.0, True),
        (0.0, False),
        (3.7, False),
        (5.5, False),
        (float("nan"), False),
        (None, None),
    ]
    assert_expression_results(spark, is_valid_rating("x"), "DOUBLE", cases)


def test_clip_to_scale_preserves_nulls(spark):
    assert_expression_results(
        spark,
        clip_to_scale("x"),
        "DOUBLE",
        [(0.1, 0.5), (3.3, 3.3), (5.2, 5.0), (None, None)],
    )


def test_utc_year_and_date_ignore_session_timezone(spark):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    year_cases = [
        (946_684_799, 1999),
        (946_684_800, 2000),
        (0, 1970),
        (-1, 1969),
        (9_999_999_999, 2286),
        (None, None),
    ]
    assert_expression_results(spark, utc_year("x"), "BIGINT", year_cases)
    assert_expression_results(
        spark,
        utc_date("x"),
        "BIGINT",
        [(86_399, date(1970, 1, 1)), (86_400, date(1970, 1, 2))],
    )


def test_split_fixed_pads_missing_fields_and_keeps_remainder(spark):
    cases = [
        ("3::a::b::c", ["3", "a", "b::c"]),
        ("4::only", ["4", "only", ""]),
        ("x::a:::b", ["x", "a", ":b"]),
    ]
    assert_expression_results(
        spark,
        F.array(*split_fixed("x", "::", 3)),
        "STRING",
        [*cases, ("", ["", "", ""])],
    )


def test_split_genres_trims_only_spaces(spark):
    cases = [
        (" b | a ||b", ["a", "b"]),
        ("a|A", ["A", "a"]),
        ("\ta", ["\ta"]),
        ("|", []),
        (None, []),
    ]
    assert_expression_results(spark, split_genres("x"), "STRING", cases)


def test_extract_release_year_matches_only_at_end_of_title(spark):
    cases = [
        ("A (1971)", 1971),
        ("A (1904) (1989)  ", 1989),
        ("A (1987-1989)", None),
        ("(1999) A", None),
    ]
    assert_expression_results(
        spark,
        extract_release_year("x"),
        "STRING",
        [*cases, ("A (1999)\n", None), ("A (19999)", None), (None, None)],
    )


def test_log2_bucket_is_exact_at_powers_of_two(spark):
    assert_expression_results(
        spark,
        log2_bucket("x"),
        "BIGINT",
        [(1, 0), (7, 2), (8, 3), (2**53 - 1, 52), (2**62, 62)],
    )


def test_round_for_display_rounds_half_to_even(spark):
    assert_expression_results(
        spark,
        round_for_display("x"),
        "DOUBLE",
        [(0.03125, 0.0312), (0.09375, 0.0938), (None, None)],
    )


@pytest.mark.parametrize(
    ("errors", "expected"), [([1.0, -7.0], 5.0), ([1.0, None], None), ([], None)]
)
def test_rmse_is_null_for_empty_input_or_any_null_error(spark, errors, expected):
    assert (
        create_small_table(spark, zip(errors), "x DOUBLE").agg(rmse("x")).first()[0]
        == expected
    )
