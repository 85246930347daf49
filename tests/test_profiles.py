"""Tests for summaries and histograms, using values that can be checked by hand."""

import pytest

from halfstar.operators.histogram import histogram
from halfstar.operators.profiles import support_summary
from halfstar.operators.summaries import summarize, filter_by_support
from halfstar.queries.genres import sort_by_mean
from halfstar.sources.tables import create_small_table
from tests.support import assert_same_rows, create_ratings_df, collect_rows


@pytest.fixture
def users(spark):
    """Return summaries for users 1 to 4, where user n has n ratings of n stars."""
    return summarize(
        create_ratings_df(
            spark, [(n, 1, float(n)) for n in range(1, 5) for _ in range(n)]
        ),
        "user_id",
    )


def test_bins_are_right_closed_and_centred_on_multiples_of_bin_width(spark):
    df = create_small_table(spark, zip([-1.0, -0.5, 0.5, 0.51, 1.0, None]), "x DOUBLE")
    assert_same_rows(
        histogram(df, "x", bins=3),
        [(-1, -1.5, -0.5, 2), (0, -0.5, 0.5, 1), (1, 0.5, 1.5, 2)],
    )


def test_constant_column_produces_single_narrow_bin(spark):
    assert_same_rows(
        histogram(create_small_table(spark, [(3.0,), (3.0,)], "x DOUBLE"), "x"),
        [(30, 2.95, 3.05, 2)],
    )


def test_median_support_averages_two_middle_values(users):
    assert_same_rows(
        support_summary({"user": users}), [("user", 4, 1, 2.5, 4, 0, 2.5, 0.4)]
    )


def test_support_filter_applies_at_group_or_table_scope(users):
    assert filter_by_support(users, 3).count() == 2
    assert [
        filter_by_support(users, min_support, scope="table").count()
        for min_support in (4, 5)
    ] == [4, 0]
    with pytest.raises(ValueError, match="scope"):
        filter_by_support(users, scope="all")


def test_genre_strings_are_sorted_by_descending_mean(spark, tiny_dir):
    means = [mean for _, _, mean in collect_rows(sort_by_mean(spark, tiny_dir))]
    assert means == sorted(means, reverse=True)
