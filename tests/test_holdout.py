"""Tests that samples are exact, unbiased and deterministic, and that holdout sets have no cold-start rows."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.functions.stars import VALID_RATINGS
from halfstar.operators.holdout import (
    rating_strata,
    mark_stratified_sample,
    three_way_split,
    warm_holdout,
)
from halfstar.operators.sampling import presence_pivot, sample_keys, sparsity_grid
from halfstar.sources.tables import RATING_COLUMNS, read_valid_ratings
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    create_ratings_df,
    collect_rows,
)


def generate_ratings(spark, num_rows, user="id % 997", item="id % 101", ts="id"):
    column_exprs = (f"{user} AS user_id", f"{item} AS item_id", f"{ts} AS ts")
    rating_expr = "(1 + pmod(hash(user_id, item_id, ts), 10)) / 2 AS rating"
    return (
        spark.range(num_rows)
        .selectExpr(*column_exprs)
        .selectExpr("user_id", "item_id", rating_expr, "ts")
    )


def count_sampled_per_stratum(marked_df):
    return collect_rows(
        marked_df.groupBy("stratum")
        .agg(F.count("*"), F.count_if("drawn"))
        .drop("stratum")
    )


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(VALID_RATINGS), min_size=1, max_size=40))
def test_strata_match_interpolated_quantiles(values):
    bin_edges = np.unique(np.quantile(values, [0, 0.25, 0.5, 0.75, 1]))[1:]
    assert rating_strata(Counter(values)) == {
        value: int((bin_edges < value).sum()) for value in values
    }


@pytest.mark.parametrize(("rows", "one_in"), [(1, 10), (30, 10), (5000, 4), (5000, 1)])
def test_sample_size_per_stratum_is_rounded_up(spark, rows, one_in):
    for stratum_size, sample_size in count_sampled_per_stratum(
        mark_stratified_sample(generate_ratings(spark, rows), share=1 / one_in)
    ):
        assert sample_size == math.ceil(stratum_size / one_in)


def test_sample_size_is_exact_when_stratum_needs_multiple_search_passes(spark):
    ratings = spark.range(1_200_001).selectExpr(
        "id AS user_id", "1L AS item_id", "3D AS rating", "0L AS ts"
    )
    assert count_sampled_per_stratum(mark_stratified_sample(ratings)) == [
        (1_200_001, 120_001)
    ]


def test_sampling_rejects_invalid_ratings(spark):
    with pytest.raises(ValueError, match="2 rows have no valid rating"):
        mark_stratified_sample(
            create_ratings_df(spark, [(1, 1, 3.0), (1, 1, 3.7), (1, 1, None)])
        )


def test_duplicates_at_cutoff_are_sampled_together(spark):
    ratings = spark.range(50_000).selectExpr(
        "id % 5 AS user_id", "1L AS item_id", "3D AS rating", "0L AS ts"
    )
    assert count_sampled_per_stratum(mark_stratified_sample(ratings)) == [
        (50_000, 10_000)
    ]


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark):
    ratings = generate_ratings(spark, 3000)
    baseline_rows = collect_rows(mark_stratified_sample(ratings))
    assert_same_rows(
        mark_stratified_sample(ratings.orderBy("item_id").repartition(7)), baseline_rows
    )
    assert set(collect_rows(mark_stratified_sample(ratings, seed=2))) != set(
        baseline_rows
    )


def test_sampling_is_unbiased_across_ratings_and_avoids_shuffle(spark):
    marked_df = mark_stratified_sample(generate_ratings(spark, 100_000))
    assert "Exchange" not in get_physical_plan(marked_df)
    for _, fraction in collect_rows(
        marked_df.selectExpr("rating", "int(drawn) AS drawn")
        .groupBy("rating")
        .avg("drawn")
    ):
        assert fraction == pytest.approx(0.1, abs=0.012)


def test_cold_start_rows_return_to_dev_in_first_split_and_are_dropped_in_second(spark):
    ratings = generate_ratings(spark, 400, user="id")
    assert {(True, "dev"), (False, "dev")} == set(
        collect_rows(warm_holdout(ratings).select("drawn", "split"))
    )
    assert {"train", "dropped"} == {
        row[-1] for row in collect_rows(three_way_split(ratings))
    }


def test_split_preserves_rows_and_train_covers_holdout_keys(spark, tiny_dir):
    ratings = read_valid_ratings(spark, tiny_dir)
    split_df = three_way_split(ratings)
    assert_same_rows(split_df.select(*RATING_COLUMNS), ratings)
    split_pdf = split_df.toPandas()
    train = split_pdf[split_pdf.split == "train"]
    holdout = split_pdf[split_pdf.split.isin(["test", "validation"])]
    assert set(holdout.user_id) <= set(train.user_id) and set(holdout.item_id) <= set(
        train.item_id
    )
    fractions = split_pdf.split.value_counts(normalize=True)
    assert [fractions.train, fractions.test, fractions.validation] == pytest.approx(
        [0.81, 0.09, 0.10], abs=0.005
    )


def test_sample_keys_is_independent_of_key_frequency(spark):
    uniform_df = generate_ratings(spark, 2000, user="id")
    skewed_df = generate_ratings(spark, 9000, user="if(id < 2000, id, id % 10)")
    assert len(collect_rows(sample_keys(uniform_df, "user_id"))) == 100
    assert_same_rows(
        sample_keys(skewed_df.repartition(5), "user_id"),
        sample_keys(uniform_df, "user_id"),
    )


def test_matrices_deduplicate_user_item_pairs(spark):
    ratings = create_ratings_df(spark, [(1, 20, 3.0), (1, 20, 4.0), (2, 10, 1.0)])
    assert_same_rows(
        presence_pivot(ratings), [(1, [10, 20], [None, 1]), (2, [10, 20], [1, None])]
    )
    expected_grid = [
        (1, 1, 10, 1, False),
        (1, 2, 10, 2, True),
        (2, 1, 20, 1, True),
        (2, 2, 20, 2, False),
    ]
    assert_same_rows(sparsity_grid(ratings), expected_grid)
