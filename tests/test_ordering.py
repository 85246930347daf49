"""Tests for distributed running totals and top-k ranking against single-window equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from halfstar.operators.ordering import (
    rank_all,
    running_totals,
    top_per_group,
    top_ranked,
    exclusive_running_totals,
)
from tests.support import assert_same_rows, get_physical_plan


def generate_skewed_groups(spark):
    """Generate a null group, one group with most of the rows, and many small groups."""
    group_expr = "CASE WHEN id < 900 THEN NULL WHEN id < 2700 THEN 'm' ELSE char(97 + id % 26) END AS g"
    return spark.range(3000).selectExpr(
        group_expr, "hash(id) AS position", "id % 7 / 2 AS x"
    )


@pytest.mark.parametrize("by", [[], ["g"]])
def test_running_totals_accumulate_across_range_partitions(either, by):
    df = generate_skewed_groups(either)
    order = [F.desc("position")]
    window = Window.partitionBy(*by).orderBy(*order)
    expected = df.select("*", F.count("*").over(window), F.sum("x").over(window))
    assert_same_rows(running_totals(df, order, {"n": "1", "total": "x"}, by), expected)


@pytest.mark.parametrize("by", [[], ["g"]])
def test_exclusive_running_totals_exclude_tied_timestamps_across_partitions(either, by):
    df = generate_skewed_groups(either).withColumn(
        "ts", F.expr("if(position % 4 = 0, bigint(position % 50), 3)")
    )
    window = (
        Window.partitionBy(*by)
        .orderBy("ts")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    expected = df.select(
        "*", F.count("*").over(window), F.coalesce(F.sum("x").over(window), F.lit(0))
    )
    assert_same_rows(
        exclusive_running_totals(df, "ts", {"n": "1", "total": "x"}, by), expected
    )


def test_rank_all_avoids_single_partition(large):
    assert "SinglePartition" not in get_physical_plan(
        rank_all(generate_skewed_groups(large), ["position"])
    )


def test_rank_all_handles_empty_input(spark):
    assert (
        rank_all(generate_skewed_groups(spark).filter("x < 0"), ["position"]).count()
        == 0
    )


def test_top_k_ranks_start_at_one(either):
    top_df = top_ranked(either.range(0, 1000, 1, 7), [F.desc("id")], 3)
    assert_same_rows(top_df, [(999, 1), (998, 2), (997, 3)])
    assert_same_rows(
        top_ranked(either.range(0, 3, 1, 3), ["id"], 10), [(0, 1), (1, 2), (2, 3)]
    )


def test_top_k_limit_is_applied_before_shuffle(spark):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_per_group(generate_skewed_groups(spark), ["g"], ["position"], 3)
    )
    assert "TakeOrderedAndProject(limit=3" in get_physical_plan(
        top_ranked(generate_skewed_groups(spark), ["position"], 3)
    )
