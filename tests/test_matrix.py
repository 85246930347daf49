"""Tests that block matrix aggregations, and models fitted on them, are independent of the block layout."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_year
from halfstar.models.bias import ItemTotals
from halfstar.models.factors import FactorModel
from halfstar.operators.matrix import RatingMatrix
from halfstar.operators.matrix_tiles import pieces_of
from halfstar.operators.parcels import deserialize_tables
from halfstar.operators.stacking import union_with_label
from tests.support import assert_same_rows, get_physical_plan


def generate_skewed_ratings(spark, num_rows):
    """Generate ratings with a hot user, a hot movie, many duplicates of that pair, and null IDs and timestamps."""
    return spark.range(0, num_rows, 1, 2).selectExpr(
        "nullif(if(id % 3 = 0, 7, pmod(hash(id), 90)), 1) AS user_id",
        "nullif(if(id % 4 = 0, 9, pmod(hash(id, 1), 70)), 2) AS item_id",
        "(pmod(hash(id, 2), 10) + 1) / 2 AS rating",
        "nullif(id % 5, 0) * 20000000 AS ts",
    )


def test_sums_match_join_and_aggregate_without_shuffling_tiles(spark):
    train = generate_skewed_ratings(spark, 2500)
    test = generate_skewed_ratings(spark, 400)
    users = spark.range(80).selectExpr("id AS user_id", "id / 7 AS weight")
    items = spark.range(60).selectExpr(
        "id AS item_id", "nullif(string(id % 4), '0') AS genres"
    )
    matrix = RatingMatrix(train, test, ratings_per_block=1000)
    stored_users = matrix.store(users, "user_id")
    options = {"by": ["held", "year"], "own": items, "with_held": True}
    sums = matrix.sums(
        "item_id",
        stored_users,
        ["weighted"],
        lambda rows: [rows["total"] * rows["weight"]],
        **options,
    )
    assert "Exchange hashpartitioning(item_id_block" not in get_physical_plan(sums)

    joined_df = (
        union_with_label("held", {False: train, True: test})
        .join(users, "user_id")
        .withColumn("year", utc_year())
    )
    expected = joined_df.groupBy("item_id", "held", "year").agg(
        F.count("*"), F.expr("sum(rating * weight)")
    )
    assert_same_rows(sums, expected.join(items, "item_id"))
    assert_same_rows(stored_users.rows, users)


def test_factors_are_independent_of_block_count(spark):
    ratings = generate_skewed_ratings(spark, 2000).drop("ts")
    matrices = (RatingMatrix(ratings, ratings_per_block=size) for size in (2000, 1000))
    unblocked, blocked = (
        FactorModel.fit(ratings, sweeps=2, matrix=matrix).items.orderBy("item_id")
        for matrix in matrices
    )
    assert np.array(blocked.drop("item_id").collect()) == pytest.approx(
        np.array(unblocked.drop("item_id").collect())
    )


def test_item_totals_are_aggregated_within_blocks(spark):
    train = generate_skewed_ratings(spark, 2500)
    test = generate_skewed_ratings(spark, 400).withColumn(
        "item_id", F.col("item_id") + 5
    )
    matrix = RatingMatrix(train, test, ratings_per_block=1000)
    blocked = ItemTotals.of(train, matrix)
    unblocked = ItemTotals.of(train)
    assert "Exchange hashpartitioning(item_id_block" not in get_physical_plan(
        matrix.totals("item_id")
    )
    assert (blocked.mean, blocked.n) == (unblocked.mean, unblocked.n)
    assert_same_rows(blocked.summary, unblocked.summary, tolerance=0)


def test_tile_serialization_uses_under_six_bytes_per_rating():
    rng, n = np.random.default_rng(3), 50_000
    ratings = rng.integers(1, 11, n) / 2
    item_ids = rng.choice(rng.integers(0, 2**40, 2000), n)
    id_columns = {
        "tile": np.zeros(n, int),
        "user_id": rng.permutation(n),
        "item_id": item_ids,
    }
    table = pa.table(
        id_columns | {"n": np.ones(n, int), "total": ratings, "squares": ratings**2}
    )
    serialized = pa.Table.from_batches(pieces_of(iter(table.to_batches())))["piece"]
    assert (
        deserialize_tables(serialized)
        .sort_by("user_id")
        .equals(table.drop_columns("tile").sort_by("user_id"))
    )
    assert serialized.nbytes < 6 * n
