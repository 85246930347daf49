"""Tests that skew-aware joins match plain joins and spread hot keys evenly across partitions."""

import pytest
from pyspark.sql import functions as F

from halfstar.operators.joins import (
    SkewJoiner,
    join_many_to_many,
    keep_known_keys,
    lookup,
    pinned,
    rows_not_in,
)
from halfstar.operators.skew import HotKeys, fits_broadcast, repartition_with_salt
from halfstar.sources.scratch import materialize
from tests.support import assert_same_rows, get_physical_plan, create_ratings_df

PARTITIONS = 16


@pytest.fixture(scope="module")
def wide(large):
    session = large.newSession()
    for key in (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.coalescePartitions.enabled",
    ):
        session.conf.set(key, large.conf.get(key))
    session.conf.set("spark.sql.shuffle.partitions", PARTITIONS)
    return session


def generate_skewed_df(spark, num_rows=3000, hot="7"):
    """Generate a DataFrame in which a third of the rows are exact duplicates with the key `hot`."""
    ids_df = spark.range(0, num_rows, 1, 2 * PARTITIONS)
    return ids_df.selectExpr(
        f"if(id % 3 = 0, {hot}, id % 500) AS key", "if(id % 3 = 0, 0, id) AS payload"
    )


def max_partition_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_matches_plain_join(either, how):
    df = generate_skewed_df(either)
    lookup_df = either.range(0, 300).selectExpr("id AS key", "id * 2 AS value")
    assert_same_rows(lookup(df, lookup_df, "key", how), df.join(lookup_df, "key", how))


@pytest.mark.parametrize(("null_safe", "matched"), [(True, 1000), (False, 0)])
def test_hot_null_key_matches_only_when_null_safe(either, null_safe, matched):
    lookup_df = either.range(1).selectExpr("bigint(NULL) AS key", "1 AS value")
    joined_df = lookup(
        generate_skewed_df(either, hot="NULL"), lookup_df, "key", null_safe=null_safe
    )
    assert tuple(joined_df.selectExpr("count(*)", "count(value)").first()) == (
        3000,
        matched,
    )


def test_lookup_matches_int_and_bigint_join_keys(large):
    df = generate_skewed_df(large)
    lookup_df = large.range(0, 500).selectExpr("int(id) AS key", "id AS value")
    assert lookup(df, lookup_df, "key", "inner").count() == 3000


def test_lookup_broadcasts_only_tables_within_size_limit(spark):
    small_df = spark.range(10).toDF("key")
    huge_df = spark.range(10**12).toDF("key")
    assert fits_broadcast(small_df) and not fits_broadcast(huge_df)
    assert "SortMergeJoin" not in get_physical_plan(
        lookup(generate_skewed_df(spark), small_df, "key")
    )
    assert "SortMergeJoin" in get_physical_plan(
        lookup(generate_skewed_df(spark), huge_df, "key")
    )


def test_salting_spreads_duplicate_rows_across_partitions(wide):
    df = generate_skewed_df(wide, 60_000)
    lookup_df = wide.range(500).selectExpr("id AS key", "id AS value")
    assert max_partition_share(df.join(lookup_df, "key")) > 1 / 3
    assert max_partition_share(lookup(df, lookup_df, "key")) < 2 / PARTITIONS


def test_salting_spreads_duplicates_from_single_input_partition(wide):
    df = wide.range(0, 60_000, 1, 3).selectExpr("greatest(id, 20000) AS key")
    assert (
        max_partition_share(
            lookup(df, wide.range(500).toDF("key"), "key", from_files=True)
        )
        < 2 / PARTITIONS
    )
    assert (
        max_partition_share(repartition_with_salt(df, "key", from_files=True))
        < 2 / PARTITIONS
    )


def test_salting_after_shuffle_is_independent_of_row_order(wide):
    shuffled_df = generate_skewed_df(wide).repartition(3, "payload")
    hot_keys = HotKeys.find(shuffled_df, ["key"])
    ascending_df = shuffled_df.sortWithinPartitions("payload")
    descending_df = shuffled_df.sortWithinPartitions(F.desc("payload"))
    assert_same_rows(hot_keys.salt(ascending_df), hot_keys.salt(descending_df))


def test_multi_table_join_shuffles_left_side_once(large):
    first_df, second_df = (
        large.range(500).selectExpr("id AS key", f"id AS {name}") for name in "ab"
    )
    plan = get_physical_plan(
        SkewJoiner(generate_skewed_df(large), "key").join(first_df, second_df)
    )
    assert (plan.count("SortMergeJoin"), plan.count("Exchange hashpartitioning")) == (
        2,
        3,
    )


def test_pinned_avoids_reshuffle_and_unpersists_on_exit(large):
    df = materialize(generate_skewed_df(large))
    lookup_df = large.range(300).selectExpr("id AS key", "id AS value")
    with pinned(df, "key") as joiner:
        joined_df = joiner.join(lookup_df)
        assert get_physical_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
        assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    assert "InMemoryRelation" not in get_physical_plan(joined_df.select("*"))


def test_many_to_many_join_spreads_key_skewed_on_both_sides(wide):
    df = wide.range(0, 60, 1, 4).selectExpr("greatest(id, 40) AS key", "id AS row")
    members_df = wide.range(20_000).selectExpr(
        "if(id < 100, id, 40) AS key", "id AS member"
    )
    joined_df = join_many_to_many(df, members_df, "key", "member")
    checksum_exprs = ("count(*)", "bit_xor(xxhash64(key, row, member))")
    assert (
        joined_df.selectExpr(*checksum_exprs).first()
        == df.join(members_df, "key").selectExpr(*checksum_exprs).first()
    )
    assert max_partition_share(joined_df) < 3 / PARTITIONS


def test_filter_known_keys_checks_user_and_item_independently(either):
    known_df = create_ratings_df(either, [(1, 10, 3.0), (1, 10, 3.0), (2, 20, 3.0)])
    df = create_ratings_df(
        either, [(1, 20, 4.0), (1, 20, 4.0), (3, 10, 4.0), (2, 30, 4.0)]
    )
    assert_same_rows(keep_known_keys(df, known_df), [(1, 20, 4.0, 0)] * 2)


def test_null_safe_anti_join_removes_all_matches_including_null_and_nan(either):
    matched = [(1, 1, None, None), (2, 2, float("nan"), 5)]
    unmatched = [(1, 1, None, 0), (3, 3, 3.0, 3), (3, 3, 3.0, 3)]
    assert_same_rows(
        rows_not_in(
            create_ratings_df(either, matched * 2 + unmatched),
            create_ratings_df(either, matched),
        ),
        unmatched,
    )


def test_detects_hot_struct_key_from_materialized_counts(wide):
    df = generate_skewed_df(wide).selectExpr(
        "struct(key, xxhash64(key) AS never_null) AS key", "payload"
    )
    counts_df = materialize(df.groupBy("key").agg(F.expr("count(*) AS n")))
    assert len(HotKeys.find(df, ["key"], counts_df).salts) == 1
    assert_same_rows(
        lookup(df, counts_df, "key", counts=counts_df), df.join(counts_df, "key")
    )
