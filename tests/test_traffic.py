"""Tests for shuffle and storage volume per rating, and for how task counts scale with input size."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from halfstar.models.additive import AdditiveModel
from halfstar.models.backfit import backfit
from halfstar.models.bias import BiasModel
from halfstar.models.diagnostics import overall_score
from halfstar.models.extra_effects import evaluate_popularity_effect
from halfstar.models.factors import FactorModel, normal_equations, build_pair_matrix
from halfstar.models.ladder import compare_variants
from halfstar.operators import skew
from halfstar.operators.inner_products import top_inner_products
from halfstar.plans import training
from halfstar.plans.ledger import VersionedTableStore, SumTable
from halfstar.plans.onboard import assign_row_status
from halfstar.queries.index import all_queries, reference_sql
from halfstar.sources import scratch
from halfstar.sources.tables import (
    HOLDOUT_TABLES,
    read_valid_ratings,
    read_table,
    create_small_table,
)
from halfstar.sources.versions import VersionedOutput
from halfstar.streaming.model import _ITEMS, LiveModel
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
    shuffle_bytes_written,
    write_tables,
)
from tests.test_recommendations import generate_cells_and_cosines, top_k_indices

N_USERS, N_ITEMS = 300, 200
N_RATINGS = N_USERS * N_ITEMS * 4 // 5

# Shuffle compression is disabled in tests, so even a row of two IDs takes this many bytes.
ROW_BYTES = 28


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dense dataset with few users and movies, so that any ratings shuffle dominates the shuffle volume."""
    rating_matrix = (
        np.random.default_rng(1).integers(1, 8, (N_USERS, N_ITEMS))
        + np.arange(N_ITEMS) % 4
    )
    rows = [
        (user, item, float(half_stars / 2), 10**9)
        for (user, item), half_stars in np.ndenumerate(rating_matrix)
    ]
    holdout_rows = [row for row in rows if (row[0] + row[1]) % 5 == 0]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        ratings=[row for row in rows if (row[0] + row[1]) % 5],
        test_ratings=holdout_rows[::61],
        validation_ratings=holdout_rows[1::61],
        movies=[
            (item, f"Movie ({1990 + item % 7})", "ABC"[item % 3])
            for item in range(N_ITEMS)
        ],
        rating_feed=[
            (event_id, *row, 0) for event_id, row in enumerate(holdout_rows[2::201])
        ],
        score_requests=[(1, 5, 5, 0)],
    )


def collect_with_shuffle_bytes(spark, build_df):
    bytes_before = shuffle_bytes_written(spark)
    return collect_rows(build_df()), shuffle_bytes_written(spark) - bytes_before


def generate_scattered_cells(spark):
    """Return cells whose users span most of ten blocks, as a DataFrame and a matrix, plus item cosine similarities."""
    rng = np.random.default_rng(4)
    return generate_cells_and_cosines(spark, rng, rng.random((2000, 60)) < 0.2)


def test_factor_model_fit_does_not_shuffle_rating_rows(large, crowded_dir):
    users, shuffle_bytes = collect_with_shuffle_bytes(
        large,
        lambda: FactorModel.fit(read_valid_ratings(large, crowded_dir), sweeps=2).users,
    )
    assert len(users) == N_USERS and shuffle_bytes < ROW_BYTES * N_RATINGS


def test_top_k_matches_full_scan_when_initial_candidates_are_insufficient(spark):
    rng = np.random.default_rng(7)
    users = rng.normal(size=(40, 4))
    items = rng.normal(size=(400, 4))
    seen = rng.random((40, 400)) < 0.3
    users[::2, 1:] /= 20
    scores = np.where(
        seen, -np.inf, users[:, :1] + items[:, 0] + users[:, 1:] @ items[:, 1:].T
    )
    top_items = np.argsort(-scores)[:, :3].tolist()
    expected = [
        (u, i, scores[u, i], rank)
        for u, item_ids in enumerate(top_items)
        for rank, i in enumerate(item_ids, 1)
    ]

    def create_factors_df(side, weights):
        rows = [
            (entity_id, bias, vector)
            for entity_id, (bias, *vector) in enumerate(weights.tolist())
        ]
        return create_small_table(
            spark, rows, f"{side}_id BIGINT, bias DOUBLE, vector ARRAY<DOUBLE>"
        )

    seen_df = create_small_table(
        spark, np.argwhere(seen).tolist(), "user_id BIGINT, item_id BIGINT"
    )
    assert_same_rows(
        top_inner_products(
            create_factors_df("user", users),
            create_factors_df("item", items),
            seen_df,
            3,
            shelf_size=2,
        ),
        expected,
    )


@pytest.fixture
def scratch_tables(monkeypatch):
    """Record the row count and file count of each scratch table written."""
    original_store, sizes = scratch._store, []

    def store_spy(*args):
        stored_df = original_store(*args)
        paths = [uri.removeprefix("file://") for uri in stored_df.inputFiles()]
        sizes.append(
            (sum(pq.read_metadata(path).num_rows for path in paths), len(paths))
        )
        return stored_df

    monkeypatch.setattr(scratch, "_store", store_spy)
    return sizes


def assert_shuffle_within_budget(
    spark, data_dir, query_name, bytes_per_rating=ROW_BYTES
):
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: all_queries()[query_name](spark, data_dir)
    )
    assert rows and shuffle_bytes < bytes_per_rating * N_RATINGS
    if query_name in reference_sql():
        assert_same_rows(rows, run_sql(reference_sql()[query_name], data_dir))


def test_fold_in_does_not_shuffle_history_rows(large, crowded_dir):
    assert_shuffle_within_budget(large, crowded_dir, "fold_in_feed_users")


def test_blended_model_does_not_shuffle_rating_rows(large, crowded_dir):
    assert_shuffle_within_budget(large, crowded_dir, "blended_model_predictions")


def test_factor_predictions_do_not_shuffle_rating_rows(large, crowded_dir):
    assert_shuffle_within_budget(large, crowded_dir, "factor_model_predictions")


def test_backfitting_does_not_shuffle_rating_rows(large, crowded_dir):
    train_df = read_valid_ratings(large, crowded_dir)
    test_df = read_valid_ratings(large, crowded_dir, "test_ratings")
    movies_df = read_table(large, crowded_dir, "movies")
    progress, shuffle_bytes = collect_with_shuffle_bytes(
        large, lambda: backfit(train_df, test_df, movies_df, sweeps=2).progress
    )
    assert len(progress) == 2 and shuffle_bytes < ROW_BYTES * N_RATINGS


def test_joint_least_squares_does_not_shuffle_rating_rows(large, crowded_dir):
    assert_shuffle_within_budget(large, crowded_dir, "joint_least_squares_effects")


def test_release_age_effects_do_not_shuffle_rating_rows(large, crowded_dir):
    assert_shuffle_within_budget(large, crowded_dir, "release_age_effects")


def test_assign_row_status_shuffles_each_row_once(large, crowded_dir):
    tables = [
        read_table(large, crowded_dir, name)
        for name in ("ratings", *HOLDOUT_TABLES.values())
    ]
    rows, shuffle_bytes = collect_with_shuffle_bytes(
        large, lambda: assign_row_status(*tables).select("status")
    )
    assert set(rows) == {("kept",)} and shuffle_bytes < 4 * ROW_BYTES * len(rows)


def test_user_segments_task_count_scales_with_ratings(
    large, crowded_dir, scratch_tables, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", N_RATINGS // 6)
    assert (
        len(collect_rows(all_queries()["user_taste_segments"](large, crowded_dir)))
        == N_USERS
    )
    assert (
        max(scratch_tables) == (3 * N_USERS, 6) and skew.shuffle_partitions(large) == 4
    )


def test_dense_core_task_count_scales_with_ratings(
    large, crowded_dir, scratch_tables, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", N_RATINGS // 6)
    assert (
        len(collect_rows(all_queries()["dense_rating_core"](large, crowded_dir)))
        == N_USERS + N_ITEMS
    )
    assert max(scratch_tables) == (N_RATINGS, 6) and skew.shuffle_partitions(large) == 4


def test_erasure_shuffles_rating_rows_only_to_remove_users(large, crowded_dir):
    assert_shuffle_within_budget(
        large, crowded_dir, "erase_users", bytes_per_rating=4 * ROW_BYTES
    )


def test_residual_base_comparison_does_not_shuffle_rating_rows(large, crowded_dir):
    assert_shuffle_within_budget(large, crowded_dir, "compare_residual_bases")


def test_leaderboard_does_not_shuffle_rating_rows(large, crowded_dir):
    assert_shuffle_within_budget(large, crowded_dir, "model_leaderboard")


def test_model_selection_does_not_shuffle_rating_rows(large, crowded_dir):
    assert_shuffle_within_budget(large, crowded_dir, "select_and_publish_model")


def test_refit_does_not_shuffle_rating_rows(large, crowded_dir):
    assert_shuffle_within_budget(large, crowded_dir, "refit_on_development_set")


def test_popularity_effects_do_not_shuffle_rating_rows(large, crowded_dir):
    assert_shuffle_within_budget(large, crowded_dir, "popularity_effects")


def test_final_validation_does_not_shuffle_rating_rows(large, crowded_dir):
    assert_shuffle_within_budget(large, crowded_dir, "final_validation")


def test_genre_model_does_not_shuffle_rating_rows(large, crowded_dir):
    assert_shuffle_within_budget(large, crowded_dir, "model_genre")


def test_large_batch_is_shuffled_and_written_once(large, tmp_path):
    table = SumTable(
        "sums", "user_id BIGINT, n BIGINT", ["user_id"], bucket_by=["user_id"]
    )
    n_rows = 20_000
    store = VersionedTableStore(large, str(tmp_path), [table], bucket_bytes=30_000)
    bytes_before = shuffle_bytes_written(large)
    with store.batch(expected_rows=n_rows) as write:
        write(
            table, large.range(n_rows).selectExpr("xxhash64(id) AS user_id", "1L AS n")
        )
    assert shuffle_bytes_written(large) - bytes_before < 1.5 * ROW_BYTES * n_rows
    assert store.last_notes()["buckets"] == 16 and not store.superseded()
    assert store.read(table).count() == n_rows and skew.shuffle_partitions(large) == 4


def test_normal_equations_shuffle_partial_sums_not_user_factors_for_popular_movies(
    large,
):
    n_users = 10_000
    item_id_expr = "if(id % 100 = 0, id + 5, id % 5) AS item_id"
    ratings_df = large.range(0, 2 * n_users, 1, 2).selectExpr(
        "id DIV 2 AS user_id", item_id_expr, "id % 4 + 1D AS rating"
    )
    users_df = large.range(3, n_users).selectExpr(
        "id AS user_id", "sin(id) AS w0", "cos(id) AS w1"
    )
    matrix = build_pair_matrix(ratings_df)
    user_factors = matrix.store(users_df, "user_id")
    actual, shuffle_bytes = collect_with_shuffle_bytes(
        large, lambda: normal_equations(matrix, "item_id", user_factors, 3.0, 1)
    )
    terms = ("1", "1D", "w1", "w1 * w1", "rating - 3 - w0", "w1 * (rating - 3 - w0)")
    assert_same_rows(
        actual,
        ratings_df.join(users_df, "user_id")
        .groupBy("item_id")
        .agg(*(F.sum(F.expr(t)) for t in terms)),
    )
    assert shuffle_bytes < 2 * n_users


def test_item_drift_corrections_do_not_shuffle_raters_or_empty_salt_buckets(
    large, tmp_path
):
    n_rare_items = 500
    job = LiveModel(large, str(tmp_path))
    job.add_history(
        large.range(5000).selectExpr(
            "id user_id", f"least(id, {n_rare_items}) item_id", "3D rating", "0L ts"
        )
    )
    drifted_df = job.ledger.read(_ITEMS).withColumn("shift", F.col("item_id") + 0.5)
    corrections, shuffle_bytes = collect_with_shuffle_bytes(
        large, lambda: job._corrections(drifted_df).select("user_id", "n", "residual")
    )
    assert_same_rows(
        corrections, [(user, 0, -0.5 - min(user, n_rare_items)) for user in range(5000)]
    )
    assert shuffle_bytes < 6 * ROW_BYTES * n_rare_items


def test_read_matching_does_not_shuffle_multi_version_table(large, tmp_path):
    table = SumTable(
        "sums", "user_id BIGINT, n BIGINT", ["user_id"], bucket_by=["user_id"]
    )
    n_rows = 50_000
    store = VersionedTableStore(large, str(tmp_path), [table])
    for batch_size in (n_rows, 1000):
        with store.batch() as write:
            write(table, large.range(batch_size).selectExpr("id AS user_id", "1L AS n"))
    batch_df = large.range(0, n_rows, 100).toDF("user_id")
    actual, shuffle_bytes = collect_with_shuffle_bytes(
        large, lambda: store.read_matching(table, batch_df)
    )
    assert_same_rows(
        actual, [(user, 1 + (user < 1000)) for user in range(0, n_rows, 100)]
    )
    assert shuffle_bytes < 2 * n_rows


def test_compare_variants_does_not_materialize_holdout_rows(
    large, crowded_dir, scratch_tables
):
    ratings_df = read_valid_ratings(large, crowded_dir)
    scores = collect_rows(
        compare_variants(
            ratings_df,
            ratings_df,
            read_table(large, crowded_dir, "movies"),
            BiasModel.fit(ratings_df),
        )
    )
    assert len(scores) == 6 and all(score for *_, score in scores)
    assert max(n_rows for n_rows, _ in scratch_tables) <= N_USERS


def test_leaderboard_materializes_only_values_needed_for_scoring(
    spark, crowded_dir, tmp_path, monkeypatch
):
    train_df, *holdout_dfs = (
        read_valid_ratings(spark, crowded_dir, name)
        for name in ("ratings", *HOLDOUT_TABLES.values())
    )
    movies_df = read_table(spark, crowded_dir, "movies")
    non_null_counts = []

    def materialize_spy(df):
        materialized_df = scratch.materialize(df)
        non_null_counts.extend(
            len(row) - row.count(None) for row in collect_rows(materialized_df)
        )
        return materialized_df

    monkeypatch.setattr(training, "materialize", materialize_spy)
    with VersionedOutput(spark, str(tmp_path)).publish() as version:
        training.store_scores(
            version,
            AdditiveModel.fit(train_df, movies_df, BiasModel.fit(train_df)),
            *holdout_dfs,
            movies_df,
        )
    assert version.read("leaderboard").filter("rmse > 0").count() == 8 and set(
        non_null_counts
    ) == {3, 10}


def test_overall_score_task_count_scales_with_ratings(large, crowded_dir, monkeypatch):
    ratings_df = read_valid_ratings(large, crowded_dir)
    sc = large.sparkContext
    model = BiasModel.fit(ratings_df)
    tracker = sc.statusTracker()
    monkeypatch.setattr(skew, "ROWS_PER_TASK", N_RATINGS // 12)
    sc.setLocalProperty("spark.jobGroup.id", "scoring")
    try:
        ((n_fitted, n_cold, _),) = collect_rows(overall_score(model, ratings_df))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("scoring")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)
        == 13
    )
    assert (n_fitted, n_cold) == (N_RATINGS, 0) and skew.shuffle_partitions(large) == 4


def test_popularity_effects_do_not_reaggregate_by_movie(large, crowded_dir):
    train_df = read_valid_ratings(large, crowded_dir)
    test_df = read_valid_ratings(large, crowded_dir, "test_ratings")
    bands_df = evaluate_popularity_effect(BiasModel.fit(train_df), train_df, test_df)
    assert not re.search(r"HashAggregate\(keys=\[item_id", get_physical_plan(bands_df))
    assert_same_rows(
        bands_df, run_sql(reference_sql()["popularity_effects"], crowded_dir)
    )


def test_broadcastable_genre_effects_avoid_materializing_scored_rows(
    spark, scratch_tables
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    columns = (
        "id % 97 AS user_id",
        "id % 100 AS item_id",
        "pmod(hash(id), 5) + 1D AS rating",
        "id * 400000 AS ts",
    )
    ratings_df = session.range(0, 10_000, 1, 2).selectExpr(*columns)
    movies_df = session.range(100).selectExpr("id AS item_id", "string(id) AS genres")
    model = AdditiveModel.fit(ratings_df, movies_df, BiasModel.fit(ratings_df))
    scratch_tables.clear()
    assert (
        model.predict_warm(ratings_df, movies_df)
        .filter("prediction IS NOT NULL")
        .count()
        == 10_000
    )
    assert not scratch_tables
