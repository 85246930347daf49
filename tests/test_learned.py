"""Tests for the ML models, checked against closed-form solutions or by holdout accuracy."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from halfstar.concurrency import run_concurrently
from halfstar.models.factors import FactorModel
from halfstar.models.segments import cluster_users_by_genre
from halfstar.queries import learned
from halfstar.sources.tables import create_small_table
from tests.support import assert_same_rows, create_ratings_df, run_sql, write_tables

USER_ITEM_KEY = ["user_id", "item_id"]


def query_to_pandas(data_dir, sql):
    return run_sql(
        f"WITH $tables, $fixed_penalty, $bias, $tags {sql}", data_dir
    ).to_pandas()


def held_out(data_dir, source):
    columns = "user_id, item_id, rating, prediction AS additive"
    return query_to_pandas(
        data_dir,
        f"SELECT {columns} FROM predicted WHERE is_warm AND source = '{source}'",
    )


def join_one_to_one(ratings, predictions):
    assert len(predictions) == len(ratings.drop_duplicates(USER_ITEM_KEY))
    joined = ratings.merge(predictions, on=USER_ITEM_KEY, validate="many_to_one")
    assert len(joined) == len(ratings)
    return joined


def compute_rmse(pdf, prediction_col):
    return np.sqrt(((pdf.rating - pdf[prediction_col]) ** 2).mean(skipna=False))


@pytest.mark.parametrize("data", ["tiny_dir", "awkward_dir"])
def test_genre_regression_matches_closed_form_ridge_solution(request, spark, data):
    data_dir = request.getfixturevalue(data)
    train = query_to_pandas(
        data_dir,
        'SELECT item_id, rating, 1 AS intercept, i AS item, u AS "user" FROM fitted',
    )
    tags = query_to_pandas(
        data_dir,
        "SELECT item_id, 'genre:' || genre AS term FROM tags SEMI JOIN items USING (item_id)",
    )
    genre_indicators = pd.crosstab(tags.item_id, tags.term)
    design = (
        train.join(genre_indicators, on="item_id")
        .fillna(0)
        .drop(columns=["item_id", "rating"])
    )
    penalties = np.diag([0] + [5] * (design.shape[1] - 1))
    expected = np.linalg.solve(design.T @ design + penalties, design.T @ train.rating)
    coefficients = dict(learned.genre_regression(spark, data_dir).collect())
    assert coefficients == pytest.approx(dict(zip(design.columns, expected)), abs=1e-7)


def test_factor_model_recovers_synthetic_rank_one_pattern(either):
    rows = [
        (user, item, 3 + 1.5 * (-1) ** (user + item))
        for user in range(40)
        for item in range(30)
    ]
    train = [row for row in rows if (row[0] * 7 + row[1] * 3) % 5]
    model = FactorModel.fit(
        create_ratings_df(either, train), rank=1, penalty=0.1, sweeps=3
    )
    assert (
        compute_rmse(
            model.predict_warm(
                create_ratings_df(either, set(rows) - set(train))
            ).toPandas(),
            "prediction",
        )
        < 0.05
    )


def test_factor_model_outperforms_additive_model(spark, small_dir):
    predictions = learned.factor_model_predictions(spark, small_dir).toPandas()
    scored = join_one_to_one(held_out(small_dir, "test"), predictions)
    assert np.allclose(scored.baseline, scored.additive, rtol=0, atol=1e-9)
    assert compute_rmse(scored, "prediction") < 0.95 * compute_rmse(scored, "baseline")


def test_blend_is_fit_on_test_set_and_improves_validation_rmse(spark, small_dir):
    blended = (
        learned.blended_model_predictions(spark, small_dir).toPandas().assign(one=1.0)
    )
    test, validation = (
        join_one_to_one(held_out(small_dir, name), blended[blended.holdout == name])
        for name in ("test", "validation")
    )
    feature_cols = ["one", "baseline", "factor_prediction"]
    weights = np.linalg.lstsq(test[feature_cols], test.rating, rcond=None)[0]
    assert np.allclose(
        blended.prediction, blended[feature_cols] @ weights, rtol=0, atol=1e-6
    )
    assert compute_rmse(validation, "prediction") < 0.95 * compute_rmse(
        validation, "baseline"
    )


def test_liked_classifier_outperforms_base_rate_and_is_calibrated(spark, small_dir):
    scored = join_one_to_one(
        held_out(small_dir, "test"),
        learned.liked_rating_classifier(spark, small_dir).toPandas(),
    )
    liked = scored.rating >= 4

    def log_loss(probability):
        return -np.log(np.where(liked, probability, 1 - probability)).mean()

    assert scored.p_liked.between(0, 1, inclusive="neither").all()
    assert log_loss(scored.p_liked) < 0.9 * log_loss(liked.mean())
    calibration_errors = (
        (scored.p_liked - liked)
        .groupby(pd.qcut(scored.p_liked, 4), observed=True)
        .mean()
    )
    assert (
        calibration_errors.abs().max() < 0.04 and abs(calibration_errors.mean()) < 0.02
    )


def test_cold_start_items_are_predicted_from_title_and_genres(spark, medium_dir):
    sql = """
        SELECT item_id, [title, movies.genres]::VARCHAR AS description, avg(rating) AS actual
        FROM movies ANTI JOIN train USING (item_id) LEFT JOIN stars USING (item_id)
        GROUP BY ALL"""
    cold_items = query_to_pandas(medium_dir, sql)
    scored = cold_items.merge(
        learned.cold_item_predictions(spark, medium_dir).toPandas(),
        how="outer",
        validate="1:1",
    )
    assert (
        len(scored) == len(cold_items) and scored.expected_rating.between(0.5, 5).all()
    )
    assert (scored.groupby("description").expected_rating.nunique() == 1).all()
    assert scored.expected_rating.corr(scored.actual) > 0.1


@pytest.mark.parametrize("data", ["tiny_dir", "small_dir"])
def test_user_clusters_are_compact_and_converged(request, spark, data):
    data_dir = request.getfixturevalue(data)
    sql = """
        SELECT user_id, coalesce(genre, '') AS genre,
               coalesce(sum(e) FILTER (genre != ''), 0) / (count(*) + 5) AS affinity
        FROM fitted LEFT JOIN tags USING (item_id)
        GROUP BY ALL"""
    vectors = (
        query_to_pandas(data_dir, sql).pivot(index="user_id", columns="genre").fillna(0)
    )
    segments = (
        learned.user_taste_segments(spark, data_dir)
        .toPandas()
        .set_index("user_id")
        .segment.sort_index()
    )
    assert segments.index.equals(vectors.index) and set(segments) == set(range(6))
    squared_distances = (
        (vectors.to_numpy()[:, None] - vectors.groupby(segments).mean().to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() > 0.95
    total_sum_of_squares = ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    assert (
        squared_distances[np.arange(len(segments)), segments].sum()
        < 0.85 * total_sum_of_squares
    )


def test_no_empty_clusters_when_most_users_are_identical(spark):
    outliers = [(user, "A", 10.0**-user) for user in range(5)]
    affinities_df = create_small_table(
        spark, outliers, "user_id BIGINT, genre STRING, affinity DOUBLE"
    )
    segments_df = cluster_users_by_genre(
        spark.range(3000).toDF("user_id"), affinities_df
    )
    assert sorted(
        size for _, size in segments_df.groupBy("segment").count().collect()
    ) == [1, 1, 1, 1, 1, 2995]


def test_predictors_handle_edge_case_data(spark, awkward_dir):
    queries = (
        learned.blended_model_predictions,
        learned.liked_rating_classifier,
        learned.cold_item_predictions,
    )
    jobs = (partial(query, spark, awkward_dir) for query in queries)
    blended, probabilities, cold_items = (
        df.toPandas() for df in run_concurrently(spark, *jobs)
    )

    scored = join_one_to_one(
        held_out(awkward_dir, "test"), blended[blended.holdout == "test"]
    )
    assert np.isfinite(blended.factor_prediction).all() and compute_rmse(
        scored, "prediction"
    ) <= compute_rmse(scored, "additive")
    scored = join_one_to_one(scored, probabilities)
    assert (
        0
        < scored.p_liked[scored.rating < 4].mean()
        < scored.p_liked[scored.rating >= 4].mean()
        < 1
    )
    assert (
        set(cold_items.item_id) == set(range(800, 830))
        and cold_items.expected_rating.between(0.5, 5).all()
    )


def test_models_handle_constant_ratings(spark, tmp_path):
    ratings = [(user, item, 2.0, None) for user in range(3) for item in range(2)]
    data_dir = write_tables(
        tmp_path,
        ratings=ratings,
        test_ratings=ratings[:1],
        movies=[(1, "", "A"), (9, None, None)],
    )
    expected = {
        learned.genre_regression: [
            ("intercept", 2.0),
            ("item", 0.0),
            ("user", 0.0),
            ("genre:A", 0.0),
        ],
        learned.cold_item_predictions: [(9, 2.0)],
        learned.blended_model_predictions: [("test", 0, 0, 2.0, 2.0, 2.0)],
        learned.liked_rating_classifier: [(0, 0, 1 / 8)],
        learned.user_taste_segments: [(0, 0), (1, 0), (2, 0)],
    }
    results = run_concurrently(
        spark, *(partial(query, spark, data_dir) for query in expected)
    )
    for result_df, expected_rows in zip(results, expected.values()):
        assert_same_rows(result_df, expected_rows)
