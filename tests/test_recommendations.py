"""Tests that pruned top-k searches return exactly the same results as brute-force scoring."""

import numpy as np
import pytest

from halfstar.models.bias import BiasModel
from halfstar.models.factors import FACTOR_PENALTY, FactorModel
from halfstar.models.toplists import recommend_unseen
from halfstar.operators.inner_products import top_inner_products
from halfstar.queries.index import reference_sql
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import create_small_table
from tests.support import assert_same_rows, create_movies_df, create_ratings_df


def test_user_who_rated_all_items_gets_no_recommendations(spark):
    ratings = create_ratings_df(
        spark, [(1, 10, 5.0), (1, 20, 1.0), (1, 30, 3.0), (2, 30, 3.0)]
    )
    recommendations = recommend_unseen(BiasModel.fit(ratings), ratings)
    assert_same_rows(recommendations.drop("prediction"), [(2, 1, 10), (2, 2, 20)])


def generate_cells_and_cosines(spark, rng, rated_mask):
    """Return random rated cells as a DataFrame and a matrix, plus item cosine similarities (minimum five co-raters)."""
    values = rng.normal(size=rated_mask.shape) * rated_mask
    co_rater_counts = rated_mask.T.astype(float) @ rated_mask
    squared_norms = (values**2).T @ rated_mask
    cosines = (
        values.T @ values / np.maximum(np.sqrt(squared_norms * squared_norms.T), 1e-300)
    ).round(9) * (co_rater_counts >= 5)
    np.fill_diagonal(cosines, 0)
    cells_df = create_small_table(
        spark,
        zip(*np.nonzero(rated_mask), values[rated_mask]),
        "user_id BIGINT, item_id BIGINT, value DOUBLE",
    )
    return materialize(cells_df), values, cosines


def top_k_indices(scores, k):
    return [
        int(index)
        for index in np.argsort(-scores, kind="stable")[:k]
        if scores[index] > 0
    ]


def test_top_inner_products_match_brute_force(either):
    rng = np.random.default_rng(3)
    user_vectors = rng.integers(-4, 5, (60, 3)).astype(float)
    item_vectors = rng.integers(-9, 10, (300, 3)).astype(float)
    user_vectors[0] = 0
    biases = rng.integers(-20, 20, 300).astype(float)
    seen_mask = rng.random((60, 300)) < np.linspace(0, 1.05, 60)[:, None]
    expected = []
    for user, scores in enumerate(biases + user_vectors @ item_vectors.T):
        top_items = sorted(
            np.flatnonzero(~seen_mask[user]), key=lambda item: (-scores[item], item)
        )[:5]
        expected += [
            (user, int(item), float(scores[item]), rank)
            for rank, item in enumerate(top_items, 1)
        ]

    catalog = zip(range(300), biases, item_vectors.tolist())
    actual = top_inner_products(
        create_small_table(
            either,
            enumerate(user_vectors.tolist()),
            "user_id BIGINT, vector ARRAY<DOUBLE>",
        ),
        create_small_table(
            either, catalog, "item_id BIGINT, bias DOUBLE, vector ARRAY<DOUBLE>"
        ),
        create_small_table(
            either, np.argwhere(seen_mask).tolist(), "user_id BIGINT, item_id BIGINT"
        ),
        k=5,
        shelf_size=16,
    )
    assert_same_rows(actual, expected)


def test_factor_recommendations_match_brute_force(spark):
    rng = np.random.default_rng(5)
    user_weights = rng.normal(size=(8, 3))
    rated_weights = rng.normal(size=(6, 3))
    weight_schema = "w0 DOUBLE, w1 DOUBLE, w2 DOUBLE"
    model = FactorModel(
        3.0,
        create_small_table(
            spark,
            [(user, *row) for user, row in enumerate(user_weights)],
            f"user_id BIGINT, {weight_schema}",
        ),
        create_small_table(
            spark,
            [(item, *row) for item, row in enumerate(rated_weights)],
            f"item_id BIGINT, {weight_schema}",
        ),
    )
    # Movie 0 is rated but not in the catalog. Movies 6 to 15 are unrated and share a genre with movies 1 to 5.
    catalog = create_movies_df(
        spark, [*((item, "", "A") for item in range(1, 16)), (16, None, None)]
    )
    item_weights = np.vstack(
        [
            rated_weights,
            *[rated_weights[1:].sum(axis=0) / (5 + FACTOR_PENALTY)] * 10,
            np.zeros(3),
        ]
    )
    # Since the model was fitted, odd-numbered users have also rated the first five tied movies.
    seen_by_user = [{1 + user % 5, *range(6, 6 + 5 * (user % 2))} for user in range(8)]
    expected = []
    for user, scores in enumerate(
        3
        + user_weights[:, :1]
        + item_weights[:, 0]
        + (user_weights[:, None, 1:] * item_weights[:, 1:]).sum(axis=2)
    ):
        top_items = sorted(
            set(range(1, 17)) - seen_by_user[user],
            key=lambda item: (-scores[item], item),
        )[:4]
        expected += [
            (user, rank, item, float(scores[item]))
            for rank, item in enumerate(top_items, 1)
        ]
    seen_df = create_ratings_df(
        spark, [(user, item, 3.0) for user in range(8) for item in seen_by_user[user]]
    )
    assert_same_rows(model.recommend(seen_df, catalog, k=4), expected)
