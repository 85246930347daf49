"""Models beyond additive effects: regression, latent factors, classification and user segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import linear
from halfstar.models.bias import BiasModel, ItemTotals
from halfstar.models.blend import PARTS, BlendedModel, fit_blend
from halfstar.models.extra_effects import user_genre_affinity
from halfstar.models.liking import LikeClassifier
from halfstar.models.segments import cluster_users_by_genre
from halfstar.operators.skew import bounded_tasks
from halfstar.operators.stacking import union_with_label
from halfstar.operators.summaries import summarize
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import (
    HOLDOUT_TABLES,
    USER_ITEM_KEY,
    read_valid_ratings,
    read_table,
)


def genre_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression of the rating on the item effect, the user effect and a 0/1 indicator per genre."""
    train = read_valid_ratings(spark, data_dir)
    return linear.genre_regression(
        BiasModel.fit(train), train, read_table(spark, data_dir, "movies")
    )


def cold_item_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the mean rating of each unrated movie from its genres and release year."""
    return linear.predict_unrated_items(
        ItemTotals.of(read_valid_ratings(spark, data_dir)),
        read_table(spark, data_dir, "movies"),
    )


def factor_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latent factor and additive baseline predictions for each test pair with a known user and movie."""
    pairs = (
        read_valid_ratings(spark, data_dir, "test_ratings")
        .select(*USER_ITEM_KEY)
        .distinct()
    )
    scored_df = BlendedModel.fit(read_valid_ratings(spark, data_dir)).predict_warm(
        pairs
    )
    return scored_df.withColumnRenamed("factor_prediction", "prediction")


def blended_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a blend of the additive and factor models on the test set, and return predictions for both holdout sets."""
    holdout_df = union_with_label(
        "holdout",
        {
            name: read_valid_ratings(spark, data_dir, table)
            for name, table in HOLDOUT_TABLES.items()
        },
    )
    scored_df = materialize(
        BlendedModel.fit(read_valid_ratings(spark, data_dir)).predict_warm(
            summarize(holdout_df, "holdout", *USER_ITEM_KEY)
        )
    )
    blend = fit_blend(scored_df.filter("holdout = 'test'"))
    return scored_df.selectExpr(
        "holdout", *USER_ITEM_KEY, *PARTS, f"{blend.formula()} AS prediction"
    )


def liked_rating_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a rating of four stars or more for each test pair with a known user and movie."""
    train = read_valid_ratings(spark, data_dir)
    return LikeClassifier.fit(train, BiasModel.fit(train)).predict(
        read_valid_ratings(spark, data_dir, "test_ratings")
    )


def user_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into six segments by their affinity for individual genres."""
    train = read_valid_ratings(spark, data_dir)
    model = BiasModel.fit(train)
    with bounded_tasks(spark, model.n):
        return cluster_users_by_genre(
            model.users,
            user_genre_affinity(model, train, read_table(spark, data_dir, "movies")),
        )
