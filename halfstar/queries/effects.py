"""Fit movie, user, genre and year effects, and evaluate additional ones. The regularization penalty is 5."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.defaults import PENALTY
from halfstar.models import additive, extra_effects
from halfstar.models.backfit import backfit
from halfstar.models.bias import (
    BiasModel,
    ItemTotals,
    as_pair_summaries,
    fit_user_effects,
)
from halfstar.models.joint import joint_least_squares
from halfstar.sources.tables import read_valid_ratings, read_table
from halfstar.sources.versions import VersionedOutput, resolve_output_folder


def _residual_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_valid_ratings(spark, data_dir)
    return additive.aggregate_residual_cells(
        train, read_table(spark, data_dir, "movies"), BiasModel.fit(train)
    )


def _load_effect_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[BiasModel, DataFrame, DataFrame]:
    train = read_valid_ratings(spark, data_dir)
    return (
        BiasModel.fit(train),
        train,
        read_valid_ratings(spark, data_dir, "test_ratings"),
    )


def item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's raw and regularized deviation from the global mean rating."""
    effects = ItemTotals.of(read_valid_ratings(spark, data_dir)).effects()
    return effects.toDF("item_id", "n", "raw_effect", "shrunk_effect")


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's raw and regularized rating bias after removing item effects."""
    train = read_valid_ratings(spark, data_dir)
    return fit_user_effects(as_pair_summaries(train), ItemTotals.of(train)).toDF(
        "user_id", "n", "raw_effect", "shrunk_effect"
    )


def genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre string's plain, damped and shrunk effect after removing unregularized item and user effects."""
    column_by_form = {
        "plain": "effect",
        "damped": "damped_effect",
        "shrunk": "shrunk_effect",
    }
    effect_exprs = [
        f"{additive.genre_effect_sql(form, PENALTY)} AS {column}"
        for form, column in column_by_form.items()
    ]
    return additive.aggregate_genre_residuals(
        _residual_cells(spark, data_dir)
    ).selectExpr("genres", "genre_n AS n", *effect_exprs)


def year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effect of each rating year after removing unregularized item, user and genre effects."""
    return additive.fit_year_effects(_residual_cells(spark, data_dir)).toDF(
        "year", "n", "mean_rating", "effect"
    )


def residual_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table of unregularized user effects: each user's mean residual."""
    return user_effects(spark, data_dir).selectExpr("user_id", "raw_effect AS effect")


def shrunk_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table of regularized item effects."""
    return item_effects(spark, data_dir).selectExpr(
        "item_id", "shrunk_effect AS effect"
    )


def damped_mean_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table of damped genre effects."""
    return genre_effects(spark, data_dir).selectExpr(
        "genres", "damped_effect AS effect"
    )


def single_genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an effect per individual genre instead of per genre string, and evaluate it on the test set."""
    return extra_effects.evaluate_single_genre_effect(
        *_load_effect_inputs(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def release_age_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an effect for the years between a movie's release and its rating, and evaluate it on the test set."""
    return extra_effects.evaluate_release_age_effect(
        *_load_effect_inputs(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def popularity_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an effect for how often a movie is rated, and evaluate it on the test set."""
    return extra_effects.evaluate_popularity_effect(
        *_load_effect_inputs(spark, data_dir)
    )


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effect of each individual genre on each user's ratings."""
    train = read_valid_ratings(spark, data_dir)
    return extra_effects.user_genre_affinity(
        BiasModel.fit(train), train, read_table(spark, data_dir, "movies")
    )


def backfit_effects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfit the four effects for ten iterations, write the final effects, and return the errors per iteration."""
    train = read_valid_ratings(spark, data_dir)
    test = read_valid_ratings(spark, data_dir, "test_ratings")
    with VersionedOutput(
        spark, resolve_output_folder(spark, out_dir, "backfit")
    ).publish() as version:
        result = backfit(train, test, read_table(spark, data_dir, "movies"))
        version.write_all({**result.effects, "progress": result.progress})
    return version.read("progress")


def joint_least_squares_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and movie effects jointly by regularized least squares."""
    return joint_least_squares(read_valid_ratings(spark, data_dir))
