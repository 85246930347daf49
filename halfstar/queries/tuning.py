"""Grid searches for the additive models' regularization penalties over 0, 0.5, ..., 10."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import tuning
from halfstar.models.variance import variance_components
from halfstar.operators.summaries import summarize
from halfstar.plans.training import tune_and_fit
from halfstar.sources.tables import read_valid_ratings, read_table


def tune_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularized bias model's test RMSE at each penalty and flag the best one."""
    return tuning.penalty_curve(
        read_valid_ratings(spark, data_dir),
        read_valid_ratings(spark, data_dir, "test_ratings"),
    )


def best_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best penalty and its test RMSE."""
    return tune_lambda(spark, data_dir).filter("is_best").select("lam", "rmse")


def parameter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the shrinkage of item effects at each penalty, to check whether the grid suits the data."""
    return tuning.shrinkage(summarize(read_valid_ratings(spark, data_dir), "item_id"))


def tune_genre_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of the tuned bias model plus regularized genre effects at each genre penalty."""
    test = read_valid_ratings(spark, data_dir, "test_ratings")
    catalog = read_table(spark, data_dir, "movies")
    model, _ = tune_and_fit(read_valid_ratings(spark, data_dir), test, catalog)
    return tuning.genre_penalty_curve(
        model.predict_warm(test, catalog), model.bias.penalty
    )


def tune_separate_lambdas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE for each (item penalty, user penalty) pair and flag the best one."""
    return tuning.penalty_surface(
        read_valid_ratings(spark, data_dir),
        read_valid_ratings(spark, data_dir, "test_ratings"),
    )


def cross_validate_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each penalty with five-fold cross-validation, so the choice does not depend on a single test set."""
    return tuning.cross_validate(read_valid_ratings(spark, data_dir))


def decompose_rating_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the movie, user and noise variance components and derive penalties from them without a grid search."""
    return variance_components(read_valid_ratings(spark, data_dir))
