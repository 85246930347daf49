"""Error analysis for the additive models. The regularization penalty is 5."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.concurrency import run_concurrently
from halfstar.models import diagnostics, history, ladder
from halfstar.models.bias import BiasModel
from halfstar.operators.stacking import union_with_label
from halfstar.sources.tables import read_valid_ratings, read_table


def _load_model_and_holdout(
    spark: SparkSession, data_dir: str, holdout: str
) -> tuple[BiasModel, DataFrame]:
    return BiasModel.fit(read_valid_ratings(spark, data_dir)), read_valid_ratings(
        spark, data_dir, holdout
    )


def cold_start_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all validation ratings, including cold-start users and movies, to show the impact of excluding them."""
    return diagnostics.cold_start_scores(
        *_load_model_and_holdout(spark, data_dir, "validation_ratings")
    )


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down test error by the user's or movie's training rating count, to show where regularization helps."""
    return diagnostics.error_by_support(
        *_load_model_and_holdout(spark, data_dir, "test_ratings")
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual test ratings, with predictions bucketed by half star."""
    return diagnostics.calibration(
        *_load_model_and_holdout(spark, data_dir, "test_ratings")
    )


def largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 test ratings with the largest errors under the regularized model, with titles and rating counts."""
    model, test = _load_model_and_holdout(spark, data_dir, "test_ratings")
    return diagnostics.largest_errors(
        model, test, read_table(spark, data_dir, "movies")
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each model significantly improves on the previous one, accounting for errors clustered by user."""
    model, test = _load_model_and_holdout(spark, data_dir, "test_ratings")
    return ladder.paired_comparison(model.predict_warm(test))


def bootstrap_rmse_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 95% confidence interval for the validation RMSE, from 200 bootstrap resamples of the validation rows."""
    return diagnostics.bootstrap_interval(
        *_load_model_and_holdout(spark, data_dir, "validation_ratings")
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, for each user, how well the model ranks the movies they rated in the test set."""
    return diagnostics.ranking_quality(
        read_valid_ratings(spark, data_dir),
        read_valid_ratings(spark, data_dir, "test_ratings"),
    )


def compare_residual_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four-effect model with variants that use a different residual basis or genre effect form."""
    model, test = _load_model_and_holdout(spark, data_dir, "test_ratings")
    return ladder.compare_variants(
        read_valid_ratings(spark, data_dir),
        test,
        read_table(spark, data_dir, "movies"),
        model,
    )


def refit_on_development_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation scores with and without adding the test rows to the training data after tuning."""
    train = read_valid_ratings(spark, data_dir)
    training_sets = {
        "train": train,
        "dev": train.unionByName(read_valid_ratings(spark, data_dir, "test_ratings")),
    }
    models = run_concurrently(
        spark, *(partial(BiasModel.fit, df) for df in training_sets.values())
    )
    validation = read_valid_ratings(spark, data_dir, "validation_ratings")
    return union_with_label(
        "fitted_on",
        {
            name: diagnostics.overall_score(model, validation)
            for name, model in zip(training_sets, models)
        },
    )


def item_mean_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how a movie's mean rating converges as ratings accumulate, which motivates regularization."""
    return history.mean_convergence(read_valid_ratings(spark, data_dir))


def replay_item_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time prediction for each rating, from the regularized item model of earlier ratings only."""
    return history.replay_item_model(read_valid_ratings(spark, data_dir))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an expanding-window backtest: fit on all earlier years and evaluate on the next."""
    return history.yearly_backtest(read_valid_ratings(spark, data_dir))
