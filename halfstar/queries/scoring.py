"""Queries that evaluate, publish and apply the additive models.

Metrics cover only the holdout ratings whose user and item both occur in the training data, so all models
are compared on the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.numeric import round_for_display
from halfstar.models.additive import AdditiveModel
from halfstar.models.bias import BiasModel
from halfstar.models.intervals import IntervalModel, interval_coverage
from halfstar.models.ladder import METHODS, final_score, sort_by_step, score_methods
from halfstar.models.tuning import penalty_curve
from halfstar.operators.stacking import union_with_label
from halfstar.plans.training import (
    write_best_model,
    store_model,
    write_predictions,
    store_scores,
    write_validation_results,
    tune_and_fit,
)
from halfstar.sources.tables import (
    HOLDOUT_TABLES,
    RATING_COLUMNS,
    read_valid_ratings,
    read_table,
)
from halfstar.sources.versions import VersionedOutput, resolve_output_folder


def _load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    train = read_valid_ratings(spark, data_dir)
    test = read_valid_ratings(spark, data_dir, "test_ratings")
    return train, test, read_table(spark, data_dir, "movies")


def _test_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test, _ = _load_inputs(spark, data_dir)
    return BiasModel.fit(train).residuals(test)


def _full_model_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test, catalog = _load_inputs(spark, data_dir)
    model, _ = tune_and_fit(train, test, catalog)
    return model.predict_warm(test, catalog)


def model_leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and tune the seven additive models, evaluating all on the test set and the last on the validation set."""
    train, test, catalog = _load_inputs(spark, data_dir)
    with VersionedOutput(
        spark, resolve_output_folder(spark, out_dir, "scores")
    ).publish() as version:
        model, _ = tune_and_fit(train, test, catalog)
        store_scores(
            version,
            model,
            test,
            read_valid_ratings(spark, data_dir, "validation_ratings"),
            catalog,
        )
    return version.read("leaderboard").drop("rmse_shown").orderBy("step")


def publish_final_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune and fit the four-effect model, publish it as the latest version and return its stored parameters."""
    model_output = VersionedOutput(
        spark, resolve_output_folder(spark, out_dir, "model")
    )
    with model_output.publish() as version:
        store_model(version, *_load_inputs(spark, data_dir))
    return AdditiveModel.load(model_output.latest()).values()


def select_and_publish_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune all six four-effect model variants, publish the best by test RMSE and evaluate it on the validation set."""
    train, test, catalog = _load_inputs(spark, data_dir)
    with VersionedOutput(
        spark, resolve_output_folder(spark, out_dir, "best_model")
    ).publish() as version:
        write_best_model(
            version,
            train,
            test,
            read_valid_ratings(spark, data_dir, "validation_ratings"),
            catalog,
        )
    return version.read("candidates")


def publish_prediction_intervals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the bias model with 90% prediction intervals calibrated on the test set, and check validation coverage."""
    train, test, validation = (
        read_valid_ratings(spark, data_dir, name)
        for name in ("ratings", *HOLDOUT_TABLES.values())
    )
    with VersionedOutput(
        spark, resolve_output_folder(spark, out_dir, "intervals")
    ).publish() as version:
        version.write_all(IntervalModel.calibrate(BiasModel.fit(train), test).tables())
        validation_results = version.write(
            "validated", IntervalModel.load(version).validate(validation)
        )
        version.write("coverage", interval_coverage(validation_results))
    return validation_results


def final_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the tuned four-effect model on the unseen validation set and write the predictions and RMSE."""
    train, test, catalog = _load_inputs(spark, data_dir)
    with VersionedOutput(
        spark, resolve_output_folder(spark, out_dir, "validation")
    ).publish() as version:
        model, _ = tune_and_fit(train, test, catalog)
        write_validation_results(
            version,
            model,
            read_valid_ratings(spark, data_dir, "validation_ratings"),
            catalog,
        )
    return version.read("predictions")


def predict_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score all requests with the four-effect model at penalty 5 and write the predictions."""
    train, _, catalog = _load_inputs(spark, data_dir)
    with VersionedOutput(
        spark, resolve_output_folder(spark, out_dir, "predictions")
    ).publish() as version:
        model = AdditiveModel.fit(train, catalog, BiasModel.fit(train))
        write_predictions(
            version, model, read_table(spark, data_dir, "score_requests"), catalog
        )
    return version.read("predictions")


def lookup_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test rating with its item, user, genre and year effects at penalty 5, null where unknown."""
    train, test, catalog = _load_inputs(spark, data_dir)
    predictions = AdditiveModel.fit(train, catalog, BiasModel.fit(train)).predict(
        test, catalog
    )
    return predictions.select(
        *RATING_COLUMNS, "item_effect", "user_effect", "genre_effect", "year_effect"
    )


def extract_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the bias model's test predictions, for plotting their distribution."""
    return _test_residuals(spark, data_dir).select("prediction")


def arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored test rating with the bias model's prediction, residual and squared error."""
    return _test_residuals(spark, data_dir).selectExpr(
        *RATING_COLUMNS,
        "prediction",
        "residual",
        "residual * residual AS squared_error",
    )


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bias model's test RMSE at penalty 5 and the number of rows evaluated."""
    return final_score(_test_residuals(spark, data_dir))


def metric_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bias model's test RMSE at penalty 5 as a labelled row for a results table."""
    return score_methods(_test_residuals(spark, data_dir), ["RM+U"])


def order_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an untuned leaderboard of the first four models in step order, the last at penalty 5."""
    return sort_by_step(score_methods(_test_residuals(spark, data_dir), METHODS[:4]))


def round_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untuned leaderboard with an extra column holding the RMSE rounded for display."""
    return order_by_step(spark, data_dir).withColumn(
        "rmse_shown", round_for_display("rmse")
    )


def append_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the test and validation scores of the first four models at penalty 5."""
    model = BiasModel.fit(read_valid_ratings(spark, data_dir))
    predictions = {
        name: model.predict_warm(read_valid_ratings(spark, data_dir, table))
        for name, table in HOLDOUT_TABLES.items()
    }
    return union_with_label(
        "holdout",
        {name: score_methods(df, METHODS[:4]) for name, df in predictions.items()},
    )


def model_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test RMSE of the global mean baseline."""
    return score_methods(_test_residuals(spark, data_dir), ["Mean"])


def model_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test RMSE of the global mean plus unregularized item effects."""
    return score_methods(_test_residuals(spark, data_dir), ["M"])


def model_item_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test RMSE of the global mean plus unregularized item and user effects."""
    return score_methods(_test_residuals(spark, data_dir), ["M+U"])


def model_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test RMSE of the bias model at its best penalty."""
    train, test, _ = _load_inputs(spark, data_dir)
    return (
        penalty_curve(train, test)
        .filter("is_best")
        .selectExpr("'RM+U' AS method", "rmse")
    )


def model_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test RMSE of the tuned bias model plus genre effects."""
    return score_methods(_full_model_test_predictions(spark, data_dir), ["RM+U+G"])


def model_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test RMSE of the tuned bias model plus genre and year effects."""
    return score_methods(_full_model_test_predictions(spark, data_dir), ["RM+U+G+T"])
