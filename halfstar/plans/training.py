"""Tune, persist and evaluate the four-effect model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from halfstar.defaults import PENALTY_GRID
from halfstar.functions.numeric import double_lit, rmse, round_for_display
from halfstar.models.additive import AdditiveModel
from halfstar.models.ladder import TERMS, final_score, leaderboard
from halfstar.models.selection import CANDIDATE_SCHEMA, select_model
from halfstar.models.tuning import best_genre_penalty, fit_tuned, genre_penalty_curve
from halfstar.operators.stacking import union_with_label
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import RATING_COLUMNS, create_small_table
from halfstar.sources.versions import Version


def tune_and_fit(
    train: DataFrame,
    test: DataFrame,
    catalog: DataFrame,
    grid: Sequence[float] = PENALTY_GRID,
    basis: str = "raw",
    form: str = "plain",
) -> tuple[AdditiveModel, DataFrame]:
    """Fit the four-effect model with the best penalty on the test set, and return it with the tuning curve."""
    bias_model, curve = fit_tuned(train, test, grid)
    return AdditiveModel.fit(train, catalog, bias_model, basis, form), curve


def store_model(
    version: Version,
    train: DataFrame,
    test: DataFrame,
    catalog: DataFrame,
    grid: Sequence[float] = PENALTY_GRID,
    basis: str = "raw",
    form: str = "plain",
) -> None:
    """Tune and fit one model variant, and write it with its `penalty_curve` for `AdditiveModel.load`."""
    model, curve = tune_and_fit(train, test, catalog, grid, basis, form)
    version.write_all({**model.tables(), "penalty_curve": curve})
    version.notes.update(basis=basis, genre_form=form)


def write_best_model(
    version: Version,
    train: DataFrame,
    test: DataFrame,
    validation: DataFrame,
    catalog: DataFrame,
    grid: Sequence[float] = PENALTY_GRID,
) -> None:
    """Tune every model variant, and write the one with the best test score for `AdditiveModel.load`.

    `variant` records the selected variant and its penalties. `candidates` lists all variants; the `published`
    row also has the `validation_rmse` of the persisted model, where a year unseen in training contributes 0.
    """
    candidates, best_candidate, model = select_model(
        train, test, catalog, fit_tuned(train, test, grid)[0], grid
    )
    version.write_all(
        {
            **model.tables(),
            "variant": create_small_table(
                version.spark, [best_candidate], CANDIDATE_SCHEMA
            ),
        }
    )
    scored_df = AdditiveModel.load(version).predict_warm(validation, catalog)
    validation_rmse = scored_df.agg(rmse("rating - fallback")).first()[0]
    rows = [
        (
            *candidate,
            candidate == best_candidate,
            validation_rmse if candidate == best_candidate else None,
        )
        for candidate in candidates
    ]
    schema = f"{CANDIDATE_SCHEMA}, published BOOLEAN, validation_rmse DOUBLE"
    version.write("candidates", create_small_table(version.spark, rows, schema))


def store_scores(
    version: Version,
    model: AdditiveModel,
    test: DataFrame,
    validation: DataFrame,
    catalog: DataFrame,
    grid: Sequence[float] = PENALTY_GRID,
    form: str = "plain",
) -> None:
    """Write the `leaderboard` in step order, and the `genre_penalty_curve` and `best_genre_penalty` of 'RM+U+RG'.

    `form` is the genre effect form that the model was fitted with.
    """
    holdout_df = union_with_label("for_tuning", {True: test, False: validation})
    scored_df = model.predict_warm(holdout_df, catalog)
    # Test rows only need the model terms and validation rows only need the prediction, so null out the rest.
    term_exprs = (
        f"if(for_tuning, {term}, NULL) AS {term}" for term in (*TERMS, "genre_n")
    )
    scored_df = materialize(
        scored_df.selectExpr(
            "for_tuning",
            "rating",
            *term_exprs,
            "if(for_tuning, NULL, prediction) AS final",
        )
    )
    scored_test_df = scored_df.filter("for_tuning")
    validation_score = final_score(
        scored_df.filter("NOT for_tuning").withColumnRenamed("final", "prediction")
    )
    curve = genre_penalty_curve(
        scored_test_df, model.bias.penalty, grid, fitted_form=form
    )
    curve = version.write("genre_penalty_curve", curve)
    leaderboard_df = leaderboard(scored_test_df, curve, validation_score).withColumn(
        "rmse_shown", round_for_display("rmse")
    )
    version.write_all(
        {"leaderboard": leaderboard_df, "best_genre_penalty": best_genre_penalty(curve)}
    )


def write_validation_results(
    version: Version, model: AdditiveModel, validation: DataFrame, catalog: DataFrame
) -> None:
    """Write the `predictions` for validation rows with a known user and item, and the single-row `score` table."""
    scored_df = model.predict_warm(validation, catalog)
    predictions = scored_df.select(
        *RATING_COLUMNS, double_lit(model.bias.penalty).alias("lam"), "prediction"
    )
    version.write("score", final_score(version.write("predictions", predictions)))


def write_predictions(
    version: Version, model: AdditiveModel, requests: DataFrame, catalog: DataFrame
) -> None:
    """Write the `predictions` for a batch of scoring requests; see `AdditiveModel.predict`."""
    predictions = model.predict(requests, catalog)
    version.write(
        "predictions",
        predictions.select("request_id", "prediction", "fallback", "n_missing"),
    )
