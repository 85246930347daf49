"""Scoring and comparison of a sequence of additive models, each extending the previous one."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_year
from halfstar.functions.numeric import rmse
from halfstar.models.additive import (
    BASES,
    GENRE_FORMS,
    fit_genre_effects,
    aggregate_residual_cells,
    fit_year_effects,
)
from halfstar.models.bias import BiasModel
from halfstar.operators.joins import lookup
from halfstar.operators.stacking import union_all, union_with_label
from halfstar.sources.scratch import materialize

# Leaderboard labels in step order: R is regularized, M movie, U user, G genre and T time.
METHODS = ("Mean", "M", "M+U", "RM+U", "RM+U+G", "RM+U+RG", "RM+U+G+T", "Final")

# Each method's prediction as a SQL expression over the columns added by a model's `predict`. 'RM+U+RG' is
# omitted because it tunes its own penalty, and 'Final' because it is 'RM+U+G+T' on the validation set.
PREDICTIONS = {
    "Mean": "mean",
    "M": "mean + item_raw",
    "M+U": "mean + item_raw + user_raw",
    "RM+U": "mean + item_effect + user_effect",
    "RM+U+G": "mean + item_effect + user_effect + genre_effect",
    "RM+U+G+T": "mean + item_effect + user_effect + genre_effect + year_effect",
}
TERMS = tuple(
    dict.fromkeys(
        term for formula in PREDICTIONS.values() for term in formula.split(" + ")
    )
)


def score_methods(scored: DataFrame, methods: Sequence[str]) -> DataFrame:
    """Compute the `rmse` of each `method` in a single pass over held-out rows that have the effect columns."""
    scores = scored.agg(
        *(rmse(f"rating - ({PREDICTIONS[method]})").alias(method) for method in methods)
    )
    return scores.unpivot([], None, "method", "rmse")


def sort_by_step(scores: DataFrame) -> DataFrame:
    """Add `step`, each method's 1-based position in `METHODS`, to rows of `method` and `rmse`, and sort by it."""
    step = F.array_position(F.lit(list(METHODS)), F.col("method")).cast("int")
    return scores.select(step.alias("step"), "method", "rmse").orderBy("step")


def leaderboard(
    scored_test: DataFrame, genre_curve: DataFrame, validation_score: DataFrame
) -> DataFrame:
    """Build the eight-method leaderboard from the scored test rows, the genre penalty curve and the `final_score`."""
    scores = [
        score_methods(scored_test, list(PREDICTIONS)),
        genre_curve.selectExpr("'RM+U+RG' AS method", "min(rmse) AS rmse"),
        validation_score.selectExpr("'Final' AS method", "rmse"),
    ]
    return sort_by_step(union_all(scores))


def final_score(predictions: DataFrame) -> DataFrame:
    """Return one row with `n_scored`, the null prediction count `n_missing`, and `rmse` (null if any are missing)."""
    return predictions.agg(
        F.expr("count(*) AS n_scored"),
        F.expr("count_if(prediction IS NULL) AS n_missing"),
        rmse("rating - prediction").alias("rmse"),
    )


def compare_variants(
    train: DataFrame, test: DataFrame, catalog: DataFrame, bias: BiasModel
) -> DataFrame:
    """Compute the four-effect model's test `rmse` for every residual `basis` and `genre_form`, in one pass per dataset.

    Each variant applies the same shift to all test rows with the same genre string and year, so scoring needs
    only each group's count, residual mean and residual variance.
    """
    cells = materialize(aggregate_residual_cells(train, catalog, bias))
    variants = list(product(BASES, GENRE_FORMS))

    def pivot_by_variant(tables: list[DataFrame], key: str, effect: str) -> DataFrame:
        columns = [
            f"max(if(variant = {index}, {effect}, NULL)) AS {effect}_{index}"
            for index in range(len(tables))
        ]
        return (
            union_with_label("variant", dict(enumerate(tables)))
            .groupBy(key)
            .agg(*map(F.expr, columns))
        )

    genre_effects = pivot_by_variant(
        [fit_genre_effects(cells, *variant, bias.penalty) for variant in variants],
        "genres",
        "genre_effect",
    )
    year_effects = pivot_by_variant(
        [fit_year_effects(cells, *variant, bias.penalty) for variant in variants],
        "year",
        "year_effect",
    )
    test_stats = materialize(
        bias.residuals(test, catalog.select("item_id", "genres"))
        .groupBy("genres", utc_year().alias("year"))
        .agg(
            F.expr("count(*) AS m"),
            F.expr("avg(residual) AS centre"),
            F.expr("var_pop(residual) AS spread"),
        )
    )
    for key, effects in (("genres", genre_effects), ("year", year_effects)):
        test_stats = lookup(test_stats, materialize(effects), key, null_safe=True)

    def score_variant(index: int) -> Column:
        error = f"(centre - genre_effect_{index} - year_effect_{index})"
        return F.expr(
            f"if(count({error}) = count(*), sqrt(sum(m * (spread + {error} * {error})) / sum(m)), NULL)"
        )

    scores = [
        F.struct(
            F.lit(basis).alias("basis"),
            F.lit(form).alias("genre_form"),
            score_variant(index).alias("rmse"),
        )
        for index, (basis, form) in enumerate(variants)
    ]
    return test_stats.agg(F.array(*scores).alias("scores")).select(F.inline("scores"))


def paired_comparison(
    scored: DataFrame, methods: Sequence[str] = METHODS[:4]
) -> DataFrame:
    """Compute each method's MSE reduction (`gain`) over the previous one, with a standard error clustered by user."""
    steps = list(pairwise(methods))
    loss = {method: f"pow(rating - ({PREDICTIONS[method]}), 2)" for method in methods}
    differences = [
        F.expr(f"sum({loss[baseline]} - {loss[method]})") for baseline, method in steps
    ]
    per_user = materialize(
        scored.groupBy("user_id").agg(
            F.expr("count(*) AS m"), F.array(*differences).alias("d")
        )
    )
    gains = per_user.agg(
        F.array(*(F.expr(f"sum(d[{step}]) / sum(m)") for step in range(len(steps))))
    )
    results = [
        F.expr(
            f"""struct('{method}' AS method, '{baseline}' AS baseline, coalesce(sum(m), 0) AS n_scored,
                       sum(d[{step}]) / sum(m) AS gain,
                       sqrt(sum(pow(d[{step}] - m * gains[{step}], 2))) / sum(m) AS std_error)"""
        )
        for step, (baseline, method) in enumerate(steps)
    ]
    return (
        per_user.withColumn("gains", gains.scalar())
        .agg(F.array(*results).alias("steps"))
        .select(F.inline("steps"))
    )
