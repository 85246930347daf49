"""Model selection across variants of the four-effect model, each with its own tuned genre penalty."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from halfstar.defaults import PENALTY_GRID
from halfstar.functions.dates import utc_year
from halfstar.functions.numeric import round_for_comparison, shifted_sum_of_squares_sql
from halfstar.models.additive import (
    BASES,
    GENRE_FORMS,
    AdditiveModel,
    genre_effect_sql,
    aggregate_genre_residuals,
    aggregate_residual_cells,
)
from halfstar.models.bias import BiasModel
from halfstar.operators.joins import lookup
from halfstar.operators.stacking import union_with_label
from halfstar.sources.scratch import materialize

_RMSE_EXPR = (
    f"sqrt(sum({shifted_sum_of_squares_sql('m', 't', 'q', 'shift')}) / sum(m)) AS rmse"
)


class Candidate(NamedTuple):
    """A model variant with its penalties and test RMSE. The 'plain' form has no genre penalty."""

    basis: str
    genre_form: str
    lam: float
    genre_lam: float | None
    test_rmse: float | None


CANDIDATE_SCHEMA = (
    "basis STRING, genre_form STRING, lam DOUBLE, genre_lam DOUBLE, test_rmse DOUBLE"
)


def select_model(
    train: DataFrame,
    test: DataFrame,
    catalog: DataFrame,
    bias_model: BiasModel,
    grid: Sequence[float] = PENALTY_GRID,
) -> tuple[list[Candidate], Candidate, AdditiveModel]:
    """Tune the genre penalty for every basis and genre form; return all candidates, the best one and its model.

    Scores are compared at nine decimals, and years missing from training have an effect of 0. Ties go to the smaller
    penalty and the earlier variant. Each dataset is scanned once: every variant applies one offset to all rows with
    the same genre string and year, so tuning and scoring run on aggregates.
    """
    train_cells = materialize(aggregate_residual_cells(train, catalog, bias_model))
    test_cells = materialize(
        bias_model.residuals(test, catalog.select("item_id", "genres"))
        .groupBy("genres", utc_year().alias("year"))
        .agg(
            F.expr("count(*) AS m"),
            F.expr("sum(residual) AS t"),
            F.expr("sum(residual * residual) AS q"),
        )
    )
    penalties = _best_genre_penalties(train_cells, test_cells, grid)
    variants = [
        (
            basis,
            form,
            None if form == "plain" else penalties.get((basis, form), float(min(grid))),
        )
        for basis, form in product(BASES, GENRE_FORMS)
    ]
    models = [
        AdditiveModel.from_cells(train_cells, bias_model, *variant)
        for variant in variants
    ]
    scores = _test_scores(models, test_cells)
    candidates = [
        Candidate(
            basis,
            form,
            bias_model.penalty,
            penalty,
            scores[index].rmse if scores else None,
        )
        for index, (basis, form, penalty) in enumerate(variants)
    ]
    best_index = min(
        scores, key=lambda index: (scores[index].compared, index), default=0
    )
    return candidates, candidates[best_index], models[best_index]


def _best_genre_penalties(
    train_cells: DataFrame, test_cells: DataFrame, grid: Sequence[float]
) -> dict[tuple[str, str], float]:
    test_sums = test_cells.groupBy("genres").agg(
        *(F.sum(name).alias(name) for name in "mtq")
    )
    residuals = materialize(
        union_with_label(
            "basis",
            {basis: aggregate_genre_residuals(train_cells, basis) for basis in BASES},
        )
    )
    stack_args = ", ".join(
        f"'{form}', {genre_effect_sql(form, 'genre_lam')}" for form in GENRE_FORMS
    )
    best_penalties = (
        lookup(test_sums, residuals, "genres", "inner", null_safe=True)
        .withColumn("genre_lam", F.explode(F.lit([float(penalty) for penalty in grid])))
        .selectExpr("*", f"stack({len(GENRE_FORMS)}, {stack_args}) AS (form, shift)")
        .groupBy("basis", "form", "genre_lam")
        .agg(F.expr(_RMSE_EXPR))
        .groupBy("basis", "form")
        .agg(F.min_by("genre_lam", F.struct(round_for_comparison("rmse"), "genre_lam")))
    )
    return {(basis, form): penalty for basis, form, penalty in best_penalties.collect()}


def _test_scores(
    models: Sequence[AdditiveModel], test_cells: DataFrame
) -> dict[int, Row]:
    """Map each model's index to its `rmse` and the rounded value `compared`; empty if no rows are scored."""
    genre_effects = materialize(
        union_with_label(
            "variant", {index: model.genres for index, model in enumerate(models)}
        )
    )
    year_effects = materialize(
        union_with_label(
            "variant", {index: model.years for index, model in enumerate(models)}
        )
    )
    with_genres = lookup(test_cells, genre_effects, "genres", "inner", null_safe=True)
    scores = (
        lookup(with_genres, year_effects, ["variant", "year"], null_safe=True)
        .withColumn("shift", F.expr("genre_effect + coalesce(year_effect, 0)"))
        .groupBy("variant")
        .agg(F.expr(_RMSE_EXPR))
    )
    return {
        row.variant: row
        for row in scores.withColumn("compared", round_for_comparison("rmse")).collect()
    }
