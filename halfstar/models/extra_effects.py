"""Additional effects fitted on the residuals of the bias model and evaluated on a test set.

The `evaluate_*` functions return, per group, the training row count `n`, the fitted `effect`, the test row
count `n_scored`, and the test RMSE without the effect (`rmse_before`) and with it (`rmse_after`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_year
from halfstar.functions.numeric import shifted_sum_of_squares_sql, log2_bucket
from halfstar.functions.text import extract_release_year
from halfstar.models.bias import BiasModel
from halfstar.operators.enrich import genre_lists
from halfstar.operators.joins import lookup
from halfstar.operators.skew import repartition_with_salt
from halfstar.sources.scratch import materialize

# Sufficient statistics for fitting a group's effect and scoring any constant shift: the training row count
# and residual sum, then the test row count, residual sum and sum of squared residuals.
_SUM_COLUMNS = ("n", "fitted", "n_scored", "tested", "tested_squares")
_SHIFTED_SQUARES = shifted_sum_of_squares_sql(
    "n_scored", "tested", "tested_squares", "shift"
)


def _residual_terms(
    model: BiasModel,
    train: DataFrame,
    test: DataFrame,
    *item_tables: DataFrame,
    by_year: bool = False,
) -> DataFrame:
    """Return the residual terms to sum: one row per training movie (or movie and `year`) and one per test rating."""
    cells = model.item_cells(train, *item_tables, by_year=by_year)
    train_terms = cells.selectExpr(
        "*", "total - n * (mean + item_effect) - user_effect AS fitted"
    )
    scored = model.residuals(
        test.withColumn("year", utc_year()) if by_year else test, *item_tables
    )
    test_terms = scored.selectExpr(
        "*",
        "1L AS n_scored",
        "residual AS tested",
        "residual * residual AS tested_squares",
    )
    return train_terms.unionByName(
        test_terms.drop("n", "fitted"), allowMissingColumns=True
    )


def _sum_by(residuals: DataFrame, *keys: Column | str) -> DataFrame:
    return residuals.groupBy(*keys).agg(*_sum_aggregates())


def _sum_aggregates() -> list[Column]:
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _SUM_COLUMNS]


def _evaluate_group_effects(
    groups: DataFrame, penalty: float, *label_columns: str
) -> DataFrame:
    """Fit one effect per group and compute the group's test RMSE before and after applying it."""
    shifted = groups.filter("n > 0").selectExpr(
        "*", f"fitted / (n + {penalty}D) AS shift"
    )
    return shifted.selectExpr(
        *label_columns,
        "n",
        "shift AS effect",
        "n_scored",
        "sqrt(try_divide(tested_squares, n_scored)) AS rmse_before",
        f"sqrt(try_divide({_SHIFTED_SQUARES}, n_scored)) AS rmse_after",
    )


def evaluate_release_age_effect(
    model: BiasModel, train: DataFrame, test: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Evaluate an effect per `age`: the rating year minus the release year in the title, or null if either is null."""
    release_years = catalog.select("item_id", extract_release_year().alias("released"))
    residuals = _residual_terms(model, train, test, release_years, by_year=True)
    return _evaluate_group_effects(
        _sum_by(residuals, F.expr("year - released AS age")), model.penalty, "age"
    )


def evaluate_popularity_effect(
    model: BiasModel, train: DataFrame, test: DataFrame
) -> DataFrame:
    """Evaluate an effect per `band` of movie rating count; `n_items` is the number of movies in the band."""
    groups = _residual_terms(model, train, test).groupBy(
        log2_bucket("item_n").alias("band")
    )
    # `n` is non-null only on each movie's single training row, so count(n) counts movies.
    bands = groups.agg(F.expr("count(n) AS n_items"), *_sum_aggregates())
    return _evaluate_group_effects(bands, model.penalty, "band", "n_items")


def evaluate_single_genre_effect(
    model: BiasModel, train: DataFrame, test: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Evaluate an effect per individual `genre`. A movie's prediction is shifted by the mean effect of its genres."""
    item_sums = _sum_by(_residual_terms(model, train, test), "item_id").join(
        genre_lists(catalog), "item_id"
    )
    genre_list_sums = item_sums.groupBy("genre_list").agg(*_sum_aggregates())
    exploded = materialize(genre_list_sums.withColumn("genre", F.explode("genre_list")))
    effects = exploded.groupBy("genre").agg(
        F.expr(f"sum(fitted) / (sum(n) + {model.penalty}D) AS effect")
    )
    return (
        lookup(exploded, effects, "genre")
        .selectExpr("*", "avg(effect) OVER (PARTITION BY genre_list) AS shift")
        .groupBy("genre")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("max(effect) AS effect"),
            F.expr("sum(n_scored) AS n_scored"),
            F.expr(
                "sqrt(try_divide(sum(tested_squares), sum(n_scored))) AS rmse_before"
            ),
            F.expr(
                f"sqrt(try_divide(sum({_SHIFTED_SQUARES}), sum(n_scored))) AS rmse_after"
            ),
        )
    )


def user_genre_affinity(
    model: BiasModel, ratings: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute the rating count `n` and the `affinity` (regularized mean residual) per user and individual `genre`."""
    residuals = model.residuals(ratings, genre_lists(catalog)).select(
        "user_id", "residual", "genre_list"
    )
    return (
        repartition_with_salt(
            residuals, "user_id", like=ratings, counts=model.user_counts()
        )
        .withColumn("genre", F.explode("genre_list"))
        .groupBy("user_id", "genre")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"sum(residual) / (count(*) + {model.penalty}D) AS affinity"),
        )
    )
