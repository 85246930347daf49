"""Grid searches over regularization penalties that score the grid in one pass, without fitting a model per point.

For a given item penalty, let e be a row's rating minus the mean and the item effect. For each user, let S be
the sum of e over their n training rows, and T and Q the sums of e and e^2 over their m held-out rows. With
the user effect U = S / (n + penalty), the held-out squared error is Q - 2UT + mU^2. Training and held-out
rows can therefore be aggregated by user together, without building or joining a user table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import batched, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import PENALTY_GRID
from halfstar.functions.numeric import double_lit, shifted_sum_of_squares_sql
from halfstar.models.additive import genre_effect_sql
from halfstar.models.bias import BiasModel, ItemTotals
from halfstar.operators.joins import lookup
from halfstar.operators.matrix import RatingMatrix
from halfstar.operators.matrix_tiles import Rows
from halfstar.operators.skew import repartition_with_salt
from halfstar.operators.stacking import union_all, union_with_label
from halfstar.operators.summaries import roll_up, summarize
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import create_small_table

FOLDS = 5

# Each penalty needs three sums, and the total must stay under Spark's 100-column limit for whole-stage codegen.
_PENALTIES_PER_PASS = 30
_TIE_DECIMALS = 13

# Limits task memory: each block's task holds three sums per penalty for every user in the block.
_PENALTIES_PER_BLOCK_PASS = 7


def _explode_values(values: Sequence[float]) -> Column:
    return F.expr(f"explode(array({', '.join(f'{value}D' for value in values)}))")


def _error_sums(
    df: DataFrame, grid: Sequence[float], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum m, Q, ST and mS^2 over users, grouped by `item_lam` and the user's training row count `user_n`.

    `df` has `user_id`, `held`, `centered` (rating minus mean), `item_n` and `item_excess`. It should be
    partitioned by user, so that about one wide row of sums is shuffled per user rather than per rating.
    """

    def aggregate_batch(penalties: Sequence[float]) -> DataFrame:
        penalty_by_col = {
            f"e{index}": penalty for index, penalty in enumerate(penalties)
        }
        residuals = [
            f"centered - item_excess / (item_n + {penalty}D) AS {e}"
            for e, penalty in penalty_by_col.items()
        ]
        sum_exprs = [
            f"struct({penalty}D AS item_lam, sum((1 - h) * {e}) AS s, sum(h * {e}) AS t, sum(h * {e} * {e}) AS q)"
            for e, penalty in penalty_by_col.items()
        ]
        user_sums = (
            df.selectExpr(
                *group_cols, "user_id", "held", "double(held) AS h", *residuals
            )
            .groupBy(*group_cols, "user_id")
            .agg(
                F.expr("count_if(NOT held) AS user_n"),
                F.expr("count_if(held) AS m"),
                F.expr(f"array({', '.join(sum_exprs)}) AS sums"),
            )
        )
        return user_sums.filter("user_n > 0 AND m > 0").selectExpr(
            *group_cols, "user_n", "m", "inline(sums)"
        )

    return _aggregate_error_sums(aggregate_batch, grid, _PENALTIES_PER_PASS, group_cols)


def _error_sums_in_blocks(
    matrix: RatingMatrix, totals: ItemTotals, grid: Sequence[float]
) -> DataFrame:
    """Compute the same sums as `_error_sums` from a matrix of the training and held-out ratings."""
    mean = totals.mean

    def aggregate_batch(penalties: Sequence[float]) -> DataFrame:
        def compute_terms(rows: Rows) -> Iterator[np.ndarray]:
            n = rows["n"].astype(float)
            total = rows["total"]
            is_holdout = rows["held"].astype(float)
            is_train = 1 - is_holdout
            squared_deviations = rows["squares"] - total * total / n
            yield is_holdout * n
            for penalty in penalties:
                e = (
                    total
                    - n * mean
                    - n * rows["item_excess"] / (rows["item_n"] + penalty)
                )
                yield from (
                    is_train * e,
                    is_holdout * e,
                    is_holdout * (squared_deviations + e * e / n),
                )

        sum_cols = [
            f"{prefix}{index}" for index in range(len(penalties)) for prefix in "stq"
        ]
        sum_exprs = [
            f"struct({lam}D AS item_lam, s{i} AS s, t{i} AS t, q{i} AS q)"
            for i, lam in enumerate(penalties)
        ]
        user_sums = matrix.sums(
            "user_id", totals.excess(), ["m", *sum_cols], compute_terms, with_held=True
        ).filter("n > m AND m > 0")
        return user_sums.selectExpr(
            "n - bigint(m) AS user_n",
            "bigint(m) AS m",
            f"inline(array({', '.join(sum_exprs)}))",
        )

    return _aggregate_error_sums(aggregate_batch, grid, _PENALTIES_PER_BLOCK_PASS)


def _aggregate_error_sums(
    aggregate_batch: Callable[[Sequence[float]], DataFrame],
    grid: Sequence[float],
    batch_size: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    if not grid or min(grid) < 0 or len(set(grid)) < len(grid):
        raise ValueError(
            f"a grid needs one or more different penalties, none negative, not {grid}"
        )
    return (
        union_all(map(aggregate_batch, batched(grid, batch_size)))
        .groupBy(*group_cols, "item_lam", "user_n")
        .agg(
            *map(
                F.expr,
                (
                    "sum(m) AS m",
                    "sum(q) AS q",
                    "sum(s * t) AS st",
                    "sum(m * s * s) AS mss",
                ),
            )
        )
    )


def _score_grid(
    error_sums: DataFrame, grid_points: DataFrame, user_penalty_col: str
) -> DataFrame:
    """Add `n_scored` and `rmse` to every row of `grid_points`, including points with no scored rows."""
    divisor = f"(user_n + {user_penalty_col})"
    squared_error = f"sum(q - 2 * st / {divisor} + mss / {divisor} / {divisor})"
    scores = error_sums.groupBy(*grid_points.columns).agg(
        F.expr("sum(m) AS n_scored"),
        F.expr(f"sqrt(greatest({squared_error}, 0) / sum(m)) AS rmse"),
    )
    return grid_points.join(F.broadcast(scores), grid_points.columns, "left").fillna(
        0, "n_scored"
    )


def _holdout_error_sums(
    train: DataFrame,
    test: DataFrame,
    totals: ItemTotals,
    grid: Sequence[float],
    matrix: RatingMatrix | None = None,
) -> DataFrame:
    if matrix := matrix or RatingMatrix.if_large(train, test):
        return _error_sums_in_blocks(matrix, totals, grid)
    ratings = union_with_label("held", {False: train, True: test}).select(
        "held",
        "user_id",
        "item_id",
        (F.col("rating") - double_lit(totals.mean)).alias("centered"),
    )
    return _error_sums(
        repartition_with_salt(
            lookup(ratings, totals.excess(), "item_id", "inner"),
            "user_id",
            like=ratings,
        ),
        grid,
    )


def _mark_best(curve: DataFrame, *penalty_cols: str) -> DataFrame:
    """Flag the grid point with the lowest RMSE as `is_best`. Ties go to the smaller penalties."""
    point_expr = f"struct({', '.join(penalty_cols)})"
    best_expr = (
        f"min_by({point_expr}, struct(round(rmse, {_TIE_DECIMALS}), {point_expr}))"
    )
    aggregated = curve.selectExpr(
        "collect_list(struct(*)) AS points", f"{best_expr} AS best"
    )
    return aggregated.selectExpr("inline(points)", "best").selectExpr(
        *curve.columns, f"{point_expr} = best AS is_best"
    )


def penalty_curve(
    train: DataFrame,
    test: DataFrame,
    grid: Sequence[float] = PENALTY_GRID,
    totals: ItemTotals | None = None,
    matrix: RatingMatrix | None = None,
) -> DataFrame:
    """Return the bias model's test error for each shared item and user penalty: `lam`, `n_scored`, `rmse`, `is_best`."""
    error_sums = _holdout_error_sums(
        train, test, totals or ItemTotals.of(train), grid, matrix
    ).withColumnRenamed("item_lam", "lam")
    grid_points = create_small_table(train.sparkSession, zip(grid), "lam DOUBLE")
    return _mark_best(_score_grid(error_sums, grid_points, "lam"), "lam")


def fit_tuned(
    train: DataFrame, test: DataFrame, grid: Sequence[float] = PENALTY_GRID
) -> tuple[BiasModel, DataFrame]:
    """Fit the bias model using the penalty with the lowest test RMSE; return the model and the penalty curve."""
    matrix = RatingMatrix.if_large(train, test)
    totals = ItemTotals.of(train, matrix)
    curve = penalty_curve(train, test, grid, totals, matrix)
    curve_rows = curve.collect()
    best_penalty = next(row.lam for row in curve_rows if row.is_best)
    return BiasModel.fit(train, best_penalty, totals, matrix), create_small_table(
        train.sparkSession, curve_rows, curve.schema
    )


def penalty_surface(
    train: DataFrame,
    test: DataFrame,
    item_grid: Sequence[float] = PENALTY_GRID,
    user_grid: Sequence[float] = PENALTY_GRID,
) -> DataFrame:
    """Return the test error for each pair of item and user penalties: `item_lam`, `user_lam`, `rmse`, `is_best`."""
    error_sums = _holdout_error_sums(
        train, test, ItemTotals.of(train), item_grid
    ).withColumn("user_lam", _explode_values(user_grid))
    grid_points = create_small_table(
        train.sparkSession,
        product(item_grid, user_grid),
        "item_lam DOUBLE, user_lam DOUBLE",
    )
    return _mark_best(
        _score_grid(error_sums, grid_points, "user_lam").drop("n_scored"),
        "item_lam",
        "user_lam",
    )


def cross_validate(
    ratings: DataFrame, grid: Sequence[float] = PENALTY_GRID, num_folds: int = FOLDS
) -> DataFrame:
    """Run k-fold cross-validation and return the held-out error for each `fold` and `lam`.

    A row's fold is (user_id + item_id) mod `num_folds`, so a user-item pair never leaks across folds.
    `n_cold` counts the fold's cold-start rows, whose user or item is missing from the other folds.
    """
    spark = ratings.sparkSession
    with_folds = ratings.selectExpr(
        "user_id",
        "item_id",
        "rating",
        f"int((pmod(user_id, {num_folds}) + pmod(item_id, {num_folds})) % {num_folds}) AS own_fold",
    )
    item_fold_stats = materialize(summarize(with_folds, "item_id", "own_fold"))
    fold_stats = {
        row.own_fold: row for row in roll_up(item_fold_stats, "own_fold").collect()
    }

    def aggregate_out_of_fold(fold: int) -> Column:
        train_stats = [
            stats for fold_id, stats in fold_stats.items() if fold_id != fold
        ]
        mean = sum(stats.total for stats in train_stats) / max(
            1, sum(stats.n for stats in train_stats)
        )
        n, total = (
            f"sum(if(own_fold = {fold}, 0, {column}))" for column in ("n", "total")
        )
        return F.expr(
            f"struct({fold} AS fold, {mean}D AS mean, {n} AS item_n, {total} - {n} * {mean}D AS item_excess)"
        )

    item_fits = item_fold_stats.groupBy("item_id").agg(
        F.array(*map(aggregate_out_of_fold, range(num_folds))).alias("fits")
    )
    fold_rows = (
        repartition_with_salt(
            lookup(with_folds, item_fits, "item_id", "inner", counts=item_fold_stats),
            "user_id",
            like=with_folds,
        )
        .selectExpr("user_id", "rating", "own_fold", "inline(fits)")
        .filter("item_n > 0")
        .selectExpr("*", "fold = own_fold AS held", "rating - mean AS centered")
    )
    error_sums = _error_sums(fold_rows, grid, ["fold"]).withColumnRenamed(
        "item_lam", "lam"
    )
    grid_points = create_small_table(
        spark, product(range(num_folds), grid), "fold INT, lam DOUBLE"
    )
    fold_size = F.lit(
        [fold_stats[fold].n if fold in fold_stats else 0 for fold in range(num_folds)]
    )[F.col("fold")]
    return _score_grid(error_sums, grid_points, "lam").select(
        "fold",
        "lam",
        "n_scored",
        (fold_size - F.col("n_scored")).alias("n_cold"),
        "rmse",
    )


def genre_penalty_curve(
    scored: DataFrame,
    lam: float,
    grid: Sequence[float] = PENALTY_GRID,
    form: str = "damped",
    fitted_form: str = "plain",
) -> DataFrame:
    """Return the RMSE per `genre_lam` after adding a regularized genre effect to item and user effects shrunk by `lam`.

    `scored` holds held-out rows from `AdditiveModel.predict_warm`, with genre effects in the `fitted_form`.
    Rows with the same genre string get the same offset, so they are aggregated before the grid is exploded.
    """
    genre_sums = (
        scored.withColumn("e", F.expr("rating - mean - item_effect - user_effect"))
        # Every form is proportional to the residual sum, so dividing by the effect of a unit residual recovers it.
        .withColumn("genre_residual", F.lit(1.0))
        .groupBy(
            "genre_n",
            F.expr(
                f"genre_effect / ({genre_effect_sql(fitted_form, lam)}) AS genre_residual"
            ),
        )
        .agg(F.expr("count(*) AS m"), F.expr("sum(e) AS t"), F.expr("sum(e * e) AS q"))
    )
    scores = (
        genre_sums.withColumn("genre_lam", _explode_values(grid))
        .withColumn("shift", F.expr(genre_effect_sql(form, "genre_lam")))
        .groupBy("genre_lam")
        .agg(
            F.expr(
                f"sqrt(sum({shifted_sum_of_squares_sql('m', 't', 'q', 'shift')}) / sum(m)) AS rmse"
            )
        )
    )
    grid_points = create_small_table(
        scored.sparkSession, product(grid, [lam]), "genre_lam DOUBLE, lam DOUBLE"
    )
    return grid_points.join(F.broadcast(scores), "genre_lam", "left")


def best_genre_penalty(curve: DataFrame) -> DataFrame:
    """Return the row of a `genre_penalty_curve` with the lowest RMSE. Ties go to the smaller penalty."""
    return _mark_best(curve, "genre_lam").filter("is_best").drop("is_best")


def shrinkage(summary: DataFrame, grid: Sequence[float] = PENALTY_GRID) -> DataFrame:
    """Return the mean shrinkage factor (`kept`) and the number of groups shrunk by at least half, per `lam`."""
    return (
        summary.groupBy("n")
        .agg(F.expr("count(*) AS groups"))
        .withColumn("lam", _explode_values(grid))
        .groupBy("lam")
        .agg(
            F.expr("sum(groups * n / (n + lam)) / sum(groups) AS kept"),
            F.expr("sum(if(n <= lam, groups, 0)) AS n_halved"),
        )
    )
