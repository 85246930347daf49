"""Backfitting for the four-effect model: each effect is refitted in turn on the residuals of the others.

Ratings stay in a block-partitioned matrix. One pass fits the user effects. Another subtracts them and aggregates
the residuals into cells by movie and year. The other three effects are constant within a cell, so they and the
train and test errors can be computed from the cells alone. Each cell has a row count `n`, a residual sum `rest`
and a sum of squared residuals `squares`; test rows go in separate cells flagged `held`. There are too many cells
to materialize on every sweep, so they are aggregated once for the genres and years and again for the movies.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from halfstar.defaults import PENALTY
from halfstar.functions.numeric import shifted_sum_of_squares_sql
from halfstar.models.bias import ItemTotals
from halfstar.operators.joins import lookup
from halfstar.operators.matrix import BlockedTable, RatingMatrix
from halfstar.operators.matrix_tiles import Rows
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import create_small_table

NUM_SWEEPS = 10


@dataclass(frozen=True)
class BackfitResult:
    """Per-sweep errors (`round`, `train_rmse`, `test_rmse`) and the final effect tables, keyed by name."""

    progress: DataFrame
    effects: dict[str, DataFrame]


class _YearEffects:
    """Year effects computed on the driver from cells per split and year, which are few enough to collect."""

    def __init__(self, cells: list[Row], penalty: float) -> None:
        self._cells = cells
        self._effects = {
            cell.year: cell.rest / (cell.n + penalty) for cell in cells if not cell.held
        }

    def column(self) -> Column:
        """Return an expression that maps `year` to its effect, or to 0 for an unseen year."""
        when_clauses = [
            f"WHEN year = {year} THEN {effect}D"
            for year, effect in self._effects.items()
            if year is not None
        ]
        return F.expr(
            f"CASE WHEN year IS NULL THEN {self._effects.get(None, 0.0)}D {' '.join(when_clauses)} ELSE 0D END"
        )

    def of_years(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return the NumPy equivalent of `column`: a function over an array of years, with NaN representing null."""
        known_years = list(self._effects)
        effects = np.array([*self._effects.values(), 0.0])

        def lookup_effects(years: np.ndarray) -> np.ndarray:
            indices = pc.index_in(
                pa.array(years, pa.int32(), from_pandas=True),
                pa.array(known_years, pa.int32()),
            )
            return effects[indices.fill_null(len(known_years)).to_numpy()]

        return lookup_effects

    def rows(self) -> list[tuple[int | None, int, float]]:
        """Return a (year, training row count, effect) tuple for each year."""
        return [
            (cell.year, cell.n, self._effects[cell.year])
            for cell in self._cells
            if not cell.held
        ]

    def rmse(self, held: bool) -> float | None:
        """Return the test RMSE if `held`, otherwise the training RMSE, after also subtracting the year effects."""
        cells = [
            (cell, self._effects.get(cell.year, 0.0))
            for cell in self._cells
            if cell.held == held
        ]
        n = sum(cell.n for cell, _ in cells)
        squared_error = sum(
            cell.squares - 2 * effect * cell.rest + cell.n * effect**2
            for cell, effect in cells
        )
        return math.sqrt(max(squared_error, 0.0) / n) if n else None


def backfit(
    train: DataFrame,
    test: DataFrame,
    catalog: DataFrame,
    penalty: float = PENALTY,
    sweeps: int = NUM_SWEEPS,
) -> BackfitResult:
    """Refit the item, user, genre and year effects in that order, `sweeps` times, holding the other three fixed.

    The test error covers only rows with a known user and item; an unseen year contributes an effect of 0.
    """
    if sweeps < 1:
        raise ValueError("backfitting needs at least one sweep")
    totals = ItemTotals.of(train)
    matrix = RatingMatrix(train, test)
    items = materialize(
        totals.effects(penalty)
        .join(catalog, "item_id", "left")
        .selectExpr("item_id", "genres", "item_n", "item_effect", "0D AS genre_effect")
    )
    years, history = _YearEffects([], penalty), []
    for sweep in range(1, sweeps + 1):
        users = _fit_users(matrix, totals.mean, items, years, penalty)
        movie_cells = _aggregate_movie_cells(matrix, totals.mean, users, items)
        genre_cells = _fit_genres(movie_cells, years, penalty)
        genres = genre_cells.select("genres", "genre_n", "genre_effect").distinct()
        years = _YearEffects(
            _subtract_effect(genre_cells, "genre_effect", "held", "year").collect(),
            penalty,
        )
        history.append((sweep, years.rmse(held=False), years.rmse(held=True)))
        if sweep < sweeps:
            items = _fit_items(movie_cells, genres, years, penalty)

    spark = train.sparkSession
    effects = {
        "item_effects": items.select("item_id", "item_n", "item_effect"),
        "user_effects": users.rows,
        "genre_effects": genres,
        "year_effects": create_small_table(
            spark, years.rows(), "year INT, year_n BIGINT, year_effect DOUBLE"
        ),
    }
    return BackfitResult(
        create_small_table(
            spark, history, "round INT, train_rmse DOUBLE, test_rmse DOUBLE"
        ),
        effects,
    )


def _fit_users(
    matrix: RatingMatrix,
    mean: float,
    items: DataFrame,
    years: _YearEffects,
    penalty: float,
) -> BlockedTable:
    lookup_year_effects = years.of_years()

    def compute_terms(rows: Rows) -> list[np.ndarray]:
        return [
            rows["total"]
            - rows["n"] * (mean + rows["shift"] + lookup_year_effects(rows["year"]))
        ]

    sums = matrix.sums(
        "user_id",
        items.selectExpr("item_id", "item_effect + genre_effect AS shift"),
        ["rest"],
        compute_terms,
    )
    users = sums.selectExpr(
        "user_id", "n AS user_n", f"rest / (n + {penalty}D) AS user_effect"
    )
    return matrix.store(users, "user_id")


def _aggregate_movie_cells(
    matrix: RatingMatrix, mean: float, users: BlockedTable, items: DataFrame
) -> DataFrame:
    """Aggregate residuals net of user effects by split, movie and year, adding each movie's genres and effect."""

    def compute_terms(rows: Rows) -> list[np.ndarray]:
        n, total = rows["n"], rows["total"]
        residual = total - n * (mean + rows["user_effect"])
        return [residual, rows["squares"] - total * total / n + residual * residual / n]

    user_effects = users.transform(lambda df: df.drop("user_n"))
    item_attrs = items.select("item_id", "genres", "item_effect")
    return matrix.sums(
        "item_id",
        user_effects,
        ["rest", "squares"],
        compute_terms,
        by=["held", "year"],
        own=item_attrs,
        with_held=True,
    )


def _subtract_effect(cells: DataFrame, effect_col: str, *keys: str) -> DataFrame:
    """Subtract an effect that is constant within each cell, and aggregate the cells by `keys`."""
    return cells.groupBy(*keys).agg(
        F.expr("sum(n) AS n"),
        F.expr(f"sum(rest - n * {effect_col}) AS rest"),
        F.expr(
            f"sum({shifted_sum_of_squares_sql('n', 'rest', 'squares', effect_col)}) AS squares"
        ),
    )


def _fit_genres(
    movie_cells: DataFrame, years: _YearEffects, penalty: float
) -> DataFrame:
    """Aggregate residuals net of item effects by split, genre string and year, adding the refitted `genre_effect`."""
    genre_window = Window.partitionBy("genres")
    n = F.expr("sum(if(held, 0, n))").over(genre_window)
    residual_sum = F.expr("sum(if(held, 0, rest - n * year_effect))").over(genre_window)
    return materialize(
        _subtract_effect(movie_cells, "item_effect", "held", "genres", "year")
        .withColumn("year_effect", years.column())
        .withColumns({"genre_n": n, "genre_effect": residual_sum / (n + penalty)})
    )


def _fit_items(
    movie_cells: DataFrame, genres: DataFrame, years: _YearEffects, penalty: float
) -> DataFrame:
    """Refit the item effects and return each with the genre effect it was fitted against."""
    items = (
        movie_cells.where("NOT held")
        .withColumn("year_effect", years.column())
        .groupBy("item_id", "genres")
        .agg(F.expr("sum(n) AS item_n"), F.expr("sum(rest - n * year_effect) AS rest"))
    )
    effect_sql = (
        f"(rest - item_n * genre_effect) / (item_n + {penalty}D) AS item_effect"
    )
    with_genres = lookup(items, genres, "genres", null_safe=True, costly=True)
    return materialize(
        with_genres.selectExpr(
            "item_id", "genres", "item_n", effect_sql, "genre_effect"
        )
    )
