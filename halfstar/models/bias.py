"""The item and user bias model: prediction = mean + item effect + user effect.

An effect is a group's residual sum divided by (group size + penalty), which shrinks groups with few ratings
toward zero. Item effects are fitted first, then user effects on the residuals, without iterating. Each effect is
available both regularized (`item_effect`, `user_effect`) and unregularized (`item_raw`, `user_raw`).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import PENALTY
from halfstar.functions.dates import utc_year
from halfstar.functions.numeric import double_lit
from halfstar.operators.joins import SkewJoiner, lookup
from halfstar.operators.matrix import RatingMatrix
from halfstar.operators.matrix_tiles import Rows
from halfstar.operators.summaries import roll_up, summarize, with_mean
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import create_small_table
from halfstar.sources.versions import Version


@dataclass(frozen=True)
class ItemTotals:
    """Sufficient statistics for item effects at any penalty: the training mean, row count and per-movie summary."""

    mean: float | None
    n: int
    summary: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame, matrix: RatingMatrix | None = None) -> ItemTotals:
        """Aggregate valid ratings in one pass. Passing their `matrix` avoids shuffling per-movie partial sums."""
        summary = (
            with_mean(matrix.totals("item_id"))
            if matrix
            else summarize(ratings, "item_id")
        )
        return cls.from_summary(materialize(summary))

    @classmethod
    def from_summary(cls, summary: DataFrame) -> ItemTotals:
        """Build the totals from a materialized table of `item_id`, `n` and `total`."""
        overall = roll_up(summary).first()
        return cls(overall.mean_rating, overall.n, summary)

    def excess(self) -> DataFrame:
        """Return `item_n` and `item_excess`, the sum of deviations from the global mean, for each movie."""
        return self.summary.withColumn("mean", double_lit(self.mean)).selectExpr(
            "item_id", "n AS item_n", "total - n * mean AS item_excess"
        )

    def effects(self, penalty: float = PENALTY) -> DataFrame:
        """Return `item_n`, `item_raw` and `item_effect` for each movie."""
        return self.excess().selectExpr(
            "item_id",
            "item_n",
            "item_excess / item_n AS item_raw",
            f"item_excess / (item_n + {penalty}D) AS item_effect",
        )


def as_pair_summaries(ratings: DataFrame) -> DataFrame:
    """Project ratings to the user-item summary schema (`n`, `total`) without the cost of aggregating them."""
    return ratings.selectExpr("user_id", "item_id", "1L AS n", "rating AS total")


def fit_user_effects(
    pair_summaries: DataFrame, totals: ItemTotals, penalty: float = PENALTY
) -> DataFrame:
    """Compute `user_n`, `user_raw` (net of raw item effects) and `user_effect` (net of regularized ones) per user."""
    joined_df = lookup(
        pair_summaries,
        totals.effects(penalty),
        "item_id",
        "inner",
        counts=totals.summary,
    )
    return (
        joined_df.withColumn("mean", double_lit(totals.mean))
        .groupBy("user_id")
        .agg(
            F.expr("sum(n) AS user_n"),
            F.expr("sum(total - n * (mean + item_raw)) / sum(n) AS user_raw"),
            F.expr(
                f"sum(total - n * (mean + item_effect)) / (sum(n) + {penalty}D) AS user_effect"
            ),
        )
    )


def _fit_users_in_blocks(
    matrix: RatingMatrix, totals: ItemTotals, penalty: float
) -> DataFrame:
    """Like `fit_user_effects`, but use the matrix blocks to avoid shuffling the ratings."""
    mean = totals.mean

    def compute_terms(rows: Rows) -> Iterator[np.ndarray]:
        for item_penalty in (0.0, penalty):
            yield rows["total"] - rows["n"] * (
                mean + rows["item_excess"] / (rows["item_n"] + item_penalty)
            )

    return matrix.sums(
        "user_id", totals.excess(), ["raw", "shrunk"], compute_terms
    ).selectExpr(
        "user_id",
        "n AS user_n",
        "raw / n AS user_raw",
        f"shrunk / (n + {penalty}D) AS user_effect",
    )


@dataclass(frozen=True)
class BiasModel:
    """A fitted item and user bias model. Both effect tables stay distributed.

    A model freshly fitted on a large dataset keeps the rating `matrix` for reuse in later passes.
    """

    mean: float | None
    n: int
    penalty: float
    items: DataFrame
    users: DataFrame
    matrix: RatingMatrix | None = None

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        penalty: float = PENALTY,
        totals: ItemTotals | None = None,
        matrix: RatingMatrix | None = None,
    ) -> BiasModel:
        """Fit the model on valid ratings, reusing precomputed `totals` and `matrix` if provided."""
        matrix = matrix or RatingMatrix.if_large(ratings)
        totals = totals or ItemTotals.of(ratings, matrix)
        if matrix:
            users = _fit_users_in_blocks(matrix, totals, penalty)
        else:
            users = fit_user_effects(as_pair_summaries(ratings), totals, penalty)
        return cls(
            totals.mean,
            totals.n,
            penalty,
            totals.effects(penalty),
            materialize(users),
            matrix,
        )

    def item_cells(
        self, ratings: DataFrame, *item_tables: DataFrame, by_year: bool = False
    ) -> DataFrame:
        """Aggregate `n`, `total`, `user_raw` and `user_effect` by movie, and by `year` if `by_year` is set.

        Only ratings with a known user and item are included. Each cell also has the global `mean`, its movie's
        effects and the columns of `item_tables`, joined on `item_id`.
        """
        items = self.items
        effect_cols = ("user_raw", "user_effect")
        group_cols = ["year"] if by_year else []
        for table in item_tables:
            items = items.join(table, "item_id", "left")

        def compute_terms(rows: Rows) -> Iterator[np.ndarray]:
            yield rows["total"]
            yield from (rows["n"] * rows[effect] for effect in effect_cols)

        if self.matrix and self.matrix.ratings.sameSemantics(ratings):
            cells = self.matrix.sums(
                "item_id",
                self.users.drop("user_n"),
                ["total", *effect_cols],
                compute_terms,
                by=group_cols,
                own=items,
            )
        else:
            joined_df = lookup(
                ratings, self.users, "user_id", "inner", counts=self.user_counts()
            )
            grouped = joined_df.groupBy(
                "item_id", *(utc_year().alias(name) for name in group_cols)
            )
            agg_exprs = (
                "count(*) AS n",
                "sum(rating) AS total",
                *(f"sum({effect}) AS {effect}" for effect in effect_cols),
            )
            cells = grouped.agg(*map(F.expr, agg_exprs)).join(items, "item_id")
        return cells.withColumn("mean", double_lit(self.mean))

    def predict(
        self,
        df: DataFrame,
        *item_tables: DataFrame,
        user_tables: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Add `mean`, the columns of both effect tables and `prediction`, which treats missing effects as 0.

        `item_tables` and `user_tables` are joined on `item_id` and `user_id` in the same shuffles as the effects.
        """
        with_items = SkewJoiner(df, "item_id").join(self.items, *item_tables)
        return (
            SkewJoiner(with_items, "user_id", like=df)
            .join(self.users, *user_tables)
            .withColumn("mean", double_lit(self.mean))
            .selectExpr(
                "*",
                "mean + coalesce(item_effect, 0) + coalesce(user_effect, 0) AS prediction",
            )
        )

    def predict_warm(self, df: DataFrame, *item_tables: DataFrame) -> DataFrame:
        """Like `predict`, but drop cold-start rows (unknown user or item)."""
        return self.predict(df, *item_tables).filter(
            "item_n IS NOT NULL AND user_n IS NOT NULL"
        )

    def residuals(self, ratings: DataFrame, *item_tables: DataFrame) -> DataFrame:
        """Like `predict_warm`, but also add `residual` (rating minus prediction)."""
        return self.predict_warm(ratings, *item_tables).selectExpr(
            "*", "rating - prediction AS residual"
        )

    def user_counts(self) -> DataFrame:
        """Return each user's training row count `n`, used to detect hot keys in joins on the training data."""
        return self.users.selectExpr("user_id", "user_n AS n")

    def overall(self) -> DataFrame:
        """Return one row with the training `mean`, the training row count `n` and the `penalty`."""
        row = (self.mean, self.n, self.penalty)
        return create_small_table(
            self.items.sparkSession, [row], "mean DOUBLE, n BIGINT, penalty DOUBLE"
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables to save so that `load` can restore the model."""
        return {
            "overall": self.overall(),
            "item_effects": self.items,
            "user_effects": self.users,
        }

    @classmethod
    def load(cls, version: Version) -> BiasModel:
        """Load a model from its saved `tables`."""
        return cls(
            *version.read("overall").first(),
            version.read("item_effects"),
            version.read("user_effects"),
        )
