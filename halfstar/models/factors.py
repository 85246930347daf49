"""A latent factor model: prediction = mean + user bias + item bias + user factors . item factors.

The model is fitted by alternating least squares (ALS). Each user's or movie's normal equations are sums over
its ratings, so they are aggregated per block of a `RatingMatrix` and a hot movie's ratings never end up in a
single task. MLlib's ALS is not used because of that skew and because ids can exceed 32 bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import TOP_N, SEED
from halfstar.functions.numeric import double_lit
from halfstar.models.bias import ItemTotals
from halfstar.operators.enrich import genre_lists
from halfstar.operators.inner_products import top_inner_products
from halfstar.operators.joins import lookup
from halfstar.operators.matrix import BlockedTable, RatingMatrix
from halfstar.operators.matrix_tiles import Rows
from halfstar.operators.ordering import top_per_group
from halfstar.operators.stacking import union_with_label
from halfstar.sources.scratch import materialize, scratch_scope
from halfstar.sources.tables import USER_ITEM_KEY

RANK = 4
FACTOR_PENALTY = 3.0
ALS_ITERATIONS = 4

# Item factors are initialized uniformly between -_INIT_RANGE and _INIT_RANGE.
_INIT_RANGE = 0.08


@dataclass(frozen=True)
class FactorModel:
    """A bias `w0` and latent factors `w1`, `w2`, ... for each user and movie, stored as DataFrames."""

    mean: float | None
    users: DataFrame
    items: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        totals: ItemTotals | None = None,
        rank: int = RANK,
        penalty: float = FACTOR_PENALTY,
        sweeps: int = ALS_ITERATIONS,
        seed: int = SEED,
        matrix: RatingMatrix | None = None,
    ) -> FactorModel:
        """Fit on valid ratings. A user-item pair with several ratings counts once, using its mean rating.

        Pass `matrix` to reuse an existing `build_pair_matrix` result for the same ratings.
        """
        if rank < 1 or sweeps < 1 or penalty <= 0:
            raise ValueError("rank, sweeps and penalty must all be positive")
        totals = totals or ItemTotals.of(ratings)
        factors = weight_columns(rank)[1:]
        init_exprs = [
            f"hash(item_id, {seed}, '{factor}') / pow(2, 31) * {_INIT_RANGE}D AS {factor}"
            for factor in factors
        ]
        items = totals.effects(penalty).selectExpr(
            "item_id", "item_effect AS w0", *init_exprs
        )
        with scratch_scope(ratings.sparkSession) as keep:
            matrix = matrix or build_pair_matrix(ratings)

            def solve_weights(
                key: str, fixed_weights: DataFrame | BlockedTable
            ) -> DataFrame:
                return solve_normal_equations(
                    normal_equations(
                        matrix, key, fixed_weights, totals.mean, rank
                    ).drop("n"),
                    rank,
                    penalty,
                )

            users = matrix.store(solve_weights("user_id", items), "user_id")
            for _ in range(sweeps - 1):
                items = matrix.store(solve_weights("item_id", users), "item_id")
                users = matrix.store(
                    solve_weights(
                        "user_id", _rescale_item_factors(items, users, factors)
                    ),
                    "user_id",
                )
            return cls(
                totals.mean, keep(users.rows), keep(solve_weights("item_id", users))
            )

    @property
    def _weights(self) -> list[str]:
        return [column for column in self.items.columns if column != "item_id"]

    def predict_warm(self, df: DataFrame, column: str = "prediction") -> DataFrame:
        """Return the rows whose user and item are both in the model, with the prediction added as `column`."""
        joined = df
        for side in ("item", "user"):
            joined = lookup(
                joined, self.named_weights(side), f"{side}_id", "inner", like=df
            )
        return joined.select(*df.columns, self.prediction().alias(column))

    def named_weights(self, side: str) -> DataFrame:
        """Return the weight table for `side` ('user' or 'item'), with each weight column prefixed by the side."""
        table = {"user": self.users, "item": self.items}[side]
        return table.withColumnsRenamed(
            {weight: f"{side}_{weight}" for weight in self._weights}
        )

    def prediction(self) -> Column:
        """Return the prediction expression for rows joined to the `named_weights` of both sides."""
        terms = [
            "user_w0",
            "item_w0",
            *(f"user_{factor} * item_{factor}" for factor in self._weights[1:]),
        ]
        return double_lit(self.mean) + F.expr(" + ".join(terms))

    def recommend(
        self,
        ratings: DataFrame,
        catalog: DataFrame | None = None,
        k: int = TOP_N,
        scored_pairs: Accumulator | None = None,
    ) -> DataFrame:
        """Return each user's top k movies, excluding those they rated in `ratings`: `rank`, `item_id`, `prediction`.

        Candidates come from `catalog` if given, otherwise from the model. `ratings` may be newer than the training data.
        """
        candidates = self.items
        if catalog is not None:
            in_catalog = candidates.join(catalog, "item_id", "semi")
            candidates = materialize(
                in_catalog.unionByName(self._unfitted(ratings, catalog, k))
            )
        weights = ("w0 AS bias", f"array({', '.join(self._weights[1:])}) AS vector")
        users = self.users.selectExpr("user_id", *weights)
        items = candidates.selectExpr("item_id", *weights)
        top_k = top_inner_products(
            users, items, ratings.select(*USER_ITEM_KEY), k, scored_pairs=scored_pairs
        )
        return top_k.select(
            "user_id",
            "rank",
            "item_id",
            (double_lit(self.mean) + F.col("score")).alias("prediction"),
        )

    def _unfitted(self, ratings: DataFrame, catalog: DataFrame, k: int) -> DataFrame:
        """Impute weights for cold-start movies as the mean weights of their individual genres.

        Movies with the same genres tie for every user. Those with no rows in `ratings` are also candidates for
        every user, so only the k with the smallest ids per genre list can be recommended and the rest are pruned.
        """
        item_genres = genre_lists(catalog)
        genre = F.explode_outer("genre_list").alias("genre")
        regularized_means = [
            F.expr(f"sum({w}) / (count(*) + {FACTOR_PENALTY}D) AS {w}")
            for w in self._weights
        ]
        genre_weights = (
            item_genres.join(self.items, "item_id")
            .select(genre, *self._weights)
            .groupBy("genre")
            .agg(*regularized_means)
        )
        rated_items = (
            ratings.select("item_id")
            .distinct()
            .selectExpr("item_id", "item_id AS rated_since")
        )
        cold_items = item_genres.join(self.items, "item_id", "anti").join(
            rated_items, "item_id", "left"
        )
        candidates = top_per_group(
            cold_items, ["genre_list", "rated_since"], ["item_id"], k
        )
        return (
            lookup(
                candidates.select("item_id", genre),
                materialize(genre_weights),
                "genre",
                costly=True,
            )
            .groupBy("item_id")
            .agg(*(F.expr(f"coalesce(avg({w}), 0) AS {w}") for w in self._weights))
        )


def build_pair_matrix(ratings: DataFrame) -> RatingMatrix:
    """Build a matrix of valid ratings with one aggregated entry per user-item pair, ignoring timestamps."""
    return RatingMatrix(ratings.select(*USER_ITEM_KEY, "rating"))


def _rescale_item_factors(
    items: BlockedTable, users: BlockedTable, factors: Sequence[str]
) -> BlockedTable:
    """Rescale each item factor to the norm it would have if the user and item norms were balanced.

    Scaling one side up and the other down leaves predictions unchanged, and equal norms minimize the penalty.
    ALS alone would take many iterations to converge to that balance.
    """
    all_factors = union_with_label(
        "is_user",
        {True: users.rows.select(*factors), False: items.rows.select(*factors)},
    )
    ratios = all_factors.selectExpr(
        *(
            f"try_divide(sum(if(is_user, {w} * {w}, 0)), sum(if(is_user, 0, {w} * {w})))"
            for w in factors
        )
    ).first()
    scaled = {w: F.col(w) * (ratio or 1.0) ** 0.25 for w, ratio in zip(factors, ratios)}
    return items.transform(lambda df: df.withColumns(scaled))


def weight_columns(rank: int) -> list[str]:
    """Return the column names of the bias and the factors."""
    return [f"w{index}" for index in range(rank + 1)]


def equation_columns(rank: int) -> list[str]:
    """Return the sum columns of `normal_equations`: the Gram matrix's upper triangle, then the right-hand side."""
    return [f"s{index}" for index in range((rank + 1) * (rank + 4) // 2)]


def normal_equations(
    matrix: RatingMatrix,
    key: str,
    fixed_weights: DataFrame | BlockedTable,
    mean: float | None,
    rank: int,
    repeats: bool = False,
) -> DataFrame:
    """Compute the rating count `n` and the normal equation sums per `key`, given the other side's `fixed_weights`.

    Each user-item pair counts once. With `repeats` it counts once per rating, which makes the sums additive
    across batches of ratings.
    """
    factors = weight_columns(rank)[1:]

    def compute_terms(rows: Rows) -> Iterator[np.ndarray]:
        features = [np.ones(len(rows["n"])), *(rows[factor] for factor in factors)]
        weighted = [rows["n"] * values for values in features] if repeats else features
        target = rows["total"] / rows["n"] - mean - rows["w0"]
        yield from (
            weighted[i] * features[j]
            for i, j in combinations_with_replacement(range(rank + 1), 2)
        )
        yield from (values * target for values in weighted)

    return matrix.sums(key, fixed_weights, equation_columns(rank), compute_terms)


def solve_normal_equations(
    equations: DataFrame, rank: int, penalty: float
) -> DataFrame:
    """Replace each row's sums with the ridge regression weights, using `penalty` as the L2 regularization strength."""
    size = rank + 1
    weight_names = weight_columns(rank)
    sum_names = equation_columns(rank)
    passthrough = dict(equations.drop(*sum_names).dtypes)

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_idx, col_idx = np.triu_indices(size)
        for batch in batches:
            values = np.column_stack([batch[name].to_numpy() for name in sum_names])
            gram = np.empty((len(values), size, size))
            gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = values[:, :-size]
            weights = np.linalg.solve(
                gram + penalty * np.eye(size), values[:, -size:, None]
            )[:, :, 0]
            yield pa.record_batch(
                [*(batch[name] for name in passthrough), *weights.T],
                names=[*passthrough, *weight_names],
            )

    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in (passthrough | dict.fromkeys(weight_names, "double")).items()
    )
    return equations.mapInArrow(solve_batches, schema)
