"""A persisted factor model that folds in users from the feed while keeping movie factors fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.defaults import PENALTY
from halfstar.functions.numeric import double_lit
from halfstar.functions.stars import is_valid_rating
from halfstar.models.bias import ItemTotals
from halfstar.models.factors import (
    RANK,
    FactorModel,
    equation_columns,
    normal_equations,
    build_pair_matrix,
    solve_normal_equations,
    weight_columns,
)
from halfstar.operators.matrix import RatingMatrix
from halfstar.operators.stacking import union_with_label
from halfstar.plans.events import SEEN_EVENTS, deduplicate_events
from halfstar.plans.ledger import (
    VersionedTableStore,
    UpsertTable,
    SnapshotTable,
    SumTable,
)


class FoldInModel:
    """Learns movie effects and factors once from historical ratings, then refits users as new ratings arrive.

    With movie weights fixed, fitting a user is a small ridge regression whose normal equations are sums over
    their ratings. The sums are stored with the model under `folder`, so each batch updates them incrementally
    and solves only for its own users, without rereading the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rank: int = RANK,
        penalty: float = PENALTY,
    ) -> None:
        self._rank, self._penalty = rank, penalty
        weights_ddl, sums_ddl = (
            ", ".join(f"{name} DOUBLE" for name in get_columns(rank))
            for get_columns in (weight_columns, equation_columns)
        )
        user_key = ["user_id"]
        self._items = SnapshotTable(
            "items", f"item_id BIGINT, n BIGINT, mu DOUBLE, {weights_ddl}", ["item_id"]
        )
        self._sums = SumTable(
            "sums",
            f"user_id BIGINT, n BIGINT, {sums_ddl}",
            user_key,
            bucket_by=user_key,
        )
        self._users = UpsertTable(
            "users",
            f"user_id BIGINT, n BIGINT, {weights_ddl}",
            user_key,
            "n DESC",
            bucket_by=user_key,
        )
        self._ledger = VersionedTableStore(
            spark, folder, [self._items, self._sums, self._users, SEEN_EVENTS]
        )

    def start(self, ratings: DataFrame) -> None:
        """Fit and store the global mean, regularized movie effects and movie factors, unless already initialized."""
        if self._ledger.last_notes() is not None:
            return
        valid_ratings = ratings.filter(is_valid_rating())
        n_users = valid_ratings.agg(F.approx_count_distinct("user_id")).first()[0]
        with self._ledger.batch(expected_rows=n_users) as record_changes:
            matrix = build_pair_matrix(valid_ratings)
            totals = ItemTotals.of(valid_ratings, matrix)
            factors = FactorModel.fit(
                valid_ratings, totals, self._rank, matrix=matrix
            ).items.drop("w0")
            effects = totals.effects(self._penalty).selectExpr(
                "item_id", "item_n AS n", "item_effect AS w0"
            )
            items = record_changes(
                self._items,
                effects.join(factors, "item_id").withColumn(
                    "mu", double_lit(totals.mean)
                ),
            )
            record_changes(self._sums, self._equations(matrix, items))

    def fold_in(self, events: DataFrame) -> None:
        """Refit users who have a valid, previously unseen event for a known movie."""
        if self._ledger.last_notes() is None:
            raise RuntimeError(
                "there are no movies to fit users against; call start first"
            )
        with self._ledger.batch() as record_changes:
            new_events = deduplicate_events(self._ledger, record_changes, events)
            batch_sums = record_changes(
                self._sums,
                self._equations(
                    build_pair_matrix(new_events), self._ledger.read(self._items)
                ),
            )
            previous_sums = self._ledger.read_joined(
                self._sums, batch_sums.select("user_id")
            )
            sums = self._sums.combine(previous_sums.unionByName(batch_sums))
            record_changes(
                self._users, solve_normal_equations(sums, self._rank, self._penalty)
            )

    def model(self) -> FactorModel:
        """Return a `FactorModel` of the stored movies and folded-in users, ready for scoring."""
        items, users = self._ledger.read_together(self._items, self._users)
        return FactorModel(
            items.agg(F.max("mu")).first()[0], users.drop("n"), items.drop("n", "mu")
        )

    def values(self) -> DataFrame:
        """Return the rating count `n`, `effect` and `factors` of each movie and folded-in user, by `side` and `id`."""
        bias_col, *factor_cols = weight_columns(self._rank)
        columns = (
            "n",
            f"{bias_col} AS effect",
            f"array({', '.join(factor_cols)}) AS factors",
        )
        sides = zip(
            ("item", "user"), self._ledger.read_together(self._items, self._users)
        )
        return union_with_label(
            "side",
            {side: df.selectExpr(f"{side}_id AS id", *columns) for side, df in sides},
        )

    def _equations(self, matrix: RatingMatrix, items: DataFrame) -> DataFrame:
        weights = items.selectExpr(
            "item_id", "mu + w0 AS w0", *weight_columns(self._rank)[1:]
        )
        return normal_equations(
            matrix, "user_id", weights, 0.0, self._rank, repeats=True
        )
