"""A persisted item and user bias model, updated incrementally from the event feed without the original ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.defaults import PENALTY
from halfstar.functions.stars import is_valid_rating
from halfstar.models.bias import (
    BiasModel,
    ItemTotals,
    as_pair_summaries,
    fit_user_effects,
)
from halfstar.operators.stacking import union_with_label
from halfstar.plans.events import SEEN_EVENTS, deduplicate_events
from halfstar.plans.ledger import VersionedTableStore, ChangeRecorder, SumTable
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import USER_ITEM_KEY
from halfstar.sources.versions import VersionedOutput, Version

_PAIRS = SumTable(
    "pairs",
    "user_id BIGINT, item_id BIGINT, n BIGINT, total DOUBLE",
    USER_ITEM_KEY,
    bucket_by=USER_ITEM_KEY,
)
_ITEMS = SumTable("items", "item_id BIGINT, n BIGINT, total DOUBLE", ["item_id"])


class IncrementalModel:
    """Maintain a model's running aggregates and published versions under `folder`.

    New events only increment the per-item and per-pair aggregates. Item effects are derived from the former.
    A change in the global mean shifts every item effect and therefore every user effect, so recomputing
    user effects takes one scan of the latter. The result is identical to a full refit.
    """

    def __init__(
        self, spark: SparkSession, folder: str, penalty: float = PENALTY
    ) -> None:
        self._sums = VersionedTableStore(
            spark, f"{folder}/sums", [SEEN_EVENTS, _PAIRS, _ITEMS]
        )
        self._models = VersionedOutput(spark, f"{folder}/model")
        self._penalty = penalty

    def start(self, ratings: DataFrame) -> BiasModel:
        """Return the model fitted on historical ratings only, ignoring later events. Fit it if the folder is empty."""
        if self._sums.last_notes() is None:
            with self._sums.batch(
                expected_rows=ratings.count(), history_only=True
            ) as recorder:
                self._add(recorder, ratings.filter(is_valid_rating()))
        if self._sums.last_notes()["history_only"]:
            return self._publish()
        for version in self._models.history():
            if version.notes["history_only"]:
                return BiasModel.load(version)
        raise RuntimeError(
            f"the model in {self._models.path} was begun without a history"
        )

    def apply(self, events: DataFrame) -> BiasModel:
        """Apply valid events, skipping event IDs that were already processed, and return the published model."""
        with self._sums.batch(
            expected_rows=events.count(), history_only=False
        ) as recorder:
            self._add(recorder, deduplicate_events(self._sums, recorder, events))
        return self._publish()

    @staticmethod
    def _add(recorder: ChangeRecorder, ratings: DataFrame) -> None:
        recorder(_ITEMS, recorder(_PAIRS, as_pair_summaries(ratings)))

    def _publish(self) -> BiasModel:
        """Publish the model for the current aggregates. Ratings are append-only, so their count identifies the version."""
        totals = ItemTotals.from_summary(materialize(self._sums.read(_ITEMS)))

        def build(version: Version) -> None:
            user_effects = fit_user_effects(
                self._sums.read(_PAIRS), totals, self._penalty
            )
            model = BiasModel(
                totals.mean,
                totals.n,
                self._penalty,
                totals.effects(self._penalty),
                user_effects,
            )
            version.write_all(model.tables())
            version.notes["history_only"] = self._sums.last_notes()["history_only"]

        return BiasModel.load(
            self._models.ensure(f"n={totals.n} penalty={self._penalty}", build)
        )


def diff_effects(old_model: BiasModel, new_model: BiasModel) -> DataFrame:
    """Return the old and new rating count and effect for every item and user (`side`, `id`) in the new model."""

    def diff_side(side: str, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        old_df, new_df = (
            df.selectExpr(
                f"{side}_id AS id",
                f"{side}_n AS {prefix}_n",
                f"{side}_effect AS {prefix}_effect",
            )
            for prefix, df in (("old", old_df), ("new", new_df))
        )
        return new_df.join(old_df, "id", "left").selectExpr(
            "id", "coalesce(old_n, 0) AS old_n", "new_n", "old_effect", "new_effect"
        )

    return union_with_label(
        "side",
        {
            "item": diff_side("item", old_model.items, new_model.items),
            "user": diff_side("user", old_model.users, new_model.users),
        },
    )
