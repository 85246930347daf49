"""A store of rating tables and their model that supports erasing users from both."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.stars import is_valid_rating
from halfstar.models.additive import AdditiveModel
from halfstar.operators.joins import lookup
from halfstar.operators.stacking import union_all, union_with_label
from halfstar.plans.training import store_model
from halfstar.sources.scratch import materialize, scratch_scope
from halfstar.sources.tables import create_small_table
from halfstar.sources.versions import VersionedOutput, Version

TABLES = ("ratings", "test_ratings", "validation_ratings", "rating_feed")


class IncompleteErasureError(RuntimeError):
    """Raised when `folders` that this run does not own, and so cannot delete, may still contain erased users."""

    def __init__(self, folders: list[str]) -> None:
        super().__init__(
            f"these folders may hold erased users; remove them and erase again: {', '.join(folders)}"
        )
        self.folders = folders


class RatingStore:
    """Stores the `TABLES` and the four-effect model tuned and fitted on them, and updates them atomically."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._output = VersionedOutput(spark, folder)

    def latest(self) -> Version:
        """Return the latest version of the tables and model, for use with `Version.read` and `AdditiveModel.load`."""
        return self._output.latest()

    def load(self, tables: Mapping[str, DataFrame], catalog: DataFrame) -> None:
        """Store unfiltered copies of the tables and the model fitted on them."""
        with self._output.publish() as version:
            version.notes["loaded"] = _write_tables_and_model(version, tables, catalog)

    def erase(self, users: DataFrame, catalog: DataFrame) -> None:
        """Delete all rows for each `user_id` in `users`, refit the model, and verify the erasure across the store.

        Null, duplicate and unknown ids are ignored. Erasure is idempotent and may be split across calls; an
        interrupted erasure leaves the store unchanged. Older versions written by this instance are deleted. If a
        version from an earlier run still contains one of the users, the new version is published anyway and
        `IncompleteErasureError` reports that folder.
        """
        previous = self.latest()
        with scratch_scope(self._spark):
            user_ids = materialize(users.select("user_id").dropna().distinct())
            with self._output.publish(loaded=previous.notes["loaded"]) as version:
                retained = {
                    name: lookup(
                        previous.read(name),
                        user_ids,
                        "user_id",
                        "anti",
                        from_files=True,
                    )
                    for name in TABLES
                }
                _write_tables_and_model(
                    version,
                    {
                        name: retained[name].select(*previous.read(name).columns)
                        for name in TABLES
                    },
                    catalog,
                )
            self._output.free_before(version.number)
            if folders := self._folders_holding(user_ids):
                raise IncompleteErasureError(folders)

    def summary(self) -> DataFrame:
        """Return the model's values plus one row of kind 'table' per table, with its row count `n` and `n_erased`."""
        version = self.latest()
        counts = [
            ("table", name, n, version.notes["loaded"][name] - n)
            for name, n in version.notes["rows"].items()
        ]
        table_stats = create_small_table(
            self._spark, counts, "kind STRING, member STRING, n BIGINT, n_erased BIGINT"
        )
        return table_stats.unionByName(
            AdditiveModel.load(version).values().filter("n > 0"),
            allowMissingColumns=True,
        )

    def _folders_holding(self, users: DataFrame) -> list[str]:
        """List version folders with a row or effect for any of the users, plus unfinished ones, which can't be read."""
        user_ids_by_folder = {
            version.path: union_all(
                version.read(name).select("user_id")
                for name in (*TABLES, "user_effects")
            )
            for version in self._output.history()
        }
        matches = (
            union_with_label("folder", user_ids_by_folder)
            .distinct()
            .join(users, "user_id", "semi")
            .select("folder")
            .distinct()
        )
        return sorted(
            [folder for (folder,) in matches.collect()] + self._output.unfinished()
        )


def _write_tables_and_model(
    version: Version, tables: Mapping[str, DataFrame], catalog: DataFrame
) -> dict[str, int]:
    """Write the tables and their model, then save each table's row count in the version metadata and return them."""
    version.write_all({name: tables[name] for name in TABLES})
    store_model(
        version,
        *(
            version.read(name).filter(is_valid_rating())
            for name in ("ratings", "test_ratings")
        ),
        catalog,
    )
    version.notes["rows"] = {name: version.read(name).count() for name in TABLES}
    return version.notes["rows"]
