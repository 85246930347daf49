"""End-to-end study pipeline, from two raw text files to evaluation scores for eight models."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from halfstar.concurrency import run_concurrently
from halfstar.defaults import PENALTY_GRID, HOLDOUT_FRACTION, SEED
from halfstar.models.additive import AdditiveModel
from halfstar.plans.ingest import ingest_archive
from halfstar.plans.profile import write_profile
from halfstar.plans.split import read_split, write_splits
from halfstar.plans.training import store_model, store_scores
from halfstar.sources.filesystem import fingerprint_paths
from halfstar.sources.tables import RATING_COLUMNS
from halfstar.sources.versions import VersionedOutput, Version


@dataclass(frozen=True)
class StudyPipeline:
    """A pipeline of five lazily evaluated stages, each persisted in its own subfolder of `folder`.

    Each stage records its inputs and is skipped while they are unchanged. An interrupted run therefore
    resumes at the first incomplete stage, and new files or settings rerun only the stages they affect.
    `basis` and `genre_form` select the variant of the four-effect model; see `models.additive`.
    """

    spark: SparkSession
    ratings_path: str
    items_path: str
    folder: str
    seed: int = SEED
    holdout_share: float = HOLDOUT_FRACTION
    grid: tuple[float, ...] = PENALTY_GRID
    basis: str = "raw"
    genre_form: str = "plain"

    def run(self) -> DataFrame:
        """Run any incomplete stages and return the leaderboard: `step`, `method`, `rmse`, `rmse_shown`."""
        # Both branches depend on the split, so build it before running them concurrently.
        _ = self.split
        _, scores = run_concurrently(
            self.spark, lambda: self.profile, lambda: self.scores
        )
        return scores.read("leaderboard").orderBy("step")

    @cached_property
    def archive(self) -> Version:
        """The parsed input files; see `ingest_archive`."""
        paths = (self.ratings_path, self.items_path)
        inputs = " ".join([*paths, fingerprint_paths(self.spark, *paths)])
        return self._output("archive").ensure(
            inputs, lambda version: ingest_archive(version, *paths)
        )

    @cached_property
    def split(self) -> Version:
        """The train, test and validation sets; see `write_splits`."""

        def build(version: Version) -> None:
            write_splits(
                version,
                self.archive.read("facts"),
                self._catalog(),
                self.seed,
                self.holdout_share,
            )

        return self._output("split").ensure(
            f"{self.archive.inputs} seed={self.seed} share={self.holdout_share}", build
        )

    @cached_property
    def profile(self) -> Version:
        """The training set's profiling tables, used for the figures; see `write_profile`."""
        train = read_split(self.split, "train")
        return self._output("profile").ensure(
            self.split.inputs, lambda version: write_profile(version, train)
        )

    @cached_property
    def model(self) -> Version:
        """The tuned model; see `store_model`. The validation set is never used for fitting or tuning."""

        def build(version: Version) -> None:
            train = self._ratings("train")
            test = self._ratings("test")
            store_model(
                version,
                train,
                test,
                self._catalog(),
                self.grid,
                self.basis,
                self.genre_form,
            )

        settings = f"grid={self.grid} basis={self.basis} genre_form={self.genre_form}"
        return self._output("model").ensure(f"{self.split.inputs} {settings}", build)

    @cached_property
    def scores(self) -> Version:
        """The leaderboard; see `store_scores`."""

        def build(version: Version) -> None:
            model = AdditiveModel.load(self.model)
            test = self._ratings("test")
            validation = self._ratings("validation")
            store_scores(
                version,
                model,
                test,
                validation,
                self._catalog(),
                self.grid,
                self.genre_form,
            )

        return self._output("scores").ensure(self.model.inputs, build)

    def _output(self, stage: str) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self.folder}/{stage}")

    def _catalog(self) -> DataFrame:
        return self.archive.read("catalog")

    def _ratings(self, split: str) -> DataFrame:
        return read_split(self.split, split).select(*RATING_COLUMNS)
