"""Versioned job outputs with atomic commits.

Each run writes its Parquet tables to a new numbered directory, then writes a commit marker. Readers use the
latest directory with a marker, so an interrupted run has no visible effect and results are never overwritten.
Each output supports one writer at a time. Old versions are retained until their owner deletes them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.concurrency import run_concurrently
from halfstar.sources.buckets import POINT_LOOKUP_OPTIONS, write_bucketed
from halfstar.sources.filesystem import (
    resolve_hadoop_path,
    iter_matching_names,
    read_marker,
    write_marker,
)
from halfstar.sources.scratch import new_scratch_path, scratch_scope

COMMIT_MARKER = "_COMMITTED"
_VERSION_DIGITS = 8

# Spark config key for the persistent output root, used by jobs that are not given an output directory.
OUTPUT_ROOT_KEY = "spark.halfstar.output.dir"


class ChangedInputError(RuntimeError):
    """Raised when a job's directory holds results from different inputs, which the job cannot roll back."""


@dataclass
class Version:
    """The tables written by one run, along with its JSON-serializable metadata (`notes`)."""

    spark: SparkSession
    path: str
    number: int
    notes: dict[str, Any] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)

    @property
    def inputs(self) -> str | None:
        """The input fingerprint that `VersionedOutput.ensure` recorded for this version."""
        return self.notes.get("inputs")

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table to this version and return a DataFrame that reads it back."""
        df.write.parquet(f"{self.path}/{name}", partitionBy=list(partition_by) or None)
        self.schemas[name] = df.schema.jsonValue()
        return self.read(name)

    def write_bucketed(
        self, name: str, df: DataFrame, columns: Sequence[str], buckets: int
    ) -> DataFrame:
        """Like `write`, but bucketed by `columns` for lookups with `build_key_filter`. See `sources.buckets`."""
        write_bucketed(
            df.repartition(buckets, *columns),
            f"{self.path}/{name}",
            columns,
            buckets,
            **POINT_LOOKUP_OPTIONS,
        )
        self.schemas[name] = df.schema.jsonValue()
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write several independent tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.write, name, df) for name, df in tables.items())
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from this version, preserving its original column order."""
        schema = StructType.fromJson(self.schemas[name])
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.path}/{name}")
            .select(*schema.names)
        )


class VersionedOutput:
    """A directory containing all versions of one job's output."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._finished: dict[int, Version] = {}
        self._own: set[int] = set()

    def version(self, number: int) -> Version:
        """Return the committed version with the given number."""
        if number not in self._finished:
            marker = read_marker(self.spark, f"{self._folder(number)}/{COMMIT_MARKER}")
            self._finished[number] = Version(
                self.spark, self._folder(number), number, **json.loads(marker)
            )
        return self._finished[number]

    def history(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for number in self._numbers():
            with suppress(FileNotFoundError):
                yield self.version(number)

    def latest(self) -> Version:
        """Return the latest committed version."""
        for version in self.history():
            return version
        raise FileNotFoundError(f"nothing has been published in {self.path}")

    @contextmanager
    def publish(self, **notes: Any) -> Iterator[Version]:
        """Create a new version and commit it if the block exits without an error.

        Scratch tables created inside the block are cleaned up on exit.
        """
        number = next(self._numbers(), 0) + 1
        version = Version(self.spark, self._folder(number), number, notes)
        self._own.add(number)
        with scratch_scope(self.spark):
            yield version
        marker = json.dumps({"notes": version.notes, "schemas": version.schemas})
        write_marker(self.spark, f"{version.path}/{COMMIT_MARKER}", marker)

    def free(self, number: int) -> None:
        """Delete a version if this instance created it. Other versions are left to the directory's owner."""
        if number in self._own:
            self._own.remove(number)
            self._finished.pop(number, None)
            fs, hadoop_path = resolve_hadoop_path(self.spark, self._folder(number))
            fs.delete(hadoop_path, True)

    def free_before(self, number: int) -> None:
        """Delete all versions before `number` that this instance created."""
        for old_number in [
            owned_number for owned_number in self._own if owned_number < number
        ]:
            self.free(old_number)

    def unfinished(self) -> list[str]:
        """Return the uncommitted version directories left by interrupted runs."""
        committed_numbers = {version.number for version in self.history()}
        return [
            self._folder(number)
            for number in self._numbers()
            if number not in committed_numbers
        ]

    def ensure(self, inputs: str, build: Callable[[Version], object]) -> Version:
        """Return the latest version if its `inputs` match; otherwise publish a new one populated by `build`."""
        latest = next(self.history(), None)
        if latest is not None and latest.inputs == inputs:
            return latest
        with self.publish(inputs=inputs) as version:
            build(version)
        return version

    def ensure_once(
        self, inputs: str, build: Callable[[Version], object] = lambda _: None
    ) -> Version:
        """Like `ensure`, but raise `ChangedInputError` if `inputs` changed. Use when later steps build on the output."""
        if any(version.inputs != inputs for version in self.history()):
            raise ChangedInputError(
                f"the inputs have changed since {self.path} was written; use a new folder"
            )
        return self.ensure(inputs, build)

    def _numbers(self) -> Iterator[int]:
        """Iterate over all version numbers, including uncommitted ones, newest first."""
        return (
            int(name[1:])
            for name in iter_matching_names(
                self.spark, f"{self.path}/v{'[0-9]' * _VERSION_DIGITS}"
            )
        )

    def _folder(self, number: int) -> str:
        return f"{self.path}/v{number:0{_VERSION_DIGITS}d}"


def resolve_output_folder(spark: SparkSession, folder: str | None, job: str) -> str:
    """Return `folder` if given, otherwise the job's subdirectory under the root configured by `OUTPUT_ROOT_KEY`.

    If neither is set, treat this as a trial run and return a scratch path that lasts until the application exits.
    """
    root = spark.conf.get(OUTPUT_ROOT_KEY, None)
    return folder or (
        f"{root.rstrip('/')}/{job}" if root else new_scratch_path(spark, job)
    )
