"""Merge-on-read keyed tables that accept small batches of changes without a full rewrite.

Each batch is stored as its own version (see `versions`), and rows with the same key are combined on read.
Consecutive versions that cover the same number of batches are compacted as they accumulate (tiered compaction),
so both read and write amplification grow only logarithmically with the number of batches.

Tables that batches look up are either partitioned by day, so that a batch reads only the days it touches, or
bucketed and sorted, so that only the batch is shuffled and only the pages containing its keys are read.
"""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import KW_ONLY, dataclass
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.functions.dates import utc_date
from halfstar.operators.joins import SkewJoiner
from halfstar.operators.skew import (
    ROWS_PER_TASK,
    fits_broadcast,
    session_settings,
    shuffle_partitions,
)
from halfstar.operators.stacking import union_all
from halfstar.sources.buckets import MAX_BUCKETS, build_key_filter, read_bucketed
from halfstar.sources.filesystem import iter_matching_names, get_size_bytes
from halfstar.sources.tables import create_small_table
from halfstar.sources.versions import VersionedOutput, Version

VERSIONS_PER_MERGE = 8
BUCKET_BYTES = 128 << 20

# How long versions replaced by compaction are retained for in-flight readers.
GRACE_SECONDS = 3600.0

_COLUMN_BYTES = 8
_DAY_FOLDER = "day_number"
_NULL_DAY = -1


@dataclass(frozen=True)
class KeyedTable(ABC):
    """Defines a table's name, schema, key and strategy for combining rows with the same key.

    To partition by day, set `by_day_of` to a Unix-seconds column that is functionally dependent on the key.
    To bucket instead, set `bucket_by` to non-null key columns.
    """

    name: str
    schema: str
    keys: Sequence[str]
    _: KW_ONLY
    by_day_of: str | None = None
    bucket_by: Sequence[str] = ()

    @abstractmethod
    def combine(self, rows: DataFrame) -> DataFrame:
        """Reduce to at most one row per key. The operation must be associative and commutative."""


@dataclass(frozen=True)
class SumTable(KeyedTable):
    """Sums rows per key, so a negative row retracts an earlier one. Keys whose sums are all 0 are dropped."""

    def combine(self, rows: DataFrame) -> DataFrame:
        measures = [column for column in rows.columns if column not in self.keys]
        sums = rows.groupBy(*self.keys).agg(
            *(F.sum(measure).alias(measure) for measure in measures)
        )
        return sums.filter(" OR ".join(f"{measure} != 0" for measure in measures))


@dataclass(frozen=True)
class UpsertTable(KeyedTable):
    """Keeps the first row per key according to `order`, a SQL ORDER BY expression."""

    order: str

    def combine(self, rows: DataFrame) -> DataFrame:
        row_number = F.expr(
            f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {self.order})"
        )
        return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


@dataclass(frozen=True)
class SnapshotTable(KeyedTable):
    """Stores a full snapshot on each write, for tables in which any batch changes every row."""

    def combine(self, rows: DataFrame) -> DataFrame:
        return rows


class ChangeRecorder(Protocol):
    """Writes one table's changes and returns the stored rows."""

    def __call__(
        self, table: KeyedTable, rows: DataFrame, few_per_key: bool = False
    ) -> DataFrame:
        """Set `few_per_key` if keys have few rows, to repartition them into their buckets before combining."""


def day_number(column: str = "ts") -> Column:
    """Return the day partition value for a Unix-seconds column. Null timestamps map to a sentinel day."""
    return F.coalesce(F.unix_date(utc_date(column)), F.lit(_NULL_DAY))


def distinct_days(rows: DataFrame, column: str = "ts", reach: int = 0) -> set[int]:
    """Collect the day numbers within `reach` days of any row's timestamp. The date range bounds the result size."""
    days = rows.select(day_number(column)).distinct().collect()
    return {day + offset for (day,) in days for offset in range(-reach, reach + 1)}


class VersionedTableStore:
    """Keyed tables under one folder, updated atomically by each batch.

    Versions written by this instance are deleted once `grace_seconds` have passed since compaction replaced them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Sequence[KeyedTable],
        merge_every: int = VERSIONS_PER_MERGE,
        grace_seconds: float = GRACE_SECONDS,
        bucket_bytes: int = BUCKET_BYTES,
    ) -> None:
        self._spark = spark
        self._output = VersionedOutput(spark, folder)
        self._tables = tables
        self._merge_every = merge_every
        self._grace_seconds = grace_seconds
        self._bucket_bytes = bucket_bytes
        self._replaced_at: dict[int, float] = {}

    def last_notes(self) -> dict[str, Any] | None:
        """Return the metadata of the last committed batch, or None if there is none."""
        return next((version.notes for version in self._output.history()), None)

    @contextmanager
    def batch(
        self, expected_rows: int = 0, **metadata: Any
    ) -> Iterator[ChangeRecorder]:
        """Open a batch and yield a function that writes one table's changes and returns the stored rows.

        Changes are not visible to readers, even inside the block, until the block exits. Large batches should pass
        `expected_rows` for their bucketed tables, to avoid being rewritten with more buckets.
        """
        with self._publish(
            metadata, replacing=0, batches=1, expected_rows=expected_rows
        ) as version:

            def record_changes(
                table: KeyedTable, rows: DataFrame, few_per_key: bool = False
            ) -> DataFrame:
                rows = rows.to(StructType.fromDDL(table.schema))
                if few_per_key and table.bucket_by:
                    rows = rows.repartition(version.notes["buckets"], *table.bucket_by)
                return _write(version, table, table.combine(rows))

            yield record_changes
        if self._buckets_for([version]) > version.notes["buckets"]:
            self._merge(1)
        while self._is_merge_due():
            self._merge(self._merge_every)

    def read(self, table: KeyedTable) -> DataFrame:
        """Return a table's current rows."""
        return self._combined(table, self._live_versions())

    def read_together(self, *tables: KeyedTable) -> list[DataFrame]:
        """Read several tables from one consistent snapshot."""
        live_versions = self._live_versions()
        return [self._combined(table, live_versions) for table in tables]

    def read_days(
        self,
        table: KeyedTable,
        days: Collection[int],
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read current rows from only the given day partitions. `key_filter` must filter on key columns only."""
        partition_names = {f"{_DAY_FOLDER}={day}" for day in days}
        versions = _holding(table, self._live_versions())
        folders = [f"{version.path}/{table.name}" for version in versions]
        paths = [
            f"{folder}/{name}"
            for folder in folders
            for name in partition_names.intersection(
                iter_matching_names(self._spark, f"{folder}/*")
            )
        ]
        rows = key_filter(self._scan(table, paths))
        return rows if len(versions) <= 1 else table.combine(rows)

    def read_matching(self, table: KeyedTable, rows: DataFrame) -> DataFrame:
        """Return the current rows of a bucketed table that match any of `rows` on the bucket columns."""
        return table.combine(
            self.read_joined(table, rows.select(*table.bucket_by).distinct())
        )

    def read_joined(self, table: KeyedTable, rows: DataFrame) -> DataFrame:
        """Join each version of a bucketed table to `rows` on the bucket columns, without combining rows by key."""
        scans = [
            self._bucketed(table, version)
            for version in _holding(table, self._live_versions())
        ]
        if not all(fits_broadcast(scan) for scan, _ in scans):
            key_filter = build_key_filter(
                rows.select(*table.bucket_by).to(
                    scans[0][0].select(*table.bucket_by).schema
                )
            )
            scans = [
                (key_filter(scan, num_buckets), num_buckets)
                for scan, num_buckets in scans
            ]
        # Scans with the same bucket count share tasks. Spark would push a semi join down into each scan, so a task
        # would hold one copy of the keys per scan. An inner join on the distinct keys remains a single join.
        matches = [
            _bucketed_join(
                table,
                union_all(
                    scan for scan, scan_buckets in scans if scan_buckets == num_buckets
                ),
                num_buckets,
                rows,
                "inner",
            )
            for num_buckets in {scan_buckets for _, scan_buckets in scans}
        ]
        null_cols = (
            F.lit(None).cast(dtype).alias(name)
            for name, dtype in rows.dtypes
            if name not in table.bucket_by
        )
        return union_all([self._scan(table, []).select("*", *null_cols), *matches])

    def compact(self) -> None:
        """Compact all tables into a single version."""
        if live_versions := self._live_versions():
            self._merge(len(live_versions))

    def superseded(self) -> list[str]:
        """List the folders of replaced versions that were left by earlier runs or are still in their grace period."""
        live_numbers = {version.number for version in self._live_versions()}
        return [
            version.path
            for version in self._output.history()
            if version.number not in live_numbers
        ]

    def _combined(self, table: KeyedTable, versions: Sequence[Version]) -> DataFrame:
        """Combine the versions by key. If the base is bucketed or the changes are small, shuffle only affected rows."""
        versions = _holding(table, versions)
        folders = [f"{version.path}/{table.name}" for version in versions]
        if len(versions) <= 1:
            return self._scan(table, folders)
        changes = self._scan(table, folders[:-1])
        if table.bucket_by:
            base_scan, keys = (
                self._bucketed(table, versions[-1]),
                changes.select(*table.bucket_by).distinct(),
            )
            affected, unaffected = (
                _bucketed_join(table, *base_scan, keys, how) for how in ("semi", "anti")
            )
        elif fits_broadcast(keys := changes.select(*table.keys)):
            base_joiner = SkewJoiner(
                self._scan(table, folders[-1:]), table.keys, null_safe=True
            )
            affected, unaffected = (
                base_joiner.join(keys, how=how) for how in ("semi", "anti")
            )
        else:
            return table.combine(self._scan(table, folders))
        return table.combine(changes.unionByName(affected)).unionByName(unaffected)

    def _bucketed(self, table: KeyedTable, version: Version) -> tuple[DataFrame, int]:
        folder = f"{version.path}/{table.name}"
        num_buckets = version.notes["buckets"]
        return (
            read_bucketed(
                self._spark, folder, table.schema, table.bucket_by, num_buckets
            ),
            num_buckets,
        )

    def _buckets_for(self, versions: Sequence[Version], expected_rows: int = 0) -> int:
        """Choose a bucket count for the versions: start at one per core and double until buckets fit the limits."""
        num_buckets = min(
            shuffle_partitions(self._spark), self._spark.sparkContext.defaultParallelism
        )
        for table in (table for table in self._tables if table.bucket_by):
            size_bytes = sum(
                get_size_bytes(self._spark, f"{version.path}/{table.name}")
                for version in _holding(table, versions)
            )
            size_bytes += expected_rows * _COLUMN_BYTES * len(table.schema.split(","))
            while (
                size_bytes > num_buckets * self._bucket_bytes
                or expected_rows > num_buckets * ROWS_PER_TASK
            ):
                num_buckets *= 2
        return min(num_buckets, MAX_BUCKETS)

    def _scan(self, table: KeyedTable, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_small_table(self._spark, [], table.schema)
        return self._spark.read.schema(table.schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _is_merge_due(self) -> bool:
        batch_counts = [
            version.notes["batches"]
            for version in self._live_versions()[: self._merge_every]
        ]
        return len(batch_counts) == self._merge_every and len(set(batch_counts)) == 1

    def _merge(self, num_versions: int) -> None:
        to_merge = self._live_versions()[:num_versions]
        with self._publish(
            to_merge[0].notes,
            num_versions,
            sum(version.notes["batches"] for version in to_merge),
        ) as version:
            for table in self._tables:
                if _holding(table, to_merge):
                    _write(version, table, self._combined(table, to_merge))

    @contextmanager
    def _publish(
        self,
        metadata: dict[str, Any],
        replacing: int,
        batches: int,
        expected_rows: int = 0,
    ) -> Iterator[Version]:
        """Publish a version that replaces the latest `replacing` versions, then delete any past their grace period."""
        live_versions = self._live_versions()
        lineage = {
            "batches": batches,
            "rests_on": [version.number for version in live_versions[replacing:]],
            "buckets": self._buckets_for(live_versions[:replacing], expected_rows),
        }
        with self._output.publish(**(metadata | lineage)) as version:
            yield version
        now = time.monotonic()
        self._replaced_at |= {
            version.number: now for version in live_versions[:replacing]
        }
        for number in [
            number
            for number, replaced_at in self._replaced_at.items()
            if now - replaced_at >= self._grace_seconds
        ]:
            self._output.free(number)
            del self._replaced_at[number]

    def _live_versions(self) -> list[Version]:
        """Return the latest version and the versions it depends on, newest first."""
        for latest in self._output.history():
            return [latest, *map(self._output.version, latest.notes["rests_on"])]
        return []


def _holding(table: KeyedTable, versions: Sequence[Version]) -> list[Version]:
    """Return the versions that contain the table, or only the latest of them for a snapshot table."""
    table_versions = [version for version in versions if table.name in version.schemas]
    return table_versions[:1] if isinstance(table, SnapshotTable) else table_versions


def _bucketed_join(
    table: KeyedTable,
    bucketed_df: DataFrame,
    num_buckets: int,
    rows: DataFrame,
    how: str,
) -> DataFrame:
    # Unless the keys are renamed, Spark loses the scans' shared bucket partitioning when it filters out null keys.
    aliases = {key: f"_bucket_{key}" for key in table.bucket_by}
    repartitioned = rows.withColumnsRenamed(aliases).repartition(
        num_buckets, *aliases.values()
    )
    joined = bucketed_df.withColumnsRenamed(aliases).join(
        repartitioned.hint("shuffle_hash"), list(aliases.values()), how
    )
    return joined.withColumnsRenamed({alias: key for key, alias in aliases.items()})


def _write(version: Version, table: KeyedTable, rows: DataFrame) -> DataFrame:
    if table.bucket_by:
        # With one shuffle partition per bucket, the shuffle that combines rows by key also buckets them.
        num_buckets = version.notes["buckets"]
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": num_buckets}
            if list(table.keys) == list(table.bucket_by)
            else {}
        )
        with session_settings(rows.sparkSession, shuffle_conf):
            return version.write_bucketed(
                table.name, rows, table.bucket_by, num_buckets
            )
    if table.by_day_of:
        partitioned = rows.withColumn(_DAY_FOLDER, day_number(table.by_day_of)).hint(
            "rebalance", _DAY_FOLDER
        )
        return version.write(table.name, partitioned, partition_by=[_DAY_FOLDER]).drop(
            _DAY_FOLDER
        )
    return version.write(table.name, rows)
