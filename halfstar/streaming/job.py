"""Shared streaming infrastructure: file sources, triggers and base classes for exactly-once table updates."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from halfstar.plans.events import deduplicate_events
from halfstar.plans.ledger import KeyedTable, VersionedTableStore, ChangeRecorder
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import SCHEMAS

MAX_BYTES_PER_BATCH = 256 * 2**30

# By default, Spark ignores incoming files that are more than a week older than the newest file.
MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession, folder: str, table_name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read files arriving in a directory as a stream, using the named table's schema."""
    reader = spark.readStream.format(file_format).schema(SCHEMAS[table_name])
    return reader.options(
        maxBytesPerTrigger=MAX_BYTES_PER_BATCH, maxFileAge=MAX_FILE_AGE
    ).load(folder)


def build_checkpointed_writer(
    stream: DataFrame, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    """Build a writer that triggers every `interval` or, if none is given, processes available data and stops."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


class KeyedTableJob(ABC):
    """Base class for streaming jobs that apply each micro-batch's changes to keyed tables under `folder`.

    Storing results in tables instead of watermarked state means late data is never dropped. The batch ID is
    committed together with the changes, so a batch that Spark replays after a restart is not applied twice.
    """

    tables: ClassVar[Sequence[KeyedTable]]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.ledger = VersionedTableStore(spark, f"{folder}/tables", self.tables)

    @abstractmethod
    def apply(self, batch: DataFrame, record: ChangeRecorder) -> None:
        """Record the table changes produced by a micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result over all committed batches. Safe to call while the stream is running."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the job, resuming from the checkpoint if one exists."""
        return (
            build_checkpointed_writer(stream, f"{self.folder}/checkpoint", interval)
            .foreachBatch(self.commit)
            .start()
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch unless it has already been committed."""
        last_batch_id = (self.ledger.last_notes() or {}).get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the checkpoint in {self.folder} is older than the tables beside it"
            )
        if batch_id > last_batch_id:
            with self.ledger.batch(batch_id=batch_id) as record:
                self.apply(materialize(batch, self.spark), record)


class DeduplicatedEventJob(KeyedTableJob):
    """Base class for jobs over deduplicated feed events that have a valid rating and a timestamp.

    Subclasses must include `SEEN_EVENTS` in `tables`. Seen event IDs are stored by day alongside the results,
    so the streaming query is stateless and late events are never dropped.
    """

    @abstractmethod
    def add(self, events: DataFrame, record: ChangeRecorder) -> None:
        """Record the table changes produced by new, deduplicated events."""

    def apply(self, batch: DataFrame, record: ChangeRecorder) -> None:
        self.add(
            deduplicate_events(self.ledger, record, batch.filter("ts IS NOT NULL")),
            record,
        )
