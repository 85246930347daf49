"""A persisted table of each user's latest rating for each movie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.stars import is_valid_rating
from halfstar.operators.stacking import union_with_label
from halfstar.plans.ledger import VersionedTableStore, UpsertTable, ChangeRecorder
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import USER_ITEM_KEY, RATING_SCHEMA

# Keep the latest rating. Historical rows have a null event id and nulls sort last, so feed events win timestamp ties.
CURRENT_RATINGS = UpsertTable(
    "current",
    f"{RATING_SCHEMA}, event_id BIGINT",
    USER_ITEM_KEY,
    order="ts DESC, event_id DESC, rating DESC",
    bucket_by=USER_ITEM_KEY,
)


def as_events(ratings: DataFrame) -> DataFrame:
    """Convert historical ratings, which predate the feed, to events with a null `event_id`."""
    return ratings.withColumn("event_id", F.lit(None).cast("bigint"))


def upsert_ratings(
    store: VersionedTableStore, record_changes: ChangeRecorder, events: DataFrame
) -> DataFrame:
    """Upsert valid events into `CURRENT_RATINGS` and return the affected rows before (`n` = -1) and after (`n` = 1).

    A duplicate or stale event changes nothing, so its two rows cancel out and event ids do not need to be tracked.
    """
    events = events.filter(is_valid_rating())
    before = materialize(store.read_matching(CURRENT_RATINGS, events))
    after = record_changes(
        CURRENT_RATINGS, before.unionByName(events.select(*before.columns))
    )
    return union_with_label("n", {1: after, -1: before})


class CurrentRatings:
    """Upserts ratings into the table under `folder`.

    A merge writes only its own batch. Conflicts are resolved from row values alone, so merges are idempotent
    and order-independent, and an interrupted merge is safe to retry. Invalid ratings are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._ledger = VersionedTableStore(spark, folder, [CURRENT_RATINGS])

    def add_history(self, ratings: DataFrame) -> None:
        """Backfill ratings that predate the feed."""
        self.merge(as_events(ratings))

    def merge(self, events: DataFrame) -> None:
        """Merge one batch of feed events."""
        with self._ledger.batch(expected_rows=events.count()) as record_changes:
            record_changes(CURRENT_RATINGS, events.filter(is_valid_rating()))

    def compact(self) -> None:
        """Compact the table to one row per user-item pair without waiting for automatic compaction."""
        self._ledger.compact()

    def read(self) -> DataFrame:
        """Return the latest `rating`, with its `ts` and `event_id`, for each user-item pair."""
        return self._ledger.read(CURRENT_RATINGS)
