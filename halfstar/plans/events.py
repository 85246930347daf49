"""Deduplication of feed events across batches, including redelivered and late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from halfstar.functions.stars import is_valid_rating
from halfstar.plans.ledger import (
    VersionedTableStore,
    UpsertTable,
    ChangeRecorder,
    distinct_days,
)
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import RATING_COLUMNS

SEEN_EVENTS = UpsertTable(
    "seen_events",
    "event_id BIGINT, ts BIGINT",
    ["event_id"],
    order="ts",
    by_day_of="ts",
)


def deduplicate_events(
    store: VersionedTableStore, record_changes: ChangeRecorder, raw_events: DataFrame
) -> DataFrame:
    """Return the distinct valid events not seen in an earlier batch, and record their ids in `SEEN_EVENTS`.

    Redelivered events are identical in every column, so only the day partitions in this batch need to be read.
    """
    events = raw_events.filter(is_valid_rating()).select("event_id", *RATING_COLUMNS)
    seen_events = store.read_days(SEEN_EVENTS, distinct_days(events))
    new_events = materialize(events.distinct().join(seen_events, "event_id", "anti"))
    record_changes(SEEN_EVENTS, new_events)
    return new_events
