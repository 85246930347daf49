"""Streaming sessionization of each user's rating events."""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup
from halfstar.operators.timeline import sessionize_spans
from halfstar.plans.events import SEEN_EVENTS
from halfstar.plans.ledger import (
    UpsertTable,
    ChangeRecorder,
    SumTable,
    day_number,
    distinct_days,
)
from halfstar.sources.scratch import materialize
from halfstar.streaming.job import DeduplicatedEventJob

# Maximum inactivity gap within a session, in seconds.
SESSION_GAP_SECONDS = 1800

_SESSION_ITEMS = SumTable(
    "sitting_items",
    "user_id BIGINT, start_ts BIGINT, end_ts BIGINT, item_id BIGINT, n BIGINT, total DOUBLE",
    ["user_id", "start_ts", "end_ts", "item_id"],
    by_day_of="end_ts",
)

# For each day on which sessions end, the earliest start day among those sessions.
_DAY_SPANS = UpsertTable(
    "day_spans", "last_day INT, first_day INT", ["last_day"], order="first_day"
)


class UserSessions(DeduplicatedEventJob):
    """Groups each user's events into sessions, splitting on inactivity gaps longer than 30 minutes.

    A session is stored as one row per movie, which gives exact distinct counts without collecting its movies
    into one row. Each micro-batch retracts the sessions it could affect and records them again, merged with the
    new events; unchanged sessions cancel out. This allows a late event to merge two existing sessions.
    """

    tables = (SEEN_EVENTS, _SESSION_ITEMS, _DAY_SPANS)

    def add(self, events: DataFrame, record: ChangeRecorder) -> None:
        days = self._days_in_reach(events)
        old_sessions = materialize(
            self.ledger.read_days(
                _SESSION_ITEMS, days, lambda df: _filter_sessions_within_gap(df, events)
            )
        )
        event_spans = events.selectExpr(
            "user_id",
            "ts AS start_ts",
            "ts AS end_ts",
            "item_id",
            "1L AS n",
            "rating AS total",
        )
        new_sessions = materialize(
            sessionize_spans(
                old_sessions.unionByName(event_spans), "user_id", SESSION_GAP_SECONDS
            )
        )
        record(
            _SESSION_ITEMS,
            new_sessions.unionByName(
                old_sessions.withColumns({"n": -F.col("n"), "total": -F.col("total")})
            ),
        )
        record(
            _DAY_SPANS,
            new_sessions.withColumns(
                {"last_day": day_number("end_ts"), "first_day": day_number("start_ts")}
            ),
        )

    def _days_in_reach(self, events: DataFrame) -> set[int]:
        """Return the end days of stored sessions that overlap a day within the session gap of any event.

        Both lists collected to the driver are bounded by the number of calendar days.
        """
        affected_days = sorted(
            distinct_days(
                events.selectExpr(
                    f"explode(array(ts - {SESSION_GAP_SECONDS}, ts + {SESSION_GAP_SECONDS})) AS ts"
                )
            )
        )
        spans = self.ledger.read(_DAY_SPANS).collect()
        return {
            last_day
            for last_day, first_day in spans
            if bisect_left(affected_days, first_day)
            < bisect_left(affected_days, last_day + 1)
        }

    def result(self) -> DataFrame:
        """Return each session's `start_ts`, `end_ts`, event count `n`, distinct movies `n_items` and `mean_rating`."""
        return (
            self.ledger.read(_SESSION_ITEMS)
            .groupBy("user_id", "start_ts", "end_ts")
            .agg(
                F.expr("sum(n) AS n"),
                F.expr("count(*) AS n_items"),
                F.expr("sum(total) / sum(n) AS mean_rating"),
            )
        )


def _filter_sessions_within_gap(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Keep sessions that are within the session gap of the time range of the same user's events."""
    event_ranges = events.groupBy("user_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    within_gap = f"end_ts >= first_ts - {SESSION_GAP_SECONDS} AND start_ts <= last_ts + {SESSION_GAP_SECONDS}"
    return (
        lookup(sessions, event_ranges, "user_id", "inner")
        .filter(within_gap)
        .select(*sessions.columns)
    )
