"""Sessionization and forward as-of joins. Both sort pre-aggregated time slots instead of a key's raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup


def sessionize_spans(spans: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Replace each row's `start_ts` and `end_ts` with the bounds of its session.

    A session is a sequence of one key's spans with no gap longer than `gap_seconds`. Spans that start in the
    same slot of `gap_seconds` always share a session, so the window only processes one row per slot. For a
    30-minute gap that is at most 48 rows per day, regardless of how many rows a key has.
    """
    slotted = spans.withColumn("slot", F.expr(f"floor(start_ts / {gap_seconds + 1})"))
    slots = slotted.groupBy(key, "slot").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")
    )

    slot_window = Window.partitionBy(key).orderBy("slot")
    prev_max_end = F.max("end_ts").over(
        slot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = prev_max_end.isNull() | (
        F.col("start_ts") - prev_max_end > gap_seconds
    )
    sessions = (
        slots.withColumn("opening", F.when(is_session_start, F.col("start_ts")))
        .withColumn("start_ts", F.max("opening").over(slot_window))
        .select(
            key,
            "slot",
            "start_ts",
            F.max("end_ts").over(Window.partitionBy(key, "start_ts")).alias("end_ts"),
        )
    )
    return lookup(slotted.drop("start_ts", "end_ts"), sessions, [key, "slot"]).select(
        *spans.columns
    )


def forward_asof_join(
    left: DataFrame, events: DataFrame, on: Sequence[str], tolerance_seconds: int
) -> DataFrame:
    """Join each row to the first event with the same key at, or up to `tolerance_seconds` after, its `ts`.

    The added `event` column is a struct of the event's `ts` and its other columns, which break ties in column
    order. It is null if there is no match. Time is split into blocks the length of the tolerance and each event
    is replicated into the preceding block, so no sort covers more than two blocks of distinct timestamps.
    """
    payload_cols = [column for column in events.columns if column not in (*on, "ts")]
    block_expr = f"floor(ts / {tolerance_seconds + 1})"
    candidates = (
        events.dropna(subset=[*on, "ts"])
        .groupBy(*on, "ts")
        .agg(F.min(F.struct("ts", *payload_cols)).alias("event"))
        .withColumn("block", F.expr(f"explode(array({block_expr} - 1, {block_expr}))"))
    )
    left_keys = (
        left.select(*on, "ts")
        .dropna()
        .distinct()
        .withColumn("block", F.expr(block_expr))
    )
    lookahead_window = Window.partitionBy(*on, "block").orderBy(F.desc("ts"))
    matches = (
        candidates.unionByName(left_keys, allowMissingColumns=True)
        .withColumn("following", F.min("event").over(lookahead_window))
        .filter(f"event IS NULL AND following.ts - ts <= {tolerance_seconds}")
        .selectExpr(*on, "ts", "following AS event")
    )
    return lookup(left, matches, [*on, "ts"])
