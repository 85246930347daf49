"""Ranks, running totals and top-k lists that never shuffle a whole table or group into one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.concurrency import run_concurrently
from halfstar.operators.skew import deterministic_salt
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import create_small_table

Order = Sequence[Column | str]


def running_totals(
    df: DataFrame, order: Order, totals: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a column per entry of `totals`: the cumulative sum of its SQL expression, including the current row.

    The sums restart in each `by` group, within which `order` must have no ties. The table is
    range-partitioned evenly regardless of group size, and a group that spans several partitions
    has its subtotal from the earlier ones added as an offset.
    """
    ranges = _range_partition(df, [*by, *order])
    window = (
        Window.partitionBy("_range", *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = ranges.withColumns(
        {name: F.sum(F.expr(expr)).over(window) for name, expr in totals.items()}
    )
    return _apply_range_offsets(
        local_totals, _range_offsets(ranges, totals, by), totals, "+"
    ).drop("_range")


def exclusive_running_totals(
    df: DataFrame, time_col: str, totals: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Like `running_totals`, but sum only the group's rows with a strictly smaller integer `time_col`.

    Rows with the same time, including exact duplicates, may be split across range partitions. Their
    contribution to each other's offsets is subtracted afterwards.
    """
    ranges = _range_partition(
        df.withColumn("_lot", deterministic_salt(df)), [*by, time_col, "_lot"]
    )
    window = (
        Window.partitionBy("_range", *by)
        .orderBy(time_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    sums = {
        name: F.coalesce(F.sum(F.expr(expr)).over(window), F.lit(0))
        for name, expr in totals.items()
    }
    group_offsets, tie_offsets = run_concurrently(
        df.sparkSession,
        *(
            partial(_range_offsets, ranges, totals, keys)
            for keys in (by, [*by, time_col])
        ),
    )
    return _apply_range_offsets(
        _apply_range_offsets(ranges.withColumns(sums), group_offsets, totals, "+"),
        tie_offsets,
        totals,
        "-",
    ).drop("_range", "_lot")


def _range_partition(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition the rows and add the partition id as `_range`. Materialized because the bounds are sampled."""
    return materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )


def _range_offsets(
    ranges: DataFrame, totals: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """For each range partition but the first, return the previous partition's last group and its cumulative sums."""
    for key in by:
        last_keys = F.broadcast(ranges.groupBy("_range").agg(F.max(key).alias("_last")))
        ranges = (
            ranges.join(last_keys, "_range").filter(f"{key} <=> _last").drop("_last")
        )
    sums = [
        F.expr(f"coalesce(sum({expr}), 0) AS {name}") for name, expr in totals.items()
    ]
    subtotals = ranges.groupBy("_range", *by).agg(*sums)

    offsets, prev_group, running_sums = [], None, {}
    for current_range, next_range in pairwise(
        sorted(subtotals.collect(), key=lambda row: row["_range"])
    ):
        group = [current_range[key] for key in by]
        running_sums = {
            name: current_range[name]
            + (running_sums[name] if group == prev_group else 0)
            for name in totals
        }
        prev_group = group
        offsets.append((next_range["_range"], *group, *running_sums.values()))
    return create_small_table(ranges.sparkSession, offsets, subtotals.schema)


def _apply_range_offsets(
    df: DataFrame, offsets: DataFrame, totals: Mapping[str, str], sign: str
) -> DataFrame:
    prefixed_offsets = offsets.toDF(*(f"_carried_{name}" for name in offsets.columns))
    join_condition = " AND ".join(
        f"{key} <=> _carried_{key}" for key in offsets.columns if key not in totals
    )
    return (
        df.join(F.broadcast(prefixed_offsets), F.expr(join_condition), "left")
        .withColumns(
            {
                name: F.expr(f"{name} {sign} coalesce(_carried_{name}, 0)")
                for name in totals
            }
        )
        .drop(*prefixed_offsets.columns)
    )


def rank_all(df: DataFrame, order: Order) -> DataFrame:
    """Add a global 1-based row number as the BIGINT column `rank`. `order` must have no ties."""
    return running_totals(df, order, {"rank": "1"})


def top_ranked(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top k rows with their `rank`.

    Each task keeps only its own top k and the window sees k rows, so Spark's unpartitioned-window warning is harmless.
    """
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Order, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top k rows of each group, with their rank in `rank_col`.

    Spark applies a limit on `row_number` before the shuffle, so a hot group shuffles only k rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(f"{rank_col} <= {k}")
