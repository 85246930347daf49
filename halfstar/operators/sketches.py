"""Approximate aggregations using fixed-size sketches, for queries whose exact results need a wide shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.stacking import union_with_label

# 2^14 registers give a relative standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
_MERGE_GROUPS = 256


def build_rater_sketches(facts: DataFrame) -> DataFrame:
    """Aggregate enriched ratings by `genres` and `year` to a count `n` and a mergeable HyperLogLog user `sketch`."""
    return facts.groupBy("genres", "year").agg(
        F.expr("count(*) AS n"),
        F.hll_sketch_agg("user_id", _HLL_LOG_REGISTERS).alias("sketch"),
    )


def estimate_distinct_raters(sketches: DataFrame) -> DataFrame:
    """Estimate `n_users` per genre string, by year and over `all_years`, from `build_rater_sketches` output."""
    merged = sketches.groupBy("genres").agg(
        F.expr("int(NULL) AS year"),
        F.expr("sum(n) AS n"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return union_with_label("all_years", {False: sketches, True: merged}).selectExpr(
        "genres", "all_years", "year", "n", "hll_sketch_estimate(sketch) AS n_users"
    )


def approx_quantiles(
    df: DataFrame,
    by: str,
    column: str,
    probabilities: Sequence[float],
    rank_error: float = 1e-4,
) -> DataFrame:
    """Return the group size `n` and a `quantile` per group and probability `p`, accurate to within `rank_error`."""
    estimates = F.percentile_approx(
        column, list(probabilities), math.ceil(1 / rank_error)
    )
    return (
        df.groupBy(by)
        .agg(F.expr("count(*) AS n"), estimates.alias("quantile"))
        .withColumn("p", F.lit(list(probabilities)))
        .selectExpr(by, "n", "inline(arrays_zip(p, quantile))")
    )


def heavy_hitters(df: DataFrame, key: str, inverse_share: int = 1000) -> DataFrame:
    """Find the keys with at least 1 / `inverse_share` of the `total` rows, with estimated counts `n`, in one pass.

    Counts are never underestimated, and are overestimated by less than half the threshold, so keys just
    below it may also be returned. Sketches are merged in two stages, so no task receives them all.
    """
    max_tracked = 10 * inverse_share
    partial_sketches = (
        df.withColumn("lane", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("lane")
        .agg(
            F.expr("count(*) AS total"),
            F.expr(f"approx_top_k_accumulate({key}, {max_tracked}) AS sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr("sum(total) AS total"),
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
    )
    return (
        merged.selectExpr(
            "total", f"inline(approx_top_k_estimate(sketch, {2 * inverse_share}))"
        )
        .filter(f"count >= total / {inverse_share}")
        .selectExpr(f"item AS {key}", "count AS n", "total")
    )
