"""Histograms with right-closed bins centred on multiples of their width."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import NUM_BINS, HIGH_SUPPORT_THRESHOLD
from halfstar.operators.stacking import union_with_label
from halfstar.operators.summaries import filter_by_support

# The bin width used when all values are equal, and the tolerance that keeps a value on an edge in the lower bin.
DEFAULT_BIN_WIDTH = 0.1
BIN_EDGE_TOLERANCE = 1e-8


def histogram(df: DataFrame, column: str, bins: int = NUM_BINS) -> DataFrame:
    """Return the non-empty bins (`bin`, `lower`, `upper`, `n`) of a column's non-null values. Scans `df` twice."""
    if bins < 2:
        raise ValueError("a histogram needs at least two bins")
    non_null = df.select(F.col(column).alias("value")).dropna()
    width = non_null.selectExpr(
        f"coalesce(nullif(max(value) - min(value), 0) / {bins - 1}, {DEFAULT_BIN_WIDTH}D)"
    )
    return (
        non_null.withColumn("width", width.scalar())
        .groupBy(
            "width",
            F.expr(f"ceil(value / width - 0.5D - {BIN_EDGE_TOLERANCE}D) AS bin"),
        )
        .agg(F.expr("count(*) AS n"))
        .selectExpr(
            "bin", "(bin - 0.5D) * width AS lower", "(bin + 0.5D) * width AS upper", "n"
        )
    )


def mean_histograms(
    summary: DataFrame,
    min_supports: Sequence[int] = (1, HIGH_SUPPORT_THRESHOLD),
    bins: int = NUM_BINS,
) -> DataFrame:
    """Return one histogram of the groups' mean ratings per `min_support`, each with its own bin width."""
    histograms = {
        support: histogram(filter_by_support(summary, support), "mean_rating", bins)
        for support in min_supports
    }
    return union_with_label("min_support", histograms)
