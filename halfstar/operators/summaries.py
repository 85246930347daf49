"""Rating counts and means per user, movie, genre string or year.

A summary has the grouping keys, `n` (row count), `total` (sum of ratings) and `mean_rating`. Sums of half-star
ratings are exact in floating point, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import HIGH_SUPPORT_THRESHOLD
from halfstar.functions.dates import utc_year


def summarize(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ratings by the given keys, or globally if there are none."""
    return with_mean(
        ratings.groupBy(*keys).agg(
            F.expr("count(*) AS n"), F.expr("sum(rating) AS total")
        )
    )


def roll_up(summary: DataFrame, *keys: Column | str) -> DataFrame:
    """Re-aggregate a summary by coarser keys."""
    return with_mean(
        summary.groupBy(*keys).agg(
            F.expr("coalesce(sum(n), 0) AS n"), F.expr("sum(total) AS total")
        )
    )


def with_mean(totals: DataFrame) -> DataFrame:
    """Add `mean_rating`, computed from the `n` and `total` columns."""
    return totals.selectExpr("*", "try_divide(total, n) AS mean_rating")


def summarize_by_year(ratings: DataFrame) -> DataFrame:
    """Summarize ratings by UTC year. Ratings without a timestamp are grouped under a null year."""
    return summarize(ratings, utc_year().alias("year"))


def summarize_by_genres(item_summary: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up a per-movie summary by full genre string. Unknown movies fall into the null group.

    Joining one row per movie to the catalog, rather than the raw ratings, avoids key skew.
    """
    return roll_up(
        item_summary.join(catalog.select("item_id", "genres"), "item_id", "left"),
        "genres",
    )


def filter_by_support(
    summary: DataFrame, min_support: int = HIGH_SUPPORT_THRESHOLD, scope: str = "group"
) -> DataFrame:
    """Keep groups with at least `min_support` rows.

    With scope 'table', keep all groups if there are at least `min_support` of them, and none otherwise.
    """
    if scope not in ("group", "table"):
        raise ValueError(f"scope must be 'group' or 'table', not {scope!r}")
    support = F.col("n") if scope == "group" else summary.agg(F.count("*")).scalar()
    return summary.filter(support >= min_support)
