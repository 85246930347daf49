"""Data quality and leakage checks to run before training. They use aggregations instead of row-level joins."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_year
from halfstar.functions.stars import is_valid_rating
from halfstar.operators.stacking import union_with_label
from halfstar.sources.tables import USER_ITEM_KEY, RATING_COLUMNS, create_small_table

# Maps each holdout audit metric to its grouping key and a predicate on the training row count for that key.
_OVERLAP_CHECKS = {
    "n_new_user": (("user_id",), "fitted = 0"),
    "n_new_item": (("item_id",), "fitted = 0"),
    "n_new_year": (("year",), "fitted = 0"),
    "n_seen_pair": (USER_ITEM_KEY, "fitted > 0"),
    "n_leaked": (RATING_COLUMNS, "fitted > 0"),
}


def quality_audit(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the count `n` and `share` of unfiltered rating rows with each data quality issue (`finding`)."""
    distinct_rows = ratings.groupBy(*RATING_COLUMNS).agg(F.expr("count(*) AS copies"))
    pair_stats = distinct_rows.groupBy(*USER_ITEM_KEY).agg(
        F.expr("sum(copies) AS n"),
        F.expr("count(*) AS n_distinct"),
        F.expr("sum(if(rating IS NULL, copies, 0)) AS null_rating"),
        F.sum(F.when(~is_valid_rating(), F.col("copies"))).alias("invalid_rating"),
        F.expr("sum(if(ts IS NULL, copies, 0)) AS null_ts"),
        F.expr("min(rating) != max(rating) AS conflicting"),
    )
    item_counts = (
        ratings.groupBy("item_id")
        .count()
        .join(catalog.selectExpr("item_id", "1 AS listed"), "item_id", "left")
    )
    totals = pair_stats.selectExpr(
        "sum(n) AS all_rows",
        "sum(null_rating) AS null_rating",
        "sum(invalid_rating) AS invalid_rating",
        "sum(null_ts) AS null_ts",
        "sum(n - n_distinct) AS repeated_row",
        "sum(n - 1) AS repeated_pair",
        "sum(if(conflicting, n, 0)) AS conflicting_pair",
    ).withColumn(
        "unknown_item",
        item_counts.selectExpr("sum(if(listed IS NULL, count, 0))").scalar(),
    )
    findings = totals.fillna(0).unpivot("all_rows", None, "finding", "n")
    return findings.selectExpr("finding", "n", "try_divide(n, all_rows) AS share")


def holdout_audit(train: DataFrame, holdouts: Mapping[str, DataFrame]) -> DataFrame:
    """Report cold-start rows, leakage from training and rating distribution shift for each named `holdout`.

    `distance` is the total variation distance between the holdout and training rating distributions.
    """
    holdout_indices = range(len(holdouts))
    combined = union_with_label(
        "source", {-1: train, **dict(enumerate(holdouts.values()))}
    ).withColumn("year", utc_year())

    def count_by(*keys: str) -> DataFrame:
        """Count training (`fitted`) and holdout (`held`) rows per key and holdout (`source`)."""
        count_exprs = ", ".join(
            f"count_if(source = {index})" for index in holdout_indices
        )
        counts = combined.groupBy(*keys).agg(
            F.expr("count_if(source < 0) AS fitted"),
            F.expr(f"array({count_exprs}) AS sets"),
        )
        return counts.selectExpr("fitted", "posexplode(sets) AS (source, held)")

    overlaps = {
        name: count_by(*keys).filter(f"held > 0 AND {predicate}")
        for name, (keys, predicate) in _OVERLAP_CHECKS.items()
    }
    counts = (
        union_with_label("figure", overlaps)
        .groupBy("source")
        .pivot("figure", list(_OVERLAP_CHECKS))
        .sum("held")
    )
    return (
        create_small_table(
            train.sparkSession, enumerate(holdouts), "source INT, holdout STRING"
        )
        .join(_total_variation_distances(count_by("rating")), "source", "left")
        .join(counts, "source", "left")
        .fillna(0, ["n", *_OVERLAP_CHECKS])
        .select("holdout", "n", *_OVERLAP_CHECKS, "distance")
    )


def _total_variation_distances(rating_counts: DataFrame) -> DataFrame:
    """Compute each holdout's row count `n` and `distance` from its counts per rating value (at most ten rows)."""
    holdout_share, train_share = (
        f"try_divide({column}, sum({column}) OVER (PARTITION BY source))"
        for column in ("held", "fitted")
    )
    differences = rating_counts.withColumn(
        "gap", F.expr(f"abs({holdout_share} - {train_share})")
    )
    return differences.groupBy("source").agg(
        F.expr("sum(held) AS n"), F.expr("sum(gap) / 2 AS distance")
    )
