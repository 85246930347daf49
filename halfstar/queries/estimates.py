"""Approximate aggregations based on sketches, each with a known error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_year
from halfstar.models.bias import BiasModel
from halfstar.operators import sketches
from halfstar.operators.enrich import enrich
from halfstar.operators.stacking import union_with_label
from halfstar.sources.tables import read_valid_ratings, read_table
from halfstar.sources.versions import VersionedOutput, resolve_output_folder


def approx_distinct_raters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct raters per genre string, by year and overall, from persisted mergeable sketches."""
    with VersionedOutput(
        spark, resolve_output_folder(spark, out_dir, "raters")
    ).publish() as version:
        facts = enrich(
            read_valid_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
        )
        version.write("sketches", sketches.build_rater_sketches(facts))
    return sketches.estimate_distinct_raters(version.read("sketches"))


def approx_support_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and other quantiles of the number of ratings per user and per movie."""
    ratings = read_valid_ratings(spark, data_dir)
    rating_counts = union_with_label(
        "side",
        {
            side: ratings.groupBy(f"{side}_id").count().select("count")
            for side in ("user", "item")
        },
    )
    estimates = sketches.approx_quantiles(
        rating_counts, "side", "count", (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
    )
    return estimates.selectExpr("side", "p", "n AS n_groups", "quantile")


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of absolute test error per year, which a single mean score hides."""
    scored_df = BiasModel.fit(read_valid_ratings(spark, data_dir)).residuals(
        read_valid_ratings(spark, data_dir, "test_ratings")
    )
    errors = scored_df.select(
        utc_year().alias("year"), F.abs("residual").alias("error")
    )
    estimates = sketches.approx_quantiles(errors, "year", "error", (0.5, 0.9, 0.99))
    return estimates.selectExpr("year", "p", "n AS n_scored", "quantile")


def approx_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that account for at least 0.1% of all ratings (heavy hitters), with estimated counts."""
    return sketches.heavy_hitters(
        read_valid_ratings(spark, data_dir).select("item_id"), "item_id"
    )
