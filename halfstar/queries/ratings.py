"""Row-level queries and a data quality audit for the rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_date, utc_year
from halfstar.functions.stars import is_valid_rating
from halfstar.operators.audits import quality_audit
from halfstar.operators.enrich import enrich
from halfstar.operators.joins import semi_join
from halfstar.sources.tables import read_valid_ratings, read_table


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the movie title, genres, timestamp and year to every history row, including invalid ones."""
    return enrich(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


def ratings_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues in the history that would silently distort a model."""
    return quality_audit(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid ratings as the (user, item, rating) triples of a sparse matrix."""
    return read_valid_ratings(spark, data_dir).select("user_id", "item_id", "rating")


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the UTC `day` and the `valid` and `whole_star` flags to every history row."""
    is_valid = F.coalesce(is_valid_rating(), F.lit(False))
    return read_table(spark, data_dir, "ratings").withColumns(
        {
            "day": utc_date(),
            "valid": is_valid,
            "whole_star": is_valid & (F.col("rating") == F.rint("rating")),
        }
    )


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a `rated_at` timestamp, converted from Unix epoch seconds, to every history row."""
    return read_table(spark, data_dir, "ratings").withColumn(
        "rated_at", F.timestamp_seconds("ts")
    )


def rating_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the UTC `year` to every history row."""
    return read_table(spark, data_dir, "ratings").withColumn("year", utc_year())


def center_on_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a `centered` column holding each valid rating minus the global mean."""
    ratings = read_valid_ratings(spark, data_dir)
    return ratings.withColumn(
        "centered", F.col("rating") - ratings.agg(F.avg("rating")).scalar()
    )


def filter_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid ratings of users with at least one score request."""
    return semi_join(
        read_valid_ratings(spark, data_dir),
        read_table(spark, data_dir, "score_requests"),
        "user_id",
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs of users with at least one valid rating."""
    return read_valid_ratings(spark, data_dir).select("user_id").distinct()
