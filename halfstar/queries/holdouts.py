"""Create, filter and audit holdout sets, and sample users and movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import audits, holdout, joins, sampling
from halfstar.operators.stacking import union_all
from halfstar.sources.tables import (
    HOLDOUT_TABLES,
    RATING_COLUMNS,
    read_valid_ratings,
    read_table,
)


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag as `held` a reproducible 10% random sample of the ratings in each `stratum` of rating values."""
    return holdout.mark_stratified_sample(
        read_valid_ratings(spark, data_dir)
    ).withColumnRenamed("drawn", "held")


def partition_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rating's `part` as 'held' if it is in the stratified holdout sample, and 'kept' otherwise."""
    flagged_df = holdout.mark_stratified_sample(read_valid_ratings(spark, data_dir))
    return flagged_df.selectExpr("if(drawn, 'held', 'kept') AS part", *RATING_COLUMNS)


def warm_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings into 'dev' and 'validation', moving sampled rows with an unseen user or item back to 'dev'."""
    return holdout.warm_holdout(read_valid_ratings(spark, data_dir))


def keep_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test ratings that a model can score: those whose user and item both appear in the training data."""
    return joins.keep_known_keys(
        read_valid_ratings(spark, data_dir, "test_ratings"),
        read_valid_ratings(spark, data_dir),
    )


def rows_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of `ratings`, valid or not, that appear in neither holdout set."""
    holdout_df = union_all(
        read_table(spark, data_dir, table) for table in HOLDOUT_TABLES.values()
    )
    return joins.rows_not_in(read_table(spark, data_dir, "ratings"), holdout_df)


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the development set: the union of the training and test ratings, without deduplication."""
    return union_all(
        read_valid_ratings(spark, data_dir, table)
        for table in ("ratings", "test_ratings")
    )


def holdout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check both holdout sets against the training data for unseen keys, leakage and rating distribution shift."""
    holdout_sets = {
        name: read_valid_ratings(spark, data_dir, table)
        for name, table in HOLDOUT_TABLES.items()
    }
    return audits.holdout_audit(read_valid_ratings(spark, data_dir), holdout_sets)


def sample_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of 100 users, regardless of how many ratings each has."""
    return sampling.sample_keys(read_valid_ratings(spark, data_dir), "user_id")


def sample_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete rating histories of 100 sampled users."""
    return joins.semi_join(
        read_valid_ratings(spark, data_dir), sample_keys(spark, data_dir), "user_id"
    )


def sample_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of 100 movies from those rated by 100 sampled users."""
    return sampling.sample_keys(sample_user_ratings(spark, data_dir), "item_id")


def presence_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the ratings of 100 sampled users into a wide user-item presence matrix."""
    return sampling.presence_pivot(read_valid_ratings(spark, data_dir))


def sparsity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the sparsity of the ratings with a grid of 100 sampled users by 100 of the movies they rated."""
    return sampling.sparsity_grid(read_valid_ratings(spark, data_dir))
