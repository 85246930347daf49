"""Data profiling queries: user activity, rating distributions and sparsity of the user-item matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators import graph, profiles
from halfstar.operators.histogram import histogram, mean_histograms
from halfstar.operators.ordering import rank_all
from halfstar.operators.stacking import union_with_label
from halfstar.operators.summaries import (
    summarize_by_genres,
    summarize_by_year,
    summarize,
    filter_by_support,
)
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import read_valid_ratings, read_table


def _summary(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return summarize(read_valid_ratings(spark, data_dir), *keys)


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and global mean rating."""
    return _summary(spark, data_dir).select("n", "mean_rating")


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each rating value, along with the global mean."""
    return profiles.rating_distribution(read_valid_ratings(spark, data_dir))


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean rating."""
    return _summary(spark, data_dir, "user_id").select("user_id", "mean_rating")


def group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history rows per movie, including rows without a valid rating."""
    return summarize(read_table(spark, data_dir, "ratings"), "item_id").select(
        "item_id", "n"
    )


def mean_of_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the per-user mean ratings, weighting all users equally regardless of rating count."""
    return group_mean(spark, data_dir).selectExpr(
        "count(*) AS n_users", "avg(mean_rating) AS mean_of_means"
    )


def median_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median number of ratings per user and per movie."""
    summaries = {
        side: _summary(spark, data_dir, f"{side}_id") for side in ("user", "item")
    }
    return union_with_label(
        "side",
        {
            side: summary.selectExpr("median(n) AS median_n")
            for side, summary in summaries.items()
        },
    )


def filter_min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users with at least 100 ratings and their mean ratings."""
    return filter_by_support(_summary(spark, data_dir, "user_id")).drop("total")


def rank_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all movies by unregularized mean rating."""
    return rank_all(
        _summary(spark, data_dir, "item_id").drop("total"),
        [F.desc("mean_rating"), "item_id"],
    )


def user_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating count, mean and spread, flagging users who always give the same rating."""
    return profiles.user_profiles(read_valid_ratings(spark, data_dir))


def user_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of per-user mean ratings, for all users and for those with at least 100 ratings."""
    return mean_histograms(materialize(_summary(spark, data_dir, "user_id")))


def item_effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the unregularized item effects."""
    return profiles.item_effect_histogram(
        materialize(_summary(spark, data_dir, "item_id"))
    )


def year_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the yearly mean ratings."""
    return histogram(
        materialize(summarize_by_year(read_valid_ratings(spark, data_dir))),
        "mean_rating",
    )


def user_activity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by rating count."""
    return profiles.activity_curve(_summary(spark, data_dir, "user_id"))


def item_popularity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all movies by rating count, with the cumulative share of ratings."""
    return profiles.popularity_curve(materialize(_summary(spark, data_dir, "item_id")))


def support_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rating counts per user, movie and genre string, and how skewed they are."""
    item_summary = materialize(_summary(spark, data_dir, "item_id"))
    genre_summary = summarize_by_genres(
        item_summary, read_table(spark, data_dir, "movies")
    )
    return profiles.support_summary(
        {
            "user": _summary(spark, data_dir, "user_id"),
            "item": item_summary,
            "genres": genre_summary,
        }
    )


def density_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density of the full user-item matrix, binned by user activity and movie popularity."""
    return profiles.density_by_support(read_valid_ratings(spark, data_dir))


def yearly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rating volume, new users, mean rating and whole-star usage by year."""
    return profiles.yearly_trend(read_valid_ratings(spark, data_dir))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie graph. Effects are not comparable across components."""
    return graph.connected_components(read_valid_ratings(spark, data_dir))


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the k-core of the rating graph, where each user has at least ten movies and each movie at least ten users."""
    return graph.k_core(read_valid_ratings(spark, data_dir))
