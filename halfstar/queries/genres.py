"""Genre statistics. A genre string such as 'Caper|Saga' is one category, made up of individual genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators import enrich, profiles
from halfstar.operators.histogram import mean_histograms
from halfstar.operators.summaries import summarize_by_genres, summarize
from halfstar.sources.export import export_table, read_export
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import read_valid_ratings, read_table
from halfstar.sources.versions import resolve_output_folder


def _genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    item_summary = summarize(read_valid_ratings(spark, data_dir), "item_id")
    return summarize_by_genres(
        item_summary, read_table(spark, data_dir, "movies")
    ).drop("total")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings per genre string."""
    return _genre_summary(spark, data_dir).select("genres", "n")


def sort_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre strings sorted by mean rating in descending order."""
    return _genre_summary(spark, data_dir).orderBy(
        F.desc("mean_rating"), F.asc_nulls_last("genres")
    )


def write_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the count and mean rating of each genre string as CSV, and read the exported data back."""
    summary_df = _genre_summary(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "export")
    export_table(summary_df, folder, "csv")
    return read_export(spark, folder, summary_df.schema, "csv")


def most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten genre strings with the most ratings."""
    return profiles.most_rated(_genre_summary(spark, data_dir))


def least_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten genre strings with the fewest ratings."""
    return profiles.least_rated(_genre_summary(spark, data_dir))


def genre_popularity_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten genre strings by rating count in one table."""
    return profiles.genre_popularity_extremes(_genre_summary(spark, data_dir))


def genre_rating_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all genre strings by mean rating."""
    return profiles.genre_rating_curve(_genre_summary(spark, data_dir))


def genre_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of mean rating per genre string, for all strings and for those with at least 100 ratings."""
    return mean_histograms(materialize(_genre_summary(spark, data_dir)))


def genre_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode each movie's genre string, with a 0/1 indicator per individual genre in the catalog."""
    return enrich.genre_indicators(read_table(spark, data_dir, "movies"))


def single_genre_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, rater count and mean rating per individual genre, by year and overall."""
    return profiles.single_genre_year_totals(
        read_valid_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )
