"""Enrichment of ratings with catalog metadata and date columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_year
from halfstar.functions.text import split_genres
from halfstar.operators.joins import lookup, semi_join
from halfstar.operators.skew import fits_broadcast
from halfstar.sources.scratch import materialize


def enrich(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `title`, `genres`, `in_catalog`, `rated_at` and `year`, keeping ratings of movies not in the catalog."""
    item_metadata = catalog.selectExpr(
        "item_id", "title", "genres", "true AS in_catalog"
    )
    return lookup(ratings, item_metadata, "item_id").select(
        *ratings.columns,
        "title",
        "genres",
        F.expr("in_catalog IS NOT NULL AS in_catalog"),
        F.timestamp_seconds("ts").alias("rated_at"),
        utc_year().alias("year"),
    )


def with_titles(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `title` to a small DataFrame of movies. A large catalog is semi-joined first to avoid shuffling it."""
    titles = catalog.select("item_id", "title")
    if not fits_broadcast(titles):
        items = materialize(items)
        titles = semi_join(titles, items, "item_id")
    return items.join(titles, "item_id", "left")


def genre_lists(catalog: DataFrame) -> DataFrame:
    """Return each movie's genres as a sorted array: `item_id`, `genre_list`."""
    return catalog.select("item_id", split_genres().alias("genre_list"))


def genre_vocabulary(item_genres: DataFrame) -> DataFrame:
    """Return a single row with the sorted array of distinct genres in the `genre_list` column."""
    genres = item_genres.select(F.explode("genre_list").alias("genre")).distinct()
    return genres.agg(F.expr("sort_array(collect_list(genre)) AS vocabulary"))


def genre_indicators(catalog: DataFrame) -> DataFrame:
    """Return each movie's `genre_list` and `flags`, its multi-hot encoding over all genres in the catalog."""
    item_genres = genre_lists(catalog)
    return item_genres.withColumn(
        "vocabulary", genre_vocabulary(item_genres).scalar()
    ).selectExpr(
        "item_id",
        "genre_list",
        "transform(vocabulary, genre -> int(array_contains(genre_list, genre))) AS flags",
    )
