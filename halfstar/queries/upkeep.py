"""Data maintenance queries: user erasure and movie deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.bias import ItemTotals
from halfstar.plans.erasure import TABLES, RatingStore
from halfstar.plans.merge_movies import merged_item_effects, write_merged_movies
from halfstar.sources.tables import read_valid_ratings, read_table
from halfstar.sources.versions import VersionedOutput, resolve_output_folder


def erase_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    users: DataFrame | None = None,
) -> DataFrame:
    """Store the rating tables and model, erase `users` (default: all with a score request) and return a summary."""
    store = RatingStore(spark, resolve_output_folder(spark, out_dir, "store"))
    catalog = read_table(spark, data_dir, "movies")
    store.load({name: read_table(spark, data_dir, name) for name in TABLES}, catalog)
    store.erase(
        read_table(spark, data_dir, "score_requests") if users is None else users,
        catalog,
    )
    return store.summary()


def merge_duplicate_movies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the catalog and ratings with one canonical ID per movie and report how merging changes each item effect."""
    with VersionedOutput(
        spark, resolve_output_folder(spark, out_dir, "merged_movies")
    ).publish() as version:
        write_merged_movies(
            version,
            read_table(spark, data_dir, "movies"),
            read_table(spark, data_dir, "ratings"),
        )
    return merged_item_effects(
        version.read("mapping"), ItemTotals.of(read_valid_ratings(spark, data_dir))
    )
