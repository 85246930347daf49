"""Deduplication of movies listed under several ids, with their ratings remapped to a canonical id."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import PENALTY
from halfstar.models.bias import ItemTotals
from halfstar.operators.joins import lookup
from halfstar.operators.stacking import union_with_label
from halfstar.sources.scratch import materialize
from halfstar.sources.versions import Version

# Only titles that end in a year are specific enough to match on.
_TITLE_YEAR_PATTERN = r"(?s).\([0-9]{4}\)\z"


class RatingsMismatchError(RuntimeError):
    """Raised when the merged ratings do not reconcile with the original ratings."""


def canonical_ids(catalog: DataFrame) -> DataFrame:
    """Map each `item_id` to its movie's smallest id (`canonical_id`) and number of catalog entries (`n_listings`).

    Titles are compared after Unicode NFKC normalization, lowercasing and removing spaces. Accents and punctuation
    are significant. Null titles and titles without a year never match another title.
    """

    def normalize_titles(titles: pa.Array) -> pa.Array:
        return pa.array(
            [
                unicodedata.normalize("NFKC", title or "").lower()
                for title in titles.to_pylist()
            ],
            "string",
        )

    match_key = F.replace(F.arrow_udf(normalize_titles, "string")("title"), F.lit(" "))
    keyed = materialize(catalog.select("item_id", match_key.alias("key")))
    groups = keyed.filter(keyed.key.rlike(_TITLE_YEAR_PATTERN)).groupBy("key")
    duplicates = materialize(
        groups.agg(F.min("item_id").alias("first"), F.count("*").alias("n")).filter(
            "n > 1"
        )
    )
    return lookup(keyed, duplicates, "key", from_files=True).selectExpr(
        "item_id",
        "coalesce(first, item_id) AS canonical_id",
        "coalesce(n, 1) AS n_listings",
    )


def write_merged_movies(
    version: Version, catalog: DataFrame, ratings: DataFrame
) -> None:
    """Write the id `mapping`, the deduplicated `movies`, and all `ratings` remapped to canonical ids.

    Invalid ratings are remapped too, and ratings of unknown movies keep their id. The merge is idempotent.
    """
    mapping = version.write("mapping", canonical_ids(catalog))
    duplicate_ids = materialize(
        mapping.filter("item_id != canonical_id").select("item_id", "canonical_id")
    )
    remapped = lookup(ratings, duplicate_ids, "item_id").withColumn(
        "item_id", F.coalesce("canonical_id", "item_id")
    )
    version.write_all(
        {
            "movies": catalog.join(duplicate_ids, "item_id", "anti"),
            "ratings": remapped.select(*ratings.columns),
        }
    )
    check_ratings_preserved(ratings, version.read("ratings"))


def check_ratings_preserved(original: DataFrame, merged: DataFrame) -> None:
    """Raise unless both DataFrames have the same row count and the same checksum over all columns except `item_id`."""
    row_hash = F.xxhash64(*original.drop("item_id").columns).cast("decimal(20, 0)")
    signed = union_with_label("sign", {1: original, -1: merged})
    if any(signed.agg(F.sum("sign"), F.sum(F.col("sign") * row_hash)).first()):
        raise RatingsMismatchError(
            "merging movies has lost, multiplied or changed ratings"
        )


def merged_item_effects(
    mapping: DataFrame, totals: ItemTotals, penalty: float = PENALTY
) -> DataFrame:
    """Add each id's rating count `n` and `effect` to the mapping, plus its movie's `merged_n` and `merged_effect`."""
    item_stats = materialize(mapping.join(totals.excess(), "item_id", "left"))
    agg_exprs = F.sum("item_n").alias("merged_n"), F.sum("item_excess").alias(
        "merged_excess"
    )
    return lookup(
        item_stats,
        item_stats.groupBy("canonical_id").agg(*agg_exprs),
        "canonical_id",
        from_files=True,
    ).selectExpr(
        *mapping.columns,
        "coalesce(item_n, 0) AS n",
        "coalesce(merged_n, 0) AS merged_n",
        f"item_excess / (item_n + {penalty}D) AS effect",
        f"merged_excess / (merged_n + {penalty}D) AS merged_effect",
    )
