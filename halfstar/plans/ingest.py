"""Ingestion of raw text files into typed tables, with rejected lines quarantined in separate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.concurrency import run_concurrently
from halfstar.operators.enrich import enrich
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import RATING_COLUMNS
from halfstar.sources.text import (
    bad_lines,
    select_valid_ratings,
    parse_item_lines,
    parse_rating_lines,
    read_lines,
)
from halfstar.sources.versions import Version

FACT_COLUMNS = (*RATING_COLUMNS, "title", "genres", "year")


def ingest_rating_files(version: Version, path: str) -> DataFrame:
    """Parse the files once into the `lines` table, split it into `ratings` and `bad_lines`, and return `lines`."""
    parsed = version.write("lines", parse_rating_lines(read_lines(version.spark, path)))
    version.write_all(
        {"ratings": select_valid_ratings(parsed), "bad_lines": bad_lines(parsed)}
    )
    return parsed


def ingest_archive(version: Version, ratings_path: str, items_path: str) -> None:
    """Write `facts` (valid ratings enriched with title, genres and year) and the deduplicated movie `catalog`.

    Rejected lines go to `bad_rating_lines` and `ignored_item_lines`, with the reason in `status`.
    """
    spark = version.spark
    parsed_ratings = parse_rating_lines(read_lines(spark, ratings_path))
    items = parse_item_lines(read_lines(spark, items_path))
    min_line_per_item = (
        items.filter("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(F.min("line").alias("line"))
    )
    ratings, deduped_items = run_concurrently(
        spark,
        lambda: materialize(
            parsed_ratings.withColumn("line", F.expr("if(status = 'ok', NULL, line)"))
        ),
        lambda: materialize(parse_item_lines(min_line_per_item)),
    )
    version.write_all(
        {
            "facts": enrich(select_valid_ratings(ratings), deduped_items).select(
                *FACT_COLUMNS
            ),
            "catalog": deduped_items.drop("line"),
            "bad_rating_lines": bad_lines(ratings),
            "ignored_item_lines": _ignored_item_lines(items, deduped_items),
        }
    )


def _ignored_item_lines(items: DataFrame, deduped_items: DataFrame) -> DataFrame:
    """Return movie lines excluded from the catalog, with the reason (`status`) and the number of `copies` dropped."""
    line_counts = items.groupBy("line", "item_id").count()
    return (
        lookup(
            line_counts,
            deduped_items.selectExpr("item_id", "line AS chosen"),
            "item_id",
        )
        .selectExpr(
            "line",
            """CASE WHEN item_id IS NULL THEN 'bad_id'
                    WHEN line = chosen THEN 'repeated_line'
                    ELSE 'repeated_id' END AS status""",
            "count - int(line <=> chosen) AS copies",
        )
        .filter("copies > 0")
    )
