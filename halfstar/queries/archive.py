"""Queries over the raw text archive: the tables `rating_lines` and `movie_lines`, one row per line."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.concurrency import run_concurrently
from halfstar.functions import text
from halfstar.plans.ingest import ingest_rating_files
from halfstar.plans.study import StudyPipeline
from halfstar.sources.replay import as_text_files
from halfstar.sources.tables import RATING_COLUMNS, read_table
from halfstar.sources.text import SEPARATOR, parse_item_lines, read_lines, parse_field
from halfstar.sources.versions import VersionedOutput, resolve_output_folder


def _create_pipeline(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> StudyPipeline:
    folder = resolve_output_folder(spark, out_dir, "study")
    export_tasks = (
        partial(as_text_files, spark, data_dir, name, folder)
        for name in ("rating_lines", "movie_lines")
    )
    return StudyPipeline(spark, *run_concurrently(spark, *export_tasks), folder)


def run_rating_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline, from text files to scores for eight models, resuming any partial run in `out_dir`."""
    return _create_pipeline(spark, data_dir, out_dir).run()


def ingest_rating_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest valid rating lines, enriched with movie title, genres and rating year, and quarantine invalid lines."""
    return _create_pipeline(spark, data_dir, out_dir).archive.read("facts")


def three_way_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the archive as train, test and validation sets, and return each rating with its `split`."""
    return (
        _create_pipeline(spark, data_dir, out_dir)
        .split.read("sets")
        .select(*RATING_COLUMNS, "split")
    )


def profile_training_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the archive's training set, write the table for each figure, and return the summary statistics."""
    return _create_pipeline(spark, data_dir, out_dir).profile.read("headline")


def read_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the rating files, write valid and invalid lines separately, and return every line with its status."""
    folder = resolve_output_folder(spark, out_dir, "ratings")
    files = as_text_files(spark, data_dir, "rating_lines", folder)
    with VersionedOutput(spark, f"{folder}/parsed").publish() as version:
        lines = ingest_rating_files(version, files)
    return lines


def read_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the movie files into ID, title and genres, one row per line."""
    files = as_text_files(
        spark, data_dir, "movie_lines", resolve_output_folder(spark, out_dir, "items")
    )
    return parse_item_lines(read_lines(spark, files)).drop("line")


def replace_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert rating lines to tab-delimited, for tools that only support single-character delimiters."""
    lines = read_table(spark, data_dir, "rating_lines")
    return lines.select(F.replace("line", F.lit(SEPARATOR), F.lit("\t")).alias("line"))


def split_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each movie line into three raw string fields, leaving the ID uncast."""
    lines = read_table(spark, data_dir, "movie_lines")
    return lines.select(*text.split_fixed("line", SEPARATOR, 3)).toDF(
        "item_id", "title", "genres"
    )


def name_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each rating line into four raw string fields and assign column names by position."""
    lines = read_table(spark, data_dir, "rating_lines")
    return lines.select(*text.split_fixed("line", SEPARATOR, 4)).toDF(*RATING_COLUMNS)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each rating field to a number, or null if unparseable, to show what is recoverable from invalid lines."""
    return name_columns(spark, data_dir).select(
        *(parse_field(name, F.col(name)) for name in RATING_COLUMNS)
    )
