"""Schemas and readers for the rating service's tables, each stored as `<folder>/<name>.parquet`."""

from __future__ import annotations

import time
from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.functions.stars import is_valid_rating
from halfstar.sources.filesystem import fingerprint_paths, resolve_hadoop_path

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")
USER_ITEM_KEY = ("user_id", "item_id")
RATING_SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT"

SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "test_ratings": RATING_SCHEMA,
    "validation_ratings": RATING_SCHEMA,
    "movies": "item_id BIGINT, title STRING, genres STRING",
    "rating_feed": f"event_id BIGINT, {RATING_SCHEMA}, received_at TIMESTAMP",
    "score_requests": "request_id BIGINT, user_id BIGINT, item_id BIGINT, ts BIGINT",
    "rating_lines": "line STRING",
    "movie_lines": "line STRING",
}
HOLDOUT_TABLES = {"test": "test_ratings", "validation": "validation_ratings"}


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of the table `name`."""
    return f"{folder}/{name}.parquet"


def fingerprint_tables(spark: SparkSession, folder: str, *names: str) -> str:
    """Return a fingerprint that changes whenever any of the named tables changes."""
    return fingerprint_paths(spark, *(table_path(folder, name) for name in names))


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet table with the column names and types in `schema`.

    `column_mapping` maps schema names to source column names where they differ, e.g. {"user_id": "userId"}.
    Raises `MissingColumnError` if the files lack a column, which Spark would otherwise read as nulls.
    """
    column_types = dict(field.split() for field in schema.split(", "))
    source_names = {
        name: (column_mapping or {}).get(name, name) for name in column_types
    }
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    changed_at = (
        fs.getFileStatus(hadoop_path).getModificationTime()
        if fs.exists(hadoop_path)
        else time.time_ns()
    )
    file_columns = _read_column_names(spark, path, changed_at)
    if missing := [
        column
        for column in source_names.values()
        if column.lower() not in map(str.lower, file_columns)
    ]:
        raise MissingColumnError(
            f"{path} has no column {', '.join(missing)}; it has {', '.join(file_columns)}"
        )
    reader = spark.read.schema(
        ", ".join(
            f"`{source_names[name]}` {data_type}"
            for name, data_type in column_types.items()
        )
    )
    return (
        reader.parquet(path).toDF(*column_types)
        if column_mapping
        else reader.parquet(path)
    )


@lru_cache(maxsize=256)
def _read_column_names(
    spark: SparkSession, path: str, changed_at: int
) -> tuple[str, ...]:
    """Return a table's column names. Schema inference runs a Spark job, so they are cached until the table changes."""
    return tuple(spark.read.parquet(path).columns)


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table with its declared schema. See `read_parquet` for `column_mapping`."""
    return read_parquet(spark, table_path(folder, name), SCHEMAS[name], column_mapping)


def read_valid_ratings(
    spark: SparkSession, folder: str, name: str = "ratings"
) -> DataFrame:
    """Read the rows of a rating table that have a valid rating, without deduplicating."""
    return read_table(spark, folder, name).where(is_valid_rating())


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has a known size and can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)
