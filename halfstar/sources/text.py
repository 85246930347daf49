"""Read, write and parse headerless `::`-delimited rating and movie files.

Quotes have no special meaning and a malformed line must never fail a job, so the files are read as plain
text and parsed with column expressions instead of the CSV reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.text import parse_number_or_null, split_fixed
from halfstar.sources.tables import RATING_COLUMNS

LINE_SCHEMA = "line STRING"

# File format: the separator, plus each field's regex pattern and Spark SQL type.
# The rating pattern matches exactly the values 0.5, 1, ..., 5.
SEPARATOR = "::"
FIELD_SPECS = {
    "user_id": ("[0-9]{1,18}", "bigint"),
    "item_id": ("[0-9]{1,18}", "bigint"),
    "rating": (r"0*(?:[0-4]\.50*|[1-5](?:\.0+)?)", "double"),
    "ts": ("[0-9]{1,10}", "bigint"),
}

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_ROW_IDS_PER_PARTITION = 1 << 33


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file, directory or glob, optionally compressed, into a single `line` column."""
    return spark.read.schema(LINE_SCHEMA).text(path)


def write_lines(lines: DataFrame, folder: str) -> None:
    """Append the `line` column to a directory as text files that round-trip through `read_lines`.

    Readers strip a byte order mark (BOM) at the start of a file, so a first line that begins with one
    is prefixed with an extra BOM.
    """
    line = F.col("line")
    is_first_line = F.monotonically_increasing_id() % _ROW_IDS_PER_PARTITION == 0
    bom_prefix = F.when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    lines.select(F.concat(bom_prefix, line)).write.mode("append").option(
        "maxRecordsPerFile", 0
    ).text(folder)


def parse_field(name: str, raw_value: Column) -> Column:
    """Parse the named field, returning null if it does not match its pattern (ignoring surrounding spaces)."""
    return parse_number_or_null(raw_value, *FIELD_SPECS[name]).alias(name)


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse `user::item::rating::time` lines, adding a `status` and typed fields that are null unless it is 'ok'.

    Any other status identifies the first failed check: 'field_count', 'bad_id', 'bad_rating' or 'bad_ts'.
    Supports both batch and streaming DataFrames.
    """
    split_df = lines.select("line", F.split("line", SEPARATOR).alias("fields"))
    fields = F.struct(
        F.size("fields").alias("n_fields"),
        *(
            parse_field(name, F.get("fields", index))
            for index, name in enumerate(RATING_COLUMNS)
        ),
    )
    # Filters are not pushed down through a generator, so filtering on status does not repeat the parsing.
    typed_df = split_df.select("line", F.inline(F.array(fields)))
    status = F.expr("""CASE WHEN n_fields != 4 THEN 'field_count'
                WHEN user_id IS NULL OR item_id IS NULL THEN 'bad_id'
                WHEN rating IS NULL THEN 'bad_rating'
                WHEN ts IS NULL THEN 'bad_ts'
                ELSE 'ok' END""")
    return typed_df.withColumn("status", status).selectExpr(
        "line",
        "status",
        *(f"if(status = 'ok', {name}, NULL) AS {name}" for name in RATING_COLUMNS),
    )


def select_valid_ratings(parsed_df: DataFrame) -> DataFrame:
    """Return the typed rating columns of the lines that parsed successfully."""
    return parsed_df.filter("status = 'ok'").select(*RATING_COLUMNS)


def bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected rating lines, with the rejection reason in `status`."""
    return parsed_df.filter("status != 'ok'").select("line", "status")


def parse_item_lines(lines: DataFrame) -> DataFrame:
    """Parse `item::title::genres` lines into an item ID (null if invalid) and the raw title and genres."""
    item_id, title, genres = split_fixed("line", SEPARATOR, 3)
    return lines.select(
        "line",
        parse_field("item_id", item_id),
        title.alias("title"),
        genres.alias("genres"),
    )
