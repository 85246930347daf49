"""Schemas, row keys and column helpers for text corpus tables, each stored as `<folder>/<name>.parquet`."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a corpus table, unfiltered, using the schema of its Parquet files."""
    return spark.read.parquet(table_path(folder, name))


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that sorts by id and distinguishes different texts with the same id."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct, escaping special characters in their names."""
    return F.struct(*(F.col(f"`{name.replace('`', '``')}`") for name in df.columns))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row. Spark would otherwise recompute it inside array functions."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def to_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 (four bytes per code point), so substrings can be located without scanning from the start."""
    return F.encode(text, "UTF-32")


def fixed_width_substring(encoded: Column, start: Column, end: Column) -> Column:
    """Decode the code points in [`start`, `end`) from text encoded by `to_fixed_width`."""
    # The decoder strips one leading byte order mark, so prepend one to keep the substring intact.
    bom = F.lit("\ufeff".encode("utf-32-be"))
    substring_bytes = F.substring(
        encoded, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
    )
    return F.decode(F.concat(bom, substring_bytes), "UTF-32")
