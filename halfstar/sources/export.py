"""Export result tables in formats supported by charting tools and spreadsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Per-format options that ensure a lossless round trip for titles and genre strings.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def export_table(df: DataFrame, folder: str, file_format: str = "parquet") -> None:
    """Write a DataFrame to `folder`, which must not already exist."""
    df.write.format(file_format).options(**FORMAT_OPTIONS[file_format]).save(folder)


def read_export(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table written by `export_table`."""
    return (
        spark.read.format(file_format)
        .options(**FORMAT_OPTIONS[file_format])
        .schema(schema)
        .load(folder)
    )
