"""Replay stored tables in their original input form, as text files or batches."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.sources.filesystem import fingerprint_paths
from halfstar.sources.tables import read_table, table_path
from halfstar.sources.text import write_lines
from halfstar.sources.versions import VersionedOutput

NUM_DELIVERIES = 3


def as_text_files(spark: SparkSession, data_dir: str, name: str, folder: str) -> str:
    """Export a table of lines as text files under `folder` and return their path. Rewrites only if the table changed."""
    version = VersionedOutput(spark, f"{folder}/{name}").ensure(
        fingerprint_paths(spark, table_path(data_dir, name)),
        lambda version: write_lines(
            read_table(spark, data_dir, name), f"{version.path}/text"
        ),
    )
    return f"{version.path}/text"


def split_into_deliveries(
    spark: SparkSession, data_dir: str, name: str, n_batches: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split a table into `n_batches` consecutive batches of roughly equal size, by row index within each file."""
    df = read_table(spark, data_dir, name)
    row_index = F.col("_metadata.row_index")
    probabilities = [i / n_batches for i in range(1, n_batches)]
    boundaries = df.select(row_index).approxQuantile(
        "row_index", probabilities, 0.01
    ) or [0] * len(probabilities)
    return [
        df.filter((row_index >= start) & (row_index < stop))
        for start, stop in pairwise([0, *boundaries, float("inf")])
    ]
