"""Read and write bucketed Parquet tables, which can be joined on the bucket columns without a shuffle.

Spark only gets bucketing metadata from the catalog. The tables here are registered just long enough to plan
the read or write, and are external, so dropping them does not delete any files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.stacking import union_all
from halfstar.sources.filesystem import qualify_path

# Spark's limit on buckets per table. Key sets larger than this are assumed to hit every bucket.
MAX_BUCKETS = 100_000

# Parquet options that let a point lookup read one small page per column and no dictionary.
POINT_LOOKUP_OPTIONS = {
    "parquet.page.row.count.limit": "1024",
    "parquet.enable.dictionary": "false",
}

# For small key sets, split the buckets across several scans so that each filters only on its own key ranges.
_MAX_SCANS = 12
_MAX_RANGES = 32


def write_bucketed(
    rows: DataFrame, path: str, columns: Sequence[str], buckets: int, **options: str
) -> None:
    """Write a bucketed table to a new folder without a shuffle. Each task writes one sorted file per non-empty bucket."""
    writer = rows.write.options(**options).bucketBy(buckets, *columns).sortBy(*columns)
    with _temp_table_name(rows.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=qualify_path(rows.sparkSession, path)
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: str, columns: Sequence[str], buckets: int
) -> DataFrame:
    """Read a folder written by `write_bucketed`. The bucket columns and bucket count must match the write."""
    with _temp_table_name(spark) as table_name:
        location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        bucket_spec = f"CLUSTERED BY ({', '.join(columns)}) INTO {buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name)


def build_key_filter(keys: DataFrame) -> Callable[[DataFrame, int], DataFrame]:
    """Build a pruning filter for scans bucketed by the integer columns of `keys`, with any bucket count.

    The filter keeps every row with a matching key, and may keep others. It opens only the files in the keys'
    buckets and reads only the pages that overlap a few ranges of the first key column.
    """
    first_column = keys.columns[0]
    hashed_keys = (
        keys.select(first_column, F.hash(*keys.columns))
        .distinct()
        .limit(MAX_BUCKETS + 1)
        .toArrow()
    )
    values, hashes = (column.to_numpy() for column in hashed_keys.columns)

    def prune_scan(scan: DataFrame, buckets: int) -> DataFrame:
        if not 0 < len(hashed_keys) <= MAX_BUCKETS:
            return scan if len(hashed_keys) else scan.limit(0)
        bucket_ids, scans = hashes % buckets, []
        n_scans = _MAX_SCANS if len(hashed_keys) <= _MAX_SCANS * _MAX_RANGES else 1
        for scan_buckets in filter(len, np.array_split(np.unique(bucket_ids), n_scans)):
            bucket_predicate = f"int(regexp_extract(_metadata.file_name, '_([0-9]+)[.]')) IN ({', '.join(map(str, scan_buckets))})"
            scans.append(
                scan.filter(bucket_predicate).filter(
                    _build_range_predicate(
                        first_column,
                        np.unique(values[np.isin(bucket_ids, scan_buckets)]),
                    )
                )
            )
        return union_all(scans)

    return prune_scan


def _build_range_predicate(column: str, values: np.ndarray) -> str:
    """Build a SQL predicate covering the sorted `values` with up to `_MAX_RANGES` ranges, split at the widest gaps."""
    gap_indices = np.sort(np.argsort(-np.diff(values.astype(float)))[: _MAX_RANGES - 1])
    return " OR ".join(
        f"{column} >= {chunk[0]} AND {column} <= {chunk[-1]}"
        for chunk in np.split(values, gap_indices + 1)
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"halfstar_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
