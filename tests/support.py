"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from contextlib import contextmanager
from datetime import UTC, datetime
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from halfstar.queries.index import expand_sql
from halfstar.sources import scratch
from halfstar.sources.tables import (
    RATING_SCHEMA,
    SCHEMAS,
    create_small_table,
    table_path,
)

TOLERANCE = 1e-9

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def write_tables(folder, **tables):
    """Write every input table to `folder` as Parquet from lists of tuples; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        fields = [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in map(str.split, schema.split(", "))
        ]
        records = [
            dict(zip(dict(fields), row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)),
            table_path(str(folder), name),
        )
    return str(folder)


def create_ratings_df(spark, rows):
    """Create a ratings DataFrame from (user, item, rating) or (user, item, rating, ts) tuples."""
    return create_small_table(spark, [(*row, 0)[:4] for row in rows], RATING_SCHEMA)


def create_movies_df(spark, rows):
    return create_small_table(spark, rows, SCHEMAS["movies"])


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in `data_dir`, expanding any shared SQL fragments."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(expand_sql(sql)))


def collect_rows(table):
    """Collect a DataFrame or Arrow table as tuples, converting timezone-aware timestamps to naive UTC."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in arrow_table.columns))
    ]


def assert_same_rows(actual, expected, tolerance=TOLERANCE):
    """Assert that two tables or lists of tuples are equal as multisets, comparing floats within `tolerance`."""
    actual_rows, expected_rows = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            _values_match(a, b, tolerance) for a, b in zip(got, want)
        ), (got, want)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_bytes_written(spark):
    return _get_task_metrics(spark).totalShuffleWrite()


def input_bytes_read(spark):
    return _get_task_metrics(spark).totalInputBytes()


def lose_shuffle_output(spark):
    """Simulate executor loss by unregistering all shuffle map outputs."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@contextmanager
def losing_shuffles_in_every_step():
    """Simulate shuffle loss during every scratch table write.

    Writes half the partitions, unregisters the upstream shuffle outputs, then writes the other half.
    Yields a list that records the number of shuffles lost in each write.
    """
    original_store = scratch._store
    lost_shuffle_counts = []

    def store_with_shuffle_loss(spark, folder, table, compression=None):
        rdd = table._jdf.rdd()
        session = table.sparkSession
        rdd_backed_df = DataFrame(
            session._jsparkSession.createDataFrame(rdd, table._jdf.schema()), session
        )
        first_half_df = original_store(
            spark,
            folder,
            rdd_backed_df.filter("spark_partition_id() % 2 = 0"),
            compression,
        )
        shuffle_ids = set(_iter_shuffle_ids(rdd))
        for shuffle_id in shuffle_ids:
            spark._jsc.sc().env().mapOutputTracker().unregisterAllMapAndMergeOutput(
                shuffle_id
            )
        lost_shuffle_counts.append(len(shuffle_ids))
        path = first_half_df.inputFiles()[0].rsplit("/", 1)[0]
        rdd_backed_df.filter("spark_partition_id() % 2 = 1").write.parquet(
            path, "append", compression=compression
        )
        return spark.read.schema(table.schema).parquet(path)

    with patch.object(scratch, "_store", store_with_shuffle_loss):
        yield lost_shuffle_counts


def _iter_shuffle_ids(rdd):
    dependencies = rdd.dependencies()
    for dependency in map(dependencies.apply, range(dependencies.size())):
        if dependency.getClass().getSimpleName() == "ShuffleDependency":
            yield dependency.shuffleId()
        yield from _iter_shuffle_ids(dependency.rdd())


def _get_task_metrics(spark):
    sc = spark._jsc.sc()
    sc.listenerBus().waitUntilEmpty(60_000)
    return sc.statusStore().executorList(True).head()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row):
    exact = [repr(value) for value in row if not isinstance(value, float)]
    # The arbitrary offset moves rounding boundaries away from short decimals, which are common in results.
    rounded = [
        repr(round(value + 1.234567e-8, 7) + 0.0)
        for value in row
        if isinstance(value, float)
    ]
    return (
        exact,
        [value is None for value in row],
        rounded,
        [value for value in row if isinstance(value, float)],
    )


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=0, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
