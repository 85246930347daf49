"""Replay recorded data as file streams, for backfills and for testing streaming jobs before deployment."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.concurrency import run_concurrently
from halfstar.sources.filesystem import iter_matching_names, move
from halfstar.sources.replay import split_into_deliveries
from halfstar.sources.tables import SCHEMAS, fingerprint_tables
from halfstar.sources.text import LINE_SCHEMA, write_lines
from halfstar.sources.versions import VersionedOutput, Version
from halfstar.streaming.job import read_file_stream

_DELIVERY_PREFIX = "delivery-"


def replay_as_streams(
    spark: SparkSession, data_dir: str, folder: str, *tables: str
) -> Iterator[list[DataFrame]]:
    """Replay tables into inbox directories under `folder`, yielding one stream per table after each delivery.

    Deliveries are staged up front and each is moved into its inbox as a whole, so an interrupted replay resumes
    with the remaining deliveries and never sends one twice. Raises `ChangedInputError` if the source tables have
    changed since the replay began. Tables of raw lines are delivered as text files.
    """
    formats = {
        table: "text" if SCHEMAS[table] == LINE_SCHEMA else "parquet"
        for table in tables
    }
    writers = {"text": write_lines, "parquet": lambda df, path: df.write.parquet(path)}

    def stage_deliveries(version: Version) -> None:
        write_tasks = [
            partial(
                writers[formats[table]],
                df,
                f"{version.path}/{table}/{_DELIVERY_PREFIX}{index}",
            )
            for table in tables
            for index, df in enumerate(split_into_deliveries(spark, data_dir, table))
        ]
        run_concurrently(spark, *write_tasks)

    def read_streams() -> list[DataFrame]:
        return [
            read_file_stream(spark, f"{folder}/inbox/{table}/*", table, formats[table])
            for table in tables
        ]

    outbox = (
        VersionedOutput(spark, f"{folder}/outbox")
        .ensure_once(fingerprint_tables(spark, data_dir, *tables), stage_deliveries)
        .path
    )
    pending = {
        table: set(iter_matching_names(spark, f"{outbox}/{table}/{_DELIVERY_PREFIX}*"))
        for table in tables
    }
    delivery_names = sorted(set().union(*pending.values()))
    for name in delivery_names:
        for table in tables:
            if name in pending[table]:
                move(
                    spark, f"{outbox}/{table}/{name}", f"{folder}/inbox/{table}/{name}"
                )
        yield read_streams()
    if not delivery_names:
        # The job may have been interrupted while processing the last delivery.
        yield read_streams()
