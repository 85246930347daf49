"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Writing a table here truncates its lineage, protects it from executor loss and gives it a known size, which
`operators.joins` checks before broadcasting. Only folders created by this module are ever deleted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.filesystem import resolve_hadoop_path

# Optional environment variable that sets the scratch folder for local-mode sessions without a checkpoint folder.
LOCAL_SCRATCH_ENV_VAR = "HALFSTAR_LOCAL_SCRATCH"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. In local mode, fall back to `LOCAL_SCRATCH_ENV_VAR`, then the warehouse folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return (
        checkpoint_dir
        or os.environ.get(LOCAL_SCRATCH_ENV_VAR)
        or spark.conf.get("spark.sql.warehouse.dir")
    ).rstrip("/")


def _get_run_folder(spark: SparkSession) -> str:
    """Get or create this application's subfolder of the checkpoint folder, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    checkpoint_dir = get_checkpoint_folder(spark)
    if (app_id, checkpoint_dir) not in _run_folders:
        folder = f"{checkpoint_dir}/halfstar-{uuid.uuid4().hex}"
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _run_folders[app_id, checkpoint_dir] = folder
    return _run_folders[app_id, checkpoint_dir]


def _get_current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _get_run_folder(spark)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new unique path in scratch space."""
    return f"{_get_current_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables created inside the block when it ends, rather than at application exit.

    Yields a function that works like `materialize` for results that must outlive the block.
    """
    parent_folder = _get_current_folder(spark)
    folder = new_scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield partial(_store, spark, parent_folder)
    finally:
        _scope_folder.reset(token)
        _delete_scratch_folder(spark, folder)


def make_iteration_materializer(
    spark: SparkSession,
) -> Callable[[DataFrame], DataFrame]:
    """Return a `materialize` variant for iterative jobs, where each call deletes the previous call's output."""
    parent_folder = new_scratch_path(spark, "steps")
    folders = []

    def materialize_step(table: DataFrame) -> DataFrame:
        folders.append(f"{parent_folder}/{uuid.uuid4().hex}")
        materialized = _store(spark, folders[-1], table)
        if len(folders) > 1:
            _delete_scratch_folder(spark, folders.pop(0))
        return materialized

    return materialize_step


def _delete_scratch_folder(spark: SparkSession, own_folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, own_folder)
    fs.delete(hadoop_path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query in the block, for jobs that materialize every result they reuse."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def materialize(
    table: DataFrame, reader: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write a table to scratch space and read it back, using the `reader` session if one is given."""
    spark = reader or table.sparkSession
    return _store(spark, _get_current_folder(spark), table, compression)


def _store(
    spark: SparkSession, folder: str, table: DataFrame, compression: str | None = None
) -> DataFrame:
    path = f"{folder}/table-{uuid.uuid4().hex}"
    writer = table.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, compression=compression)
    return spark.read.schema(table.schema).parquet(path)
