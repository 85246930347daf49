"""Data skew handling: detect hot keys and salt their rows across several tasks."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.sketches import heavy_hitters
from halfstar.sources.tables import create_small_table

# A slice is an equal share of the rows, with a few slices per shuffle partition. A key is hot if it fills a slice,
# so there are never many more hot keys than slices. Adaptive query execution handles any smaller skew.
SLICES_PER_PARTITION = 4
MAX_SLICES = 10_000

# Narrow rows take about ten bytes in a file or a shuffle, and over a hundred in a task that groups or sorts them.
ROWS_PER_TASK = 1 << 20
_STORED_ROW_BYTES = 16
_TASK_SIZES = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether Spark's size estimate (the file size, for a stored table) is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def bounded_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily cap partition sizes and scale shuffle partitions with `n_rows` to keep task sizes bounded."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        name: min(parse_bytes(spark.conf.get(name)), ROWS_PER_TASK * _STORED_ROW_BYTES)
        for name in _TASK_SIZES
    }
    settings["spark.sql.shuffle.partitions"] = max(
        shuffle_partitions(spark), math.ceil(n_rows / ROWS_PER_TASK)
    )
    with session_settings(spark, settings):
        yield


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def deterministic_salt(rows: DataFrame, from_files: bool = False) -> Column:
    """Return an integer salt per row that, unlike a random one, is stable across task retries.

    After a shuffle only a row's partition id and integer columns are stable, so duplicates within a partition share a
    salt. Rows read directly from files (`from_files`) have a stable order, so their position also separates duplicates.
    """
    if from_files:
        return F.hash(F.monotonically_increasing_id())
    integer_cols = [name for name, dtype in rows.dtypes if dtype in ("int", "bigint")]
    return F.hash(F.lit(0), *integer_cols).cast("bigint") + F.spark_partition_id()


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's hot keys, each mapped to its number of salts (one per slice it fills)."""

    key_hash: Column
    salts: dict[int, int]

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], counts: DataFrame | None = None
    ) -> HotKeys:
        """Detect hot keys with a one-pass sketch of `rows`, or from `counts`, a table of row counts `n` per key."""
        n_slices = min(
            SLICES_PER_PARTITION * shuffle_partitions(rows.sparkSession), MAX_SLICES
        )
        # Cast to the key types of `rows` so that tables with narrower or wider key types produce the same hashes.
        key_hash = F.xxhash64(
            *(
                F.col(key).try_cast(rows.schema.toNullable()[key].dataType)
                for key in keys
            )
        )
        if counts is None:
            hot_counts = heavy_hitters(
                rows.select(key_hash.alias("hash")), "hash", n_slices
            )
        else:
            key_counts = counts.groupBy(key_hash).agg(F.sum("n").alias("n"))
            hot_counts = key_counts.withColumn(
                "total", counts.agg(F.sum("n")).scalar()
            ).filter(f"n >= total / {n_slices}")
        return cls(
            key_hash,
            {
                hash_value: math.ceil(n * n_slices / total)
                for hash_value, n, total in hot_counts.collect()
            },
        )

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return self.key_hash.isin(list(self.salts))

    def salt(self, rows: DataFrame, from_files: bool = False) -> DataFrame:
        """Assign each row one of its key's salts as `_salt`. Non-hot keys always get 0."""
        return self._with_salt(
            rows, F.pmod(deterministic_salt(rows, from_files), F.col("_salts"))
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once for every `_salt` of its key."""
        return self._with_salt(df, F.expr("explode(sequence(0, _salts - 1))"))

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        salt_counts = F.broadcast(
            create_small_table(
                df.sparkSession, self.salts.items(), "_hash BIGINT, _salts INT"
            )
        )
        joined = (
            df.withColumn("_hash", self.key_hash)
            .join(salt_counts, "_hash", "left")
            .fillna(1, "_salts")
        )
        return joined.withColumn("_salt", salt).drop("_hash", "_salts")


def repartition_with_salt(
    rows: DataFrame,
    key: str,
    like: DataFrame | None = None,
    counts: DataFrame | None = None,
    from_files: bool = False,
) -> DataFrame:
    """Repartition by `key`, salting hot keys across several tasks, ahead of an expensive partial aggregate.

    Hot keys are detected from `counts` if given, else from `like` (a cheaper scan with the same keys) or `rows`.
    """
    source = rows if like is None else like
    if (
        not fits_broadcast(source)
        and (hot_keys := HotKeys.find(source, [key], counts)).salts
    ):
        return (
            hot_keys.salt(rows, from_files)
            .hint("rebalance", key, "_salt")
            .drop("_salt")
        )
    return rows.hint("rebalance", key)
