"""Skew-aware joins for data dominated by a single movie, user or duplicated row.

A side is broadcast only if its size is within `spark.sql.autoBroadcastJoinThreshold`. Otherwise a shuffle
join is used, and each hot key is salted across a number of tasks proportional to its row count. Adaptive
query execution alone is not enough: it cannot split a join whose other side is an aggregate on the join key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.skew import HotKeys, fits_broadcast, shuffle_partitions
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import USER_ITEM_KEY

MEMBERS_PER_PAGE = 256


class SkewJoiner:
    """Joins possibly skewed rows to lookup tables that have one or a few rows per join key.

    Hot keys are detected once, and only if some table is too large to broadcast. Detection costs an extra
    scan of `rows`. If they are expensive to compute, one of three options avoids recomputing them:

    - `counts` is a table of the join keys with their row counts as `n`;
    - `like` is a table that is cheaper to scan and has the same key distribution;
    - `costly` materializes the rows first.

    Pass `from_files` for more even salting if there is no shuffle between the file scan and `rows`:
    see `deterministic_salt`.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: str | Sequence[str],
        *,
        null_safe: bool = False,
        counts: DataFrame | None = None,
        like: DataFrame | None = None,
        costly: bool = False,
        from_files: bool = False,
    ) -> None:
        self._rows = rows
        self._keys = [on] if isinstance(on, str) else list(on)
        self._null_safe = null_safe
        self._counts = counts
        self._like = like
        self._costly = costly
        self._from_files = from_files or costly

    def join(self, *tables: DataFrame, how: str = "left") -> DataFrame:
        """Join the tables in order ('left', 'inner', 'semi' or 'anti'), shuffling the rows at most once."""
        broadcastable = [fits_broadcast(table) for table in tables]
        joined, hot_keys = (self._rows, None) if all(broadcastable) else self._salted
        for table, can_broadcast in zip(tables, broadcastable):
            if can_broadcast:
                joined = self._equi_join(joined, F.broadcast(table), self._keys, how)
            elif hot_keys.salts:
                joined = self._equi_join(
                    joined, hot_keys.replicate(table), [*self._keys, "_salt"], how
                )
            else:
                joined = self._equi_join(joined, table, self._keys, how)
        return joined.drop("_salt")

    @cached_property
    def _salted(self) -> tuple[DataFrame, HotKeys]:
        rows = materialize(self._rows) if self._costly else self._rows
        hot_keys = HotKeys.find(
            rows if self._like is None else self._like, self._keys, self._counts
        )
        return (
            self._laid_out(
                hot_keys.salt(rows, self._from_files) if hot_keys.salts else rows
            ),
            hot_keys,
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return rows

    def _equi_join(
        self, left: DataFrame, right: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        if not self._null_safe:
            return left.join(right, keys, how)
        right_aliases = {key: f"_right_{key}" for key in keys}
        condition = F.expr(
            " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
        )
        return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
            *right_aliases.values()
        )


class _CachedSkewJoiner(SkewJoiner):
    """A `SkewJoiner` that caches its rows between joins, partitioned and sorted by join key."""

    _cached: DataFrame | None = None

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        partition_columns = [
            column for column in (*self._keys, "_salt") if column in rows.columns
        ]
        self._cached = rows.repartition(
            shuffle_partitions(rows.sparkSession), *partition_columns
        ).sortWithinPartitions(*partition_columns)
        # Spark knows a cached table's partitioning only once the cache is populated.
        self._cached.persist().count()
        return self._cached

    def release(self) -> None:
        if self._cached is not None:
            self._cached.unpersist()


@contextmanager
def pinned(rows: DataFrame, on: str) -> Iterator[SkewJoiner]:
    """Yield a joiner that shuffles and caches `rows` once, so each iteration shuffles only the table that changed.

    Pass a materialized table, so that a lost cache block is cheap to recompute.
    """
    joiner = _CachedSkewJoiner(rows, on)
    try:
        yield joiner
    finally:
        joiner.release()


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    **options: Any,
) -> DataFrame:
    """Join `rows` to a lookup table with one row per join key. `options` are passed to `SkewJoiner`."""
    return SkewJoiner(rows, on, **options).join(table, how=how)


def join_many_to_many(
    rows: DataFrame, members: DataFrame, on: str, member_column: str
) -> DataFrame:
    """Perform an inner many-to-many join in which a key may be hot on either side.

    A key with many members is split into pages by hashing `member_column`, and each page is joined separately.
    Both inputs are scanned more than once.
    """
    page_counts = members.groupBy(on).agg(
        F.expr(f"ceil(count(*) / {MEMBERS_PER_PAGE}) AS _pages")
    )
    multi_page_keys = materialize(page_counts.filter("_pages > 1"))

    def with_page(df: DataFrame, page_expr: str) -> DataFrame:
        return (
            lookup(df, multi_page_keys, on)
            .fillna(1, "_pages")
            .withColumn("_page", F.expr(page_expr))
            .drop("_pages")
        )

    replicated_rows = with_page(rows, "explode(sequence(0, _pages - 1))")
    paged_members = with_page(members, f"pmod(xxhash64({member_column}), _pages)")
    return lookup(
        replicated_rows, paged_members, [on, "_page"], "inner", costly=True
    ).drop("_page")


def semi_join(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows that match some row of `other` on all join keys."""
    return lookup(rows, other.select(*keys).distinct(), keys, "semi").select(
        *rows.columns
    )


def keep_known_keys(
    rows: DataFrame, known: DataFrame, keys: Sequence[str] = USER_ITEM_KEY
) -> DataFrame:
    """Return the rows whose key values each occur in `known`, though not necessarily in the same row."""
    filtered = rows
    for key in keys:
        filtered = lookup(
            filtered, known.select(key).distinct(), key, "semi", like=rows
        )
    return filtered.select(*rows.columns)


def rows_not_in(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows that match no row of `other` under null-safe equality. Unmatched duplicates are preserved."""
    distinct_other = other.select(*rows.columns).distinct()
    return lookup(rows, distinct_other, rows.columns, "anti", null_safe=True)
