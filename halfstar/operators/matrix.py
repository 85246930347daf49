"""A blocked sparse ratings matrix, for jobs that join ratings on one id and aggregate by the other.

Users and movies are each hash-partitioned into blocks, and the ratings of a user block and a movie block form a tile.
Tiles are stored twice, bucketed by each side, so no pass shuffles them again. A pass sends each tile the values of its
distinct users or movies, and each block's task computes its final sums. When an id has so many ratings in a tile that
its sums are smaller than the values they need, they are pre-aggregated on the lookup side and sent instead.
Individual ratings are never shuffled during a pass.

The ratings of a hot user or movie go into separate tiles, spread over all blocks, and only partial sums are merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.concurrency import run_concurrently
from halfstar.functions.dates import SECONDS_PER_DAY, utc_year
from halfstar.operators.matrix_tiles import (
    AggregationSpec,
    Terms,
    block_sums,
    block_totals,
    build_tile_payloads,
    pieces_of,
    tile_of,
)
from halfstar.operators.skew import HotKeys, fits_broadcast
from halfstar.operators.stacking import union_with_label
from halfstar.sources.buckets import read_bucketed, write_bucketed
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.tables import USER_ITEM_KEY

RATINGS_PER_BLOCK = 1 << 24

# A value is shuffled once per block that needs it, so smaller inputs get only enough blocks for some parallelism.
_FEW_BLOCKS, _SMALL_BLOCK = 8, 1 << 19

# Timestamps further than this from the epoch are outside the date range, so they have no year.
_MAX_EPOCH_SECONDS = (2**31 - 1) * SECONDS_PER_DAY

_OPPOSITE_KEY = dict(zip(USER_ITEM_KEY, USER_ITEM_KEY[::-1]))
_LABEL_TYPES = {"held": "BOOLEAN", "year": "INT"}
_TILE_SCHEMA = "tile BIGINT, user_ids BINARY, item_ids BINARY, rows BINARY"
_PAYLOAD_SCHEMA = "_block INT, _tile BIGINT, _parcel BINARY, _ahead BINARY"

# Parquet options that buffer only a few tiles at a time. The tiles are already compressed.
_BLOB_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
}


@dataclass(frozen=True)
class BlockedTable:
    """A user or movie table bucketed by the blocks of a matrix, with hot keys replicated to every block."""

    placed: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The table without replicated rows or block columns."""
        return self.placed.filter("_copy = 0").drop("_copy", "_block")

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> BlockedTable:
        """Apply `func`, which may replace or drop value columns but must keep the same rows."""
        return BlockedTable(func(self.placed))


class RatingMatrix:
    """Valid `ratings` and optional held-out ratings (`held`), stored as tiles in scratch space.

    Ratings are aggregated to one row per user-item pair, `held` flag and UTC `year`, with their count `n`, sum `total`
    and sum of squares `squares`. Ratings without a `ts` column have one row per pair and `held` flag.
    """

    def __init__(
        self,
        ratings: DataFrame,
        held: DataFrame | None = None,
        ratings_per_block: int = RATINGS_PER_BLOCK,
    ) -> None:
        self.ratings = ratings
        spark = ratings.sparkSession
        splits = {False: ratings} if held is None else {False: ratings, True: held}
        df = union_with_label(
            "held",
            {is_held: _to_aggregate_rows(split) for is_held, split in splits.items()},
        )
        n_rows = df.count()
        n_blocks = max(
            1,
            math.ceil(n_rows / ratings_per_block),
            min(n_rows // _SMALL_BLOCK, _FEW_BLOCKS),
        )
        self._blocks = _distinct_bucket_ids(spark, n_blocks)
        self._hot: dict[str, Column] = {}
        if n_blocks > 1:
            hot_keys = run_concurrently(
                spark, *(partial(HotKeys.find, df, [key]) for key in USER_ITEM_KEY)
            )
            self._hot = {
                key: hot.is_hot()
                for key, hot in zip(USER_ITEM_KEY, hot_keys)
                if hot.salts
            }
        by_user = self._bucketed(
            self._tiled(df), "user_id_block", **_BLOB_WRITE_OPTIONS
        )
        self._tiles = {
            "user_id": by_user,
            "item_id": self._bucketed(by_user, "item_id_block", **_BLOB_WRITE_OPTIONS),
        }

    @classmethod
    def if_large(
        cls, ratings: DataFrame, held: DataFrame | None = None
    ) -> RatingMatrix | None:
        """Build the matrix, or return None if the ratings fit in a broadcast, where plain joins are faster."""
        return None if fits_broadcast(ratings) else cls(ratings, held)

    def store(self, df: DataFrame, key: str) -> BlockedTable:
        """Materialize a table with one row per `key`, bucketed so that `sums` reads it without a shuffle."""
        return BlockedTable(self._bucketed(self._placed(df, key), "_block"))

    def totals(self, key: str) -> DataFrame:
        """Return the count `n` and sum `total` of non-held-out ratings per `key`. Only hot keys' sums are shuffled."""

        def aggregate_block(tiles: pa.Table) -> pa.Table:
            return block_totals(tiles, key)

        def aggregate_tiles(predicate: str) -> DataFrame:
            tiles = (
                self._tiles[key]
                .filter(predicate)
                .selectExpr(f"{key}_block", f"{key}s AS ids", "rows")
            )
            return tiles.groupBy(f"{key}_block").applyInArrow(
                aggregate_block, f"{key} BIGINT, n BIGINT, total DOUBLE"
            )

        totals = aggregate_tiles(f"NOT {key}_hot")
        if key in self._hot:
            hot = (
                aggregate_tiles(f"{key}_hot")
                .groupBy(key)
                .agg(*(F.sum(name).alias(name) for name in ("n", "total")))
            )
            totals = totals.unionByName(hot)
        return totals.withColumn(
            key, F.col(key).cast(self.ratings.schema[key].dataType)
        )

    def sums(
        self,
        key: str,
        lookup_table: DataFrame | BlockedTable,
        names: Sequence[str],
        terms: Terms,
        *,
        by: Sequence[str] = (),
        own: DataFrame | None = None,
        with_held: bool = False,
        with_unmatched: bool = False,
    ) -> DataFrame:
        """Return the rating count `n` and a sum for each of `names`, grouped by `key` and `by` (`held` or `year`).

        `lookup_table` has one row of numeric values per id of the opposite side. `terms` receives the aggregated
        ratings and those values as arrays by column name, and returns one array per sum. Ratings with no match in
        `lookup_table` are dropped, or get NaN values if `with_unmatched` is set. The result is inner-joined on `key`
        to `own`, whose columns must have simple types.
        """
        join_key = _OPPOSITE_KEY[key]
        group_keys = [key, *by]
        lookup_df = (
            lookup_table.placed
            if isinstance(lookup_table, BlockedTable)
            else self._placed(lookup_table, join_key)
        ).drop("_copy")
        types = {
            key: "BIGINT",
            **{label: _LABEL_TYPES[label] for label in by},
            "n": "BIGINT",
        }
        types |= dict.fromkeys(names, "DOUBLE")
        spec = AggregationSpec(
            key, join_key, by, names, terms, with_held, with_unmatched
        )

        def build_payloads(tiles: pa.Table, lookup_block: pa.Table) -> pa.Table:
            return build_tile_payloads(tiles, lookup_block, spec)

        def aggregate_tiles(predicate: str, extra_df: DataFrame | None) -> DataFrame:
            extra_types = (
                {} if extra_df is None else dict(extra_df.dtypes) | {key: "BIGINT"}
            )

            def aggregate_block(tiles: pa.Table, payloads: pa.Table) -> pa.Table:
                if not len(tiles):
                    return pa.table({})
                sums = block_sums(tiles, payloads, spec)
                if not extra_types:
                    return sums
                extra_rows = payloads.select(list(extra_types)).filter(
                    payloads["_tile"].is_null()
                )
                return sums.join(extra_rows, key, join_type="inner", use_threads=False)

            requests = self._tiles[join_key].filter(predicate)
            requests = requests.selectExpr(
                f"{join_key}_block",
                f"{key}_block AS target",
                "tile",
                f"{join_key}s AS ids",
                "rows",
            )
            payloads = (
                requests.groupBy(f"{join_key}_block")
                .cogroup(lookup_df.groupBy("_block"))
                .applyInArrow(build_payloads, _PAYLOAD_SCHEMA)
            )
            if extra_df is not None:
                payloads = payloads.unionByName(
                    self._placed(extra_df, key).drop("_copy"), allowMissingColumns=True
                )
            tiles = (
                self._tiles[key]
                .filter(predicate)
                .selectExpr(f"{key}_block", "tile", f"{key}s AS ids", "rows")
            )
            schema = ", ".join(
                f"{name} {dtype}" for name, dtype in (types | extra_types).items()
            )
            return (
                tiles.groupBy(f"{key}_block")
                .cogroup(payloads.groupBy("_block"))
                .applyInArrow(aggregate_block, schema)
            )

        non_hot = aggregate_tiles(f"NOT {key}_hot", own)
        if key not in self._hot:
            return non_hot
        hot = (
            aggregate_tiles(f"{key}_hot", None)
            .groupBy(*group_keys)
            .agg(*(F.sum(name).alias(name) for name in ("n", *names)))
        )
        return non_hot.unionByName(
            hot if own is None else hot.join(own.filter(self._hot[key]), key)
        )

    def _tiled(self, df: DataFrame) -> DataFrame:
        """Partition the ratings into tiles. Each side has two stripes of tiles per block, one of them for hot keys."""
        n_blocks = len(self._blocks)
        user_stripe, item_stripe = (
            F.when(
                self._hot.get(key, F.lit(False)),
                n_blocks + self._home(_OPPOSITE_KEY[key]),
            ).otherwise(self._home(key))
            for key in USER_ITEM_KEY
        )
        pieces = df.withColumn(
            "tile", user_stripe * 2 * n_blocks + item_stripe
        ).mapInArrow(pieces_of, "tile BIGINT, piece BINARY")
        tiles = (
            pieces.repartition(2 * n_blocks - 1, "tile")
            .groupBy("tile")
            .applyInArrow(tile_of, _TILE_SCHEMA)
        )
        for key, stripe in zip(
            USER_ITEM_KEY,
            (F.expr(f"tile div {2 * n_blocks}"), F.expr(f"tile % {2 * n_blocks}")),
        ):
            block = F.lit(self._blocks)[stripe % n_blocks]
            tiles = tiles.withColumns(
                {f"{key}_block": block, f"{key}_hot": stripe >= n_blocks}
            )
        return tiles

    def _home(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(len(self._blocks)))

    def _placed(self, df: DataFrame, key: str) -> DataFrame:
        all_blocks = F.lit(self._blocks)
        blocks = F.when(self._hot.get(key, F.lit(False)), all_blocks).otherwise(
            F.array(all_blocks[self._home(key)])
        )
        widened = df.withColumn(key, F.col(key).cast("bigint"))
        return widened.select("*", F.posexplode(blocks).alias("_copy", "_block"))

    def _bucketed(self, df: DataFrame, column: str, **options: str) -> DataFrame:
        spark = df.sparkSession
        n_buckets = len(self._blocks)
        path = new_scratch_path(spark, "blocks")
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
        write_bucketed(df, path, [column], n_buckets, **options)
        return read_bucketed(spark, path, schema, [column], n_buckets)


def _to_aggregate_rows(ratings: DataFrame) -> DataFrame:
    has_timestamp = "ts" in ratings.columns
    year = (
        F.when(F.col("ts").between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), utc_year())
        if has_timestamp
        else F.lit(None).cast("int")
    )
    measures = (
        "1L AS n",
        "double(rating) AS total",
        "double(rating) * rating AS squares",
    )
    return ratings.withColumn("year", year).selectExpr(
        *(f"bigint({key}) AS {key}" for key in USER_ITEM_KEY), "year", *measures
    )


def _distinct_bucket_ids(spark: SparkSession, n_buckets: int) -> list[int]:
    """Return block ids that all hash to different buckets, so that each block gets its own task."""
    if n_buckets == 1:
        return [0]
    candidates = spark.range(0, 64 * n_buckets, 1, 1).selectExpr("int(id) AS number")
    min_per_bucket = candidates.groupBy(F.expr(f"pmod(hash(number), {n_buckets})")).agg(
        F.min("number")
    )
    return sorted(block_id for _, block_id in min_per_bucket.collect())
