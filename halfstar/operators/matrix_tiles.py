"""Executor-side Arrow functions that build and aggregate the tiles of a `RatingMatrix`.

A tile holds its distinct `user_ids` and `item_ids`, and `rows` that reference users and movies by index into those.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from halfstar.operators.parcels import (
    serialize_table,
    deserialize_table,
    deserialize_tables,
)
from halfstar.sources.tables import USER_ITEM_KEY

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROW_BATCH_SIZE = 1 << 19
_AGGREGATE_COLUMNS = ("n", "total", "squares")

Rows = Mapping[str, np.ndarray]
Terms = Callable[[Rows], Iterable[np.ndarray]]


class AggregationSpec(NamedTuple):
    """The parameters of one aggregation pass. See `RatingMatrix.sums`."""

    key: str
    other: str
    by: Sequence[str]
    names: Sequence[str]
    terms: Terms
    with_held: bool
    with_unmatched: bool

    def add(
        self,
        sums: np.ndarray,
        rows: Rows,
        values: Rows,
        group_ids: np.ndarray,
        is_pending: np.ndarray,
    ) -> None:
        """Join a tile's pending rows to the lookup `values`, and add their `n` and terms to `sums` in place."""
        is_matched = (
            self.with_unmatched
            or ~np.isnan(next(iter(values.values())))[rows[self.other]]
        )
        mask = is_pending & (self.with_held | ~rows["held"]) & is_matched
        selection = slice(None) if mask.all() else np.flatnonzero(mask)
        lookup_indices = rows[self.other][selection].astype(np.intp)
        group_ids = group_ids[selection].astype(np.intp)
        rows = {name: rows[name][selection] for name in rows.keys() - USER_ITEM_KEY}
        rows |= {name: column[lookup_indices] for name, column in values.items()}
        sums[0] += np.bincount(group_ids, rows["n"], sums.shape[1])
        for total, term in zip(sums[1:], self.terms(rows), strict=True):
            total += np.bincount(group_ids, term, len(total))


def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate the input in bounded chunks, serializing each chunk's rows into one `piece` per `tile`."""
    while buffered := _take_batches(batches):
        rows = _aggregate_ratings(pa.Table.from_batches(buffered)).sort_by(
            [("tile", "ascending"), ("item_id", "ascending")]
        )
        tile_ids, offsets = np.unique(rows["tile"].to_numpy(), return_index=True)
        rows = rows.drop_columns("tile")
        pieces = [
            serialize_table(rows[start:stop], _AGGREGATE_COLUMNS)
            for start, stop in pairwise([*offsets, len(rows)])
        ]
        yield pa.record_batch({"tile": tile_ids, "piece": pieces})


def tile_of(pieces: pa.Table) -> pa.Table:
    """Merge the serialized pieces of one tile and dictionary-encode its user and item ids."""
    rows = _aggregate_ratings(deserialize_tables(pieces["piece"]))
    ids = {}
    for key in USER_ITEM_KEY:
        distinct_ids = pc.unique(rows[key]).sort()
        ids[f"{key}s"] = [serialize_table(pa.table({key: distinct_ids}))]
        rows = rows.drop_columns(key).append_column(
            key, pc.index_in(rows[key], distinct_ids)
        )
    return pa.table(
        {
            "tile": pieces["tile"][:1],
            **ids,
            "rows": [serialize_table(rows.sort_by("user_id"), _AGGREGATE_COLUMNS)],
        }
    )


def build_tile_payloads(
    tiles: pa.Table, lookup_table: pa.Table, spec: AggregationSpec
) -> pa.Table:
    """Build a payload per tile: pre-aggregated sums in `_ahead`, and lookup values for the other sums in `_parcel`.

    The values follow the order of the tile's `ids`. They are null if `lookup_table` lacks the id or no sum needs it.
    """
    ids = [
        deserialize_table(blob)[spec.other].combine_chunks() for blob in tiles["ids"]
    ]
    indices = pc.index_in(
        pa.chunked_array(ids, pa.int64()),
        lookup_table[spec.other].combine_chunks(),
        skip_nulls=True,
    )
    values = lookup_table.drop_columns([spec.other, "_block"]).combine_chunks()
    offsets = np.cumsum([0, *map(len, ids)])
    value_blobs, sum_blobs = [], []
    for rows_blob, (start, stop) in zip(tiles["rows"], pairwise(offsets)):
        sums_blob, is_needed = _pre_aggregate_tile(
            deserialize_table(rows_blob), values.take(indices[start:stop]), spec
        )
        value_blobs.append(
            serialize_table(
                values.take(pc.if_else(is_needed, indices[start:stop], None))
            )
        )
        sum_blobs.append(sums_blob)
    payloads = {
        "_parcel": pa.array(value_blobs, pa.binary()),
        "_ahead": pa.array(sum_blobs, pa.binary()),
    }
    return pa.table({"_block": tiles["target"], "_tile": tiles["tile"], **payloads})


def _pre_aggregate_tile(
    tile: pa.Table, values: pa.Table, spec: AggregationSpec
) -> tuple[bytes | None, np.ndarray]:
    """Pre-aggregate the keys whose sums are cheaper to shuffle than the lookup values they need.

    Return the serialized sums (None if they save nothing) and a mask of the values that the remaining keys need.
    Each group of sums is identified by the index of one representative `row` of the tile.
    """
    key_indices, lookup_indices = (
        tile[key].to_numpy() for key in (spec.key, spec.other)
    )
    lookup_costs = np.bincount(
        key_indices, values.num_columns / np.bincount(lookup_indices)[lookup_indices]
    )
    n_sums = len(spec.names) + 1
    candidates = np.flatnonzero((lookup_costs > n_sums)[key_indices])
    sample_rows, group_ids = _group_by_labels(
        key_indices[candidates], [tile[label].take(candidates) for label in spec.by]
    )
    sample_rows = candidates[sample_rows]
    is_pre_aggregated = lookup_costs > n_sums * np.maximum(
        np.bincount(key_indices[sample_rows], minlength=len(lookup_costs)), 1
    )
    is_emitted = is_pre_aggregated[key_indices[sample_rows]]
    is_needed = (
        np.bincount(
            lookup_indices[~is_pre_aggregated[key_indices]], minlength=len(values)
        )
        > 0
    )
    if n_sums * np.count_nonzero(is_emitted) >= values.num_columns * np.count_nonzero(
        ~is_needed
    ):
        return None, np.ones(len(values), bool)
    sums = np.zeros((n_sums, len(sample_rows)))
    spec.add(
        sums,
        _to_numpy_columns(tile.take(candidates)),
        _to_numpy_columns(values),
        group_ids,
        is_pre_aggregated[key_indices[candidates]],
    )
    return (
        serialize_table(
            pa.table(
                [sample_rows, *sums], names=["row", *map(str, range(n_sums))]
            ).filter(is_emitted)
        ),
        is_needed,
    )


def block_sums(tiles: pa.Table, payloads: pa.Table, spec: AggregationSpec) -> pa.Table:
    """Sum `n` and the terms per key and labels in one block. Only one tile is fully deserialized at a time."""
    tiles = tiles.sort_by("tile")
    groups, tile_group_ids = _index_groups(tiles, spec.key, spec.by)
    payload_by_tile = dict(
        zip(payloads["_tile"].to_pylist(), zip(payloads["_parcel"], payloads["_ahead"]))
    )
    sums = np.zeros((len(spec.names) + 1, len(groups)))
    for tile_id, rows_blob, group_ids in zip(
        tiles["tile"].to_pylist(), tiles["rows"], tile_group_ids
    ):
        rows, (values_blob, sums_blob) = (
            _to_numpy_columns(deserialize_table(rows_blob)),
            payload_by_tile[tile_id],
        )
        is_pending = np.ones(rows[spec.key].max() + 1, bool)
        if sums_blob.is_valid:
            sample_rows, *partial_sums = _to_numpy_columns(
                deserialize_table(sums_blob)
            ).values()
            sums[:, group_ids[sample_rows]] += partial_sums
            is_pending[rows[spec.key][sample_rows]] = False
        spec.add(
            sums,
            rows,
            _to_numpy_columns(deserialize_table(values_blob)),
            group_ids,
            is_pending[rows[spec.key]],
        )
    n = sums[0].astype(np.int64)
    result = pa.table(
        [*groups.columns, n, *sums[1:]], names=[*groups.column_names, "n", *spec.names]
    )
    return result if n.all() else result.filter(n > 0)


def block_totals(tiles: pa.Table, key: str) -> pa.Table:
    """Return the count `n` and sum `total` of non-held-out ratings per `key` in one block."""
    groups, tile_group_ids = _index_groups(tiles, key, ())
    n, total = np.zeros((2, len(groups)))
    for rows_blob, group_ids in zip(tiles["rows"], tile_group_ids):
        rows = _to_numpy_columns(deserialize_table(rows_blob, ["held", "n", "total"]))
        n += np.bincount(group_ids, rows["n"] * ~rows["held"], len(groups))
        total += np.bincount(group_ids, rows["total"] * ~rows["held"], len(groups))
    return pa.table({key: groups[key], "n": n.astype(np.int64), "total": total}).filter(
        n > 0
    )


def _index_groups(
    tiles: pa.Table, key: str, labels: Sequence[str]
) -> tuple[pa.Table, list[np.ndarray]]:
    """Return the distinct combinations of key and labels and, per tile, each row's index into them."""
    ids = [deserialize_table(blob)[key].combine_chunks() for blob in tiles["ids"]]
    distinct_ids, codes = _dictionary_encode(pa.concat_arrays(ids))
    offsets = np.cumsum([0, *map(len, ids)])
    tile_indices = [
        codes[start:][deserialize_table(blob, [key])[key].to_numpy()]
        for start, blob in zip(offsets, tiles["rows"])
    ]
    if not labels:
        return pa.table({key: distinct_ids}), tile_indices

    key_indices = np.concatenate(tile_indices)
    label_table = deserialize_tables(tiles["rows"], labels)
    sample_rows, codes = _group_by_labels(key_indices, label_table.columns)
    groups = label_table.take(sample_rows).add_column(
        0, key, distinct_ids.take(key_indices[sample_rows])
    )
    return groups, np.split(codes, np.cumsum([*map(len, tile_indices)])[:-1])


def _group_by_labels(
    key_indices: np.ndarray, labels: Sequence[pa.ChunkedArray]
) -> tuple[np.ndarray, np.ndarray]:
    """Group rows by key and labels. Return one representative row index per group, and each row's group id."""
    composite_keys = key_indices.astype(np.int64)
    for column in labels:
        dictionary, codes = _dictionary_encode(column.combine_chunks())
        composite_keys = composite_keys * len(dictionary) + codes
    dictionary, codes = _dictionary_encode(pa.array(composite_keys))
    sample_rows = np.empty(len(dictionary), np.intp)
    sample_rows[codes] = np.arange(len(codes))
    return sample_rows, codes


def _dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    encoded = values.dictionary_encode(null_encoding="encode")
    return encoded.dictionary, encoded.indices.to_numpy()


def _to_numpy_columns(table: pa.Table) -> dict[str, np.ndarray]:
    return {name: table[name].to_numpy() for name in table.column_names}


def _aggregate_ratings(rows: pa.Table) -> pa.Table:
    keys = [name for name in rows.column_names if name not in _AGGREGATE_COLUMNS]
    sums = rows.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in _AGGREGATE_COLUMNS]
    )
    return sums.rename_columns(
        [name.removesuffix("_sum") for name in sums.column_names]
    ).combine_chunks()


def _take_batches(batches: Iterator[pa.RecordBatch]) -> list[pa.RecordBatch]:
    buffered = []
    for batch in filter(len, batches):
        buffered.append(batch)
        if sum(map(len, buffered)) >= _ROW_BATCH_SIZE:
            break
    return buffered
