"""MinHash signatures of character shingles, with LSH banding to bucket similar texts.

Signatures use one-permutation hashing with optimal densification (Li, Owen and Zhang, 2012;
Shrivastava, 2017), so each shingle is hashed once regardless of signature length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from halfstar.llm.batches import to_code_points, slice_batches
from halfstar.operators.skew import shuffle_partitions

ENTRIES_PER_SHARD = 1_000_000

_MAX_SEEN_TEXTS = 1_000_000
_SHINGLES_PER_BATCH = 1 << 16
_EMPTY_BIN = np.uint32(2**32 - 1)

# Odd multipliers for mixing the bits of 32-bit and 64-bit hashes.
_ROLL = np.uint32(0x9E3779B1)
_STIR = np.uint32(0x85EBCA6B)
_BAND_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH with shingles of `shingle_chars` characters and signatures of `bands` bands of `band_rows` values.

    With the defaults, a pair shares a band with probability 99.8% at similarity 0.8, and one in three million at
    similarity 0.05. Shorter shingles would make unrelated prose look similar, so the number of candidate pairs
    would grow quadratically.
    """

    shingle_chars: int = 8
    bands: int = 20
    band_rows: int = 6

    def band_keys(self, texts: pa.Array) -> np.ndarray:
        """Return a 64-bit key for each text and band. Every text must be at least one shingle long."""
        signatures = _densify(self._least_per_bin(texts)).reshape(
            len(texts), self.band_rows, self.bands
        )
        keys = np.tile(
            np.arange(1, self.bands + 1, dtype=np.uint64) * _BAND_HASH_MULTIPLIER,
            (len(texts), 1),
        )
        for row in range(self.band_rows):
            keys = (
                keys ^ (keys >> np.uint64(32)) ^ signatures[:, row]
            ) * _BAND_HASH_MULTIPLIER
        return keys

    def _least_per_bin(self, texts: pa.Array) -> np.ndarray:
        n_bins = self.bands * self.band_rows
        width = self.shingle_chars
        code_points, lengths = to_code_points(texts)

        # Shingles that cross a text boundary are written to an extra last row, which is discarded.
        row_offsets = np.repeat(
            np.arange(len(texts), dtype=np.uint32) * np.uint32(n_bins), lengths
        )
        row_offsets[np.cumsum(lengths)[:, None] - np.arange(1, width)] = (
            len(texts) * n_bins
        )
        min_hashes = np.full((len(texts) + 1) * n_bins, _EMPTY_BIN)
        for start in range(0, len(code_points) - width + 1, _SHINGLES_PER_BATCH):
            hashes = _hash_shingles(
                code_points[start : start + _SHINGLES_PER_BATCH + width - 1], width
            )
            flat_indices = row_offsets[start : start + len(hashes)] + (
                (hashes >> 16) * np.uint32(n_bins) >> 16
            )
            np.minimum.at(min_hashes, flat_indices.astype(np.intp), hashes >> 1)
        return min_hashes.reshape(-1, n_bins)[:-1]


def _hash_shingles(code_points: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(len(code_points) - width + 1, np.uint32)
    for offset in range(width):
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= _ROLL
    return (hashes ^ (hashes >> 15)) * _STIR


def _densify(min_hashes: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in a random probe sequence shared by all texts."""
    n_bins = min_hashes.shape[1]
    original = min_hashes.ravel()
    filled = original.copy()
    empty_indices = np.flatnonzero(original == _EMPTY_BIN)
    bin_indices = empty_indices % n_bins
    rng = np.random.default_rng(0)
    while len(empty_indices):
        filled[empty_indices] = probed = original[
            empty_indices
            + (rng.integers(n_bins, size=n_bins) - np.arange(n_bins))[bin_indices]
        ]
        still_empty = np.flatnonzero(probed == _EMPTY_BIN)
        empty_indices = empty_indices[still_empty]
        bin_indices = bin_indices[still_empty]
    return filled


def find_candidate_buckets(
    texts_df: DataFrame, n_texts: int, minhash: MinHash
) -> DataFrame:
    """Return the distinct (`bucket`, `node`) pairs for every LSH bucket that contains two or more nodes.

    `texts_df` has columns `node` and `text`, and `n_texts` is its approximate row count.

    Nearly all buckets contain a single text. To find the rest cheaply, (key, node) entries are shuffled as packed
    arrays to shards of bounded size and sorted there. An entry's shard depends on the other rows in its batch, so
    the row order within each partition of `texts_df` must be deterministic across task retries.
    """
    shards = max(
        shuffle_partitions(texts_df.sparkSession),
        math.ceil(n_texts * minhash.bands / ENTRIES_PER_SHARD),
    )
    entries_df = texts_df.select("node", "text").mapInArrow(
        partial(_shard_band_entries, minhash, shards), "shard BIGINT, entries BINARY"
    )
    partitioned_df = entries_df.repartitionById(shards, entries_df.shard.cast("int"))
    return partitioned_df.mapInArrow(
        _filter_shared_entries, "bucket BIGINT, node BIGINT"
    ).distinct()


def _shard_band_entries(
    minhash: MinHash, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route one entry per distinct band key in each batch to that key's shard.

    Keys that repeat within a batch are already known to be shared. Their entries are also sent together to a shard
    derived from the batch's node ids, which spreads a hot bucket across all shards.
    """
    for batch in _filter_unseen_texts(batches, minhash.shingle_chars):
        keys = minhash.band_keys(batch["text"]).ravel()
        order = np.argsort(keys)
        entries = np.column_stack(
            [
                keys[order],
                batch["node"].to_numpy().view(np.uint64)[order // minhash.bands],
            ]
        )
        first_entries = entries[np.append(True, entries[1:, 0] != entries[:-1, 0])]
        shard_ids = (first_entries[:, 0] >> np.uint64(32)) * np.uint64(
            shards
        ) >> np.uint64(32)
        shard_ranges = pairwise(
            [0, *(np.flatnonzero(np.diff(shard_ids)) + 1), len(shard_ids)]
        )
        chunks = [
            (int(shard_ids[start]), first_entries[start:stop])
            for start, stop in shard_ranges
        ]
        chunks.append(
            (int(entries[:, 1].sum()) % shards, entries[_duplicate_mask(entries[:, 0])])
        )
        yield pa.record_batch(
            {
                "shard": [shard for shard, _ in chunks],
                "entries": [chunk.tobytes() for _, chunk in chunks],
            }
        )


def _filter_unseen_texts(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of texts with at least `min_chars` characters, with best-effort deduplication within the task."""
    seen: set[int] = set()
    for batch in slice_batches(batches):
        if len(seen) > _MAX_SEEN_TEXTS:
            seen.clear()
        lengths = pc.utf8_length(batch["text"]).to_pylist()
        indexed_rows = zip(count(), batch["node"].to_pylist(), lengths)
        unseen = {
            node: index
            for index, node, length in indexed_rows
            if length >= min_chars and node not in seen
        }
        seen.update(unseen)
        if unseen:
            yield batch.take(list(unseen.values()))


def _duplicate_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once in a sorted array."""
    equals_previous = np.zeros(len(sorted_values) + 1, bool)
    equals_previous[1:-1] = sorted_values[1:] == sorted_values[:-1]
    return equals_previous[:-1] | equals_previous[1:]


def _filter_shared_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = b"".join(
        chunk for batch in batches for chunk in batch["entries"].to_pylist()
    )
    entries = np.frombuffer(buffer, np.int64).reshape(-1, 2)
    order = np.argsort(entries[:, 0])
    keys, nodes = entries[order[_duplicate_mask(entries[order, 0])]].T
    is_shared = np.isin(
        keys, keys[1:][(keys[1:] == keys[:-1]) & (nodes[1:] != nodes[:-1])]
    )
    yield pa.record_batch({"bucket": keys[is_shared], "node": nodes[is_shared]})
