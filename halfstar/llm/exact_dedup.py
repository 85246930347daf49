"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries and each distinct chunk is hashed to a short id. The ordered
chunk ids form the text's recipe. Once the ids are verified to be collision-free, equal recipes imply equal
texts. Full documents are therefore never shuffled: each task shuffles its distinct chunks once for the
collision check, and later stages shuffle only recipes.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    SLICE_BYTES,
    with_kernel_columns,
    slice_batches,
    to_utf8_list,
)
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize

MIN_CHUNK_BYTES = 512
MAX_CHUNK_BYTES = 8192
BYTES_PER_CUT_POINT = 1024
ID_BYTES = 16

# An offset is a cut point if the multiplicative hash of the preceding eight bytes is below the threshold.
_WINDOW_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CUT_HASH_THRESHOLD = np.uint64(2**64 // BYTES_PER_CUT_POINT)


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    id_bytes: int = ID_BYTES,
) -> DataFrame:
    """Return each input row's id, `keep_id`, `group_size`, `kept` flag and the `text_sha256` of its normalised text.

    Texts are duplicates if they are identical after ASCII lower-casing; null equals the empty string. The largest
    id in each group is kept. All rows with that id are marked kept, and a null id is kept only if its group has
    no other id. If chunk ids of length `id_bytes` collide, they are recomputed at twice the length. Texts are
    compared in full regardless of length. Other columns are dropped, and empty input gives empty output.
    """
    while not _chunk_ids_are_unique(get_distinct_chunks(docs, text_col, id_bytes)):
        id_bytes *= 2
    recipes = materialize(build_chunk_recipes(docs, id_col, text_col, id_bytes))
    groups = materialize(
        recipes.groupBy("recipe").agg(
            F.max("id").alias("keep_id"), F.expr("count(*) AS n")
        )
    )
    return lookup(recipes, groups, "recipe", counts=groups, from_files=True).select(
        F.col("id").alias(id_col),
        "keep_id",
        F.col("n").alias("group_size"),
        F.expr("id <=> keep_id AS kept"),
        F.expr("lower(hex(digest)) AS text_sha256"),
    )


def get_distinct_chunks(
    docs: DataFrame, text_col: str = "text", id_bytes: int = ID_BYTES
) -> DataFrame:
    """Return each distinct `chunk` of the normalised texts, compared byte for byte, with its `chunk_id`."""
    texts = docs.select(_text_as_binary(text_col))
    return texts.mapInArrow(
        partial(_generate_chunk_rows, id_bytes), "chunk_id BINARY, chunk BINARY"
    ).distinct()


def build_chunk_recipes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    id_bytes: int = ID_BYTES,
) -> DataFrame:
    """Return each row's `id`, `recipe` (concatenated chunk ids) and the SHA-256 `digest` of its normalised text."""
    texts = docs.select(F.col(id_col).alias("id"), _text_as_binary(text_col))
    recipes = with_kernel_columns(
        texts,
        lambda: partial(_generate_recipe_rows, id_bytes),
        "recipe BINARY, digest BINARY",
        text=texts.text,
    )
    return recipes.drop("text")


def split_chunks(text: bytes) -> Iterator[bytes]:
    """Split text into chunks that end at the first cut point past the minimum size, capped at the maximum size."""
    cut_points = _find_cut_points(text) if len(text) > MIN_CHUNK_BYTES else []
    start = 0
    while start < len(text):
        cut_index = bisect_left(cut_points, start + MIN_CHUNK_BYTES)
        stop = min([*cut_points[cut_index : cut_index + 1], start + MAX_CHUNK_BYTES])
        yield text[start:stop]
        start = stop


def _find_cut_points(text: bytes) -> list[int]:
    windows = np.ndarray(len(text) - _WINDOW_BYTES + 1, "<u8", text, strides=(1,))
    cut_points: list[int] = []
    for start in range(0, len(windows), SLICE_BYTES):
        offsets = np.flatnonzero(
            windows[start : start + SLICE_BYTES] * _HASH_MULTIPLIER
            < _CUT_HASH_THRESHOLD
        )
        cut_points += (offsets + start + _WINDOW_BYTES).tolist()
    return cut_points


def _text_as_binary(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")


def _chunk_ids_are_unique(chunks: DataFrame) -> bool:
    return chunks.groupBy("chunk_id").count().filter("count > 1").count() == 0


def _hash_chunk(chunk: bytes, id_bytes: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=id_bytes).digest()


def _generate_chunk_rows(
    id_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in slice_batches(batches):
        if chunks := [
            chunk
            for text in to_utf8_list(rows["text"])
            for chunk in split_chunks(text.lower())
        ]:
            yield pa.record_batch(
                {
                    "chunk_id": [_hash_chunk(chunk, id_bytes) for chunk in chunks],
                    "chunk": chunks,
                }
            )


def _generate_recipe_rows(
    id_bytes: int, rows: pa.RecordBatch
) -> Iterator[tuple[bytes, bytes]]:
    for text in map(bytes.lower, to_utf8_list(rows["text"])):
        yield b"".join(
            _hash_chunk(chunk, id_bytes) for chunk in split_chunks(text)
        ), hashlib.sha256(text).digest()
