"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

If 64 bits are split into `max_distance + 4` blocks, two fingerprints within that Hamming distance match on at
least four blocks. Each combination of four blocks is therefore used as a join key, and only fingerprints that
share a key are compared. The blocking produces no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import with_kernel_columns, to_utf8_list
from halfstar.llm.components import connected_components
from halfstar.llm.tables import document_key, temp_column_name, sanitize_text
from halfstar.operators.joins import lookup
from halfstar.operators.stacking import union_all
from halfstar.sources.scratch import materialize, scratch_scope
from halfstar.sources.tables import create_small_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 256

_HASH_SEED = 42
_FINGERPRINT_BITS = 64
_MATCHING_BLOCKS = 4
_MAX_SUPPORTED_DISTANCE = 6
_SHINGLES_PER_BATCH = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each input row's id, 64-bit `fingerprint` and `component_id`, the smallest id in its group.

    Groups are the connected components of fingerprints that differ in at most `max_distance` bits. Null and blank
    texts have fingerprint 0 and are grouped like any other. Duplicate rows get the same result, and `component_id`
    is null only if the group has no non-null id. Fingerprints are deduplicated before any join. Long texts are
    not truncated. Other columns are dropped, and empty input produces empty output.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    hashed = with_kernel_columns(
        texts,
        lambda: partial(_fingerprint_batch, shingle_words),
        "fingerprint BIGINT",
        text=texts.text,
    )
    fingerprints = materialize(hashed.drop("text"))
    with scratch_scope(docs.sparkSession) as retain:
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(
                F.min("id").alias("first"), F.expr("count(*) AS n")
            )
        )
        components = connected_components(
            find_close_pairs(distinct, max_distance)
        ).withColumnRenamed("node", "fingerprint")
        members = distinct.join(components, "fingerprint", "left").filter(
            "n > 1 OR component IS NOT NULL"
        )
        members = materialize(
            members.withColumn("component", F.coalesce("component", "fingerprint"))
        )
        component_ids = members.groupBy("component").agg(
            F.min("first").alias("component_id")
        )
        groups = retain(
            lookup(members, component_ids, "component").select(
                "fingerprint", "n", "component_id"
            )
        )
    return lookup(
        fingerprints, groups, "fingerprint", counts=groups, from_files=True
    ).select(
        F.col("id").alias(id_col),
        "fingerprint",
        F.coalesce("component_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group: the one with the smallest id, nulls first.

    Ties between rows with the same id and text are broken by the remaining columns, cast to a string. Only those
    rows are aggregated; the rest are filtered without a shuffle, provided the keys to drop can be broadcast.
    Null, blank and long texts are handled as in `find_near_duplicate_groups`. Empty input produces empty output.
    """
    key_col = temp_column_name()
    keyed_docs = docs.withColumn(key_col, document_key(id_col, text_col))
    with scratch_scope(docs.sparkSession) as retain:
        groups = find_near_duplicate_groups(
            keyed_docs, key_col, text_col, shingle_words, max_distance
        )
        key_counts = groups.groupBy(
            key_col, F.expr(f"{key_col} = component_id AS stays")
        ).agg(F.expr("count(*) AS n"))
        duplicate_keys = retain(key_counts.filter("n > 1 OR NOT stays"))
        tied_keys = retain(duplicate_keys.filter("stays"))

    unique_docs = lookup(
        keyed_docs,
        duplicate_keys,
        key_col,
        "anti",
        counts=duplicate_keys,
        from_files=True,
    ).drop(key_col)
    if tied_keys.isEmpty():
        return unique_docs
    row, tiebreaker = (
        F.struct(*(f"`{name}`" for name in df.columns))
        for df in (docs, docs.drop(text_col))
    )
    tied_docs = lookup(
        keyed_docs, tied_keys, key_col, "semi", counts=tied_keys, from_files=True
    )
    return unique_docs.union(
        tied_docs.groupBy(key_col)
        .agg(F.min_by(row, tiebreaker.cast("string")).alias("row"))
        .select("row.*")
    )


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return all pairs `a` < `b` of distinct `fingerprint` values within Hamming distance `max_distance`.

    Fingerprints that share a join key form a bucket. Buckets larger than `max_bucket_size` are recursively split
    on their unmasked bits before the self-join, until they are small enough or too few unmasked bits remain.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must be between 0 and {_MAX_SUPPORTED_DISTANCE}"
        )
    spark = fingerprints.sparkSession
    bucket_cols = ["mask", "key"]
    needs_split = F.expr(
        f"n > {max_bucket_size} AND {_FINGERPRINT_BITS} - bit_count(mask) > {max_distance}"
    )
    masked = fingerprints.select(
        "fingerprint", F.explode(F.lit(_extend_mask(0, max_distance))).alias("wider")
    )
    pairs = []
    while True:
        entries = masked.selectExpr(
            "fingerprint", "bigint(wider) AS mask", "fingerprint & wider AS key"
        )
        bucket_sizes = materialize(
            entries.groupBy(*bucket_cols).agg(F.expr("count(*) AS n")).filter("n > 1")
        )
        members = materialize(
            lookup(
                entries, bucket_sizes, bucket_cols, "inner", counts=bucket_sizes
            ).distinct()
        )
        left, right = (
            members.filter(~needs_split).selectExpr(
                *bucket_cols, f"fingerprint AS {alias}"
            )
            for alias in "ab"
        )
        pairs.append(
            left.join(right, bucket_cols)
            .filter(f"a < b AND bit_count(a ^ b) <= {max_distance}")
            .select("a", "b")
        )

        masks_to_split = (
            bucket_sizes.filter(needs_split).select("mask").distinct().collect()
        )
        if not masks_to_split:
            return union_all(pairs).distinct()
        mask_pairs = [
            (mask, extended)
            for (mask,) in masks_to_split
            for extended in _extend_mask(mask, max_distance)
        ]
        splits = create_small_table(spark, mask_pairs, "mask BIGINT, wider BIGINT")
        masked = lookup(members.filter(needs_split), splits, "mask", "inner")


def _extend_mask(mask: int, max_distance: int) -> list[int]:
    """Split the unmasked bits into blocks and return one mask for each way to exclude `max_distance` blocks."""
    unmasked_bits = [
        1 << bit for bit in range(_FINGERPRINT_BITS) if not mask >> bit & 1
    ]
    num_blocks = min(max_distance + _MATCHING_BLOCKS, len(unmasked_bits))
    blocks = [sum(unmasked_bits[offset::num_blocks]) for offset in range(num_blocks)]
    return [
        ~int.from_bytes(sum(excluded).to_bytes(8), signed=True)
        for excluded in combinations(blocks, max_distance)
    ]


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: each bit is set if it is set in over half of the word shingles' XXH64 hashes.

    The text is split on ASCII whitespace, with A-Z lowercased. Text with fewer than `shingle_words` words is
    treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _fingerprint_batch(
    shingle_words: int, rows: pa.RecordBatch
) -> Iterator[tuple[int]]:
    return (
        (compute_fingerprint(text, shingle_words),)
        for text in to_utf8_list(rows["text"])
    )
