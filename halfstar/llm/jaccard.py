"""Exact Jaccard verification of bucketed texts, without enumerating every pair in a bucket.

Two texts are linked if and only if they share a bucket and are similar, whatever the bucket size. There are three steps:

1. Compare each member with its bucket's pivot, the text with the most copies. This merges a group of
   near-duplicates of any size with one comparison per member and band.
2. Apply prefix filtering to buckets with many unresolved texts, such as lines generated from one template. Texts are
   compared only if they also share one of their rarest shingles, as similar texts must (Bayardo, Ma and Srikant, 2007).
3. Compare buckets that still contain several components in tiles of bounded size. Members of the largest component
   are not compared with each other, and each tile emits only the edges that merge two components.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.batches import to_code_points, slice_batches
from halfstar.llm.components import connected_components
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize

TEXTS_PER_TILE = 256

# Above this many tiles of unresolved texts, prefix filtering a bucket is cheaper than comparing it directly.
_LARGE_BUCKET_TILES = 2

_EDGES_SCHEMA = "a BIGINT, b BIGINT"
_PAIR_SLICE_BYTES = 1 << 16
_SHINGLES_PER_MATMUL = 4096


def cluster_similar_texts(
    buckets: DataFrame,
    texts: DataFrame,
    shingle_chars: int,
    threshold: float,
    tile_texts: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Return each `node` that is similar to another in one of its buckets, with its connected `component`.

    Both inputs must be materialized: `buckets` holds distinct (`bucket`, `node`) rows, and `texts` holds each
    `node`'s `text` and number of `copies`. Every text must be at least one shingle long.
    """
    by_bucket = buckets.join(texts.select("node", "copies"), "node").groupBy("bucket")
    pivots = materialize(
        by_bucket.agg(
            F.expr("max(struct(copies, node)).node AS pivot"), F.expr("count(*) AS n")
        )
    )
    non_pivots = materialize(
        lookup(buckets, pivots, "bucket", counts=pivots).filter("node != pivot")
    )
    components = connected_components(
        _find_pivot_edges(non_pivots, texts, shingle_chars, threshold)
    )
    members = non_pivots.filter("n > 2").join(components, "node", "left")
    members = members.selectExpr(
        "bucket", "node", "coalesce(component, node) AS component", "true AS leads"
    )
    assignments = _assign_tiles(members, tile_texts)
    is_large = F.col("rest_tiles") > _LARGE_BUCKET_TILES
    small_buckets = assignments.filter(~is_large).withColumn(
        "origins", F.array("bucket")
    )
    tiled_texts = small_buckets.join(texts.select("node", "text"), "node")
    if not assignments.filter(is_large).isEmpty():
        origins = (
            assignments.filter(is_large)
            .groupBy("node", "component")
            .agg(F.collect_list("bucket").alias("origins"))
        )
        large_bucket_texts = materialize(origins.join(texts, "node").hint("rebalance"))
        rebucketed = _assign_tiles(
            build_prefix_filter_buckets(large_bucket_texts, shingle_chars, threshold),
            tile_texts,
        )
        tiled_texts = tiled_texts.unionByName(
            rebucketed.join(
                large_bucket_texts.select("node", "text", "origins"), "node"
            )
        )
    return connected_components(
        components.toDF("a", "b").unionByName(
            _find_tile_edges(tiled_texts, shingle_chars, threshold)
        )
    )


def _find_pivot_edges(
    non_pivots: DataFrame, texts: DataFrame, shingle_chars: int, threshold: float
) -> DataFrame:
    pairs = (
        non_pivots.select("pivot", "node")
        .distinct()
        .join(texts.select("node", "text"), "node")
    )
    text_pairs = lookup(
        pairs,
        texts.selectExpr("node AS pivot", "text AS pivot_text"),
        "pivot",
        "inner",
        like=non_pivots,
    )
    return text_pairs.mapInArrow(
        partial(_verify_pairs, shingle_chars, threshold), _EDGES_SCHEMA
    )


def build_prefix_filter_buckets(
    texts: DataFrame, shingle_chars: int, threshold: float
) -> DataFrame:
    """Assign each `node` and its `component` to one `bucket` per shingle that may be the rarest it shares with a match.

    A pair's overlap is at most the number of shingles either text has `remaining` from that shingle on. The bound is
    tighter for the text with fewer shingles, so in any similar pair at least one has `leads` set in a shared bucket.
    """
    shingle_set = F.array_distinct(
        F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{{shingle_chars}}}))."))
    )
    shingles = texts.select("node", "component", shingle_set.alias("own")).selectExpr(
        "*", "size(own) AS size"
    )
    shingles = shingles.selectExpr(
        "node", "component", "size", "explode_outer(own) AS shingle"
    )
    shared_counts = materialize(
        shingles.groupBy("shingle").agg(F.expr("count(*) AS n")).filter("n > 1")
    )
    remaining = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("n"), "shingle")
    )
    ranked = lookup(
        shingles, shared_counts, "shingle", "inner", counts=shared_counts
    ).withColumn("remaining", remaining)
    in_index_prefix = F.expr("remaining / (2L * size - remaining)") >= threshold
    return ranked.filter(F.expr("remaining / size") >= threshold).select(
        F.xxhash64("shingle").alias("bucket"),
        "node",
        "component",
        in_index_prefix.alias("leads"),
    )


def _assign_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Hash-partition each bucket that may still contain an edge into tiles of about `tile_size` members.

    The last tiles hold the main group, whose members need not be compared with each other: either the largest
    component or all members with `leads` false, whichever is larger. The rest go into the first tiles, which are
    compared with every tile.
    """
    members = materialize(members)
    component_sizes = members.groupBy("bucket", "component").agg(
        F.expr("count(*) AS n"), F.expr("count_if(NOT leads) AS led")
    )
    bucket_sizes = component_sizes.groupBy("bucket").agg(
        F.expr("max(struct(n, component)) AS largest"),
        F.expr("sum(n) AS n"),
        F.expr("sum(led) AS led"),
    )
    unresolved_buckets = bucket_sizes.withColumn(
        "n_main", F.greatest("largest.n", "led")
    ).filter("n_main < n")
    layouts = unresolved_buckets.selectExpr(
        "bucket",
        "if(largest.n = n_main, largest.component, NULL) AS main",
        f"ceil((n - n_main) / {tile_size}) AS rest_tiles",
        f"ceil(n_main / {tile_size}) AS main_tiles",
    )
    is_main = "coalesce(component = main, NOT leads)"
    assignments = lookup(
        members, materialize(layouts), "bucket", "inner", from_files=True
    ).selectExpr(
        "bucket",
        "node",
        "component",
        "rest_tiles",
        f"if({is_main}, rest_tiles + pmod(xxhash64(node), main_tiles), pmod(xxhash64(node), rest_tiles)) AS tile",
        f"rest_tiles + if({is_main}, 0, main_tiles) AS tiles_to_meet",
    )
    return materialize(assignments)


def _find_tile_edges(
    tiled_texts: DataFrame, shingle_chars: int, threshold: float
) -> DataFrame:
    """Return edges between the components of similar texts that are in the same tile pair and share an original bucket."""
    replicated = tiled_texts.withColumn(
        "other", F.expr("explode(sequence(0, tiles_to_meet - 1))")
    )
    tile_pairs = replicated.groupBy(
        "bucket", F.least("tile", "other"), F.greatest("tile", "other")
    ).agg(
        F.expr("sort_array(collect_list(struct(component, text, origins))) AS members")
    )
    candidate_groups = tile_pairs.select("members").filter("size(members) > 1")
    return candidate_groups.mapInArrow(
        partial(_verify_tiles, shingle_chars, threshold), _EDGES_SCHEMA
    )


def build_shingle_sets(texts: pa.Array, shingle_chars: int) -> list[np.ndarray]:
    """Encode each text's distinct shingles as integer IDs that are collision-free within `texts`.

    A shingle's characters are the digits of its ID. Partial IDs are replaced by their dense rank before they would
    overflow 64 bits.
    """
    code_points, lengths = to_code_points(texts)
    digits = np.cumsum(np.bincount(code_points) > 0)[code_points] - 1
    base, upper_bound = int(digits.max()) + 1, 1
    shingle_ids = np.zeros(len(digits) - shingle_chars + 1, np.int64)
    for offset in range(shingle_chars):
        if upper_bound * base >= 2**63:
            shingle_ids, upper_bound = np.unique(shingle_ids, return_inverse=True)[
                1
            ], len(shingle_ids)
        shingle_ids *= base
        shingle_ids += digits[offset : offset + len(shingle_ids)]
        upper_bound *= base
    spans = zip(lengths.tolist(), np.cumsum(lengths).tolist())
    sorted_ids = (
        np.sort(shingle_ids[end - length : end - shingle_chars + 1])
        for length, end in spans
    )
    return [ids[_find_run_starts(ids)] for ids in sorted_ids]


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return is_run_start


def _verify_pairs(
    shingle_chars: int, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _PAIR_SLICE_BYTES):
        pivots, first_rows, pivot_indices = np.unique(
            batch["pivot"].to_numpy(), return_index=True, return_inverse=True
        )
        shingle_sets = build_shingle_sets(
            pa.concat_arrays([batch["pivot_text"].take(first_rows), batch["text"]]),
            shingle_chars,
        )
        edges = []
        for node, pivot_idx, shingles in zip(
            batch["node"].to_pylist(), pivot_indices, shingle_sets[len(pivots) :]
        ):
            combined = np.sort(np.concatenate([shingles, shingle_sets[pivot_idx]]))
            intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
            if intersection_size / (len(combined) - intersection_size) >= threshold:
                edges.append((pivots[pivot_idx], node))
        yield _edges_to_batch(edges)


def _verify_tiles(
    shingle_chars: int, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = []
        for members in batch["members"]:
            components, texts, origins = members.values.flatten()
            is_linked = (
                pairwise_jaccard(build_shingle_sets(texts, shingle_chars)) >= threshold
            )
            if np.triu(is_linked, 1).any():
                is_linked &= (
                    pairwise_jaccard(origins.to_numpy(zero_copy_only=False)) > 0
                )
                edges += _find_spanning_edges(components.to_numpy(), is_linked)
        yield _edges_to_batch(edges)


def pairwise_jaccard(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute Jaccard similarity for all off-diagonal pairs of sets by multiplying indicator matrices of shared values."""
    sizes = np.array([len(items) for items in sets])
    values = np.concatenate(sets)
    order = np.argsort(values)
    is_run_start = _find_run_starts(values[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersection_sizes = np.zeros((len(sets), len(sets)))
    for first_column in range(
        0, np.count_nonzero(is_run_start[is_shared]), _SHINGLES_PER_MATMUL
    ):
        start, stop = np.searchsorted(
            columns, [first_column, first_column + _SHINGLES_PER_MATMUL]
        )
        indicators = np.zeros(
            (len(sets), columns[stop - 1] - first_column + 1), np.float32
        )
        indicators[rows[start:stop], columns[start:stop] - first_column] = 1
        intersection_sizes += indicators @ indicators.T
    return intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)


def _find_spanning_edges(
    components: np.ndarray, is_similar: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of edges between components that puts every similar pair in the same component."""
    for member in np.flatnonzero(
        (is_similar & (components[:, None] != components)).any(axis=1)
    ):
        root = components[member]
        for neighbor in set(components[is_similar[member]].tolist()) - {root}:
            components = np.where(components == neighbor, root, components)
            yield root, neighbor


def _edges_to_batch(edges: Sequence[tuple[int, int]]) -> pa.RecordBatch:
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.record_batch({"a": a, "b": b})
