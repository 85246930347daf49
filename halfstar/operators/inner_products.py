"""Exact top-k items per user by bias plus inner product, without scoring every user-item pair.

All users are first scored against the head, a bounded set of items with the highest score bounds. This gives each
user a threshold (`floor`), their k-th best score so far, and finalizes the users whose threshold no tail item can
reach. For the remaining users, tail items are bucketed by vector direction. Within a bucket, an item's score is at
most its bias plus its norm times the largest projection of the user's vector onto any direction in the bucket (bounds
similar to LEMP; Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015). Each bucket is searched in tiers of increasing size
for as long as its remaining items can reach the user's threshold.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.front_scan import ROUNDING_TOLERANCE, top_k_in_head
from halfstar.operators.joins import lookup, semi_join
from halfstar.operators.ordering import Order, running_totals, top_per_group, top_ranked
from halfstar.operators.stacking import union_all
from halfstar.sources.scratch import materialize

ITEM_BLOCK_SIZE = 512

_USERS_PER_BUCKET = 2048
_TIER_GROWTH = 8
_NORM_LEVELS = 64
_SCORE_SCHEMA = "user_id BIGINT, item_id BIGINT, score DOUBLE"

# The head holds this many blocks of top items for each of a small, a large and the maximum user norm.
_HEAD_BLOCKS = 16
_USERS_PER_HEAD_BUCKET = 1 << 15

# A direction is a cell of a grid over the first coordinates of a unit vector, so there are at most 4^4 of them.
_GRID_AXES, _GRID_STEPS = 4, 4
_NUM_DIRECTIONS = _GRID_STEPS**_GRID_AXES

_NORM_EXPR = "sqrt(aggregate(vector, 0D, (squares, x) -> squares + x * x)) AS length"


def top_inner_products(
    users: DataFrame,
    items: DataFrame,
    seen: DataFrame,
    k: int,
    shelf_size: int = ITEM_BLOCK_SIZE,
    scored_pairs: Accumulator | None = None,
) -> DataFrame:
    """Return `user_id`, `item_id`, `score` and `rank` for each user's top k items, excluding the pairs in `seen`.

    `users` and `items` each need an id and a `vector`, and items also need a `bias`. An optional user `bias` is added
    to all of that user's scores. Ties go to the smaller item id. `shelf_size` is the number of items per block. All
    three inputs are scanned more than once. The number of scores computed is added to `scored_pairs`, if given.
    """
    users = users.selectExpr(
        "user_id",
        "vector",
        _NORM_EXPR,
        f"{'bias' if 'bias' in users.columns else '0D'} AS lift",
    )
    n_users, mean_norm, max_norm, n_dims = users.selectExpr(
        "count(*)",
        "coalesce(avg(length), 0)",
        "coalesce(max(length), 0)",
        "greatest(max(size(vector)), 1)",
    ).first()
    norm_step = (max_norm or 1.0) / _NORM_LEVELS
    users = users.withColumn("level", F.expr(f"int(ceil(length / {norm_step}D))"))
    items = items.selectExpr("item_id", "bias", "vector", _NORM_EXPR)
    reference_norms = (mean_norm / 2, 2 * mean_norm, max_norm)
    top_items = union_all(
        top_ranked(items, _upper_bound_order(norm), _HEAD_BLOCKS * shelf_size)
        for norm in reference_norms
    )
    head_items = materialize(
        top_per_group(top_items, ["item_id"], ["rank"], 1, "copy").drop("copy")
    )
    tail_items = items.join(head_items, "item_id", "anti")

    head_scores = materialize(
        _score_head_items(
            users,
            n_users,
            head_items,
            tail_items,
            seen,
            k,
            shelf_size,
            norm_step,
            scored_pairs,
        )
    )
    valid_scores = head_scores.filter("score > double('-inf')")
    results = valid_scores.filter("NOT is_open").drop("is_open")
    thresholds = materialize(
        head_scores.filter(f"is_open AND rank = {k}").selectExpr(
            "user_id", "score AS floor"
        )
    )
    if not thresholds.isEmpty():
        active_users = materialize(users.join(thresholds, "user_id"))
        candidate_items = _with_direction(
            _prune_items_by_bound(tail_items, active_users, norm_step), n_dims
        )
        top_k = materialize(valid_scores.filter("is_open").drop("is_open", "lift"))
        top_k = _search_tiers(
            active_users,
            candidate_items,
            top_k,
            seen,
            k,
            shelf_size,
            mean_norm,
            norm_step,
            n_dims,
            scored_pairs,
        )
        results = results.unionByName(
            top_k.join(active_users.select("user_id", "lift"), "user_id")
        )
    return results.selectExpr("user_id", "item_id", "lift + score AS score", "rank")


def _upper_bound_order(user_norm: float) -> Order:
    return [F.expr(f"bias + length * {user_norm}D").desc(), "item_id"]


def _score_upper_bounds(norm_step: float) -> Column:
    """Aggregate the items into an array of score upper bounds, one per user norm level, `norm_step` apart."""
    bounds = (
        f"max(bias + length * {level * norm_step}D) + {ROUNDING_TOLERANCE}D"
        for level in range(_NORM_LEVELS + 2)
    )
    return F.expr(f"array({', '.join(bounds)}) AS reach")


def _score_head_items(
    users: DataFrame,
    n_users: int,
    head_items: DataFrame,
    tail_items: DataFrame,
    seen: DataFrame,
    k: int,
    shelf_size: int,
    norm_step: float,
    scored_pairs: Accumulator | None,
) -> DataFrame:
    """Return k rows per user with their top head items. `is_open` flags users for whom a tail item may rank higher."""
    tail_bounds = np.array(
        tail_items.agg(_score_upper_bounds(norm_step)).first().reach, float
    )
    norm_levels = np.arange(len(tail_bounds)) * norm_step

    def score_bucket(bucket_rows: pa.Table, item_rows: pa.Table) -> pa.Table:
        user_rows = bucket_rows.filter(bucket_rows["item_id"].is_null())
        seen_rows = bucket_rows.filter(bucket_rows["item_id"].is_valid())
        top_item_ids, scores, n_scored = top_k_in_head(
            user_rows, item_rows.sort_by("rank"), seen_rows, k, shelf_size, norm_levels
        )
        if scored_pairs is not None:
            scored_pairs.add(n_scored)
        is_open = tail_bounds[user_rows["level"].to_numpy()] >= scores[:, -1]
        user_columns = {
            "user_id": user_rows["user_id"].to_numpy(),
            "lift": user_rows["lift"].to_numpy(),
            "is_open": is_open,
        }
        ranks = np.tile(np.arange(1, k + 1, dtype=np.int32), len(user_rows))
        item_columns = {
            "item_id": top_item_ids.ravel(),
            "score": scores.ravel(),
            "rank": ranks,
        }
        return pa.table(
            {name: values.repeat(k) for name, values in user_columns.items()}
            | item_columns
        )

    n_buckets = max(1, math.ceil(n_users / _USERS_PER_HEAD_BUCKET))
    seen_in_head = semi_join(
        seen.select("user_id", "item_id"), head_items, "item_id"
    ).distinct()
    user_side = users.drop("length").unionByName(seen_in_head, allowMissingColumns=True)
    user_side = user_side.withColumn(
        "lane", F.expr(f"pmod(xxhash64(user_id), {n_buckets})")
    )
    item_side = head_items.withColumn(
        "lane", F.expr(f"explode(sequence(0L, {n_buckets - 1}))")
    )
    user_side, item_side = (
        df.repartition(n_buckets, "lane").groupBy("lane")
        for df in (user_side, item_side)
    )
    return user_side.cogroup(item_side).applyInArrow(
        score_bucket, f"{_SCORE_SCHEMA}, rank INT, lift DOUBLE, is_open BOOLEAN"
    )


def _prune_items_by_bound(
    items: DataFrame, users: DataFrame, norm_step: float
) -> DataFrame:
    """Keep the items whose upper bound reaches the lowest user threshold (`floor`) of at least one norm `level`."""
    min_thresholds = users.groupBy("level").agg(F.min("floor")).collect()
    conditions = (
        f"bias + length * {level * norm_step}D + {ROUNDING_TOLERANCE}D >= double('{threshold}')"
        for level, threshold in min_thresholds
    )
    return items.filter(f"array_contains(array({', '.join(conditions)}), true)")


def _search_tiers(
    users: DataFrame,
    tail_items: DataFrame,
    top_k: DataFrame,
    seen: DataFrame,
    k: int,
    shelf_size: int,
    mean_norm: float,
    norm_step: float,
    n_dims: int,
    scored_pairs: Accumulator | None,
) -> DataFrame:
    """Search the tail items tier by tier, merging any that rank higher into each user's `top_k`."""
    active_users = users.select("user_id", "vector", "length")
    finished = []
    tail_items = materialize(
        running_totals(
            tail_items, _upper_bound_order(mean_norm), {"place": "1"}, by=["direction"]
        )
    )

    start = 0
    stop = max(1, shelf_size // (2 * _TIER_GROWTH))
    while not (remaining := tail_items.filter(f"place > {start}")).isEmpty():
        thresholds = active_users.join(top_k.filter(f"rank = {k}"), "user_id", "left")
        thresholds = thresholds.selectExpr(
            *active_users.columns, "coalesce(score, double('-inf')) AS floor"
        )
        candidate_users = materialize(
            _prune_users_by_bound(thresholds, remaining, norm_step, n_dims)
        )
        if candidate_users.isEmpty():
            break
        active_users = candidate_users.select(*active_users.columns)
        seen = materialize(semi_join(seen, candidate_users, "user_id"))
        block_id = F.expr(
            f"direction + {_NUM_DIRECTIONS} * ((place - {start + 1}) div {shelf_size})"
        )
        tier = remaining.filter(f"place <= {stop}").withColumn("shelf", block_id)
        user_directions = candidate_users.withColumn(
            "direction", F.explode("directions")
        )
        user_blocks = lookup(
            user_directions,
            tier.select("direction", "shelf").distinct(),
            "direction",
            "inner",
            from_files=True,
        )
        finished.append(top_k.join(candidate_users, "user_id", "anti"))
        previous_scores = top_k.join(candidate_users, "user_id", "semi").drop("rank")
        scores = _score_item_blocks(
            user_blocks, tier, seen, k, scored_pairs
        ).unionByName(previous_scores)
        top_k = materialize(
            top_per_group(scores, ["user_id"], [F.desc("score"), "item_id"], k)
        )
        start, stop = stop, stop * _TIER_GROWTH
    return union_all([*finished, top_k])


def _with_direction(items: DataFrame, n_dims: int) -> DataFrame:
    cell_terms = (
        f"least(int((unit[{axis}] + 1) * {_GRID_STEPS / 2}), {_GRID_STEPS - 1}) * {_GRID_STEPS**axis}"
        for axis in range(min(n_dims, _GRID_AXES))
    )
    normalized = items.withColumn(
        "unit", F.expr("transform(vector, x -> coalesce(try_divide(x, length), 0))")
    )
    return normalized.withColumn("direction", F.expr(" + ".join(cell_terms)))


def _prune_users_by_bound(
    users: DataFrame, items: DataFrame, norm_step: float, n_dims: int
) -> DataFrame:
    """Keep the users whose threshold (`floor`) some item might reach, and add the `directions` of those items.

    Each direction's upper bound is precomputed at levels `norm_step` apart, and a user's projection is rounded
    up to the next level.
    """
    upper_bounds = _score_upper_bounds(norm_step)
    bounding_box = [
        F.expr(f"{agg}(unit[{axis}]) AS {agg}{axis}")
        for axis in range(n_dims)
        for agg in ("min", "max")
    ]
    buckets = (
        items.groupBy("direction")
        .agg(upper_bounds, *bounding_box)
        .selectExpr("collect_list(struct(*))")
    )
    max_projection = " + ".join(
        f"greatest(vector[{axis}] * b.min{axis}, vector[{axis}] * b.max{axis})"
        for axis in range(n_dims)
    )
    level = f"int(ceil(greatest(least({max_projection}, length), 0) / {norm_step}D))"
    return (
        users.withColumns(
            {"reach": items.agg(upper_bounds).scalar(), "buckets": buckets.scalar()}
        )
        .filter(f"reach[int(ceil(length / {norm_step}D))] >= floor")
        # Predicates are not pushed below a generator, so the size filter does not re-evaluate the bucket filter.
        .selectExpr(
            *users.columns,
            f"explode(array(filter(buckets, b -> b.reach[{level}] >= floor).direction))",
        )
        .withColumnRenamed("col", "directions")
        .filter("size(directions) > 0")
    )


def _score_item_blocks(
    user_blocks: DataFrame,
    items: DataFrame,
    seen: DataFrame,
    k: int,
    scored_pairs: Accumulator | None,
) -> DataFrame:
    """Return the top k unseen items, including ties, that reach the user's threshold in each item block (`shelf`).

    A task multiplies one item block by one hash bucket (`lane`) of its users, so both matrices have a bounded size.
    """
    user_counts = materialize(user_blocks.groupBy("shelf").agg(F.expr("count(*) AS n")))
    bucket_counts = user_counts.selectExpr(
        "shelf", f"ceil(n / {_USERS_PER_BUCKET}) AS lanes"
    )
    seen_by_block = (
        lookup(seen, items.select("item_id", "shelf"), "item_id", "inner")
        .groupBy("user_id", "shelf")
        .agg(F.collect_set("item_id").alias("seen"))
    )
    user_blocks = lookup(
        user_blocks, bucket_counts, "shelf", "inner", counts=user_counts
    )
    user_blocks = user_blocks.selectExpr(
        "user_id", "vector", "floor", "shelf", "pmod(xxhash64(user_id), lanes) AS lane"
    )
    user_blocks = user_blocks.join(seen_by_block, ["user_id", "shelf"], "left")
    block_buckets = bucket_counts.selectExpr(
        "shelf", "explode(sequence(0, lanes - 1)) AS lane"
    )
    replicated_items = lookup(
        block_buckets,
        items.select("shelf", "item_id", "bias", "vector"),
        "shelf",
        "inner",
    )

    def score_block(user_rows: pa.Table, item_rows: pa.Table) -> pa.Table:
        item_rows = item_rows.sort_by("item_id")
        item_ids = item_rows["item_id"].to_numpy()
        user_vectors = (
            user_rows["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(user_rows), -1)
        )
        item_vectors = (
            item_rows["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, user_vectors.shape[1])
        )
        # Sum one dimension at a time, so that identical items get identical scores regardless of their block.
        scores = np.tile(item_rows["bias"].to_numpy(), (len(user_rows), 1))
        for user_axis, item_axis in zip(user_vectors.T, item_vectors.T):
            scores += np.outer(user_axis, item_axis)
        if scored_pairs is not None:
            scored_pairs.add(scores.size)

        seen_lists = user_rows["seen"].combine_chunks()
        seen_user_indices = np.repeat(
            np.arange(len(scores)), seen_lists.value_lengths().fill_null(0).to_numpy()
        )
        scores[
            seen_user_indices,
            np.searchsorted(item_ids, seen_lists.flatten().to_numpy()),
        ] = -np.inf

        thresholds = np.maximum(user_rows["floor"].to_numpy(), np.finfo(float).min)
        if len(item_ids) > k:
            thresholds = np.maximum(thresholds, np.partition(scores, -k, axis=1)[:, -k])
        rows, columns = np.nonzero(scores >= thresholds[:, None])
        return pa.table(
            {
                "user_id": user_rows["user_id"].take(rows),
                "item_id": item_ids[columns],
                "score": scores[rows, columns],
            }
        )

    return (
        user_blocks.groupBy("shelf", "lane")
        .cogroup(replicated_items.groupBy("shelf", "lane"))
        .applyInArrow(score_block, _SCORE_SCHEMA)
    )
