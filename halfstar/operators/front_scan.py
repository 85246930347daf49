"""Executor-side top-k search over the head (most promising) items for one partition of users."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUNDING_TOLERANCE = 1e-9

_USER_BATCH_SIZE = 512


def top_k_in_head(
    users: pa.Table,
    head_items: pa.Table,
    seen: pa.Table,
    k: int,
    block_size: int,
    norm_bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the ids and scores of each user's top k unseen items, and the number of user-item pairs scored.

    Scores are padded with -inf. `norm_bounds[level]` is an upper bound on the vector norm of users at that `level`.
    An item block is pruned for a user when its score upper bound is below the user's current k-th best score.
    """
    top_ids = np.zeros((len(users), k), np.int64)
    top_scores = np.full((len(users), k), -np.inf)
    n_scored = 0
    if not len(users) or not len(head_items):
        return top_ids, top_scores, n_scored
    item_ids, biases, item_norms = (
        head_items[name].to_numpy() for name in ("item_id", "bias", "length")
    )
    user_vectors = _to_vector_matrix(users)
    item_vectors = _to_vector_matrix(head_items)
    levels = users["level"].to_numpy()
    # User ids missing from `users` map to an extra sentinel row at the end of the mask.
    seen_user_idx = (
        pc.index_in(seen["user_id"], users["user_id"].combine_chunks())
        .fill_null(len(users))
        .to_numpy()
    )
    seen_item_idx = pc.index_in(
        seen["item_id"], head_items["item_id"].combine_chunks()
    ).to_numpy()

    for start in range(0, len(head_items), block_size):
        block = slice(start, start + block_size)
        upper_bounds = (
            biases[block, None] + item_norms[block, None] * norm_bounds
        ).max(axis=0) + ROUNDING_TOLERANCE
        active_users = np.flatnonzero(upper_bounds[levels] >= top_scores[:, -1])
        is_seen = np.zeros((len(users) + 1, len(biases[block])), bool)
        in_block = seen_item_idx - seen_item_idx % block_size == start
        is_seen[seen_user_idx[in_block], seen_item_idx[in_block] - start] = True
        for batch_start in range(0, len(active_users), _USER_BATCH_SIZE):
            batch = active_users[batch_start : batch_start + _USER_BATCH_SIZE]
            approx_scores = user_vectors[batch] @ item_vectors[block].T
            approx_scores += biases[block]
            approx_scores[is_seen[batch]] = -np.inf
            n_scored += approx_scores.size
            thresholds = (
                np.partition(approx_scores, -k, axis=1)[:, -k]
                if start == 0 and approx_scores.shape[1] > k
                else top_scores[batch, -1]
            )
            is_candidate = (
                approx_scores
                >= np.maximum(thresholds - ROUNDING_TOLERANCE, np.finfo(float).min)[
                    :, None
                ]
            )
            batch_idx, item_idx = np.divmod(
                np.flatnonzero(is_candidate), approx_scores.shape[1]
            )
            user_idx = batch[batch_idx]
            item_idx = start + item_idx
            # Rescore one dimension at a time so that identical items get identical scores regardless of their block.
            exact_scores = biases[item_idx]
            for products in (user_vectors[user_idx] * item_vectors[item_idx]).T:
                exact_scores += products
            _merge_top_k(
                top_ids, top_scores, user_idx, item_ids[item_idx], exact_scores
            )
    return top_ids, top_scores, n_scored


def _to_vector_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _merge_top_k(
    top_ids: np.ndarray,
    top_scores: np.ndarray,
    user_idx: np.ndarray,
    item_ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge scored candidates into each user's top-k arrays in place. Ties go to the smaller item id."""
    updated_users = np.unique(user_idx)
    k = top_ids.shape[1]
    user_idx = np.append(user_idx, updated_users.repeat(k))
    item_ids = np.append(item_ids, top_ids[updated_users])
    scores = np.append(scores, top_scores[updated_users])
    order = np.lexsort([item_ids, -scores, user_idx])
    top_idx = order[user_idx[order].searchsorted(updated_users)[:, None] + np.arange(k)]
    top_ids[updated_users], top_scores[updated_users] = (
        item_ids[top_idx],
        scores[top_idx],
    )
