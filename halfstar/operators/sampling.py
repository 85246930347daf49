"""Seeded samples of users and movies, and the user-item presence matrices built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import SAMPLE_SIZE, SEED
from halfstar.operators.joins import semi_join
from halfstar.operators.ordering import rank_all, top_ranked
from halfstar.sources.scratch import materialize


def sample_keys(
    df: DataFrame, key: str, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Uniformly sample exactly `size` distinct values of `key`, or return all of them if there are fewer."""
    seeded_hash = F.md5(F.concat_ws("|", F.lit(f"{seed}:{key}"), key))
    return materialize(df.select(key).distinct().orderBy(seeded_hash, key).limit(size))


def _raters_per_item(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Collect the sampled users who rated each item into `raters`. The sample size bounds each array."""
    return (
        semi_join(ratings, users, "user_id")
        .groupBy("item_id")
        .agg(F.collect_set("user_id").alias("raters"))
    )


def _cells(items: DataFrame, users: DataFrame) -> DataFrame:
    """Explode each item into one row per sampled user, adding `user_pos`, `user_id` and `rated`."""
    user_ids = users.agg(F.sort_array(F.collect_list("user_id"))).scalar()
    cells = items.withColumn("sample", user_ids).selectExpr(
        "*", "posexplode(sample) AS (user_index, user_id)"
    )
    return cells.selectExpr(
        "*", "user_index + 1 AS user_pos", "array_contains(raters, user_id) AS rated"
    )


def presence_pivot(
    ratings: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Return one matrix row per sampled user: `item_ids` lists the columns, and `cells` holds 1 if rated, else null.

    The column list is computed once and only rated cells are shuffled; the gaps are padded with nulls afterwards.
    """
    users = sample_keys(ratings, "user_id", size, seed)
    ranked_items = materialize(
        rank_all(materialize(_raters_per_item(ratings, users)), ["item_id"])
    )
    rated_cells = ranked_items.selectExpr(
        "explode(raters) AS user_id", "int(rank) AS place"
    )
    gap_size = "place - 1 - coalesce(get(places, index - 1), 0)"
    leading_cells = f"flatten(transform(places, (place, index) -> array_append(array_repeat(int(NULL), {gap_size}), 1)))"
    trailing_nulls = "array_repeat(int(NULL), size(item_ids) - element_at(places, -1))"
    return (
        rated_cells.groupBy("user_id")
        .agg(F.expr("sort_array(collect_list(place)) AS places"))
        .withColumn(
            "item_ids",
            ranked_items.agg(F.sort_array(F.collect_list("item_id"))).scalar(),
        )
        .selectExpr(
            "user_id", "item_ids", f"concat({leading_cells}, {trailing_nulls}) AS cells"
        )
    )


def sparsity_grid(
    ratings: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Cross sampled users with a sample of the items they rated, flagging each cell as `rated` or not."""
    users = sample_keys(ratings, "user_id", size, seed)
    rated_items = materialize(_raters_per_item(ratings, users))
    items = top_ranked(
        semi_join(
            rated_items, sample_keys(rated_items, "item_id", size, seed), "item_id"
        ),
        ["item_id"],
        size,
    )
    return _cells(items, users).selectExpr(
        "rank AS item_pos", "user_pos", "item_id", "user_id", "rated"
    )
