"""Association rules for explainable recommendations: "users who liked these movies also liked that one"."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.models.liking import LIKE_THRESHOLD
from halfstar.operators.itemsets import frequent_itemsets
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize, scratch_scope
from halfstar.sources.tables import USER_ITEM_KEY

# Rule thresholds: absolute support, relative support (among users with at least one like) and confidence.
MIN_USERS = 20
MIN_SHARE = Fraction(1, 1000)
MIN_CONFIDENCE = Fraction(1, 2)


def mine_association_rules(
    ratings: DataFrame,
    min_users: int = MIN_USERS,
    min_share: Fraction = MIN_SHARE,
    min_confidence: Fraction = MIN_CONFIDENCE,
    like_threshold: float = LIKE_THRESHOLD,
) -> DataFrame:
    """Mine rules with an antecedent `liked_items` of any size and a single consequent `item_id`.

    A user likes a movie if any of their ratings of it is at least `like_threshold`. `n_liked`, `n_item` and `n_both`
    count the users who like the antecedent, the consequent and both. `confidence` is `n_both / n_liked`, and `lift`
    is the confidence divided by the consequent's relative support.
    """
    with scratch_scope(ratings.sparkSession) as keep:
        likes = materialize(
            ratings.filter(F.col("rating") >= like_threshold)
            .select(*USER_ITEM_KEY)
            .distinct()
        )
        n_users = likes.select("user_id").distinct().count()
        itemsets = keep(
            frequent_itemsets(likes, max(min_users, math.ceil(min_share * n_users)))
        )

    candidates = itemsets.filter("size(items) > 1").selectExpr(
        "items", "explode(items) AS item_id", "n AS n_both"
    )
    candidates = candidates.withColumn(
        "liked_items", F.expr("array_remove(items, item_id)")
    )
    rules = lookup(
        candidates,
        itemsets.toDF("liked_items", "n_liked"),
        "liked_items",
        "inner",
        from_files=True,
    )
    confident_rules = rules.filter(
        f"n_both * {min_confidence.denominator} >= n_liked * {min_confidence.numerator}"
    )
    item_support = itemsets.filter("size(items) = 1").selectExpr(
        "items[0] AS item_id", "n AS n_item"
    )
    return lookup(
        confident_rules, item_support, "item_id", "inner", like=candidates
    ).selectExpr(
        "liked_items",
        "item_id",
        "n_liked",
        "n_item",
        "n_both",
        "n_both / n_liked AS confidence",
        f"n_both / n_liked * {n_users} / n_item AS lift",
    )
