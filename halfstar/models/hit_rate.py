"""Hit rate and recall of top-k recommendations, measured against the held-out movies each user liked."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.concurrency import run_concurrently
from halfstar.defaults import TOP_N
from halfstar.models.blend import BlendedModel
from halfstar.models.liking import LIKE_THRESHOLD
from halfstar.models.toplists import recommend_unseen
from halfstar.operators.joins import keep_known_keys, lookup
from halfstar.operators.skew import bounded_tasks
from halfstar.operators.stacking import union_with_label
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import USER_ITEM_KEY

RECOMMENDERS = ("additive", "popular", "factor")


def count_hits_per_user(
    train: DataFrame,
    test: DataFrame,
    k: int = TOP_N,
    like_threshold: float = LIKE_THRESHOLD,
) -> DataFrame:
    """Return `n_liked`, each recommender's hit count and the `factor_items` for every user with a liked candidate.

    A user's candidates are the training movies they have not rated in `train`. A candidate is liked if any of
    their test ratings for it is at least `like_threshold`. The recommenders select the top k candidates by item
    effect, by rating count and by factor model prediction. Recommendations are generated only for evaluated users.
    """
    blended = BlendedModel.fit(train)
    seen = train.select(*USER_ITEM_KEY)
    positives = (
        test.filter(F.col("rating") >= like_threshold).select(*USER_ITEM_KEY).distinct()
    )
    with bounded_tasks(train.sparkSession, blended.bias.n):
        positives = materialize(
            positives.join(seen.distinct(), list(USER_ITEM_KEY), "anti")
        )
    liked = materialize(keep_known_keys(positives, seen))
    users = materialize(liked.select("user_id").distinct())

    bias, factors = (
        replace(model, users=materialize(model.users.join(users, "user_id", "semi")))
        for model in (blended.bias, blended.factors)
    )
    recommendations = run_concurrently(
        train.sparkSession,
        lambda: recommend_unseen(bias, seen, k),
        lambda: recommend_unseen(bias, seen, k, by="item_n"),
        lambda: factors.recommend(seen, k=k),
    )
    ranked_items_sql = "sort_array(collect_list(if(list = '{0}', struct(rank, item_id), NULL))).item_id AS {0}_items"
    combined = union_with_label("list", dict(zip(RECOMMENDERS, recommendations)))
    with bounded_tasks(train.sparkSession, len(RECOMMENDERS) * k * users.count()):
        top_items = materialize(
            combined.groupBy("user_id").agg(
                *(F.expr(ranked_items_sql.format(name)) for name in RECOMMENDERS)
            )
        )
    return (
        lookup(liked, top_items, "user_id", "inner")
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS n_liked"),
            *(
                F.expr(
                    f"int(count_if(array_contains({name}_items, item_id))) AS {name}_hits"
                )
                for name in RECOMMENDERS
            ),
            F.expr("first(factor_items) AS factor_items"),
        )
    )


def hit_rates(hits: DataFrame) -> DataFrame:
    """Compute `hit_rate` (fraction of users with a hit) and `recall` (fraction of all liked movies found) per `list`."""
    rates = [
        f"struct('{name}' AS list, avg(int({name}_hits > 0)) AS hit_rate, sum({name}_hits) / sum(n_liked) AS recall)"
        for name in RECOMMENDERS
    ]
    return hits.selectExpr(f"array({', '.join(rates)}) AS rates").select(
        F.inline("rates")
    )
