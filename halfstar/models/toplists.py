"""Top-k movie lists from the item and user bias model: overall, per genre and per user."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import TOP_N, PENALTY
from halfstar.functions.numeric import round_for_comparison, double_lit
from halfstar.models.bias import BiasModel, ItemTotals
from halfstar.operators.enrich import genre_lists, with_titles
from halfstar.operators.joins import lookup, semi_join
from halfstar.operators.ordering import rank_all, top_per_group, top_ranked
from halfstar.operators.stacking import union_with_label
from halfstar.sources.scratch import materialize

PAGE_SIZE = 256


def top_and_bottom_items(
    totals: ItemTotals,
    catalog: DataFrame,
    penalties: Sequence[float] = (0.0, PENALTY),
    k: int = TOP_N,
) -> DataFrame:
    """Return the top and bottom k movies by effect for each penalty `lam`, with titles and labeled by `side`."""

    def rank_top_and_bottom(penalty: float) -> DataFrame:
        effects = totals.effects(penalty)
        sort_key = round_for_comparison("item_effect")
        orders = {"best": sort_key.desc(), "worst": sort_key.asc()}
        return union_with_label(
            "side",
            {
                side: top_ranked(effects, [order, "item_id"], k)
                for side, order in orders.items()
            },
        )

    ranked = union_with_label(
        "lam", {float(penalty): rank_top_and_bottom(penalty) for penalty in penalties}
    )
    return with_titles(ranked, catalog).selectExpr(
        "lam",
        "side",
        "rank",
        "item_id",
        "title",
        "item_n AS n",
        "item_effect AS effect",
    )


def top_items_per_genre(
    totals: ItemTotals, catalog: DataFrame, penalty: float = PENALTY, k: int = TOP_N
) -> DataFrame:
    """Return the top k movies in each `genre` by regularized mean rating (`score`), with titles."""
    scored = (
        totals.effects(penalty)
        .withColumn("score", double_lit(totals.mean) + F.col("item_effect"))
        .join(genre_lists(catalog), "item_id")
        .withColumn("genre", F.explode("genre_list"))
    )
    ranked = top_per_group(
        scored, ["genre"], [round_for_comparison("score").desc(), "item_id"], k
    )
    return with_titles(ranked, catalog).selectExpr(
        "genre", "rank", "item_id", "title", "item_n AS n", "score"
    )


def recommend_unseen(
    model: BiasModel,
    ratings: DataFrame,
    k: int = TOP_N,
    page_size: int = PAGE_SIZE,
    by: str = "item_effect",
) -> DataFrame:
    """Recommend to each user in the model the top k movies they have not rated in `ratings`.

    Movies are ranked by the item table's column `by`, descending; 'item_n' ranks by popularity.

    All users share one global ranking, which avoids a cross join with the catalog. Its first page is enough
    for most users. The rest scan further pages, one row per page. A user with n ratings never needs a rank
    beyond n + k, so the cost stays proportional to the number of ratings.
    """
    order = [round_for_comparison(by).desc(), "item_id"]
    effects = model.items.select("item_id", "item_effect", "item_n")

    first_page = materialize(top_ranked(effects, order, page_size))
    user_ranks = materialize(
        _find_unseen_ranks(
            model.users.withColumn("page", F.lit(0)), first_page, ratings, k, page_size
        )
    )
    complete = user_ranks.filter(f"size(places) = {k}").selectExpr(
        "*", "posexplode(places) AS (index, place)"
    )
    recs = _resolve_ranks_to_items(
        complete.withColumn("rank", F.expr("index + 1")), first_page
    )

    remaining_users = user_ranks.filter(f"size(places) < {k}").drop("places")
    if not remaining_users.isEmpty():
        ranking = materialize(rank_all(effects, order))
        last_page = f"(least(user_n + {k}, {ranking.count()}) - 1) div {page_size}"
        user_pages = remaining_users.withColumn(
            "page", F.expr(f"explode(sequence(0, {last_page}))")
        )
        history = semi_join(ratings, remaining_users, "user_id")
        unseen = _find_unseen_ranks(
            user_pages, ranking, history, k, page_size
        ).withColumn("place", F.explode("places"))
        recs = recs.unionByName(
            _resolve_ranks_to_items(
                top_per_group(unseen, ["user_id"], ["place"], k), ranking
            )
        )
    return recs.withColumn("mean", double_lit(model.mean)).selectExpr(
        "user_id", "rank", "item_id", "mean + item_effect + user_effect AS prediction"
    )


def _find_unseen_ranks(
    user_pages: DataFrame,
    ranking: DataFrame,
    ratings: DataFrame,
    k: int,
    page_size: int,
) -> DataFrame:
    """Add `places` to each (`user_id`, `page`): the first k ranks on that page whose movies the user has not rated."""
    seen_ranks = (
        lookup(ratings, ranking.select("item_id", "rank"), "item_id", "inner")
        .groupBy("user_id", F.expr(f"(rank - 1) div {page_size} AS page"))
        .agg(F.expr("collect_set(bigint(rank)) AS seen"))
    )
    offset = f"bigint(page) * {page_size}"
    candidate_ranks = (
        f"sequence({offset} + 1, {offset} + least(size(seen) + {k}, {page_size}))"
    )
    return (
        user_pages.join(seen_ranks, ["user_id", "page"], "left")
        .withColumn("seen", F.expr("coalesce(seen, array())"))
        .withColumn(
            "places", F.expr(f"slice(array_except({candidate_ranks}, seen), 1, {k})")
        )
        .drop("seen")
    )


def _resolve_ranks_to_items(user_ranks: DataFrame, ranking: DataFrame) -> DataFrame:
    """Join each `place` to the movie at that global rank, dropping ranks past the end of `ranking`."""
    items = ranking.selectExpr("bigint(rank) AS place", "item_id", "item_effect")
    return lookup(
        user_ranks.select("user_id", "user_effect", "rank", "place"),
        items,
        "place",
        "inner",
        costly=True,
    )
