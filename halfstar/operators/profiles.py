"""Aggregate tables for exploratory plots. Most take a summary (see `summaries`) rather than raw ratings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.defaults import TOP_N, HIGH_SUPPORT_THRESHOLD
from halfstar.functions.dates import utc_year
from halfstar.functions.numeric import log2_bucket
from halfstar.operators.enrich import genre_lists
from halfstar.operators.histogram import histogram
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import rank_all, running_totals, top_ranked
from halfstar.operators.skew import repartition_with_salt
from halfstar.operators.stacking import union_with_label
from halfstar.operators.summaries import roll_up, summarize
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import USER_ITEM_KEY


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Return the count `n` and `share` of each rating value, along with the overall `mean_rating`."""
    return (
        summarize(ratings, "rating")
        .selectExpr(
            "collect_list(struct(rating, n)) AS stars",
            "sum(n) AS all_n",
            "sum(total) AS all_total",
        )
        .selectExpr("inline(stars)", "all_n", "all_total")
        .selectExpr(
            "rating", "n", "n / all_n AS share", "all_total / all_n AS mean_rating"
        )
    )


def user_profiles(ratings: DataFrame) -> DataFrame:
    """Return each user's counts, rating mean, range and standard deviation, and first and last timestamps.

    `one_note` flags users with at least two ratings, all of the same value.
    """
    return ratings.groupBy("user_id").agg(
        F.expr("count(*) AS n"),
        F.expr("count(DISTINCT item_id) AS n_items"),
        F.expr("avg(rating) AS mean_rating"),
        F.expr("min(rating) AS min_rating"),
        F.expr("max(rating) AS max_rating"),
        F.expr("stddev_samp(rating) AS sd_rating"),
        F.expr("count(*) > 1 AND min(rating) = max(rating) AS one_note"),
        F.expr("min(ts) AS first_ts"),
        F.expr("max(ts) AS last_ts"),
    )


def item_effect_histogram(items: DataFrame) -> DataFrame:
    """Return a histogram of each movie's mean rating minus the global mean."""
    global_mean = roll_up(items).select("mean_rating").scalar()
    return histogram(
        items.withColumn("effect", F.col("mean_rating") - global_mean), "effect"
    )


def activity_curve(users: DataFrame) -> DataFrame:
    """Rank all users by rating count, adding its logarithm for plotting."""
    ranked = rank_all(users.select("user_id", "n"), [F.desc("n"), "user_id"])
    return ranked.selectExpr("user_id", "n", "rank", "log10(n) AS log10_n")


def popularity_curve(items: DataFrame) -> DataFrame:
    """Rank all movies by rating count, with the cumulative share of all ratings as `running_share`."""
    ranked = running_totals(
        items.select("item_id", "n"),
        [F.desc("n"), "item_id"],
        {"rank": "1", "reached": "n"},
    )
    return ranked.withColumn("all_n", items.agg(F.sum("n")).scalar()).selectExpr(
        "item_id",
        "n",
        "rank",
        "log10(n) AS log10_n",
        "reached / all_n AS running_share",
    )


def genre_rating_curve(genres: DataFrame) -> DataFrame:
    """Rank all genre strings by mean rating."""
    return rank_all(
        genres.select("genres", "n", "mean_rating"),
        [F.desc("mean_rating"), F.asc_nulls_last("genres")],
    )


def most_rated(genres: DataFrame, k: int = TOP_N) -> DataFrame:
    """Return the k genre strings with the most ratings."""
    return top_ranked(genres, [F.desc("n"), F.asc_nulls_last("genres")], k).select(
        "rank", "genres", "n"
    )


def least_rated(genres: DataFrame, k: int = TOP_N) -> DataFrame:
    """Return the k genre strings with the fewest ratings."""
    return top_ranked(genres, ["n", F.asc_nulls_last("genres")], k).select(
        "rank", "genres", "n"
    )


def genre_popularity_extremes(genres: DataFrame, k: int = TOP_N) -> DataFrame:
    """Return the k most and k least rated genre strings, labeled by `side`."""
    return union_with_label(
        "side", {"most": most_rated(genres, k), "least": least_rated(genres, k)}
    )


def support_summary(summaries: Mapping[str, DataFrame]) -> DataFrame:
    """Describe the distribution and skew of ratings per group, for each named summary (`side`).

    `head_share` is the share of ratings in the largest 1% of groups. All statistics are derived from
    the number of groups of each size; N ratings allow fewer than sqrt(2N) distinct sizes.
    """
    size_counts = (
        union_with_label(
            "side",
            {
                side: summary.select("n", "mean_rating")
                for side, summary in summaries.items()
            },
        )
        .groupBy("side", "n")
        .agg(F.expr("count(*) AS groups"), F.expr("sum(mean_rating) AS sum_of_means"))
    )
    side_window = Window.partitionBy("side")
    n_larger_groups = F.sum("groups").over(side_window.orderBy(F.desc("n"))) - F.col(
        "groups"
    )
    remaining_head_slots = (
        F.ceil(F.sum("groups").over(side_window) / 100) - n_larger_groups
    )
    return (
        size_counts.withColumn(
            "in_head", F.greatest(F.lit(0), F.least("groups", remaining_head_slots))
        )
        .groupBy("side")
        .agg(
            F.expr("sum(groups) AS n_groups"),
            F.expr("min(n) AS min_n"),
            F.expr("percentile(n, 0.5, groups) AS median_n"),
            F.expr("max(n) AS max_n"),
            F.expr(f"sum(if(n >= {HIGH_SUPPORT_THRESHOLD}, groups, 0)) AS n_supported"),
            F.expr("sum(sum_of_means) / sum(groups) AS mean_of_means"),
            F.expr("sum(n * in_head) / sum(n * groups) AS head_share"),
        )
    )


def summary_metrics(
    ratings: DataFrame, users: DataFrame, items: DataFrame, genres: DataFrame
) -> DataFrame:
    """Return one row of dataset-level metrics: counts, mean ratings and matrix density."""
    user_metrics = users.selectExpr(
        "coalesce(sum(n), 0) AS n_ratings",
        "count(*) AS n_users",
        "sum(total) / sum(n) AS mean_rating",
        "avg(mean_rating) AS mean_of_user_means",
        "median(n) AS median_user_ratings",
    )
    scalar_metrics = {
        "n_items": items.agg(F.count("*")),
        "median_item_ratings": items.agg(F.median("n")),
        "n_genres": genres.agg(F.count("*")),
        "n_pairs": ratings.select(*USER_ITEM_KEY).distinct().agg(F.count("*")),
    }
    return user_metrics.withColumns(
        {name: metric.scalar() for name, metric in scalar_metrics.items()}
    ).selectExpr(
        "n_ratings",
        "n_users",
        "n_items",
        "n_genres",
        "mean_rating",
        "mean_of_user_means",
        "median_user_ratings",
        "median_item_ratings",
        "try_divide(n_pairs, double(n_users) * n_items) AS density",
    )


def density_by_support(ratings: DataFrame) -> DataFrame:
    """Return the user-item matrix density for each combination of user activity and movie popularity bands."""
    pairs = materialize(summarize(ratings, *USER_ITEM_KEY).select(*USER_ITEM_KEY, "n"))
    banded, band_sizes = pairs, {}
    for side in ("user", "item"):
        bands = materialize(
            pairs.groupBy(f"{side}_id").agg(log2_bucket("sum(n)").alias(f"{side}_band"))
        )
        banded = lookup(banded, bands, f"{side}_id", like=pairs)
        band_sizes[side] = bands.groupBy(f"{side}_band").agg(
            F.expr(f"count(*) AS n_{side}s")
        )

    # A 64-bit count has at most 63 bands, which bounds the size of the item band list and the band grid.
    item_bands = (
        band_sizes["item"]
        .agg(F.collect_list(F.struct("item_band", "n_items")))
        .scalar()
    )
    band_grid = (
        band_sizes["user"]
        .withColumn("item_bands", item_bands)
        .selectExpr("*", "inline(item_bands)")
    )
    pair_counts = banded.groupBy("user_band", "item_band").agg(
        F.expr("count(*) AS n_pairs")
    )
    return (
        band_grid.join(F.broadcast(pair_counts), ["user_band", "item_band"], "left")
        .fillna(0, "n_pairs")
        .select("user_band", "item_band", "n_users", "n_items", "n_pairs")
        .withColumn("density", F.expr("n_pairs / (double(n_users) * n_items)"))
    )


def yearly_trend(ratings: DataFrame) -> DataFrame:
    """Return the rating, user and new-user counts, mean rating and whole-star share per UTC year."""
    user_years = ratings.groupBy("user_id", utc_year().alias("year")).agg(
        F.expr("count(*) AS n"),
        F.expr("sum(rating) AS total"),
        F.expr("count_if(rating = floor(rating)) AS whole"),
    )
    return (
        user_years.withColumn(
            "first_year", F.min("year").over(Window.partitionBy("user_id"))
        )
        .groupBy("year")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("count(*) AS n_users"),
            F.expr("count_if(year = first_year) AS new_users"),
            F.expr("sum(total) / sum(n) AS mean_rating"),
            F.expr("sum(whole) / sum(n) AS whole_star_share"),
        )
    )


def single_genre_year_totals(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rating count, exact distinct users and mean rating per single genre, by UTC year and `all_years`."""
    with_genres = lookup(ratings, genre_lists(catalog), "item_id", "inner").select(
        "user_id", "rating", utc_year().alias("year"), "genre_list"
    )
    # Repartition by user before the explode so that the partial aggregate can collapse the extra rows.
    exploded = repartition_with_salt(with_genres, "user_id", like=ratings).withColumn(
        "genre", F.explode("genre_list")
    )
    per_user = exploded.groupingSets(
        [["genre", "user_id", "year"], ["genre", "user_id"]], "genre", "user_id", "year"
    ).agg(
        F.expr("grouping(year) = 1 AS all_years"),
        F.expr("count(*) AS n"),
        F.expr("sum(rating) AS total"),
    )
    return per_user.groupBy("genre", "all_years", "year").agg(
        F.expr("sum(n) AS n"),
        F.expr("count(*) AS n_users"),
        F.expr("sum(total) / sum(n) AS mean_rating"),
    )
