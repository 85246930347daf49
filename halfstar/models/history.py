"""Point-in-time models, evaluated only on later ratings. Rows with a null timestamp are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import PENALTY
from halfstar.functions.dates import utc_year
from halfstar.functions.numeric import (
    double_lit,
    rmse,
    shifted_sum_of_squares_sql,
    log2_bucket,
)
from halfstar.models.bias import ItemTotals
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import running_totals, exclusive_running_totals
from halfstar.operators.skew import repartition_with_salt
from halfstar.operators.summaries import roll_up, summarize
from halfstar.sources.scratch import materialize, scratch_scope
from halfstar.sources.tables import create_small_table


def mean_convergence(ratings: DataFrame) -> DataFrame:
    """Compute the RMS deviation of the mean of a movie's first `k` ratings from its final mean and the global mean.

    Returns one row for each k = 1, 2, 4, ..., covering the `n_items` movies with at least k ratings. Ratings
    are ordered by timestamp, user and value.
    """
    timestamped = ratings.filter("ts IS NOT NULL")
    totals = ItemTotals.of(timestamped)
    order = ["ts", "user_id", "rating"]
    rating_counts = summarize(timestamped, "item_id", *order).drop("mean_rating")
    cumulative = running_totals(
        rating_counts, order, {"n_so_far": "n", "total_so_far": "total"}, by=["item_id"]
    )
    # A group of duplicate rows can span several powers of two.
    early_means = (
        cumulative.withColumn(
            "power",
            F.explode(
                F.sequence(log2_bucket("n_so_far - n + 1"), log2_bucket("n_so_far"))
            ),
        )
        .withColumn("k", F.expr("shiftleft(1L, power)"))
        .filter("k > n_so_far - n")
        .selectExpr(
            "item_id", "k", "(total_so_far - (n_so_far - k) * rating) / k AS early_mean"
        )
    )
    return (
        early_means.join(totals.summary, "item_id")
        .withColumn("mean", double_lit(totals.mean))
        .groupBy("k")
        .agg(
            F.expr("count(*) AS n_items"),
            rmse("early_mean - mean_rating").alias("gap_to_final"),
            rmse("early_mean - mean").alias("gap_to_global"),
        )
    )


def replay_item_model(ratings: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Predict every rating from strictly earlier ones, adding `past_mean`, the item's `past_n` and `prediction`."""
    with scratch_scope(ratings.sparkSession) as keep:
        overall = exclusive_running_totals(
            ratings.filter("ts IS NOT NULL"),
            "ts",
            {"all_n": "1", "all_total": "rating"},
        )
        overall = keep(
            overall.selectExpr(
                *ratings.columns, "try_divide(all_total, all_n) AS past_mean"
            )
        )
    return exclusive_running_totals(
        overall, "ts", {"past_n": "1", "past_total": "rating"}, by=["item_id"]
    ).selectExpr(
        *overall.columns,
        "past_n",
        f"past_mean + (past_total - past_n * past_mean) / (past_n + {penalty}D) AS prediction",
    )


def yearly_backtest(ratings: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Run an expanding-window backtest, scoring each `year` after the first with a bias model of all earlier years.

    `rmse` treats missing effects as 0, and `warm_rmse` covers the `n_warm` rows that have both effects. All folds
    are fitted at once: a rating is a test row in its own year's fold and a training row in every later fold,
    so a single aggregation by user yields both the user effects and their errors.
    """
    yearly_ratings = ratings.filter("ts IS NOT NULL").select(
        "user_id", "item_id", "rating", utc_year().alias("own_year")
    )
    item_years = materialize(summarize(yearly_ratings, "item_id", "own_year"))
    folds = _backtest_folds(item_years)
    item_effects = materialize(
        item_years.join(folds, "own_year")
        .filter("year > own_year")
        .groupBy("item_id", "year")
        .agg(F.expr(f"sum(total - n * mean) / (sum(n) + {penalty}D) AS effect"))
        .groupBy("item_id")
        .agg(F.expr("map_from_entries(collect_list(struct(year, effect))) AS effects"))
    )
    errors = (
        repartition_with_salt(
            lookup(yearly_ratings, item_effects, "item_id", counts=item_years),
            "user_id",
            like=yearly_ratings,
        )
        .join(folds, "own_year")
        .selectExpr("*", "year = own_year AS held", "effects[year] AS effect")
        .selectExpr(
            "*",
            "held AND effect IS NOT NULL AS known",
            "rating - mean - coalesce(effect, 0) AS e",
        )
    )

    user_effect = (
        f"(sum(if(held, 0, e)) / greatest(count_if(NOT held) + {penalty}D, 1))"
    )

    def squared_error_sql(condition: str) -> str:
        n = f"count_if({condition})"
        total = f"sum(if({condition}, e, 0))"
        squares = f"sum(if({condition}, e * e, 0))"
        return shifted_sum_of_squares_sql(n, total, squares, shift=user_effect)

    user_losses = errors.groupBy("year", "n_fitted", "user_id").agg(
        F.expr("count_if(held) AS n_scored"),
        F.expr("if(bool_and(held), 0, count_if(known)) AS n_warm"),
        F.expr(f"{squared_error_sql('held')} AS loss"),
        F.expr(f"if(bool_and(held), 0, {squared_error_sql('known')}) AS warm_loss"),
    )
    return user_losses.groupBy("year", "n_fitted").agg(
        F.expr("sum(n_scored) AS n_scored"),
        F.expr("sum(n_warm) AS n_warm"),
        F.expr("sqrt(sum(loss) / sum(n_scored)) AS rmse"),
        F.expr("sqrt(try_divide(sum(warm_loss), sum(n_warm))) AS warm_rmse"),
    )


def _backtest_folds(item_years: DataFrame) -> DataFrame:
    """Map each rating year (`own_year`) to its folds: the test `year` and the training set's `n_fitted` and `mean`.

    The table's size depends only on the number of years, so it is small enough to broadcast.
    """
    years = sorted(roll_up(item_years, "own_year").collect())
    folds = []
    for index, test_year in enumerate(years[1:], 1):
        n, total = sum(year.n for year in years[:index]), sum(
            year.total for year in years[:index]
        )
        folds += [
            (year.own_year, test_year.own_year, n, total / n)
            for year in years[: index + 1]
        ]
    schema = "own_year INT, year INT, n_fitted BIGINT, mean DOUBLE"
    return F.broadcast(create_small_table(item_years.sparkSession, folds, schema))
