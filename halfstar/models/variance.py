"""Decomposition of rating variance into item, user and noise components.

Uses the method of moments for crossed random effects (Gao and Owen, 2017), which needs only the
within-user and within-item sums of squares and no holdout set.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from halfstar.concurrency import run_concurrently
from halfstar.sources.scratch import materialize, scratch_scope
from halfstar.sources.tables import USER_ITEM_KEY, create_small_table

SOURCES = ("item", "user", "noise")

# Variances at or below this threshold are treated as rounding error and never used as divisors.
_VARIANCE_EPSILON = 1e-9


def variance_components(ratings: DataFrame) -> DataFrame:
    """Estimate the `variance`, `share` of the total and optimal penalty `lam` for each `source`.

    Repeated ratings of a user-item pair are averaged first. Estimates may be negative. All values are null if the
    components are not identifiable, for example when no user rated two movies.
    """
    spark = ratings.sparkSession
    with scratch_scope(spark):
        pairs = materialize(
            ratings.groupBy(*USER_ITEM_KEY).agg(F.avg("rating").alias("value"))
        )
        group_stats = run_concurrently(
            spark,
            *(
                partial(_within_group_stats, pairs, *key)
                for key in (["user_id"], ["item_id"], [])
            ),
        )
    rows = [(source, None, None, None) for source in SOURCES]
    if variances := _solve_variance_components(*group_stats):
        total, noise = sum(variances), variances[-1]
        shares = [
            variance / total if total > _VARIANCE_EPSILON else None
            for variance in variances
        ]
        penalties = [
            noise / variance if min(variance, noise) > _VARIANCE_EPSILON else None
            for variance in variances[:-1]
        ]
        rows = zip(SOURCES, variances, shares, [*penalties, None])
    return create_small_table(
        spark, rows, "source STRING, variance DOUBLE, share DOUBLE, lam DOUBLE"
    )


def _within_group_stats(pairs: DataFrame, *key: str) -> Row:
    """Return the within-group sum of `squares`, degrees of `freedom` and sum of squared group sizes (`concentration`)."""
    groups = pairs.groupBy(*key).agg(
        F.expr("count(*) AS n"), F.expr("var_pop(value) AS variance")
    )
    return groups.selectExpr(
        "sum(n * variance) AS squares",
        "sum(n - 1) AS freedom",
        "sum(CAST(n AS DECIMAL(18, 0)) * n) AS concentration",
    ).first()


def _solve_variance_components(
    user_stats: Row, item_stats: Row, overall_stats: Row
) -> tuple[float, float, float] | None:
    """Solve the moment equations for the item, user and noise variances, or return None if not identifiable.

    Within-user variance is item plus noise, within-item variance is user plus noise, and overall variance has all three.
    """
    if not user_stats.freedom or not item_stats.freedom:
        return None
    n = overall_stats.freedom + 1
    item_and_noise = user_stats.squares / user_stats.freedom
    user_and_noise = item_stats.squares / item_stats.freedom
    item_weight, user_weight = (
        n - Fraction(int(stats.concentration), n) for stats in (item_stats, user_stats)
    )
    if not (denominator := item_weight + user_weight - overall_stats.freedom):
        return None
    noise = (
        item_weight * item_and_noise
        + user_weight * user_and_noise
        - overall_stats.squares
    ) / denominator
    return item_and_noise - noise, user_and_noise - noise, noise
