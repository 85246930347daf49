"""Error analysis on held-out ratings: breakdowns, calibration, ranking metrics and confidence intervals."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import TOP_N, PENALTY, SEED
from halfstar.functions.numeric import (
    round_for_comparison,
    double_lit,
    rmse,
    log2_bucket,
)
from halfstar.functions.stars import clip_to_scale
from halfstar.models.bias import BiasModel, ItemTotals
from halfstar.operators.enrich import with_titles
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import top_per_group, top_ranked
from halfstar.operators.skew import bounded_tasks
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import USER_ITEM_KEY

BOOTSTRAP_RESAMPLES = 200
_ROWS_PER_BUCKET = 8192


def cold_start_scores(model: BiasModel, ratings: DataFrame) -> DataFrame:
    """Compute errors per `segment` (warm, new user, new item, both new), with and without clipping to the scale."""
    segment = F.expr("""CASE WHEN user_n IS NOT NULL AND item_n IS NOT NULL THEN 'warm'
                WHEN item_n IS NOT NULL THEN 'new_user'
                WHEN user_n IS NOT NULL THEN 'new_item'
                ELSE 'both_new' END AS segment""")
    return (
        model.predict(ratings)
        .withColumn("clipped", clip_to_scale("prediction"))
        .groupBy(segment)
        .agg(
            F.expr("count(*) AS n"),
            rmse("rating - prediction").alias("rmse"),
            F.expr("avg(abs(rating - prediction)) AS mae"),
            rmse("rating - clipped").alias("clipped_rmse"),
        )
    )


def overall_score(model: BiasModel, ratings: DataFrame) -> DataFrame:
    """Return one row with the training row count `n_fitted`, the cold-start count `n_cold` and the overall `rmse`."""
    with bounded_tasks(
        ratings.sparkSession,
        ratings.count() + max(model.items.count(), model.users.count()),
    ):
        score = model.predict(ratings).agg(
            F.expr(f"{model.n}L AS n_fitted"),
            F.expr("count_if(item_n IS NULL OR user_n IS NULL) AS n_cold"),
            rmse("rating - prediction").alias("rmse"),
        )
        return materialize(score)


def error_by_support(model: BiasModel, ratings: DataFrame) -> DataFrame:
    """Compute RMSE with and without regularization, per `side` (user or item) and `band` of training support."""
    bands = [
        F.struct(F.lit(side).alias("side"), log2_bucket(f"{side}_n").alias("band"))
        for side in ("user", "item")
    ]
    return (
        model.residuals(ratings)
        .select("*", F.inline(F.array(*bands)))
        .groupBy("side", "band")
        .agg(
            F.expr("count(*) AS n_scored"),
            rmse("rating - mean - item_raw - user_raw").alias("raw_rmse"),
            rmse("residual").alias("shrunk_rmse"),
        )
    )


def calibration(model: BiasModel, ratings: DataFrame) -> DataFrame:
    """Compare predicted and actual ratings per `level`, the prediction rounded to the nearest half star."""
    level = F.floor(round_for_comparison("prediction") * 2 + 0.5) / 2
    return (
        model.residuals(ratings)
        .groupBy(level.alias("level"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(prediction) AS mean_prediction"),
            F.expr("avg(rating) AS mean_rating"),
            rmse("residual").alias("rmse"),
        )
    )


def largest_errors(
    model: BiasModel, ratings: DataFrame, catalog: DataFrame, k: int = 100
) -> DataFrame:
    """Return the k ratings with the largest absolute error, with their titles and training support."""
    order = [
        round_for_comparison(F.abs("residual")).desc(),
        "user_id",
        "item_id",
        "rating",
    ]
    top_errors = top_ranked(model.residuals(ratings), order, k)
    return with_titles(top_errors, catalog).select(
        "rank",
        "user_id",
        "item_id",
        "title",
        "rating",
        "prediction",
        "user_n",
        "item_n",
    )


def ranking_quality(
    train: DataFrame, test: DataFrame, penalty: float = PENALTY, k: int = TOP_N
) -> DataFrame:
    """Evaluate ranking by item effect for each known user with at least two known items in the test set.

    `dcg` is the discounted cumulative gain of the top `k` items, using each user-item pair's mean
    rating as its gain. `ndcg` is `dcg` divided by the ideal DCG.
    """
    effects = ItemTotals.of(train).effects(penalty).select("item_id", "item_effect")
    pairs = materialize(
        lookup(test, effects, "item_id", "inner")
        .groupBy(*USER_ITEM_KEY)
        .agg(F.expr("avg(rating) AS gain"), F.expr("max(item_effect) AS item_effect"))
    )
    users = (
        pairs.groupBy("user_id")
        .agg(F.expr("count(*) AS n_items"))
        .filter("n_items >= 2")
    )
    users = users.join(train.select("user_id").distinct(), "user_id", "semi")
    orderings = {
        "dcg": [round_for_comparison("item_effect").desc(), "item_id"],
        "ideal": [F.desc("gain")],
    }
    for name, order in orderings.items():
        top_k = top_per_group(pairs, ["user_id"], order, k)
        users = users.join(
            top_k.groupBy("user_id").agg(
                F.expr(f"sum(gain / log2(rank + 1)) AS {name}")
            ),
            "user_id",
        )
    return users.selectExpr(
        "user_id", "n_items", "dcg", "least(dcg / ideal, 1) AS ndcg"
    )


def bootstrap_interval(
    model: BiasModel,
    ratings: DataFrame,
    n_resamples: int = BOOTSTRAP_RESAMPLES,
    coverage: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Return one row with `n_scored`, `rmse`, and the `lower` and `upper` bounds of its bootstrap interval.

    Uses the Poisson bootstrap: each resample gives every row a Poisson(1) weight, so tasks need no coordination.
    Rows are hashed into small buckets, each with its own seeded RNG, so the result is independent of partitioning.
    """
    errors = materialize(
        model.residuals(ratings)
        .groupBy(*USER_ITEM_KEY, "rating")
        .agg(
            F.expr("count(*) AS copies"), F.expr("max(residual * residual) AS squared")
        )
    )
    n, score = errors.selectExpr(
        "coalesce(sum(copies), 0)", "sqrt(sum(copies * squared) / sum(copies))"
    ).first()

    def resample_bucket(key: tuple[pa.Scalar], bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by(
            [(column, "ascending") for column in ("user_id", "item_id", "rating")]
        )
        rng = np.random.default_rng([seed, key[0].as_py()])
        weights = rng.poisson(
            bucket["copies"].to_numpy(), (n_resamples, bucket.num_rows)
        )
        sse = (weights * bucket["squared"].to_numpy()).sum(axis=1)
        return pa.table(
            {
                "resample": np.arange(n_resamples),
                "n": weights.sum(axis=1),
                "squared": sse,
            }
        )

    n_buckets = max(1, math.ceil(n / _ROWS_PER_BUCKET))
    scores = (
        errors.withColumn(
            "bucket", F.pmod(F.xxhash64(*USER_ITEM_KEY, "rating"), F.lit(n_buckets))
        )
        .groupBy("bucket")
        .applyInArrow(resample_bucket, "resample BIGINT, n BIGINT, squared DOUBLE")
        .groupBy("resample")
        .agg(F.expr("sqrt(try_divide(sum(squared), sum(n))) AS score"))
    )
    tail_probability = (1 - coverage) / 2
    return scores.agg(
        F.lit(n).cast("bigint").alias("n_scored"),
        double_lit(score).alias("rmse"),
        F.percentile("score", tail_probability).alias("lower"),
        F.percentile("score", 1 - tail_probability).alias("upper"),
    )
