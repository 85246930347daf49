"""User segmentation by genre preference."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import SEED
from halfstar.sources.scratch import materialize

NUM_SEGMENTS = 6


def cluster_users_by_genre(
    users: DataFrame,
    affinities: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Assign each user a `segment` by k-means on their `affinity` per `genre`. Missing affinities default to 0."""
    affinities = materialize(affinities)
    vocabulary = sorted(
        genre for (genre,) in affinities.select("genre").distinct().collect()
    )
    if not vocabulary:
        return users.selectExpr("user_id", "0 AS segment")

    genre_cols = [f"axis{index}" for index in range(len(vocabulary))]
    pivoted = (
        affinities.groupBy("user_id")
        .pivot("genre", vocabulary)
        .sum("affinity")
        .toDF("user_id", *genre_cols)
    )
    vector = F.expr(
        f"array({', '.join(f'coalesce({column}, 0)' for column in genre_cols)}) AS vector"
    )
    vectors = materialize(
        users.select("user_id")
        .join(pivoted, "user_id", "left")
        .select("user_id", vector)
    )
    features = vectors.select("user_id", array_to_vector("vector").alias("features"))

    k_means = KMeans(k=num_segments, seed=seed, predictionCol="segment", tol=1e-3)
    model = k_means.fit(features)
    if len(model.clusterCenters()) < num_segments:
        # Nearly all users have the same vector. Each extra initialization step samples at least one that differs.
        model = k_means.setInitSteps(2 * num_segments).fit(features)
    return model.transform(features).select("user_id", "segment")
