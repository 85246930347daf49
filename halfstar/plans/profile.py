"""Exploratory data profiling of a training set."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from halfstar.concurrency import run_concurrently
from halfstar.operators import profiles
from halfstar.operators.histogram import histogram, mean_histograms
from halfstar.operators.sampling import sparsity_grid
from halfstar.operators.summaries import summarize
from halfstar.sources.scratch import materialize
from halfstar.sources.versions import Version


def write_profile(version: Version, facts: DataFrame) -> None:
    """Write one table per figure and the single-row `headline` metrics. `facts` must include `genres` and `year`.

    Each summary is materialized once and reused by all figures that depend on it.
    """
    spark = version.spark
    user_summary, item_summary, genre_summary, year_summary = run_concurrently(
        spark,
        *(
            partial(materialize, summarize(facts, key))
            for key in ("user_id", "item_id", "genres", "year")
        ),
    )
    run_concurrently(
        spark,
        lambda: version.write("sparsity_grid", sparsity_grid(facts)),
        lambda: version.write(
            "user_activity_curve", profiles.activity_curve(user_summary)
        ),
        lambda: version.write(
            "item_popularity_curve", profiles.popularity_curve(item_summary)
        ),
        lambda: version.write(
            "genre_rating_curve", profiles.genre_rating_curve(genre_summary)
        ),
        lambda: version.write(
            "headline",
            profiles.summary_metrics(facts, user_summary, item_summary, genre_summary),
        ),
        lambda: version.write(
            "rating_distribution", profiles.rating_distribution(facts)
        ),
        lambda: version.write("user_mean_histogram", mean_histograms(user_summary)),
        lambda: version.write(
            "item_effect_histogram", profiles.item_effect_histogram(item_summary)
        ),
        lambda: version.write("genre_mean_histogram", mean_histograms(genre_summary)),
        lambda: version.write(
            "year_mean_histogram", histogram(year_summary, "mean_rating")
        ),
        lambda: version.write(
            "genre_popularity_extremes",
            profiles.genre_popularity_extremes(genre_summary),
        ),
    )
