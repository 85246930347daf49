"""Streaming and incremental jobs, run against replayed input data.

Each query replays a stored table to its job in a few batches. A streaming job stops after each batch and
resumes from its checkpoint for the next, as it would under a scheduler. Rerunning a query in the same
folder resumes from where it stopped, and fails if its input tables have changed since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.bias import BiasModel
from halfstar.plans.current import CurrentRatings
from halfstar.plans.fold_in import FoldInModel
from halfstar.plans.refresh import IncrementalModel, diff_effects
from halfstar.sources.replay import split_into_deliveries
from halfstar.sources.tables import read_valid_ratings, read_table, fingerprint_tables
from halfstar.sources.versions import VersionedOutput, resolve_output_folder
from halfstar.streaming.ingest import RatingIngest
from halfstar.streaming.items import LiveItemEffects, TrendingItems
from halfstar.streaming.model import LiveModel
from halfstar.streaming.replay import replay_as_streams
from halfstar.streaming.serving import (
    DailyErrors,
    RequestOutcomes,
    RequestScoring,
    union_requests_and_ratings,
)
from halfstar.streaming.sittings import UserSessions


def _stored_model(spark: SparkSession, data_dir: str, folder: str) -> BiasModel:
    model_version = VersionedOutput(spark, f"{folder}/model").ensure_once(
        fingerprint_tables(spark, data_dir, "ratings"),
        lambda version: version.write_all(
            BiasModel.fit(read_valid_ratings(spark, data_dir)).tables()
        ),
    )
    return BiasModel.load(model_version)


def _prepare_job_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None, job: str
) -> str:
    folder = resolve_output_folder(spark, out_dir, job)
    VersionedOutput(spark, f"{folder}/inputs").ensure_once(
        fingerprint_tables(spark, data_dir, "ratings", "rating_feed")
    )
    return folder


def upsert_rating_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the rating history in batches, keeping the latest rating per user and movie."""
    table = CurrentRatings(
        spark, _prepare_job_folder(spark, data_dir, out_dir, "current")
    )
    table.add_history(read_table(spark, data_dir, "ratings"))
    for batch in split_into_deliveries(spark, data_dir, "rating_feed"):
        table.merge(batch)
    table.compact()
    return table.read()


def incremental_model_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored item and user effects from the feed and return the change in each."""
    model = IncrementalModel(
        spark, _prepare_job_folder(spark, data_dir, out_dir, "refresh")
    )
    baseline = model.start(read_table(spark, data_dir, "ratings"))
    return diff_effects(
        baseline, model.apply(read_table(spark, data_dir, "rating_feed"))
    )


def fold_in_feed_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and store a factor model, then fold in the feed's new and returning users with item factors held fixed."""
    model = FoldInModel(spark, _prepare_job_folder(spark, data_dir, out_dir, "folded"))
    model.start(read_table(spark, data_dir, "ratings"))
    model.fold_in(read_table(spark, data_dir, "rating_feed"))
    return model.values()


def stream_model_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the global mean and item and user effects from the feed, with user effects stale by at most 0.01."""
    job = LiveModel(spark, _prepare_job_folder(spark, data_dir, out_dir, "live_model"))
    job.add_history(read_table(spark, data_dir, "ratings"))
    for (feed,) in replay_as_streams(spark, data_dir, job.folder, "rating_feed"):
        job.start(feed).awaitTermination()
    return job.result()


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each line of the incoming raw rating files exactly once and summarize the stored data by year."""
    job = RatingIngest(spark, resolve_output_folder(spark, out_dir, "ingest"))
    for (lines,) in replay_as_streams(spark, data_dir, job.folder, "rating_lines"):
        job.start(lines).awaitTermination()
    return job.result()


def stream_item_effects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update regularized item effects from the feed, using only the latest rating per user and movie."""
    job = LiveItemEffects(spark, resolve_output_folder(spark, out_dir, "effects"))
    for (feed,) in replay_as_streams(spark, data_dir, job.folder, "rating_feed"):
        job.start(feed).awaitTermination()
    return job.result()


def stream_trending_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each day's ten most-rated movies over a seven-day sliding window of the feed."""
    job = TrendingItems(spark, resolve_output_folder(spark, out_dir, "trending"))
    for (feed,) in replay_as_streams(spark, data_dir, job.folder, "rating_feed"):
        job.start(feed).awaitTermination()
    return job.result()


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group each user's streamed ratings into sessions."""
    job = UserSessions(spark, resolve_output_folder(spark, out_dir, "sittings"))
    for (feed,) in replay_as_streams(spark, data_dir, job.folder, "rating_feed"):
        job.start(feed).awaitTermination()
    return job.result()


def stream_score_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score a stream of requests with a stored bias model, writing one prediction per request."""
    folder = resolve_output_folder(spark, out_dir, "answers")
    job = RequestScoring(spark, folder, _stored_model(spark, data_dir, folder))
    for (requests,) in replay_as_streams(spark, data_dir, folder, "score_requests"):
        job.start(requests).awaitTermination()
    return job.result()


def stream_daily_rmse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the bias model's daily RMSE on streamed ratings."""
    folder = resolve_output_folder(spark, out_dir, "errors")
    job = DailyErrors(spark, folder, _stored_model(spark, data_dir, folder))
    for (feed,) in replay_as_streams(spark, data_dir, folder, "rating_feed"):
        job.start(feed).awaitTermination()
    return job.result()


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each score request to its subsequent rating to get ground truth for online predictions."""
    job = RequestOutcomes(spark, resolve_output_folder(spark, out_dir, "outcomes"))
    for requests, feed in replay_as_streams(
        spark, data_dir, job.folder, "score_requests", "rating_feed"
    ):
        job.start(union_requests_and_ratings(requests, feed)).awaitTermination()
    return job.result()
