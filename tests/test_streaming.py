"""Streaming results are unaffected by late events, duplicate deliveries and crashes."""

import os
import random
from datetime import UTC, date, datetime, timedelta
from itertools import count

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from halfstar.plans.ledger import VERSIONS_PER_MERGE
from halfstar.queries import live
from halfstar.queries.index import reference_sql
from halfstar.sources.tables import SCHEMAS, create_small_table
from halfstar.streaming.ingest import RatingIngest
from halfstar.streaming.items import LiveItemEffects, TrendingItems
from halfstar.streaming.job import KeyedTableJob, read_file_stream
from halfstar.streaming.model import LiveModel
from halfstar.streaming.serving import RequestOutcomes, union_requests_and_ratings
from halfstar.streaming.sittings import UserSessions
from tests.support import assert_same_rows, create_ratings_df, collect_rows, run_sql

SECONDS_PER_WEEK = 604_800
RECEIVED_AT = datetime(2024, 1, 1, tzinfo=UTC)


class Inbox:
    """An input directory that tests append rows to, and the file stream that reads it."""

    def __init__(self, spark, folder, table_name):
        folder.mkdir()
        self.spark = spark
        self.path = str(folder)
        self.table = table_name
        self.stream = read_file_stream(spark, self.path, table_name)

    def deliver(self, *rows):
        create_small_table(self.spark, rows, SCHEMAS[self.table]).coalesce(
            1
        ).write.mode("append").parquet(self.path)


@pytest.fixture
def feed(spark, tmp_path):
    return Inbox(spark, tmp_path / "feed", "rating_feed")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def make_event(event_id, ts, item=1, rating=3.0, user=1, received_at=RECEIVED_AT):
    return event_id, user, item, rating, ts, received_at


def run_and_collect(job, stream):
    job.start(stream).awaitTermination()
    return collect_rows(job.result())


def test_late_event_merges_two_sessions(spark, feed, folder):
    job = UserSessions(spark, folder)
    stream = feed.stream
    feed.deliver(make_event(1, 0), make_event(2, 3600), make_event(3, 5401))
    assert {row[1:3] for row in run_and_collect(job, stream)} == {
        (0, 0),
        (3600, 3600),
        (5401, 5401),
    }
    feed.deliver(make_event(4, 1800, item=2, rating=4.5), make_event(1, 0))
    assert_same_rows(
        run_and_collect(job, stream),
        [(1, 0, 3600, 3, 2, 3.5), (1, 5401, 5401, 1, 1, 3.0)],
    )


def test_only_newer_valid_rating_overwrites_existing_rating(spark, feed, folder):
    job = LiveItemEffects(spark, folder)
    feed.deliver(make_event(5, 100, rating=2.0), make_event(6, 100, user=2, rating=2.0))
    run_and_collect(job, feed.stream)
    feed.deliver(
        make_event(7, 99, rating=5.0),
        make_event(8, 200, rating=99.0),
        make_event(9, 100, user=2, rating=4.0),
    )
    assert_same_rows(run_and_collect(job, feed.stream), [(1, 2, 3.0, 0.0)])


def test_late_event_updates_past_trending_rankings(spark, feed, folder):
    job = TrendingItems(spark, folder)
    stream = feed.stream
    feed.deliver(make_event(1, 0, item=5), make_event(2, 50 * SECONDS_PER_WEEK))
    run_and_collect(job, stream)
    feed.deliver(make_event(3, SECONDS_PER_WEEK - 1, item=4))
    rankings = {row[:2]: row[2] for row in run_and_collect(job, stream)}
    assert [
        rankings[date(1970, 1, day), rank]
        for day, rank in ((6, 1), (7, 1), (7, 2), (8, 1))
    ] == [5, 4, 5, 4]


def test_request_matches_closest_rating_regardless_of_arrival_order(
    spark, feed, folder, tmp_path
):
    requests = Inbox(spark, tmp_path / "requests", "score_requests")
    job = RequestOutcomes(spark, folder)
    stream = union_requests_and_ratings(requests.stream, feed.stream)
    feed.deliver(make_event(9, SECONDS_PER_WEEK + 10))
    run_and_collect(job, stream)
    requests.deliver((1, 1, 1, 10), (2, 1, 1, 9), (3, None, 1, 10))
    assert_same_rows(
        run_and_collect(job, stream),
        [(1, 9, 3.0, SECONDS_PER_WEEK), (2, None, None, None), (3, None, None, None)],
    )
    feed.deliver(make_event(12, 10, rating=1.0), make_event(11, 10, rating=2.0))
    assert_same_rows(
        run_and_collect(job, stream),
        [(1, 11, 2.0, 0), (2, 11, 2.0, 1), (3, None, None, None)],
    )


def test_late_event_extends_start_of_multi_day_session(spark, feed, folder):
    job = UserSessions(spark, folder)
    feed.deliver(*(make_event(i, SECONDS_PER_WEEK + 1800 * i) for i in range(200)))
    run_and_collect(job, feed.stream)
    feed.deliver(make_event(500, SECONDS_PER_WEEK - 1800))
    assert run_and_collect(job, feed.stream) == [
        (1, SECONDS_PER_WEEK - 1800, SECONDS_PER_WEEK + 1800 * 199, 201, 1, 3.0)
    ]


def test_accepts_arbitrarily_late_events_without_stateful_operators(
    spark, feed, folder
):
    job = UserSessions(spark, folder)
    old_event = make_event(1, 0)
    new_event = make_event(2, 1, received_at=RECEIVED_AT + timedelta(days=500))
    feed.deliver(new_event, new_event)
    run_and_collect(job, feed.stream)
    feed.deliver(old_event, old_event, new_event)
    query = job.start(feed.stream)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []
    assert collect_rows(job.result()) == [(1, 0, 1, 2, 1, 3.0)]


def test_live_model_stays_within_tolerance_after_each_batch(large, folder):
    rng = random.Random(1)
    history = [
        (user, item, rng.choice([2.0, 4.0]), 0)
        for user in range(60)
        for item in (0, 1 + user % 9)
    ]
    batches = [
        [make_event(1, 5, item=0, rating=3.0, user=100)],
        [
            make_event(10 + user, 9, item=1 + user % 3, rating=5.0, user=user)
            for user in range(40, 90)
        ],
    ]
    job = LiveModel(large, folder)
    rows = list(history)
    job.add_history(create_ratings_df(large, history))
    for batch_id, batch in enumerate(batches):
        job.commit(
            create_small_table(large, batch * 2, SCHEMAS["rating_feed"]), batch_id
        )
        rows += [event[1:5] for event in batch]
        ratings_pdf = pd.DataFrame(rows, columns=["user", "item", "rest", "ts"])
        ratings_pdf = ratings_pdf.drop_duplicates(["user", "item"], keep="last")
        model_pdf = job.result().toPandas().set_index(["side", "id"])
        mean = ratings_pdf.rest.mean()
        ratings_pdf["rest"] -= mean
        for side, tolerance in (("item", 1e-9), ("user", 0.01)):
            groups = ratings_pdf.groupby(side).rest
            expected_effects = groups.sum() / (groups.size() + 5)
            assert (
                model_pdf.n[side].to_dict() == groups.size().to_dict()
                and (model_pdf.mu == mean).all()
            )
            assert (model_pdf.effect[side] - expected_effects).abs().max() <= tolerance
            ratings_pdf["rest"] -= ratings_pdf[side].map(expected_effects)
    assert large.read.parquet(f"{folder}/tables/v00000002/users").count() == 1


@pytest.mark.parametrize(
    ("owner", "step"), [(UserSessions, "apply"), (KeyedTableJob, "commit")]
)
def test_batch_is_applied_exactly_once_after_crash_before_or_after_commit(
    spark, awkward_dir, folder, monkeypatch, owner, step
):
    original_method = getattr(owner, step)
    call_counter = count(1)

    def crash_on_second_batch(*args):
        original_method(*args)
        assert next(call_counter) != 2, "crash"

    monkeypatch.setattr(owner, step, crash_on_second_batch)
    with pytest.raises(StreamingQueryException, match="crash"):
        live.stream_rating_sessions(spark, awkward_dir, folder)
    expected = run_sql(reference_sql()["stream_rating_sessions"], awkward_dir)
    for _ in range(2):
        assert_same_rows(
            live.stream_rating_sessions(spark, awkward_dir, folder), expected
        )


def test_rejects_checkpoint_older_than_tables(spark, folder):
    job = LiveItemEffects(spark, folder)
    batch_df = create_small_table(spark, [make_event(1, 0)], SCHEMAS["rating_feed"])
    job.commit(batch_df, 4)
    with pytest.raises(RuntimeError, match="older than the tables"):
        job.commit(batch_df, 0)


def test_replayed_and_late_files_are_ingested_exactly_once(spark, tmp_path, folder):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = RatingIngest(spark, folder)
    stream = read_file_stream(spark, str(input_dir), "rating_lines", "text")
    (input_dir / "a.dat").write_text("1::1::4::0\n1::1::4::0\nheader\n")
    job.start(stream).awaitTermination()
    # Delete the commit log so that Spark treats the completed batch as interrupted and replays it.
    for commit_file in tmp_path.glob("job/checkpoint/commits/*"):
        commit_file.unlink()
    (input_dir / "b.dat").write_text("2::1::1::946684800\n")
    os.utime(input_dir / "b.dat", (946_684_800, 946_684_800))
    job.start(stream).awaitTermination()
    assert_same_rows(
        job.result(), [(1970, 2, 1, 4.0), (2000, 1, 1, 1.0), (None, 1, None, None)]
    )
    assert collect_rows(job.bad_lines()) == [("header", "field_count")]
    assert (tmp_path / "job/ratings/year=2000").is_dir()


def test_ingest_scans_each_batch_once(spark, folder):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    job = RatingIngest(spark, folder)
    job.commit(
        create_small_table(
            spark, [("1::1::4::0",), ("header",)], "line STRING"
        ).mapInArrow(count_rows, "line STRING"),
        0,
    )
    assert (rows_scanned.value, job.ratings().count(), job.bad_lines().count()) == (
        2,
        1,
        1,
    )


def test_running_job_is_readable_after_each_batch(spark, feed, folder):
    query = LiveItemEffects(spark, folder).start(
        feed.stream, interval="100 milliseconds"
    )
    reader = LiveItemEffects(spark, folder)
    try:
        for i in range(1, VERSIONS_PER_MERGE + 2):
            feed.deliver(make_event(i, i, rating=i / 2))
            query.processAllAvailable()
            assert collect_rows(reader.result()) == [(1, 1, i / 2, 0.0)]
    finally:
        query.stop()
    assert len(reader.ledger.last_notes()["rests_on"]) == 1
