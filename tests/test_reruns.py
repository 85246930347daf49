"""Tests that live queries return the same rows when resumed after a failure or rerun, and reject changed inputs."""

import os
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from halfstar.queries import live
from halfstar.queries.index import all_queries, reference_sql
from halfstar.sources import versions
from halfstar.sources.tables import SCHEMAS, table_path
from halfstar.streaming import replay
from tests.support import assert_same_rows, run_sql

# Each query's first run fails just before this commit marker or input batch is written.
FAILURE_POINTS = {
    "upsert_rating_feed": "v00000003/_COMMITTED",
    "incremental_model_refresh": "model/v00000002/_COMMITTED",
    "fold_in_feed_users": "v00000002/_COMMITTED",
    "stream_model_refresh": "tables/v00000003/_COMMITTED",
    "stream_ingest_ratings": "staging/v00000002/_COMMITTED",
    "stream_item_effects": "tables/v00000002/_COMMITTED",
    "stream_trending_items": "tables/v00000003/_COMMITTED",
    "stream_rating_sessions": "inbox/rating_feed/delivery-2",
    "stream_score_requests": "tables/v00000001/_COMMITTED",
    "stream_daily_rmse": "tables/v00000002/_COMMITTED",
    "stream_request_outcomes": "inbox/rating_feed/delivery-0",
}


class Stopped(Exception):
    """Raised to simulate a job failing partway through."""


@pytest.fixture(scope="module")
def outcomes(spark, awkward_dir, tmp_path_factory):
    """Yield a future per query with its resumed and rerun rows. Queries run concurrently as each leaves cores idle."""
    root = tmp_path_factory.mktemp("reruns")
    pending_failures = {
        f"{root}/{name}/out/{path}" for name, path in FAILURE_POINTS.items()
    }

    def inject_failure_once(func):
        def wrapper(session, *args):
            for path in pending_failures.intersection(args):
                pending_failures.remove(path)
                raise Stopped(path)
            func(session, *args)

        return wrapper

    def run_scenario(name):
        data_dir = shutil.copytree(awkward_dir, f"{root}/{name}/data")
        args = (spark, data_dir, f"{root}/{name}/out")
        with pytest.raises(
            (Stopped, StreamingQueryException), match=FAILURE_POINTS[name]
        ):
            all_queries()[name](*args)
        resumed, rerun = (all_queries()[name](*args).toArrow() for _ in range(2))
        for table in SCHEMAS:
            os.utime(table_path(data_dir, table), (1, 1))
        with pytest.raises(versions.ChangedInputError):
            all_queries()[name](*args)
        return resumed, rerun

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(
            versions, "write_marker", inject_failure_once(versions.write_marker)
        )
        patch.setattr(replay, "move", inject_failure_once(replay.move))
        yield {name: pool.submit(run_scenario, name) for name in FAILURE_POINTS}


@pytest.mark.parametrize("name", FAILURE_POINTS)
def test_resume_and_rerun_match_uninterrupted_run(outcomes, awkward_dir, name):
    resumed, rerun = outcomes[name].result()
    assert len(resumed) > 0
    assert_same_rows(rerun, resumed)
    if name in reference_sql():
        assert_same_rows(resumed, run_sql(reference_sql()[name], awkward_dir))


def test_every_live_query_has_failure_point():
    assert set(FAILURE_POINTS) == {
        name
        for name, query in all_queries().items()
        if query.__module__ == live.__name__
    }
