"""Tests that results are unchanged when shuffle output is lost after a partial result has been produced.

These catch nondeterministic salts and range partition boundaries that change on recomputation.
"""

import pytest

from halfstar.queries.index import all_queries, reference_sql
from halfstar.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    lose_shuffle_output,
    losing_shuffles_in_every_step,
    run_sql,
    shuffle_bytes_written,
)


@pytest.mark.parametrize(
    "name",
    ["rows_not_in", "keep_known_keys", "user_genre_affinity", "replay_item_model"],
)
def test_lost_shuffle_output_is_recomputed_deterministically(large, awkward_dir, name):
    # The iterator computes one partition at a time; the executor's shuffle output is unregistered between partitions.
    row_iterator = all_queries()[name](large, awkward_dir).toLocalIterator()
    rows = [tuple(next(row_iterator))]
    shuffle_bytes_before = shuffle_bytes_written(large)
    lose_shuffle_output(large)
    for row in row_iterator:
        rows.append(tuple(row))
        lose_shuffle_output(large)

    assert shuffle_bytes_written(large) > shuffle_bytes_before
    assert_same_rows(rows, run_sql(reference_sql()[name], awkward_dir))


@pytest.mark.parametrize("name", ["user_activity_curve"])
def test_multi_step_jobs_recover_from_shuffle_loss_in_every_step(
    large, awkward_dir, name
):
    with losing_shuffles_in_every_step() as losses:
        result = materialize(all_queries()[name](large, awkward_dir))
    assert sum(losses) > 1
    assert_same_rows(result, run_sql(reference_sql()[name], awkward_dir))


def test_injected_shuffle_loss_exposes_nondeterministic_partitioning(large):
    repartitioned_df = (
        large.range(1000)
        .selectExpr("id", "reflect('java.lang.Math', 'random') AS lot")
        .repartition("lot")
    )
    with losing_shuffles_in_every_step():
        assert materialize(repartitioned_df).select("id").distinct().count() < 1000
