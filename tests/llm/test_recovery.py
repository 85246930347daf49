"""Tests that corpus jobs return the same rows when shuffle output is lost partway through every step."""

import pytest

from halfstar.llm import queries
from halfstar.sources.scratch import materialize
from tests.support import assert_same_rows, losing_shuffles_in_every_step

JOBS = [
    queries.piece_round_trip,
    queries.fuzzy_line_dedup,
    queries.exact_dedup,
    queries.chat_round_trip,
    queries.simhash_groups,
    queries.source_mix,
]


@pytest.mark.parametrize("job", JOBS)
def test_result_is_unchanged_by_shuffle_loss_in_every_step(spark, large, tiny_dir, job):
    with losing_shuffles_in_every_step() as losses:
        result = materialize(job(large, tiny_dir))
    assert sum(losses) > 1
    assert_same_rows(result, job(spark, tiny_dir))
