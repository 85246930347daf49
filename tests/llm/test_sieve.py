"""Tests that a Bloom-filtered lookup matches a regular join while shuffling few unmatched rows."""

import pytest

from halfstar.llm.sieve import bloom_filtered_lookup
from halfstar.sources.scratch import materialize
from tests.support import assert_same_rows, collect_rows, shuffle_bytes_written


@pytest.mark.parametrize("how", ["left", "semi"])
def test_bloom_filter_reduces_shuffle_without_changing_result(large, how):
    probe_df = materialize(
        large.range(20_000).selectExpr(
            "nullif(id, 7) AS key", "sha2(string(id), 512) AS text"
        )
    )
    lookup_df = materialize(
        large.range(0, 30_000, 50).selectExpr("id AS key", "-id AS value")
    )
    expected = collect_rows(probe_df.join(lookup_df, "key", how))
    shuffle_bytes = []
    for max_words in (1000, 1):
        bytes_before = shuffle_bytes_written(large)
        assert_same_rows(
            bloom_filtered_lookup(probe_df, lookup_df, "key", how, max_words), expected
        )
        shuffle_bytes.append(shuffle_bytes_written(large) - bytes_before)
    assert shuffle_bytes[0] < shuffle_bytes[1] / 5
