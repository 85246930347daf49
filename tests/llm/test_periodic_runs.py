"""Tests that the Lyndon array and the maximal runs derived from its roots match brute-force references."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.lyndon import lyndon_array, find_maximal_runs
from halfstar.llm.periodic_runs import find_runs
from halfstar.llm.queries import periodic_runs_report
from halfstar.llm.tables import WORD_PATTERN, read_corpus
from halfstar.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    sha256,
)
from tests.support import assert_same_rows, get_physical_plan

SEQUENCE_STRATEGY = st.integers(1, 4).flatmap(
    lambda alphabet_size: st.lists(st.integers(0, alphabet_size - 1), max_size=60)
)


def reference_maximal_runs(words, min_length):
    """Return runs as (start, length, period), sorted by start and period.

    Periods are tried in ascending order, so each span is recorded with its smallest period.
    """
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        for start, stop in boundaries.reshape(-1, 2)[
            np.diff(boundaries)[::2] >= max(period, min_length - period)
        ].tolist():
            periods.setdefault((start, stop - start + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_report(doc_id, text):
    words = re.findall(WORD_PATTERN, text or "")
    runs = reference_maximal_runs(words, 12)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    start, length, period = max(
        runs, key=lambda run: run[1], default=(None, None, None)
    )
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs)
    collapsed_text = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    exponent = 1000 * length // period if runs else None
    return (
        doc_id,
        len(runs),
        start,
        length,
        period,
        exponent,
        sha256(serialized_runs),
        sha256(collapsed_text),
    )


def compute_maximal_runs(sequence):
    symbols = np.unique(np.array(sequence, np.int64), return_inverse=True)[1]
    return [
        (start, length, period)
        for start, period, length in find_maximal_runs(symbols).tolist()
    ]


@settings(max_examples=500)
@given(SEQUENCE_STRATEGY)
def test_lyndon_words_end_at_next_smaller_suffix_and_equal_words_share_a_group(
    sequence,
):
    lengths, groups = lyndon_array(np.array(sequence, np.int64))
    positions = range(len(sequence))
    ends = [
        next(
            end
            for end in range(pos + 1, len(sequence) + 1)
            if sequence[end:] < sequence[pos:]
        )
        for pos in positions
    ]
    assert (lengths + positions).tolist() == ends
    words = [sequence[pos : ends[pos]] for pos in positions]
    assert all(
        (groups[a] == groups[b]) == (words[a] == words[b])
        for a in positions
        for b in positions
    )


@settings(max_examples=500)
@given(SEQUENCE_STRATEGY)
def test_maximal_runs_match_brute_force(sequence):
    assert compute_maximal_runs(sequence) == reference_maximal_runs(sequence, 2)


@pytest.mark.parametrize(
    "rules",
    [{0: [0, 1], 1: [0]}, {0: [0, 1], 1: [1, 0]}, {0: [0, 0, 1], 1: [2, 0], 2: [1]}],
)
def test_densely_nested_runs_match_brute_force(rules):
    sequence = [0]
    while len(sequence) < 1500:
        sequence = [replacement for symbol in sequence for replacement in rules[symbol]]
    assert compute_maximal_runs(sequence) == reference_maximal_runs(sequence, 2)


def test_runs_with_quadratic_total_length_avoid_word_by_word_comparison():
    half = [0, 1] * 40_000 + [1]
    assert sum(length for _, length, _ in compute_maximal_runs(half * 2)) > 3e9


def test_collapses_run_to_its_first_period(spark):
    texts = [
        "So it\tgoes: " + "on and on\n" * 5 + "on end",
        "a b " * 5 + "a",
        "a b " * 6,
    ]
    rows_by_id = collect_by_id(
        find_runs(create_documents_df(spark, texts, partitions=1))
    )
    assert rows_by_id[0][2:] == (20, [(3, 16, 3)], 13, "So it goes: on and on end")
    assert rows_by_id[1].runs == [] and rows_by_id[2][2:] == (
        12,
        [(0, 12, 2)],
        10,
        "a b",
    )


def test_report_matches_brute_force_on_edge_cases_and_corpus(spark, tiny_dir):
    rng = random.Random(11)

    def generate_repetitive_text():
        units = [
            " ".join(rng.choices("abé", k=rng.randint(1, 7))) + rng.choice(" \n\v")
            for _ in range(3)
        ]
        return "".join(unit * rng.randint(1, 6) for unit in units) * rng.randint(1, 2)

    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 12 + "y " * 12,
        *["x " * 7] * 3,
        *(generate_repetitive_text() for _ in range(300)),
    ]
    texts += [row.text for row in read_corpus(spark, tiny_dir).collect()]
    report = periodic_runs_report(create_documents_df(spark, texts))
    assert_same_rows(
        report, [reference_report(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    assert "Exchange" not in get_physical_plan(
        periodic_runs_report(read_corpus(spark, tiny_dir))
    )


def test_very_long_text_is_scanned_without_truncation(spark):
    passage = generate_text(1, 140_000)
    row = find_runs(
        create_documents_df(spark, [f"{passage} {passage} ! " + "ha " * 20])
    ).first()
    assert (
        row.runs == [(0, 280_000, 140_000), (280_001, 20, 1)]
        and row.collapsed_text == f"{passage} ! ha"
    )


def test_handles_nulls_duplicate_rows_column_name_collisions_and_empty_input(spark):
    rows = [(None, "a " * 12, "x")] * 2 + [(1, None, None)]
    docs = create_small_table(spark, rows, "doc_id BIGINT, text STRING, runs STRING")
    result = find_runs(docs).selectExpr("doc_id", "size(runs)", "collapsed_text")
    assert_same_rows(result, [(None, 1, "a"), (None, 1, "a"), (1, 0, "")])
    assert find_runs(docs.filter("text IS NULL")).first().n_words == 0
    assert find_runs(docs.limit(0)).collect() == []
