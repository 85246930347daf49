"""Tests that token targets match iterative redistribution and that samples meet them to within one document."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from halfstar.llm.mixing import CorpusMix
from halfstar.llm.queries import source_mix
from halfstar.llm.tables import WORD_PATTERN, read_corpus
from halfstar.sources.tables import create_small_table
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_same_rows, collect_rows

DOC_SIZE_SCHEMA = "doc_id BIGINT, source STRING, tokens BIGINT"


def reference_token_targets(sizes, weights, budget, max_epochs):
    targets, uncapped = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights.get(source, 0) > 0
    }
    while uncapped:
        tokens_per_weight = budget / sum(weights[source] for source in uncapped)
        targets |= {
            source: min(tokens_per_weight * weights[source], max_epochs * sizes[source])
            for source in uncapped
        }
        if not (
            capped := {
                source
                for source in uncapped
                if targets[source] < tokens_per_weight * weights[source]
            }
        ):
            break
        budget, uncapped = (
            budget - sum(targets[source] for source in capped),
            uncapped - capped,
        )
    return targets


def assert_systematic_sample(draws, targets):
    """Assert that each source's cumulative copy count, ordered by size, differs from its expectation by less than one.

    `draws` holds (source, size, copies) rows.
    """
    by_source = defaultdict(lambda: defaultdict(list))
    for source, size, copies in draws:
        by_source[source][size].append(copies)
    for source, by_size in by_source.items():
        total = sum(size * len(copies) for size, copies in by_size.items())
        rate = targets[source] / total if total else 0
        cumulative_error = 0
        for _, copies in sorted(by_size.items()):
            cumulative_error += sum(copies) - rate * len(copies)
            assert abs(cumulative_error) < 1 and set(copies) <= {
                math.floor(rate),
                math.ceil(rate),
            }
        assert abs(
            sum(size * sum(copies) for size, copies in by_size.items())
            - targets[source]
        ) <= max(by_size)


def generate_skewed_rows(count):
    rng = random.Random(12)
    sources = rng.choices(
        ["hot", None, "", "rare", "unlisted", *"abcdef"],
        [40, 5, 5, 1, 3, *range(1, 7)],
        k=count,
    )
    return [
        (doc_id, source, int(rng.paretovariate(1.5) * 10))
        for doc_id, source in enumerate(sources)
    ]


@pytest.mark.parametrize("scale", [0.3, 1.7, 9.0])
def test_targets_and_copy_counts_with_skewed_sources(large, scale):
    rows = [
        *generate_skewed_rows(3000),
        (None, "void", None),
        (None, "void", -4),
        *[(7, "a", 12)] * 900,
    ]
    weights = {
        "hot": 1,
        None: 3,
        "": 0.5,
        "rare": 9,
        "void": 2,
        "absent": 4,
        "f": -1,
    } | dict.fromkeys("abcde", 2)
    sizes = Counter()
    for _, source, tokens in rows:
        sizes[source] += max(tokens or 0, 0)
    targets = reference_token_targets(sizes, weights, scale * sizes.total(), 2.5)

    docs = create_small_table(large, rows, DOC_SIZE_SCHEMA).repartition(5)
    mix = CorpusMix.draw(docs, weights, scale, max_epochs=2.5, size=F.col("tokens"))
    assert_same_rows(
        mix.targets.select("source", "target"), list(targets.items()), 1e-6
    )
    draws = mix.draws.collect()
    assert len(draws) == len(rows)
    assert_systematic_sample(
        [(row.source, row.size, row.copies) for row in draws], targets
    )
    expected = [
        (row.doc_id, row.source, row.size, copy)
        for row in draws
        for copy in range(row.copies)
    ]
    assert_same_rows(mix.documents(), expected)


def test_mix_depends_on_seed_but_not_on_partitioning(spark, large):
    def collect_draws(session, num_partitions, seed):
        docs = create_small_table(
            session, generate_skewed_rows(500), DOC_SIZE_SCHEMA
        ).repartition(num_partitions)
        mix = CorpusMix.draw(
            docs, {"hot": 2, None: 1}, 0.5, size=F.col("tokens"), seed=seed
        )
        return sorted(collect_rows(mix.draws.select("doc_id", "copies")))

    assert (
        collect_draws(spark, 1, 0)
        == collect_draws(large, 7, 0)
        != collect_draws(spark, 1, 1)
    )


def test_random_offset_samples_single_document_sources_at_expected_rate(spark):
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "string(id) AS source", "'one word' AS text"
    )
    mix = CorpusMix.draw(docs, docs.selectExpr("source", "1 AS weight"), 0.3)
    assert mix.documents().count() / 4000 == pytest.approx(0.3, abs=0.03)


def test_handles_edge_case_and_long_texts_column_name_collisions_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000)]
    rows = [
        (None, text, None, "x", "y", extra_value)
        for text in texts
        for extra_value in ("z", None)
    ]
    docs = create_small_table(
        spark,
        rows,
        "doc_id BIGINT, text STRING, source STRING, size STRING, copy STRING, `a.b` STRING",
    )
    mix = CorpusMix.draw(docs, {None: 1}, 2)
    assert_same_rows(
        mix.draws.select("size"),
        [(len(re.findall(WORD_PATTERN, row[1] or "")),) for row in rows],
    )
    assert_same_rows(
        mix.documents(), [(*row[:4], copy, row[5]) for row in rows for copy in (0, 1)]
    )
    assert CorpusMix.draw(docs.limit(0), {None: 1}).documents().collect() == []


def test_sampling_distinguishes_microsecond_timestamps_and_ignores_session_time_zone(
    spark,
):
    def collect_sample(time_zone):
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", time_zone)
        docs = session.range(40).selectExpr(
            "1 AS doc_id", "'a' AS source", "'x' AS text", "timestamp_micros(id) AS at"
        )
        return sorted(
            collect_rows(
                CorpusMix.draw(docs, {"a": 1}, 0.5)
                .documents()
                .selectExpr("unix_micros(at)")
            )
        )

    utc_sample = collect_sample("UTC")
    assert len(set(utc_sample)) == 20 and utc_sample == collect_sample("Asia/Tokyo")


def test_report_assigns_source_weights_round_robin(spark, small_dir):
    docs = {row.doc_id: row for row in read_corpus(spark, small_dir).collect()}
    word_counts = {
        doc_id: len(re.findall(WORD_PATTERN, row.text or ""))
        for doc_id, row in docs.items()
    }
    sizes = Counter()
    for doc_id, row in docs.items():
        sizes[row.source] += word_counts[doc_id]
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = reference_token_targets(sizes, weights, 1.5 * sizes.total(), 2.0)

    report = source_mix(spark, small_dir).collect()
    expected = [
        (doc_id, word_counts[doc_id], sizes[row.source], targets[row.source])
        for doc_id, row in docs.items()
    ]
    assert_same_rows([row[:4] for row in report], expected, 1e-6)
    assert all(row.taken == row.size * row.copies for row in report)
    assert_systematic_sample(
        [(row.source, row.size, row.copies) for row in report], targets
    )
