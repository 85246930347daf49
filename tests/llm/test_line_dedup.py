"""Tests that fuzzy line deduplication matches a brute-force pairwise comparison."""

import random
from functools import cache
from itertools import combinations

import pyarrow as pa
import pytest

from halfstar.llm.jaccard import (
    build_prefix_filter_buckets,
    build_shingle_sets,
    cluster_similar_texts,
    pairwise_jaccard,
)
from halfstar.llm.line_dedup import dedup_lines
from halfstar.llm.minhash import MinHash
from halfstar.llm.queries import fuzzy_line_dedup
from halfstar.llm.tables import read_corpus
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    collect_with_shuffle_loss,
    reference_component_labels,
)
from tests.support import assert_same_rows


@cache
def shingles(text):
    return {text[start : start + 8] for start in range(max(1, len(text) - 7))}


def jaccard(left, right):
    intersection_size = len(shingles(left) & shingles(right))
    return intersection_size / (
        len(shingles(left)) + len(shingles(right)) - intersection_size
    )


def apply_random_edits(text, rng, num_edits=1):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice("XYZ0") + text[pos + 1 :]
    return text


def reference_line_dedup(texts):
    lines = sorted(
        {
            line
            for text in texts
            for line in (text or "").split("\n")
            if line.strip(" \t\r")
        }
    )
    labels = reference_component_labels(
        lines, [pair for pair in combinations(lines, 2) if jaccard(*pair) >= 0.8]
    )
    seen = set()
    for doc_id, text in enumerate(texts):
        kept_lines = []
        doc_lines = [] if text is None else text.split("\n")
        for line in doc_lines:
            if line not in labels or labels[line] not in seen:
                kept_lines.append(line)
                seen.add(labels.get(line))
        yield doc_id, None if text is None else "\n".join(kept_lines), len(
            doc_lines
        ), len(doc_lines) - len(kept_lines)


def test_exact_near_and_transitive_duplicates_match_brute_force(large):
    rng = random.Random(3)
    pool = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate([1, 3, 8, 12, 20, 20, 40, 60])
    ]
    pool += [
        apply_random_edits(line, rng, num_edits)
        for line in pool
        for num_edits in (1, 1, 2, 3, 5)
    ]
    for _ in range(25):
        pool.append(apply_random_edits(pool[-1], rng, 2))
    texts = [
        "\n".join(rng.choices([*pool, "", " "], k=rng.randint(1, 6)))
        for _ in range(120)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    assert_same_rows(
        collect_with_shuffle_loss(dedup_lines(create_documents_df(large, texts))),
        list(reference_line_dedup(texts)),
    )


def test_report_matches_brute_force(spark, tiny_dir):
    ids, texts = zip(
        *read_corpus(spark, tiny_dir)
        .select("doc_id", "text")
        .orderBy("doc_id")
        .collect()
    )
    assert_same_rows(
        fuzzy_line_dedup(spark, tiny_dir),
        [(ids[i], *rest) for i, *rest in reference_line_dedup(texts)],
    )


def test_handles_null_ids_duplicate_rows_long_texts_and_column_name_collisions(spark):
    long_line = generate_text(1, 60_000)
    many_lines = "\n".join(["again and again"] * 50_000)
    rows = [
        (None, "first by its null id", "x", "y"),
        (1, "first by its null id\nonly here", None, None),
        (1, "first by its null id\nonly here", None, None),
        (1, "another text under the same id", "x", "y"),
        (2, long_line, "x", "y"),
        (3, f"{long_line}!\n{many_lines}", "x", "y"),
    ]
    result = dedup_lines(
        create_small_table(
            spark, rows, "doc_id BIGINT, text STRING, n_lines STRING, node STRING"
        )
    )
    expected = [
        (None, "first by its null id", 1, "y", 0),
        *[(1, "only here", 2, None, 1)] * 2,
        (1, "another text under the same id", 1, "y", 0),
        (2, long_line, 1, "y", 0),
        (3, "again and again", 50_001, "y", 50_000),
    ]
    assert_same_rows(result, expected)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(create_documents_df(spark, [])).collect() == []


def test_tiled_comparison_finds_edges_missed_by_pivot(spark):
    rng = random.Random(4)
    texts = [generate_text(0, 30)]
    for seed in range(1, 4):
        texts.append(generate_text(seed, 30))
        for _ in range(12):
            texts.append(apply_random_edits(texts[-1], rng, rng.choice([1, 2, 4])))
    node_rows = [
        (node, text, 9 if node in (0, 20) else 1) for node, text in enumerate(texts)
    ]
    member_rows = [
        (bucket, node)
        for bucket, first_node in ((1, 0), (2, 1))
        for node in range(first_node, len(texts))
    ]
    clusters_df = cluster_similar_texts(
        materialize(
            create_small_table(spark, member_rows, "bucket BIGINT, node BIGINT")
        ),
        materialize(
            create_small_table(
                spark, node_rows, "node BIGINT, text STRING, copies BIGINT"
            )
        ),
        shingle_chars=8,
        threshold=0.8,
        tile_texts=3,
    )
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if jaccard(texts[a], texts[b]) >= 0.8
    ]
    assert dict(clusters_df.collect()) == reference_component_labels(
        {node for edge in edges for node in edge}, edges
    )


def generate_templated_lines(count):
    """Generate lines from one template that are similar enough to share LSH bands but are not near-duplicates."""
    prefix = generate_text("opening", 9)
    suffix = generate_text("closing", 9)
    return [
        f"{prefix} {generate_text(seed, 5)[:20]:.<20} {suffix}" for seed in range(count)
    ]


@pytest.mark.parametrize("tile_texts", [4, 256])
def test_links_only_similar_pairs_within_a_bucket_regardless_of_bucket_size(
    spark, tile_texts
):
    rng = random.Random(5)
    texts = [
        *generate_templated_lines(150),
        "😀日本語\r\u2028" * 3 + generate_text(1, 12),
        generate_text(2, 30),
    ]
    texts += [apply_random_edits(text, rng, rng.randint(1, 3)) for text in texts[-60:]]
    texts += [
        text[: 7 + int(fraction * (len(text) - 7))]
        for text in texts[140:152]
        for fraction in (0.79, 0.8, 0.81)
    ]
    nodes_df = create_small_table(
        spark, enumerate(texts), "node BIGINT, text STRING"
    ).selectExpr("*", "1L AS copies")
    members_df = materialize(
        nodes_df.selectExpr("bigint(node % 7 = 0) AS bucket", "node")
    )
    clusters_df = cluster_similar_texts(
        members_df,
        materialize(nodes_df),
        shingle_chars=8,
        threshold=0.8,
        tile_texts=tile_texts,
    )
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if jaccard(texts[a], texts[b]) >= 0.8
    ]
    edges = [(a, b) for a, b in similar_pairs if (a % 7 == 0) == (b % 7 == 0)]
    assert len(similar_pairs) > len(edges) > 40
    assert dict(clusters_df.collect()) == reference_component_labels(
        {node for edge in edges for node in edge}, edges
    )


def test_prefix_filter_prunes_templated_lines_but_keeps_pair_at_threshold(spark):
    full_text = "".join(map(chr, range(0x1F600, 0x1F600 + 57)))
    assert jaccard(full_text, full_text[:47]) == 0.8
    texts_df = create_small_table(
        spark,
        enumerate([full_text, full_text[:47], *generate_templated_lines(3000)]),
        "node BIGINT, text STRING",
    )
    members_df = materialize(
        build_prefix_filter_buckets(
            texts_df.selectExpr("*", "node AS component"), 8, 0.8
        )
    )
    candidates_df = members_df.join(
        members_df.filter("node = 0").select("bucket"), "bucket"
    )
    assert_same_rows(candidates_df.select("node", "leads"), [(0, False), (1, True)])
    assert members_df.filter("leads").join(members_df, "bucket").count() < 3000


@pytest.mark.parametrize("alphabet", [2, 5000])
def test_pairwise_jaccard_is_exact_for_any_alphabet_size(alphabet):
    rng = random.Random(alphabet)
    full_text = "".join(chr(0x4E00 + rng.randrange(alphabet)) for _ in range(12_000))
    texts = [
        full_text,
        full_text[:8],
        full_text[3000:],
        apply_random_edits(full_text, rng, 90),
        full_text[::-1],
    ]
    similarities = pairwise_jaccard(build_shingle_sets(pa.array(texts), 8))
    assert all(
        similarities[a, b] == jaccard(texts[a], texts[b])
        for a, b in combinations(range(len(texts)), 2)
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark):
    """Comparing all pairs of these lines would take 200 million comparisons."""
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", f"concat('{generate_text(5, 25)} ', id) AS text"
    )
    assert dedup_lines(docs).filter("n_removed = 0").select("doc_id").collect() == [
        (0,)
    ]


@pytest.mark.parametrize("words", [8, 40, 300])
def test_lsh_bands_have_high_recall_at_threshold(words):
    lines = [generate_text(seed, words) for seed in range(1500)]
    truncated = [line[: 8 + int(0.8 * (len(line) - 7))] for line in lines]
    assert all(0.8 <= jaccard(*pair) < 0.85 for pair in zip(lines, truncated))
    keys, truncated_keys = (
        MinHash().band_keys(pa.array(texts)) for texts in (lines, truncated)
    )
    assert (keys == truncated_keys).any(axis=1).mean() >= 0.99
    assert not (keys[1:] == keys[:-1]).any()
