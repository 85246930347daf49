"""Tests that SimHash pigeonhole blocking finds the same pairs and groups as comparing all fingerprints."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from halfstar.llm.queries import simhash_groups
from halfstar.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    compute_fingerprint,
    find_near_duplicate_groups,
)
from halfstar.llm.tables import read_corpus
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import create_small_table, table_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    collect_with_shuffle_loss,
    reference_component_labels,
)
from tests.support import assert_same_rows, get_physical_plan


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_fingerprints_match_reference():
    for text in [
        *EDGE_CASE_TEXTS,
        "Two Words",
        "one two three four",
        "same " * 70_000,
        generate_text(1, 40_000),
    ]:
        assert compute_fingerprint(
            (text or "").encode()
        ) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(0, 256), (2, 256), (2, 3), (3, 16)]
)
def test_close_pairs_match_brute_force_even_in_oversized_buckets(
    spark, max_distance, max_bucket
):
    rng = random.Random(9)
    fingerprints = set(range(-20, 20))
    for centre in (rng.getrandbits(64) for _ in range(3)):
        flip_masks = (
            sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
            for _ in range(90)
        )
        fingerprints |= {(centre ^ mask) - 2**63 for mask in flip_masks}
    expected = [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    pairs_df = find_close_pairs(
        create_small_table(spark, zip(fingerprints), "fingerprint BIGINT"),
        max_distance,
        max_bucket,
    )
    assert_same_rows(pairs_df, expected)


def test_report_matches_brute_force(large, tiny_dir, tmp_path):
    texts = [row.text for row in read_corpus(large, tiny_dir).collect()]
    texts += [
        f"{texts[0]} {generate_text(1, 500 + extra_words)}" for extra_words in range(40)
    ]
    create_documents_df(large, texts).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", label)
        for doc_id, label in reference_component_labels(fingerprints, edges).items()
    ]
    assert_same_rows(
        collect_with_shuffle_loss(simhash_groups(large, str(tmp_path))), expected
    )


def test_handles_nulls_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (5, None, "x"),
        (4, " ", "x"),
        (None, "a b c", None),
        (7, "A b  c", "y"),
        *[(9, "alone", "z")] * 2,
    ]
    docs = create_small_table(
        spark, rows, "doc_id BIGINT, text STRING, fingerprint STRING"
    )
    groups_df = find_near_duplicate_groups(docs).drop("fingerprint")
    assert_same_rows(groups_df, [(5, 4), (4, 4), (None, 7), (7, 7), (9, 9), (9, 9)])
    assert_same_rows(drop_near_duplicates(docs), [rows[1], rows[2], rows[4]])


def test_heavily_duplicated_document_keeps_one_row_using_other_columns_as_tiebreaker(
    large,
):
    rows = [(1, "one text", f"site {i % 7}") for i in range(1, 200)]
    rows += [(2, "One  text", "a"), (3, "another", "b")]
    docs = materialize(
        create_small_table(
            large, rows, "doc_id BIGINT, text STRING, row STRING"
        ).repartition(3)
    )
    assert_same_rows(
        drop_near_duplicates(docs), [(1, "one text", "site 0"), (3, "another", "b")]
    )


def test_dropping_few_duplicates_does_not_shuffle_texts(spark):
    deduped_df = drop_near_duplicates(
        materialize(create_documents_df(spark, ["a b c", "A B C", "d e f"]))
    )
    assert "hashpartitioning" not in get_physical_plan(deduped_df)
    assert_same_rows(deduped_df, [(0, "a b c"), (2, "d e f")])


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_near_duplicates(
            create_small_table(spark, [], "doc_id BIGINT, text STRING")
        ).collect()
        == []
    )
