"""Test that deduplicating by chunk recipe matches full-text comparison, even when chunk IDs collide."""

import hashlib

import pytest

from halfstar.llm.exact_dedup import (
    ID_BYTES,
    MAX_CHUNK_BYTES,
    get_distinct_chunks,
    find_exact_duplicates,
    build_chunk_recipes,
    split_chunks,
)
from halfstar.llm.queries import exact_dedup, get_reference_sql
from halfstar.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    run_corpus_sql,
)
from tests.support import assert_same_rows

LONG_TEXT = generate_text(1, 40_000)


def reference_exact_dedup(texts):
    normalised = [(text or "").encode().lower() for text in texts]
    for doc_id, text in enumerate(normalised):
        group_ids = [
            candidate_id
            for candidate_id, candidate in enumerate(normalised)
            if candidate == text
        ]
        yield doc_id, max(group_ids), len(group_ids), doc_id == max(
            group_ids
        ), hashlib.sha256(text).hexdigest()


@pytest.mark.parametrize("id_bytes", [1, ID_BYTES])
def test_duplicate_groups_match_full_text_comparison(either, id_bytes):
    near_duplicates = [
        LONG_TEXT,
        LONG_TEXT.replace("a", "A"),
        LONG_TEXT.replace("é", "É"),
        LONG_TEXT + " ",
    ]
    near_duplicates.append(LONG_TEXT[:99_999] + "?" + LONG_TEXT[100_000:])
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        "x" * 50_000,
        "x" * 50_001,
        *map(str, range(400)),
        *["hot"] * 300,
    ]
    assert_same_rows(
        find_exact_duplicates(create_documents_df(either, texts), id_bytes=id_bytes),
        list(reference_exact_dedup(texts)),
    )


def test_insertion_changes_only_nearby_chunks():
    before, after = (
        list(split_chunks(text.encode()))
        for text in (LONG_TEXT, "inserted " + LONG_TEXT)
    )
    assert (
        max(map(len, before)) <= MAX_CHUNK_BYTES
        and len(before) > 100
        and len(set(after) - set(before)) <= 3
    )


def test_recipes_and_chunks_reconstruct_original_texts(spark):
    docs_df = create_documents_df(spark, [LONG_TEXT, "head " + LONG_TEXT, ""])
    chunks = dict(get_distinct_chunks(docs_df).collect())
    reconstructed = {
        row.id: b"".join(
            chunks[row.recipe[start : start + ID_BYTES]]
            for start in range(0, len(row.recipe), ID_BYTES)
        )
        for row in build_chunk_recipes(docs_df).collect()
    }
    assert reconstructed == {row.doc_id: row.text.encode() for row in docs_df.collect()}


def test_handles_null_ids_duplicate_rows_column_collisions_and_empty_tables(spark):
    rows = [
        (None, "a", "x", 0),
        (1, "A", "x", 0),
        (1, "A", "x", 0),
        (None, "b", None, None),
    ]
    docs_df = create_small_table(
        spark, rows, "doc_id BIGINT, text STRING, recipe STRING, keep_id INT"
    )
    expected = [
        (None, 1, 3, False),
        (1, 1, 3, True),
        (1, 1, 3, True),
        (None, None, 1, True),
    ]
    assert_same_rows(find_exact_duplicates(docs_df).drop("text_sha256"), expected)
    assert find_exact_duplicates(docs_df.limit(0)).collect() == []


def test_report_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        exact_dedup(spark, small_dir),
        run_corpus_sql(get_reference_sql("exact_dedup"), small_dir),
    )
