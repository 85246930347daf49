"""Tests that each pipeline stage is applied to the output of the previous stage. The documents are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from halfstar.llm.tables import SCHEMAS, read_corpus
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import create_small_table, table_path
from tests.llm.support import generate_text
from tests.support import assert_same_rows

ITEM = generate_text("item", 30)
FOOTER = generate_text("footer", 25)
WORDS = generate_text("rewrapped", 400).split()
TEXTS = {
    1: f"{generate_text(1, 80)}\n{FOOTER}",
    2: f"{generate_text(2, 80)}\n{FOOTER}!",
    3: f"{generate_text(1, 80)}\n{FOOTER}",
    4: " ".join(WORDS),
    5: "\n".join(" ".join(WORDS[start : start + 20]) for start in range(0, 400, 20)),
    6: f"{generate_text(6, 40)} {ITEM}",
    7: f"{generate_text(7, 60_000)} [{ITEM}]",
    8: "12345 !!!",
    9: None,
    10: "",
    None: generate_text(11, 50),
}
EXTRA_COLUMNS = ("score", "n_hit", "n_removed", "rest", "fingerprint", "ids")


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    rows = [
        (doc_id, text, None if doc_id == 2 else "xx", None, len(text or ""))
        for doc_id, text in TEXTS.items()
    ]
    docs = create_small_table(spark, [*rows, rows[0]], SCHEMAS["documents"])
    docs.selectExpr("*", *(f"'own' AS {name}" for name in EXTRA_COLUMNS)).write.parquet(
        table_path(data_dir, "documents")
    )
    create_small_table(
        spark, [(1, ITEM), (2, None)], SCHEMAS["benchmark"]
    ).write.parquet(table_path(data_dir, "benchmark"))
    return data_dir


def test_each_stage_removes_expected_documents_and_preserves_schema(spark, corpus_dir):
    docs = input_df = read_corpus(spark, corpus_dir)
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df = docs
        docs = materialize(stage(spark, docs, corpus_dir))
        removed_df = previous_df.select("doc_id").exceptAll(docs.select("doc_id"))
        removed_by_stage[name] = sorted(row.doc_id for row in removed_df.collect())
        assert docs.dtypes == input_df.dtypes
    assert list(removed_by_stage.values()) == [[8, 9, 10], [3], [1, 5], [6]]

    output_rows = docs.collect()
    changed_texts = {
        row.doc_id: row.text for row in output_rows if row.text != TEXTS[row.doc_id]
    }
    assert changed_texts == {
        2: generate_text(2, 80),
        7: f"{generate_text(7, 60_000)} []",
    }
    assert all(
        row.n_chars == len(row.text)
        and {row[name] for name in EXTRA_COLUMNS} == {"own"}
        for row in output_rows
    )
    tokens_df = corpus_pipeline.tokenize(spark, docs, corpus_dir)
    assert {row.doc_id for row in tokens_df.filter("n_tokens > 50").collect()} == {
        1,
        2,
        4,
        7,
        None,
    }


def test_language_filter_keeps_language_with_two_labels_and_drops_unknown_language(
    spark, small_dir
):
    docs = read_corpus(spark, small_dir).filter("lang = 'en'")
    relabelled_df = docs.withColumn(
        "lang", F.when(docs.doc_id % 2 == 0, "en-GB").otherwise("en")
    )
    unknown_df = create_small_table(
        spark, [(-1, generate_text(1, 200), None, None, None)], SCHEMAS["documents"]
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, relabelled_df.unionByName(unknown_df), small_dir
    )
    assert_same_rows(filtered_df.select("doc_id"), docs.select("doc_id"))


def test_downstream_stages_handle_null_and_empty_texts(spark, corpus_dir):
    docs = read_corpus(spark, corpus_dir).filter("doc_id IN (9, 10)")
    counts = [
        stage(spark, docs, corpus_dir).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [0, 2, 1, 2, 2]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for name in ("documents", "benchmark"):
        create_small_table(spark, [], SCHEMAS[name]).write.parquet(
            table_path(str(tmp_path), name)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
