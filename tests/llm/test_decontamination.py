"""Test that the automaton matches the same words as a brute-force sliding-window search."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.benchmark_index import BenchmarkIndex, Matcher, remove_spans
from halfstar.llm.decontamination import MAX_AUTOMATON_BYTES, find_contamination
from halfstar.llm.queries import benchmark_contamination, get_reference_sql
from halfstar.llm.tables import SCHEMAS
from halfstar.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    run_corpus_sql,
)
from tests.support import assert_same_rows, get_physical_plan


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def items_of(spark, rows):
    return create_small_table(spark, rows, SCHEMAS["benchmark"])


def reference_decontamination(text, items, window):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, tokenize_words(item))
        for item_id, item in items
        if tokenize_words(item)
    ):
        width = min(window, len(item))
        ngrams = [item[start : start + width] for start in range(len(item) - width + 1)]
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add("" if item_id is None else str(item_id))
    clean_words = [
        word for position, word in enumerate(words) if position not in hit_positions
    ]
    clean_words = (
        reference_decontamination(" ".join(clean_words), items, window)[-1]
        if hit_positions
        else clean_words
    )
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        clean_words,
    )


@pytest.mark.parametrize("automaton_bytes", [MAX_AUTOMATON_BYTES, 150])
def test_hits_match_brute_force_with_single_or_multiple_automata(
    spark, automaton_bytes
):
    rng = random.Random(6)

    def generate_random_text(n_words):
        return "".join(
            rng.choice("aAbé7") + rng.choice([" ", "_", ".\n"]) for _ in range(n_words)
        )

    items = [(i % 11, generate_random_text(rng.randint(3, 12))) for i in range(14)]
    items += [
        items[0],
        (None, "b b b b b b b b"),
        (20, None),
        (21, "?!"),
        (22, "Straße"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(rng.randrange(60)) for _ in range(200)),
        *["b " * 9] * 3,
    ]
    result_df = find_contamination(
        create_documents_df(spark, texts),
        items_of(spark, items),
        "text",
        5,
        0.05,
        automaton_bytes,
    )
    rows = collect_by_id(result_df)
    assert len(rows) == len(texts)
    for row in rows.values():
        actual = (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.contaminated,
            tokenize_words(row.clean_text),
        )
        assert actual == reference_decontamination(row.text, items, 5)


@settings(max_examples=400)
@given(
    st.lists(st.text("abc", max_size=7), max_size=3),
    st.text("abc", max_size=40),
    st.integers(1, 4),
)
def test_cleaning_equals_iterative_removal_and_leaves_no_matches(
    item_strings, doc_chars, window
):
    items = [
        (str(i), " ".join(item_chars)) for i, item_chars in enumerate(item_strings)
    ]
    text = " ".join(doc_chars)
    matcher = Matcher(
        BenchmarkIndex.build(
            [item_id for item_id, _ in items],
            [item_text.encode() for _, item_text in items],
            window,
        )
    )
    words = text.encode().split()
    cleaned = remove_spans(
        text.encode(), matcher.all_cuts(words, matcher.match(words).spans)
    )
    assert (
        tokenize_words(cleaned) == reference_decontamination(text, items, window)[-1]
        and reference_decontamination(cleaned, items, window)[1] == 0
    )


@pytest.mark.parametrize("automaton_bytes", [MAX_AUTOMATON_BYTES, 150])
def test_removes_match_created_by_earlier_removal(large, automaton_bytes):
    outer = generate_text("outer", 20).split()
    inner = generate_text("inner", 14)
    filler = generate_text("rest", 400)
    text = " ".join([filler, *outer[:10], inner, *outer[10:], "end"])
    items_df = items_of(large, [(1, " ".join(outer)), (2, inner)])
    result_df = find_contamination(
        create_documents_df(large, [text, filler]),
        items_df,
        automaton_bytes=automaton_bytes,
    )
    expected = [
        (435, 14, ["2"], 14, [[410, 424]], f"{filler}  end", False),
        (400, 0, [], 0, [], filler, False),
    ]
    assert_same_rows(result_df.drop("doc_id", "text"), expected)


def test_removes_deeply_nested_matches_in_linear_time(spark):
    nested_df = create_documents_df(spark, ["x " + "a " * 30_000 + "b " * 30_000 + "y"])
    assert (
        find_contamination(nested_df, items_of(spark, [(1, "a b")])).first().clean_text
        == "x  y"
    )


def test_match_length_and_coverage_thresholds(spark):
    item = generate_text(1, 20).split()
    twelve_words = " ".join(item[:12])
    thirteen_words = ", ".join(item[4:17]).upper().replace("É", "é")
    texts = [
        twelve_words,
        f"{thirteen_words} {generate_text(2, 247)}",
        f"{thirteen_words} {generate_text(2, 248)}",
        f"{generate_text(3, 200_000)} ({thirteen_words})",
    ]
    rows = collect_by_id(
        find_contamination(
            create_documents_df(spark, texts), items_of(spark, [(1, " ".join(item))])
        )
    )
    actual = [
        (rows[doc_id].longest_match, rows[doc_id].n_hit, rows[doc_id].contaminated)
        for doc_id in range(4)
    ]
    assert actual == [(0, 0, False), (13, 13, True), (13, 13, False), (13, 13, False)]
    assert rows[3].clean_text == f"{generate_text(3, 200_000)} ()" and rows[
        3
    ].hit_spans == [[200_000, 200_013]]


def test_handles_nulls_duplicates_column_collisions_and_empty_tables(spark):
    docs_df = create_small_table(
        spark,
        [(None, "a b", "x")] * 2 + [(1, None, None)],
        "doc_id BIGINT, text STRING, n_hit STRING",
    )
    result_df = find_contamination(docs_df, items_of(spark, [])).select(
        "n_words", "n_hit", "clean_text", "contaminated"
    )
    assert_same_rows(
        result_df, [(2, 0, "a b", False), (2, 0, "a b", False), (0, 0, None, False)]
    )
    assert (
        find_contamination(docs_df.limit(0), items_of(spark, [(1, "a")])).collect()
        == []
    )


def test_cleaned_text_can_be_matched_against_a_second_benchmark(spark):
    first_pass_df = find_contamination(
        create_documents_df(spark, ["a b c", "a c"]), items_of(spark, [(1, "a")])
    )
    second_pass_df = find_contamination(
        first_pass_df, items_of(spark, [(2, "b")]), "clean_text"
    )
    assert_same_rows(
        second_pass_df.select("text", "clean_text"), [("a b c", "  c"), ("a c", " c")]
    )


def test_report_matches_reference_sql_without_shuffle(spark, small_dir):
    report_df = benchmark_contamination(spark, small_dir)
    assert_same_rows(
        report_df,
        run_corpus_sql(get_reference_sql("benchmark_contamination"), small_dir),
    )
    assert (
        "Exchange" not in get_physical_plan(report_df)
        and report_df.filter("contaminated").count() > 0
    )
