"""Test that fill-in-the-middle splits found by rank and binary search match a regex reference and are invertible."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from halfstar.llm.fill_in_middle import Sentinels, apply_fim, invert_fim
from halfstar.llm.queries import fill_in_middle
from halfstar.llm.tables import read_corpus
from halfstar.llm.wavelet import WaveletMatrix
from halfstar.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    sha256,
)
from tests.support import assert_same_rows, get_physical_plan

UNIT_DELIMITERS = {
    "line": r"\n",
    "word": r" \t-\r",
    "sentence": r".!?;。！？\n",
    "character": r"\s\S",
}


def reference_fim_split(doc_id, text, unit="line", percent=100):
    units = re.findall("[^{0}]*[{0}]|[^{0}]+".format(UNIT_DELIMITERS[unit]), text)
    digest = sha256(f"7:{'' if doc_id is None else doc_id}")
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    middle_start, middle_end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    if draws[3] % 100 < 50:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@given(
    st.lists(st.integers(0, 7), max_size=40),
    st.integers(1, 8),
    st.sets(st.integers(0, 7)),
    st.integers(0, 9),
)
def test_rank_and_select_match_brute_force(pattern, repeats, target_symbols, count):
    symbols = pattern * repeats
    matrix = WaveletMatrix(np.array(symbols, np.uint8), 3)
    positions = np.arange(len(symbols) + 1)
    ranks = [
        sum(symbol in target_symbols for symbol in symbols[:position])
        for position in positions
    ]
    assert matrix.rank(target_symbols, positions).tolist() == ranks
    selects = [
        next(
            (stop for stop in positions[start:] if ranks[stop] - ranks[start] >= count),
            len(symbols),
        )
        for start in positions
    ]
    assert (
        matrix.select(
            target_symbols, count, positions, np.full_like(positions, len(symbols))
        ).tolist()
        == selects
    )


@pytest.mark.parametrize(
    ("unit", "percent"),
    [("line", 100), ("word", 60), ("sentence", 100), ("character", 90)],
)
def test_edge_case_and_long_texts_match_reference_and_round_trip(spark, unit, percent):
    rng = random.Random(13)
    fragments = [*"\n\n\r a.é😀。", "<P", "S>", "<", "M", ">", " "]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(600)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 4,
        *random_texts,
        "a<M>b\nc",
        (generate_text(1, 9) + ".é\n") * 60_000,
    ]
    fim_df = apply_fim(create_documents_df(spark, texts), unit=unit, percent=percent)
    columns = [
        "doc_id",
        "n_units",
        "form",
        "prefix_chars",
        "middle_chars",
        "output",
        invert_fim(fim_df.output, fim_df.form),
    ]
    expected = [
        (doc_id, *reference_fim_split(doc_id, text or "", unit, percent), text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(fim_df.select(*columns), expected)


def test_custom_sentinels_round_trip_and_ambiguous_sentinels_raise(spark):
    sentinels = Sentinels("<|pre|>", "[suf]", "(mid.*)")
    texts = [f"<P>\n{generate_text(seed, 3)}\n(mid" for seed in range(40)]
    fim_df = apply_fim(create_documents_df(spark, texts), sentinels=sentinels, seed=1)
    assert fim_df.filter(
        (fim_df.form == "plain")
        | (invert_fim(fim_df.output, fim_df.form, sentinels) != fim_df.text)
    ).isEmpty()
    for ambiguous in (
        ("aba", "c", "d"),
        ("ab", "bc", "d"),
        ("a", "a", "b"),
        ("", "a", "b"),
    ):
        with pytest.raises(ValueError, match="confused"):
            Sentinels(*ambiguous)


def test_handles_null_ids_duplicate_rows_column_collisions_and_empty_tables(spark):
    docs_df = create_small_table(
        spark,
        [(None, "a\nb\nc", 1, 2)] * 2,
        "doc_id BIGINT, output STRING, form INT, first INT",
    )
    fim_df = apply_fim(docs_df, text_col="output")
    result_df = fim_df.select(
        "first", "n_units", "form", "prefix_chars", "middle_chars", "output"
    )
    assert_same_rows(result_df, [(2, *reference_fim_split(None, "a\nb\nc"))] * 2)
    assert apply_fim(docs_df.limit(0), text_col="output").collect() == []


def test_report_hashes_every_document_without_shuffle(spark, small_dir):
    expected = []
    for row in read_corpus(spark, small_dir).collect():
        *split_fields, output = reference_fim_split(row.doc_id, row.text or "")
        expected.append(
            (row.doc_id, *split_fields, sha256(output), sha256(row.text or ""))
        )
    report_df = fill_in_middle(spark, small_dir)
    assert_same_rows(report_df, expected)
    assert "Exchange" not in get_physical_plan(report_df)
