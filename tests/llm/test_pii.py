"""Tests that detected PII spans match a reference regex implementation. All personal data here is synthetic."""

import hashlib
import random
import re

import pytest

from halfstar.llm.pii import find_pii
from halfstar.llm.queries import personal_data
from halfstar.llm.tables import read_corpus
from halfstar.sources.tables import create_small_table
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, create_documents_df
from tests.support import assert_same_rows, get_physical_plan


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_luhn_valid(value):
    return (
        sum(
            sum(divmod(digit << i % 2, 10))
            for i, digit in enumerate(reversed(digits(value)))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_reference_regexes_on_random_fragments(spark):
    rng = random.Random(5)
    fragments = [
        *"a_@@..-+  ()😀é\n0",
        "b.c",
        "x@y.z",
        "1.2.3.4",
        "256",
        "00000000000007",
        "4111 1111 1111 1111",
    ]
    fragments += ["+1 (555) 010-9999", "4242424242424242", " order "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2500)),
    ]
    for doc_id, row in collect_by_id(
        find_pii(create_documents_df(spark, texts))
    ).items():
        actual = [
            (span.kind, span.start, span.end)
            for span in row.pii_spans
            if span.kind in REFERENCE_RULES
        ]
        assert actual == reference_pii_spans(texts[doc_id]), texts[doc_id]


CASES = {
    "pay GB82 WEST 1234 5698 7654 32 now": ("pay <IBAN> now", [0.7]),
    "pay GB83 WEST 1234 5698 7654 32 now": (None, []),
    "Card 4111-1111-1111-1111.": ("Card <CARD>.", [1.0]),
    "order 4111111111111111": ("order <CARD>", [0.5]),
    "card 4111111111111112": (None, []),
    "ssn 123-45-6789": ("ssn <SSN>", [0.6]),
    "ssn 666-45-6789": (None, []),
    "part 123-45-6789": (None, []),
    "(555) 010-9999 is my phone": ("<LOCAL_PHONE> is my phone", [0.6]),
    'token = "0123456789abcdef"': ('token = "<SECRET>"', [0.6]),
    'colour = "0123456789abcdef"': (None, []),
    "😀 a@b.c\ufeff+1 555 010 9999@d.e é": (
        "😀 <EMAIL>\ufeff<PHONE> é",
        [0.8, 0.7, 0.8],
    ),
}


@pytest.fixture(scope="module")
def judged_cases(spark):
    return {
        row.text: row for row in find_pii(create_documents_df(spark, CASES)).collect()
    }


@pytest.mark.parametrize("text", CASES)
def test_checksum_validation_and_context_scoring(judged_cases, text):
    expected_masked, expected_scores = CASES[text]
    assert judged_cases[text].masked_text == (expected_masked or text)
    assert [span.score for span in judged_cases[text].pii_spans] == expected_scores


def test_completes_on_very_long_runs_and_many_spans(spark):
    texts = [
        "a" * 500_000 + "@",
        "1" * 500_000,
        "1 " * 200_000,
        "a@b" + ".c" * 200_000,
        "é 1.2.3.4 " * 20_000,
    ]
    counts_df = find_pii(create_documents_df(spark, texts)).selectExpr(
        "doc_id", "size(pii_spans)", "length(masked_text)"
    )
    assert_same_rows(
        counts_df,
        [
            (0, 0, 500_001),
            (1, 0, 500_000),
            (2, 0, 400_000),
            (3, 1, 7),
            (4, 20_000, 140_000),
        ],
    )


def test_handles_nulls_duplicate_rows_column_name_collisions_and_empty_input(spark):
    schema = "doc_id BIGINT, text STRING, pii_spans INT, start INT"
    result = find_pii(
        create_small_table(
            spark,
            [(None, "a@b.c", 1, 2), (None, "a@b.c", 1, 2), (1, None, None, None)],
            schema,
        )
    )
    expected = [(2, 1, "<EMAIL>"), (2, 1, "<EMAIL>"), (None, 0, "")]
    assert_same_rows(
        result.selectExpr("start", "size(pii_spans)", "masked_text"), expected
    )
    assert find_pii(create_small_table(spark, [], schema)).collect() == []


def test_report_matches_reference_regexes_without_python_udfs_or_shuffle(
    spark, small_dir
):
    expected = []
    for row in read_corpus(spark, small_dir).collect():
        spans = reference_pii_spans(row.text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                row.doc_id,
                *(sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES),
                digest,
            )
        )
    report = personal_data(spark, small_dir)
    assert_same_rows(report.drop("spans"), expected)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report))
