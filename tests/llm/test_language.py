"""Test that cross-parsing matches brute-force phrase counts and identifies the language of held-out documents."""

import math
import random
import re

import pytest

from halfstar.llm.language import LanguageModel
from halfstar.llm.queries import language_id
from halfstar.llm.tables import read_corpus
from halfstar.sources.tables import create_small_table
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, create_documents_df
from tests.support import assert_same_rows

LABELLED_TEXT_SCHEMA = "text STRING, lang STRING"


def generate_language_text(syllables, seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=3)) for _ in range(n_words)
    )


def reference_code_length(text, passages):
    def normalise(text):
        return re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode())

    normalised_passages, data, n_phrases, start = (
        [normalise(passage) for passage in passages],
        normalise(text),
        0,
        0,
    )
    while start < len(data):
        stop = start + 1
        while stop < len(data) and any(
            data[start : stop + 1] in passage for passage in normalised_passages
        ):
            stop += 1
        start, n_phrases = stop, n_phrases + 1
    return n_phrases * math.log2(sum(map(len, normalised_passages)) + 256)


def test_predictions_match_reference_cross_parse(spark):
    syllables = {"aa": "ka lo mi, ta", "bb": "ka lü Ber ti", "cc": "zu é 7 mi"}
    passages = {
        lang: [generate_language_text(lang_syllables, seed, 20) for seed in range(3)]
        for lang, lang_syllables in syllables.items()
    }
    texts = [
        generate_language_text(lang_syllables, n_words, n_words)
        for lang_syllables in (*syllables.values(), "ka zu q!")
        for n_words in (1, 9, 200, 2000)
    ]
    # Parses of these texts from different offsets never synchronise, and the last text has one very long phrase.
    passages["aa"] += ["x" * 7, generate_language_text("ka lo", 0, 900)]
    texts += ["x" * 9001, "lo " + "x" * 5000 + " kalo", f"q {passages['aa'][-1]}q"]
    predictions = collect_by_id(
        LanguageModel(passages).predict(create_documents_df(spark, texts))
    )
    for doc_id, text in enumerate(texts):
        (best_length, lang), (second_length, _), _ = sorted(
            (reference_code_length(text, lang_passages), lang)
            for lang, lang_passages in passages.items()
        )
        assert (predictions[doc_id].lang_pred, predictions[doc_id].score) == (
            lang,
            pytest.approx(1 - best_length / second_length),
        )


def test_predicts_language_of_held_out_documents(spark, small_dir):
    predictions_df = language_id(spark, small_dir).join(
        read_corpus(spark, small_dir), "doc_id"
    )
    held_out_fraction, accuracy, min_score, max_score = predictions_df.selectExpr(
        "avg(int(held_out))",
        "avg(if(held_out, int(lang = lang_pred), NULL))",
        "min(score)",
        "max(score)",
    ).first()
    assert (
        0.2 < held_out_fraction < 0.3
        and accuracy >= 0.98
        and 0 <= min_score <= max_score <= 1
    )


def test_long_text_is_not_truncated(spark):
    model = LanguageModel({"aa": ["kalo mita " * 9], "bb": ["zuré zuvi " * 9]})
    predictions_df = model.predict(
        create_documents_df(spark, ["kalo mita " * 100_000 + "zuré zuvi " * 300_000])
    )
    assert predictions_df.first().lang_pred == "bb"


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(spark):
    rows = [
        ("same", "bb"),
        ("same", "aa"),
        ("same", "aa"),
        (None, "cc"),
        ("42", "dd"),
        ("other", None),
    ]
    model = LanguageModel.fit(create_small_table(spark, rows, LABELLED_TEXT_SCHEMA))
    assert model.passages == {"aa": ["same"], "bb": ["same"]}
    expected = [
        (text, "aa" if any(map(str.isalpha, text or "")) else "und", 0.0)
        for text in EDGE_CASE_TEXTS
    ]
    assert_same_rows(
        model.predict(create_documents_df(spark, EDGE_CASE_TEXTS)).drop(
            "doc_id", "fit"
        ),
        expected,
    )


def test_handles_empty_tables_duplicate_rows_and_column_collisions(spark):
    untrained_model = LanguageModel.fit(
        create_small_table(spark, [], LABELLED_TEXT_SCHEMA)
    )
    docs_df = create_small_table(
        spark, [("word", "x")] * 2, "text STRING, score STRING"
    )
    assert_same_rows(untrained_model.predict(docs_df), [("word", 0.0, "und", 0.0)] * 2)
    assert LanguageModel({"aa": ["word"]}).predict(docs_df.limit(0)).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    labelled_df = create_small_table(
        spark,
        [
            (generate_language_text("ka lo mi", seed, 50), f"l{seed % 3}")
            for seed in range(60)
        ],
        LABELLED_TEXT_SCHEMA,
    )
    model_a, model_b = (
        LanguageModel.fit(
            labelled_df.repartition(n), passages_per_language=4, passage_chars=30
        )
        for n in (1, 5)
    )
    assert (
        model_a == model_b
        and [
            list(map(len, lang_passages)) for lang_passages in model_a.passages.values()
        ]
        == [[30] * 4] * 3
    )
    assert list(
        map(len, LanguageModel.fit(labelled_df, max_passages=7).passages.values())
    ) == [2, 2, 2]
    with pytest.raises(ValueError, match="more than 2"):
        LanguageModel.fit(labelled_df, max_passages=2)


def test_distinguishes_100_languages_across_scripts(spark):
    def generate_syllables(lang_index):
        first_code_point, alphabet_size = [
            (0x61, 26),
            (0x430, 32),
            (0x915, 36),
            (0x4E00, 3000),
        ][lang_index % 4]
        rng = random.Random(lang_index)
        return " ".join(
            "".join(
                chr(first_code_point + rng.randrange(alphabet_size)) for _ in range(2)
            )
            for _ in range(12)
        )

    rows = [
        (
            generate_language_text(generate_syllables(lang_index), seed, 15),
            f"l{lang_index}",
        )
        for lang_index in range(100)
        for seed in range(9)
    ]
    model = LanguageModel.fit(
        create_small_table(
            spark, [row for i, row in enumerate(rows) if i % 9], LABELLED_TEXT_SCHEMA
        )
    )
    assert (
        model.predict(create_small_table(spark, rows[::9], LABELLED_TEXT_SCHEMA))
        .filter("lang = lang_pred")
        .count()
        == 100
    )


def test_fit_score_is_high_for_similar_known_languages_and_low_for_unknown_languages(
    spark,
):
    known_syllables = "ka lo mi ta su ren"
    model = LanguageModel(
        {
            lang: [
                generate_language_text(known_syllables, f"{lang}{n}", 30)
                for n in range(20)
            ]
            for lang in ("aa", "aa-GB")
        }
    )
    texts = [
        generate_language_text(known_syllables, 1, 300),
        "Ka.",
        generate_language_text("la ti me ko sun ar", 1, 300),
        generate_language_text("да не ко", 1, 300),
    ]
    known, short, related, unrelated = (
        row
        for _, row in sorted(
            collect_by_id(model.predict(create_documents_df(spark, texts))).items()
        )
    )
    assert (
        known.score < 0.05
        and min(known.fit, short.fit) > 0.9
        and 0.4 > related.fit > unrelated.fit
    )
