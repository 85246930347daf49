"""Corpus pipeline: language filtering, line and near-duplicate deduplication, decontamination and tokenization.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
preserve the input schema, so extra columns pass through regardless of name, and empty input yields empty output.
No stage truncates long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.decontamination import find_contamination
from halfstar.llm.language import LanguageModel
from halfstar.llm.line_dedup import dedup_lines
from halfstar.llm.queries import tokenizer_round_trip_report
from halfstar.llm.simhash import drop_near_duplicates
from halfstar.llm.tables import read_corpus
from halfstar.sources.scratch import materialize

# Accept texts that parse into at most twice as many phrases as the language's own texts do.
MIN_LANGUAGE_FIT_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters, or match none of the corpus languages.

    Similarity between those languages does not affect the filter. The model is trained on documents with a `lang`
    label and applied to labeled and unlabeled documents alike. If there are no labels, only texts without letters
    are dropped.
    """
    model = LanguageModel.fit(docs)
    if not model.passages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = model.predict(_pack_extra_columns(docs))
    return scored_df.filter(scored_df.fit >= MIN_LANGUAGE_FIT_SCORE).select(
        *_unpack_columns(docs)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents that become blank.

    Null and blank texts pass through unchanged. Exact duplicate rows count as one document.
    """
    deduped_df = dedup_lines(_pack_extra_columns(docs)).filter(
        r"n_removed = 0 OR text RLIKE '\\S'"
    )
    return deduped_df.select(*_unpack_columns(docs, changed=F.col("n_removed") > 0))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest `doc_id`. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest. Null and blank texts pass through."""
    clean_df = find_contamination(
        _pack_extra_columns(docs), read_corpus(spark, sf_dir, "benchmark")
    ).filter("NOT contaminated")
    return clean_df.withColumn("text", clean_df.clean_text).select(
        *_unpack_columns(docs, changed=F.col("n_hit") > 0)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece `ids` and digests of the ids and decoded text. Null text is treated as empty."""
    return tokenizer_round_trip_report(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_text),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet in the shared checkpoint directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting non-text columns in a `rest` struct to avoid operator column collisions."""
    return docs.select(
        "doc_id",
        "text",
        F.struct(*(f"`{name}`" for name in docs.drop("text").columns)).alias("rest"),
    )


def _unpack_columns(docs: DataFrame, changed: Column | None = None) -> list[Column]:
    """Return expressions that restore the columns of `docs` from packed rows, recomputing `n_chars` where `changed`."""
    columns = {name: F.col("rest")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if changed is not None and "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.length("text")).otherwise(
            columns["n_chars"]
        )
    return [column.alias(name) for name, column in columns.items()]
