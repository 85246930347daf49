"""Named corpus reports. Each applies one operator with its standard settings to a full table in a data directory."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from importlib.resources import files
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.llm.batches import slice_batches
from halfstar.llm.chat_template import format_paths, parse_turns, extract_trained_texts
from halfstar.llm.decontamination import find_contamination
from halfstar.llm.exact_dedup import find_exact_duplicates
from halfstar.llm.fill_in_middle import apply_fim, invert_fim
from halfstar.llm.html_extraction import ContentExtractor
from halfstar.llm.html_practice import generate_synthetic_pages
from halfstar.llm.language import LanguageModel
from halfstar.llm.line_dedup import dedup_lines
from halfstar.llm.mixing import CorpusMix
from halfstar.llm.periodic_runs import find_runs
from halfstar.llm.pieces import PieceTokenizer
from halfstar.llm.pii import HIGH_CONFIDENCE_RECOGNIZERS, find_pii
from halfstar.llm.reply_trees import build_paths_from_logs
from halfstar.llm.simhash import find_near_duplicate_groups
from halfstar.llm.tables import read_corpus, sanitize_text
from halfstar.llm.url_filter import Rule, UrlFilter, extract_host
from halfstar.operators.ordering import rank_all

PIECE_MODEL = "piece_bpe_32k.model"

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# The mix is 1.5x the size of the corpus, and the weights are assigned to sources round-robin.
MIX_SCALE = 1.5
MIX_WEIGHTS = (5.0, 2.0, 1.0)


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning its token count and digests of both results."""
    return tokenizer_round_trip_report(
        read_corpus(spark, data_dir), tokenizer_dir
    ).drop("ids")


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from each document."""
    return dedup_lines(read_corpus(spark, data_dir).select("doc_id", "text"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of email, IP, card and phone matches, plus all PII `spans`."""
    kinds = [recognizer.kind for recognizer in HIGH_CONFIDENCE_RECOGNIZERS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*selected_kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_pii(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(serialize_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("pii_spans")).alias("spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 25% `held_out` split from training for evaluation."""
    docs = read_corpus(spark, data_dir).withColumn(
        "held_out", F.expr("crc32(string(doc_id)) % 4 <=> 2")
    )
    model = LanguageModel.fit(docs.where("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring ASCII case."""
    return find_exact_duplicates(read_corpus(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark passages, the matched items, and a contamination flag."""
    return find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled_df: DataFrame
) -> DataFrame:
    """Classify each page by `URL_RULES`, falling back to a tree model trained on `labelled_df` (`url`, `blocked`).

    20% of hosts are `held_out` from training so that the model can be evaluated on them.
    """
    url_filter = UrlFilter.fit(
        labelled_df.where(~is_held_out_host(extract_host(sanitize_text("url"))))
    )
    verdicts_df = url_filter.judge(read_corpus(spark, data_dir, "pages"), URL_RULES)
    return verdicts_df.withColumn("held_out", is_held_out_host(F.col("host")))


def is_held_out_host(host: Column) -> Column:
    """Check whether `url_verdicts` excludes a host from training."""
    return F.crc32(host) % 5 == 0


def chat_round_trip(
    spark: SparkSession, data_dir: str, more_turns: DataFrame | None = None
) -> DataFrame:
    """Format all conversations, plus any `more_turns`, and parse back turns and loss masks. See `audit_chat_format`."""
    turns_df = read_corpus(spark, data_dir, "conversations")
    if more_turns is not None:
        turns_df = turns_df.unionByName(more_turns, allowMissingColumns=True)
    return audit_chat_format(format_paths(build_paths_from_logs(turns_df))).drop(
        "branch"
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted_df = ContentExtractor.fit(generate_synthetic_pages(spark)).extract(
        read_corpus(spark, data_dir, "pages")
    )
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the first document in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words sampled from it (`taken`).

    `MIX_WEIGHTS` are assigned to sources in name order, nulls last.
    """
    docs = read_corpus(spark, data_dir)
    sources_df = rank_all(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight_index = ((F.col("rank") - 1) % len(MIX_WEIGHTS)).cast("int")
    mix = CorpusMix.draw(
        docs,
        sources_df.withColumn("weight", F.lit(list(MIX_WEIGHTS))[weight_index]),
        MIX_SCALE,
    )
    copy_counts_df = mix.documents().groupBy("doc_id").count()
    return mix.draws.join(copy_counts_df, "doc_id", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * coalesce(count, 0) AS taken",
        "source",
        "copies",
    )


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document at two of its `n` lines; report the FIM form, segment sizes, and output and restored digests."""
    return apply_fim(read_corpus(spark, data_dir)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(invert_fim(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def periodic_runs_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, longest run (first on ties), and digests of runs and collapsed text."""
    longest_run_sql = (
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    serialized_runs_sql = r"array_join(transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n'), '')"
    runs_df = find_runs(docs).withColumn("longest", F.expr(longest_run_sql))
    return runs_df.selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2({serialized_runs_sql}, 256) AS runs_sha256",
        "sha2(collapsed_text, 256) AS collapsed_sha256",
    )


def tokenizer_round_trip_report(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's `n_tokens`, `ids`, and the SHA-256 of its ids (32-bit little-endian) and decoded text.

    The model is loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer = PieceTokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
    return tokenizer.round_trip(docs).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def audit_chat_format(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted paths and return counts and SHA-256 digests of each path's turns and loss-span text.

    Comparing these with the source messages verifies that the template and loss mask neither drop nor add content.
    Single-part paths are hashed before the shuffle; multi-part paths are shuffled and hashed incrementally in order.
    """
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    parts_df = formatted_df.withColumn("turns", parse_turns("text")).select(
        "conv_id",
        "branch",
        "part",
        "n_parts",
        F.size("turns").alias("n_turns"),
        F.length("text").alias("n_chars"),
        F.array_join(
            extract_trained_texts(F.col("text"), F.col("loss_spans")), ""
        ).alias("trained"),
        F.array_join(serialized_turns, "").alias("text"),
    )
    is_single_part = F.col("n_parts") == 1
    text_cols = ("text", "trained")
    parts_df = parts_df.withColumn("n_trained", F.length("trained")).withColumns(
        {
            f"{name}_sha256": F.when(is_single_part, F.sha2(name, 256))
            for name in text_cols
        }
        | {
            name: F.when(is_single_part, "").otherwise(F.col(name))
            for name in text_cols
        }
    )
    output_schema = StructType.fromDDL(
        f"conv_id {formatted_df.schema['conv_id'].dataType.simpleString()}, n_turns BIGINT, turns_sha256 STRING, "
        "loss_chars BIGINT, loss_sha256 STRING, formatted_chars BIGINT, branch INT"
    )
    arrow_type = pa.struct(to_arrow_schema(output_schema))

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for audit_rows in batched(
            _audit_paths(
                row for batch in slice_batches(batches) for row in batch.to_pylist()
            ),
            4096,
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(audit_rows, arrow_type))

    sorted_df = parts_df.repartition("conv_id", "branch").sortWithinPartitions(
        "conv_id", "branch", "part"
    )
    return sorted_df.mapInArrow(audit_partition, output_schema)


def _audit_paths(parts: Iterator[dict]) -> Iterator[tuple]:
    for (conv_id, branch), path_parts in groupby(
        parts, itemgetter("conv_id", "branch")
    ):
        turns_hasher = hashlib.sha256()
        trained_hasher = hashlib.sha256()
        n_turns = 0
        n_trained = 0
        n_chars = 0
        for part in path_parts:
            turns_hasher.update(part["text"].encode())
            trained_hasher.update(part["trained"].encode())
            n_turns += part["n_turns"]
            n_trained += part["n_trained"]
            n_chars += part["n_chars"]
        digests = (
            part["text_sha256"] or turns_hasher.hexdigest(),
            part["trained_sha256"] or trained_hasher.hexdigest(),
        )
        yield conv_id, n_turns, digests[0], n_trained, digests[1], n_chars, branch


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference query that tests compare a report against. It is not written to scale."""
    return (
        files(__package__)
        .joinpath(f"sql/{name}.sql")
        .read_text(encoding="utf-8")
        .strip()
    )
