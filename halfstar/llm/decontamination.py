"""Detect and remove benchmark contamination in training documents.

A word in a document is a hit if it lies within a match of a benchmark window, as defined in `benchmark_index`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import with_kernel_columns, to_utf8_list
from halfstar.llm.benchmark_index import (
    WORD_PATTERN,
    BenchmarkIndex,
    Matcher,
    merged,
    remove_spans,
    words_of,
)
from halfstar.llm.sieve import bloom_filtered_lookup
from halfstar.llm.tables import temp_column_name, sanitize_text
from halfstar.operators.ordering import running_totals
from halfstar.operators.stacking import union_all
from halfstar.sources.scratch import materialize, scratch_scope

WINDOW_WORDS = 13
MAX_COVERAGE = 0.05

# An index uses about seven times the memory of its text in every Python worker, and twice that while being built.
MAX_AUTOMATON_BYTES = 64 << 20

_REMOVAL_SCHEMA = "n_hit BIGINT, hit_spans ARRAY<ARRAY<BIGINT>>, clean_text STRING"
_RESULT_SCHEMA = (
    f"n_words BIGINT, longest_match BIGINT, item_ids ARRAY<STRING>, {_REMOVAL_SCHEMA}"
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    max_coverage: float = MAX_COVERAGE,
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Match documents against benchmark `items` (`item_id`, `text`), adding or replacing these columns:

    - `n_words`, `n_hit`: the word count, and how many of those words fall within `hit_spans`;
    - `hit_spans`: the matched word ranges, as [start, end] with the end exclusive;
    - `longest_match`: the longest run of words shared with one item that ends in a window, or 0 if there is no hit;
    - `item_ids`: the items with a matching window, as sorted distinct strings (null becomes '');
    - `clean_text`: the text with its hit spans removed, along with any new matches created by the removal;
    - `contaminated`: whether there are hits and they cover at least `max_coverage` of the words.

    Rows are matched independently and in full, so duplicate rows and null ids have no effect, and empty input gives
    empty output. Null and empty texts have no words and are left unchanged. Items without words match nothing.

    A benchmark of up to `automaton_bytes`, plus one item, needs one scan of the documents and no shuffle. A larger one
    gives the same result with one scan per automaton, and only documents with hits are materialised and shuffled.
    """
    indexes = [
        _broadcast_index(shard, window)
        for shard in _split_benchmark_items(items, automaton_bytes)
    ]
    # Copy the text to a temporary column, since `text_col` may be the `clean_text` of an earlier call.
    source_col = temp_column_name()
    docs = docs.withColumn(source_col, F.col(text_col))
    matched = (
        _match_single_index(docs, source_col, indexes[0])
        if len(indexes) == 1
        else _match_multiple_indexes(docs, source_col, indexes)
    )
    result_columns = {
        "clean_text": F.coalesce("clean_text", source_col),
        "contaminated": (F.col("n_hit") > 0)
        & (F.try_divide("n_hit", "n_words") >= max_coverage),
    }
    return matched.withColumns(result_columns).drop(source_col)


def _split_benchmark_items(items: DataFrame, automaton_bytes: int) -> list[DataFrame]:
    """Split the items into shards that each fit in one automaton."""
    items = items.select(
        sanitize_text("item_id").alias("item_id"), sanitize_text("text").alias("text")
    )
    size_expr = "octet_length(item_id) + octet_length(text) + 1"
    total_bytes = items.selectExpr(f"coalesce(sum({size_expr}), 0)").first()[0]
    if total_bytes <= automaton_bytes:
        return [items]
    with_offsets = materialize(
        running_totals(items, ["item_id", F.xxhash64("text")], {"reach": size_expr})
    )
    return [
        with_offsets.filter(
            F.col("reach").between(start + 1, start + automaton_bytes)
        ).drop("reach")
        for start in range(0, total_bytes, automaton_bytes)
    ]


def _broadcast_index(shard: DataFrame, window: int) -> Broadcast:
    items = shard.toArrow()
    index = BenchmarkIndex.build(
        items["item_id"].to_pylist(), to_utf8_list(items["text"]), window
    )
    return shard.sparkSession.sparkContext.broadcast(tuple(index))


def _match_single_index(docs: DataFrame, text_col: str, index: Broadcast) -> DataFrame:
    return with_kernel_columns(
        docs,
        lambda: partial(_match_batch, Matcher(BenchmarkIndex(*index.value))),
        _RESULT_SCHEMA,
        text=sanitize_text(text_col),
    )


def _match_batch(matcher: Matcher, rows: pa.RecordBatch) -> Iterator[tuple]:
    for text in to_utf8_list(rows["text"]):
        words = words_of(text)
        spans, item_refs, longest_match = matcher.match(words)
        if spans:
            clean_text = remove_spans(text, matcher.all_cuts(words, spans))
            yield len(words), longest_match, matcher.items_of(
                item_refs
            ), _count_covered_words(spans), spans, clean_text
        else:
            yield len(words), 0, [], 0, [], None


def _match_multiple_indexes(
    docs: DataFrame, text_col: str, indexes: Sequence[Broadcast]
) -> DataFrame:
    """Collect hits from all indexes per distinct text, rematch the remainder until clean, and join the results back."""
    key_col = temp_column_name()
    result_col = temp_column_name()
    digest = F.unhex(F.sha2(sanitize_text(text_col), 256))
    with scratch_scope(docs.sparkSession) as persist_result:
        rounds = [
            _find_hits(
                docs.select(digest.alias("key"), sanitize_text(text_col).alias("text")),
                indexes,
            )
        ]
        while not rounds[-1].isEmpty():
            rounds.append(
                _find_hits(rounds[-1].selectExpr("key", "clean_text AS text"), indexes)
            )
        shortest_text = F.min_by("clean_text", F.octet_length("clean_text")).alias(
            "clean_text"
        )
        results = (
            rounds[0]
            .drop("clean_text")
            .join(union_all(rounds).groupBy("key").agg(shortest_text), "key")
        )
        hits = persist_result(
            results.select("key", F.struct(*results.columns[1:])).toDF(
                key_col, result_col
            )
        )
    for index in indexes:
        index.destroy()

    defaults = {
        "longest_match": 0,
        "item_ids": [],
        "n_hit": 0,
        "hit_spans": [],
        "clean_text": None,
    }
    columns = {
        name: F.coalesce(F.col(result_col)[name], F.lit(default))
        for name, default in defaults.items()
    }
    n_words = F.regexp_count(sanitize_text(text_col), F.lit(WORD_PATTERN)).cast("long")
    joined = bloom_filtered_lookup(docs.withColumn(key_col, digest), hits, key_col)
    return joined.withColumns({"n_words": n_words} | columns).drop(key_col, result_col)


def _find_hits(texts: DataFrame, indexes: Sequence[Broadcast]) -> DataFrame:
    """Return each `key` whose `text` has a hit, with the matches from all indexes and only those matches removed."""
    hits_per_index = []
    for index in indexes:
        hits_per_index.append(
            materialize(
                _match_single_index(texts, "text", index)
                .filter("n_hit > 0")
                .drop("clean_text")
                .distinct()
            )
        )
        index.unpersist()
    grouped = union_all(hits_per_index).groupBy("key", "text")
    aggregated = grouped.agg(
        F.max("longest_match").alias("longest_match"),
        F.expr(
            "sort_array(array_distinct(flatten(collect_list(item_ids)))) AS item_ids"
        ),
        F.expr("flatten(collect_list(hit_spans)) AS hit_spans"),
    )
    cleaned = with_kernel_columns(
        aggregated,
        lambda: _remove_hit_spans,
        _REMOVAL_SCHEMA,
        text=F.col("text"),
        spans=F.col("hit_spans"),
    )
    return materialize(cleaned.drop("text"))


def _remove_hit_spans(rows: pa.RecordBatch) -> Iterator[tuple]:
    for text, spans in zip(
        to_utf8_list(rows["text"]), map(merged, rows["spans"].to_pylist())
    ):
        yield _count_covered_words(spans), spans, remove_spans(text, spans)


def _count_covered_words(spans: Sequence[Sequence[int]]) -> int:
    return sum(stop - start for start, stop in spans)
