"""Test helpers for generating synthetic text and small document DataFrames."""

from __future__ import annotations

import hashlib
import random

import duckdb
import pyarrow as pa

from halfstar.llm.tables import SCHEMAS
from halfstar.sources.tables import create_small_table, table_path
from tests.support import lose_shuffle_output

# Synthetic texts covering the edge cases that a corpus may contain.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "12 34",
    "  two  spaces   and\ttabs\r\n",
    "ÀÉÎ straße İstanbul ǅ",
    "日本語のテキスト 😀😀 e\u0301",
    "\x00nul\x1f\x7f\u00a0\u2028\ufeff",
    "\u2581marker\u2581 \u2581\u2581 inside\u2581",
]


def generate_text(seed, num_words):
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def create_documents_df(spark, texts, partitions=3):
    """Create a repartitioned DataFrame of `doc_id` and `text` from texts (numbered from 0) or (id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_small_table(spark, rows, "doc_id BIGINT, text STRING").repartition(
        partitions
    )


def collect_by_id(df):
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_component_labels(nodes, edges):
    """Label each node with the smallest node in its connected component, propagating labels until convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


def collect_with_shuffle_loss(df):
    """Collect rows one partition at a time, discarding all shuffle output in between to force recomputation."""
    rows = []
    for row in df.toLocalIterator():
        rows.append(tuple(row))
        lose_shuffle_output(df.sparkSession)
    return rows


def run_corpus_sql(query, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(query))
