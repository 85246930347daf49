"""Corpus-wide removal of exact and near-duplicate lines.

Identical lines map to one graph node. MinHash LSH generates candidate pairs, exact Jaccard similarity verifies
them, and union-find groups the matches into clusters. Only the first line of each cluster in the corpus is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.jaccard import cluster_similar_texts
from halfstar.llm.minhash import MinHash, find_candidate_buckets
from halfstar.llm.sieve import bloom_filtered_lookup
from halfstar.llm.tables import document_key, temp_column_name, sanitize_text
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize, scratch_scope, short_lived_shuffles

SIMILARITY_THRESHOLD = 0.8

# Exact matching uses the SHA-256 digest. The 64-bit hash is only a node id for the near-duplicate search.
_DIGEST_SQL = "unhex(sha2(text, 256)) AS digest"
_NODE_SQL = "xxhash64(text) AS node"


def dedup_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = SIMILARITY_THRESHOLD,
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Remove duplicate lines from each row's text, and add `n_lines` (the original count) and `n_removed`.

    Lines are split on line feeds. Two lines match if the Jaccard similarity of their character shingles is at
    least `threshold`, and matches are clustered transitively. The first line of each cluster, ordered by id (nulls
    first) and then position, is kept. Blank lines are formatting and are always kept. A null text stays null and
    has zero lines. Rows with the same id and text count as one document and get the same result. The two count
    columns overwrite any with the same names. Texts and lines are never truncated, and empty input yields empty
    output.
    """
    key_col = temp_column_name()
    removed_col = temp_column_name()
    lines_col = temp_column_name()
    keyed_df = docs.withColumn(key_col, document_key(id_col, text_col))
    texts_df = keyed_df.select(
        F.col(key_col).alias("doc"), sanitize_text(text_col).alias("whole")
    )
    with scratch_scope(docs.sparkSession) as retain, short_lived_shuffles(
        docs.sparkSession
    ):
        duplicates_df = retain(
            _find_duplicate_lines(texts_df, threshold, minhash).toDF(
                key_col, removed_col, "n"
            )
        )

    joined_df = bloom_filtered_lookup(
        keyed_df, duplicates_df.drop("n"), key_col, counts=duplicates_df
    ).withColumn(lines_col, F.split(text_col, "\n"))
    kept_indices_sql = (
        f"array_except(sequence(0, size({lines_col}) - 1), {removed_col})"
    )
    deduped_text = F.expr(
        rf"array_join(transform({kept_indices_sql}, number -> {lines_col}[number]), '\n')"
    )
    output_columns = {
        text_col: F.when(F.col(removed_col).isNull(), F.col(text_col)).otherwise(
            deduped_text
        ),
        "n_lines": F.expr(f"coalesce(array_size({lines_col}), 0L)"),
        "n_removed": F.expr(f"coalesce(array_size({removed_col}), 0L)"),
    }
    return joined_df.withColumns(output_columns).drop(key_col, removed_col, lines_col)


def _explode_lines(texts_df: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with columns `doc`, `number`, `text` and `node`."""
    lines_df = texts_df.selectExpr(
        "doc", r"posexplode(split(whole, '\n')) AS (number, text)"
    )
    return lines_df.filter(r"ascii(text) > 32 OR text RLIKE '\\S'").selectExpr(
        "*", _NODE_SQL
    )


def _find_duplicate_lines(
    texts_df: DataFrame, threshold: float, minhash: MinHash
) -> DataFrame:
    """Return each `doc` that has duplicate lines, with the line numbers to remove and its input row count."""
    occurrences_df = materialize(
        _explode_lines(texts_df).selectExpr(
            "struct(doc, number) AS place", _DIGEST_SQL, "node"
        )
    )
    distinct_df = occurrences_df.groupBy("digest").agg(
        F.min("place").alias("first"), F.expr("count(*) AS n")
    )
    similar_df = _cluster_similar_lines(texts_df, occurrences_df, threshold, minhash)
    duplicates_df = materialize(
        distinct_df.join(similar_df, "digest", "left").filter(
            "n > 1 OR component IS NOT NULL"
        )
    )

    clusters = duplicates_df.groupBy(
        "component", F.expr("if(component IS NULL, digest, NULL)")
    )
    first_occurrences_df = clusters.agg(F.min("first").alias("place")).select("place")
    cluster_members_df = lookup(
        occurrences_df,
        duplicates_df,
        "digest",
        "semi",
        counts=duplicates_df,
        from_files=True,
    )
    removed_df = (
        cluster_members_df.groupBy("place")
        .count()
        .join(first_occurrences_df, "place", "anti")
    )
    return removed_df.groupBy("place.doc").agg(
        F.collect_list("place.number"), F.max("count")
    )


def _cluster_similar_lines(
    texts_df: DataFrame, occurrences_df: DataFrame, threshold: float, minhash: MinHash
) -> DataFrame:
    """Return the `digest` and `component` of each distinct line that has a near-duplicate."""
    buckets_df = materialize(
        find_candidate_buckets(
            _explode_lines(texts_df.sortWithinPartitions("doc")),
            occurrences_df.count(),
            minhash,
        )
    )
    nodes_df = materialize(buckets_df.select("node").distinct())
    matched_df = bloom_filtered_lookup(
        _explode_lines(texts_df).select("node", "text"),
        nodes_df,
        "node",
        "semi",
        like=occurrences_df,
    )
    candidates_df = materialize(
        matched_df.groupBy("node").agg(
            F.min("text").alias("text"), F.expr("count(*) AS copies")
        )
    )
    clusters_df = cluster_similar_texts(
        buckets_df, candidates_df, minhash.shingle_chars, threshold
    )
    return (
        candidates_df.selectExpr("node", _DIGEST_SQL)
        .join(clusters_df, "node")
        .drop("node")
    )
