"""Select the best root-to-leaf paths in reply trees using pointer-doubling self-joins.

Each message has a `conv_id`, a `message_id` within that conversation, the `parent_id` it replies to, a `role`, a
`text` and a `score`. A tree of depth d takes about 2 log2(d) joins, on ids only. Branches are ranked before they
are expanded, so cost does not grow with the total length of all paths.

During path selection, a content hash replaces each message's role and text. The texts are shuffled once, directly
into the partitions where their paths are formatted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.tables import sanitize_text
from halfstar.operators.joins import SkewJoiner, lookup
from halfstar.operators.ordering import running_totals, top_per_group
from halfstar.operators.skew import deterministic_salt
from halfstar.operators.stacking import union_all
from halfstar.sources.scratch import materialize, scratch_scope, short_lived_shuffles

TURNS_PER_PART = 2048

# Composite key that identifies a message across conversations. A struct join key matches even if `conv_id` is null.
_KEY_SQL_TEMPLATE = "named_struct('conv_id', conv_id, 'id', {})"
_CONTENT_HASH_SQL = "unhex(left(sha2(concat(length(role), ':', role, text), 256), 32))"


def select_best_paths(
    messages: DataFrame, branches: int = 1, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the turns of each conversation's best paths: `conv_id`, `branch`, `score`, `position`, `role` and `text`.

    A path's score is the mean of its message scores, with null and NaN treated as 0. Ties prefer the longer path,
    then the smaller leaf id. `branch` is 1-based and `position` is 0-based from the root. To bound task size, each
    path is split into `n_parts` chunks of up to `turns_per_part` turns, and `part` is each turn's chunk index.

    A message with a null or missing parent is a root. Messages with a null id, and those in or descending from a
    cycle, are excluded. Duplicate ids resolve to the greatest row by score, then parent, then content hash. Null
    roles and texts become empty strings, long texts are not truncated, and a null `conv_id` is treated as its own
    conversation. Other columns are dropped, and empty input yields empty output.
    """
    hashed_df = _with_content_hash(
        messages.filter("message_id IS NOT NULL"), "message_id", "parent_id", "score"
    )
    node_attrs = F.struct(
        F.expr("coalesce(nanvl(double(score), 0), 0) AS score"),
        F.expr(
            f"if(parent_id IS NULL, NULL, {_KEY_SQL_TEMPLATE.format('parent_id')}) AS parent"
        ),
        "content",
    )
    nodes_df = hashed_df.groupBy(
        F.expr(_KEY_SQL_TEMPLATE.format("message_id")).alias("node")
    ).agg(F.max(node_attrs).alias("link"))
    with scratch_scope(hashed_df.sparkSession) as retain, short_lived_shuffles(
        hashed_df.sparkSession
    ):
        path_nodes_df = retain(
            _choose_paths(nodes_df.select("node", "link.*"), branches)
        )
    return _attach_texts(path_nodes_df, hashed_df, turns_per_part)


def build_paths_from_logs(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Like `select_best_paths`, for flat logs (`conv_id`, `turn`, `role`, `text`) where each row replies to the previous.

    All rows are kept, including duplicates. Null turns sort last, and ties are broken by role, then full text.
    """
    hashed_df = _with_content_hash(turns, "turn")
    key_cols = ["conv_id", "turn", "role"]
    with scratch_scope(hashed_df.sparkSession) as retain, short_lived_shuffles(
        hashed_df.sparkSession
    ):
        ties_df = materialize(
            hashed_df.groupBy(*key_cols).agg(F.expr("count(*) AS n")).filter("n > 1")
        )
        flagged_df = lookup(
            hashed_df, ties_df, key_cols, null_safe=True, counts=ties_df
        )
        sort_keys_df = materialize(
            flagged_df.selectExpr(
                *key_cols, "content", "if(n IS NULL, NULL, text) AS tied_text"
            )
        )
        order_by = [F.asc_nulls_last("turn"), "role", "tied_text", "lot"]
        salted_df = sort_keys_df.withColumn(
            "lot", deterministic_salt(sort_keys_df, from_files=True)
        )
        numbered_df = running_totals(salted_df, order_by, {"id": "1"}, by=["conv_id"])
        edge_exprs = (
            f"{_KEY_SQL_TEMPLATE.format('id')} AS node",
            f"if(id = 1, NULL, {_KEY_SQL_TEMPLATE.format('id - 1')}) AS parent",
        )
        path_nodes_df = retain(
            _choose_paths(
                numbered_df.selectExpr(*edge_exprs, "0D AS score", "content"),
                branches=1,
            )
        )
    return _attach_texts(path_nodes_df, hashed_df, turns_per_part)


def _with_content_hash(df: DataFrame, *extra_cols: str) -> DataFrame:
    sanitized_df = df.select(
        "conv_id",
        *extra_cols,
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    return sanitized_df.withColumn("content", F.expr(_CONTENT_HASH_SQL))


def _choose_paths(nodes_df: DataFrame, branches: int) -> DataFrame:
    """Return the `position` and `content` of each turn on the best paths, with the path's `branch`, `score` and `length`."""
    nodes_df = materialize(nodes_df)
    rooted_df, ancestor_tables = _build_ancestor_tables(nodes_df)
    leaves_df = rooted_df.join(
        nodes_df.selectExpr("parent AS node").dropna().distinct(), "node", "anti"
    )
    paths_df = leaves_df.selectExpr(
        "node", "node.conv_id", "round(total / length, 9) AS score", "length"
    )
    best_paths_df = top_per_group(
        paths_df,
        ["conv_id"],
        [F.desc("score"), F.desc("length"), "node"],
        branches,
        "branch",
    )
    path_nodes_df = _expand_paths(
        best_paths_df.withColumn("position", F.col("length") - 1), ancestor_tables
    )
    return path_nodes_df.join(nodes_df.select("node", "content"), "node").drop("node")


def _attach_texts(
    path_nodes_df: DataFrame, messages_df: DataFrame, turns_per_part: int
) -> DataFrame:
    """Add the role and text to each turn, returning rows partitioned by conversation and part.

    A join would also partition by `content`, so turns and texts are unioned and matched with a window in each part.
    """
    part_exprs = {
        "part": f"position DIV {turns_per_part}",
        "n_parts": f"(length - 1) DIV {turns_per_part} + 1",
    }
    turns_df = path_nodes_df.withColumns(
        {name: F.expr(sql) for name, sql in part_exprs.items()}
    )
    texts_df = _assign_texts_to_parts(
        messages_df.select("conv_id", "content", "role", "text"),
        turns_df,
        turns_per_part,
    )
    # Nest the turn columns in a struct so that they add only a single null field to the text rows.
    turn_struct = F.struct("branch", "score", "position", "n_parts", "content").alias(
        "turn"
    )
    combined_df = turns_df.select("conv_id", "part", turn_struct).unionByName(
        texts_df.drop("content"), allowMissingColumns=True
    )
    partitioned_df = combined_df.repartition("conv_id", "part").withColumn(
        "content", F.expr(f"coalesce(turn.content, {_CONTENT_HASH_SQL})")
    )
    texts_first_window = Window.partitionBy("conv_id", "part", "content").orderBy(
        F.isnotnull("turn")
    )
    filled_df = partitioned_df.withColumns(
        {name: F.first(name).over(texts_first_window) for name in ("role", "text")}
    )
    return filled_df.filter("turn IS NOT NULL").select(
        "conv_id",
        "turn.branch",
        "turn.score",
        "turn.position",
        "role",
        "text",
        "part",
        "turn.n_parts",
    )


def _assign_texts_to_parts(
    messages_df: DataFrame, turns_df: DataFrame, turns_per_part: int
) -> DataFrame:
    """Assign each text to every `part` that may need it. Only conversations larger than one part require a lookup."""
    large_convs_df = materialize(
        messages_df.groupBy("conv_id")
        .agg(F.expr("count(*) AS n"))
        .filter(f"n > {turns_per_part}")
    )
    first_part = F.lit(0).cast("long")
    if large_convs_df.isEmpty():
        return messages_df.withColumn("part", first_part)
    texts_joiner, turns_joiner = (
        SkewJoiner(df, "conv_id", null_safe=True, counts=large_convs_df)
        for df in (messages_df, turns_df)
    )
    lookup_keys_df = materialize(
        turns_joiner.join(large_convs_df, how="semi")
        .select("conv_id", "part", "content")
        .distinct()
    )
    distinct_texts_df = (
        texts_joiner.join(large_convs_df, how="semi")
        .drop("conv_id")
        .dropDuplicates(["content"])
    )
    single_part_df = texts_joiner.join(large_convs_df, how="anti").withColumn(
        "part", first_part
    )
    return single_part_df.unionByName(
        lookup(lookup_keys_df, distinct_texts_df, "content", "inner")
    )


def _build_ancestor_tables(nodes_df: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each node's path `length` and score `total` from its root, plus a table of 2^k-th ancestors per level k.

    Each row covers the path segment from a node up to, but excluding, its `ancestor`. Joining on that ancestor
    doubles the segment. If no node reaches a root in an iteration, only cycles remain and the loop stops.
    """
    current_df = nodes_df.selectExpr(
        "node", "parent AS ancestor", "1L AS length", "score AS total"
    )
    resolved_dfs = []
    ancestor_tables = []
    prev_n_pending = None
    while True:
        resolved_dfs.append(current_df.filter("ancestor IS NULL"))
        pending_df = current_df.filter("ancestor IS NOT NULL")
        if (n_pending := pending_df.count()) in (0, prev_n_pending):
            return union_all(resolved_dfs), ancestor_tables
        ancestor_tables.append(pending_df.select("node", "ancestor"))
        ancestors_df = union_all([*resolved_dfs, pending_df]).toDF(
            "ancestor", "next", "more_length", "more_total"
        )
        doubled_df = lookup(
            pending_df, ancestors_df, "ancestor", from_files=True
        ).selectExpr(
            "node",
            "next AS ancestor",
            "length + coalesce(more_length, 0) AS length",
            "total + coalesce(more_total, 0) AS total",
        )
        current_df = materialize(doubled_df)
        prev_n_pending = n_pending


def _expand_paths(leaves_df: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Expand leaves into all nodes on their paths. Each distance is a unique sum of powers of two, so none repeats."""
    visited_dfs = [materialize(leaves_df)]
    for level, ancestors_df in reversed(list(enumerate(ancestor_tables))):
        joined_df = (
            union_all(visited_dfs)
            .filter(f"position >= {2**level}")
            .join(ancestors_df, "node")
        )
        new_nodes_df = joined_df.withColumns(
            {"node": F.col("ancestor"), "position": F.col("position") - 2**level}
        )
        visited_dfs.append(materialize(new_nodes_df.drop("ancestor")))
    return union_all(visited_dfs)
