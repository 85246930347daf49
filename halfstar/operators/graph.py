"""Algorithms on the bipartite user-item graph of the ratings."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numeric import log2_bucket
from halfstar.operators.joins import lookup
from halfstar.operators.skew import bounded_tasks
from halfstar.operators.stacking import union_with_label
from halfstar.sources.scratch import (
    materialize,
    scratch_scope,
    make_iteration_materializer,
)
from halfstar.sources.tables import USER_ITEM_KEY

MIN_CORE_DEGREE = 10
PAIRS_PER_TASK = 200_000


def connected_components(ratings: DataFrame) -> DataFrame:
    """Return every user and item (`side`, `id`) with its `component` (smallest item id) and the component's size.

    Each user is merged into their highest-degree movie, which leaves an item-only graph. That graph is
    contracted until no edges remain. The number of iterations is logarithmic in the graph's size and
    does not depend on its diameter.
    """
    user_items = ratings.select(*USER_ITEM_KEY)
    item_counts = materialize(
        user_items.groupBy("item_id").agg(F.expr("count(*) AS n"))
    )
    user_nodes = materialize(
        lookup(user_items, item_counts, "item_id", counts=item_counts)
        .groupBy("user_id")
        .agg(F.expr("max_by(item_id, n) AS node"))
    )
    edges = lookup(user_items, user_nodes, "user_id").selectExpr(
        "node AS a", "item_id AS b"
    )
    roots = _find_component_roots(item_counts.selectExpr("item_id AS node"), edges)

    roots_by_side = {
        "item": roots.selectExpr("node AS id", "root"),
        "user": lookup(user_nodes, roots, "node").selectExpr("user_id AS id", "root"),
    }
    members = materialize(union_with_label("side", roots_by_side))
    components = members.groupBy("root").agg(
        F.expr("min(if(side = 'item', id, NULL)) AS component"),
        F.expr("count_if(side = 'user') AS n_users"),
        F.expr("count_if(side = 'item') AS n_items"),
    )
    return lookup(members, materialize(components), "root").drop("root")


def _find_component_roots(
    nodes: DataFrame, edges: DataFrame, depth: int = 0
) -> DataFrame:
    """Map each `node` to a `root` that identifies its connected component under the edges (`a`, `b`).

    Each node is merged into the highest-degree node among itself and its neighbours. Near ties are broken by
    a hash salted with the recursion depth, so that even a path graph shrinks by a constant fraction.
    """
    edges = materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if edges.isEmpty():
        return nodes.selectExpr("node", "node AS root")

    candidates = edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (node, choice)")
    priority = log2_bucket("count(*)") * (1 << 32) + F.hash("choice", F.lit(depth))
    priorities = candidates.groupBy("choice").agg(priority.alias("appeal"))
    leaders = materialize(
        lookup(candidates, priorities, "choice")
        .groupBy("node")
        .agg(F.expr("max_by(choice, appeal) AS leader"))
    )
    contracted = edges
    for endpoint in ("a", "b"):
        endpoint_leaders = leaders.selectExpr(
            f"node AS {endpoint}", f"leader AS new_{endpoint}"
        )
        contracted = lookup(contracted, endpoint_leaders, endpoint, like=edges)
    leader_roots = _find_component_roots(
        leaders.selectExpr("leader AS node").distinct(),
        contracted.selectExpr("new_a AS a", "new_b AS b"),
        depth + 1,
    )
    node_roots = lookup(
        leaders, leader_roots.withColumnRenamed("node", "leader"), "leader"
    )
    return materialize(
        nodes.join(node_roots, "node", "left").selectExpr(
            "node", "coalesce(root, node) AS root"
        )
    )


def k_core(
    ratings: DataFrame,
    degree: int = MIN_CORE_DEGREE,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Return the users and items (`side`, `id`) of the largest subgraph whose minimum degree is at least `degree`.

    `core_pairs` counts distinct neighbours in the core and `all_pairs` those in the full graph. Low-degree nodes
    are peeled until none remain. In each iteration every task peels its range partition to a fixed point, so a
    long chain costs one iteration per partition it spans, not one per layer. Only the last iteration's tables
    are retained.
    """
    spark = ratings.sparkSession
    with scratch_scope(spark) as materialize_result, bounded_tasks(
        spark, ratings.count()
    ):
        materialize_pairs = make_iteration_materializer(spark)
        materialize_degrees = make_iteration_materializer(spark)
        pairs = materialize_pairs(ratings.select(*USER_ITEM_KEY).distinct())
        initial_degrees = degrees = materialize(_degrees(pairs))
        range_keys = USER_ITEM_KEY
        while not degrees.filter(F.col("n") < degree).isEmpty():
            # Alternate range partitioning by user and by item, so a chain does not stall at the same boundary twice.
            n_partitions, range_keys = (
                math.ceil(pairs.count() / pairs_per_task),
                range_keys[::-1],
            )
            pairs = materialize_pairs(
                _peel(
                    _with_degrees(pairs, degrees).repartitionByRange(
                        n_partitions, *range_keys
                    ),
                    degree,
                )
            )
            degrees = materialize_degrees(_degrees(pairs))
        node_key = ["side", "id"]
        return materialize_result(
            degrees.toDF(*node_key, "core_pairs").join(
                initial_degrees.toDF(*node_key, "all_pairs"), node_key
            )
        )


def _degrees(pairs: DataFrame) -> DataFrame:
    counts = {
        side: pairs.groupBy(f"{side}_id").count().toDF("id", "n")
        for side in ("user", "item")
    }
    return union_with_label("side", counts)


def _with_degrees(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    for side in ("user", "item"):
        counts = degrees.filter(F.col("side") == side).selectExpr(
            f"id AS {side}_id", "n"
        )
        pairs = lookup(
            pairs,
            counts.withColumnRenamed("n", f"{side}_degree"),
            f"{side}_id",
            "inner",
            counts=counts,
        )
    return pairs


def _peel(pairs: DataFrame, degree: int) -> DataFrame:
    """Within each partition, repeatedly remove the edges of nodes whose degree is below `degree`.

    A node's global degree minus its locally removed edges is an upper bound on its remaining degree, so no
    core edge is removed.
    """

    def peel_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (partition_batches := list(batches)):
            return
        table = pa.Table.from_batches(partition_batches)
        user_indices, item_indices = (
            np.unique(table[key].to_numpy(), return_inverse=True)[1]
            for key in USER_ITEM_KEY
        )
        endpoints = np.stack([user_indices, item_indices + user_indices.max() + 1])
        degrees = np.zeros(endpoints.max() + 1, np.int64)
        degrees[endpoints] = [
            table["user_degree"].to_numpy(),
            table["item_degree"].to_numpy(),
        ]
        neighbours = endpoints[::-1].ravel()[np.argsort(endpoints.ravel())]
        offsets = np.append(0, np.cumsum(np.bincount(endpoints.ravel()))).tolist()

        removal_queue = np.flatnonzero(degrees < degree).tolist()
        remaining_degrees = degrees.tolist()
        for node in removal_queue:
            for neighbour in neighbours[offsets[node] : offsets[node + 1]].tolist():
                remaining_degrees[neighbour] -= 1
                if remaining_degrees[neighbour] == degree - 1:
                    removal_queue.append(neighbour)
        yield from table.select(USER_ITEM_KEY).filter(
            (np.array(remaining_degrees)[endpoints] >= degree).all(axis=0)
        ).to_batches()

    return pairs.mapInArrow(peel_partition, pairs.select(*USER_ITEM_KEY).schema)
