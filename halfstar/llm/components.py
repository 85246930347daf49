"""Distributed union-find over edges between 64-bit node ids."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize, scratch_scope

EDGES_PER_TASK = 250_000

_LABELS_SCHEMA = "node BIGINT, component BIGINT"


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` that has an edge (`a`, `b`) to another node with its smallest reachable node as `component`.

    Each task runs union-find on about `edges_per_task` edges. Trees that share a node are then connected at
    their roots, giving a smaller graph that is processed recursively. The edges of a high-degree node are split
    across as many tasks as needed, so large components do not cause skew.
    """
    with scratch_scope(edges.sparkSession) as persist_result:
        return persist_result(_contract_graph(edges, edges_per_task, level=0))


def _contract_graph(edges: DataFrame, edges_per_task: int, level: int) -> DataFrame:
    edges = materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    n_tasks = math.ceil(edges.count() / edges_per_task)
    if n_tasks <= 1:
        return edges.coalesce(1).mapInArrow(_union_find, _LABELS_SCHEMA)

    # Partition by the endpoint with the lower hash, salted per level, so even a chain shrinks by a constant factor.
    partition_key = F.expr(f"if(xxhash64(a, {level}) < xxhash64(b, {level}), a, b)")
    local_labels = materialize(
        edges.repartitionByRange(n_tasks, partition_key, "a", "b").mapInArrow(
            _union_find, _LABELS_SCHEMA
        )
    )
    min_roots = materialize(
        local_labels.groupBy("node").agg(F.min("component").alias("leader"))
    )
    root_edges = local_labels.join(min_roots, "node").selectExpr(
        "component AS a", "leader AS b"
    )
    root_labels = materialize(
        _contract_graph(root_edges, edges_per_task, level + 1).withColumnRenamed(
            "node", "leader"
        )
    )
    return lookup(min_roots, root_labels, "leader").selectExpr(
        "node", "coalesce(component, leader) AS component"
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorised union-find: attach each root to its smallest adjacent root, then compress all paths."""
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
    a, b = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (roots_differ := parent[a] != parent[b]).any():
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
