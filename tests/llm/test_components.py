"""Test that union-find returns the same connected components regardless of the per-task edge limit."""

import random

import pytest

from halfstar.llm.components import connected_components
from halfstar.sources.tables import create_small_table
from tests.llm.support import reference_component_labels

EDGE_SCHEMA = "a BIGINT, b BIGINT"


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_chain_star_and_random_graphs_match_brute_force(spark, links_per_task):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(300)]
    edges += [(5000, 1000 + i) for i in range(200)]
    edges += [(-rng.randrange(1, 300), -rng.randrange(1, 300)) for _ in range(150)]
    edges = [(a, b) for a, b in edges if a != b] + [(2**63 - 1, -(2**63)), (7, 6)]
    components_df = connected_components(
        create_small_table(spark, [*edges, (9999, 9999)], EDGE_SCHEMA), links_per_task
    )
    assert dict(components_df.collect()) == reference_component_labels(
        {node for edge in edges for node in edge}, edges
    )


def test_empty_edge_table_returns_no_nodes(spark):
    assert connected_components(create_small_table(spark, [], EDGE_SCHEMA)).count() == 0
