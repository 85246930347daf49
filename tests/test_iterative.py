"""Tests for backfitting, joint least squares and graph algorithms against single-machine reference implementations."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from halfstar.models.backfit import backfit
from halfstar.models.joint import joint_least_squares
from halfstar.operators import graph
from halfstar.operators.graph import connected_components, k_core
from halfstar.queries import effects, profiles
from halfstar.sources.tables import read_valid_ratings, read_table
from halfstar.sources.versions import VersionedOutput
from tests.support import assert_same_rows, create_ratings_df, collect_rows, run_sql

EFFECT_KEYS = ("item_id", "user_id", "genres", "year")


def read_pandas_table(data_dir, name):
    columns = "user_id, item_id, rating, [genres]::VARCHAR AS genres, coalesce(year, 0) AS year"
    return run_sql(f"WITH $tables SELECT {columns} FROM {name}", data_dir).to_pandas()


def read_train_edges(data_dir):
    return collect_rows(
        run_sql("WITH $tables SELECT DISTINCT user_id, item_id FROM train", data_dir)
    )


def reference_backfit(data_dir, num_sweeps):
    train, test = read_pandas_table(data_dir, "train"), read_pandas_table(
        data_dir, "test"
    )
    test = test[test.user_id.isin(train.user_id) & test.item_id.isin(train.item_id)]
    effects_by_key = {key: {} for key in EFFECT_KEYS}

    def compute_residuals(pdf, exclude=None):
        fitted = sum(
            pdf[key].map(effects_by_key[key]).astype(float).fillna(0)
            for key in EFFECT_KEYS
            if key != exclude
        )
        return pdf.rating - train.rating.mean() - fitted

    rmse_history = []
    for sweep in range(1, num_sweeps + 1):
        for key in EFFECT_KEYS:
            groups = compute_residuals(train, exclude=key).groupby(train[key])
            effects_by_key[key] = (groups.sum() / (groups.size() + 5)).to_dict()
        rmse_history.append(
            (
                sweep,
                *(
                    float(np.sqrt((compute_residuals(pdf) ** 2).mean()))
                    for pdf in (train, test)
                ),
            )
        )
    return rmse_history, effects_by_key


def reference_components(edges):
    component_by_node = {
        node: {node}
        for user, item in edges
        for node in (("user", user), ("item", item))
    }
    for user, item in edges:
        smaller, larger = sorted(
            (component_by_node["user", user], component_by_node["item", item]), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    rows = []
    for component in {
        id(component): component for component in component_by_node.values()
    }.values():
        item_ids = [node_id for side, node_id in component if side == "item"]
        component_stats = (min(item_ids), len(component) - len(item_ids), len(item_ids))
        rows += [(*node, *component_stats) for node in component]
    return rows


def reference_k_core(edges, min_degree):
    def count_degrees(pairs):
        return Counter(
            node for user, item in pairs for node in (("user", user), ("item", item))
        )

    core_edges = edges
    while (
        min((core_degrees := count_degrees(core_edges)).values(), default=min_degree)
        < min_degree
    ):
        core_edges = [
            (user, item)
            for user, item in core_edges
            if min(core_degrees["user", user], core_degrees["item", item]) >= min_degree
        ]
    total_degrees = count_degrees(edges)
    return [
        (*node, core_degree, total_degrees[node])
        for node, core_degree in core_degrees.items()
    ]


def assert_jointly_optimal(solution, train):
    solution = solution.toPandas()
    effects_by_side = {
        side: solution[solution.side == side].set_index("id")
        for side in ("item", "user")
    }
    for side, other_side in (("item", "user"), ("user", "item")):
        residuals = (
            train.rating
            - train.rating.mean()
            - train[f"{other_side}_id"].map(effects_by_side[other_side].effect)
        )
        groups = residuals.groupby(train[f"{side}_id"])
        assert effects_by_side[side].n.to_dict() == groups.size().to_dict()
        assert (
            groups.sum() / (groups.size() + 5) - effects_by_side[side].effect
        ).abs().max() < 0.001


def test_backfit_publishes_effects_from_final_sweep(spark, tiny_dir, tmp_path):
    expected_history, expected_effects = reference_backfit(tiny_dir, 10)
    assert_same_rows(
        effects.backfit_effects(spark, tiny_dir, str(tmp_path)), expected_history
    )
    version = VersionedOutput(spark, str(tmp_path)).latest()
    for key, name in zip(EFFECT_KEYS, ("item", "user", "genre", "year")):
        assert_same_rows(
            version.read(f"{name}_effects").select(f"{name}_effect"),
            list(zip(expected_effects[key].values())),
        )


def test_backfit_handles_null_groups_and_unseen_year(large, awkward_dir):
    train = read_valid_ratings(large, awkward_dir)
    test = read_valid_ratings(large, awkward_dir, "test_ratings")
    result = backfit(train, test, read_table(large, awkward_dir, "movies"), sweeps=3)
    assert_same_rows(result.progress, reference_backfit(awkward_dir, 3)[0])


def test_joint_least_squares_satisfies_normal_equations(spark, tiny_dir):
    assert_jointly_optimal(
        effects.joint_least_squares_effects(spark, tiny_dir),
        read_pandas_table(tiny_dir, "train"),
    )


def test_joint_least_squares_handles_hot_keys(large, awkward_dir):
    assert_jointly_optimal(
        joint_least_squares(read_valid_ratings(large, awkward_dir)),
        read_pandas_table(awkward_dir, "train"),
    )


def test_joint_least_squares_converges_to_closed_form_solution(spark):
    rows = [(1, 1, 5.0), (1, 2, 3.0), (2, 1, 4.0), (2, 1, 4.0), (3, 2, 0.5)]
    train = pd.DataFrame(rows, columns=["user", "item", "rating"])
    design = pd.get_dummies(train[["item", "user"]].astype(str)).to_numpy(float)
    expected = np.linalg.solve(
        design.T @ design + 5 * np.eye(5),
        design.T @ (train.rating - train.rating.mean()),
    )
    solution_df = joint_least_squares(
        create_ratings_df(spark, rows), tolerance=1e-6
    ).orderBy("side", "id")
    assert [row.effect for row in solution_df.collect()] == pytest.approx(
        expected, abs=1e-5
    )


def test_connected_components_match_union_find(spark, tiny_dir):
    assert_same_rows(
        profiles.rating_graph_components(spark, tiny_dir),
        reference_components(read_train_edges(tiny_dir)),
    )


def test_connected_components_handle_hot_keys_and_extreme_ids(large, awkward_dir):
    assert_same_rows(
        connected_components(read_valid_ratings(large, awkward_dir)),
        reference_components(read_train_edges(awkward_dir)),
    )


def test_connected_components_handle_long_paths(spark):
    edges = [
        (user, user + offset) for user in range(600) for offset in (0, 1) if user != 250
    ]
    ratings = create_ratings_df(spark, [(*edge, 3.0) for edge in edges])
    assert_same_rows(connected_components(ratings), reference_components(edges))


def test_k_core_matches_reference_peeling(spark, tiny_dir):
    assert_same_rows(
        profiles.dense_rating_core(spark, tiny_dir),
        reference_k_core(read_train_edges(tiny_dir), 10),
    )


@pytest.mark.parametrize("degree", [5, 30])
def test_k_core_handles_hot_keys_and_empty_result(large, awkward_dir, degree):
    assert_same_rows(
        k_core(read_valid_ratings(large, awkward_dir), degree),
        reference_k_core(read_train_edges(awkward_dir), degree),
    )


def test_k_core_removes_entire_dangling_path(spark):
    cycle_edges = [(1, 1), (1, 2), (2, 1), (2, 2)]
    edges = cycle_edges + [
        (user, user - offset) for user in range(3, 8) for offset in (0, 1)
    ]
    core_df = k_core(
        create_ratings_df(spark, [(*edge, 3.0) for edge in edges]), degree=2
    )
    assert_same_rows(
        core_df,
        [("user", 1, 2, 2), ("user", 2, 2, 2), ("item", 1, 2, 2), ("item", 2, 2, 3)],
    )


def test_k_core_peels_long_path_in_few_iterations_with_shrinking_input(
    spark, monkeypatch
):
    """Peeling this path one layer at a time would take a thousand iterations."""
    edges = [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
        *((user, user - offset) for user in range(3, 503) for offset in (0, 1)),
    ]
    input_sizes, original_peel = [], graph._peel

    def peel_spy(pairs, degree):
        input_sizes.append(pairs.count())
        return original_peel(pairs, degree)

    monkeypatch.setattr(graph, "_peel", peel_spy)
    core_df = k_core(
        create_ratings_df(spark, [(*edge, 3.0) for edge in edges]),
        degree=2,
        pairs_per_task=300,
    )
    assert_same_rows(core_df, reference_k_core(edges, 2))
    assert 1 < len(input_sizes) <= 5 and input_sizes == sorted(
        set(input_sizes), reverse=True
    )
