"""Tests that approximate results stay within their documented error bounds."""

import numpy as np
import pytest

from halfstar.models.bias import BiasModel
from halfstar.models.diagnostics import bootstrap_interval
from halfstar.operators.sketches import heavy_hitters
from halfstar.queries import estimates, evaluation
from halfstar.sources.tables import read_valid_ratings
from tests.support import assert_same_rows, collect_rows, run_sql

MODEL_CTES = "WITH $tables, $fixed_penalty, $bias "


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimated, values_by_group, probabilities, rank_error):
    assert {row[:2] for row in estimated} == {
        (group, probability)
        for group in values_by_group
        for probability in probabilities
    }
    for group, probability, size, quantile in estimated:
        values = np.array(values_by_group[group])
        assert size == len(values)
        assert (values < quantile - 1e-9).mean() <= probability + rank_error
        assert (values <= quantile + 1e-9).mean() >= probability - rank_error


def test_approx_distinct_raters(spark, data_dir):
    sql = """
        SELECT genres, grouping(year) = 1, year, count(*), count(DISTINCT user_id)
        FROM train GROUP BY GROUPING SETS ((genres, year), (genres))"""
    exact = {
        row[:4]: row[4] for row in collect_rows(run_sql(MODEL_CTES + sql, data_dir))
    }
    estimated = {
        row[:4]: row[4]
        for row in collect_rows(estimates.approx_distinct_raters(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.04, abs=1)


def test_approx_support_quantiles(spark, data_dir):
    sql = """
        SELECT 'user', list(n) FROM (SELECT user_n AS n FROM users)
        UNION ALL SELECT 'item', list(item_n) FROM items"""
    rating_counts = dict(collect_rows(run_sql(MODEL_CTES + sql, data_dir)))
    probabilities = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
    assert_quantiles(
        collect_rows(estimates.approx_support_quantiles(spark, data_dir)),
        rating_counts,
        probabilities,
        0.001,
    )


def test_approx_error_quantiles(spark, data_dir):
    errors = dict(
        collect_rows(
            run_sql(
                MODEL_CTES + "SELECT year, list(abs(e)) FROM tested GROUP BY year",
                data_dir,
            )
        )
    )
    assert_quantiles(
        collect_rows(estimates.approx_error_quantiles(spark, data_dir)),
        errors,
        (0.5, 0.9, 0.99),
        0.005,
    )


def assert_heavy_hitters(estimated, exact_counts):
    total = sum(exact_counts.values())
    assert {key for key, count in exact_counts.items() if count >= total / 1000} <= {
        key for key, _, _ in estimated
    }
    for key, estimate, reported_total in estimated:
        assert (
            reported_total == total
            and 0 <= estimate - exact_counts[key] <= total / 2000 <= exact_counts[key]
        )


def test_approx_heavy_items(spark, data_dir):
    exact_counts = dict(
        collect_rows(
            run_sql(MODEL_CTES + "SELECT item_id, item_n FROM items", data_dir)
        )
    )
    assert_heavy_hitters(
        collect_rows(estimates.approx_heavy_items(spark, data_dir)), exact_counts
    )


def test_early_heavy_hitters_are_not_evicted_by_many_rare_keys(spark):
    df = spark.range(0, 400_000, 1, 3).selectExpr(
        "if(id < 20000, id div 400, id) AS key"
    )
    assert_heavy_hitters(
        collect_rows(heavy_hitters(df, "key")),
        dict(collect_rows(df.groupBy("key").count())),
    )


def test_bootstrap_interval_matches_normal_approximation(spark, data_dir):
    sql = "SELECT (rating - prediction) ^ 2 FROM predicted WHERE is_warm AND source = 'validation'"
    squared_errors = run_sql(MODEL_CTES + sql, data_dir).column(0).to_numpy()
    exact_rmse = np.sqrt(squared_errors.mean())
    std_error = squared_errors.std() / (2 * exact_rmse * np.sqrt(len(squared_errors)))
    n, rmse, lower, upper = evaluation.bootstrap_rmse_interval(spark, data_dir).first()
    assert (n, rmse) == (len(squared_errors), pytest.approx(exact_rmse, abs=1e-9))
    assert [lower, upper] == pytest.approx(
        [exact_rmse - 1.96 * std_error, exact_rmse + 1.96 * std_error],
        abs=0.7 * std_error,
    )


def test_bootstrap_interval_is_independent_of_partitioning(spark, tiny_dir):
    model = BiasModel.fit(read_valid_ratings(spark, tiny_dir))
    holdout_df = read_valid_ratings(spark, tiny_dir, "validation_ratings")
    assert_same_rows(
        bootstrap_interval(model, holdout_df.repartition(5)),
        bootstrap_interval(model, holdout_df),
    )
