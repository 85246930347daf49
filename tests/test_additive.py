"""Tests for the additive models, using seven ratings whose effects are known exact fractions."""

import pytest

from halfstar.defaults import PENALTY_GRID
from halfstar.models import tuning
from halfstar.models.additive import AdditiveModel
from halfstar.models.bias import BiasModel
from halfstar.models.ladder import PREDICTIONS, final_score, score_methods
from halfstar.sources.tables import read_valid_ratings
from halfstar.sources.versions import VersionedOutput
from tests.support import (
    assert_same_rows,
    create_movies_df,
    get_physical_plan,
    create_ratings_df,
    collect_rows,
)

IN_1999 = 946_684_799
IN_2000 = 946_684_800
IN_2001 = 978_307_200

TRAIN = [
    (1, 10, 5.0, IN_1999),
    (1, 20, 3.0, IN_2000),
    (2, 10, 4.0, IN_1999),
    (2, 30, 2.0, IN_2000),
    (3, 20, 4.0, IN_2000),
    (3, 30, 3.5, IN_1999),
    (4, 10, 3.0, IN_2000),
]
TEST = [
    (1, 30, 3.0, IN_2000),
    (2, 20, 3.5, IN_1999),
    (3, 10, 4.5, IN_2000),
    (4, 20, 2.0, IN_2000),
]


@pytest.fixture(scope="module")
def train(spark):
    return create_ratings_df(spark, TRAIN)


@pytest.fixture(scope="module")
def catalog(spark):
    return create_movies_df(
        spark,
        [
            (10, "Ten", "A"),
            (20, "Twenty", "D"),
            (30, "Thirty", "A"),
            (40, "Forty", "D"),
        ],
    )


@pytest.fixture(scope="module")
def bias(train):
    return BiasModel.fit(train, penalty=1)


@pytest.fixture(scope="module")
def model(train, catalog, bias):
    return AdditiveModel.fit(train, catalog, bias)


def test_item_and_user_effects(bias):
    assert (bias.mean, bias.n) == (3.5, 7)
    assert_same_rows(
        bias.items, [(10, 3, 1 / 2, 3 / 8), (20, 2, 0.0, 0.0), (30, 2, -3 / 4, -1 / 2)]
    )
    expected_users = [
        (1, 2, 1 / 4, 5 / 24),
        (2, 2, -3 / 8, -7 / 24),
        (3, 2, 5 / 8, 1 / 3),
        (4, 1, -1.0, -7 / 16),
    ]
    assert_same_rows(bias.users, expected_users)


@pytest.mark.parametrize(
    ("basis", "form", "a", "d"),
    [
        ("raw", "plain", 7 / 40, -7 / 16),
        ("consistent", "plain", 17 / 240, -13 / 48),
        ("raw", "damped", 7 / 240, -7 / 48),
        ("raw", "shrunk", 7 / 48, -7 / 24),
    ],
)
def test_genre_effects(train, catalog, bias, basis, form, a, d):
    assert_same_rows(
        AdditiveModel.fit(train, catalog, bias, basis, form).genres,
        [("A", 5, a), ("D", 2, d)],
    )


def test_year_effects(model):
    assert_same_rows(
        model.years.select("year", "year_effect"), [(1999, 29 / 120), (2000, -29 / 160)]
    )


def test_rmse_for_all_methods(spark, model, catalog):
    predictions_df = model.predict_warm(create_ratings_df(spark, TEST), catalog)
    expected = [0.935414, 0.800391, 0.318689, 0.579320, 0.520304, 0.375554]
    assert_same_rows(
        score_methods(predictions_df, list(PREDICTIONS)),
        list(zip(PREDICTIONS, expected)),
        tolerance=1e-6,
    )
    assert_same_rows(
        tuning.genre_penalty_curve(predictions_df, 1.0, [1.0]),
        [(1.0, 1.0, 0.537819)],
        tolerance=1e-6,
    )


def test_unseen_year_is_counted_and_yields_null_rmse(spark, model, catalog):
    test_df = create_ratings_df(spark, [*TEST, (1, 10, 4.0, IN_2001)])
    assert collect_rows(final_score(model.predict_warm(test_df, catalog))) == [
        (5, 1, None)
    ]


def test_fallback_uses_available_effects(spark, model, catalog):
    requests_df = create_ratings_df(
        spark, [(None, 40, None, IN_1999), (9, 99, None, None)]
    )
    expected = [(None, 3.5 - 7 / 16 + 29 / 120, 2), (None, 3.5, 4)]
    assert_same_rows(
        model.predict(requests_df, catalog).select(
            "prediction", "fallback", "n_missing"
        ),
        expected,
    )


def test_model_save_load_round_trip(spark, model, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    with output.publish() as version:
        version.write_all(model.tables())
    assert_same_rows(AdditiveModel.load(output.latest()).values(), model.values())


def test_single_pass_grid_search_matches_separate_fits(spark, train):
    test = create_ratings_df(spark, TEST)
    curve = dict(
        collect_rows(
            tuning.penalty_curve(train, test, [step / 4 for step in range(35)]).select(
                "lam", "rmse"
            )
        )
    )
    for penalty in (0.0, 1.0, 8.5):
        expected_rmse = (
            final_score(BiasModel.fit(train, penalty).predict_warm(test)).first().rmse
        )
        assert curve[penalty] == pytest.approx(expected_rmse, abs=1e-12)


def test_tuning_breaks_ties_by_smallest_penalty(spark):
    constant_ratings_df = create_ratings_df(
        spark, [(user, item, 3.0) for user, item, _, _ in TRAIN]
    )
    tuned_model, _ = tuning.fit_tuned(
        constant_ratings_df, create_ratings_df(spark, TEST), grid=[1.0, 0.5, 2.0]
    )
    assert tuned_model.penalty == 0.5


@pytest.mark.parametrize("grid", [[], [-1.0], [1.0, 1.0]])
def test_rejects_invalid_grid(train, grid):
    with pytest.raises(ValueError, match="grid"):
        tuning.penalty_curve(train, train, grid)


def test_larger_grid_adds_no_joins_or_shuffles(spark, tiny_dir):
    train = read_valid_ratings(spark, tiny_dir)
    test = read_valid_ratings(spark, tiny_dir, "test_ratings")
    small_grid_plan, full_grid_plan = (
        get_physical_plan(tuning.penalty_curve(train, test, grid))
        for grid in ([1.0, 2.0], PENALTY_GRID)
    )
    assert [small_grid_plan.count(node) for node in ("Join", "Exchange")] == [
        full_grid_plan.count(node) for node in ("Join", "Exchange")
    ]
