"""Check evaluation and audit queries against hand-computed values.

HISTORY has a mean rating of 3. Movie 1 is rated 5 and 3 and movie 2 is rated 3 and 1, so their effects are 1 and -1,
or 2/7 and -2/7 with a regularization penalty of 5. User 1 gave each movie its higher rating, so the user effects
equal the movie effects.
"""

from itertools import product
from math import log2, sqrt

from halfstar.queries import evaluation, holdouts, ratings, scoring, tuning
from tests.support import assert_same_rows, write_tables

IN_1971 = 40_000_000
HISTORY = [(1, 1, 5.0, 0), (1, 2, 3.0, 0), (2, 1, 3.0, 0), (2, 2, 1.0, 0)]


def test_yearly_backtest_trains_on_prior_years(spark, tmp_path):
    new_ratings = [(1, 1, 4.0, IN_1971), (9, 2, 3.0, IN_1971), (1, 1, 0.5, None)]
    # The known pair is predicted as 3 + 4/7 (error 3/7); the cold-start user is predicted as 3 - 2/7 (error 2/7).
    expected = [(1971, 4, 2, 1, sqrt((9 + 4) / 49 / 2), 3 / 7)]
    assert_same_rows(
        evaluation.yearly_backtest(
            spark, write_tables(tmp_path, ratings=HISTORY + new_ratings)
        ),
        expected,
    )


def test_cross_validation_trains_on_remaining_folds(spark, tmp_path):
    scores_df = tuning.cross_validate_lambda(
        spark, write_tables(tmp_path, ratings=HISTORY)
    ).filter("lam = 1")
    # With the 5 held out, the mean is 7/3, the movie effects are 1/3 and -2/9, and user 1's effect is (8/9) / 2.
    # With both 3s held out, the movie effects are 1 and -1 and the user effects are 1/2 and -1/2.
    extreme_rating_error = 5 - (7 / 3 + 1 / 3 + 4 / 9)
    expected = [
        (0, 0, 0, None),
        (1, 0, 0, None),
        (2, 1, 0, extreme_rating_error),
        (3, 2, 0, 0.5),
        (4, 1, 0, extreme_rating_error),
    ]
    assert_same_rows(scores_df.drop("lam"), expected)


def test_paired_comparison_computes_gains_and_standard_errors_by_user(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        ratings=HISTORY,
        test_ratings=[(1, 1, 5.0, 0), (2, 1, 4.0, 0), (7, 1, 1.0, 0)],
    )
    # Squared errors of the two scored rows: Mean (4, 1), M (1, 0), M+U (0, 1) and RM+U (100/49, 1).
    expected = [
        ("M", "Mean", 2, 2.0, sqrt(2) / 2),
        ("M+U", "M", 2, 0.0, sqrt(2) / 2),
        ("RM+U", "M+U", 2, -50 / 49, 50 / 49 * sqrt(2) / 2),
    ]
    assert_same_rows(evaluation.paired_model_comparison(spark, data_dir), expected)


def test_ndcg_of_reversed_ranking(spark, tmp_path):
    test_rows = [
        (1, 1, 1.0, 0),
        (1, 1, 3.0, 0),
        (1, 2, 4.0, 0),
        (2, 1, 5.0, 0),
        (2, 9, 5.0, 0),
    ]
    dcg, ideal_dcg = 2 + 4 / log2(3), 4 + 2 / log2(3)
    actual_df = evaluation.ranking_quality(
        spark, write_tables(tmp_path, ratings=HISTORY, test_ratings=test_rows)
    )
    assert_same_rows(actual_df, [(1, 2, dcg, dcg / ideal_dcg)])


def test_quality_audit_counts_each_issue_type(spark, tmp_path):
    # Synthetic rows with deliberate data quality issues.
    bad_rows = [
        (1, 1, 5.0, 0),
        (1, 2, 99.0, None),
        (2, 2, None, 0),
        (3, 7, float("nan"), 0),
    ]
    data_dir = write_tables(
        tmp_path, ratings=HISTORY + bad_rows, movies=[(1, "A", "x"), (2, "B", "x")]
    )
    expected_counts = {
        "null_rating": 1,
        "invalid_rating": 2,
        "null_ts": 1,
        "unknown_item": 1,
        "repeated_row": 1,
        "repeated_pair": 3,
        "conflicting_pair": 2,
    }
    assert_same_rows(
        ratings.ratings_quality_audit(spark, data_dir),
        [(name, n, n / 8) for name, n in expected_counts.items()],
    )


def test_holdout_audit_reports_cold_start_leakage_and_distribution_shift(
    spark, tmp_path
):
    test_rows = [
        (1, 1, 5.0, 0),
        (1, 2, 5.0, 0),
        (7, 1, 3.0, IN_1971),
        (7, 7, 2.0, None),
    ]
    actual_df = holdouts.holdout_audit(
        spark, write_tables(tmp_path, ratings=HISTORY, test_ratings=test_rows)
    )
    # The shares of ratings 1, 2, 3 and 5 each differ by 1/4 between the training and test sets.
    assert_same_rows(
        actual_df,
        [("test", 4, 2, 1, 2, 2, 1, 0.5), ("validation", 0, 0, 0, 0, 0, 0, None)],
    )


def test_model_selection_picks_first_tied_candidate_and_unseen_year_has_no_effect(
    spark, tmp_path
):
    # With a penalty of 2, each effect is 1/2, so the test rating is predicted exactly. Residuals sum to zero for the
    # only genre and year, so all genre penalties and variants tie. The validation rating from an unseen year is
    # predicted as 2.
    holdout_tables = {
        "test_ratings": [(1, 1, 4.0, IN_1971)],
        "validation_ratings": [(2, 2, 3.5, IN_1971), (9, 2, 5.0, 0)],
    }
    actual_df = scoring.select_and_publish_model(
        spark, write_tables(tmp_path, ratings=HISTORY, **holdout_tables)
    )
    regularized_rows = [
        (*variant, 2.0, 0.0, 0.0, False, None)
        for variant in product(("raw", "consistent"), ("damped", "shrunk"))
    ]
    plain_rows = [
        ("raw", "plain", 2.0, None, 0.0, True, 1.5),
        ("consistent", "plain", 2.0, None, 0.0, False, None),
    ]
    assert_same_rows(actual_df, plain_rows + regularized_rows)


def test_variance_decomposition_returns_components_or_null_when_unidentifiable(
    spark, tmp_path_factory
):
    def decompose_variance(history):
        return tuning.decompose_rating_variance(
            spark, write_tables(tmp_path_factory.mktemp("data"), ratings=history)
        )

    # The first pair averages 4, so the sums of squares are 5/2 within users, 5/2 within movies and 19/4 in total:
    # item + noise = user + noise = 5/4, and 2 item + 2 user + 3 noise = 19/4.
    expected = [
        ("item", 1.0, 4 / 9, 0.25),
        ("user", 1.0, 4 / 9, 0.25),
        ("noise", 0.25, 1 / 9, None),
    ]
    assert_same_rows(
        decompose_variance([*HISTORY, (1, 1, 3.0, 0), (1, 1, 9.0, 0)]), expected
    )
    expected_noiseless = [
        ("item", 2.0, 0.5, None),
        ("user", 2.0, 0.5, None),
        ("noise", 0.0, 0.0, None),
    ]
    assert_same_rows(decompose_variance(HISTORY), expected_noiseless)
    for insufficient_history in (HISTORY[:2], []):
        assert_same_rows(
            decompose_variance(insufficient_history),
            [(source, None, None, None) for source, *_ in expected],
        )


def test_prediction_intervals_use_pooled_margin_for_bands_with_fewer_than_nine_errors(
    spark, tmp_path
):
    # Cold-start pairs are predicted as 3. Their band's margin is the largest of its nine errors, 1.
    # The pooled margin is the largest of all eleven errors, 2 + 4/7.
    test_rows = [(8, 8, 3.5, 0)] * 8 + [(8, 8, 4.0, 0), (1, 1, 1.0, 0), (1, 1, 3.5, 0)]
    validation_rows = [*test_rows[8:10], (7, 7, 5.0, 0)]
    data_dir = write_tables(
        tmp_path,
        ratings=HISTORY,
        test_ratings=test_rows,
        validation_ratings=validation_rows,
    )
    expected = [
        (0, 0, 3.0, 1.0, True),
        (1, 1, 25 / 7, 18 / 7, True),
        (0, 0, 3.0, 1.0, False),
    ]
    assert_same_rows(
        [
            row[4:]
            for row in scoring.publish_prediction_intervals(spark, data_dir).collect()
        ],
        expected,
    )
