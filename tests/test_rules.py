"""Tests that level-wise mining finds the same itemsets and association rules as brute-force enumeration."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

from halfstar.models.rules import mine_association_rules
from halfstar.operators.itemsets import frequent_itemsets
from halfstar.sources.scratch import materialize
from tests.support import assert_same_rows, create_ratings_df

RNG = random.Random(5)
BASKETS = [
    [item for item in range(9) if RNG.random() < 0.85 - item / 11] for _ in range(70)
] + [list(range(12))]
SUPPORT = Counter(
    items
    for basket in BASKETS
    for size in range(13)
    for items in combinations(basket, size)
)
LIKES = [(user, item, 4.0) for user, basket in enumerate(BASKETS) for item in basket]


def test_itemsets_of_any_size_have_exact_support_across_pages(large):
    expected = [(list(items), n) for items, n in SUPPORT.items() if items and n >= 12]
    assert max(len(items) for items, _ in expected) >= 4
    assert_same_rows(
        frequent_itemsets(
            materialize(create_ratings_df(large, LIKES)), 12, heads_per_page=2
        ),
        expected,
    )


def test_rules_meet_all_thresholds_and_ignore_duplicate_and_low_ratings(spark):
    n_users, expected = sum(map(bool, BASKETS)), []
    for items, n_both in SUPPORT.items():
        for item in items if len(items) > 1 and 4 * n_both >= n_users else ():
            antecedent = tuple(other for other in items if other != item)
            n_consequent = SUPPORT[item,]
            if 2 * n_both >= (n := SUPPORT[antecedent]):
                expected.append(
                    (
                        list(antecedent),
                        item,
                        n,
                        n_consequent,
                        n_both,
                        n_both / n,
                        n_both / n * n_users / n_consequent,
                    )
                )
    ratings = create_ratings_df(
        spark, [*LIKES, *LIKES[:50], *((user, 0, 3.5) for user in range(200))]
    )
    assert_same_rows(
        mine_association_rules(ratings, min_users=5, min_share=Fraction(1, 4)), expected
    )
