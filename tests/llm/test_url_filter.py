"""Tests that matching rules take precedence and boosted trees classify the remaining URLs. All URLs are synthetic."""

import math
import random
import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from halfstar.llm.boosting import BoostedTrees
from halfstar.llm.queries import get_reference_sql, url_verdicts
from halfstar.llm.tables import read_corpus
from halfstar.llm.url_filter import Rule, UrlFilter, extract_url_features
from halfstar.sources.tables import create_small_table
from tests.llm.support import run_corpus_sql
from tests.support import assert_same_rows, get_physical_plan, collect_rows

LABELLED_URL_SCHEMA = "page_id BIGINT, url STRING, blocked BOOLEAN"
RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
]


def generate_labelled_urls(seed, count):
    """Yield (page_id, url, blocked) rows.

    Blocked URLs have a machine-generated host, a spam keyword in the host, many tracking parameters, or the `.bad` TLD.
    """
    rng = random.Random(seed)
    for page_id in range(count):
        block_reason = rng.choice(
            ["host", "parameters", "suffix", "word", None, None, None, None]
        )
        name = "".join(
            rng.choices(
                "0123456789ab" if block_reason == "host" else "aeinorst",
                k=rng.randint(8, 12),
            )
        )
        name = rng.choice(["{1}-{0}", "{0}.{1}s.site"]).format(
            "jackpots" if block_reason == "word" else name, name[:3]
        )
        tld = "bad" if block_reason == "suffix" else rng.choice(["com", "org", "net"])
        query = "&".join(
            ["k=v"]
            * (rng.randint(4, 7) if block_reason == "parameters" else rng.randint(0, 2))
        )
        yield page_id, f"https://{name}.{tld}/{'page/' * rng.randint(0, 4)}?{query}", block_reason is not None


@pytest.fixture(scope="module")
def untrained(spark):
    return UrlFilter.fit(create_small_table(spark, [], LABELLED_URL_SCHEMA))


def test_classifies_held_out_urls_accurately_without_python_udfs(spark):
    train_rows = [
        *generate_labelled_urls(1, 1500),
        (0, None, True),
        (0, "https://a.com/", None),
    ]
    held_out_df = create_small_table(
        spark, generate_labelled_urls(2, 500), LABELLED_URL_SCHEMA
    )
    url_filter = UrlFilter.fit(
        create_small_table(spark, train_rows, LABELLED_URL_SCHEMA), trees=4
    )
    predictions_df = url_filter.judge(held_out_df)
    accuracy = (
        predictions_df.join(held_out_df, "page_id")
        .selectExpr("avg(int((verdict = 'block') = blocked))")
        .first()[0]
    )
    metrics = url_filter.evaluate(held_out_df).first()
    assert (
        metrics[:2] == (500, accuracy)
        and min(accuracy, metrics.precision, metrics.recall) >= 0.98
    )
    used_features = {
        split.feature
        for tree in url_filter.trees.trees
        for split in tree.splits.values()
    }
    assert {
        "digit_ratio",
        "n_parameters",
        "top_domain_risk",
        "domain_word_risk",
        "subdomain_word_risk",
    } <= used_features
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(predictions_df))


def test_host_labels_do_not_leak_into_features(spark):
    """Labels are random per host, so only target leakage from a host's own labels could predict them."""
    rng = random.Random(3)
    host_labels = {
        "".join(rng.sample("bdefgijklnq", 8)): rng.random() < 0.5 for _ in range(300)
    }
    rows = [
        (0, f"https://{name}.com/", blocked) for name, blocked in host_labels.items()
    ] * 30
    labelled_df = create_small_table(spark, rows, LABELLED_URL_SCHEMA)
    assert (
        UrlFilter.fit(labelled_df, trees=2).evaluate(labelled_df).first().accuracy < 0.6
    )


def reference_tree(rows, node=1):
    """Return the splits and leaf values of a depth-3 tree fitted to (bins, gradient, hessian) rows by exhaustive search."""

    def sum_gradient_stats(subset):
        return sum(row[1] for row in subset), sum(row[2] for row in subset) + 1

    def score(subset):
        return sum_gradient_stats(subset)[0] ** 2 / sum_gradient_stats(subset)[1]

    candidates = []
    for feature in rows[0][0] if node < 8 else ():
        for low, high in pairwise(sorted({row[0][feature] for row in rows})):
            subsets = [
                [row for row in rows if (row[0][feature] > low) == is_right]
                for is_right in (False, True)
            ]
            candidates.append(
                (
                    round(sum(map(score, subsets)) - score(rows), 7),
                    (feature, (low + high) // 2),
                    subsets,
                )
            )
    gain, split, subsets = max(
        candidates, key=lambda candidate: candidate[0], default=(0, None, None)
    )
    if gain <= 1e-3:
        return {}, {
            node: 0.5 * sum_gradient_stats(rows)[0] / sum_gradient_stats(rows)[1]
        }
    left, right = (
        reference_tree(subset, child)
        for child, subset in enumerate(subsets, start=2 * node)
    )
    return {node: split} | left[0] | right[0], left[1] | right[1]


def test_trees_match_reference_gradient_boosting(spark):
    rng = random.Random(4)
    points = [
        (rng.randrange(12), rng.randrange(5), round(rng.random(), 1))
        for _ in range(400)
    ]
    labels = [
        ((x > 7) != (y < 2) or z > 0.8) != (rng.random() < 0.1) for x, y, z in points
    ]
    train_df = create_small_table(
        spark, zip(*zip(*points), labels), "x INT, y INT, z DOUBLE, bad BOOLEAN"
    )
    model = BoostedTrees.fit(
        train_df.repartition(3),
        ["x", "y", "z"],
        "bad",
        trees=4,
        depth=3,
        learning_rate=0.5,
    )

    binned = [
        {name: int(16 * math.log2(1 + 16 * value)) for name, value in zip("xyz", point)}
        for point in points
    ]
    log_odds = [math.log((sum(labels) + 1) / (len(labels) - sum(labels) + 1))] * len(
        points
    )
    assert len(model.trees) == 4
    for tree in model.trees:
        probabilities = [1 / (1 + math.exp(-value)) for value in log_odds]
        splits, leaf_values = reference_tree(
            [
                (bins, label - p, p * (1 - p))
                for bins, label, p in zip(binned, labels, probabilities)
            ]
        )
        assert tree.splits == splits and {
            node: tree.values[node] for node in leaf_values
        } == pytest.approx(leaf_values)
        for i, bins in enumerate(binned):
            node = 1
            while node in splits:
                node = 2 * node + (bins[splits[node][0]] > splits[node][1])
            log_odds[i] += leaf_values[node]
    assert_same_rows(
        train_df.select(model.chance()),
        [(1 / (1 + math.exp(-value)),) for value in log_odds],
        1e-7,
    )


def test_stump_matches_hand_computed_newton_step(spark):
    train_df = create_small_table(
        spark,
        [(1.0, False)] * 4 + [(9.0, True)] * 4 + [(5.0, None)],
        "x DOUBLE, y BOOLEAN",
    )
    model = BoostedTrees.fit(train_df, ["x"], "y", trees=1, depth=2, learning_rate=1.0)
    # Each leaf divides a gradient sum of 4 * 0.5 by a hessian sum of 4 * 0.25 plus an L2 penalty of 1.
    probabilities_df = create_small_table(
        spark, [(None,), (2.0,), (1e30,)], "x DOUBLE"
    ).select(model.chance())
    assert_same_rows(
        probabilities_df, [(1 / (1 + math.e),)] * 2 + [(1 / (1 + 1 / math.e),)]
    )


def test_url_features_match_hand_computed_values(spark):
    urls_df = create_small_table(
        spark,
        [(1, "ab://A-1.Co/x/2.HTML?a=1&&b#c&d"), (2, "aabc")],
        "id INT, url STRING",
    )
    first, second = extract_url_features(urls_df, F.col("id")).orderBy("id").collect()
    counts = (
        first.url_length,
        first.host_depth,
        first.host_hyphens,
        first.path_depth,
        first.n_parameters,
    )
    assert counts == (31, 2, 1, 2, 2) and (
        first.digit_ratio,
        first.host_digit_ratio,
    ) == (3 / 31, 1 / 6)
    assert (first.top_domain, first.domain, first.extension) == (
        "top domain co",
        "domain a-1.co",
        "extension html",
    )
    assert (first.domain_word, first.subdomain_word) == ("word a", "word")
    assert second.entropy == pytest.approx(1.5)


def test_longest_matching_rule_takes_precedence(spark, untrained):
    cases = {
        "https://WWW.Example.com/en/1?x=/de/": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/#x": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com?u=http://example.com/en/": (
            "example.com",
            "",
            None,
            "allow",
        ),
        "x://É.org/\n/"
        + "y" * 100_000: ("É.org", "/\n/" + "y" * 100_000, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    predictions_df = untrained.judge(
        create_small_table(spark, enumerate(cases), "page_id BIGINT, url STRING"), RULES
    )
    assert_same_rows(
        predictions_df.drop("block_chance"),
        [(page_id, *case) for page_id, case in enumerate(cases.values())],
    )


def test_handles_null_ids_duplicate_rows_column_name_collisions_and_empty_input(
    spark, untrained
):
    pages = create_small_table(
        spark,
        [(None, "a://b.com/", 1, 2)] * 2,
        "page_id BIGINT, url STRING, host INT, entropy INT",
    )
    assert_same_rows(
        untrained.judge(pages, RULES), [(None, "b.com", "/", "com/", "allow", 0.5)] * 2
    )
    assert untrained.judge(pages.limit(0)).collect() == []


def test_report_applies_rules_and_otherwise_predicts_labels_including_held_out_hosts(
    spark, small_dir
):
    pages = read_corpus(spark, small_dir, "pages").selectExpr(
        "page_id", "url", "url RLIKE '&|[.]html' AS blocked"
    )
    blocked_by_id = dict(pages.select("page_id", "blocked").collect())
    expected = [
        (page_id, *fields, verdict or ("block" if blocked_by_id[page_id] else "allow"))
        for page_id, *fields, verdict in collect_rows(
            run_corpus_sql(get_reference_sql("url_rules"), small_dir)
        )
    ]
    report = url_verdicts(spark, small_dir, pages).collect()
    assert_same_rows([row[:5] for row in report], expected)
    assert any(row.held_out and row.rule is None for row in report)
