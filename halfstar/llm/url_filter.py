"""URL filtering with explicit allow/block rules, falling back to boosted trees on lexical features.

Feature extraction, training and scoring are all DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.boosting import MAX_DEPTH, NUM_TREES, BoostedTrees
from halfstar.llm.tables import sanitize_text
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize

BLOCK_THRESHOLD = 0.5

# Pseudo-count that smooths each URL part's block rate toward the overall rate.
_PRIOR_URLS = 5

# Hosts are hashed into folds. Training URLs are target-encoded out of fold, to simulate unseen hosts.
_NUM_FOLDS = 5

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "digit_ratio": "try_divide(regexp_count(url, '[0-9]'), length(url))",
    "host_digit_ratio": "try_divide(regexp_count(host, '[0-9]'), length(host))",
    "entropy": """aggregate(
        transform(array_remove(array_distinct(split(url, '')), ''), c -> 1 - length(replace(url, c)) / length(url)),
        0D, (bits, share) -> bits - share * log2(share))""",
    "n_parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)'), '[^&]+')",
    "suffix_length": "length(substring_index(host, '.', -1))",
}
_LONGEST_WORD_SQL = "array_max(transform(regexp_extract_all({}, '[a-z]+', 0), word -> struct(length(word), word))).word"

# URL parts that are target-encoded. A word shares its statistics between the domain and the subdomain.
URL_PARTS = {
    "top_domain": "concat('top domain ', substring_index(host, '.', -1))",
    "domain": "concat('domain ', substring_index(host, '.', -2))",
    "extension": "concat('extension ', lower(regexp_extract(path, '[.]([A-Za-z0-9]{1,5})$')))",
    "domain_word": f"concat_ws(' ', 'word', {_LONGEST_WORD_SQL.format('domain_label')})",
    "subdomain_word": f"concat_ws(' ', 'word', {_LONGEST_WORD_SQL.format('subdomain')})",
}
FEATURES = (
    *LEXICAL_FEATURES,
    *(f"{part}_{measure}" for part in URL_PARTS for measure in ("risk", "urls")),
)


class Rule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, limited to paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlFilter:
    """A boosted-tree URL classifier. `records` holds the labelled and blocked URL counts per suffix and host word."""

    trees: BoostedTrees
    records: DataFrame
    overall_risk: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        url_col: str = "url",
        label_col: str = "blocked",
        trees: int = NUM_TREES,
        depth: int = MAX_DEPTH,
    ) -> UrlFilter:
        """Train on all rows with a non-null URL and boolean label. If there are none, the model allows every URL."""
        examples = materialize(
            extract_url_features(
                _select_labelled_urls(labelled_df, url_col, label_col), F.col("blocked")
            )
        )
        examples = examples.withColumn(
            "fold", F.pmod(F.hash("host"), F.lit(_NUM_FOLDS))
        )
        overall_risk = examples.selectExpr(
            "(count_if(blocked) + 1) / (count(*) + 2)"
        ).first()[0]
        out_of_fold_counts = (
            F.expr(
                f"struct(count_if(fold != {fold}) AS n, count_if(blocked AND fold != {fold}) AS blocked)"
            )
            for fold in range(_NUM_FOLDS + 1)
        )
        parts = examples.select(
            "fold",
            "blocked",
            F.explode(F.array_distinct(F.array(*URL_PARTS))).alias("part"),
        )
        part_stats = materialize(
            parts.groupBy("part").agg(
                F.array(*out_of_fold_counts).alias("without_fold")
            )
        )
        features_df = _with_target_encoding(
            examples, part_stats, overall_risk, fold=F.col("fold")
        )
        return cls(
            BoostedTrees.fit(features_df, FEATURES, "blocked", trees, depth),
            part_stats,
            overall_risk,
        )

    def judge(
        self,
        pages: DataFrame,
        rules: Iterable[Rule] = (),
        id_col: str = "page_id",
        url_col: str = "url",
        block_threshold: float = BLOCK_THRESHOLD,
    ) -> DataFrame:
        """Classify each row, returning its id, `host`, `path`, `rule`, `verdict` and the predicted `block_chance`.

        The longest matching rule takes precedence, with ties broken by host length and then rule order. If no
        rule matches, `rule` is null and the model sets the verdict. A null URL, or one without `://`, has an empty
        host and path. Rows are classified independently, so ids may be null or duplicated. Long URLs are not
        truncated. Other columns are dropped, and empty input produces empty output.
        """
        features_df = extract_url_features(pages, F.col(id_col).alias("id"), url_col)
        scored_df = _with_target_encoding(
            features_df, self.records, self.overall_risk
        ).select(
            "id",
            "host",
            "path",
            _match_rule(rules).alias("fit"),
            self.trees.chance().alias("block_chance"),
        )
        model_verdict = F.when(
            F.col("block_chance") > block_threshold, "block"
        ).otherwise("allow")
        verdict = F.coalesce("fit.verdict", model_verdict).alias("verdict")
        return scored_df.select(
            F.col("id").alias(id_col),
            "host",
            "path",
            "fit.rule",
            verdict,
            "block_chance",
        )

    def evaluate(
        self, labelled_df: DataFrame, url_col: str = "url", label_col: str = "blocked"
    ) -> DataFrame:
        """Return one row with the model's `accuracy`, `precision`, `recall` and `log_loss` on `n` labelled URLs.

        Use URLs from hosts that were not seen in training. A metric with no applicable rows is null.
        """
        predictions = self.judge(
            _select_labelled_urls(labelled_df, url_col, label_col), id_col="blocked"
        )
        return predictions.withColumn("found", F.col("verdict") == "block").selectExpr(
            "count(*) AS n",
            "avg(int(found = blocked)) AS accuracy",
            "avg(int(blocked)) FILTER (WHERE found) AS precision",
            "avg(int(found)) FILTER (WHERE blocked) AS recall",
            "-avg(ln(if(blocked, block_chance, 1 - block_chance))) AS log_loss",
        )


def extract_host(url: Column) -> Column:
    """Extract the text between a URL's first `://` and its path, query or fragment, with A-Z lowercased."""
    return F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        _UPPER_CASE,
        _UPPER_CASE.lower(),
    )


def extract_url_features(
    df: DataFrame, passthrough_col: Column, url_col: str = "url"
) -> DataFrame:
    """Return `passthrough_col`, `host`, `path`, the lexical features and the `URL_PARTS` columns for each row."""
    domain = F.substring_index("host", ".", -2)
    return (
        df.select(passthrough_col, sanitize_text(url_col).alias("url"))
        .withColumns(
            {
                "host": extract_host(F.col("url")),
                "path": F.regexp_extract("url", _HOST_AND_PATH_PATTERN, 2),
            }
        )
        .withColumn("domain_label", F.substring_index(domain, ".", 1))
        .withColumn("subdomain", F.left("host", F.length("host") - F.length(domain)))
        .withColumns(
            {name: F.expr(sql) for name, sql in (LEXICAL_FEATURES | URL_PARTS).items()}
        )
        .drop("url", "domain_label", "subdomain")
    )


def _select_labelled_urls(df: DataFrame, url_col: str, label_col: str) -> DataFrame:
    return df.select(
        F.col(url_col).alias("url"), F.col(label_col).cast("boolean").alias("blocked")
    ).dropna()


def _with_target_encoding(
    urls: DataFrame,
    part_stats: DataFrame,
    overall_risk: float,
    fold: Column | int = _NUM_FOLDS,
) -> DataFrame:
    """Add each part's URL count and smoothed block rate, excluding `fold`. The default fold is empty and excludes nothing."""
    encoded_df = urls
    for part in URL_PARTS:
        n, blocked = (
            F.coalesce(F.col("without_fold")[fold][name], F.lit(0))
            for name in ("n", "blocked")
        )
        feature_cols = {
            f"{part}_urls": n,
            f"{part}_risk": (blocked + _PRIOR_URLS * overall_risk) / (n + _PRIOR_URLS),
        }
        joined_df = lookup(
            encoded_df, part_stats.withColumnRenamed("part", part), part, like=urls
        )
        encoded_df = joined_df.withColumns(feature_cols).drop("without_fold")
    return encoded_df


def _match_rule(rules: Iterable[Rule]) -> Column:
    host = F.concat(F.lit("."), "host")
    path = F.col("path")
    matches = (
        F.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
        )
    )
    return F.coalesce(
        *matches, F.lit(None).cast("STRUCT<rule: STRING, verdict: STRING>")
    )
