"""Exact, deterministic, stratified holdout splits.

Each row gets a salted hash of its content (the `ticket` column), and the rows with the smallest hashes in each
rating stratum are sampled. The sample is therefore independent of row order and partitioning, and duplicate
rows land in the same split. The rows are never sorted: the cutoff hash is found by radix selection.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import HOLDOUT_FRACTION, SEED
from halfstar.functions.stars import is_valid_rating
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import USER_ITEM_KEY

# The rating quantiles used as stratum boundaries.
STRATUM_QUANTILES = (0.0, 0.25, 0.5, 0.75, 1.0)

_HASH_DIGITS = 32
_INITIAL_PREFIX_DIGITS = 2
_DIGITS_PER_STEP = 3


def rating_strata(counts: Mapping[float, int]) -> dict[float, int]:
    """Map each rating to its stratum: the number of distinct quantiles strictly below it, excluding the lowest."""
    values = sorted(counts)
    cumulative_counts = list(accumulate(counts[value] for value in values))

    def quantile(share: float) -> float:
        position = share * (cumulative_counts[-1] - 1)
        lower, upper = (
            values[bisect_right(cumulative_counts, index)]
            for index in (math.floor(position), math.ceil(position))
        )
        return lower + (upper - lower) * (position % 1)

    boundaries = (
        sorted({quantile(share) for share in STRATUM_QUANTILES})[1:] if values else []
    )
    return {value: bisect_left(boundaries, value) for value in values}


@dataclass(frozen=True)
class _CutoffSearch:
    """Search state for a stratum's cutoff hash, which has rank `place` among the `size` hashes with prefix `digits`."""

    digits: str
    place: int
    size: int

    @classmethod
    def narrow(cls, prefix_counts: Mapping[str, int], rank: int) -> _CutoffSearch:
        prefixes = sorted(prefix_counts)
        cumulative_counts = list(
            accumulate(prefix_counts[prefix] for prefix in prefixes)
        )
        index = bisect_left(cumulative_counts, rank)
        size = prefix_counts[prefixes[index]]
        return cls(prefixes[index], rank - (cumulative_counts[index] - size), size)


def _map_values(
    column: str, mapping: Mapping[float, int | str], data_type: str
) -> Column:
    """Build a CASE expression that maps a column's values through a mapping of at most ten entries."""
    when_clauses = " ".join(
        f"WHEN {column} = {key} THEN {value!r}" for key, value in mapping.items()
    )
    return F.expr(f"CASE {when_clauses} END" if when_clauses else "NULL").cast(
        data_type
    )


def _matches_cutoff_prefix(searches: Mapping[int, _CutoffSearch]) -> Column:
    prefixes = {stratum: search.digits for stratum, search in searches.items()}
    return F.col("ticket").startswith(_map_values("stratum", prefixes, "string"))


def _find_cutoff_hashes(
    hashed: DataFrame, searches: dict[int, _CutoffSearch]
) -> dict[int, str]:
    """Extend each stratum's prefix to its full cutoff hash. Each step collects at most 16^3 counts per stratum."""

    def can_collect_candidates() -> bool:
        return all(search.size <= 16**_DIGITS_PER_STEP for search in searches.values())

    candidates = hashed.filter(_matches_cutoff_prefix(searches)).select(
        "stratum", "ticket"
    )
    if not can_collect_candidates():
        candidates = materialize(candidates)
    prefix_length = _INITIAL_PREFIX_DIGITS
    while searches and prefix_length < _HASH_DIGITS:
        prefix_length = (
            _HASH_DIGITS
            if can_collect_candidates()
            else prefix_length + _DIGITS_PER_STEP
        )
        buckets = candidates.filter(_matches_cutoff_prefix(searches)).groupBy(
            "stratum", F.substring("ticket", 1, prefix_length)
        )
        counts = defaultdict(dict)
        for stratum, prefix, count in buckets.count().collect():
            counts[stratum][prefix] = count
        searches = {
            stratum: _CutoffSearch.narrow(counts[stratum], search.place)
            for stratum, search in searches.items()
        }
    return {stratum: search.digits for stratum, search in searches.items()}


def mark_stratified_sample(
    ratings: DataFrame,
    seed: int = SEED,
    share: float = HOLDOUT_FRACTION,
    draw: str = "outer",
) -> DataFrame:
    """Add `stratum` and `drawn` to valid ratings, sampling the fraction `share` of each stratum, rounded up.

    The sample exceeds that size only if the row at the cutoff has duplicates. The hash is salted with both
    `seed` and the sample name `draw`.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    row_hash = F.md5(
        F.concat_ws(
            "|",
            F.lit(f"{seed}:{draw}"),
            "user_id",
            "item_id",
            F.expr("int(rating * 2)"),
            "ts",
        )
    )
    hashed = ratings.withColumn("ticket", row_hash)

    # At most ten rating values by 256 hash prefixes: enough for both the strata and the first search step.
    valid_rating = F.when(is_valid_rating(), F.col("rating"))
    prefix_counts = (
        hashed.groupBy(valid_rating, F.substring("ticket", 1, _INITIAL_PREFIX_DIGITS))
        .count()
        .collect()
    )
    counts_by_rating = Counter()
    counts_by_stratum = defaultdict(Counter)
    for rating, _, count in prefix_counts:
        counts_by_rating[rating] += count
    if None in counts_by_rating:
        raise ValueError(
            f"{counts_by_rating[None]} rows have no valid rating; filter them out before the draw"
        )
    strata = rating_strata(counts_by_rating)
    for rating, prefix, count in prefix_counts:
        counts_by_stratum[strata[rating]][prefix] += count
    searches = {
        stratum: _CutoffSearch.narrow(
            counts, math.ceil(counts.total() * Fraction(str(share)))
        )
        for stratum, counts in counts_by_stratum.items()
    }

    hashed = hashed.withColumn("stratum", _map_values("rating", strata, "int"))
    cutoff_hash = _map_values(
        "stratum", _find_cutoff_hashes(hashed, searches), "string"
    )
    return hashed.withColumn("drawn", F.col("ticket") <= cutoff_hash).drop("ticket")


def _relabel_cold(df: DataFrame, fitted: str, cold: str) -> DataFrame:
    """Set `split` to `cold` where a row's user or item is missing from the split named `fitted`.

    Only the held-out rows are joined, and only with the cold-start keys.
    """
    df = materialize(df)
    is_fitted = F.col("split") == fitted
    held_out = flagged = df.filter(~is_fitted)
    for key in USER_ITEM_KEY:
        cold_keys = (
            df.groupBy(key)
            .agg(F.bool_and(~is_fitted).alias(f"cold_{key}"))
            .filter(f"cold_{key}")
        )
        flagged = lookup(flagged, cold_keys, key, like=held_out)
    split = F.when(F.expr("cold_user_id OR cold_item_id"), cold).otherwise(
        F.col("split")
    )
    return df.filter(is_fitted).unionByName(
        materialize(flagged.withColumn("split", split).select(*df.columns))
    )


def warm_holdout(
    ratings: DataFrame, seed: int = SEED, share: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Add `drawn` and `split`: 'validation' for sampled rows whose user and item have unsampled rows, else 'dev'."""
    marked = mark_stratified_sample(ratings, seed, share).drop("stratum")
    return _relabel_cold(
        marked.withColumn("split", F.expr("if(drawn, 'validation', 'dev')")),
        fitted="dev",
        cold="dev",
    )


def three_way_split(
    ratings: DataFrame, seed: int = SEED, share: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Add `split`: 'train', 'test', 'validation', or 'dropped' for held-out rows whose user or item is not in train.

    The test set is sampled from the dev split of a warm holdout, using a different salt. Otherwise the
    cold-start rows that the first sample returned to dev would be the first to be sampled again.
    """
    outer = warm_holdout(ratings, seed, share).drop("drawn")
    inner = mark_stratified_sample(
        outer.filter("split = 'dev'"), seed, share, draw="inner"
    )
    dev = inner.withColumn("split", F.expr("if(drawn, 'test', 'train')")).select(
        *outer.columns
    )
    return _relabel_cold(
        dev.unionByName(outer.filter("split = 'validation'")),
        fitted="train",
        cold="dropped",
    )
