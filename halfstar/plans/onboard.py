"""Validation and cleaning of externally produced train, test and validation splits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.stars import is_valid_rating
from halfstar.operators.joins import lookup
from halfstar.operators.skew import HotKeys, bounded_tasks
from halfstar.operators.stacking import union_all, union_with_label
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import (
    USER_ITEM_KEY,
    RATING_COLUMNS,
    RATING_SCHEMA,
    read_parquet,
)
from halfstar.sources.versions import Version

SPLITS = ("train", "test", "validation")


def onboard_splits(
    version: Version,
    train_path: str,
    test_path: str,
    validation_path: str,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read three Parquet tables, write `sets` (partitioned by split) and `set_aside`, and return all rows with `status`.

    `column_mapping` gives the source column names for any of `user_id`, `item_id`, `rating` and `ts`. A table with
    a missing column is rejected before anything is written. See `assign_row_status` for the statuses.
    """
    split_dfs = [
        read_parquet(version.spark, path, RATING_SCHEMA, column_mapping)
        for path in (train_path, test_path, validation_path)
    ]
    classified = assign_row_status(*split_dfs)
    accepted = version.write(
        "sets",
        classified.filter("status = 'kept'").drop("status"),
        partition_by=["split"],
    )
    rejected = version.write("set_aside", classified.filter("status != 'kept'"))
    return accepted.withColumn("status", F.lit("kept")).unionByName(rejected)


def assign_row_status(
    train: DataFrame, test: DataFrame, validation: DataFrame
) -> DataFrame:
    """Label every row with its `split` and the first `status` that applies.

    - 'invalid': the rating is not on the rating scale;
    - 'superseded': the split has a preferred row for the user-item pair (later, same time but higher, or a duplicate);
    - 'leaked': an earlier split has a valid row for the same pair;
    - 'cold': the user or movie has no valid training row (cold start);
    - 'kept': all other rows, at most one per pair.
    """
    all_ratings = union_with_label(
        "split", dict(zip(SPLITS, (train, test, validation)))
    ).select("split", *RATING_COLUMNS)
    valid_ratings = all_ratings.filter(is_valid_rating())
    hot_keys = HotKeys.find(valid_ratings, USER_ITEM_KEY)
    with bounded_tasks(all_ratings.sparkSession, all_ratings.count()):
        flagged = materialize(
            _flag_duplicates(
                hot_keys.salt(valid_ratings), *USER_ITEM_KEY, "_salt"
            ).drop("_salt")
        )
    if hot_keys.salts:
        # Hot keys were deduplicated per salt, so their remaining rows need a second pass without the salt.
        needs_recheck = hot_keys.is_hot() & (F.col("status") != "superseded")
        flagged = flagged.filter(~needs_recheck).unionByName(
            materialize(_flag_duplicates(flagged.filter(needs_recheck), *USER_ITEM_KEY))
        )

    may_be_cold = F.expr(
        "status = 'kept' AND (split != 'train' OR user_id IS NULL OR item_id IS NULL)"
    )
    with_cold_flags = cold_candidates = flagged.filter(may_be_cold)
    for key in USER_ITEM_KEY:
        cold_ids = (
            valid_ratings.groupBy(key)
            .agg(F.expr(f"bool_and(split != 'train') AS cold_{key}"))
            .filter(f"cold_{key}")
        )
        with_cold_flags = lookup(
            with_cold_flags, materialize(cold_ids), key, like=cold_candidates
        )
    is_cold = " OR ".join(f"{key} IS NULL OR cold_{key}" for key in USER_ITEM_KEY)
    parts = [
        all_ratings.filter(~F.coalesce(is_valid_rating(), F.lit(False))).withColumn(
            "status", F.lit("invalid")
        ),
        flagged.filter(~may_be_cold),
        with_cold_flags.selectExpr(
            *all_ratings.columns, f"if({is_cold}, 'cold', 'kept') AS status"
        ),
    ]
    return union_all(parts)


def _flag_duplicates(df: DataFrame, *keys: str) -> DataFrame:
    """Set `status` within each key, marking the latest row of the earliest split as 'kept'."""
    split_order = F.array_position(F.lit(list(SPLITS)), F.col("split"))
    prev_split = F.lag("split").over(
        Window.partitionBy(*keys).orderBy(split_order, F.desc("ts"), F.desc("rating"))
    )
    status = (
        F.when(prev_split.isNull(), "kept")
        .when(prev_split == F.col("split"), "superseded")
        .otherwise("leaked")
    )
    return df.withColumn("status", status)
