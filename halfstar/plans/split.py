"""Write, read and validate the train, test and validation splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import HOLDOUT_FRACTION, SEED
from halfstar.operators.enrich import enrich
from halfstar.operators.holdout import three_way_split
from halfstar.operators.stacking import union_with_label
from halfstar.plans.ingest import FACT_COLUMNS
from halfstar.sources.tables import USER_ITEM_KEY, RATING_COLUMNS
from halfstar.sources.versions import Version


class ColdKeyError(RuntimeError):
    """Raised when a holdout set contains a user or movie that is missing from the training set."""


def write_splits(
    version: Version,
    ratings: DataFrame,
    catalog: DataFrame,
    seed: int = SEED,
    holdout_fraction: float = HOLDOUT_FRACTION,
) -> None:
    """Write `sets` partitioned by split, and fail if a test or validation row has a user or item not in train.

    Titles and genres are joined last, so they are not carried through the sampling steps.
    """
    labelled_df = three_way_split(
        ratings.select(*RATING_COLUMNS), seed, holdout_fraction
    )
    splits_df = enrich(labelled_df, catalog).select(*FACT_COLUMNS, "split")
    check_coverage(version.write("sets", splits_df, partition_by=["split"]))


def read_split(version: Version, split: str) -> DataFrame:
    """Read one split: 'train', 'test', 'validation' or 'dropped'. Only that partition is scanned."""
    return version.read("sets").filter(F.col("split") == split).drop("split")


def check_coverage(splits_df: DataFrame) -> None:
    """Raise `ColdKeyError` if a test or validation row has a user or item without a training row."""
    usage_flags = [
        F.expr("bool_or(split = 'train') AS fitted"),
        F.expr("bool_or(split IN ('test', 'validation')) AS scored"),
    ]
    key_usage_df = union_with_label(
        "key",
        {
            key: splits_df.groupBy(F.col(key).alias("id")).agg(*usage_flags)
            for key in USER_ITEM_KEY
        },
    )
    cold_key = key_usage_df.filter("scored AND NOT fitted").first()
    if cold_key is not None:
        raise ColdKeyError(
            f"{cold_key.key} {cold_key.id} is held out but missing from the training set"
        )
