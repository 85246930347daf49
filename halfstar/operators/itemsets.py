"""Level-wise frequent itemset mining over user baskets.

Each basket is a sorted list of items. Every iteration extends the prefix by one item, counts the items in the suffix,
and prunes the suffix to those that are frequent for that prefix. A candidate itemset is therefore counted only if two
of its subsets are frequent, and counting uses partial aggregation, so popular items do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup
from halfstar.operators.skew import shuffle_partitions
from halfstar.operators.stacking import union_all
from halfstar.sources.scratch import (
    materialize,
    scratch_scope,
    make_iteration_materializer,
)

# A long basket is split into pages across tasks, and each page generates this many prefix extensions.
PREFIXES_PER_PAGE = 128


def frequent_itemsets(
    pairs: DataFrame, min_support: int, heads_per_page: int = PREFIXES_PER_PAGE
) -> DataFrame:
    """Return every itemset shared by at least `min_support` users, as ascending `items` with the support count `n`.

    `pairs` must be a materialized table of distinct `user_id` and `item_id` pairs.
    """
    spark = pairs.sparkSession

    def count_frequent(candidates: DataFrame) -> DataFrame:
        return materialize(
            candidates.groupBy("prefix", "item_id")
            .agg(F.expr("count(*) AS n"))
            .filter(f"n >= {min_support}")
        )

    with scratch_scope(spark) as materialize_result:
        empty_prefix = F.expr("CAST(array() AS ARRAY<BIGINT>) AS prefix")
        materialize_pages = make_iteration_materializer(spark)
        levels = [count_frequent(pairs.select(empty_prefix, "item_id"))]
        baskets = lookup(
            pairs, levels[0].select("item_id"), "item_id", "semi", counts=levels[0]
        ).groupBy("user_id")
        suffixes = baskets.agg(
            empty_prefix, F.sort_array(F.collect_list("item_id")).alias("tail")
        )
        while not levels[-1].isEmpty():
            page_starts = F.expr(
                f"explode(sequence(1, size(tail) - 1, {heads_per_page})) AS first"
            )
            pages = suffixes.filter("size(tail) > 1").select("*", page_starts)
            materialized_pages = materialize_pages(
                pages.repartition(
                    shuffle_partitions(spark), "user_id", "prefix", "first"
                )
            )
            heads = materialized_pages.selectExpr(
                "*",
                f"posexplode(slice(tail, first, {heads_per_page})) AS (place, head)",
            )
            extended = heads.filter("first + place < size(tail)").selectExpr(
                "user_id",
                "array_append(prefix, head) AS prefix",
                "slice(tail, first + place + 1, size(tail)) AS tail",
            )
            levels.append(
                count_frequent(
                    extended.select("prefix", F.explode("tail").alias("item_id"))
                )
            )
            frequent_extensions = materialize(
                levels[-1]
                .groupBy("prefix")
                .agg(F.collect_list("item_id").alias("followers"))
            )
            matched = lookup(
                extended, frequent_extensions, "prefix", "inner", from_files=True
            )
            suffixes = matched.selectExpr(
                "user_id",
                "prefix",
                "sort_array(array_intersect(tail, followers)) AS tail",
            )
        return materialize_result(
            union_all(levels).selectExpr("array_append(prefix, item_id) AS items", "n")
        )
