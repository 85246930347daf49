"""Resampling of corpus sources to target weights using systematic sampling (Madow, 1949).

Within each source, the cumulative sum of expected copies, shifted by a random offset, assigns each document an
interval. A document is emitted once per integer in its interval, so its copy count is the floor or ceiling of its
expected value and adjacent rounding errors cancel. Documents are ordered by size, which keeps each source's
sampled size within one document of its target.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.tables import (
    WORD_PATTERN,
    temp_column_name,
    sanitize_text,
    row_struct,
)
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import running_totals
from halfstar.sources.scratch import materialize, scratch_scope
from halfstar.sources.tables import create_small_table

MAX_EPOCHS = 2.0

# Fixed-point scale for expected copies. Summing integers makes the result independent of partitioning.
_STEPS_PER_COPY = 10**12

# By default, to_json truncates timestamps to milliseconds and uses the session time zone, so distinct rows could collide.
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": _TIMESTAMP_FORMAT,
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class CorpusMix:
    """A corpus with its per-source targets and per-row sampling results.

    `targets` has one row per `source`, with its `weight`, row count `n`, `source_size` and `target` size. `draws`
    has each input row's id, `source`, `size`, `source_size`, `target`, number of `copies` and row `digest`.
    """

    docs: DataFrame
    targets: DataFrame
    draws: DataFrame

    @classmethod
    def draw(
        cls,
        docs: DataFrame,
        weights: Mapping[str | None, float] | DataFrame,
        scale: float = 1.0,
        max_epochs: float = MAX_EPOCHS,
        id_col: str = "doc_id",
        source_col: str = "source",
        size: Column | None = None,
        seed: int = 0,
    ) -> CorpusMix:
        """Allocate `scale` times the corpus size across sources by `weights`, and sample each row's copy count.

        Each source's target is capped at `max_epochs` times its size. The excess is redistributed by weight, so
        the mix is undersized only if all sources reach their cap. `size` is the row size expression and defaults
        to the word count of `text`; pass a token count if available. `weights` may also be a DataFrame with
        `source` and `weight` columns.

        A null source is treated as a regular source. Sources with no positive weight or zero size contribute no
        rows. Null and negative sizes count as 0. Every row gets its own sampling interval, including duplicates
        and rows with null ids, and ties in size are broken by a seeded row hash. The result is deterministic for
        the same rows and seed, and empty input yields an empty mix. Text is never shuffled, regardless of length.
        """
        size = (
            F.regexp_count(sanitize_text("text"), F.lit(WORD_PATTERN))
            if size is None
            else size
        )
        if isinstance(weights, Mapping):
            weights = create_small_table(
                docs.sparkSession, weights.items(), "source STRING, weight DOUBLE"
            )
        doc_sizes_df = docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).cast("string").alias("source"),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
            _row_digest(docs).alias("digest"),
        )
        with scratch_scope(docs.sparkSession) as retain:
            rows_df = materialize(doc_sizes_df)
            targets_df = retain(
                _allocate_targets(
                    _join_source_weights(rows_df, weights), scale, max_epochs
                )
            )
            joined_df = lookup(
                rows_df,
                targets_df.drop("weight", "n"),
                "source",
                null_safe=True,
                counts=targets_df,
                from_files=True,
            )
            draws_df = retain(_systematic_sample(joined_df, max_epochs, seed))
        return cls(docs, targets_df, draws_df.withColumnRenamed("id", id_col))

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy and a 0-based `copy` column.

        Any existing `copy` column is overwritten. Texts are shuffled once, before the copies are exploded.
        """
        key_col = temp_column_name()
        copies_col = temp_column_name()
        distinct_df = self.docs.withColumn(
            key_col, _row_digest(self.docs)
        ).dropDuplicates([key_col])
        sampled_df = (
            self.draws.filter("copies > 0")
            .select("digest", "copies")
            .toDF(key_col, copies_col)
        )
        joined_df = lookup(sampled_df, distinct_df, key_col, "inner", from_files=True)
        return joined_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.col(copies_col) - 1))
        ).drop(key_col, copies_col)


def _row_digest(docs: DataFrame) -> Column:
    return F.unhex(F.sha2(F.to_json(row_struct(docs), _JSON_TIMESTAMP_OPTIONS), 256))


def _join_source_weights(rows_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    source_sizes_df = rows_df.groupBy("source").agg(
        F.expr("count(*) AS n"), F.expr("sum(size) AS source_size")
    )
    source_weights_df = weights_df.groupBy(F.expr("string(source) AS named")).agg(
        F.expr("nanvl(double(sum(weight)), 0) AS weight")
    )
    joined_df = source_sizes_df.join(
        source_weights_df, F.expr("source <=> named"), "left"
    )
    return materialize(
        joined_df.selectExpr(
            "source", "greatest(weight, 0) AS weight", "n", "source_size"
        )
    )


def _allocate_targets(
    sources_df: DataFrame, scale: float, max_epochs: float
) -> DataFrame:
    """Add each source's `target` by water-filling: the lesser of its cap and a common level times its weight.

    Sources reach their caps in ascending order of cap / weight. Assuming that exactly a given prefix of that order
    is capped yields a lower bound on the level, which is exact for the correct prefix. The level is therefore the
    maximum over all prefixes.
    """
    cap_sql = f"({max_epochs!r}D * source_size)"
    total_size, total_weight = sources_df.selectExpr(
        "coalesce(sum(source_size), 0)", "sum(weight)"
    ).first()
    # Accumulate from the last source to reach its cap, to avoid catastrophic cancellation with small weights.
    uncapped_totals = {"open_weight": "weight", "open_size": "source_size"}
    cumulative_df = running_totals(
        sources_df.filter("weight > 0"),
        [F.expr("-source_size / weight"), "source"],
        uncapped_totals,
    )
    eligible_size = sources_df.filter("weight > 0").agg(F.sum("source_size")).scalar()
    candidate_level = (
        F.lit(scale * total_size) - max_epochs * (eligible_size - F.col("open_size"))
    ) / F.col("open_weight")
    level = (
        cumulative_df.select(candidate_level.alias("level"))
        .agg(F.max("level"))
        .first()[0]
        if total_weight
        else 0.0
    )
    return sources_df.withColumn(
        "target", F.least(F.expr(cap_sql), level * F.col("weight"))
    )


def _systematic_sample(rows_df: DataFrame, max_epochs: float, seed: int) -> DataFrame:
    """Compute `copies` as the number of integers in each row's interval of its source's cumulative expected copies."""
    rate_sql = f"least(coalesce(try_divide(target, source_size), 0), {max_epochs!r}D)"
    expected_df = rows_df.withColumn(
        "expected", F.expr(f"CAST({rate_sql} * {_STEPS_PER_COPY} AS DECIMAL(20, 0))")
    )
    sort_keys = ["size", F.xxhash64(F.lit(seed), "digest"), "digest"]
    cumulative_df = running_totals(
        expected_df, sort_keys, {"reach": "expected"}, by=["source"]
    )
    end_sql = f"reach + pmod(xxhash64({seed}, source), {_STEPS_PER_COPY})"
    copies_sql = f"({end_sql}) DIV {_STEPS_PER_COPY} - ({end_sql} - expected) DIV {_STEPS_PER_COPY}"
    return cumulative_df.selectExpr(
        "id",
        "source",
        "size",
        "source_size",
        "target",
        f"{copies_sql} AS copies",
        "digest",
    )
