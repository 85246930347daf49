"""Item and user bias model over all current ratings, updated incrementally from the rating feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.defaults import PENALTY
from halfstar.functions.numeric import double_lit
from halfstar.operators.joins import lookup
from halfstar.operators.stacking import union_with_label
from halfstar.operators.summaries import roll_up
from halfstar.plans.current import CURRENT_RATINGS, as_events, upsert_ratings
from halfstar.plans.ledger import UpsertTable, ChangeRecorder, SnapshotTable, SumTable
from halfstar.sources.scratch import materialize
from halfstar.streaming.job import KeyedTableJob

# Maximum deviation of a user effect from a full refit, in stars.
TOLERANCE = 0.01

# Anchors are quantized to multiples of 1 / _ANCHOR_STEPS so that their sums never accumulate rounding error.
_ANCHOR_STEPS = 2**20

# Each movie's raters are hashed into this many shards (the `lane` column) to spread hot keys across buckets.
# The movie's `lanes` column is a bitmask of the shards in use.
_NUM_USER_SHARDS = 64
_ALL_SHARDS_MASK = -1

_ITEMS = SnapshotTable(
    "items",
    "item_id BIGINT, n BIGINT, total DOUBLE, anchor DOUBLE, mu DOUBLE, effect DOUBLE, lanes BIGINT",
    ["item_id"],
)
_USERS = UpsertTable(
    "users",
    "user_id BIGINT, n BIGINT, residual DOUBLE, effect DOUBLE, revision BIGINT",
    ["user_id"],
    order="revision DESC",
    bucket_by=["user_id"],
)
_RATERS = SumTable(
    "raters",
    "item_id BIGINT, lane INT, user_id BIGINT, n BIGINT",
    ["item_id", "lane", "user_id"],
    bucket_by=["item_id", "lane"],
)


class LiveModel(KeyedTableJob):
    """Maintains the global mean and item and user effects over the current rating of each user-item pair.

    Consumes the raw feed. Any event shifts the global mean, and therefore every movie's baseline (mean plus
    item effect) and every user effect. To limit the work per micro-batch, user effects are fitted against each
    movie's `anchor`, an earlier snapshot of its baseline. The anchor is reset, and the residuals of the movie's
    raters corrected, only when the baseline drifts by more than `tolerance`. A user effect averages over the
    user's movies, so its error is also bounded by `tolerance`. The global mean and item effects are exact.
    """

    tables = (CURRENT_RATINGS, _ITEMS, _USERS, _RATERS)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        penalty: float = PENALTY,
        tolerance: float = TOLERANCE,
    ) -> None:
        super().__init__(spark, folder)
        self.penalty = penalty
        self.tolerance = tolerance

    def add_history(self, ratings: DataFrame) -> None:
        """Bootstrap the model from ratings that predate the feed. Does nothing once a batch has been committed."""
        if self.ledger.last_notes() is None:
            with self.ledger.batch(expected_rows=ratings.count()) as record:
                self.apply(as_events(ratings), record)

    def apply(self, batch: DataFrame, record: ChangeRecorder) -> None:
        changes = upsert_ratings(self.ledger, record, batch)
        changes = changes.withColumn(
            "lane", F.expr(f"pmod(hash(user_id), {_NUM_USER_SHARDS})")
        )
        items = materialize(self._refitted_items(changes))
        record(_ITEMS, items)
        record(_RATERS, changes, few_per_key=True)

        changes_with_anchor = lookup(
            changes, items.select("item_id", "anchor"), "item_id", from_files=True
        )
        deltas = changes_with_anchor.selectExpr(
            "user_id", "n", "n * (rating - anchor) AS residual"
        )
        deltas = deltas.unionByName(self._corrections(items.filter("shift != 0")))
        deltas = materialize(
            deltas.groupBy("user_id").agg(
                F.sum("n").alias("n"), F.sum("residual").alias("residual")
            )
        )
        users = deltas.unionByName(
            self.ledger.read_matching(_USERS, deltas), allowMissingColumns=True
        )
        updated_users = users.groupBy("user_id").agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(residual) AS residual"),
            F.expr(f"sum(residual) / (sum(n) + {self.penalty}D) AS effect"),
            F.expr("coalesce(max(revision), 0) + 1 AS revision"),
        )
        record(_USERS, updated_users)

    def result(self) -> DataFrame:
        """Return the current rating count `n`, global mean `mu` and `effect` for each item and user (`side`, `id`)."""
        tables = self.ledger.read_together(_ITEMS, _USERS)
        items, users = (df.withColumnRenamed(df.columns[0], "id") for df in tables)
        users = users.withColumn("mu", items.agg(F.max("mu")).scalar())
        columns = ("id", "n", "mu", "effect")
        return union_with_label(
            "side", {"item": items.select(*columns), "user": users.select(*columns)}
        )

    def _refitted_items(self, changes: DataFrame) -> DataFrame:
        """Return the updated item table, with the change in each anchor as `shift`."""
        deltas = changes.selectExpr(
            "item_id", "n", "n * rating AS total", "shiftleft(1L, lane) AS lanes"
        )
        # A model stored without the `lanes` bitmask may have raters in any shard.
        stored_items = self.ledger.read(_ITEMS).fillna(_ALL_SHARDS_MASK, "lanes")
        combined_df = stored_items.unionByName(deltas, allowMissingColumns=True)
        agg_exprs = (
            "sum(n) AS n",
            "sum(total) AS total",
            "max(anchor) AS old_anchor",
            "bit_or(lanes) AS lanes",
        )
        within_tolerance = f"abs(mu + effect - old_anchor) <= {self.tolerance}D"
        new_anchor = f"rint((mu + effect) * {_ANCHOR_STEPS}) / {_ANCHOR_STEPS}"
        return (
            combined_df.groupBy("item_id")
            .agg(*map(F.expr, agg_exprs))
            .withColumn("mu", double_lit(roll_up(combined_df).first().mean_rating))
            .withColumn("effect", F.expr(f"(total - n * mu) / (n + {self.penalty}D)"))
            .withColumn(
                "anchor", F.expr(f"if({within_tolerance}, old_anchor, {new_anchor})")
            )
            .withColumn("shift", F.expr("anchor - old_anchor"))
        )

    def _corrections(self, drifted_items: DataFrame) -> DataFrame:
        """Return residual corrections for users who rated a re-anchored movie before this batch."""
        active_shards = f"filter(sequence(0, {_NUM_USER_SHARDS - 1}), lane -> getbit(lanes, lane) = 1)"
        raters = self.ledger.read_joined(
            _RATERS,
            drifted_items.selectExpr(
                "item_id", f"explode({active_shards}) AS lane", "shift"
            ),
        )
        return raters.selectExpr("user_id", "-shift * n AS residual").withColumn(
            "n", F.lit(0)
        )
