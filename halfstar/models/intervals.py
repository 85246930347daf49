"""Prediction intervals for the bias model, using split conformal prediction within bands of training support.

Users and movies with many ratings should get narrower intervals than those with few. Held-out errors are therefore
grouped by the number of digits in the user's and the movie's rating counts, and each group is calibrated separately.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.models.bias import BiasModel
from halfstar.operators.ordering import running_totals
from halfstar.operators.stacking import union_with_label
from halfstar.sources.scratch import materialize, scratch_scope
from halfstar.sources.versions import Version

COVERAGE_PERCENT = 90
BAND_COLUMNS = ["user_band", "item_band"]

# Floating-point tolerance: an error that exceeds its margin by at most this much still counts as covered.
_EPSILON = 1e-9


@dataclass(frozen=True)
class IntervalModel:
    """A bias model and a `margin` per pair of bands with enough held-out rows. Null bands mark the global margin.

    A count has at most 19 digits, so there are never more than 401 margins.
    """

    bias: BiasModel
    margins: DataFrame

    @classmethod
    def calibrate(
        cls, bias: BiasModel, held_out: DataFrame, percent: int = COVERAGE_PERCENT
    ) -> IntervalModel:
        """Set each margin to the absolute error of rank ceil((m + 1) * percent / 100) among its bands' m rows.

        Exact ranks are computed from running totals, so no band has to fit in a single task.
        """
        errors = _predict_with_bands(bias, held_out).select(
            *BAND_COLUMNS, F.expr("abs(rating - prediction) AS error")
        )
        stacked = errors.selectExpr(
            f"stack(2, {', '.join(BAND_COLUMNS)}, NULL, NULL) AS ({', '.join(BAND_COLUMNS)})",
            "error",
        )
        with scratch_scope(held_out.sparkSession) as keep:
            error_counts = materialize(
                stacked.groupBy(*BAND_COLUMNS, "error").agg(F.expr("count(*) AS n"))
            )
            band_sizes = error_counts.groupBy(
                F.struct(*BAND_COLUMNS).alias("bands")
            ).agg(F.sum("n").alias("m"))
            eligible_bands = F.broadcast(
                band_sizes.filter(F.col("m") >= math.ceil(percent / (100 - percent)))
            )
            ranked = running_totals(
                error_counts, ["error"], {"rank": "n"}, by=BAND_COLUMNS
            ).withColumn("bands", F.struct(*BAND_COLUMNS))
            upper_tail = ranked.join(eligible_bands, "bands").filter(
                f"100 * rank >= {percent} * (m + 1)"
            )
            return cls(
                bias,
                keep(
                    upper_tail.groupBy(*BAND_COLUMNS, "m").agg(
                        F.min("error").alias("margin")
                    )
                ),
            )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add both bands, the `prediction` and its `margin` to rows with any `user_id` and `item_id`, known or not.

        Bands without their own margin fall back to the global margin, or to null if there were too few rows overall.
        """
        global_margin = (
            self.margins.filter("user_band IS NULL").agg(F.max("margin")).scalar()
        )
        joined = _predict_with_bands(self.bias, df).join(
            F.broadcast(self.margins.drop("m")), BAND_COLUMNS, "left"
        )
        return joined.select(
            *df.columns,
            *BAND_COLUMNS,
            "prediction",
            F.coalesce("margin", global_margin).alias("margin"),
        )

    def validate(self, ratings: DataFrame) -> DataFrame:
        """Run `predict` and add a `covered` flag for whether each rating falls within its interval."""
        return self.predict(ratings).withColumn(
            "covered", F.expr(f"abs(rating - prediction) <= margin + {_EPSILON}D")
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables to persist so that `load` can restore the model."""
        return {**self.bias.tables(), "margins": self.margins}

    @classmethod
    def load(cls, version: Version) -> IntervalModel:
        """Restore a model from its stored `tables`."""
        return cls(BiasModel.load(version), version.read("margins"))


def interval_coverage(validated: DataFrame) -> DataFrame:
    """Compute the row count `n` and the empirical coverage `covered_share`, per pair of bands and `overall`."""
    metrics = F.expr("count(*) AS n"), F.expr("avg(int(covered)) AS covered_share")
    overall = validated.agg(*metrics).withColumns(
        dict.fromkeys(BAND_COLUMNS, F.lit(None).cast("int"))
    )
    return union_with_label(
        "overall",
        {False: validated.groupBy(*BAND_COLUMNS).agg(*metrics), True: overall},
    )


def _predict_with_bands(bias: BiasModel, df: DataFrame) -> DataFrame:
    band_exprs = {
        f"{side}_band": F.expr(f"coalesce(length(string({side}_n)), 0)")
        for side in ("user", "item")
    }
    return bias.predict(df).withColumns(band_exprs)
