"""A linear blend of the bias and factor models, with weights learned on held-out ratings."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from halfstar.concurrency import run_concurrently
from halfstar.models.bias import BiasModel, ItemTotals
from halfstar.models.factors import FactorModel, build_pair_matrix
from halfstar.models.linear import LinearFit, fit_ridge
from halfstar.sources.scratch import materialize

PARTS = ("baseline", "factor_prediction")


@dataclass(frozen=True)
class BlendedModel:
    """A bias model and a factor model fitted on the same ratings."""

    bias: BiasModel
    factors: FactorModel

    @classmethod
    def fit(cls, ratings: DataFrame) -> BlendedModel:
        """Fit both models on valid ratings."""
        matrix = build_pair_matrix(ratings)
        totals = ItemTotals.of(ratings, matrix)
        fit_tasks = (
            partial(model_cls.fit, ratings, totals=totals, matrix=matrix)
            for model_cls in (BiasModel, FactorModel)
        )
        return cls(*run_concurrently(ratings.sparkSession, *fit_tasks))

    def predict_warm(self, df: DataFrame) -> DataFrame:
        """Return the rows with a known user and item, adding each model's prediction: `baseline` and `factor_prediction`."""
        item_factors, user_factors = map(self.factors.named_weights, ("item", "user"))
        return (
            self.bias.predict(materialize(df), item_factors, user_tables=[user_factors])
            .withColumn("factor_prediction", self.factors.prediction())
            .filter(
                "item_n IS NOT NULL AND user_n IS NOT NULL AND item_w0 IS NOT NULL AND user_w0 IS NOT NULL"
            )
            .selectExpr(*df.columns, "prediction AS baseline", "factor_prediction")
        )


def fit_blend(scored_pairs: DataFrame) -> LinearFit:
    """Fit the blend by least squares, regressing `mean_rating` on both predictions, weighted by the rating count `n`.

    Falls back to a simple average if there are no pairs to train on.
    """
    fit = fit_ridge(
        scored_pairs.selectExpr("mean_rating AS label", "double(n) AS weight", *PARTS),
        PARTS,
        penalty=0.0,
    )
    return fit or LinearFit(0.0, dict.fromkeys(PARTS, 1 / len(PARTS)))
