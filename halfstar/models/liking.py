"""Logistic regression on item and user effects that predicts the probability that a user likes a movie."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.models.bias import BiasModel
from halfstar.models.linear import LinearFit
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import USER_ITEM_KEY

LIKE_THRESHOLD = 4.0

_FEATURES = ["item_effect", "user_effect"]
_MAX_LOG_ODDS = 12


@dataclass(frozen=True)
class LikeClassifier:
    """A bias model, and the log odds of a like as a linear function of its item and user effects."""

    bias: BiasModel
    log_odds: LinearFit

    @classmethod
    def fit(
        cls, ratings: DataFrame, bias: BiasModel, like_threshold: float = LIKE_THRESHOLD
    ) -> LikeClassifier:
        """Fit on the same ratings that `bias` was fitted on. A user-item pair with several ratings counts once."""
        examples = materialize(_build_training_examples(ratings, bias, like_threshold))
        label_weights = dict(examples.groupBy("label").sum("weight").collect())
        positive_weight = label_weights.get(1, 0.0)
        negative_weight = label_weights.get(0, 0.0)
        if not (positive_weight and negative_weight):
            return cls(
                bias, LinearFit(math.log((positive_weight + 1) / (negative_weight + 1)))
            )
        regression = LogisticRegression(
            weightCol="weight", regParam=1 / (positive_weight + negative_weight)
        )
        model = regression.fit(
            VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
                examples
            )
        )
        return cls(
            bias,
            LinearFit(
                model.intercept,
                dict(zip(_FEATURES, model.coefficients.toArray().tolist())),
            ),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Predict `p_liked`, strictly between 0 and 1, for each distinct pair of a known user and a known item."""
        log_odds = f"least(greatest({self.log_odds.formula()}, -{_MAX_LOG_ODDS}), {_MAX_LOG_ODDS})"
        features = self.bias.predict_warm(df.select(*USER_ITEM_KEY))
        return features.groupBy(*USER_ITEM_KEY).agg(
            F.expr(f"max(1 / (1 + exp(-{log_odds}))) AS p_liked")
        )


def _build_training_examples(
    ratings: DataFrame, bias: BiasModel, like_threshold: float
) -> DataFrame:
    """Build training examples with a `label` and a `weight`.

    Each pair's own ratings are excluded from its item and user effects (leave-one-out). Otherwise the label
    would leak into the features and the model would be overconfident on new pairs.
    """
    pairs = ratings.groupBy(*USER_ITEM_KEY).agg(
        F.expr("count(*) AS n"),
        F.expr("sum(rating) AS total"),
        F.expr(f"avg(int(rating >= {like_threshold})) AS liked"),
    )

    def leave_one_out_sql(side: str, pair_contribution: str) -> str:
        divisor = f"({side}_n + {bias.penalty}D)"
        return f"coalesce(try_divide({side}_effect * {divisor} - ({pair_contribution}), {divisor} - n), 0) AS {side}_effect"

    return (
        bias.predict_warm(materialize(pairs))
        .selectExpr(
            leave_one_out_sql("item", "total - n * mean"),
            leave_one_out_sql("user", "total - n * (mean + item_effect)"),
            "liked",
        )
        .selectExpr(*_FEATURES, "stack(2, 1D, liked, 0D, 1 - liked) AS (label, weight)")
        .filter("weight > 0")
    )
