"""Linear models over effects, genres and other models' predictions, fitted with MLlib."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import PENALTY
from halfstar.functions.numeric import double_lit
from halfstar.functions.stars import VALID_RATINGS, clip_to_scale
from halfstar.functions.text import extract_release_year, split_genres
from halfstar.models.bias import BiasModel, ItemTotals
from halfstar.operators.enrich import genre_lists
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import create_small_table

_GENRE_TAGS = (
    "transform(coalesce(genre_list, array()), genre -> concat('genre:', genre))"
)


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model: the intercept and one coefficient per numeric column and per tag."""

    intercept: float
    columns: dict[str, float] = field(default_factory=dict)
    tags: dict[str, float] = field(default_factory=dict)

    def formula(self) -> str:
        """Return the intercept and the numeric terms as a SQL expression."""
        return " + ".join(
            [
                f"{self.intercept}D",
                *(f"{coef}D * {name}" for name, coef in self.columns.items()),
            ]
        )


def fit_ridge(
    df: DataFrame, feature_cols: Sequence[str], penalty: float
) -> LinearFit | None:
    """Fit a weighted ridge regression, or return None if `df` is empty.

    Minimizes the weighted squared error plus `penalty` times the squared coefficients. The intercept is not
    penalized. `df` has `label`, `weight`, the numeric `feature_cols` and optionally `tags`, an array of distinct
    names that are encoded as binary features.
    """
    df = materialize(df)
    total_weight, mean, mean_square = df.selectExpr(
        "sum(weight)",
        "sum(weight * label) / sum(weight)",
        "sum(weight * label * label) / sum(weight)",
    ).first()
    if total_weight is None:
        return None
    tags = []
    if "tags" in df.columns:
        tags = sorted(
            tag for (tag,) in df.select(F.explode("tags")).distinct().collect()
        )
    label_std = max(mean_square - mean**2, 0.0) ** 0.5
    if label_std < 1e-6 or not (feature_cols or tags):
        return LinearFit(
            mean, dict.fromkeys(feature_cols, 0.0), dict.fromkeys(tags, 0.0)
        )

    encoders = (
        [CountVectorizerModel.from_vocabulary(tags, "tags", "flags")] if tags else []
    )
    assembler = VectorAssembler(
        inputCols=[*feature_cols, *(["flags"] if tags else [])], outputCol="features"
    )
    # MLlib averages the loss over the total weight and divides its penalty by the label's standard deviation.
    regression = LinearRegression(
        weightCol="weight",
        regParam=penalty * label_std / total_weight,
        standardization=False,
        tol=1e-12,
        maxIter=1000,
    )
    model = regression.fit(PipelineModel([*encoders, assembler]).transform(df))
    coefs = model.coefficients.toArray().tolist()
    return LinearFit(
        model.intercept,
        dict(zip(feature_cols, coefs)),
        dict(zip(tags, coefs[len(feature_cols) :])),
    )


def genre_regression(
    model: BiasModel, ratings: DataFrame, catalog: DataFrame, penalty: float = PENALTY
) -> DataFrame:
    """Regress the rating on the item effect, user effect and individual genres; return `term` and `coefficient`.

    Only the user effect varies within a movie's ratings. Two weighted points, one standard deviation either side
    of the mean, give the same normal equations as the full data, so the fit needs only two rows per movie.
    """
    item_stats = (
        lookup(
            ratings, model.users.select("user_id", "user_effect"), "user_id", "inner"
        )
        .groupBy("item_id")
        .agg(
            F.expr("avg(rating) AS mean_rating"),
            F.expr("avg(user_effect) AS mean_user"),
            F.expr("stddev_pop(user_effect) AS spread"),
            F.expr("covar_pop(user_effect, rating) AS covariance"),
        )
        .join(model.items, "item_id")
        .join(genre_lists(catalog), "item_id", "left")
    )
    points = item_stats.selectExpr("*", "explode(array(-1, 1)) AS side").selectExpr(
        "mean_rating + side * if(spread > 1e-12D, covariance / spread, 0) AS label",
        "item_n / 2 AS weight",
        "item_effect AS item",
        "mean_user + side * spread AS user",
        f"{_GENRE_TAGS} AS tags",
    )
    fit = fit_ridge(points, ["item", "user"], penalty) or LinearFit(
        0.0, {"item": 0.0, "user": 0.0}
    )
    terms = {"intercept": fit.intercept, **fit.columns, **fit.tags}
    return create_small_table(
        ratings.sparkSession, terms.items(), "term STRING, coefficient DOUBLE"
    )


def predict_unrated_items(
    totals: ItemTotals, catalog: DataFrame, penalty: float = PENALTY
) -> DataFrame:
    """Predict the `expected_rating` of each unrated movie from its genres and release decade.

    The model is trained on rated movies. Each one's weight grows with its rating count but stays below 1, so
    popular movies do not dominate the fit.
    """
    decade = F.concat(
        F.lit("decade:"),
        F.coalesce(
            F.floor(extract_release_year() / 10).cast("string"), F.lit("unknown")
        ),
    )
    item_tags = catalog.withColumn("genre_list", split_genres()).select(
        "item_id", F.array_append(F.expr(_GENRE_TAGS), decade).alias("tags")
    )
    rated = item_tags.join(totals.summary, "item_id")
    fit = fit_ridge(
        rated.selectExpr(
            "total / n AS label", f"n / (n + {penalty}D) AS weight", "tags"
        ),
        [],
        penalty,
    )
    fit = fit or LinearFit(totals.mean or (VALID_RATINGS[0] + VALID_RATINGS[-1]) / 2)

    # Decimal sums are exact, so movies with the same tags get identical predictions.
    coefficients = create_small_table(
        catalog.sparkSession, fit.tags.items(), "tag STRING, coefficient DOUBLE"
    )
    unrated = item_tags.join(totals.summary, "item_id", "anti").select(
        "item_id", F.explode("tags").alias("tag")
    )
    score = F.expr(
        "double(coalesce(sum(cast(coefficient AS DECIMAL(18, 12))), 0))"
    ) + double_lit(fit.intercept)
    predictions = (
        lookup(unrated, coefficients, "tag", costly=True)
        .groupBy("item_id")
        .agg(score.alias("prediction"))
    )
    return predictions.select(
        "item_id", clip_to_scale("prediction").alias("expected_rating")
    )
