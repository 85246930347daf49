"""The four-effect model: prediction = mean + item + user + genre string + rating year.

Movies without genres form their own genre group, and ratings without a timestamp form their own year group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.defaults import PENALTY
from halfstar.functions.dates import utc_year
from halfstar.functions.numeric import double_lit
from halfstar.models.bias import BiasModel
from halfstar.operators.joins import lookup
from halfstar.operators.stacking import union_with_label
from halfstar.sources.scratch import materialize
from halfstar.sources.versions import Version

# The item and user effects that each basis subtracts before genres and years are fitted. The default,
# 'raw', subtracts the unregularized effects even though predictions add the regularized ones.
BASES = {"raw": ("item_raw", "user_raw"), "consistent": ("item_effect", "user_effect")}

# Formulas for a genre string's effect, given its residual sum. 'damped' divides by the group size twice,
# which shrinks the effect to almost zero; 'shrunk' is standard regularization.
GENRE_FORMS = {
    "plain": "genre_residual / genre_n",
    "damped": "genre_residual / genre_n / (genre_n + double({penalty}))",
    "shrunk": "genre_residual / (genre_n + double({penalty}))",
}


def genre_effect_sql(form: str, penalty: float | str) -> str:
    """Return the SQL expression for a genre form. `penalty` may be a number or a column name."""
    return GENRE_FORMS[form].format(penalty=penalty)


def aggregate_residual_cells(
    ratings: DataFrame, catalog: DataFrame, bias: BiasModel
) -> DataFrame:
    """Aggregate `n`, `total` and one residual sum per basis (named after the basis) by genre string and year.

    A single pass covers every basis and form. Individual ratings are joined only to the user table; item
    effects and genres are joined after aggregating to one row per movie and year.
    """
    residuals = [
        f"sum(total - n * (mean + {item}) - {user}) AS {basis}"
        for basis, (item, user) in BASES.items()
    ]
    return (
        bias.item_cells(ratings, catalog.select("item_id", "genres"), by_year=True)
        .groupBy("genres", "year")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(total) AS total"),
            *map(F.expr, residuals),
        )
    )


def aggregate_genre_residuals(cells: DataFrame, basis: str = "raw") -> DataFrame:
    """Aggregate `genre_n` and `genre_residual`, the inputs to `GENRE_FORMS`, by genre string."""
    return cells.groupBy("genres").agg(
        F.expr("sum(n) AS genre_n"), F.expr(f"sum({basis}) AS genre_residual")
    )


def fit_genre_effects(
    cells: DataFrame, basis: str = "raw", form: str = "plain", penalty: float = PENALTY
) -> DataFrame:
    """Compute `genre_n` and `genre_effect` for each genre string."""
    effect_sql = genre_effect_sql(form, penalty)
    return aggregate_genre_residuals(cells, basis).selectExpr(
        "genres", "genre_n", f"{effect_sql} AS genre_effect"
    )


def fit_year_effects(
    cells: DataFrame, basis: str = "raw", form: str = "plain", penalty: float = PENALTY
) -> DataFrame:
    """Compute `year_n`, `year_mean` (the unadjusted mean rating) and `year_effect` (net of genre effects) per year."""
    genre_window = Window.partitionBy("genres")
    genre_effect = genre_effect_sql(form, penalty)
    return (
        cells.withColumns(
            {
                "genre_n": F.sum("n").over(genre_window),
                "genre_residual": F.sum(basis).over(genre_window),
            }
        )
        .groupBy("year")
        .agg(
            F.expr("sum(n) AS year_n"),
            F.expr("sum(total) / sum(n) AS year_mean"),
            F.expr(f"sum({basis} - n * ({genre_effect})) / sum(n) AS year_effect"),
        )
    )


@dataclass(frozen=True)
class AdditiveModel:
    """An item and user bias model extended with genre and year effects."""

    bias: BiasModel
    genres: DataFrame
    years: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        catalog: DataFrame,
        bias: BiasModel,
        basis: str = "raw",
        form: str = "plain",
        genre_penalty: float | None = None,
    ) -> AdditiveModel:
        """Extend a bias model fitted on the same ratings, using one additional pass over them.

        Genre effects are materialized so that the broadcast decision uses their size rather than that of all cells.
        """
        model = cls.from_cells(
            materialize(aggregate_residual_cells(ratings, catalog, bias)),
            bias,
            basis,
            form,
            genre_penalty,
        )
        return cls(bias, materialize(model.genres), model.years)

    @classmethod
    def from_cells(
        cls,
        cells: DataFrame,
        bias: BiasModel,
        basis: str,
        form: str,
        genre_penalty: float | None,
    ) -> AdditiveModel:
        """Build a model from materialized `aggregate_residual_cells` output. `genre_penalty` falls back to `bias.penalty`."""
        params = (basis, form, bias.penalty if genre_penalty is None else genre_penalty)
        return cls(
            bias, fit_genre_effects(cells, *params), fit_year_effects(cells, *params)
        )

    def predict(self, df: DataFrame, catalog: DataFrame) -> DataFrame:
        """Join the four effects to rows with `user_id`, `item_id` and `ts`, counting missing effects in `n_missing`.

        `prediction` is null if any effect is missing; `fallback` treats missing effects as 0.
        """
        return self._finish(self.bias.predict(df, catalog.select("item_id", "genres")))

    def predict_warm(self, df: DataFrame, catalog: DataFrame) -> DataFrame:
        """Like `predict`, but drop rows with an unknown user or item. The year effect may still be missing."""
        return self._finish(
            self.bias.predict_warm(df, catalog.select("item_id", "genres"))
        )

    def _finish(self, df: DataFrame) -> DataFrame:
        df = lookup(
            df.drop("prediction"), self.genres, "genres", null_safe=True, costly=True
        )
        df = join_year_table(df, self.years)
        effect_cols = ("item_effect", "user_effect", "genre_effect", "year_effect")
        return df.selectExpr(
            "*",
            " + ".join(["mean", *effect_cols]) + " AS prediction",
            " + ".join(["mean", *(f"coalesce({effect}, 0)" for effect in effect_cols)])
            + " AS fallback",
            " + ".join(f"int({effect} IS NULL)" for effect in effect_cols)
            + " AS n_missing",
        )

    def values(self) -> DataFrame:
        """Return all model parameters in long format: `kind`, `member`, `n`, `effect` and the penalty `lam`."""
        effects_by_kind = {
            "mean": self.bias.overall().selectExpr(
                "string(NULL) AS member", "n", "mean AS effect"
            ),
            "item": self.bias.items.selectExpr(
                "string(item_id) AS member", "item_n AS n", "item_effect AS effect"
            ),
            "user": self.bias.users.selectExpr(
                "string(user_id) AS member", "user_n AS n", "user_effect AS effect"
            ),
            "genres": self.genres.selectExpr(
                "genres AS member", "genre_n AS n", "genre_effect AS effect"
            ),
            "year": self.years.selectExpr(
                "string(year) AS member", "year_n AS n", "year_effect AS effect"
            ),
        }
        return union_with_label("kind", effects_by_kind).withColumn(
            "lam", double_lit(self.bias.penalty)
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables to save for `load`: the mean and penalty, and the four effect tables."""
        return {
            **self.bias.tables(),
            "genre_effects": self.genres,
            "year_effects": self.years,
        }

    @classmethod
    def load(cls, version: Version) -> AdditiveModel:
        """Load a model from its saved `tables`."""
        return cls(
            BiasModel.load(version),
            version.read("genre_effects"),
            version.read("year_effects"),
        )


def join_year_table(df: DataFrame, years: DataFrame) -> DataFrame:
    """Left join `years` on the UTC year of `ts`, null-safe. With one row per `year`, it is small enough to broadcast."""
    broadcast_years = F.broadcast(years.withColumnRenamed("year", "_year"))
    return df.join(broadcast_years, utc_year().eqNullSafe(F.col("_year")), "left").drop(
        "_year"
    )
