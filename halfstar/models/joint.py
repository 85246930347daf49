"""Item and user effects fitted jointly rather than sequentially."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import PENALTY
from halfstar.models.bias import ItemTotals
from halfstar.operators.matrix import BlockedTable, RatingMatrix
from halfstar.operators.matrix_tiles import Rows
from halfstar.operators.stacking import union_with_label
from halfstar.sources.scratch import materialize, scratch_scope

TOLERANCE = 8e-4


def joint_least_squares(
    ratings: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Fit the item and user effects that jointly minimize the penalized squared error: `side`, `id`, `n`, `effect`.

    The optimal user effects have a closed form given the item effects, which leaves a linear system in the items
    alone. It is solved by preconditioned conjugate gradients, with two passes over the ratings per iteration,
    until every item's `gap` to its conditional optimum is below `tolerance` in absolute value. Alternating least
    squares would need hundreds of passes when one user has rated the same movie many times.
    """
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("penalty and tolerance must be positive")
    totals = ItemTotals.of(ratings)
    mean = totals.mean

    with scratch_scope(ratings.sparkSession) as keep:
        matrix = RatingMatrix(ratings.drop("ts"))

        def solve_effects(
            fixed_effects: DataFrame | BlockedTable,
            key: str,
            rating_weight: float,
            own: DataFrame | None = None,
        ) -> DataFrame:
            """Fit the `best` effect per key to the centered ratings times `rating_weight`, given `fixed_effects`."""

            def compute_terms(rows: Rows) -> list[np.ndarray]:
                return [
                    np.nan_to_num(
                        rating_weight * (rows["total"] - rows["n"] * mean)
                        - rows["n"] * rows["best"]
                    )
                ]

            sums = matrix.sums(
                key,
                fixed_effects,
                ["rest"],
                compute_terms,
                own=own,
                with_unmatched=True,
            )
            return sums.withColumn("best", F.expr(f"rest / (n + {penalty}D)")).drop(
                "rest"
            )

        def run_als_step(
            items: DataFrame, column: str, rating_weight: float
        ) -> DataFrame:
            """Solve for the user effects given the item effects in `column`, then add each item's `best` effect."""
            users = solve_effects(
                items.selectExpr("item_id", f"{column} AS best"),
                "user_id",
                rating_weight,
            )
            return materialize(
                solve_effects(
                    matrix.store(users.drop("n"), "user_id"),
                    "item_id",
                    rating_weight,
                    items.drop("n"),
                )
            )

        initial_effects = totals.effects(penalty).selectExpr(
            "item_id", "item_effect AS effect"
        )
        items = run_als_step(initial_effects, "effect", 1.0)
        items = items.selectExpr(
            "item_id",
            "n",
            "effect",
            "best - effect AS gap",
            "best - effect AS direction",
        )
        max_gap, squared_norm = _convergence_residuals(items, penalty)
        while max_gap >= tolerance:
            # A unit step along the search direction reduces each gap by `direction - best`.
            direction_response = run_als_step(items, "direction", 0.0)
            step_size = (
                squared_norm
                / direction_response.selectExpr(
                    f"sum((n + {penalty}D) * direction * (direction - best))"
                ).first()[0]
            )
            updates = {
                "effect": f"effect + {step_size}D * direction",
                "gap": f"gap - {step_size}D * (direction - best)",
            }
            items = direction_response.withColumns(
                {name: F.expr(expr) for name, expr in updates.items()}
            ).drop("best")
            prev_squared_norm, (max_gap, squared_norm) = (
                squared_norm,
                _convergence_residuals(items, penalty),
            )
            items = items.withColumn(
                "direction",
                F.expr(f"gap + {squared_norm / prev_squared_norm}D * direction"),
            )

        items = items.selectExpr("item_id", "n", "effect AS best")
        effects_by_side = {
            "item": items,
            "user": solve_effects(items.drop("n"), "user_id", 1.0),
        }
        return keep(
            union_with_label(
                "side",
                {
                    side: df.toDF("id", "n", "effect")
                    for side, df in effects_by_side.items()
                },
            )
        )


def _convergence_residuals(items: DataFrame, penalty: float) -> tuple[float, float]:
    """Return the maximum absolute gap and the sum of squared gaps weighted by the preconditioner."""
    return items.selectExpr(
        "coalesce(max(abs(gap)), 0)", f"sum((n + {penalty}D) * gap * gap)"
    ).first()
