"""Validation and clipping for the star-rating scale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid ratings, in half-star increments.
VALID_RATINGS = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)


def is_valid_rating(column: str = "rating") -> Column:
    """Check whether a rating is in `VALID_RATINGS`. Evaluates to null for null and false for NaN."""
    return F.expr(f"{column} IN {VALID_RATINGS}")


def clip_to_scale(column: str) -> Column:
    """Clip a prediction to the rating range, preserving nulls."""
    value = F.col(column)
    min_rating = VALID_RATINGS[0]
    max_rating = VALID_RATINGS[-1]
    return (
        F.when(value < min_rating, min_rating)
        .when(value > max_rating, max_rating)
        .otherwise(value)
    )
