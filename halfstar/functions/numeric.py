"""Error metrics, bucketing and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPARISON_DECIMALS = 9
DISPLAY_DECIMALS = 4


def rmse(error: str) -> Column:
    """Return an aggregate that computes the root mean square of the SQL expression `error`.

    The result is null if any error is null, so missing predictions cannot improve a model's score.
    """
    return F.expr(
        f"CASE WHEN count({error}) = count(*) THEN sqrt(avg(({error}) * ({error}))) END"
    )


def shifted_sum_of_squares_sql(n: str, total: str, sum_squares: str, shift: str) -> str:
    """Return SQL for the sum of (e - shift)^2 over `n` values e, given their sum `total` and `sum_squares`.

    This allows a group to be aggregated once and then scored under any effect that is constant within the group.
    """
    return (
        f"greatest({sum_squares} - 2 * {shift} * {total} + {n} * {shift} * {shift}, 0)"
    )


def log2_bucket(count: str) -> Column:
    """Return floor(log2(count)), computed from the bit length to avoid floating-point error."""
    return F.expr(f"length(bin({count})) - 1")


def round_for_comparison(value: Column | str) -> Column:
    """Round off floating-point error caused by summation order, so that equal scores tie when sorted."""
    return F.round(value, COMPARISON_DECIMALS)


def round_for_display(score: Column | str) -> Column:
    """Round a score to four decimals for reports, using half-even rounding."""
    return F.bround(score, DISPLAY_DECIMALS)


def double_lit(value: float | None) -> Column:
    """Return a double literal, or a null of type double if the value is None."""
    return F.lit(value).cast("double")
