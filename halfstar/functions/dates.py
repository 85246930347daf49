"""Date fields derived from Unix seconds. These avoid timestamp casts, so the session time zone has no effect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(column: str = "ts") -> Column:
    """Return the UTC date for a column of Unix seconds."""
    return F.expr(f"date_from_unix_date(int(floor({column} / {SECONDS_PER_DAY})))")


def utc_year(column: str = "ts") -> Column:
    """Return the UTC year for a column of Unix seconds. Values of up to ten digits span 317 years."""
    return F.year(utc_date(column))
