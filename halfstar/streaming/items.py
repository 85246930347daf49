"""Streaming per-movie aggregates: current item effects and seven-day trending rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import TOP_N, PENALTY
from halfstar.functions.dates import SECONDS_PER_DAY
from halfstar.operators.ordering import top_per_group
from halfstar.operators.summaries import roll_up, summarize
from halfstar.plans.current import CURRENT_RATINGS, upsert_ratings
from halfstar.plans.events import SEEN_EVENTS
from halfstar.plans.ledger import (
    UpsertTable,
    ChangeRecorder,
    SumTable,
    day_number,
    distinct_days,
)
from halfstar.streaming.job import DeduplicatedEventJob, KeyedTableJob

WINDOW_DAYS = 7

_ITEM_TOTALS = SumTable(
    "item_totals", "item_id BIGINT, n BIGINT, total DOUBLE", ["item_id"]
)
_DAY_TOTALS = SumTable(
    "day_totals",
    "midnight BIGINT, item_id BIGINT, n BIGINT, total DOUBLE",
    ["midnight", "item_id"],
    by_day_of="midnight",
)

# Counts only increase, so the new row for a rank always sorts ahead of the row it replaces.
_TRENDING_RANKINGS = UpsertTable(
    "charts",
    "last_day DATE, rank INT, item_id BIGINT, n BIGINT, mean_rating DOUBLE",
    ["last_day", "rank"],
    order="n DESC, item_id",
)


class LiveItemEffects(KeyedTableJob):
    """Maintains regularized item effects over the current rating of each user-item pair. Consumes the raw feed.

    When an event replaces a rating, the old rating is subtracted from the movie's total.
    """

    tables = (CURRENT_RATINGS, _ITEM_TOTALS)

    def apply(self, batch: DataFrame, record: ChangeRecorder) -> None:
        changes = upsert_ratings(self.ledger, record, batch)
        record(_ITEM_TOTALS, changes.selectExpr("item_id", "n", "n * rating AS total"))

    def result(self, penalty: float = PENALTY) -> DataFrame:
        """Return each movie's `n`, `mean_rating` and `effect` relative to the global mean of current ratings."""
        totals = self.ledger.read(_ITEM_TOTALS)
        return totals.withColumn(
            "mean", roll_up(totals).select("mean_rating").scalar()
        ).selectExpr(
            "item_id",
            "n",
            "total / n AS mean_rating",
            f"(total - n * mean) / (n + {penalty}D) AS effect",
        )


class TrendingItems(DeduplicatedEventJob):
    """Ranks the most-rated movies in each sliding window of seven UTC days.

    Totals are stored per day rather than per window, and each micro-batch re-ranks only the windows it affects.
    """

    tables = (SEEN_EVENTS, _DAY_TOTALS, _TRENDING_RANKINGS)

    def add(self, events: DataFrame, record: ChangeRecorder) -> None:
        window_end_days = {
            day + offset
            for day in distinct_days(events)
            for offset in range(WINDOW_DAYS)
        }
        if not window_end_days:
            return
        day_start = F.expr(f"ts - pmod(ts, {SECONDS_PER_DAY}) AS midnight")
        batch_totals = summarize(events, day_start, "item_id").drop("mean_rating")
        record(_DAY_TOTALS, batch_totals)
        days_to_read = {
            end_day - offset
            for end_day in window_end_days
            for offset in range(WINDOW_DAYS)
        }
        day = day_number("midnight")
        windowed_df = (
            self.ledger.read_days(_DAY_TOTALS, days_to_read)
            .unionByName(batch_totals)
            .withColumn("window", F.explode(F.sequence(day, day + WINDOW_DAYS - 1)))
            .filter(f"window IN ({', '.join(map(str, sorted(window_end_days)))})")
        )
        rankings = top_per_group(
            roll_up(windowed_df, "window", "item_id"),
            ["window"],
            [F.desc("n"), "item_id"],
            TOP_N,
        )
        record(
            _TRENDING_RANKINGS,
            rankings.withColumn("last_day", F.date_from_unix_date("window")),
        )

    def result(self) -> DataFrame:
        """Return the movie, its event count `n` and its `mean_rating` for each window (`last_day`) and `rank`."""
        return self.ledger.read(_TRENDING_RANKINGS)
