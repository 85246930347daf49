"""Serve score requests from a stored model, and monitor prediction errors and request outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import SECONDS_PER_DAY, utc_date
from halfstar.functions.stars import is_valid_rating
from halfstar.models.bias import BiasModel
from halfstar.operators.joins import semi_join
from halfstar.operators.timeline import forward_asof_join
from halfstar.plans.events import SEEN_EVENTS
from halfstar.plans.ledger import UpsertTable, ChangeRecorder, SumTable, distinct_days
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import USER_ITEM_KEY
from halfstar.streaming.job import DeduplicatedEventJob, KeyedTableJob

# Attribution window: how long after a request a rating still counts as its outcome.
OUTCOME_WINDOW_DAYS = 7

_PREDICTIONS = UpsertTable(
    "answers",
    "request_id BIGINT, prediction DOUBLE, basis STRING",
    ["request_id"],
    order="basis",
)
_DAILY_ERRORS = SumTable(
    "daily_errors",
    "day DATE, n BIGINT, n_cold BIGINT, errors DOUBLE, squares DOUBLE",
    ["day"],
)
_TIMELINE = UpsertTable(
    "timeline",
    "user_id BIGINT, item_id BIGINT, request_id BIGINT, event_id BIGINT, ts BIGINT, rating DOUBLE",
    [*USER_ITEM_KEY, "request_id", "event_id"],
    order="ts",
    by_day_of="ts",
)
_OUTCOMES = UpsertTable(
    "outcomes",
    "request_id BIGINT, event_id BIGINT, rating DOUBLE, wait_seconds BIGINT",
    ["request_id"],
    order="wait_seconds NULLS LAST, event_id",
)


class _ModelJob(KeyedTableJob):
    """Base class for jobs that score rows with a fixed model."""

    def __init__(self, spark: SparkSession, folder: str, model: BiasModel) -> None:
        super().__init__(spark, folder)
        self.model = model


class RequestScoring(_ModelJob):
    """Produces one prediction per score request, treating missing effects as 0."""

    tables = (_PREDICTIONS,)

    def apply(self, batch: DataFrame, record: ChangeRecorder) -> None:
        basis_expr = """CASE WHEN item_n IS NOT NULL AND user_n IS NOT NULL THEN 'both'
                        WHEN item_n IS NOT NULL THEN 'item'
                        WHEN user_n IS NOT NULL THEN 'user'
                        ELSE 'none' END AS basis"""
        record(
            _PREDICTIONS,
            self.model.predict(batch).selectExpr(
                "request_id", "prediction", basis_expr
            ),
        )

    def result(self) -> DataFrame:
        """Return each request's `prediction` and `basis` (the effects found: 'both', 'item', 'user' or 'none')."""
        return self.ledger.read(_PREDICTIONS)


class DailyErrors(_ModelJob, DeduplicatedEventJob):
    """Tracks a model's prediction error on live ratings per UTC day."""

    tables = (SEEN_EVENTS, _DAILY_ERRORS)

    def add(self, events: DataFrame, record: ChangeRecorder) -> None:
        errors = self.model.predict(events).select(
            utc_date().alias("day"),
            F.expr("1 AS n"),
            F.expr("int(item_n IS NULL OR user_n IS NULL) AS n_cold"),
            F.expr("rating - prediction AS errors"),
            F.expr("pow(rating - prediction, 2) AS squares"),
        )
        record(_DAILY_ERRORS, errors)

    def result(self) -> DataFrame:
        """Return the event count `n`, cold-start count `n_cold`, `mean_error` and `rmse` for each `day`."""
        daily_totals = self.ledger.read(_DAILY_ERRORS)
        return daily_totals.selectExpr(
            "day",
            "n",
            "n_cold",
            "errors / n AS mean_error",
            "sqrt(squares / n) AS rmse",
        )


def union_requests_and_ratings(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Union score requests with valid feed events. Each row has either a `request_id` or an `event_id`."""
    return requests.unionByName(
        feed.filter(is_valid_rating()).drop("received_at"), allowMissingColumns=True
    )


class RequestOutcomes(KeyedTableJob):
    """Matches each request to the first rating of the same user-item pair in the following seven days.

    Consumes the output of `union_requests_and_ratings`. Each micro-batch re-matches its pairs against stored rows
    within a week of its own days, so either side may arrive first; the closest match per request is kept. An as-of
    join is used because a stream-stream join would match every request for a hot key with every one of its ratings.
    """

    tables = (_TIMELINE, _OUTCOMES)

    def apply(self, batch: DataFrame, record: ChangeRecorder) -> None:
        new_rows = batch.dropna(subset=[*USER_ITEM_KEY, "ts"])
        record(_TIMELINE, new_rows)
        days = distinct_days(new_rows, reach=OUTCOME_WINDOW_DAYS)
        stored_rows = self.ledger.read_days(
            _TIMELINE, days, lambda df: semi_join(df, new_rows, *USER_ITEM_KEY)
        )
        timeline = materialize(stored_rows).unionByName(batch)
        requests = timeline.filter("request_id IS NOT NULL").select(
            "request_id", *USER_ITEM_KEY, "ts"
        )
        events = timeline.filter("event_id IS NOT NULL").select(
            *USER_ITEM_KEY, "ts", "event_id", "rating"
        )
        matched = forward_asof_join(
            requests, events, USER_ITEM_KEY, OUTCOME_WINDOW_DAYS * SECONDS_PER_DAY
        )
        outcomes = matched.selectExpr(
            "request_id",
            "event.event_id",
            "event.rating",
            "event.ts - ts AS wait_seconds",
        )
        record(_OUTCOMES, outcomes)

    def result(self) -> DataFrame:
        """Return each request's matched `event_id`, `rating` and `wait_seconds`, all null if it is unmatched."""
        return self.ledger.read(_OUTCOMES)
