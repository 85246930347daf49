"""A small, fully synthetic test dataset covering the edge cases that real data may contain."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

NEW_YEAR_2000 = 946_684_800
FEED_START = 1_700_000_000
SECONDS_PER_DAY = 86_400

HOT_USER = 7
HOT_ITEM = 7
USERS = [*range(1, 120), -3, 0, 2**63 - 1]
ITEMS = [*range(1, 60), -5, 2**63 - 2]

GENRES = [
    "Saga",
    "Saga",
    "saga",
    "Caper|Saga",
    "Saga|Caper",
    " Farce | Saga ||Farce",
    "Spook|Quest|Farce",
    "\tSaga",
    'Wide Lens|it\'s "odd", `really`',
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}|Cafe\N{COMBINING ACUTE ACCENT}",
    "\N{FILM FRAMES}|\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "|",
    "",
    None,
]
TITLES = [
    "One (1971)",
    "Two (1998)  ",
    "Three (1980) (2003)",
    "Four (1987-1989)",
    "(2030)",
    "Five (1999)\n",
    "",
    None,
]

# Deliberately malformed lines.
BAD_RATING_LINES = [
    "",
    " ",
    "user::movie::stars::time",
    "1::2::3",
    "1::2::3::4::5",
    "1:::2::3::4",
    "1\t2\t3\t4",
    "-1::2::3::4",
    '"1"::2::3::4',
    "1234567890123456789::2::3::4",
    "1::2::3,5::4",
    "1::2::3.7::4",
    "1::2::.5::4",
    "1::2::5.::4",
    "1::2::\N{FULLWIDTH DIGIT FOUR}::4",
    "1::2::3::12345678901",
    "1::2::3::4\t",
    "1::2::3::4\N{LINE SEPARATOR}",
]
EDGE_CASE_MOVIE_LINES = [
    "",
    "x::a:::b",
    "3::a::b::c",
    "4::only",
    "5",
    ' 06 ::"Q" x (1990)::X',
    "id::title::genres",
]


def generate_edge_case_tables(seed=11):
    """Generate rows for all eight tables, including hot keys, a heavily duplicated row, nulls, NaN and extreme IDs."""
    rng = random.Random(seed)
    ratings = (
        _ratings(rng, 1500)
        + [(3, 4, 4.5, 0)] * 400
        + _generate_chain_component(length=9)
    )
    rng.shuffle(ratings)
    cold_start_ratings = [(900, 1, 3.0, 5), (1, 900, 2.0, None), (901, 901, 1.0, 0)]
    movies = [
        (item, rng.choice(TITLES), rng.choice(GENRES))
        for item in [*ITEMS[3:], *range(800, 830)]
    ]
    rating_lines = [
        f"{user}::{item}::{rating}::{ts}" for user, item, rating, ts in ratings
    ]
    rating_lines += [f"{user}::{user}::3::5" for user in range(500, 560)] + [
        " 01 :: 002 ::04.50:: 0 "
    ]
    movie_lines = [
        f"{item}::Title {item} (1990)::{genres or ''}" for item, _, genres in movies
    ]
    feed, requests = _generate_feed_and_requests(rng)
    return {
        "ratings": ratings,
        "test_ratings": _ratings(rng, 250) + ratings[:20] + cold_start_ratings,
        "validation_ratings": _ratings(rng, 250)
        + cold_start_ratings
        + [(1, 1, 3.0, 9_999_999_999)],
        "movies": movies,
        "rating_lines": [
            (line,)
            for line in [
                "\N{BYTE ORDER MARK}1::2::3::4",
                *rating_lines,
                *BAD_RATING_LINES,
            ]
        ],
        "movie_lines": [
            (line,) for line in [*movie_lines, *movie_lines[:9], *EDGE_CASE_MOVIE_LINES]
        ],
        "rating_feed": feed,
        "score_requests": requests,
    }


def _random_pair(rng):
    user = HOT_USER if rng.random() < 1 / 3 else rng.choice(USERS)
    return user, (
        HOT_ITEM
        if rng.random() < 1 / 4
        else rng.choice(ITEMS[: rng.choice([12, len(ITEMS)])])
    )


def _random_rating(rng, user, item):
    if rng.random() < 0.04:
        return rng.choice([None, float("nan"), float("inf"), 0.0, -1.0, 3.7, 99.0])
    return min(10, 2 + item % 4 + user % 3 + rng.randrange(5)) / 2


def _ratings(rng, count):
    edge_case_timestamps = [None, 0, NEW_YEAR_2000 - 1, NEW_YEAR_2000]
    rows = []
    for _ in range(count):
        user, item = _random_pair(rng)
        ts = (
            rng.choice(edge_case_timestamps)
            if rng.random() < 0.2
            else NEW_YEAR_2000 + rng.randrange(1500 * SECONDS_PER_DAY)
        )
        rows.append((user, item, _random_rating(rng, user, item), ts))
    return rows


def _generate_chain_component(length):
    """Generate ratings that form an isolated path in the user-item graph."""
    return [
        (300 + i, 300 + i + offset, 3.0, NEW_YEAR_2000)
        for i in range(length)
        for offset in (0, 1)
    ]


def _generate_feed_and_requests(rng):
    """Generate a feed with late and duplicate events, and score requests.

    Event gaps and request-to-rating delays include the exact session gap and outcome window boundaries.
    """
    feed, requests = [], []
    for event_id in range(600):
        user, item = _random_pair(rng)
        ts = (
            FEED_START
            + rng.randrange(12) * SECONDS_PER_DAY
            + rng.randrange(20) * 1800
            + rng.randrange(2)
        )
        ts = rng.choice([None, 0]) if rng.random() < 0.04 else ts
        received_at = datetime(2023, 11, 14, tzinfo=UTC) + timedelta(minutes=event_id)
        feed.append(
            (event_id, user, item, _random_rating(rng, user, item), ts, received_at)
        )
        wait_seconds = rng.choice(
            [-1, 0, 60, 7 * SECONDS_PER_DAY, 7 * SECONDS_PER_DAY + 1]
        )
        request_ts = None if ts is None else max(0, ts - wait_seconds)
        request_user = None if rng.random() < 0.05 else user
        requests.append(
            (event_id, request_user, rng.choice([item, item, 820]), request_ts)
        )
    feed += rng.choices(feed, k=80) + [(700, 950, 950, 2.5, FEED_START, received_at)]
    rng.shuffle(feed)
    rng.shuffle(requests)
    return feed, requests
