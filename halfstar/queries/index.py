"""Look up queries and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import cache
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame

from halfstar.queries import (
    archive,
    effects,
    estimates,
    evaluation,
    genres,
    holdouts,
    learned,
    live,
    profiles,
    ratings,
    recommendations,
    scoring,
    tuning,
    upkeep,
)

TOPICS = (
    archive,
    ratings,
    holdouts,
    profiles,
    genres,
    effects,
    tuning,
    scoring,
    evaluation,
    recommendations,
    learned,
    estimates,
    live,
    upkeep,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in topic order."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def reference_sql() -> dict[str, str]:
    """Return the DuckDB reference SQL by query name. Tests compare it with the queries; it is not meant to scale."""
    return {name: expand_sql(statement) for name, statement in _read_sql("sql").items()}


def expand_sql(statement: str) -> str:
    """Replace each `$name` with the common table expressions in `sql/shared/name.sql`."""
    return Template(statement).substitute(_read_sql("sql/shared"))


@cache
def _read_sql(folder: str) -> dict[str, str]:
    entries = sorted(
        files(__package__).joinpath(folder).iterdir(), key=lambda entry: entry.name
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8").strip()
        for entry in entries
        if entry.name.endswith(".sql")
    }
