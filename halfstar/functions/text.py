"""Parsing helpers for delimited lines, titles and genre strings."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fixed(text: Column | str, separator: str, num_fields: int) -> list[Column]:
    """Split text into exactly `num_fields` columns. The last holds the remainder; missing fields are empty strings."""
    parts = F.split(text, re.escape(separator), num_fields)
    return [F.coalesce(F.get(parts, index), F.lit("")) for index in range(num_fields)]


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire text. Unlike `$`, this does not allow a trailing line terminator."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_number_or_null(text: Column, pattern: str, data_type: str) -> Column:
    """Trim a field and cast it to `data_type` if it matches `pattern`; otherwise return null."""
    trimmed = F.trim(text)
    return F.when(is_full_match(trimmed, pattern), trimmed.try_cast(data_type))


def split_genres(genres: Column | str = "genres") -> Column:
    """Split a `|`-delimited string into a sorted array of distinct, trimmed, non-empty genres. Never returns null."""
    trimmed_genres = F.transform(
        F.split(F.coalesce(genres, F.lit("")), r"\|"), lambda genre: F.trim(genre)
    )
    return F.sort_array(F.array_distinct(F.array_remove(trimmed_genres, "")))


def extract_release_year(title: Column | str = "title") -> Column:
    """Extract the parenthesized four-digit year at the end of a title, or null if there is none."""
    return F.regexp_extract(title, r"\(([0-9]{4})\) *\z", 1).try_cast("int")
