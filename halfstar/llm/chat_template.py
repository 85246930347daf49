"""Format conversations as training text with a loss mask, and parse that text back into turns.

A turn is `### <role>: <text></turn>` followed by a line feed. Backslashes and control strings in roles and
texts are escaped with a backslash, so neither `###` nor `</turn>` can occur there and a message cannot
inject another turn. Unescaping restores the original.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.tables import (
    evaluate_once,
    fixed_width_substring,
    sanitize_text,
    to_fixed_width,
)

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
TRAINED_ROLES = ("assistant",)

# Characters to escape: a backslash, a # that follows another #, and the slash of an end-of-turn marker.
_ESCAPE_PATTERN = r"\\|(?<=#)#|(?<=<)/(?=turn>)"


def format_paths(
    turns: DataFrame, trained_roles: Sequence[str] = TRAINED_ROLES
) -> DataFrame:
    """Format each path part from `select_best_paths` as one `text`, with the `loss_spans` to train on.

    A span (`start`, `end`; zero-based code points, end exclusive) covers exactly the escaped text of one turn of
    a trained role, and may be empty. For a multi-part path, concatenate the texts in `part` order.
    Null roles and texts are treated as empty, and long ones are not truncated. Turns that share a position are all
    included, ordered by their formatted text. Other columns are dropped, and empty input gives empty output. Turns
    that come directly from `select_best_paths` are not shuffled again.
    """
    part_keys = ["conv_id", "branch", "part"]
    role = sanitize_text("role")
    formatted = turns.select(
        *part_keys,
        "n_parts",
        "score",
        "position",
        role.isin(*trained_roles).alias("trained"),
        F.concat(
            F.lit(TURN_START),
            _escape_text(role, f"{_ESCAPE_PATTERN}|(?<=:) "),
            F.lit(ROLE_END),
        ).alias("head"),
        F.concat(
            _escape_text(sanitize_text("text"), _ESCAPE_PATTERN), F.lit(TURN_END)
        ).alias("body"),
    )
    running_window = (
        Window.partitionBy(*part_keys)
        .orderBy("position", "head", "body")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    segments = F.struct("position", F.concat("head", "body").alias("piece"))
    spans = F.expr(
        f"if(trained, struct(reach - length(body) AS start, reach - {len(TURN_END)} AS end), NULL)"
    )
    return (
        formatted.withColumn(
            "reach", F.sum(F.length("head") + F.length("body")).over(running_window)
        )
        .groupBy(*part_keys, "n_parts", "score")
        .agg(
            F.array_join(F.sort_array(F.collect_list(segments))["piece"], "").alias(
                "text"
            ),
            F.sort_array(F.collect_list(spans)).alias("loss_spans"),
        )
    )


def parse_turns(text: Column | str) -> Column:
    """Parse a formatted text into an array of (`role`, `text`) structs, with both fields unescaped."""

    def parse_turn(segment: Column) -> Column:
        fields = F.split(F.substr(segment, F.lit(len(TURN_START) + 1)), ROLE_END, 2)
        return F.struct(
            unescape_text(fields[0]).alias("role"),
            unescape_text(fields[1]).alias("text"),
        )

    return F.transform(F.array_remove(F.split(text, TURN_END), ""), parse_turn)


def extract_trained_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by the loss mask, in order. Runs in linear time."""

    def extract_spans(encoded: Column) -> Column:
        return F.transform(
            loss_spans,
            lambda span: unescape_text(
                fixed_width_substring(encoded, span["start"], span["end"])
            ),
        )

    return evaluate_once(to_fixed_width(text), extract_spans)


def unescape_text(text: Column) -> Column:
    """Remove the backslash escapes that formatting added to a role or text."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _escape_text(text: Column, pattern: str) -> Column:
    return F.regexp_replace(text, pattern, r"\\$0")
