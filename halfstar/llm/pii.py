"""PII detection and masking using only native column expressions.

Regular expressions find candidate spans, validators check them, and context words raise or lower their score.
All processing is row-local, so there is no shuffle, and cost is roughly linear in text length regardless of
the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.tables import (
    evaluate_once,
    fixed_width_substring,
    sanitize_text,
    to_fixed_width,
)

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.2

# Context words suggesting that a number or address identifies something other than a person.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "dummy",
    "invoice",
    "isbn",
    "order",
    "placeholder",
    "serial",
    "sku",
    "tracking",
    "version",
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Check whether the digits pass the Luhn checksum used by payment cards."""
    return F.call_function("luhn_check", _extract_digits(value))


def passes_mod_97(value: Column) -> Column:
    """Validate an IBAN: with its first four characters moved to the end and letters as 10 to 35, it must be 1 mod 97."""
    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    numbers = F.transform(
        F.split(rotated, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )
    return F.length(rotated).between(15, 34) & (remainder == 1)


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _has_phone_length(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_valid_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


def _has_letters_and_digits(value: Column) -> Column:
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    `pattern` finds leftmost, non-overlapping, non-empty matches, and runs only on texts that match `clue`, a much
    cheaper prefilter regex. Matches rejected by the `confirm` validator are dropped and not rescanned. The rest
    get the base `score`, which is boosted if one of the `supporting` context words appears nearby.
    """

    kind: str
    clue: str
    pattern: str
    score: float
    supporting: Sequence[str]
    confirm: Callable[[Column], Column] | None = None


# Possessive quantifiers and lookbehinds keep matching linear and prevent stack overflows on very long runs.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        ("contact", "e-mail", "email", "mail", "write"),
    ),
    Recognizer(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        ("address", "client", "host", "ip", "server"),
        _has_valid_octets,
    ),
    Recognizer(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        0.7,
        ("amex", "card", "credit", "debit", "mastercard", "visa"),
        lambda value: F.length(_extract_digits(value)).between(12, 19)
        & passes_luhn(value),
    ),
    Recognizer(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        ("call", "cell", "fax", "mobile", "phone", "tel"),
        _has_phone_length,
    ),
)
RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer(
        "iban",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.7,
        ("account", "bank", "iban", "transfer"),
        passes_mod_97,
    ),
    Recognizer(
        "access_key", "AKIA", r"\bAKIA[A-Z0-9]{16}\b", 0.7, ("access", "aws", "key")
    ),
    # These patterns are prone to false positives, so they need a supporting context word to reach MIN_SCORE.
    Recognizer(
        "ssn",
        "[0-9]",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.3,
        ("social security", "ssn", "taxpayer"),
        _is_valid_ssn,
    ),
    Recognizer(
        "local_phone",
        "[0-9]",
        r"(?<![0-9(+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.3,
        ("call", "cell", "fax", "mobile", "phone", "tel"),
    ),
    Recognizer(
        "secret",
        "[0-9]",
        r"""(?<=[=:] ?["']?)[A-Za-z0-9+_-]{12,}+""",
        0.3,
        ("api_key", "apikey", "key", "passwd", "password", "secret", "token"),
        _has_letters_and_digits,
    ),
)


def find_pii(
    docs: DataFrame,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add `pii_spans` and `masked_text` columns, overwriting any existing columns with those names.

    Each span has `start` and `end` (0-based code points, end exclusive), `kind` and `score`. Spans are sorted by
    start, then by recognizer order; spans of different kinds may overlap. Masking replaces each group of overlapping
    spans with a placeholder for its first kind, e.g. `<EMAIL>`. Null text is treated as empty. Rows are scanned
    independently and in full, so duplicates and null ids have no effect. Empty input yields empty output.
    """
    text = sanitize_text(text_col)
    spans_df = docs.withColumn(
        "pii_spans",
        evaluate_once(text, lambda text: _detect_spans(text, recognizers, min_score)),
    )
    return spans_df.withColumn("masked_text", _mask_spans(text, F.col("pii_spans")))


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    prefilters = list(dict.fromkeys(recognizer.clue for recognizer in recognizers))

    def find_candidates(prefilter_hits: Column) -> Column:
        span_arrays = (
            F.when(
                prefilter_hits[prefilters.index(recognizer.clue)],
                _find_scored_matches(text, recognizer, rank),
            ).otherwise(F.array())
            for rank, recognizer in enumerate(recognizers)
        )
        return F.concat(*span_arrays)

    spans = F.filter(
        evaluate_once(F.array(*map(text.rlike, prefilters)), find_candidates),
        lambda span: span["score"] >= min_score,
    )
    return F.transform(F.sort_array(spans), lambda span: span.dropFields("rank"))


def _find_scored_matches(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return a span for every match, with a null score if it fails validation.

    Splitting on the pattern yields the gaps between matches, which provide both the offsets and the context.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            value = matches[index]
            context_chars = F.lit(CONTEXT_CHARS)
            context = F.concat_ws(
                " ",
                F.right(gaps[index], context_chars),
                F.left(gaps[index + 1], context_chars),
            )
            is_valid = recognizer.confirm(value) if recognizer.confirm else F.lit(True)
            return F.struct(
                (end - F.length(value)).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                F.when(is_valid, _score_match(recognizer, context)).alias("score"),
            )

        offset_deltas = F.transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(_prefix_scan(offset_deltas, add), build_span)

    def locate_matches(matches: Column) -> Column:
        spans = evaluate_once(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_matches
    )


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        alternation = "|".join(rf"\Q{word}\E" for word in words)
        return (
            context.rlike(rf"(?i)\b(?:{alternation})\b").cast("int")
            if words
            else F.lit(0)
        )

    score = (
        recognizer.score
        + CONTEXT_BOOST * contains_any(recognizer.supporting)
        - CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.least(F.round(score, 6), F.lit(1.0))


def _mask_spans(text: Column, spans: Column) -> Column:
    def build_masked_text(fixed_width: Column, max_ends: Column) -> Column:
        def mask_span(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            placeholder = F.format_string("<%s>", F.upper(span["kind"]))
            return F.when(
                span["start"] >= prev_end,
                F.concat(
                    fixed_width_substring(fixed_width, prev_end, span["start"]),
                    placeholder,
                ),
            )

        tail = fixed_width_substring(
            fixed_width,
            F.element_at(max_ends, -1),
            (F.length(fixed_width) / 4).cast("int"),
        )
        return F.concat(F.array_join(F.transform(spans, mask_span), ""), tail)

    running_max_ends = _prefix_scan(spans["end"], F.greatest)
    masked = evaluate_once(
        to_fixed_width(text),
        lambda fixed_width: evaluate_once(
            running_max_ends, lambda max_ends: build_masked_text(fixed_width, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers with a Hillis-Steele scan: O(n log n), not O(n^2)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, index: combine(
                x, F.coalesce(F.get(acc, index - stride), F.lit(0))
            ),
        )

    def run_scan(initial: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int"))
        return F.aggregate(
            F.transform(levels, lambda level: F.pow(2.0, level).cast("int")),
            initial,
            scan_step,
        )

    return evaluate_once(values, run_scan)
