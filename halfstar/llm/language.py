"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's sample. The phrase count, times
the bits needed to encode a position in the sample, estimates the text's cross-entropy under that language.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.automaton import SuffixAutomaton, build_automaton
from halfstar.llm.batches import with_kernel_columns, to_utf8_buffer
from halfstar.llm.tables import sanitize_text
from halfstar.operators.ordering import top_per_group
from halfstar.sources.scratch import materialize, scratch_scope
from halfstar.sources.tables import create_small_table

UNDETERMINED = "und"

PASSAGES_PER_LANGUAGE = 128
PASSAGE_CHARS = 256
MAX_PASSAGES = 16_384

# Salt buckets per passage. Sampling keeps the minimum hash per bucket, spreading a skewed language over many tasks.
_LANES_PER_PASSAGE = 4

# Every nth passage is held out and parsed against the rest, to estimate the phrase rate of in-language text.
_CALIBRATION_STEP = 4

# Allowance for the truncated phrases at the two ends of a text, which should not lower its fit.
_SMOOTHING_PHRASES = 2

_SEGMENT_BYTES = 768
_WARMUP_BYTES = 96

# The first two values are sentinels that never occur in normalised text.
_END_OF_TEXT, _NO_MOVE, _SPACE = 0, 1, ord(" ")
_LETTER_OR_SPACE_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)

_PARSERS_SCHEMA = "language STRING, labels BINARY, targets BINARY, phrase_bits DOUBLE, usual_phrases DOUBLE"


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model that stores sample passages for each language."""

    passages: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        text_col: str = "text",
        lang_col: str = "lang",
        passages_per_language: int = PASSAGES_PER_LANGUAGE,
        passage_chars: int = PASSAGE_CHARS,
        max_passages: int = MAX_PASSAGES,
    ) -> LanguageModel:
        """Sample up to `passages_per_language` distinct texts per language, taking `passage_chars` characters of each.

        The total is capped at `max_passages`, split evenly across languages; more distinct labels than that raise
        ValueError. Sampling depends only on text content, so duplicates and partitioning do not affect it. Rows
        with a null label or no letters are ignored, and empty input yields a model with no languages.
        """
        texts_df = labelled_df.select(
            F.col(lang_col).cast("string").alias("lang"),
            sanitize_text(text_col).alias("text"),
        )
        start_sql = f"int(1 + pmod(xxhash64(text), greatest(1, length(text) - {passage_chars - 1})))"
        candidates_df = texts_df.filter(
            r"lang IS NOT NULL AND text RLIKE '\\p{L}'"
        ).selectExpr(
            "lang",
            f"struct(xxhash64(text) AS ticket, substring(text, {start_sql}, {passage_chars}) AS passage) AS offer",
        )
        salt = F.pmod(
            "offer.ticket", F.lit(_LANES_PER_PASSAGE * passages_per_language)
        ).alias("lane")
        with scratch_scope(labelled_df.sparkSession):
            bucket_min_df = materialize(
                candidates_df.groupBy("lang", salt).agg(F.min("offer").alias("offer"))
            )
            n_languages = bucket_min_df.select("lang").distinct().count()
            if not (
                quota := min(passages_per_language, max_passages // max(n_languages, 1))
            ):
                raise ValueError(
                    f"{lang_col} has more than {max_passages} different values"
                )
            sample = (
                top_per_group(bucket_min_df, ["lang"], ["offer"], quota)
                .select("lang", "offer.*")
                .collect()
            )
        passages = defaultdict(list)
        for language, _, passage in sorted(sample):
            passages[language].append(passage)
        return cls(dict(passages))

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `lang_pred`, `score` and `fit` columns, overwriting any existing columns with those names.

        `score` (0 to 1) is the relative reduction in cross-entropy from the second-best language to the best; it
        is low for closely related languages. `fit` (0 to 1) is the expected phrase count for the predicted
        language divided by the actual count; it is low for junk text and for languages not seen in training.

        Ties resolve to the first language by name, with score 0. Null texts and texts with no letters get 'und'
        and zeros, as do all texts if the model has no languages. Texts are never truncated. Rows are scored
        independently, so no text is shuffled, duplicates have no effect and empty input yields empty output.
        """
        spark = docs.sparkSession
        samples_df = create_small_table(
            spark, self.passages.items(), "language STRING, passages ARRAY<STRING>"
        )
        parsers_df = samples_df.repartition(len(self.passages) or 1).mapInArrow(
            _build_parsers, _PARSERS_SCHEMA
        )
        broadcast_parsers = spark.sparkContext.broadcast(
            sorted(map(tuple, parsers_df.collect()))
        )
        return with_kernel_columns(
            docs,
            lambda: partial(
                _identify_languages,
                [_Parser(*fields) for fields in broadcast_parsers.value],
            ),
            "lang_pred STRING, score DOUBLE, fit DOUBLE",
            text=sanitize_text(text_col),
        )


class _Parser(NamedTuple):
    """A language's transition table, cost per phrase in bits, and expected phrases per byte of in-language text.

    The sparse transition table is compressed by row displacement (Tarjan and Yao, 1979). A state is identified by
    its row offset, and has a transition on a byte if `labels[state + byte] == byte`.
    """

    language: str
    labels: bytes
    targets: bytes
    phrase_bits: float
    usual_phrases: float = 1.0


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, collapse each run of ASCII non-letters to one space, and return the bytes and offsets."""
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    data = _LETTER_OR_SPACE_TABLE[data]
    is_extra_space = np.zeros(len(data) + 1, bool)
    is_extra_space[1:-1] = (data[1:] == _SPACE) & (data[:-1] == _SPACE)
    is_extra_space[offsets] = False
    return data[~is_extra_space[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _build_parsers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, passages in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        parser = _build_parser(language, passages)
        held_out_slice = slice(_CALIBRATION_STEP - 1, None, _CALIBRATION_STEP)
        if any(held_out := passages[held_out_slice]):
            del passages[held_out_slice]
            texts = _SegmentedTexts(pa.array(held_out))
            phrases_per_byte = (
                texts.count_phrases(_build_parser(language, passages)).sum()
                / texts.sizes.sum()
            )
            parser = parser._replace(usual_phrases=phrases_per_byte)
        yield pa.RecordBatch.from_pylist([parser._asdict()])


def _build_parser(language: str, passages: Sequence[str]) -> _Parser:
    data, text_offsets = normalise(pa.array(passages, pa.string()))
    automaton, _ = build_automaton(
        data[start:stop].tobytes() for start, stop in pairwise(text_offsets)
    )
    symbols = np.array(list(automaton.codes), np.uint8)[automaton.labels]
    row_offsets = _compute_row_offsets(automaton, symbols.tolist())
    slots = np.repeat(row_offsets, np.diff(automaton.first_moves)) + symbols
    labels = np.full(row_offsets[-1] + 256, _NO_MOVE, np.uint8)
    targets = np.zeros(row_offsets[-1] + 256, np.int32)
    labels[slots], targets[slots] = symbols, row_offsets[automaton.targets]
    # Transitions from the root start a new phrase, so they must not count as continuing one.
    labels[:256] = _NO_MOVE
    return _Parser(
        language, labels.tobytes(), targets.tobytes(), math.log2(len(data) + 256)
    )


def _compute_row_offsets(automaton: SuffixAutomaton, symbols: list[int]) -> np.ndarray:
    """Reserve a full row for the root, then assign each state the next offset where its transitions do not collide."""
    offsets, offset, occupied_mask = [0], 255, 0
    for start, stop in pairwise(automaton.first_moves[1:].tolist()):
        row_mask = sum(1 << symbol for symbol in symbols[start:stop])
        shift = 1
        while occupied_mask >> shift & row_mask:
            shift += 1
        offset = offset + shift
        occupied_mask = occupied_mask >> shift | row_mask
        offsets.append(offset)
    return np.array(offsets, np.int32)


class _SegmentedTexts:
    """Normalised texts concatenated into one stream and split into fixed-size segments for vectorised parsing.

    A parse that starts in the wrong state quickly converges to the correct one. Each segment therefore predicts its
    start state from a short warm-up window, and is reparsed if that differs from the previous segment's end state.
    The result is identical to a sequential parse.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = normalise(texts)
        self.sizes = np.diff(offsets)
        self._starts = offsets[:-1] + np.arange(len(texts))
        stream = np.insert(data, offsets[1:], _END_OF_TEXT)
        padded = np.pad(
            stream,
            (_WARMUP_BYTES, -len(stream) % _SEGMENT_BYTES),
            constant_values=_END_OF_TEXT,
        )
        self._stretches = padded[_WARMUP_BYTES:].reshape(-1, _SEGMENT_BYTES)
        self._steps = sliding_window_view(padded, _WARMUP_BYTES + _SEGMENT_BYTES)[
            ::_SEGMENT_BYTES
        ].T.copy()

    def count_phrases(self, parser: _Parser) -> np.ndarray:
        """Return the number of phrases in each text."""
        labels = np.frombuffer(parser.labels, np.uint8)
        targets = np.frombuffer(parser.targets, np.int32)
        continues_phrase = np.empty(self._steps.shape, bool)

        def advance(states: np.ndarray, steps: slice) -> np.ndarray:
            for symbols, has_transition in zip(
                self._steps[steps], continues_phrase[steps]
            ):
                np.equal(labels.take(states + symbols), symbols, out=has_transition)
                states = targets.take(states * has_transition + symbols)
            return states

        predicted_states = advance(
            np.zeros(len(self._stretches), np.int32), slice(_WARMUP_BYTES)
        )
        end_states = advance(predicted_states, slice(_WARMUP_BYTES, None)).tolist()
        continues_by_segment = continues_phrase[_WARMUP_BYTES:].T.copy()
        state = 0
        for segment, predicted_state in enumerate(predicted_states.tolist()):
            if predicted_state == state:
                state = end_states[segment]
            else:
                continues_by_segment[segment], state = _parse(
                    parser, state, self._stretches[segment].tobytes()
                )
        return self.sizes - np.add.reduceat(
            continues_by_segment.ravel(), self._starts, dtype=np.int32
        )


def _parse(parser: _Parser, state: int, symbols: bytes) -> tuple[list[bool], int]:
    """Parse sequentially from `state`, returning whether each symbol continues a phrase, and the end state."""
    labels = parser.labels
    targets = memoryview(parser.targets).cast("i")
    continues_phrase = []
    for symbol in symbols:
        continues_phrase.append(has_transition := labels[state + symbol] == symbol)
        state = targets[state + symbol if has_transition else symbol]
    return continues_phrase, state


def _identify_languages(
    parsers: Sequence[_Parser], rows: pa.RecordBatch
) -> Iterable[tuple[str, float, float]]:
    if not parsers:
        return [(UNDETERMINED, 0.0, 0.0)] * len(rows)
    texts = _SegmentedTexts(rows["text"])
    phrase_bits, phrases_per_byte = np.array(
        [(parser.phrase_bits, parser.usual_phrases) for parser in parsers]
    ).T
    phrase_counts = np.array([texts.count_phrases(parser) for parser in parsers])
    total_bits = phrase_bits[:, None] * phrase_counts
    best_indices = np.argmin(total_bits, axis=0)
    # Include a baseline of one phrase per byte, so a single-language model still has a second-best cost.
    best_bits, second_best_bits = np.sort(
        [*total_bits, phrase_bits.max() * texts.sizes], axis=0
    )[:2]
    scores = 1 - best_bits / np.maximum(second_best_bits, 1)
    expected_counts = phrases_per_byte[best_indices] * texts.sizes + _SMOOTHING_PHRASES
    fits = expected_counts / np.maximum(
        expected_counts, phrase_counts[best_indices, np.arange(len(rows))]
    )
    has_letter_mask = pc.match_substring_regex(rows["text"], r"\pL").to_pylist()
    return [
        (
            (parsers[best_index].language, score, fit)
            if has_letter
            else (UNDETERMINED, 0.0, 0.0)
        )
        for best_index, score, fit, has_letter in zip(
            best_indices, scores.tolist(), fits.tolist(), has_letter_mask
        )
    ]
