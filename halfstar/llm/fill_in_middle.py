"""Fill-in-the-middle (FIM) transformation for training left-to-right models to infill (Bavarian et al., 2022).

Each text is split at two random unit boundaries, and the middle is moved to the end. Characters are grouped into
a few classes, and a unit ends after a character of certain classes. A wavelet matrix over the classes counts the
boundaries with rank queries and finds the two split points by binary search, so the units are never materialised.
"""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import with_kernel_columns, to_code_points
from halfstar.llm.tables import evaluate_once, temp_column_name, sanitize_text
from halfstar.llm.wavelet import WaveletMatrix

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
SEED = 7

_OTHER, _SPACE, _STOP, _LINE_FEED = range(4)
_CLASS_BITS = 2
_CHARS_BY_CLASS = {_SPACE: " \t\v\f\r", _STOP: ".!?;。！？", _LINE_FEED: "\n"}

# The character classes that terminate each unit type. The last character of a text always terminates a unit.
UNITS = {
    "character": (_OTHER, _SPACE, _STOP, _LINE_FEED),
    "word": (_SPACE, _LINE_FEED),
    "sentence": (_STOP, _LINE_FEED),
    "line": (_LINE_FEED,),
}


@dataclass(frozen=True)
class Sentinels:
    """Tokens that precede the three parts. None may be empty, contain another, or overlap another or itself."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        nested = any(a in b for a, b in permutations(tokens, 2))
        overlapping = any(
            a.endswith(b[:length])
            for a, b in product(tokens, tokens)
            for length in range(1, len(b))
        )
        if nested or overlapping:
            raise ValueError(
                f"the sentinels {tokens} could be confused with each other"
            )


def apply_fim(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    unit: str = "line",
    percent: int = 100,
    suffix_first_percent: int = 50,
    seed: int = SEED,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply the FIM transformation, adding or replacing these columns:

    - `n_units`: the number of units in the text, where `unit` is a key of `UNITS`;
    - `form`: 'psm' (prefix, suffix, middle) or 'spm' (suffix, prefix, middle) for about `percent` of the rows, of
      which `suffix_first_percent` are 'spm', and 'plain' for the rest;
    - `prefix_chars` and `middle_chars`: the lengths of those parts in code points, or null if the form is plain;
    - `output`: each part preceded by its sentinel, or the original text if the form is plain.

    Split points are sampled uniformly from all boundaries, including both ends of the text, so any part may be empty.
    Null text is treated as empty. Texts that are empty or contain a sentinel stay plain, so `invert_fim` always
    recovers the text. Sampling depends only on the seed and the id: rows with the same id, including null, use the
    same random values, and duplicate rows get the same result. Texts are never truncated, no shuffle is needed, and
    empty input gives empty output.
    """
    source_col = temp_column_name()
    digest_col = temp_column_name()
    tokens = astuple(sentinels)
    seeded_hash = F.sha2(F.concat(F.lit(f"{seed}:"), sanitize_text(id_col)), 256)
    first_draw, second_draw, fim_draw, form_draw = (
        F.conv(F.substring(digest_col, 8 * n + 1, 8), 16, 10).cast("long")
        for n in range(4)
    )
    text = F.col(source_col)
    kernel = partial(_choose_split_points, UNITS[unit])
    with_splits = with_kernel_columns(
        docs.withColumns(
            {source_col: sanitize_text(text_col), digest_col: seeded_hash}
        ),
        lambda: kernel,
        "n_units BIGINT, prefix_chars BIGINT, middle_chars BIGINT",
        text=text,
        first=first_draw,
        second=second_draw,
    )

    is_plain = (text == "") | (fim_draw % 100 >= percent)
    for token in tokens:
        is_plain |= text.contains(token)
    form = (
        F.when(is_plain, PLAIN)
        .when(form_draw % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    prefix_len, middle_len = (
        F.col(name).cast("int") for name in ("prefix_chars", "middle_chars")
    )
    prefix = F.lit(sentinels.prefix), F.left(text, prefix_len)
    middle = F.lit(sentinels.middle), F.substr(text, prefix_len + 1, middle_len)
    suffix = F.lit(sentinels.suffix), F.substr(text, prefix_len + middle_len + 1)
    output = (
        F.when(F.col("form") == PREFIX_FIRST, F.concat(*prefix, *suffix, *middle))
        .when(F.col("form") == SUFFIX_FIRST, F.concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )
    lengths = {
        name: F.when(F.col("form") != PLAIN, F.col(name))
        for name in ("prefix_chars", "middle_chars")
    }
    return (
        with_splits.withColumn("form", form)
        .withColumns(lengths | {"output": output})
        .drop(source_col, digest_col)
    )


def invert_fim(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Recover the original text from the `output` and `form` produced by `apply_fim`."""

    def concat_parts(*indices: int) -> Column:
        parts = F.split(output, "|".join(map(re.escape, astuple(sentinels))))
        return evaluate_once(
            parts, lambda array: F.concat(*(array[i] for i in indices))
        )

    reordered = F.when(form == PREFIX_FIRST, concat_parts(1, 3, 2)).when(
        form == SUFFIX_FIRST, concat_parts(2, 3, 1)
    )
    return reordered.otherwise(output)


def _choose_split_points(
    ending_classes: tuple[int, ...], rows: pa.RecordBatch
) -> pa.RecordBatch:
    code_points, lengths = to_code_points(rows["text"])
    class_index = WaveletMatrix(_classify_chars(code_points), _CLASS_BITS)
    stops = np.cumsum(lengths, dtype=np.int64)
    starts, has_text = stops - lengths, lengths > 0
    n_units = (
        class_index.rank(ending_classes, stops - has_text)
        - class_index.rank(ending_classes, starts)
        + has_text
    )
    boundaries = np.sort(
        [rows[draw_col].to_numpy() % (n_units + 1) for draw_col in ("first", "second")],
        axis=0,
    )
    middle_starts, middle_stops = (
        class_index.select(ending_classes, counts, starts, stops)
        for counts in boundaries
    )
    return pa.record_batch(
        {
            "n_units": n_units,
            "prefix_chars": middle_starts - starts,
            "middle_chars": middle_stops - middle_starts,
        }
    )


def _classify_chars(code_points: np.ndarray) -> np.ndarray:
    # Code points beyond the lookup table are clipped to its last entry, which is `_OTHER`.
    lookup_table = np.full(
        max(map(ord, "".join(_CHARS_BY_CLASS.values()))) + 2, _OTHER, np.uint8
    )
    for char_class, chars in _CHARS_BY_CLASS.items():
        lookup_table[list(map(ord, chars))] = char_class
    return lookup_table.take(code_points, mode="clip")
