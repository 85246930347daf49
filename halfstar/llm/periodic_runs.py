"""Detection and collapsing of consecutively repeated word sequences, such as loops in generated text."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from halfstar.llm.batches import with_kernel_columns, to_utf8_buffer
from halfstar.llm.lyndon import find_maximal_runs
from halfstar.llm.tables import sanitize_text

MIN_RUN_WORDS = 12

_RESULT_SCHEMA = """n_words BIGINT, runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>,
               n_dropped BIGINT, collapsed_text STRING"""

# Lyndon grouping makes random accesses into several per-word arrays, so it is fastest on slices that fit in CPU cache.
_SLICE_BYTES = 1 << 16


def find_runs(
    docs: DataFrame, text_col: str = "text", min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Find periodic runs in each text and add the following columns, overwriting any with the same names:

    - `n_words`: the word count. Words are split on ASCII whitespace and indexed from 0.
    - `runs`: the `start`, `length` and smallest `period` of each maximal repetition spanning at least `min_words`
      words and two periods, sorted by start and then period. Runs may overlap or nest.
    - `n_dropped`: the number of words that fall in a run after its first period.
    - `collapsed_text`: the remaining words, joined by single spaces.

    Rows are processed independently, so there is no shuffle, duplicate rows and null ids have no effect, and empty
    input yields empty output. A null or blank text has no words or runs and collapses to an empty string. Texts are
    never truncated; the search takes O(n log n) time and about 200 bytes of memory per word.
    """
    kernel = partial(_find_runs_in_batch, min_words)
    return with_kernel_columns(
        docs, lambda: kernel, _RESULT_SCHEMA, _SLICE_BYTES, text=sanitize_text(text_col)
    )


def _find_runs_in_batch(min_words: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    words, text_offsets = _words(rows["text"])
    row_indices = np.repeat(np.arange(len(rows)), np.diff(text_offsets))
    # Encode each (row, word) pair as a symbol so texts share none and the batch can be searched as one sequence.
    _, symbols = np.unique(
        row_indices << 32 | words.dictionary_encode().indices.to_numpy(),
        return_inverse=True,
    )
    starts, periods, lengths = find_maximal_runs(symbols, min_words).T

    drop_start_counts, drop_end_counts = (
        np.bincount(starts + offsets, minlength=len(words) + 1)
        for offsets in (periods, lengths)
    )
    kept_indices = np.flatnonzero(
        np.cumsum(drop_start_counts - drop_end_counts)[:-1] == 0
    )
    kept_offsets = np.searchsorted(kept_indices, text_offsets)
    runs = pa.record_batch(
        {
            "start": starts - text_offsets[row_indices[starts]],
            "length": lengths,
            "period": periods,
        }
    )
    return pa.record_batch(
        {
            "n_words": np.diff(text_offsets),
            "runs": pa.ListArray.from_arrays(
                np.searchsorted(starts, text_offsets), runs.to_struct_array()
            ),
            "n_dropped": np.diff(text_offsets - kept_offsets),
            "collapsed_text": pc.binary_join(
                pa.ListArray.from_arrays(kept_offsets, words.take(kept_indices)), " "
            ),
        }
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split the texts on ASCII whitespace, returning a flat word array and the n + 1 offsets that delimit each text."""
    data, byte_offsets = to_utf8_buffer(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    follows_boundary = np.append(True, ~in_word)
    follows_boundary[byte_offsets] = True
    is_word_start = in_word & follows_boundary[:-1]
    word_offsets = np.flatnonzero(np.append(is_word_start[in_word], True)).astype(
        np.int32
    )
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data[in_word])
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), byte_offsets)
