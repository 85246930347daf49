"""Join wide rows to a lookup table that matches only some of them, using a Bloom filter to avoid shuffling the rest."""

from __future__ import annotations

import math
from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.tables import temp_column_name
from halfstar.operators.joins import lookup
from halfstar.operators.skew import fits_broadcast
from halfstar.sources.scratch import materialize

# Maximum number of 64-bit words in the Bloom filter, which bounds its broadcast size.
MAX_FILTER_WORDS = 1 << 21

# These settings give a false positive rate of about 1 in 30.
_KEYS_PER_WORD = 8
_BITS_PER_KEY = 4


def bloom_filtered_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: Literal["left", "semi"] = "left",
    max_words: int = MAX_FILTER_WORDS,
    **options: Any,
) -> DataFrame:
    """Run `lookup` against a materialized table, joining only the rows that pass a Bloom filter of its keys.

    The filter is skipped if `lookup_df` can be broadcast or has too many keys for a filter of `max_words` words.
    """
    if (
        fits_broadcast(lookup_df)
        or not 0
        < (n_words := math.ceil(lookup_df.count() / _KEYS_PER_WORD))
        <= max_words
    ):
        return lookup(df, lookup_df, key, how, **options)
    index_col = temp_column_name()
    word_col = temp_column_name()
    word_index = F.pmod(
        F.shiftright(F.xxhash64(key), 6 * _BITS_PER_KEY), F.lit(n_words)
    )
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    key_mask = F.expr(" | ".join(bit_exprs))
    bloom_df = F.broadcast(
        materialize(
            lookup_df.groupBy(word_index.alias(index_col)).agg(
                F.bit_or(key_mask).alias(word_col)
            )
        )
    )
    might_contain = (word_index == F.col(index_col)) & (
        F.col(word_col).bitwiseAND(key_mask) == key_mask
    )
    joined_df = lookup(
        df.join(bloom_df, might_contain, "semi"), lookup_df, key, how, **options
    )
    return (
        joined_df
        if how == "semi"
        else joined_df.unionByName(
            df.join(bloom_df, might_contain, "anti"), allowMissingColumns=True
        )
    )
