"""Bloom filter for pre-filtering rows before a selective join, reducing shuffle volume."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, expr, pmod, shiftright

_KEYS_PER_WORD = 4
_MAX_WORDS = 1 << 22
# Offsets of the three 6-bit hash fields that select bits within a word. The remaining bits select the word.
_HASH_BIT_OFFSETS = (0, 6, 12)


def bloom_might_contain(hashes_df: DataFrame, hash_col: Column | str) -> Column:
    """Return a boolean column testing whether `hash_col` may be in the single-column `hashes_df`.

    There are no false negatives and about 1% false positives. The filter is capped at 32 MB, so the false positive
    rate rises beyond 16 million hashes. Use it only as a pre-filter for an exact join, never as a replacement.
    """
    num_words = min(_MAX_WORDS, 1 + hashes_df.count() // _KEYS_PER_WORD)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {offset}) & 63))"
        for offset in _HASH_BIT_OFFSETS
    )
    word_masks = (
        hashes_df.toDF("hash")
        .groupBy(pmod(shiftright("hash", 18), num_words))
        .agg(bit_or(expr(mask_expr)))
        .toArrow()
    )
    bitset = np.zeros(num_words, np.int64)
    bitset[word_masks[0].to_numpy()] = word_masks[1].to_numpy()

    @arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        hashes = hashes.to_numpy()
        words = bitset[(hashes >> 18) % num_words]
        return pa.array(
            np.all(
                [words >> (hashes >> offset & 63) & 1 for offset in _HASH_BIT_OFFSETS],
                axis=0,
            )
        )

    return might_contain(hash_col)
