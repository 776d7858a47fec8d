"""Vectorized tokenization of text batches into hashed words and shingles, without a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from everthen.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    batch_slices,
    mix64,
    positions_in_lists,
    spans,
)

# Translation tables that map word bytes to 1 and delimiters to 0.
_NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
_LETTER_OR_DIGIT = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_CHUNK_BYTES = 1 << 20
# Estimated size of a row excluding its text. This limits the number of empty texts per chunk.
_ROW_OVERHEAD_BYTES = 32


class Words:
    """A batch of tokenized texts, with words stored as UTF-8 byte ranges. A null text has no words.

    Attributes:
        text_bytes: each text's bytes plus a trailing space.
        starts, lengths: each word's byte offset and length in `text_bytes`.
        counts: the number of words in each text.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes = _NOT_SPACE) -> None:
        """Tokenize `texts`, splitting on ASCII whitespace by default."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        sizes = pc.binary_length(terminated).to_numpy().astype(np.int64)
        self._padded = terminated.buffers()[2].to_pybytes()[: sizes.sum()] + b" " * 8
        is_word_byte = np.frombuffer(self._padded.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.text_bytes = RaggedArray(np.frombuffer(self._padded, np.uint8)[:-8], sizes)
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.counts = np.diff(np.searchsorted(self.starts, np.cumsum(sizes)), prepend=0)

    @classmethod
    def plain(cls, texts: pa.Array) -> Words:
        """Tokenize into lowercase alphanumeric words. All non-ASCII characters are treated as letters."""
        return cls(pc.utf8_lower(texts), _LETTER_OR_DIGIT)

    def hashes(self) -> RaggedArray:
        """Compute a 64-bit hash of each full word, processing eight bytes at a time."""
        hashes = mix64(self._octets(self.starts, self.lengths))
        long_words = np.flatnonzero(self.lengths > 8)
        num_extra_blocks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, num_extra_blocks)
        offset = 8 * (positions_in_lists(num_extra_blocks) + 1)
        blocks = self._octets(
            self.starts[word_idx] + offset, self.lengths[word_idx] - offset
        )
        np.add.at(
            hashes, word_idx, mix64(blocks + offset.astype(np.uint64) * GOLDEN_RATIO_64)
        )
        return RaggedArray(
            hashes + self.lengths.astype(np.uint64) * GOLDEN_RATIO_64, self.counts
        )

    def stem_hashes(self, size: int) -> np.ndarray:
        """Hash the first `size` bytes (at most eight) of each word."""
        return mix64(
            self._octets(self.starts, np.minimum(self.lengths, size)) * GOLDEN_RATIO_64
            + np.uint64(size)
        )

    def _octets(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(
            len(self._padded) - 7, "<u8", self._padded, strides=(1,)
        )
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def shingles(words: RaggedArray, size: int) -> RaggedArray:
    """Hash every window of `size` consecutive words, in text order. Texts with fewer words have no shingles."""
    num_windows = max(len(words.values) - size + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(size):
        hashes *= GOLDEN_RATIO_64
        hashes += words.values[offset : offset + num_windows]
    counts = np.maximum(words.counts - size + 1, 0)
    return RaggedArray(mix64(hashes[spans(words.starts(), counts)]), counts)


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], dtype: str, text: Column | str
) -> Column:
    """Apply `func` to a text column in batches of about one megabyte, without splitting individual texts."""

    @arrow_udf(dtype)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[rows])
                for rows in batch_slices(_estimate_row_bytes(texts), _CHUNK_BYTES)
            ]
        )

    return apply_in_chunks(make_valid_utf8(text))


def text_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition's rows so that each batch has about `target_bytes` bytes in its `text` column."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = _estimate_row_bytes(batch["text"])
        for rows in batch_slices(sizes, min(target_bytes, _CHUNK_BYTES)):
            buffer.append(batch[rows])
            buffered_bytes += sizes[rows].sum()
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
