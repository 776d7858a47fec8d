from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from everthen.llm.arrays import pack_deltas, unpack_ascending
from everthen.llm.words import Words, map_text_batches, shingles
from tests.llm.corpora import plain_shingles, split_on_whitespace

TEXTS = st.lists(st.none() | st.text("aAb \n\x0b\x00.é\u00a0", max_size=60), max_size=6)


def assert_one_to_one(items: list, hashes: np.ndarray) -> None:
    assert len(items) == len(hashes)
    assert len(set(items)) == len(set(hashes)) == len(set(zip(items, hashes)))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_map_one_to_one_to_hashes(texts):
    word_hashes = Words(pa.array(["skipped", *texts], pa.string())[1:]).hashes()
    assert list(word_hashes.counts) == [
        len(split_on_whitespace(text)) for text in texts
    ]
    assert_one_to_one(
        [word for text in texts for word in split_on_whitespace(text)],
        word_hashes.values,
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_shingles_ignore_case_and_punctuation_and_respect_text_boundaries(texts):
    shingle_hashes = shingles(Words.plain(pa.array(texts, pa.string())).hashes(), 5)
    assert_one_to_one(
        [shingle for text in texts for shingle in plain_shingles(text)],
        shingle_hashes.values,
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_delta_encoding_round_trips(numbers):
    values = np.array(sorted(numbers), np.uint64)
    assert list(unpack_ascending(pack_deltas(values)).view(np.uint64)) == sorted(
        numbers
    )


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # The bytes are corrupted on purpose.
    invalid_df = spark.sql("SELECT CAST(X'61FF2062' AS STRING) AS text")
    assert (
        invalid_df.select(
            map_text_batches(
                lambda texts: pa.array(Words.plain(texts).counts), "bigint", "text"
            )
        ).first()[0]
        == 2
    )
