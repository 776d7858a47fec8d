from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from everthen.llm.arrays import (
    HashIndex,
    value_counts,
    from_binary_array,
    number_distinct,
    factorize_frequent,
    pack,
    stable_argsort,
    to_binary_array,
    unpack,
)

# Includes duplicates and large values that differ only in their low-order bits.
NUMBERS = st.lists(
    st.integers(0, 3) | st.integers(2**64 - 4, 2**64 - 1) | st.integers(0, 2**64 - 1)
)


@settings(deadline=None, database=None)
@given(NUMBERS)
def test_argsort_is_exact_and_stable(numbers):
    assert list(stable_argsort(np.array(numbers, np.uint64))) == sorted(
        range(len(numbers)), key=numbers.__getitem__
    )


@settings(deadline=None, database=None)
@given(NUMBERS)
def test_number_distinct_assigns_codes_in_ascending_order(numbers):
    codes, distinct = number_distinct(np.array(numbers, np.uint64))
    assert (
        distinct.tolist() == sorted(set(numbers))
        and distinct[codes].tolist() == numbers
    )


@settings(deadline=None, database=None)
@given(NUMBERS, st.sampled_from([0.1, 1, 2, 2.5]))
def test_factorize_frequent_encodes_only_hashes_meeting_min_count(numbers, min_count):
    codes, frequent = factorize_frequent(np.array(numbers, np.uint64), min_count)
    expected = [
        number if numbers.count(number) >= min_count else None for number in numbers
    ]
    assert [int(frequent[code]) if code >= 0 else None for code in codes] == expected
    assert sorted(frequent.tolist()) == sorted(set(expected) - {None})


@settings(deadline=None, database=None)
@given(NUMBERS, st.sets(st.integers(0, 7)))
def test_pack_round_trips_with_any_zero_byte_planes(numbers, planes):
    values = np.array(numbers, np.uint64) & sum(255 << 8 * plane for plane in planes)
    assert unpack(pack(values)).view(np.uint64).tolist() == values.tolist()


def test_factorize_frequent_prefilters_rare_hashes_with_shared_leading_bits():
    hashes = np.r_[np.arange(20_000), [7] * 50].astype(np.uint64)
    with patch("pandas.factorize", wraps=pd.factorize) as factorize:
        assert factorize_frequent(hashes, 20)[1].tolist() == [7]
    assert sum(len(call.args[0]) for call in factorize.call_args_list) < 100


@settings(deadline=None, database=None)
@given(NUMBERS, NUMBERS, st.sampled_from([0, 255, 3000]))
def test_hash_index_matches_dict_lookup(numbers, extra_queries, num_random):
    random_keys = (
        np.random.default_rng(num_random)
        .integers(0, 2**64, 2 * num_random, np.uint64)
        .tolist()
    )
    positions = {
        key: position
        for position, key in enumerate(
            dict.fromkeys(numbers + random_keys[:num_random])
        )
    }
    queries = [0, *extra_queries, *random_keys, *numbers]
    actual = HashIndex(np.array(list(positions), np.uint64)).find(
        np.array(queries, np.uint64)
    )
    assert actual.tolist() == [positions.get(number, -1) for number in queries]


@settings(deadline=None, database=None)
@given(NUMBERS)
def test_value_counts_counts_each_distinct_value(numbers):
    actual = zip(*value_counts(np.array(numbers, np.uint64)))
    assert list(actual) == [
        (number, numbers.count(number)) for number in sorted(set(numbers))
    ]


@settings(deadline=None, database=None)
@given(st.lists(NUMBERS, max_size=4), st.integers(0, 2))
def test_binary_array_round_trips_from_any_slice_offset(rows, offset):
    binaries = to_binary_array(
        np.array(sum(rows, []), np.uint64), np.cumsum([0, *map(len, rows)])
    )
    assert from_binary_array(
        pa.chunked_array([binaries[offset:]]), np.uint64
    ).tolist() == sum(rows[offset:], [])
