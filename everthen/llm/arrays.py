"""Executor-side NumPy helpers for hashing, ragged arrays and serializing arrays for a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """Variable-length lists stored as a flat array of values and the length of each list."""

    values: np.ndarray
    counts: np.ndarray

    def starts(self) -> np.ndarray:
        return np.cumsum(self.counts) - self.counts

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def take(self, indices: np.ndarray) -> RaggedArray:
        counts = self.counts[indices]
        return RaggedArray(self.values[spans(self.starts()[indices], counts)], counts)

    def split(self) -> list[np.ndarray]:
        return np.split(self.values, np.cumsum(self.counts))[:-1]


class HashIndex:
    """A hash index for vectorized lookups over distinct 64-bit keys.

    Each slot of a sparse table stores the first key that hashes to it, so most lookups take a single branchless
    probe. Only colliding keys fall back to a regular hash table.
    """

    def __init__(self, keys: np.ndarray) -> None:
        # Key ids start at 1, and 0 marks an empty slot.
        self._keys = np.insert(keys.view(np.uint64), 0, 0)
        self._bits = len(keys).bit_length() + 2
        slots = _cells(self._keys[1:], self._bits)
        key_ids = np.arange(1, len(keys) + 1, dtype=np.min_scalar_type(len(keys)))
        self._table = np.zeros(1 << self._bits, key_ids.dtype)
        self._table[slots[::-1]] = key_ids[::-1]
        stored_ids = self._table.take(slots)
        collisions = np.flatnonzero(stored_ids != key_ids)
        self._shares_cell = np.zeros(len(self._keys), bool)
        self._shares_cell[stored_ids[collisions]] = True
        self._displaced = pd.Index(mix64(self._keys[collisions + 1]))
        self._their_numbers = np.r_[collisions + 1, 0]

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of each query in the keys, or -1 if not found."""
        queries = queries.view(np.uint64)
        key_ids = self._table.take(_cells(queries, self._bits)).astype(np.int64)
        found = self._keys.take(key_ids) == queries
        unresolved = np.flatnonzero(self._shares_cell.take(key_ids) & ~found)
        key_ids *= found
        if len(unresolved):
            key_ids[unresolved] = self._their_numbers[
                self._displaced.get_indexer(mix64(queries[unresolved]))
            ]
        key_ids -= 1
        return key_ids


def _cells(values: np.ndarray, bits: int) -> np.ndarray:
    """Hash unsigned integers into `2 ** bits` slots. The multiplier spreads out values with the same high bits."""
    slots = values * GOLDEN_RATIO_64
    slots >>= 64 - bits
    return slots.view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def odd_multipliers(count: int) -> np.ndarray:
    """Generate deterministic odd multipliers, each defining a different permutation of well-mixed hashes."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ) | np.uint64(1)


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def positions_in_lists(counts: np.ndarray) -> np.ndarray:
    """Return each value's index within its list, given the list lengths."""
    return spans(np.zeros_like(counts), counts)


def run_lengths(sorted_values: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive equal values."""
    run_starts = np.flatnonzero(
        np.r_[True, sorted_values[1:] != sorted_values[:-1]][: len(sorted_values)]
    )
    return np.diff(run_starts, append=len(sorted_values))


def find(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in an ascending array using binary search, or -1 if not found."""
    if not len(sorted_values):
        return np.full(len(queries), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == queries, indices, -1)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable `argsort` of non-negative 64-bit integers.

    Sorting values is several times faster than `argsort`, so each key's index is packed into its low bits. Keys too
    wide to fit have their own low bits truncated, and a second pass corrects the nearly sorted result.
    """
    keys, index_bits = keys.view(np.uint64), len(keys).bit_length()
    excess_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed_keys = keys >> excess_bits << index_bits | np.arange(
        len(keys), dtype=np.uint64
    )
    packed_keys.sort()
    order = packed_keys.view(np.int64)
    order &= (1 << index_bits) - 1
    return order[np.argsort(keys[order], kind="stable")] if excess_bits else order


def number_distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize unsigned hashes into integer codes and the ascending distinct hashes that the codes index."""
    order = stable_argsort(hashes)
    codes = np.empty(len(hashes), np.int64)
    sorted_hashes = hashes.take(order)
    is_run_start = _run_start_mask(sorted_hashes)
    codes[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return codes, sorted_hashes.compress(is_run_start)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts. Sorts the input in place."""
    values.sort()
    run_starts = np.flatnonzero(_run_start_mask(values))
    return values.take(run_starts), np.diff(run_starts, append=len(values))


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    return np.r_[True, sorted_values[1:] != sorted_values[:-1]][: len(sorted_values)]


def factorize_frequent(
    hashes: np.ndarray, min_count: float
) -> tuple[np.ndarray, np.ndarray]:
    """Factorize unsigned hashes occurring at least `min_count` times into (codes, uniques). Others get code -1."""
    # A slot's count is an upper bound on the count of any hash in it, which prunes most rare hashes.
    slots = _cells(hashes, max(len(hashes).bit_length() - 2, 1))
    codes = np.full(len(hashes), -1)
    slot_mask = np.bincount(slots) >= min_count
    candidates = np.flatnonzero(slot_mask.take(slots))
    hashes = hashes.take(candidates)
    hash_ids = np.cumsum(slot_mask, dtype=np.int32).take(
        slots.take(candidates)
    ) - np.int64(1)
    # One hash per slot reuses the slot's id, so only collisions need a hash table.
    slot_hashes = np.empty(np.count_nonzero(slot_mask), np.uint64)
    slot_hashes[hash_ids] = hashes
    collisions = np.flatnonzero(slot_hashes.take(hash_ids) != hashes)
    collision_ids, collision_hashes = pd.factorize(hashes[collisions])
    hash_ids[collisions] = collision_ids + len(slot_hashes)
    is_frequent = np.bincount(hash_ids) >= min_count
    codes[candidates] = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1).take(
        hash_ids
    )
    return codes, np.concatenate([slot_hashes, collision_hashes])[is_frequent]


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices, each with a total size of at most `limit` plus the size of its last item."""
    lengths = run_lengths((np.cumsum(sizes) - sizes) // limit)
    return (
        slice(end - length, end)
        for end, length in zip(np.cumsum(lengths).tolist(), lengths.tolist())
    )


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(counts)].astype(np.int32), values
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy Arrow binary array by splitting `values` at the given element offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_binary_array(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decode all rows of an Arrow binary column into one flat NumPy array."""
    if not len(column):
        return np.empty(0, dtype)
    rows = column.cast(pa.large_binary()).combine_chunks()
    _, offsets, data = rows.buffers()
    start, end = np.frombuffer(offsets, np.int64, len(rows) + 1, 8 * rows.offset)[
        [0, -1]
    ]
    return np.frombuffer(data[start:end], dtype)


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit values with zstd, splitting them into byte planes so small values compress well.

    The header stores the value count and a bitmask of the planes present. All-zero planes are omitted.
    """
    values = np.ascontiguousarray(values).view(np.uint64)
    plane_ids = [
        plane
        for plane, bits in enumerate(np.bitwise_or.reduce(values).tobytes())
        if bits
    ]
    planes = b"".join(values.view(np.uint8)[plane::8].copy() for plane in plane_ids)
    header = len(values) << 8 | sum(1 << plane for plane in plane_ids)
    return header.to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    count = int.from_bytes(packed[1:8], "little")
    plane_ids = [plane for plane in range(8) if packed[0] >> plane & 1]
    planes = np.frombuffer(
        pa.decompress(packed[8:], count * len(plane_ids), "zstd", asbytes=True),
        np.uint8,
    )
    buffer = np.zeros(8 * count, np.uint8)
    for plane, data in zip(plane_ids, planes.reshape(len(plane_ids), count)):
        buffer[plane::8] = data
    return buffer.view(np.int64)


def pack_deltas(values: np.ndarray) -> bytes:
    return pack(np.diff(values.view(np.int64), prepend=0))


def unpack_ascending(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed))
