"""Order MinHash sketches for near-duplicate detection, with banded alignment to verify candidates.

Each text is represented as a sequence of k-mers: hashes of k consecutive words. The edit similarity of two texts is
one minus the edit distance of these sequences divided by the longer length. See Marçais, DeBlasio, Pandey and
Kingsford, "Locality-sensitive hashing for the edit distance" (2019).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from everthen.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    odd_multipliers,
    positions_in_lists,
    run_lengths,
    to_list_array,
)
from everthen.llm.words import Words, shingles

_PARITY_BITS_PER_KMER = 8
_NARROW_BAND = 2048
_CELLS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class OrderMinHash:
    """Near-duplicate detector with a configurable similarity threshold and sketch parameters.

    Long texts at threshold `s` collide in a given sketch with probability at least `(s / (2 - s)) ** sampled`. With
    the defaults, the false negative rate across all 32 sketches is 1 in 75,000 for such pairs and 1 in 1,200 for the
    shortest texts. The rate is lower for more similar pairs.

    Attributes:
        similarity: the minimum edit similarity for near-duplicates.
        kmer_words: the number of words per k-mer.
        sampled: the number of k-mers per sketch.
        sketches: the number of independent sketches per text. Texts that collide in any sketch are candidates.
    """

    similarity: float = 0.8
    kmer_words: int = 5
    sampled: int = 3
    sketches: int = 32

    def __post_init__(self) -> None:
        if (
            not 0 < self.similarity <= 1
            or min(self.kmer_words, self.sampled, self.sketches) < 1
        ):
            raise ValueError(
                "the similarity must lie in (0, 1] and the counts must be positive"
            )

    def kmers(self, texts: pa.Array) -> RaggedArray:
        return shingles(Words.plain(texts).hashes(), self.kmer_words)

    def allowed_edits(self, lengths: np.ndarray) -> np.ndarray:
        return np.floor(lengths * (1 - self.similarity) + 1e-9).astype(np.int64)

    def describe(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word-sequence fingerprint (null if it has no words), k-mer count and sketches."""
        word_hashes = Words.plain(texts).hashes()
        fingerprints = np.zeros(len(texts), np.uint64)
        np.add.at(
            fingerprints,
            word_hashes.owners(),
            mix64(
                word_hashes.values
                ^ (
                    positions_in_lists(word_hashes.counts).astype(np.uint64)
                    * GOLDEN_RATIO_64
                )
            ),
        )
        kmers = shingles(word_hashes, self.kmer_words)
        columns = {
            "fingerprint": pa.array(
                fingerprints.view(np.int64), mask=word_hashes.counts == 0
            ),
            "kmers": pa.array(kmers.counts),
            "sketches": to_list_array(
                self._sketch(label_kmer_occurrences(kmers)).ravel(),
                self.sketches * (kmers.counts > 0),
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    def classes(self, texts: pa.Array, known_components: np.ndarray) -> np.ndarray:
        """Return, for each text, the lowest index in its connected component of near-duplicates.

        Each component is expanded from its first text, and its members are compared only with unassigned texts,
        so a cluster of near-duplicates costs about one alignment per text.

        Args:
            known_components: a component id per text. Texts with the same id are already known to be connected.
        """
        kmers = self.kmers(texts)
        unique_kmers = label_kmer_occurrences(kmers)
        sequences = kmers.split()
        kmer_sets = unique_kmers.split()
        parities = _parity_signatures(unique_kmers)

        def is_near_duplicate(left: int, right: int, max_edits: int) -> bool:
            overlap = len(
                np.intersect1d(kmer_sets[left], kmer_sets[right], assume_unique=True)
            )
            min_edits = max(kmers.counts[left], kmers.counts[right]) - overlap
            return min_edits <= max_edits and within_edit_distance(
                sequences[left], sequences[right], max_edits
            )

        component_ids = np.arange(len(texts))
        unassigned = component_ids.copy()
        while len(unassigned) > 1:
            root = unassigned[0]
            is_connected = known_components[unassigned] == known_components[root]
            frontier = []
            while is_connected.any() or frontier:
                component_ids[unassigned[is_connected]] = root
                frontier.extend(unassigned[is_connected])
                unassigned = unassigned[~is_connected]
                member = frontier.pop()
                max_edits = self.allowed_edits(
                    np.maximum(kmers.counts[unassigned], kmers.counts[member])
                )
                length_diffs = np.abs(kmers.counts[unassigned] - kmers.counts[member])
                candidates = np.flatnonzero(length_diffs <= max_edits)
                hamming_distances = np.bitwise_count(
                    parities[unassigned[candidates]] ^ parities[member]
                ).sum(axis=1)
                is_connected = np.zeros(len(unassigned), bool)
                for i in candidates[
                    hamming_distances + length_diffs[candidates]
                    <= 2 * max_edits[candidates]
                ]:
                    if not is_connected[i] and is_near_duplicate(
                        member, unassigned[i], int(max_edits[i])
                    ):
                        is_connected |= (
                            known_components[unassigned]
                            == known_components[unassigned[i]]
                        )
        return component_ids

    def _sketch(self, kmers: RaggedArray) -> np.ndarray:
        """Hash the `sampled` lowest-ranked k-mers in text order, for each permutation and each text with k-mers."""
        starts = kmers.starts()[kmers.counts > 0]
        counts = kmers.counts[kmers.counts > 0]
        # Pack each k-mer's position into the low bits of its rank, so the minimum also gives the argmin.
        position_mask = np.uint64(2**30 - 1)
        positions = positions_in_lists(kmers.counts).astype(np.uint64)
        sampled_indices = np.empty((self.sampled, len(starts), self.sketches), np.int64)
        for sketch_idx, multiplier in enumerate(odd_multipliers(self.sketches)):
            ranks = kmers.values * multiplier
            ranks &= ~position_mask
            ranks |= positions
            for sample_idx in range(self.sampled):
                min_indices = starts + (
                    np.minimum.reduceat(ranks, starts) & position_mask
                ).astype(np.int64)
                sampled_indices[sample_idx, :, sketch_idx] = np.where(
                    sample_idx < counts, min_indices, starts
                )
                ranks[sampled_indices[sample_idx, :, sketch_idx]] = np.iinfo(
                    np.uint64
                ).max
        hashes = odd_multipliers(self.sketches)
        for sampled_kmers in kmers.values[np.sort(sampled_indices, axis=0)]:
            hashes = mix64(hashes + sampled_kmers)
        return hashes.view(np.int64)


def label_kmer_occurrences(kmers: RaggedArray) -> RaggedArray:
    """Hash each k-mer with its occurrence index within its text, so repeated k-mers become distinct."""
    text_kmer_keys = kmers.values + kmers.owners().astype(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(text_kmer_keys, kind="stable")
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = positions_in_lists(run_lengths(text_kmer_keys[order]))
    return RaggedArray(mix64(kmers.values + occurrence * GOLDEN_RATIO_64), kmers.counts)


def within_edit_distance(left: np.ndarray, right: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `max_edits`.

    Only diagonals reachable within `max_edits` are computed. Each column of this band is stored as two bit vectors,
    marking vertical deltas of +1 and -1 (Myers 1999, in the banded form of Hyyrö 2003).
    Long sequences are first checked with a narrower band, which is sufficient for most near-duplicates.
    """
    columns, rows = sorted((left, right), key=len)
    length_diff = len(rows) - len(columns)
    if length_diff > max_edits:
        return False
    if not len(columns) or (
        max_edits > _NARROW_BAND and within_edit_distance(columns, rows, max_edits // 8)
    ):
        return True
    band_radius = (max_edits - length_diff) // 2
    band_mask = (1 << (length_diff + 2 * band_radius + 1)) - 1
    target_bit = 1 << (band_radius + length_diff)
    vert_pos = band_mask >> band_radius << band_radius
    vert_neg = (1 << band_radius) - 1
    distance = length_diff
    for match_mask in _band_match_masks(columns, rows, band_radius):
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        distance += not diag_zero & target_bit
        if distance > max_edits:
            return False
        horiz_pos = vert_neg | (band_mask ^ (diag_zero | vert_pos))
        horiz_neg = diag_zero & vert_pos
        vert_pos = horiz_neg | (band_mask ^ (diag_zero >> 1 | horiz_pos))
        vert_neg = diag_zero >> 1 & horiz_pos
    return True


def _band_match_masks(
    columns: np.ndarray, rows: np.ndarray, band_radius: int
) -> Iterator[int]:
    """Yield one bitmask per column, marking the rows in its band that match its symbol."""
    width = len(rows) - len(columns) + 2 * band_radius + 1
    padding = np.full(band_radius, np.iinfo(rows.dtype).max, rows.dtype)
    bands = np.lib.stride_tricks.sliding_window_view(
        np.concatenate([padding, rows, padding]), width
    )
    batch_size = 1 + _CELLS_PER_BATCH // width
    for start in range(0, len(columns), batch_size):
        matches = (
            bands[start : start + batch_size]
            == columns[start : start + batch_size, None]
        )
        masks = np.packbits(matches, axis=1, bitorder="little")
        packed, mask_size = masks.tobytes(), masks.shape[1]
        yield from [
            int.from_bytes(packed[i : i + mask_size], "little")
            for i in range(0, len(packed), mask_size)
        ]


def _parity_signatures(kmers: RaggedArray) -> np.ndarray:
    """XOR each text's k-mers into a bit signature. A substitution flips at most two bits; other edits flip one."""
    num_blocks = 1 + _PARITY_BITS_PER_KMER * len(kmers.values) // (
        64 * len(kmers.counts)
    )
    parities = np.zeros(len(kmers.counts) * num_blocks, np.uint64)
    indices = kmers.owners() * num_blocks + (
        (kmers.values >> np.uint64(6)) % np.uint64(num_blocks)
    ).astype(np.int64)
    np.bitwise_xor.at(parities, indices, np.uint64(1) << (kmers.values & np.uint64(63)))
    return parities.reshape(-1, num_blocks)
