"""Benchmark contamination detection using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is near zero between a short item and a long document even when the
document contains the item. Items are therefore partitioned by size, and each partition splits the documents into
overlapping windows just large enough for its largest item. Containment in a window then implies a minimum Jaccard
similarity, which determines how many hash functions the partition needs. An item and a window that share a MinHash
value are a candidate pair, and every candidate is verified against all shingles of the whole document. The
containment-to-Jaccard conversion follows Zhu, Nargesian, Pu and Miller, "LSH Ensemble" (2016).

The index is sent to the search tasks, so documents are read once and never shuffled. Tasks build it in blocks and
write it to shared storage. A single block is shipped in the UDF closure; multiple blocks are read one at a time.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    inline,
    input_file_name,
    make_valid_utf8,
    octet_length,
    size,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from everthen.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    batch_slices,
    find,
    odd_multipliers,
    positions_in_lists,
    spans,
    to_list_array,
)
from everthen.llm.words import Words, shingles, text_chunks
from everthen.session import stored

_MIN_STRIDE = 8
_INDEX_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings that determine when a document contains a benchmark item.

    Attributes:
        threshold: minimum fraction of the item's distinct shingles that must appear in the document.
        shingle_words: number of words per shingle. Case, ASCII punctuation and whitespace are ignored.
        miss_rate: maximum probability that candidate generation misses a passage exactly at the threshold.
        block_bytes: bytes of benchmark text per index block. This bounds memory use per task.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-4
    block_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], the miss rate in (0, 1), and a shingle needs words"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Return `doc_id`, `item_id` and the exact `containment` for each document and benchmark item it contains.

    Texts that are null, empty or shorter than one shingle never match. Long texts are not truncated. Every row of
    either input is processed independently, even with a null or duplicate id. Other columns are ignored, and the
    result is empty if either input is empty.

    Args:
        docs: `doc_id` and `text`.
        benchmark: `item_id` and `text`.
    """
    return stored(
        docs.select("doc_id", inline(_find_contained_items("text", benchmark, rule))),
        "leaks",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Return the rows of `docs` that have no `find_leaks` match, preserving all columns."""
    return docs.where(size(_find_contained_items("text", benchmark, rule)) == 0)


def _find_contained_items(
    text_col: str, benchmark: DataFrame, rule: ContainmentConfig
) -> Column:
    """Return an array column of `(item_id, containment)` for the items in each text, across all index blocks."""
    match_schema = (
        StructType()
        .add("item_id", benchmark.schema["item_id"].dataType)
        .add("containment", "double")
    )
    index_df = _build_serialized_index(benchmark, rule)
    match_type = to_arrow_type(match_schema)
    blocks = sorted(
        map(tuple, index_df.select("block", input_file_name()).distinct().collect())
    )
    preloaded_index = (
        _BenchmarkIndex.from_pieces(index_df.toArrow()) if len(blocks) == 1 else None
    )

    @arrow_udf(ArrayType(match_schema))
    def search(texts: pa.Array) -> pa.Array:
        chunks = text_chunks([pa.record_batch({"text": texts})], _INDEX_CHUNK_BYTES)
        chunks = [_shingle_texts(chunk["text"], rule) for chunk in chunks]
        doc_indices = [np.empty(0, np.int64)]
        matches = [pa.array([], match_type)]
        for block_id, path in blocks:
            index = preloaded_index or _read_index(block_id, path)
            doc_offset = 0
            for docs in chunks:
                chunk_doc_indices, chunk_matches = index.search(docs, rule.threshold)
                doc_indices.append(doc_offset + chunk_doc_indices)
                matches.append(chunk_matches.cast(match_type))
                doc_offset += len(docs.counts)
            del index
        doc_indices = np.concatenate(doc_indices)
        sorted_matches = pa.concat_arrays(matches).take(
            np.argsort(doc_indices, kind="stable")
        )
        return to_list_array(
            sorted_matches, np.bincount(doc_indices, minlength=len(texts))
        )

    return search(make_valid_utf8(text_col))


def _build_serialized_index(benchmark: DataFrame, rule: ContainmentConfig) -> DataFrame:
    """Build an index for each `block` of items and store it as binary chunks keyed by byte offset."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, chunk in enumerate(
            text_chunks(batches, rule.block_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            data = _BenchmarkIndex.of(chunk, rule).to_bytes()
            for offset in range(0, len(data), _INDEX_CHUNK_BYTES):
                yield pa.record_batch(
                    {
                        "block": [block_id],
                        "piece": [offset],
                        "data": [data[offset : offset + _INDEX_CHUNK_BYTES]],
                    }
                )

    items = benchmark.select("item_id", make_valid_utf8("text").alias("text"))
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    index_df = items.repartition(1 + total_bytes // rule.block_bytes).mapInArrow(
        build_blocks, "block long, piece long, data binary"
    )
    return stored(index_df, "benchmark-index")


def _read_index(block_id: int, path: str) -> _BenchmarkIndex:
    # PyArrow uses the s3:// scheme where Hadoop uses s3a://.
    return _BenchmarkIndex.from_pieces(
        pq.read_table(
            path.replace("s3a://", "s3://", 1), filters=[("block", "=", block_id)]
        )
    )


class _SizePartition:
    """MinHash index for items with more than `stride / 2` and at most `stride` shingles."""

    def __init__(
        self,
        stride: int,
        num_hashes: int,
        minhashes: np.ndarray,
        item_indices: np.ndarray,
    ) -> None:
        self.stride = stride
        self.functions = num_hashes
        self.minima = minhashes
        self.items = item_indices
        self._occupied = np.zeros(1 << max(18, (8 * len(minhashes)).bit_length()), bool)
        self._occupied[self._cells(minhashes)] = True

    @classmethod
    def of(
        cls,
        stride: int,
        item_indices: np.ndarray,
        items: RaggedArray,
        rule: ContainmentConfig,
    ) -> _SizePartition:
        # A window is two strides long. Jaccard similarity is lowest for the smallest item exactly at the threshold.
        min_overlap = rule.threshold * items.counts.min()
        min_jaccard = min_overlap / (2 * stride + items.counts.min() - min_overlap)
        num_hashes = math.ceil(math.log(rule.miss_rate) / math.log1p(-min_jaccard))
        minhashes = _minhash_signatures(
            items.values, items.starts(), num_hashes
        ).ravel()
        order = np.argsort(minhashes)
        return cls(
            stride,
            num_hashes,
            minhashes[order],
            np.tile(item_indices.astype(np.int32), num_hashes)[order],
        )

    def candidates(
        self, minhashes: np.ndarray, doc_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield document and item indices that share a MinHash value, given each stride's signature and document."""
        minhashes = minhashes[: self.functions]
        windows = minhashes.copy()
        np.minimum(
            minhashes[:, :-1],
            minhashes[:, 1:],
            out=windows[:, :-1],
            where=doc_indices[:-1] == doc_indices[1:],
        )
        filter_hits = np.flatnonzero(self._occupied[self._cells(windows.ravel())])
        starts, ends = (
            np.searchsorted(self.minima, windows.ravel()[filter_hits], side)
            for side in ("left", "right")
        )
        docs = doc_indices[filter_hits % len(doc_indices)]
        counts = ends - starts
        for batch in batch_slices(counts * self.stride, 1 << 21):
            yield np.repeat(docs[batch], counts[batch]), self.items[
                spans(starts[batch], counts[batch])
            ]

    def _cells(self, minhashes: np.ndarray) -> np.ndarray:
        return minhashes & np.uint32(len(self._occupied) - 1)


class _BenchmarkIndex:
    """Index of one block of benchmark items, holding their distinct shingles and size-partitioned MinHash values."""

    def __init__(
        self, ids: pa.Array, items: RaggedArray, partitions: list[_SizePartition]
    ) -> None:
        self._ids = ids
        self._items = items
        self._partitions = partitions

    @classmethod
    def of(cls, block: pa.RecordBatch, rule: ContainmentConfig) -> _BenchmarkIndex:
        all_shingles = _shingle_texts(block["text"], rule)
        _, unique_indices = np.unique(
            _shingle_text_keys(all_shingles.values, all_shingles.owners()),
            return_index=True,
        )
        sizes = np.bincount(all_shingles.owners()[unique_indices], minlength=len(block))
        items = RaggedArray(all_shingles.values[np.sort(unique_indices)], sizes)
        strides = 2 ** np.ceil(
            np.log2(np.maximum(all_shingles.counts, _MIN_STRIDE))
        ).astype(np.int64) * (sizes > 0)
        indices_by_stride = {
            int(stride): np.flatnonzero(strides == stride)
            for stride in np.unique(strides)
            if stride
        }
        partitions = [
            _SizePartition.of(stride, indices, items.take(indices), rule)
            for stride, indices in indices_by_stride.items()
        ]
        return cls(block["item_id"], items, partitions)

    @classmethod
    def from_pieces(cls, chunks: pa.Table) -> _BenchmarkIndex:
        with np.load(
            io.BytesIO(b"".join(chunks.sort_by("piece")["data"].to_pylist()))
        ) as archive:
            ids, values, sizes, partition_params, *partition_arrays = archive.values()
        partitions = [
            _SizePartition(*params, *arrays)
            for params, *arrays in zip(
                partition_params.tolist(), partition_arrays[::2], partition_arrays[1::2]
            )
        ]
        return cls(
            pa.ipc.open_stream(ids.tobytes()).read_next_batch()["id"],
            RaggedArray(values, sizes),
            partitions,
        )

    def to_bytes(self) -> bytes:
        batch = pa.record_batch({"id": self._ids})
        id_buffer = io.BytesIO()
        output = io.BytesIO()
        with pa.ipc.new_stream(id_buffer, batch.schema) as stream:
            stream.write(batch)
        partition_params = [
            (partition.stride, partition.functions) for partition in self._partitions
        ]
        partition_arrays = (
            array
            for partition in self._partitions
            for array in (partition.minima, partition.items)
        )
        np.savez(
            output,
            np.frombuffer(id_buffer.getvalue(), np.uint8),
            *self._items,
            partition_params,
            *partition_arrays,
        )
        return output.getvalue()

    def search(
        self, docs: RaggedArray, threshold: float
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the document index and `(item_id, containment)` of each match in the shingled documents."""
        doc_keys = np.sort(_shingle_text_keys(docs.values, docs.owners()))
        matches: dict[int, float] = {}
        for doc_indices, item_indices in self._candidates(docs):
            pairs = np.unique(doc_indices << 32 | item_indices)
            item_shingles = self._items.take(pairs & 0xFFFFFFFF)
            is_in_doc = (
                find(
                    doc_keys,
                    _shingle_text_keys(
                        item_shingles.values,
                        np.repeat(pairs >> 32, item_shingles.counts),
                    ),
                )
                >= 0
            )
            containment = (
                np.bincount(item_shingles.owners(), is_in_doc, len(pairs))
                / item_shingles.counts
            )
            matches.update(
                zip(
                    pairs[containment >= threshold],
                    containment[containment >= threshold],
                )
            )
        pairs = np.array(sorted(matches), np.int64)
        columns = [
            self._ids.take(pairs & 0xFFFFFFFF),
            pa.array([matches[pair] for pair in pairs], pa.float64()),
        ]
        return pairs >> 32, pa.StructArray.from_arrays(
            columns, ["item_id", "containment"]
        )

    def _candidates(self, docs: RaggedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs, hashing shingles once and deriving each partition's signatures from the previous."""
        if not len(docs.values):
            return
        doc_indices = docs.owners()
        offsets = positions_in_lists(docs.counts)
        minhashes = None
        for partition in self._partitions:
            starts = np.flatnonzero(offsets % partition.stride == 0)
            if minhashes is None:
                minhashes = _minhash_signatures(
                    docs.values, starts, max(p.functions for p in self._partitions)
                )
            else:
                minhashes = minhashes[:, _padded_run_indices(starts, len(offsets))].min(
                    axis=1
                )
            doc_indices = doc_indices[starts]
            offsets = offsets[starts]
            yield from partition.candidates(minhashes, doc_indices)


def _shingle_texts(texts: pa.Array, rule: ContainmentConfig) -> RaggedArray:
    return shingles(Words.plain(texts).hashes(), rule.shingle_words)


def _shingle_text_keys(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Combine each shingle hash with the index of its text into a single 64-bit key."""
    return hashes + text_indices.astype(np.uint64) * GOLDEN_RATIO_64


def _padded_run_indices(starts: np.ndarray, end: int) -> np.ndarray:
    """Return the indices of consecutive runs, one column per run. Short runs are padded with their last index."""
    last_indices = np.r_[starts[1:], end] - 1
    return np.minimum(
        starts + np.arange((last_indices - starts).max() + 1)[:, None], last_indices
    )


def _minhash_signatures(
    hashes: np.ndarray, starts: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute MinHash signatures for consecutive runs of shingles, one row per hash function."""
    runs = hashes.astype(np.uint32)[_padded_run_indices(starts, len(hashes))]
    return np.stack(
        [
            (runs * multiplier).min(axis=0)
            for multiplier in odd_multipliers(num_hashes).astype(np.uint32)
        ]
    )
