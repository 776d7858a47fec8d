"""Weighted mixing of data sources into shards of fixed-length blocks.

Each source's documents are concatenated in pseudorandom order and split into blocks. For every output shard, the
number of slots per source is sampled from a multinomial distribution. A source's n-th slot receives the block at
position n of a pseudorandom permutation that changes each epoch, so no block repeats until all have been used.
Slots are then joined to blocks on the block index, where each join key has at most one slot per epoch.

Planning uses only document sizes. Text is shuffled once, and only when the caller requests it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    count,
    inline,
    isnull,
    lit,
    regexp_extract_all,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from everthen.llm.arrays import GOLDEN_RATIO_64, mix64, spans
from everthen.llm.rows import deduplicate_by_key
from everthen.llm.words import Words, map_text_batches
from everthen.session import scratch, get_shuffle_partitions, stored

# Multinomial sampling needs all sources in memory on one machine, so their number is capped.
MAX_SOURCES = 1 << 20
_MAX_RUNS = 4096
_DOCUMENTS_PER_SORT = 100_000
_WORD_WITH_SPACING = r"\s*+\S++\s*+"


@dataclass(frozen=True)
class MixConfig:
    """Sampling settings for a mix. Tokens are words delimited by ASCII whitespace.

    Attributes:
        weights: a mapping from source to weight, where missing sources default to 0, or a function that takes all
            sources (sorted, null last) and returns their weights.
        total_share: size of the mix as a multiple of the corpus word count.
        max_passes: maximum number of epochs per source. The excess is redistributed to other sources by weight.
        block_words: words per block. Only a source's final block and its last sampled block can be shorter.
        shard_blocks: number of block slots per shard.
    """

    weights: (
        Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]
    )
    total_share: float = 1.0
    max_passes: float = 1.0
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def targets(self, sources: Sequence[str | None], sizes: np.ndarray) -> np.ndarray:
        raw_weights = (
            self.weights(sources)
            if callable(self.weights)
            else [self.weights.get(name, 0) for name in sources]
        )
        weights = np.array(raw_weights, float)
        limits = self.max_passes * sizes.astype(float)
        if len(weights) != len(sources) or not np.all(weights >= 0):
            raise ValueError("every source needs a weight that is not negative")
        capped = np.zeros(len(sources), bool)
        while True:
            remaining_words = self.total_share * sizes.sum() - limits[capped].sum()
            targets = np.where(
                capped,
                limits,
                remaining_words * weights / (weights[~capped].sum() or 1),
            )
            if not np.any(targets > limits):
                return targets
            capped |= targets > limits


@dataclass(frozen=True)
class MixPlan:
    """A planned mix, available as spans, text blocks, documents or a report.

    Attributes:
        spans: one row per document span in a slot: `shard`, `slot`, `offset` within the block, `source`, `epoch`
            (zero-based, per source), `doc_id`, `first_word` and `words`, plus the join keys `row_key` and `start`.
        layout: one row per document, with its `size` and its `start` word offset within its source.
    """

    docs: DataFrame
    layout: DataFrame
    spans: DataFrame

    def report(self) -> DataFrame:
        """Return each document's `doc_id`, `size` and words `taken`, with its `source`, `source_size` and `target`."""
        sampled_words = self.spans.groupBy("row_key", "start").agg(
            F.sum("words").alias("taken")
        )
        return self.layout.join(sampled_words, ["row_key", "start"], "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def blocks(self, separator: str = "\n\n") -> DataFrame:
        """Return one row per slot: `shard`, `slot`, `source`, `words`, `doc_ids` and `text` joined by `separator`."""
        span = struct("first_word", "words", "shard", "slot", "offset")
        # Duplicate rows have different start offsets, so each list is bounded by one document's epochs and blocks.
        doc_spans = self._with_rows(
            self.spans.groupBy("row_key", "start").agg(
                collect_list(span).alias("spans")
            )
        )
        span_texts = doc_spans.select(
            "row.doc_id",
            "row.source",
            inline(arrays_zip("spans", _span_texts().alias("text"))),
        )
        sorted_spans = array_sort(
            collect_list(struct("spans.offset", "doc_id", "text"))
        )
        return span_texts.groupBy("spans.shard", "spans.slot", "source").agg(
            F.sum("spans.words").alias("words"),
            sorted_spans["doc_id"].alias("doc_ids"),
            array_join(sorted_spans["text"], separator).alias("text"),
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it, with `text` reduced to the sampled words."""
        epoch_spans = self.spans.groupBy("row_key", "start", "epoch").agg(
            (F.sum("words") == F.max("size")).alias("whole"),
            array_sort(collect_list(struct("first_word", "words"))).alias("spans"),
        )
        text = when(col("whole"), col("row.text")).otherwise(
            array_join(_span_texts(), "")
        )
        return (
            self._with_rows(epoch_spans)
            .select(col("row").withField("text", text).alias("row"))
            .select("row.*")
        )

    def _with_rows(self, doc_spans: DataFrame) -> DataFrame:
        return deduplicate_by_key(self.docs, _row_key()).join(doc_spans, "row_key")


def mix_sources(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan a mix that meets each source's target to the nearest word. Deterministic for the same rows and config.

    Null is treated as a regular source. Null or empty texts have size 0 and appear in no block; long texts span
    multiple blocks. Every row counts as a document, including duplicates and rows with a null id. Other columns do
    not affect the plan and are preserved by `MixPlan.documents`. Empty input produces an empty mix.

    Args:
        docs: `doc_id`, `source` and `text`.
    """
    spark = docs.sparkSession
    word_count = map_text_batches(
        lambda texts: pa.array(Words(texts).counts), "bigint", "text"
    )
    with scratch(spark, "mix") as persist:
        source = col("source").cast("string")
        doc_sizes = persist(
            docs.select(
                "doc_id", source, _row_key().alias("row_key"), word_count.alias("size")
            )
        )
        totals = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias("documents")
        )
        totals = (
            totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).toArrow()
        )
        if len(totals) > MAX_SOURCES:
            raise ValueError(
                f"cannot weigh more than {MAX_SOURCES} sources; put them in groups first"
            )
        sizes = totals["source_size"].to_numpy()
        targets = config.targets(totals["source"].to_pylist(), sizes)
        sources = totals.append_column("target", [targets]).append_column(
            "number", [np.arange(len(sizes))]
        )
        max_source_docs = totals["documents"].to_numpy().max(initial=0)
        layout = stored(
            _assign_start_offsets(
                doc_sizes, spark.createDataFrame(sources), max_source_docs, config.seed
            ),
            "mix-layout",
        )

    quotas = np.minimum(np.rint(targets), np.floor(config.max_passes * sizes)).astype(
        np.int64
    )
    block_size = config.block_words
    doc_blocks = layout.filter("size > 0").selectExpr(
        "*",
        f"explode(sequence(start div {block_size}, (start + size - 1) div {block_size})) AS block",
    )
    slot_spans = doc_blocks.join(
        _allocate_slots(spark, sizes, quotas, config), ["number", "block"]
    ).selectExpr(
        "shard",
        "slot",
        f"greatest(start - block * {block_size}, 0) AS offset",
        "source",
        "epoch",
        "doc_id",
        f"greatest(block * {block_size} - start, 0) AS first_word",
        "least(size - first_word, filled - offset) AS words",
        "size",
        "row_key",
        "start",
    )
    return MixPlan(docs, layout, slot_spans.filter("words > 0"))


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of `range(size)` selected by its key.

    Uses a Feistel network over the next power of four, with cycle walking until the result is below the size.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    result = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        shift = half_bits[pending]
        mask = (np.uint64(1) << shift) - np.uint64(1)
        left = result[pending] >> shift
        right = result[pending] & mask
        key = keys[pending]
        for _ in range(6):
            key = mix64(key + GOLDEN_RATIO_64)
            left, right = right, left ^ (mix64(right + key) & mask)
        result[pending] = left << shift | right
        pending = pending[result[pending].astype(np.int64) >= sizes[pending]]
    return result.astype(np.int64)


def _row_key() -> Column:
    return xxhash64("doc_id", isnull("source"), "source", "text")


def _span_texts() -> Column:
    """Extract the text of a row's `spans`, preserving whitespace. The outer transform avoids re-tokenizing per span."""
    words = array(regexp_extract_all("row.text", lit(_WORD_WITH_SPACING), 0))

    def extract_spans(words: Column) -> Column:
        return transform(
            "spans",
            lambda span: array_join(
                F.slice(words, span.first_word + 1, span.words), ""
            ),
        )

    return transform(words, extract_spans)[0]


def _assign_start_offsets(
    doc_sizes: DataFrame, sources: DataFrame, max_source_docs: int, seed: int
) -> DataFrame:
    """Compute each document's `start` with a range-partitioned prefix sum, so no task sorts an entire source."""
    num_ranges = max(
        4 * get_shuffle_partitions(doc_sizes.sparkSession),
        int(max_source_docs) // _DOCUMENTS_PER_SORT,
    )
    docs = doc_sizes.join(
        sources.withColumnRenamed("source", "name"),
        col("source").eqNullSafe(col("name")),
    )
    docs = docs.withColumn("order", xxhash64("row_key", lit(seed)))
    docs = docs.withColumn("range", shiftright("order", 64 - num_ranges.bit_length()))
    range_totals = docs.groupBy("number", "range").agg(F.sum("size").alias("words"))
    range_offset = F.sum("words").over(
        Window.partitionBy("number").orderBy("range")
    ) - col("words")
    range_window = (
        Window.partitionBy("number", "range")
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = col("before") + F.sum("size").over(range_window) - col("size")
    return docs.join(
        range_totals.select("number", "range", range_offset.alias("before")),
        ["number", "range"],
    ).select(
        "doc_id",
        "source",
        "number",
        "source_size",
        "target",
        "row_key",
        "size",
        start.alias("start"),
    )


def _sample_source_counts(
    quotas: np.ndarray, slot_counts: Sequence[int], rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield multinomial per-source counts for each entry of `slot_counts`, weighted by the remaining quotas.

    Draws that exceed a source's quota are resampled, so the counts sum exactly to the quotas.
    """
    remaining = quotas.copy()
    for num_slots in slot_counts:
        prev_remaining = remaining.copy()
        while unfilled := num_slots - (prev_remaining - remaining).sum():
            remaining -= np.minimum(
                rng.multinomial(unfilled, remaining / remaining.sum()), remaining
            )
        yield prev_remaining - remaining


def _allocate_slots(
    spark: SparkSession, sizes: np.ndarray, quotas: np.ndarray, config: MixConfig
) -> DataFrame:
    """Assign each `shard` and `slot` a source index (`number`), `epoch`, `block` and word count (`filled`).

    The driver samples counts for a bounded number of runs of consecutive shards. Tasks then sample the per-shard
    counts within each run.
    """
    block_size = config.block_words
    slots_per_shard = config.shard_blocks
    blocks_per_source = -(-sizes // block_size)
    full_epochs, remainder = np.divmod(quotas, np.maximum(sizes, 1))
    block_quotas = full_epochs * blocks_per_source + -(-remainder // block_size)
    total_slots = int(block_quotas.sum())
    max_runs = min(_MAX_RUNS, MAX_SOURCES // max(len(sizes), 1))
    slots_per_run = slots_per_shard * max(
        1, math.ceil(total_slots / slots_per_shard / max_runs)
    )
    runs, offsets = [], np.zeros_like(block_quotas)
    for run_index, counts in enumerate(
        _sample_source_counts(
            block_quotas,
            _chunk_sizes(total_slots, slots_per_run),
            np.random.default_rng(config.seed),
        )
    ):
        runs.append(
            {
                "first_shard": run_index * slots_per_run // slots_per_shard,
                "drawn": offsets,
                "counts": counts,
            }
        )
        offsets = offsets + counts

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (row for batch in batches for row in batch.to_pylist()):
            rng = np.random.default_rng([config.seed, run["first_shard"] + 1])
            offsets = np.array(run["drawn"])
            run_quotas = np.array(run["counts"])
            for shard, counts in enumerate(
                _sample_source_counts(
                    run_quotas, _chunk_sizes(run_quotas.sum(), slots_per_shard), rng
                ),
                run["first_shard"],
            ):
                source = np.repeat(np.arange(len(counts)), counts)
                epoch, position = np.divmod(
                    spans(offsets, counts), blocks_per_source[source]
                )
                offsets += counts
                # A source's partial final block stays last in every epoch, so each position's word offset is known.
                remaining_words = (
                    np.minimum(sizes[source], quotas[source] - epoch * sizes[source])
                    - position * block_size
                )
                num_full_blocks = sizes[source] // block_size
                block = position.copy()
                keys = mix64((source << 32 | epoch).astype(np.uint64)) + np.uint64(
                    config.seed
                )
                is_full = position < num_full_blocks
                block[is_full] = permute_indices(
                    position[is_full], num_full_blocks[is_full], keys[is_full]
                )
                slot_columns = {
                    "shard": np.full(len(source), shard),
                    "slot": rng.permutation(len(source)),
                }
                block_columns = {
                    "number": source,
                    "epoch": epoch,
                    "block": block,
                    "filled": np.minimum(remaining_words, block_size),
                }
                yield pa.record_batch(slot_columns | block_columns)

    schema = pa.schema(
        {
            "first_shard": pa.int64(),
            "drawn": pa.list_(pa.int64()),
            "counts": pa.list_(pa.int64()),
        }
    )
    # Hint a sort-merge join: Spark would estimate the size from the few input runs and broadcast the large slot table.
    return (
        spark.createDataFrame(pa.Table.from_pylist(runs, schema))
        .mapInArrow(
            generate_slots,
            "shard bigint, slot bigint, number bigint, epoch bigint, block bigint, filled bigint",
        )
        .hint("merge")
    )


def _chunk_sizes(total: int, chunk_size: int) -> list[int]:
    return [min(chunk_size, total - start) for start in range(0, total, chunk_size)]
