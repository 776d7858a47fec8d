"""Exact and near-duplicate clustering using Order MinHash, verified by banded alignment.

Texts with identical words map to one graph node. Nodes that share a sketch form a bucket, and buckets with the same
minimum node (the leader) form a candidate group. Texts are shuffled to their groups and compared there, so candidate
pairs are never materialized as rows: each task returns only enough edges to span the clusters it finds.

A group too large for one task is first split into tiles, which resolves sets of near duplicates at a cost linear in
their size. Texts that only share a common passage are then pruned by an exact k-mer count. The remaining texts
outside the group's largest cluster are compared with all other members, tile by tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from everthen.llm.arrays import RaggedArray, run_lengths, to_list_array
from everthen.llm.bloom import bloom_might_contain
from everthen.llm.components import connected_components
from everthen.llm.order_minhash import OrderMinHash, label_kmer_occurrences
from everthen.llm.rows import deduplicate_by_key
from everthen.llm.words import map_text_batches, text_chunks
from everthen.session import scratch, stored

PersistFn = Callable[[DataFrame], DataFrame]

_TILE_KMERS = 400_000
# Fixed cost per text, added to its k-mer count when sizing tiles. This bounds the number of short texts per tile.
_TEXT_OVERHEAD_KMERS = 100
# To avoid hot keys, a k-mer found in more than this many texts of a chunk is assumed shared without further checks.
_CHUNK_FREQUENCY_THRESHOLD = 16
_CHUNK_BYTES = 4 << 20


def cluster_near_duplicates(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    tile_kmers: int = _TILE_KMERS,
) -> DataFrame:
    """Return one row per document: `doc_id`, `class_id`, `class_size`, `keep`, `rows` (row count) and `row_key`.

    A cluster is a connected component of the near-duplicate graph. Its `class_id` is its minimum `doc_id`, and that
    document is flagged `keep`. `row_key` is `xxhash64(doc_id, text)`, the key for joining back to the input.

    Case, ASCII punctuation and whitespace are ignored. Texts shorter than one k-mer are duplicates only if their
    words are identical, and texts with no words only if they are equal, treating null as empty. Long texts are
    aligned in full. Rows with the same id and text count as one document; the same id with different texts counts as
    several. Null ids sort last. Other columns are ignored, and empty input produces an empty result.

    Args:
        docs: `doc_id` and `text`.
        tile_kmers: approximate number of k-mers a task compares at once.
    """
    signature = map_text_batches(
        minhash.describe,
        "fingerprint bigint, kmers bigint, sketches array<bigint>",
        "text",
    )
    signatures = docs.select("doc_id", "text", signature.alias("about")).select(
        "doc_id",
        _row_key().alias("row_key"),
        coalesce("about.fingerprint", xxhash64(coalesce("text", lit("")))).alias(
            "node"
        ),
        "about.kmers",
        "about.sketches",
    )
    with scratch(docs.sparkSession, "copies") as persist:
        signatures = persist(signatures)
        roots = _find_duplicate_components(
            docs, signatures, minhash, tile_kmers, persist
        )
        doc_roots = persist(
            _with_root(
                signatures.groupBy("doc_id", "row_key", "node").agg(
                    count("*").alias("rows")
                ),
                roots,
            )
        )
        canonical_doc = F.min(struct(isnull("doc_id"), "doc_id", "row_key")).alias(
            "first"
        )
        clusters = persist(
            doc_roots.groupBy("root").agg(canonical_doc, count("*").alias("class_size"))
        )
        result = doc_roots.join(clusters, "root").selectExpr(
            "doc_id",
            "first.doc_id AS class_id",
            "class_size",
            "row_key = first.row_key AS keep",
            "rows",
            "row_key",
        )
        return stored(result, "copy-classes")


def drop_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return one row per `cluster_near_duplicates` cluster, with all columns. Identical rows are deduplicated too."""
    clusters = cluster_near_duplicates(docs, minhash)
    # Most rows need no deduplication, so use a Bloom filter to keep them out of the shuffle.
    maybe_duplicate = bloom_might_contain(
        clusters.filter("NOT keep OR rows > 1").select("row_key"), _row_key()
    )
    deduplicated = deduplicate_by_key(docs.filter(maybe_duplicate), _row_key()).join(
        clusters.filter("NOT keep"), "row_key", "left_anti"
    )
    return docs.filter(~maybe_duplicate).union(deduplicated.select("row.*"))


def _row_key() -> Column:
    return xxhash64("doc_id", "text")


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _find_duplicate_components(
    docs: DataFrame,
    signatures: DataFrame,
    minhash: OrderMinHash,
    tile_kmers: int,
    persist: PersistFn,
) -> DataFrame:
    """Return the connected components of the graph of verified near-duplicate edges."""
    sketches = signatures.dropDuplicates(["node"]).select(
        "node", explode("sketches").alias("sketch")
    )
    buckets = sketches.groupBy("sketch").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    buckets = persist(buckets.filter("leader < last").drop("last"))
    representatives = signatures.groupBy("node").agg(
        F.min("row_key").alias("row_key"), F.min("kmers").alias("kmers")
    )
    members = sketches.filter(
        bloom_might_contain(buckets.select("sketch"), "sketch")
    ).join(buckets, "sketch")
    members = persist(
        members.select("leader", "node").distinct().join(representatives, "node")
    )
    texts = docs.select(
        _row_key().alias("row_key"), make_valid_utf8("text").alias("text")
    )
    texts = persist(
        texts.filter(
            bloom_might_contain(members.select("row_key"), "row_key")
        ).dropDuplicates(["row_key"])
    )

    tile_counts = persist(
        members.groupBy("leader").agg(_num_tiles(lit(True), tile_kmers).alias("tiles"))
    )
    members = members.join(tile_counts, "leader")
    assigned_tiles = when(
        col("node") == col("leader"), _index_sequence("tiles")
    ).otherwise(array(_assign_tile("tiles")))
    tiles = members.select(
        "leader",
        explode(assigned_tiles).alias("tile"),
        "row_key",
        col("node").alias("root"),
    )
    roots = connected_components(
        persist(_find_duplicate_edges(tiles, texts, minhash)), persist
    )
    if tile_counts.filter("tiles > 1").isEmpty():
        return roots

    oversized_groups = persist(
        _with_root(members.filter("tiles > 1").drop("tiles"), roots)
    )
    oversized_groups = persist(
        oversized_groups.join(
            _find_isolated_nodes(oversized_groups, texts, minhash, tile_kmers),
            "node",
            "left_anti",
        )
    )
    cross_edges = persist(
        _find_duplicate_edges(
            _build_cross_cluster_tiles(oversized_groups, tile_kmers, persist),
            texts,
            minhash,
        )
    )
    return (
        roots
        if cross_edges.isEmpty()
        else connected_components(cross_edges.union(roots), persist)
    )


def _num_tiles(condition: Column, tile_kmers: int) -> Column:
    return ceil(
        F.sum(when(condition, col("kmers") + _TEXT_OVERHEAD_KMERS).otherwise(0))
        / tile_kmers
    )


def _index_sequence(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _assign_tile(count_col: str) -> Column:
    return pmod(xxhash64("leader", "node"), count_col)


def _find_duplicate_edges(
    tiles: DataFrame, texts: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return `(node, other)` edges between roots that span the duplicate clusters within each tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        roots = tile["root"].to_numpy()
        cluster_roots = roots[minhash.classes(tile["text"].combine_chunks(), roots)]
        return pa.table(
            {
                "node": roots[roots != cluster_roots],
                "other": cluster_roots[roots != cluster_roots],
            }
        )

    return (
        tiles.join(texts, "row_key")
        .groupBy("leader", "tile")
        .applyInArrow(find_tile_edges, "node bigint, other bigint")
    )


def _build_cross_cluster_tiles(
    members: DataFrame, tile_kmers: int, persist: PersistFn
) -> DataFrame:
    """Assign tiles so that each member outside its group's largest cluster shares a tile with every other member."""
    largest_clusters = members.groupBy("leader", "root").count().groupBy("leader")
    largest_clusters = persist(
        largest_clusters.agg(F.max(struct("count", "root")).root.alias("largest"))
    )
    members = members.join(largest_clusters, "leader")
    is_outside_largest = col("root") != col("largest")
    grids = members.groupBy("leader").agg(
        _num_tiles(is_outside_largest, tile_kmers).alias("rows"),
        _num_tiles(lit(True), tile_kmers).alias("columns"),
    )
    column_tiles = transform(
        _index_sequence("rows"),
        lambda row: row * col("columns") + _assign_tile("columns"),
    )
    row_tiles = transform(
        _index_sequence("columns"),
        lambda column: _assign_tile("rows") * col("columns") + column,
    )
    tile = explode(
        when(is_outside_largest, array_union(column_tiles, row_tiles)).otherwise(
            column_tiles
        )
    )
    unresolved_members = members.join(persist(grids.filter("rows > 0")), "leader")
    return unresolved_members.select("leader", tile.alias("tile"), "row_key", "root")


def _find_isolated_nodes(
    members: DataFrame, texts: DataFrame, minhash: OrderMinHash, tile_kmers: int
) -> DataFrame:
    """Return nodes with too many k-mers exclusive to their own cluster to match a text in any other cluster."""
    nodes = members.select("node", "row_key", "root", "kmers").distinct()
    num_partitions = nodes.agg(_num_tiles(lit(True), tile_kmers)).first()[0]

    def partition_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            kmers = label_kmer_occurrences(minhash.kmers(chunk["text"]))
            _, first_indices, inverse, frequencies = np.unique_all(kmers.values)
            is_frequent = frequencies[inverse] > _CHUNK_FREQUENCY_THRESHOLD
            emit_indices = np.flatnonzero(
                ~is_frequent | (first_indices[inverse] == np.arange(len(inverse)))
            )
            partition_ids = (
                kmers.values[emit_indices] % np.uint64(num_partitions)
            ).astype(np.int64)
            emit_indices, (partition_ids, counts) = emit_indices[
                np.argsort(partition_ids, kind="stable")
            ], np.unique_counts(partition_ids)
            text_indices = pa.array(
                kmers.owners()[emit_indices], mask=is_frequent[emit_indices]
            )
            columns = (
                kmers.values[emit_indices].view(np.int64),
                chunk["node"].take(text_indices),
                chunk["root"].take(text_indices),
            )
            list_columns = [to_list_array(column, counts) for column in columns]
            yield pa.record_batch(
                [partition_ids, *list_columns],
                names=["part", "kmers", "nodes", "roots"],
            )

    def count_exclusive_kmers(partition: pa.Table) -> pa.Table:
        kmers, node_ids, roots = (
            partition[name].combine_chunks().flatten()
            for name in ("kmers", "nodes", "roots")
        )
        order = np.argsort(kmers.to_numpy())
        kmer_roots = RaggedArray(
            roots.fill_null(0).to_numpy()[order], run_lengths(kmers.to_numpy()[order])
        )
        min_root, max_root = (
            ufunc.reduceat(kmer_roots.values, kmer_roots.starts())
            for ufunc in (np.minimum, np.maximum)
        )
        exclusive_kmer_nodes = node_ids.take(
            order[np.repeat(min_root == max_root, kmer_roots.counts)]
        ).drop_null()
        return pa.table(
            exclusive_kmer_nodes.value_counts().flatten(), names=["node", "private"]
        )

    partitioned_kmers = nodes.join(texts, "row_key").mapInArrow(
        partition_kmers,
        "part bigint, kmers array<bigint>, nodes array<bigint>, roots array<bigint>",
    )
    exclusive_counts = partitioned_kmers.groupBy("part").applyInArrow(
        count_exclusive_kmers, "node bigint, private bigint"
    )
    exclusive_counts = (
        exclusive_counts.groupBy("node")
        .agg(F.sum("private").alias("private"))
        .join(nodes, "node")
    )
    return exclusive_counts.filter(
        col("private") > col("kmers") * (1 - minhash.similarity) + 1e-9
    ).select("node")
