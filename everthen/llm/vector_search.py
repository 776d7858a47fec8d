"""Approximate maximum inner product search using a small number of 2-stable random projections.

An extra coordinate maps all vectors onto a sphere, where the nearest neighbour has the largest inner product.
Gaussian projections then reduce the dimensionality enough for a kd-tree. The ratio of projected to true squared
distance follows a chi-square distribution. Each query therefore expands its search radius and scores the candidates
exactly, until any vector closer than its k-th best would have been found with the required confidence. See Sun, Wang,
Qin, Zhang and Lin, "SRS: solving c-approximate nearest neighbor queries in high dimensional Euclidean space" (2014).

Vectors are hash-partitioned into shards by id, regardless of their values, and each query block searches every shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exists, forall, isnotnull, row_number

from everthen.llm.arrays import positions_in_lists, run_lengths
from everthen.llm.kd_tree import KdTree, squared_distances

_RING_GROWTH = 2.5
_PAIRS_PER_BATCH = 1024
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchConfig:
    """Recall and partitioning settings for the search.

    Attributes:
        confidence: the minimum probability of finding a true neighbour.
        projections: the dimensionality of the index. Must be even.
        shard_vectors, block_queries: the approximate number of vectors and queries per task.
    """

    confidence: float = 0.96
    projections: int = 12
    shard_vectors: int = 16_384
    block_queries: int = 1_024
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.confidence < 1 or self.projections < 2 or self.projections % 2:
            raise ValueError(
                "the confidence must lie in (0, 1) and the projections be a positive even number"
            )


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's approximate top `k` vectors, or all if fewer: `query_id`, 1-based `rank`, `vec_id`, `score`.

    The score is the inner product in double precision. Ties go to the smaller id, and a query never matches its own
    id. A row is dropped if its id is null or its vector is null, empty, zero or contains a null or non-finite value.
    Only vectors of equal length are compared. Results are deduplicated by id, keeping the best score. Other columns
    are ignored, and the result is empty if either input is.

    Args:
        queries, vectors: a bigint `vec_id` and an array `embedding`.
    """
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    num_blocks = max(1, math.ceil(queries.count() / config.block_queries))
    num_shards = max(1, math.ceil(vectors.count() / config.shard_vectors))

    def group_by_tile(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ):
        return df.selectExpr(
            "vec_id AS id",
            "embedding AS vector",
            "size(embedding) AS length",
            f"int(pmod(xxhash64(vec_id), {num_partitions})) AS {partition_col}",
            f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
        ).groupBy("length", "block", "shard")

    candidates = (
        group_by_tile(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(group_by_tile(vectors, "shard", num_shards, "block", num_blocks))
        .applyInArrow(
            lambda block, shard: _search_tile(block, shard, k, config),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute a chi-square quantile by bisection. The degrees of freedom must be even, so the CDF is a finite sum."""
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(100):
        half_mid = (low + high) / 4
        tail_prob = sum(
            math.exp(i * math.log(half_mid) - half_mid - math.lgamma(i + 1))
            for i in range(dof // 2)
        )
        low, high = (
            (2 * half_mid, high) if 1 - tail_prob < probability else (low, 2 * half_mid)
        )
    return high


class ProjectedIndex:
    """A kd-tree index over the projected vectors of one shard. `verified` counts the exact inner products computed."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, config: SearchConfig
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self.verified = 0
        self._stretch = chi_square_quantile(config.confidence, config.projections)
        self._projection = np.random.default_rng(config.seed).normal(
            size=(vectors.shape[1] + 1, config.projections)
        )
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self._radius = norms.max()
        unit_vectors = np.c_[
            vectors / self._radius, np.sqrt(1 - (norms / self._radius) ** 2)
        ]
        self._points = unit_vectors @ self._projection
        self._tree = KdTree(self._points)

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query ids, vector ids and scores of each query's top `k` matches."""
        norms = np.hypot.reduce(queries, axis=1, initial=0)
        projected = queries / norms[:, None] @ self._projection[:-1]
        # The initial radius reaches the nearest point in a sample of every (4k)-th point, so it covers about 4k points.
        outer = squared_distances(projected, self._points[:: 4 * k]).min(axis=1) + 1e-3
        inner = np.full(len(queries), -np.inf)
        kth_scores = np.full(len(queries), -np.inf)
        max_sq_dist = (
            np.linalg.norm(projected, axis=1)
            + np.linalg.norm(self._points, axis=1).max()
        ) ** 2 + 1
        active = np.arange(len(queries))
        top_k = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        while len(active):
            candidates, num_buffered = [top_k], 0
            for query_idx, point_idx in self._tree.between(
                projected, active, inner, outer
            ):
                scores = self._verify(queries, query_idx, point_idx)
                is_candidate = (scores >= kth_scores[query_idx]) & (
                    self._ids[point_idx] != query_ids[query_idx]
                )
                candidates.append(
                    (
                        query_idx[is_candidate],
                        self._ids[point_idx[is_candidate]],
                        scores[is_candidate],
                    )
                )
                num_buffered += is_candidate.sum()
                if num_buffered > 16 * k * len(queries):
                    candidates = [_merge_top_k(candidates, k)]
                    num_buffered = 0
            top_k = query_idx, _, scores = _merge_top_k(candidates, k)
            is_kth = positions_in_lists(run_lengths(query_idx)) == k - 1
            kth_scores[query_idx[is_kth]] = scores[is_kth]
            # Stopping criterion: on the sphere, the k-th best match is at squared distance 2 - 2 cos.
            stop_sq_dist = np.fmin(
                self._stretch * (2 - 2 * kth_scores / norms / self._radius) + 1e-6,
                max_sq_dist,
            )
            active = active[outer[active] < stop_sq_dist[active]]
            inner = outer - 1e-9
            outer = np.minimum(outer * _RING_GROWTH, stop_sq_dist)
        return _merge_top_k([(query_ids[top_k[0]], *top_k[1:])], k)

    def _verify(
        self, queries: np.ndarray, query_idx: np.ndarray, point_idx: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            scores[batch] = np.einsum(
                "ij,ij->i",
                queries.take(query_idx[batch], 0),
                self._vectors.take(point_idx[batch], 0),
            )
        self.verified += len(query_idx)
        return scores


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    is_nonzero = exists("embedding", lambda value: value != 0)
    return df.where(isnotnull("vec_id") & is_finite & is_nonzero).select(
        col("vec_id").cast("bigint"), "embedding"
    )


def _search_tile(
    queries: pa.Table, vectors: pa.Table, k: int, config: SearchConfig
) -> pa.Table:
    if not len(queries) or not len(vectors):
        return _RESULT_SCHEMA.empty_table()
    return pa.table(
        list(
            ProjectedIndex(*_to_ids_and_matrix(vectors), config).nearest(
                *_to_ids_and_matrix(queries), k
            )
        ),
        schema=_RESULT_SCHEMA,
    )


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("id")
    values = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return table["id"].to_numpy(), values.reshape(len(table), -1)


def _merge_top_k(
    candidates: list[tuple[np.ndarray, ...]], k: int
) -> tuple[np.ndarray, ...]:
    """Merge batches of (query, id, score) into each query's top `k` distinct ids, sorted by descending score."""
    queries, ids, scores = map(np.concatenate, zip(*candidates))
    order = np.lexsort((ids, -scores, queries))
    order = order[
        ~pd.DataFrame({"query": queries[order], "id": ids[order]})
        .duplicated()
        .to_numpy()
    ]
    order = order[positions_in_lists(run_lengths(queries[order])) < k]
    return queries[order], ids[order], scores[order]
