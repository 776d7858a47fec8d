"""A probabilistic suffix tree over words, for scoring the likelihood of a text.

A token is an ASCII-lowercased word or an end-of-text marker. Each node is a context (the preceding few tokens), and
its parent is that context without its oldest token. Frequent contexts are candidates, and a candidate is retained
if its next-token distribution diverges enough from its parent's. A token is predicted from the longest suffix of
the preceding text that is in the tree. See Ron, Singer and Tishby, "The power of amnesia" (1996).

The most frequent contexts are bounded in number. They form the trunk, which is shipped to every task. Their
next-word counts grow with the corpus and are never collected to the driver. The counts are sharded by next word,
which co-locates a word's counts for a context and all of its suffixes. Tasks shuffle counts and queries as
compressed arrays of deduplicated words and pairs, one per text chunk and shard. A shard with a very frequent word
receives a long array from every chunk, so it is salted into several pieces to reduce skew.

All other candidates belong to branches, which stay distributed however many there are. A branch is a context just
outside the trunk plus all longer contexts ending in it, and is sharded by that context's hash. It has few
occurrences, or it would be in the trunk, so a single task builds and prunes it. The same rules apply to the trunk
and the branches. The data shuffled to the branches is larger than the input texts, so it is processed in
sequential waves, each freeing its disk space before the next. The first wave also computes the trunk counts, which
avoids a separate scan of the texts.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from everthen.functions.columns import union_by_name
from everthen.llm.arrays import (
    HashIndex,
    RaggedArray,
    batch_slices,
    value_counts,
    from_binary_array,
    mix64,
    number_distinct,
    factorize_frequent,
    pack,
    pack_deltas,
    positions_in_lists,
    run_lengths,
    stable_argsort,
    to_binary_array,
    to_list_array,
    unpack,
    unpack_ascending,
)
from everthen.llm.words import Words, text_chunks
from everthen.operators.skew import explode_salts
from everthen.session import configured, scratch, get_shuffle_partitions, stored

_END_TOKEN = np.uint64(1)
_CHUNK_BYTES = 8 << 20
# Texts are tokenized and matched against the tree in blocks small enough for their arrays to fit in the CPU cache.
_BLOCK_BYTES = 640 << 10
_MERGE_BATCH_SIZE = 8
_OUTPUT_BATCH_SIZE = 1 << 17
_ANSWERED_AT_ONCE = 1 << 16
_NODE_MASK = 0xFFFFFFFF
_CONTEXT_COUNTS_SCHEMA = "context bigint, parent bigint, depth int, count bigint"
_PAIR_COUNTS_SCHEMA = (
    "shard bigint, size bigint, words binary, pairs binary, counts binary, piece bigint"
)
_QUERIES_SCHEMA = "chunk bigint, shard bigint, size bigint, words binary, pairs binary"
_BRANCHES_SCHEMA = pa.schema(
    {"shard": pa.int64(), "contexts": pa.list_(pa.int64())}
    | dict.fromkeys(
        ["parents", "forks", "worth", "words", "pairs", "counts"], pa.binary()
    )
)
_PAIR_FIELDS = {
    "shard": pa.int64(),
    "size": pa.int64(),
    "words": pa.binary(),
    "pairs": pa.binary(),
}
_PARTIAL_COUNT_FIELDS = _PAIR_FIELDS | {"counts": pa.binary(), "piece": pa.int64()}
# In a wave, rows with a `piece` hold trunk counts. The rest hold tails before aggregation and branches after it.
_SHUFFLE_SCHEMA = pa.schema(_PARTIAL_COUNT_FIELDS | {"tails": pa.list_(pa.binary())})
_AGGREGATED_SCHEMA = pa.schema(
    _PARTIAL_COUNT_FIELDS
    | {"grown": pa.struct(_BRANCHES_SCHEMA), "asked": pa.list_(pa.struct(_PAIR_FIELDS))}
)
_BLOOM_INDEX_BITS = 20
_GROWING_WAVES, _SCORING_WAVES = 2, 3
# The first wave's shard count is reduced by this fraction to leave room for the trunk counts.
_COUNTS_BUDGET_FRACTION = 0.06
_SPARK_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Intermediate tables hold large, unique arrays: dictionary encoding does not help, and a few rows fill a batch.
    "parquet.enable.dictionary": "false",
    "spark.sql.parquet.columnarReaderBatchSize": "64",
}


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Hyperparameters for building and smoothing the tree.

    Attributes:
        max_depth: maximum context length in tokens.
        min_share: a context that precedes at least this fraction of all tokens is in the trunk. It affects where a
            context is stored, never whether it is retained. Each trunk depth has at most `2 / min_share` contexts.
        min_count: minimum number of occurrences of a candidate context, regardless of corpus size.
        min_divergence: pruning threshold on a context's count times its Kullback-Leibler divergence from its parent,
            in nats. Estimates are leave-one-out, so that sparse counts cannot produce spurious divergence.
        discount: absolute discount moved from each count to the parent's distribution. The root uses add-one smoothing.
    """

    max_depth: int = 5
    min_share: float = 1e-5
    min_count: int = 8
    min_divergence: float = 4.0
    discount: float = 0.9

    def __post_init__(self) -> None:
        if not (
            0 < self.min_share <= 1 and 0 < self.discount < 1 and self.min_count > 1
        ):
            raise ValueError(
                "the share must lie in (0, 1], the discount in (0, 1), and the count above 1"
            )


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted model: the trunk, its sharded next-word counts, and the branches."""

    tree: Tree
    counts: DataFrame
    branches: DataFrame
    growth: SuffixTreeConfig
    shards: int
    shard_tokens: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        config: SuffixTreeConfig = SuffixTreeConfig(),
        shard_tokens: int = 2_000_000,
    ) -> SuffixTreeModel:
        """Fit the model on the full `text` of every row. Each shard holds the counts of about `shard_tokens` tokens.

        A null text is treated as empty and yields only an end token. Duplicate rows each count, and other columns
        are ignored. Empty input gives an empty vocabulary, so the unknown-token class has probability 1.
        """
        texts = docs.select("text")
        with configured(docs.sparkSession, _SPARK_SETTINGS), scratch(
            docs.sparkSession, "suffix-tree"
        ) as materialize:
            context_counts = texts.mapInArrow(
                lambda batches: _count_contexts(batches, config), _CONTEXT_COUNTS_SCHEMA
            )
            context_counts = materialize(
                context_counts.groupBy("context", "parent", "depth").agg(
                    F.sum("count").alias("count")
                )
            )
            num_tokens = (
                context_counts.where("depth = 0").agg(F.sum("count")).first()[0] or 0
            )
            frequent = context_counts.where(
                (col("depth") > 0) & (col("count") >= num_tokens * config.min_share / 2)
            )
            frequent = frequent.toArrow().to_pandas()
            tree = Tree.of_candidates(frequent, config.discount)

            num_shards = max(
                get_shuffle_partitions(docs.sparkSession),
                math.ceil(num_tokens / shard_tokens),
            )
            # Each shard's number of salts depends on how often its most frequent word can occur.
            unigrams = frequent[frequent["depth"] == 1]
            max_counts = np.full(num_shards, int(num_tokens * config.min_share))
            np.maximum.at(
                max_counts,
                _shard_ids(unigrams["context"].to_numpy(), num_shards),
                unigrams["count"].to_numpy(),
            )
            salts_per_shard = 1 + max_counts // shard_tokens
            waves = _plan_waves(
                _GROWING_WAVES * num_shards,
                _GROWING_WAVES if num_tokens > shard_tokens else 1,
            )
            wave_dfs = [
                materialize(_aggregate_wave(texts, tree, config, salts_per_shard, wave))
                for wave in waves
            ]
            counts = _merged(
                wave_dfs[0].where("piece IS NOT NULL").select(*_PARTIAL_COUNT_FIELDS),
                materialize,
            )
            tree = tree.with_totals(
                *_sum_by_node(counts, tree.totals_in, len(tree.nodes), 2)
            )
            (divergences,) = _sum_by_node(
                counts, tree.divergences_in, len(tree.nodes), 1
            )
            branches = _prune_branches(
                union_by_name(wave_dfs).where("piece IS NULL"),
                tree,
                counts,
                config,
                shard_tokens,
            )
            branches = stored(branches, "suffix-tree-branches")
            (gains,) = _sum_by_node(
                branches.select("parents", "forks", "worth"),
                _branch_gains,
                len(tree.nodes),
                1,
                dict,
            )
            tree = tree.pruned(divergences + gains, config)
            retained = counts.mapInArrow(
                lambda batches: _retained_counts(batches, tree), _PAIR_COUNTS_SCHEMA
            )
            return cls(
                tree,
                stored(retained, "suffix-tree-counts"),
                branches,
                config,
                num_shards,
                shard_tokens,
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for every input row, regardless of its ID.

        `score` is the log10 probability of the full `text`. `base_score` is its unigram (root-only) score: the sum of
        `log10((c + 1) / (N + V + 1))`, for token count c, corpus size N and vocabulary size V. `n_known` counts the
        tokens with c > 0. A null text is treated as empty and has one token. Other columns are ignored.
        """
        spark = docs.sparkSession
        bloom_filter = _build_bloom_filter(self.branches)
        scores = []
        num_waves = _SCORING_WAVES if self.tree.tokens > self.shard_tokens else 1
        for wave in range(num_waves):
            texts = docs.select("doc_id", "text").where(
                pmod(xxhash64("text"), num_waves) == wave
            )
            with configured(spark, _SPARK_SETTINGS), scratch(
                spark, "suffix-tree-questions"
            ) as materialize:
                scores.append(
                    stored(
                        self._scores(texts, bloom_filter, materialize),
                        "suffix-tree-scores",
                    )
                )
        return union_by_name(scores)

    def _scores(
        self,
        texts: DataFrame,
        bloom_filter: np.ndarray,
        materialize: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        tree = self.tree
        num_shards = self.shards
        id_type = texts.schema["doc_id"].dataType.simpleString()
        query_schema = StructType.fromDDL(
            f"{_QUERIES_SCHEMA}, target string, tails array<binary>, ids array<{id_type}>, layout array<binary>"
        )
        arrow_schema = to_arrow_schema(query_schema)
        config = self.growth
        # Materialize so that queries and layouts refer to the same chunks even if a task is retried.
        queries = materialize(
            texts.mapInArrow(
                lambda batches: _build_queries(
                    batches, tree, config, bloom_filter, num_shards, arrow_schema
                ),
                query_schema,
            )
        )
        trunk_results = _run_shard_queries(
            queries.where("target = 'trunk'").select(
                "chunk", "shard", "size", "words", "pairs"
            ),
            self.counts,
            self.shard_tokens,
            lambda shard_queries, shard: _lookup_pairs(shard_queries, shard, tree),
            "chunk bigint, shard bigint, word_counts binary, pairs_per_word binary, lifts binary",
        )
        branch_results = _run_shard_queries(
            queries.where("target = 'branches'").select(
                "chunk", "shard", "size", "tails"
            ),
            self.branches,
            self.shard_tokens,
            lambda shard_queries, shard: _lookup_tails(shard_queries, shard, tree),
            "chunk bigint, shard bigint, own binary, inherited binary",
        )
        results = trunk_results.unionByName(branch_results, allowMissingColumns=True)
        # Re-alias `chunk` to avoid an ambiguous self-join with the results.
        layouts = queries.where("shard IS NULL").selectExpr(
            "chunk AS chunk", "ids", "layout"
        )
        return (
            layouts.groupBy("chunk")
            .cogroup(results.groupBy("chunk"))
            .applyInArrow(
                lambda layout, chunk_results: _aggregate_document_scores(
                    layout, chunk_results, tree.outcomes
                ),
                f"doc_id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double",
            )
        )


@dataclass(frozen=True)
class PairCounts:
    """Distinct (word, preceding context node) pairs in ascending order, with their counts.

    A pair is encoded as `word_id << 32 | node`, where `word_id` is an index into the sorted hashes in `words`.
    """

    words: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray | None

    @classmethod
    def from_row(cls, row: dict) -> PairCounts:
        counts = unpack(row["counts"]) if "counts" in row else None
        return cls(
            unpack_ascending(row["words"]).view(np.uint64),
            unpack_ascending(row["pairs"]),
            counts,
        )

    def to_row(self, shard: int) -> dict:
        row = {"shard": shard, "size": len(self.pairs)}
        row |= {"words": pack_deltas(self.words), "pairs": pack_deltas(self.pairs)}
        return (
            row
            if self.counts is None
            else row | {"counts": pack(self.counts), "piece": 0}
        )

    def to_rows(self, num_shards: int) -> Iterator[dict]:
        """Partition the pairs by word hash and yield one row per non-empty shard."""
        shard_ids = _shard_ids(self.words, num_shards)
        word_offsets = np.r_[0, np.cumsum(run_lengths(shard_ids))]
        pair_offsets = np.searchsorted(self.pairs, word_offsets << 32)
        for word_start, word_end, start, end in zip(
            word_offsets, word_offsets[1:], pair_offsets, pair_offsets[1:]
        ):
            counts = None if self.counts is None else self.counts[start:end]
            yield PairCounts(
                self.words[word_start:word_end],
                self.pairs[start:end] - (word_start << 32),
                counts,
            ).to_row(shard_ids[word_start])

    def only(self, mask: np.ndarray) -> PairCounts:
        """Filter the pairs by a boolean mask and drop words that are no longer referenced."""
        pairs = self.pairs.compress(mask)
        counts = self.counts.compress(mask)
        by_word = RaggedArray(pairs, run_lengths(pairs >> 32))
        return PairCounts(
            self.words[pairs[by_word.starts()] >> 32],
            by_word.owners() << 32 | pairs & _NODE_MASK,
            counts,
        )

    def place_of(self, words: np.ndarray) -> np.ndarray:
        """Return each word's ID, or -1 for an unknown word."""
        return self._word_index.find(words)

    def count_of(self, word_ids: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each pair's count, or 0 for an unseen pair or an unknown word (ID -1)."""
        index, counts = self._pair_index
        return counts.take(index.find(word_ids << 32 | nodes))

    @cached_property
    def word_counts(self) -> np.ndarray:
        """Unigram (trunk root) counts by word ID, with a trailing 0 for the unknown ID -1."""
        return np.r_[self.counts[self.pairs & _NODE_MASK == 0], 0]

    @cached_property
    def _word_index(self) -> HashIndex:
        return HashIndex(self.words)

    @cached_property
    def _pair_index(self) -> tuple[HashIndex, np.ndarray]:
        return HashIndex(self.pairs), np.r_[self.counts, 0]


@dataclass(frozen=True)
class Tree:
    """The trunk contexts and their totals. A node's ID is its row position, and the root is 0.

    A context's hash is `mix64(parent hash) + oldest token`. The root's is 0, so a unigram's hash is the token itself.

    Attributes:
        nodes: indexed by context hash, with `parent`, `depth`, `retained`, and the total (`tokens`) and distinct
            (`kinds`) next-token counts.
    """

    nodes: pd.DataFrame
    discount: float

    @classmethod
    def of_candidates(cls, contexts: pd.DataFrame, discount: float) -> Tree:
        # Frequent contexts get small IDs, which compress best.
        contexts = contexts.sort_values(["count", "context"], ascending=False)
        hashes = pd.Index(np.r_[0, contexts["context"]])
        parents = np.r_[0, hashes.get_indexer(contexts["parent"])]
        depths = np.r_[0, contexts["depth"]]
        return cls(
            pd.DataFrame(
                {"parent": parents, "depth": depths, "retained": True}, hashes
            ),
            discount,
        )

    @property
    def tokens(self) -> int:
        return int(self.nodes["tokens"].iloc[0])

    @property
    def outcomes(self) -> int:
        """The root's add-one smoothing denominator: token count + vocabulary size + 1 for unknown tokens."""
        return self.tokens + int(self.nodes["kinds"].iloc[0]) + 1

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.nodes.index.to_numpy().view(np.uint64)

    @cached_property
    def stems(self) -> np.ndarray:
        """Each node's mixed hash. Adding the preceding token gives the hash of the corresponding child."""
        return mix64(self.hashes)

    @cached_property
    def depths(self) -> np.ndarray:
        return self._column("depth").astype(np.uint16)

    @property
    def number_type(self) -> np.dtype:
        """The smallest dtype that can hold any node ID."""
        return np.min_scalar_type(len(self.nodes))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return each context's node ID, or 0 if it is not in the trunk."""
        nodes = self._index.find(hashes)
        return np.maximum(nodes, 0, out=nodes)

    def walk(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's code, its longest retained context, and the hash of the next longer context.

        `tokens` must cover complete texts. A code is the token's own node ID (see `numbers`). Words that have one
        are dictionary-encoded as that small integer for the shuffle.
        """
        codes = self.numbers(tokens)
        nodes = np.roll(self._retained.take(codes), 1)
        child_hashes = self.stems.take(nodes) + tokens.take(
            np.arange(-1, len(tokens) - 1) - (nodes > 0), mode="wrap"
        )
        # Every token in a trunk context has a code.
        positions = np.flatnonzero(
            self._has_children.take(nodes) & np.roll(codes > 0, 2)
        )
        depth = 1
        while len(positions):
            children = self._retained.take(self.numbers(child_hashes.take(positions)))
            matched = np.flatnonzero(children > 0)
            positions = positions.take(matched)
            children = children.take(matched)
            depth = depth + 1
            nodes[positions] = children
            child_hashes[positions] = self.stems.take(children) + tokens.take(
                positions - (depth + 1), mode="wrap"
            )
            positions = positions.compress(self._has_children.take(children))
        return codes.astype(self.number_type), nodes, child_hashes

    def vocabulary(
        self, tokens: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Factorize tokens like `number_distinct`, but sort each dictionary-encoded word only once."""
        distinct_codes = np.flatnonzero(np.bincount(codes)[1:]) + 1
        unencoded = np.flatnonzero(codes == 0)
        ids, words = number_distinct(
            np.concatenate([self.hashes[distinct_codes], tokens.take(unencoded)])
        )
        id_by_code = np.zeros(len(self.nodes), np.int64)
        id_by_code[distinct_codes] = ids[: len(distinct_codes)]
        word_ids = id_by_code.take(codes)
        word_ids[unencoded] = ids[len(distinct_codes) :]
        return word_ids, words

    def probabilities(
        self,
        pair_counts: PairCounts,
        word_ids: np.ndarray,
        nodes: np.ndarray,
        held_out: int = 0,
    ) -> np.ndarray:
        """Return each word's smoothed probability given its node, excluding `held_out` (0 or 1) of its occurrences."""
        probs = (pair_counts.word_counts[word_ids] + (1 - held_out)) / (
            self.outcomes - held_out
        )
        non_root = np.flatnonzero(nodes > 0)
        if len(non_root):
            word_ids = word_ids[non_root]
            nodes = nodes[non_root]
            parent_probs = self.probabilities(
                pair_counts, word_ids, self._column("parent")[nodes], held_out
            )
            probs[non_root] = self._smoothed(
                pair_counts.count_of(word_ids, nodes), nodes, parent_probs, held_out
            )
        return probs

    def totals_in(self, pair_counts: PairCounts) -> tuple[np.ndarray, ...]:
        return (
            pair_counts.pairs & _NODE_MASK,
            pair_counts.counts,
            np.ones(len(pair_counts.pairs)),
        )

    def with_totals(
        self, token_counts: np.ndarray, distinct_counts: np.ndarray
    ) -> Tree:
        return Tree(
            self.nodes.assign(tokens=token_counts, kinds=distinct_counts), self.discount
        )

    def divergences_in(self, pair_counts: PairCounts) -> tuple[np.ndarray, ...]:
        """Return each pair's node and its contribution to that node's divergence from its parent."""
        nodes = pair_counts.pairs & _NODE_MASK
        eligible = np.flatnonzero((nodes > 0) & (self._column("tokens") > 1)[nodes])
        word_ids = pair_counts.pairs[eligible] >> 32
        nodes = nodes[eligible]
        counts = pair_counts.counts[eligible]
        parent_probs = self.probabilities(
            pair_counts, word_ids, self._column("parent")[nodes], 1
        )
        return nodes, counts * np.log(
            self._smoothed(counts, nodes, parent_probs, 1) / parent_probs
        )

    def pruned(self, divergences: np.ndarray, config: SuffixTreeConfig) -> Tree:
        """Retain the frequent contexts that exceed the divergence threshold, alone or with their descendants."""
        parents = self._column("parent")
        depths = self._column("depth")
        is_frequent = self._column("tokens") >= config.min_count
        gains = np.where(is_frequent, divergences - config.min_divergence, -np.inf)
        for depth in range(config.max_depth, 1, -1):
            np.add.at(
                gains, parents[depths == depth], np.maximum(gains[depths == depth], 0)
            )
        retained = depths == 0
        for depth in range(1, config.max_depth + 1):
            retained |= (depths == depth) & (gains > 0) & retained[parents]
        return Tree(self.nodes.assign(retained=retained), self.discount)

    def _smoothed(
        self,
        counts: np.ndarray,
        nodes: np.ndarray,
        parent_probs: np.ndarray,
        held_out: int,
    ) -> np.ndarray:
        counts = counts - held_out
        backoff_mass = self.discount * (
            self._column("kinds")[nodes] - held_out * (counts == 0)
        )
        mass = np.maximum(counts - self.discount, 0) + backoff_mass * parent_probs
        return mass / (self._column("tokens")[nodes] - held_out)

    def _column(self, name: str) -> np.ndarray:
        return self.nodes[name].to_numpy()

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex(self.hashes)

    @cached_property
    def _retained(self) -> np.ndarray:
        """Each node's ID if it is retained, otherwise 0."""
        return np.arange(len(self.nodes)) * self._column("retained")

    @cached_property
    def _has_children(self) -> np.ndarray:
        """Mask of non-root nodes with retained children. A context that extends to the start of a text has none."""
        has_children = np.zeros(len(self.nodes), bool)
        has_children[
            self._column("parent")[self._column("retained") & (self.depths > 1)]
        ] = True
        return has_children


class Tails(NamedTuple):
    """Tokens whose contexts extend beyond the trunk.

    Attributes:
        forks: the last trunk node that each context matches.
        reach: the maximum number of tokens by which each context can extend past its fork.
        rows: lists of arrays: the forks, the reach, and then the codes and unencoded hashes of the tokens themselves,
            of the tokens just before the forks, and so on backwards. Each step omits the tails too short for it.
    """

    forks: np.ndarray
    reach: np.ndarray
    rows: pa.ChunkedArray

    @classmethod
    def from_table(cls, rows: pa.Table, tree: Tree) -> Tails:
        forks, tail_lengths = (pc.list_element(rows["tails"], i) for i in range(2))
        return cls(
            from_binary_array(forks, tree.number_type),
            from_binary_array(tail_lengths, np.uint16),
            rows["tails"],
        )

    def tokens(self, tree: Tree, lookback: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes and codes of the tokens `lookback` positions before the forks, skipping shorter tails.

        A `lookback` of 0 selects the predicted tokens themselves.
        """
        codes, unencoded_hashes = (
            pc.list_element(self.rows, 2 * lookback + i) for i in (2, 3)
        )
        codes = from_binary_array(codes, tree.number_type)
        hashes = tree.hashes.take(codes)
        hashes[np.flatnonzero(codes == 0)] = from_binary_array(
            unencoded_hashes, np.uint64
        )
        return hashes, codes

    def walk(
        self, tree: Tree, lookup_nodes: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the matching tails and their nodes at each level past the trunk. `lookup_nodes` returns -1 on a miss."""
        tail_ids = np.arange(len(self.forks))
        hashes = tree.stems.take(self.forks) + self.tokens(tree, 1)[0]
        lookback = 1
        while True:
            nodes = lookup_nodes(hashes)
            lookback = lookback + 1
            matched = np.flatnonzero(nodes >= 0)
            tail_ids = tail_ids.take(matched)
            yield tail_ids, nodes.take(matched)
            extendable = np.flatnonzero(self.reach.take(tail_ids) >= lookback)
            if not len(extendable):
                return
            tail_ids = tail_ids.take(extendable)
            indices = (
                np.cumsum(self.reach >= lookback, dtype=np.int32).take(tail_ids) - 1
            )
            hashes = mix64(hashes.take(matched.take(extendable))) + self.tokens(
                tree, lookback
            )[0].take(indices)


class Branches(NamedTuple):
    """The branches of one shard. A node's ID is its index in `contexts`.

    Attributes:
        parents: each node's parent, or -1 if the parent is in the trunk.
        forks: the trunk node that each node's branch is attached to.
        worth: each node's gain: its divergence above the threshold plus its children's positive gains. 0 until pruned.
        known: the nodes' next-word counts.
    """

    contexts: np.ndarray
    parents: np.ndarray
    forks: np.ndarray
    worth: np.ndarray
    known: PairCounts

    @classmethod
    def grown(cls, tails: Tails, tree: Tree, min_count: int) -> Branches:
        """Build branches from every context that occurs in at least `min_count` tails."""
        contexts = []
        parents = []
        forks = []
        tails_by_level = []
        nodes_by_level = []

        def add_frequent_contexts(hashes: np.ndarray) -> np.ndarray:
            ids, frequent = factorize_frequent(hashes, min_count)
            contexts.append(frequent.view(np.int64))
            return ids

        deepest_nodes = np.full(len(tails.forks), -1)
        for tail_ids, ids in tails.walk(tree, add_frequent_contexts):
            representatives = np.empty(len(contexts[-1]), np.int64)
            nodes = ids + sum(map(len, parents))
            representatives[ids] = tail_ids
            parents.append(deepest_nodes[representatives])
            forks.append(tails.forks[representatives].astype(np.int64))
            tails_by_level.append(tail_ids)
            nodes_by_level.append(nodes)
            deepest_nodes[tail_ids] = nodes
        ids, words = tree.vocabulary(
            *(column.take(tails_by_level[0]) for column in tails.tokens(tree))
        )
        word_keys = np.empty_like(deepest_nodes)
        word_keys[tails_by_level[0]] = ids << 32
        pair_counts = PairCounts(
            words,
            *value_counts(
                word_keys.take(np.concatenate(tails_by_level))
                | np.concatenate(nodes_by_level)
            ),
        )
        return cls(
            *map(np.concatenate, (contexts, parents, forks)),
            np.zeros(sum(map(len, contexts))),
            pair_counts,
        )

    @classmethod
    def from_row(cls, row: dict) -> Branches:
        parents, forks, gains = (
            unpack(row[name]) for name in ("parents", "forks", "worth")
        )
        return cls(
            np.array(row["contexts"], np.int64),
            parents,
            forks,
            gains.view(np.float64),
            PairCounts.from_row(row),
        )

    def to_rows(self, shard: int) -> list[dict]:
        """Serialize to a single row, or to an empty list if there are no nodes."""
        row = {
            name: pack(getattr(self, name)) for name in ("parents", "forks", "worth")
        }
        return (
            [row | self.known.to_row(shard) | {"contexts": self.contexts}]
            if len(self.contexts)
            else []
        )

    def repeated(self) -> PairCounts:
        """Return the pairs seen more than once. A singleton's divergence contribution does not depend on its word."""
        return self.known.only(self.known.counts > 1)

    def at_forks(self) -> tuple[PairCounts, RaggedArray]:
        """Group the repeated pairs by (word, fork), returning the distinct keys and each group's pair indices."""
        repeated = self.repeated()
        fork_pairs, groups = _distinct_pairs(
            repeated.pairs >> 32, self.forks[repeated.pairs & _NODE_MASK]
        )
        return PairCounts(repeated.words, fork_pairs, None), groups

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the total and distinct next-token counts of each node."""
        nodes = self.known.pairs & _NODE_MASK
        return np.bincount(nodes, self.known.counts), np.bincount(nodes)

    def smoothing(
        self, pair_counts: PairCounts, discount: float, held_out: int = 0
    ) -> Callable[[np.ndarray, np.ndarray], tuple]:
        """Return a function that maps word IDs in `pair_counts` and nodes to `(branch_probs, backoff_weights)`.

        The smoothed probability is `branch_probs + backoff_weights * P(word | fork)`.
        """
        token_counts, distinct_counts = self.totals()

        def smooth(
            word_ids: np.ndarray, nodes: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            branch_probs = np.zeros(len(nodes))
            backoff_weights = np.ones(len(nodes))
            active = np.arange(len(nodes))
            while len(on_branch := np.flatnonzero(nodes >= 0)):
                active = active[on_branch]
                nodes = nodes[on_branch]
                counts = pair_counts.count_of(word_ids[active], nodes) - held_out
                weights = backoff_weights[active] / (token_counts[nodes] - held_out)
                branch_probs[active] += weights * np.maximum(counts - discount, 0)
                backoff_weights[active] = (
                    weights
                    * discount
                    * (distinct_counts[nodes] - held_out * (counts == 0))
                )
                nodes = self.parents[nodes]
            return branch_probs, backoff_weights

        return smooth

    def pruned(self, fork_probs: np.ndarray, config: SuffixTreeConfig) -> Branches:
        """Prune the branches, assuming that their forks are retained.

        `fork_probs` holds each repeated pair's leave-one-out probability at its fork.
        """
        repeated, (token_counts, distinct_counts) = self.repeated(), self.totals()
        word_ids = repeated.pairs >> 32
        repeated_nodes = repeated.pairs & _NODE_MASK
        smooth = self.smoothing(repeated, config.discount, 1)
        terms = smooth(word_ids, repeated_nodes), smooth(
            word_ids, self.parents[repeated_nodes]
        )
        node_probs, parent_probs = (
            branch_probs + backoff_weights * fork_probs
            for branch_probs, backoff_weights in terms
        )
        # With its only occurrence held out, a singleton's probability ratio is just the node's backoff weight.
        nodes = self.known.pairs & _NODE_MASK
        counts = self.known.counts
        ratios = (config.discount * (distinct_counts - 1) / (token_counts - 1))[nodes]
        ratios[np.flatnonzero(counts > 1)] = node_probs / parent_probs
        gains = np.bincount(nodes, counts * np.log(ratios)) - config.min_divergence
        levels = [self.parents < 0]
        while levels[-1].any():
            levels.append(levels[-1][self.parents] & ~levels[0])
        for level in levels[:0:-1]:
            np.add.at(gains, self.parents[level], np.maximum(gains[level], 0))
        retained = gains > 0
        for level in levels[1:]:
            retained[level] &= retained[self.parents[level]]
        new_ids = np.r_[np.cumsum(retained) - 1, -1]
        filtered = self.known.only(retained[nodes])
        pair_counts = PairCounts(
            filtered.words,
            filtered.pairs >> 32 << 32 | new_ids[filtered.pairs & _NODE_MASK],
            filtered.counts,
        )
        columns = self.contexts, new_ids[self.parents], self.forks, gains
        return Branches(*(column[retained] for column in columns), pair_counts)


class _TokenStates(NamedTuple):
    """Per-token results of matching a chunk of texts against the trunk.

    Attributes:
        lengths: the number of tokens in each text.
        nodes: the deepest trunk node that each token's context matches.
        reach: the maximum number of tokens by which the context can extend past that node.
        shards: the shard of the branch that would hold the extended context.
    """

    tokens: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray
    nodes: np.ndarray
    reach: np.ndarray
    shards: np.ndarray

    @classmethod
    def of(
        cls,
        chunk: pa.RecordBatch,
        tree: Tree,
        max_depth: int,
        num_shards: int,
        bloom_filter: np.ndarray | None = None,
    ) -> _TokenStates:
        """Tokenize and match a chunk. With a `bloom_filter`, `reach` stops before the first context it rules out."""
        blocks = []
        for tokens, lengths in _token_blocks(chunk):
            codes, nodes, child_hashes = tree.walk(tokens)
            depths = tree.depths.take(nodes)
            tail_lengths = (
                np.minimum(positions_in_lists(lengths) + 1, max_depth).astype(np.uint16)
                - depths
            )
            if bloom_filter is not None:
                tail_lengths = _bloom_match_lengths(
                    bloom_filter, tokens, child_hashes, depths, tail_lengths
                )
            shard_ids = _shard_ids(child_hashes, num_shards).astype(
                np.min_scalar_type(num_shards)
            )
            blocks.append(
                (
                    tokens,
                    lengths,
                    codes,
                    nodes.astype(tree.number_type),
                    tail_lengths,
                    shard_ids,
                )
            )
        return cls(*map(np.concatenate, zip(*blocks)))

    def counts(self, tree: Tree) -> PairCounts:
        """Count how often each word follows each of its trunk contexts."""
        (word_ids, words), parents = (
            tree.vocabulary(self.tokens, self.codes),
            tree.nodes["parent"].to_numpy(),
        )
        levels = [
            np.arange(len(words)) << 32,
            (word_ids << 32 | self.nodes).compress(self.nodes > 0),
        ]
        while len(
            child_pairs := levels[-1].compress(
                (parents > 0).take(levels[-1] & _NODE_MASK)
            )
        ):
            levels.append(
                child_pairs >> 32 << 32 | parents.take(child_pairs & _NODE_MASK)
            )
        pairs, counts = value_counts(np.concatenate(levels))
        counts[np.flatnonzero(pairs & _NODE_MASK == 0)] = np.bincount(word_ids)
        return PairCounts(words, pairs, counts)

    def tails(
        self, tree: Tree, max_depth: int, mask: np.ndarray | bool = True
    ) -> tuple[np.ndarray, dict]:
        """Return the positions of the selected tokens that have tails, sorted by shard, and one `Tails` row per shard."""
        tail_positions = np.flatnonzero((self.reach > 0) & mask)
        shard_ids = self.shards.take(tail_positions)
        tail_positions = tail_positions.take(np.argsort(shard_ids, kind="stable"))
        sizes = np.bincount(shard_ids)
        shard_ids = np.flatnonzero(sizes)
        forks = self.nodes.take(tail_positions)
        tail_lengths = self.reach.take(tail_positions)
        offsets = np.r_[0, np.cumsum(sizes[shard_ids])]
        columns = [
            to_binary_array(forks, offsets),
            to_binary_array(tail_lengths, offsets),
            *self._written(tail_positions, offsets),
        ]
        positions = tail_positions - tree.depths.take(forks)
        for lookback in range(1, max_depth + 1):
            positions -= 1
            columns += self._written(positions, offsets)
            extendable = np.flatnonzero(tail_lengths > lookback)
            positions = positions.take(extendable)
            tail_lengths = tail_lengths.take(extendable)
            offsets = np.searchsorted(extendable, offsets)
        row_major_order = (
            np.arange(len(columns) * len(shard_ids))
            .reshape(len(columns), len(shard_ids))
            .T.ravel()
        )
        tails = to_list_array(
            pa.concat_arrays(columns).take(row_major_order),
            np.full(len(shard_ids), len(columns)),
        )
        return tail_positions, {
            "shard": shard_ids,
            "size": sizes[shard_ids],
            "tails": tails,
        }

    def _written(
        self, positions: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.Array, pa.Array]:
        """Serialize the tokens' codes and the hashes of unencoded tokens, split into rows at the same token offsets."""
        codes = self.codes.take(positions)
        unencoded = np.flatnonzero(codes == 0)
        return to_binary_array(codes, offsets), to_binary_array(
            self.tokens.take(positions.take(unencoded)),
            np.searchsorted(unencoded, offsets),
        )


def _shard_ids(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Assign hashes to shards by range partitioning."""
    return (
        (hashes.view(np.uint64) >> np.uint64(32)) * np.uint64(num_shards)
        >> np.uint64(32)
    ).view(np.int64)


def _distinct_pairs(
    word_ids: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, RaggedArray]:
    """Return the distinct pairs and the input indices of each, both in ascending order."""
    node_bits = int(nodes.max(initial=0)).bit_length()
    keys = word_ids << node_bits | nodes
    order = stable_argsort(keys)
    keys = keys[order]
    groups = RaggedArray(order, run_lengths(keys))
    keys = keys[groups.starts()]
    return keys >> node_bits << 32 | keys & (1 << node_bits) - 1, groups


@cache
def _freeze_imports() -> None:
    """Exclude loaded modules from the garbage collection that follows every task. Runs once per Python worker."""
    if TaskContext.get():
        gc.collect()
        gc.freeze()


def _token_blocks(chunk: pa.RecordBatch) -> Iterator[RaggedArray]:
    """Tokenize a chunk in blocks of complete texts. A block's last end token doubles as its first start marker."""
    texts = chunk["text"].fill_null("")
    for rows in batch_slices(pc.binary_length(texts).to_numpy() + 1, _BLOCK_BYTES):
        words, counts = Words(pc.ascii_lower(texts[rows])).hashes()
        yield RaggedArray(np.insert(words, np.cumsum(counts), _END_TOKEN), counts + 1)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict, leaving list values as Arrow arrays."""
    for batch in batches:
        for scalars in zip(*batch.columns):
            values = (
                scalar.values if isinstance(scalar, pa.ListScalar) else scalar.as_py()
                for scalar in scalars
            )
            yield dict(zip(batch.schema.names, values))


def _unpack_ragged(
    column: pa.ChunkedArray, decode: Callable[[bytes], np.ndarray] = unpack
) -> RaggedArray:
    arrays = [decode(packed) for packed in column.to_pylist()]
    return RaggedArray(
        np.concatenate([np.empty(0, np.int64), *arrays]),
        np.fromiter(map(len, arrays), np.int64),
    )


def _joined(rows: pa.Table) -> tuple[RaggedArray, RaggedArray, np.ndarray]:
    """Concatenate `PairCounts` rows, returning their words, each pair's index into those words, and its node."""
    words, pairs = (
        _unpack_ragged(rows[name], unpack_ascending) for name in ("words", "pairs")
    )
    word_indices = (pairs.values >> 32) + np.repeat(words.starts(), pairs.counts)
    return (
        RaggedArray(words.values.view(np.uint64), words.counts),
        RaggedArray(word_indices, pairs.counts),
        pairs.values & _NODE_MASK,
    )


def _batch_queries(queries: pa.Table) -> Iterator[pa.Table]:
    """Group query rows into lookup batches. The more shards there are, the fewer queries each row holds."""
    return (
        queries[rows]
        for rows in batch_slices(queries["size"].to_numpy(), _ANSWERED_AT_ONCE)
    )


def _count_contexts(
    batches: Iterator[pa.RecordBatch], config: SuffixTreeConfig
) -> Iterator[pa.RecordBatch]:
    """Count the contexts whose relative frequency within a chunk is at least half of `min_share`.

    A context's unreported occurrences total less than half of `min_share`, so any context that reaches `min_share`
    globally is reported with at least the other half.
    """
    _freeze_imports()
    has_slack = False
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        tokens = np.concatenate([block.values for block in _token_blocks(chunk)])
        min_count = len(tokens) * config.min_share / 2
        # Lower a full chunk's threshold by one, so that a small final chunk can raise its own and skip singletons.
        if min_count >= 3 and not has_slack:
            min_count, has_slack = min_count - 1, True
        elif min_count <= 1 and has_slack:
            min_count, has_slack = min_count + 1, False
        for depth, (hashes, parents, counts) in enumerate(
            _frequent_contexts(tokens, min_count, config.max_depth)
        ):
            columns = {
                "context": hashes.view(np.int64),
                "parent": parents.view(np.int64),
            }
            yield pa.record_batch(
                {
                    **columns,
                    "depth": np.full(len(hashes), depth, np.int32),
                    "count": counts,
                }
            )


def _frequent_contexts(
    tokens: np.ndarray, min_count: float, max_depth: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield hashes, parents and counts for the root, then for each depth's contexts seen at least `min_count` times."""
    positions = np.arange(len(tokens), dtype=np.int32)
    candidates = np.roll(tokens, 1)
    parent_ids = np.zeros(len(tokens), np.int32)
    contexts = np.zeros(1, np.uint64)
    within_text = candidates != _END_TOKEN
    yield contexts, contexts, np.array([len(tokens)])
    for depth in range(max_depth):
        context_ids, hashes = factorize_frequent(candidates, min_count)
        is_frequent = context_ids >= 0
        parents = np.empty(len(hashes) + 1, np.int32)
        context_ids += 1
        parents[context_ids] = parent_ids
        yield hashes, contexts[parents[1:]], np.bincount(context_ids)[1:]
        # Apriori pruning: a longer context also contains the previous token's context, so both must be frequent.
        both_frequent = is_frequent[1:] & is_frequent[:-1] & (np.diff(positions) == 1)
        extendable = np.flatnonzero(both_frequent & within_text[1:]) + 1
        positions = positions.take(extendable)
        parent_ids = context_ids.take(extendable) - 1
        contexts = hashes
        oldest_tokens = tokens.take(positions - (depth + 2))
        candidates = mix64(contexts).take(parent_ids) + oldest_tokens
        within_text = oldest_tokens != _END_TOKEN


def _plan_waves(num_shards: int, num_waves: int) -> list[range]:
    """Return the range of branch shards that each wave processes."""
    boundaries = (
        np.linspace(
            (1 - _COUNTS_BUDGET_FRACTION) * num_shards / num_waves,
            num_shards,
            num_waves,
        )[:-1]
        .round()
        .astype(int)
    )
    return [range(start, end) for start, end in pairwise([0, *boundaries, num_shards])]


def _aggregate_wave(
    texts: DataFrame,
    tree: Tree,
    config: SuffixTreeConfig,
    salts_per_shard: np.ndarray,
    wave: range,
) -> DataFrame:
    """Return a wave's trunk counts, merged by shard and salt, and its unpruned branches with their trunk queries."""

    def aggregate_group(rows: pa.Table) -> pa.Table:
        if rows["piece"][0].is_valid:
            return pa.Table.from_pylist(
                _merge_counts(rows).to_pylist(), _AGGREGATED_SCHEMA
            )
        branches = Branches.grown(Tails.from_table(rows, tree), tree, config.min_count)
        branch_rows = branches.to_rows(rows["shard"][0].as_py())
        queries = branches.at_forks()[0].to_rows(len(salts_per_shard))
        return pa.Table.from_pylist(
            [{"grown": row, "asked": list(queries)} for row in branch_rows],
            _AGGREGATED_SCHEMA,
        )

    shuffle_df = texts.mapInArrow(
        lambda batches: _send(batches, tree, config, salts_per_shard, wave),
        from_arrow_schema(_SHUFFLE_SCHEMA),
    )
    return shuffle_df.groupBy("shard", "piece").applyInArrow(
        aggregate_group, from_arrow_schema(_AGGREGATED_SCHEMA)
    )


def _send(
    batches: Iterator[pa.RecordBatch],
    tree: Tree,
    config: SuffixTreeConfig,
    salts_per_shard: np.ndarray,
    wave: range,
) -> Iterator[pa.RecordBatch]:
    """Emit the wave's tails per chunk and shard. The first wave also emits the trunk counts.

    A shard's salt (`piece`) depends only on the partition ID, so a retried task routes every count to the same group.
    """
    partition_id = TaskContext.get().partitionId()
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        states = _TokenStates.of(
            chunk, tree, config.max_depth, _GROWING_WAVES * len(salts_per_shard)
        )
        if wave.start == 0:
            rows = states.counts(tree).to_rows(len(salts_per_shard))
            yield pa.RecordBatch.from_pylist(
                [
                    row | {"piece": partition_id % salts_per_shard[row["shard"]]}
                    for row in rows
                ],
                _SHUFFLE_SCHEMA,
            )
        in_wave = (states.shards >= wave.start) & (states.shards < wave.stop)
        yield from _to_record_batches(
            states.tails(tree, config.max_depth, in_wave)[1], _SHUFFLE_SCHEMA
        )


def _to_record_batches(columns: dict, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Split tail rows into small batches to limit Spark's buffer sizes. Missing columns are filled with nulls."""
    arrays = [
        columns.get(field.name, pa.nulls(len(columns["size"]), field.type))
        for field in schema
    ]
    batch = pa.record_batch(arrays, schema)
    return (batch[rows] for rows in batch_slices(columns["size"], _OUTPUT_BATCH_SIZE))


def _merged(
    counts: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge salted partial counts into one row per shard by tree aggregation, a few salts at a time."""
    merged_dfs = []
    while not (
        pending_shards := materialize(
            counts.where("piece > 0").select("shard").distinct()
        )
    ).isEmpty():
        merged_dfs.append(counts.join(pending_shards, "shard", "left_anti"))
        counts = counts.join(pending_shards, "shard").withColumn(
            "piece", expr(f"piece div {_MERGE_BATCH_SIZE}")
        )
        counts = materialize(
            counts.groupBy("shard", "piece").applyInArrow(
                _merge_counts, _PAIR_COUNTS_SCHEMA
            )
        )
    return union_by_name([*merged_dfs, counts])


def _merge_counts(shard: pa.Table) -> pa.Table:
    words, word_indices, nodes = _joined(shard)
    word_ids, words = number_distinct(words.values)
    pairs, groups = _distinct_pairs(word_ids[word_indices.values], nodes)
    counts = np.add.reduceat(
        _unpack_ragged(shard["counts"]).values[groups.values], groups.starts()
    )
    merged = PairCounts(words, pairs, counts).to_row(shard["shard"][0].as_py())
    return pa.Table.from_pylist([merged | {"piece": shard["piece"][0].as_py()}])


def _prune_branches(
    candidates: DataFrame,
    tree: Tree,
    counts: DataFrame,
    config: SuffixTreeConfig,
    shard_tokens: int,
) -> DataFrame:
    """Prune the candidate branches using fork probabilities looked up in the trunk's `counts`."""

    def lookup_fork_probs(queries: pa.Table, shard: pa.Table) -> pa.Table:
        pair_counts = PairCounts.from_row(shard.to_pylist()[0])
        packed_probs = []
        for words, word_indices, nodes in map(_joined, _batch_queries(queries)):
            probs = tree.probabilities(
                pair_counts,
                pair_counts.place_of(words.values)[word_indices.values],
                nodes,
                1,
            )
            packed_probs += map(pack, RaggedArray(probs, word_indices.counts).split())
        return queries.select(["chunk", "shard"]).append_column(
            "chances", pa.array(packed_probs, pa.binary())
        )

    def prune_shard(shard: pa.Table, results: pa.Table) -> pa.Table:
        (row,) = _rows(shard.to_batches())
        branches = Branches.from_row(row)
        probs = _unpack_ragged(results.sort_by("shard")["chances"]).values
        _, groups = branches.at_forks()
        fork_probs = np.empty(len(groups.values))
        fork_probs[groups.values] = np.repeat(probs.view(np.float64), groups.counts)
        return pa.Table.from_pylist(
            branches.pruned(fork_probs, config).to_rows(row["shard"]), _BRANCHES_SCHEMA
        )

    queries_df = candidates.selectExpr("grown.shard AS chunk", "inline(asked)")
    results_df = _run_shard_queries(
        queries_df,
        counts,
        shard_tokens,
        lookup_fork_probs,
        "chunk bigint, shard bigint, chances binary",
    )
    by_shard = (
        candidates.select("grown.*")
        .groupBy("shard")
        .cogroup(results_df.groupBy("chunk"))
    )
    return by_shard.applyInArrow(prune_shard, from_arrow_schema(_BRANCHES_SCHEMA))


def _branch_gains(row: dict) -> tuple[np.ndarray, ...]:
    """Return the fork of each branch in a `Branches` row and the gain that the branch contributes to it."""
    is_branch_root = unpack(row["parents"]) < 0
    return (
        unpack(row["forks"])[is_branch_root],
        unpack(row["worth"]).view(np.float64)[is_branch_root],
    )


def _build_bloom_filter(branches: DataFrame) -> np.ndarray:
    """Build a fixed-size, single-hash Bloom filter of the branch contexts. Saturation only causes extra queries."""
    contexts = branches.select(explode("contexts").alias("context"))
    buckets = contexts.groupBy(shiftrightunsigned("context", 64 - _BLOOM_INDEX_BITS))
    buckets, bits = (
        buckets.agg(expr("bit_or(shiftleft(1L, int(context & 63)))")).toArrow().columns
    )
    bloom_filter = np.zeros(1 << _BLOOM_INDEX_BITS, np.int64)
    bloom_filter[buckets.to_numpy()] = bits.to_numpy()
    return bloom_filter.view(np.uint64)


def _might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (
        bloom_filter.take((hashes >> 64 - _BLOOM_INDEX_BITS).view(np.int64))
        >> (hashes & 63)
        & 1
        == 1
    )


def _bloom_match_lengths(
    bloom_filter: np.ndarray,
    tokens: np.ndarray,
    child_hashes: np.ndarray,
    depths: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Count each token's consecutive Bloom filter hits, up to `max_lengths`, as its context extends past its fork."""
    positions = np.flatnonzero(
        _might_contain(bloom_filter, child_hashes) & (max_lengths > 0)
    )
    match_lengths = np.zeros_like(max_lengths)
    hashes, step = child_hashes.take(positions), 1
    while len(positions):
        match_lengths[positions] = step
        step += 1
        hashes = mix64(hashes) + tokens.take(
            positions - (depths.take(positions) + step), mode="wrap"
        )
        matched = np.flatnonzero(
            _might_contain(bloom_filter, hashes) & (max_lengths.take(positions) >= step)
        )
        positions = positions.take(matched)
        hashes = hashes.take(matched)
    return match_lengths


def _sum_by_node(
    shards_df: DataFrame,
    compute_metrics: Callable[..., tuple],
    num_nodes: int,
    num_metrics: int,
    parse_row: Callable = PairCounts.from_row,
) -> np.ndarray:
    """Sum metrics by node across all shards. `compute_metrics` returns node IDs followed by one array per metric."""
    metric_cols = [f"amount_{i}" for i in range(num_metrics)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_metrics, num_nodes))
        for row in _rows(batches):
            nodes, *metrics = compute_metrics(parse_row(row))
            sums += [np.bincount(nodes, values, num_nodes) for values in metrics]
        nonzero_nodes = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_nodes, *sums[:, nonzero_nodes]], names=["node", *metric_cols]
        )

    partial_sums = shards_df.mapInArrow(
        sum_partition,
        ", ".join(["node bigint", *(f"{name} double" for name in metric_cols)]),
    )
    node_ids, *sums = partial_sums.groupBy("node").sum(*metric_cols).toArrow().columns
    return np.array(
        [
            np.bincount(node_ids.to_numpy(), column.to_numpy(), num_nodes)
            for column in sums
        ]
    )


def _retained_counts(
    batches: Iterator[pa.RecordBatch], tree: Tree
) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        pair_counts = PairCounts.from_row(row)
        retained = tree.nodes["retained"].to_numpy()[pair_counts.pairs & _NODE_MASK]
        filtered = PairCounts(
            pair_counts.words, pair_counts.pairs[retained], pair_counts.counts[retained]
        )
        yield pa.RecordBatch.from_pylist([filtered.to_row(row["shard"])])


def _build_queries(
    batches: Iterator[pa.RecordBatch],
    tree: Tree,
    config: SuffixTreeConfig,
    bloom_filter: np.ndarray,
    num_shards: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Emit each chunk's distinct (token, longest trunk context) pairs, and a layout row that maps tokens to pairs.

    A token that may match a longer context on a branch also emits its tail as a branch query. The layout holds the
    text lengths, each token's pair index, and the positions of the tokens with tails, in tail order.
    """
    _freeze_imports()
    for chunk_id, chunk in enumerate(
        text_chunks(batches, _CHUNK_BYTES), TaskContext.get().partitionId() << 32
    ):
        states = _TokenStates.of(
            chunk, tree, config.max_depth, _GROWING_WAVES * num_shards, bloom_filter
        )
        word_ids, words = tree.vocabulary(states.tokens, states.codes)
        pairs, groups = _distinct_pairs(word_ids, states.nodes)
        pair_indices = np.empty_like(word_ids)
        pair_indices[groups.values] = groups.owners()
        tail_positions, tails = states.tails(tree, config.max_depth)
        layout = [pack(states.lengths), pack(pair_indices), pack_deltas(tail_positions)]
        rows = [
            row | {"target": "trunk"}
            for row in PairCounts(words, pairs, None).to_rows(num_shards)
        ]
        rows.append({"ids": chunk["doc_id"].to_pylist(), "layout": layout})
        yield pa.RecordBatch.from_pylist(
            [{"chunk": chunk_id, **row} for row in rows], schema
        )
        tails |= {
            "chunk": [chunk_id] * len(tails["shard"]),
            "target": ["branches"] * len(tails["shard"]),
        }
        yield from _to_record_batches(tails, schema)


def _run_shard_queries(
    queries: DataFrame,
    shards: DataFrame,
    shard_tokens: int,
    lookup_fn: Callable,
    schema: str,
) -> DataFrame:
    """Cogroup queries with their shards and apply `lookup_fn`. Hot shards are replicated and their queries salted."""
    num_salts = queries.groupBy("shard").agg(
        ceil(F.sum("size") / (2 * shard_tokens)).alias("pieces")
    )
    hot_shards = stored(num_salts.where("pieces > 1"), "suffix-tree-busy")
    num_salts = coalesce("pieces", lit(1))
    salted_queries = queries.join(hot_shards, "shard", "left").withColumn(
        "piece", pmod(xxhash64("chunk"), num_salts)
    )
    replicated_shards = shards.join(hot_shards, "shard", "left").withColumn(
        "piece", explode_salts(num_salts)
    )
    grouped_queries, grouped_shards = (
        df.drop("pieces").groupBy("shard", "piece")
        for df in (salted_queries, replicated_shards)
    )
    return grouped_queries.cogroup(grouped_shards).applyInArrow(lookup_fn, schema)


def _lookup_pairs(queries: pa.Table, shard: pa.Table, tree: Tree) -> pa.Table:
    """Look up each word's count and each pair's lift, `log10(P(word | context) / P(word))`."""
    empty = np.empty(0, np.int64)
    pair_counts = (
        PairCounts.from_row(shard.to_pylist()[0])
        if len(shard)
        else PairCounts(empty.view(np.uint64), empty, empty)
    )
    results = {"word_counts": [], "pairs_per_word": [], "lifts": []}
    for words, word_indices, nodes in map(_joined, _batch_queries(queries)):
        word_ids = pair_counts.place_of(words.values)
        counts = pair_counts.word_counts[word_ids]
        unigram_probs = ((counts + 1) / tree.outcomes)[word_indices.values]
        lifts = np.log10(
            tree.probabilities(pair_counts, word_ids[word_indices.values], nodes)
            / unigram_probs
        )
        results["word_counts"] += map(pack, RaggedArray(counts, words.counts).split())
        results["pairs_per_word"] += map(
            pack, RaggedArray(run_lengths(word_indices.values), words.counts).split()
        )
        results["lifts"] += map(
            np.ndarray.tobytes,
            RaggedArray(lifts.astype(np.float32), word_indices.counts).split(),
        )
    columns = {name: pa.array(packed, pa.binary()) for name, packed in results.items()}
    return pa.table({"chunk": queries["chunk"], "shard": queries["shard"], **columns})


def _lookup_tails(queries: pa.Table, shard: pa.Table, tree: Tree) -> pa.Table:
    """Look up the smoothing terms of each tail's longest branch context. Unmatched tails back off fully to the trunk."""
    offsets = np.r_[0, np.cumsum(queries["size"].to_numpy())]
    start = 0
    branch_probs = np.zeros(offsets[-1], np.float32)
    backoff_weights = np.ones(offsets[-1], np.float32)
    for branches in map(Branches.from_row, _rows(shard.to_batches())):
        context_index = HashIndex(branches.contexts)
        smooth = branches.smoothing(branches.known, tree.discount)
        for rows in _batch_queries(queries):
            tails = Tails.from_table(rows, tree)
            deepest_nodes = np.full(len(tails.forks), -1)
            for tail_ids, nodes in tails.walk(tree, context_index.find):
                deepest_nodes[tail_ids] = nodes
            matched = np.flatnonzero(deepest_nodes >= 0)
            word_ids = branches.known.place_of(tails.tokens(tree)[0].take(matched))
            branch_probs[start:][matched], backoff_weights[start:][matched] = smooth(
                word_ids, deepest_nodes.take(matched)
            )
            start += len(deepest_nodes)
    terms = {
        "own": to_binary_array(branch_probs, offsets),
        "inherited": to_binary_array(backoff_weights, offsets),
    }
    return pa.table({"chunk": queries["chunk"], "shard": queries["shard"], **terms})


def _aggregate_document_scores(
    layout: pa.Table, results: pa.Table, unigram_denominator: int
) -> pa.Table:
    results = results.sort_by("shard")
    word_counts = _unpack_ragged(results["word_counts"].drop_null()).values
    pairs_per_word = _unpack_ragged(results["pairs_per_word"].drop_null()).values
    lifts, branch_probs, backoff_weights = (
        from_binary_array(results[name], np.float32)
        for name in ("lifts", "own", "inherited")
    )
    lengths, pair_indices, position_deltas = map(unpack, layout["layout"][0].as_py())
    starts = np.cumsum(lengths) - lengths
    tail_positions = np.cumsum(position_deltas)
    word_ids = np.repeat(np.arange(len(word_counts)), pairs_per_word).take(pair_indices)
    unigram_probs = (word_counts + 1) / unigram_denominator
    base_scores = np.add.reduceat(np.log10(unigram_probs).take(word_ids), starts)
    lifts = lifts.take(pair_indices).astype(np.float64)
    fork_ratios = np.exp(lifts.take(tail_positions) * math.log(10))
    lifts[tail_positions] = np.log(
        branch_probs / unigram_probs.take(word_ids.take(tail_positions))
        + backoff_weights * fork_ratios
    ) / math.log(10)
    return pa.table(
        {
            "doc_id": layout["ids"][0].values,
            "n_tokens": lengths,
            "n_known": np.add.reduceat(
                (word_counts > 0).take(word_ids), starts, dtype=np.int64
            ),
            "base_score": base_scores,
            "score": base_scores + np.add.reduceat(lifts, starts),
        }
    )
