from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from unittest.mock import patch
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from everthen.llm.jobs import language_model_scores, table
from everthen.llm.suffix_tree import (
    Branches,
    SuffixTreeConfig,
    PairCounts,
    SuffixTreeModel,
    Tree,
    _lookup_pairs,
    _count_contexts,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    split_on_whitespace,
)


def tokenize(text: str | None) -> list[bytes | None]:
    return [*(word.encode().lower() for word in split_on_whitespace(text)), None]


class ReferenceSuffixTree:
    """Dictionary-based reference implementation of SuffixTreeModel. A context is a tuple of tokens, oldest first."""

    def __init__(self, texts, config: SuffixTreeConfig) -> None:
        self.growth = config
        self.after = defaultdict(Counter)
        for history, token in (step for text in texts for step in self.steps(text)):
            for start in range(len(history) + 1):
                self.after[history[start:]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        min_count = config.min_count
        gains = {
            context: self.gain(context)
            for context, total in self.totals.items()
            if context and total >= min_count
        }
        for context in sorted(gains, key=len, reverse=True):
            if len(context) > 1:
                gains[context[1:]] += max(gains[context], 0)
        self.retained = {
            context
            for context in gains
            if all(gains[context[n:]] > 0 for n in range(len(context)))
        }

    def steps(self, text):
        padded = [None, *tokenize(text)]
        return [
            (tuple(padded[max(i - self.growth.max_depth, 0) : i]), padded[i])
            for i in range(1, len(padded))
        ]

    def chance(self, context, token, held_out=0) -> float:
        count = self.after[context][token] - held_out
        total = self.totals[context] - held_out
        num_distinct = len(self.after[context])
        if not context:
            return (count + 1) / (total + num_distinct + 1)
        backoff_mass = self.growth.discount * (num_distinct - (held_out and not count))
        return (
            max(count - self.growth.discount, 0)
            + backoff_mass * self.chance(context[1:], token, held_out)
        ) / total

    def gain(self, context) -> float:
        return -self.growth.min_divergence + sum(
            count
            * math.log(
                self.chance(context, token, 1) / self.chance(context[1:], token, 1)
            )
            for token, count in self.after[context].items()
        )

    def score(self, text) -> tuple:
        steps = self.steps(text)
        states = [
            next(
                (
                    history[n:]
                    for n in range(len(history))
                    if history[n:] in self.retained
                ),
                (),
            )
            for history, _ in steps
        ]
        return (
            len(steps),
            sum(token in self.after[()] for _, token in steps),
            pytest.approx(
                sum(math.log10(self.chance((), token)) for _, token in steps), rel=1e-10
            ),
            pytest.approx(
                sum(
                    math.log10(self.chance(state, token))
                    for state, (_, token) in zip(states, steps)
                ),
                rel=1e-5,
            ),
        )


def retained_contexts(model: SuffixTreeModel) -> list[tuple[int, int]]:
    """Return the sorted (hash, count) pairs of all retained contexts in the trunk and branches."""
    contexts = list(model.tree.nodes.query("retained")["tokens"].items())
    for row in model.branches.toArrow().to_pylist():
        branches = Branches.from_row(row)
        totals = np.bincount(branches.known.pairs & 0xFFFFFFFF, branches.known.counts)
        is_reachable = model.tree.nodes["retained"].to_numpy()[branches.forks]
        contexts += zip(branches.contexts[is_reachable], totals[is_reachable])
    return sorted(contexts)


def chained(seed: int) -> str:
    """Generate random text in which `a b` is followed by `c`, and `d b` by `e`."""
    rng, words = random.Random(seed), ["Start", "b"]
    for _ in range(rng.randrange(80)):
        forced = {("a", "b"): "c", ("d", "b"): "e"}.get(tuple(words[-2:]))
        words.append(
            forced or rng.choice([*"aabbbdd", "É", f"rare{rng.randrange(3000)}"])
        )
    return " ".join(words)


@pytest.mark.parametrize(
    "shard_tokens", [2_000_000, 150], ids=["whole shards", "hot shards in pieces"]
)
def test_scores_match_reference_model(spark, shard_tokens):
    config = SuffixTreeConfig(max_depth=3, min_share=0.004)
    texts = [chained(seed) for seed in range(400)]
    reference = ReferenceSuffixTree(texts[:300], config)
    docs = documents(spark, texts).repartition(12)
    assert {(b"a", b"b"), (b"d", b"b"), (None,)} <= reference.retained and (
        b"a",
        b"a",
        b"b",
    ) not in reference.retained
    model = SuffixTreeModel.fit(docs.where("doc_id < 300"), config, shard_tokens)
    assert len(retained_contexts(model)) == len(reference.retained) + 1
    assert sorted(map(tuple, model.score(docs).collect())) == [
        (n, *reference.score(text)) for n, text in enumerate(texts)
    ]
    for context in reference.retained:
        assert sum(
            reference.chance(context, token)
            for token in [*reference.after[()], "unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("min_share", [0.02, 1.0], ids=["small trunk", "root alone"])
def test_rare_context_is_retained_regardless_of_min_share(spark, min_share):
    texts = [
        *map(chained, range(200)),
        *["north gate opens", "south gate shuts"] * 8,
        *["east gate falls"] * 7,
    ]
    config = SuffixTreeConfig(min_share=min_share)
    eval_texts = [*texts, "north gate shuts", "north gate unseen", chained(999), None]
    reference = ReferenceSuffixTree(texts, config)
    assert (b"north", b"gate") in reference.retained and (
        b"east",
        b"gate",
    ) not in reference.retained
    model = SuffixTreeModel.fit(documents(spark, texts).repartition(5), config)
    actual = sorted(map(tuple, model.score(documents(spark, eval_texts)).collect()))
    assert actual == [(n, *reference.score(text)) for n, text in enumerate(eval_texts)]
    assert len(retained_contexts(model)) == len(reference.retained) + 1


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    config = SuffixTreeConfig(max_depth=1)
    reference = ReferenceSuffixTree([text for _, text, *_ in EDGE_CASE_ROWS], config)
    actual = [
        tuple(row) for row in SuffixTreeModel.fit(docs, config).score(docs).collect()
    ]
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        (doc_id, *reference.score(text)) in actual
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )


def test_empty_input(spark):
    model = SuffixTreeModel.fit(documents(spark, []))
    assert model.score(documents(spark, [])).isEmpty()
    assert tuple(model.score(documents(spark, ["new words"])).first()) == (
        0,
        3,
        0,
        0.0,
        0.0,
    )


def test_job_outperforms_unigram_baseline_on_held_out_texts(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = dict(table(spark, data_dir, "documents").select("doc_id", "text").collect())
    held_out = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 7 == 2}
    reference = ReferenceSuffixTree(
        [text for doc_id, text in texts.items() if doc_id not in held_out],
        SuffixTreeConfig(max_depth=0),
    )
    rows = language_model_scores(spark, data_dir).collect()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == held_out
    )
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == reference.score(
            texts[row.doc_id]
        )[:3]
        assert row.train_tokens == reference.totals[()]
    assert sum(row.score > row.base_score for row in rows if row.held_out) > 0.8 * len(
        held_out
    )


def test_tree_is_independent_of_chunk_size(spark, monkeypatch):
    docs = documents(spark, [chained(seed) for seed in range(300)])
    config = SuffixTreeConfig(max_depth=3, min_share=0.004)
    trees = []
    for chunk_bytes in (1 << 20, 12_000):
        monkeypatch.setattr("everthen.llm.suffix_tree._CHUNK_BYTES", chunk_bytes)
        trees.append(retained_contexts(SuffixTreeModel.fit(docs, config)))
    assert trees[0] == trees[1]


def test_scores_are_independent_of_lookup_chunking_and_batching(spark, monkeypatch):
    monkeypatch.setattr("everthen.llm.suffix_tree._CHUNK_BYTES", 2000)
    monkeypatch.setattr("everthen.llm.suffix_tree._ANSWERED_AT_ONCE", 100)
    # No word follows `hub` twice, so its branch needs no trunk lookups.
    texts = [
        None,
        *map(chained, range(200)),
        *(f"hub spoke{number}" for number in range(20)),
        "",
    ]
    docs = documents(spark, texts).repartition(3)
    config = SuffixTreeConfig(min_share=0.1)
    reference = ReferenceSuffixTree(texts, config)
    actual = SuffixTreeModel.fit(docs, config).score(docs).collect()
    assert sorted(map(tuple, actual)) == [
        (n, *reference.score(text)) for n, text in enumerate(texts)
    ]


def test_count_contexts_excludes_rare_contexts_from_hash_tables():
    texts = [
        " ".join(f"word{number}" for number in range(20_000)),
        *["north gate"] * 50,
    ]
    with patch("pandas.factorize", wraps=pd.factorize) as factorize:
        counts = pa.Table.from_batches(
            _count_contexts(
                [pa.record_batch({"text": texts})], SuffixTreeConfig(min_share=0.002)
            )
        )
    actual = sorted((row["depth"], row["count"]) for row in counts.to_pylist())
    assert actual == [(0, 20_151), (1, 50), (1, 50), (1, 51), (2, 50), (2, 50), (3, 50)]
    assert sum(len(call.args[0]) for call in factorize.call_args_list) < 1000


def test_branches_look_up_only_repeated_pairs_in_trunk():
    pair_counts = PairCounts(
        np.array([10, 20, 30], np.uint64), np.arange(3) << 32, np.array([1, 7, 1])
    )
    lookups, _ = Branches(
        np.array([99]), np.array([-1]), np.array([4]), np.zeros(1), pair_counts
    ).at_forks()
    assert (list(lookups.words), list(lookups.pairs)) == ([20], [4])


def test_small_lookup_rows_are_batched():
    tree = Tree(
        pd.DataFrame(
            {"parent": [0], "depth": 0, "retained": True, "tokens": 9, "kinds": 3}
        ),
        0.9,
    )
    pair_counts = PairCounts(
        np.array([10, 20, 30], np.uint64), np.arange(3) << 32, np.array([1, 7, 1])
    )
    lookups = [
        PairCounts(np.array([word], np.uint64), np.array([0]), None).to_row(0)
        | {"chunk": word}
        for word in range(40)
    ]
    shard = pa.Table.from_pylist([pair_counts.to_row(0)])
    unbatched = pa.concat_tables(
        _lookup_pairs(pa.Table.from_pylist([row]), shard, tree) for row in lookups
    )
    with patch.object(Tree, "probabilities", wraps=tree.probabilities) as probabilities:
        assert _lookup_pairs(pa.Table.from_pylist(lookups), shard, tree) == unbatched
    assert probabilities.call_count == 1


def test_fit_scans_input_only_for_context_counts_and_two_training_passes(spark):
    texts = [chained(seed) for seed in range(100)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, texts).select("text").mapInArrow(count_rows, "text string")
    SuffixTreeModel.fit(docs, SuffixTreeConfig(min_share=0.02), shard_tokens=2000)
    assert rows_read.value == 3 * len(texts)
