from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from everthen.llm.jobs import MIX_CONFIG, source_mix
from everthen.llm.mixing import MixConfig, mix_sources, permute_indices
from everthen.llm.sql import SOURCE_SIZES_SQL
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    split_on_whitespace,
)

# Each word is unique and includes its document ID, so blocks can be traced back to their documents.
TEXTS = [
    " ".join(f"{doc_id}:{position}" for position in range(doc_id * 7 % 90))
    for doc_id in range(150)
]
SMALL_RECIPE = MixConfig(
    {"s0": 6, "s1": 1, "s2": 3},
    total_share=1.4,
    max_passes=2,
    block_words=16,
    shard_blocks=50,
)


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_indices_returns_key_dependent_permutation(size):
    first, second = (
        permute_indices(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        )
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or (first != second).mean() > 0.7


def test_targets_are_capped_and_excess_is_redistributed():
    # Uncapped, 1,500 words at 3:1:2:3 give 500, 167, 333 and 500. The first source is capped at 20,
    # and the last reaches its cap of 600 only after that excess is redistributed.
    assert list(
        MIX_CONFIG.targets(["a", "b", "c", None], np.array([10, 390, 300, 300]))
    ) == pytest.approx([20, 880 / 3, 1760 / 3, 600])
    assert list(MIX_CONFIG.targets(["a"], np.array([0]))) == [0]


def test_blocks_are_full_and_match_source_targets(spark):
    mixed = mix_sources(documents(spark, TEXTS), SMALL_RECIPE)
    blocks = mixed.blocks().collect()
    report = mixed.report().collect()
    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(n, 50) for n in range(len(blocks))
    ]
    assert all(len(block.text.split()) == block.words for block in blocks)
    assert sum(block.words < 16 for block in blocks) <= 6

    targets, word_counts = {row.source: row.target for row in report}, Counter()
    for source, target in targets.items():
        source_word_counts = Counter(
            word
            for block in blocks
            if block.source == source
            for word in block.text.split()
        )
        size = sum(row.size for row in report if row.source == source)
        assert source_word_counts.total() == round(target) and len(
            source_word_counts
        ) == min(size, round(target))
        word_counts += source_word_counts
    assert max(word_counts.values()) == 2
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert all(row.taken == words_per_doc[row.doc_id] for row in report)
    assert (
        Counter(
            word for row in mixed.documents().collect() for word in row.text.split()
        )
        == word_counts
    )

    blocks_per_shard = Counter(block.shard for block in blocks if block.source == "s0")
    expected = 50 * targets["s0"] / sum(targets.values())
    counts = [blocks_per_shard[shard] for shard in range(len(blocks) // 50)]
    assert len(set(counts)) > 2 and all(abs(count - expected) < 15 for count in counts)


def test_mix_is_independent_of_partitioning(spark, configure):
    docs = documents(spark, TEXTS)
    expected = mix_sources(docs, SMALL_RECIPE).spans.collect()
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert_rows_equal(mix_sources(docs.repartition(5), SMALL_RECIPE).spans, expected)


def test_two_full_passes_preserve_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    mixed = mix_sources(
        docs, MixConfig(lambda sources: [1] * len(sources), total_share=2, max_passes=2)
    )
    sizes = [
        (doc_id, len(split_on_whitespace(text))) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        mixed.report().select("doc_id", "size", "taken"),
        [(doc_id, size, 2 * size) for doc_id, size in sizes],
    )
    assert mixed.documents().columns == docs.columns
    assert_rows_equal(
        mixed.documents().select(docs.columns[:5]),
        [row for row in EDGE_CASE_ROWS if split_on_whitespace(row[1])] * 2,
    )


def test_blocks_include_all_duplicate_rows(spark):
    docs = documents(spark, TEXTS[:30]).withColumn(
        "copy", explode(expr("sequence(0, if(doc_id = 3, 14, 0))"))
    )
    blocks = (
        mix_sources(docs, MixConfig(lambda sources: [1] * len(sources), block_words=16))
        .blocks()
        .collect()
    )
    expected = Counter(" ".join(TEXTS[:30] + [TEXTS[3]] * 14).split())
    assert Counter(word for block in blocks for word in block.text.split()) == expected


def test_empty_input(spark):
    mixed = mix_sources(documents(spark, []), MIX_CONFIG)
    assert (
        mixed.report().isEmpty()
        and mixed.blocks().isEmpty()
        and mixed.documents().isEmpty()
    )


def test_job_meets_all_source_targets(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    report = source_mix(spark, data_dir)
    assert_matches_sql(
        report.select("doc_id", "size", "source_size"), SOURCE_SIZES_SQL, data_dir
    )
    assert report.filter("taken > 2 * size").isEmpty()
    sources = (
        report.groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect()
    )
    assert len(sources) == 20 and all(
        source.taken == round(source.target) for source in sources
    )
