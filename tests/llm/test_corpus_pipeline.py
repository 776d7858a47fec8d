from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from everthen.llm.jobs import table
from everthen.session import stored
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    split_on_whitespace,
)
from tests.llm.test_sharding import assert_contiguous_slots


def test_each_stage_consumes_previous_stage_output(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    base_docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels")
    first, second = (
        row.text
        for row in base_docs.join(labels, "doc_id")
        .filter("quality = 1 AND n_chars > 2000")
        .take(2)
    )
    benchmark_text = table(spark, data_dir, "benchmark").first().text
    reversed_texts = [" ".join(reversed(text.split(" "))) for text in (first, second)]
    # Synthetic documents: low-quality text, exact duplicate, near duplicate, benchmark leak and clean text.
    texts = [
        first.replace(" ", "### "),
        first,
        f"{first} more",
        f"{reversed_texts[0]} {benchmark_text}",
        reversed_texts[1],
    ]
    rows = [
        (doc_id, text, "en", "src0", len(text))
        for doc_id, text in enumerate(texts, 1000)
    ]
    synthetic_docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    edge_case_docs = make_edge_case_documents(spark).selectExpr(
        "doc_id % 100 + 2000 AS doc_id", "* EXCEPT (doc_id)"
    )
    docs = edge_case_docs.unionByName(
        base_docs.union(synthetic_docs), allowMissingColumns=True
    )
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == edge_case_docs.columns
        docs = stored(stage(spark, docs, data_dir), "test")
        outputs.append(docs.collect())

    remaining_ids = [
        sorted(row.doc_id - 1000 for row in rows if row.doc_id in range(1000, 1005))
        for rows in outputs[:3]
    ]
    assert remaining_ids == [[1, 2, 3, 4], [3, 4], [4]]
    clean, mixed, sharded = outputs[2:]
    words_before, words_after = (
        sum(len(split_on_whitespace(row.text)) for row in rows)
        for rows in (clean, mixed)
    )
    assert (
        abs(words_after - 1.5 * words_before) < 20
        and max(Counter(row.text for row in mixed).values()) == 2
    )
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert_rows_equal([row[:5] for row in sharded], [row[:5] for row in mixed])
    # The very long edge-case document is larger than several shards combined, so some shards stay empty.
    assert {0, 7} <= {row.shard for row in sharded} <= set(range(8))
    assert_contiguous_slots(sharded)


@pytest.mark.parametrize(
    ("stage", "gone"),
    [
        ("quality", {0, 1, 2}),
        ("near_dedup", {1, 6}),
        ("decontamination", {8}),
        ("sharding", set()),
    ],
)
def test_single_stage_handles_edge_case_rows(spark, tmp_path, stage, gone):
    tables = {
        "labels": spark.createDataFrame(
            [(None, 1), (6, None)], "doc_id bigint, quality int"
        ),
        "benchmark": spark.createDataFrame(
            [(None, EDGE_CASE_ROWS[8][1]), (1, None)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    docs = make_edge_case_documents(spark)
    result = stored(
        dict(corpus_pipeline.STAGES)[stage](spark, docs, str(tmp_path)), "test"
    )
    assert result.columns == docs.columns + ["shard", "slot"] * (stage == "sharding")
    expected = [
        (*row, "mine") for index, row in enumerate(EDGE_CASE_ROWS) if index not in gone
    ]
    assert_rows_equal(result.select(docs.columns[:6]), expected)


def test_mixing_stage_handles_edge_case_rows(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    mixed = stored(corpus_pipeline.mix_to_weights(spark, docs, str(tmp_path)), "test")
    assert mixed.columns == docs.columns
    sizes = [len(split_on_whitespace(row.text)) for row in mixed.collect()]
    assert (
        min(sizes) > 0
        and abs(
            sum(sizes)
            - 1.5 * sum(len(split_on_whitespace(row[1])) for row in EDGE_CASE_ROWS)
        )
        <= 1
    )
    # The other sources are so small relative to the very long document that they hit the max_passes cap.
    assert_rows_equal(
        mixed.filter("NOT source <=> 'a'").select("doc_id"),
        [(doc_id,) for doc_id in (4, 5, 6, None, -(2**63))] * 2,
    )


def test_empty_tables(spark, data_root, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table(spark, str(data_root / "sf0.001"), name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and result.columns[-2:] == ["shard", "slot"]
