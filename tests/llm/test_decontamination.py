from __future__ import annotations

import pytest

from everthen.llm.decontamination import ContainmentConfig, decontaminate, find_leaks
from everthen.llm.jobs import benchmark_leaks
from everthen.llm.sql import BENCHMARK_LEAKS_SQL
from tests.compare import assert_matches_sql, assert_rows_equal, physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    plain_shingles,
    generate_text,
)


def make_benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id bigint, text string").coalesce(1)


@pytest.mark.parametrize("block_bytes", [1 << 20, 2_000], ids=["one index", "several"])
def test_leaks_match_brute_force(spark, block_bytes):
    items = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate([5, 6, 12, 13, 20, 21, 37, 70, 300, 900])
    ]
    texts = [
        generate_text(50, 400),
        " ".join(items[:4]),
        items[5].upper().replace(" ", ", "),
        items[8][:900],
    ]
    for seed, item in enumerate(items * 6):
        prefix = generate_text(100 + seed, seed * 31)
        suffix = generate_text(200 + seed, seed % 7 * 900)
        texts.append(f"{prefix} {apply_random_edits(item, seed // 10, seed)} {suffix}")
    expected = [
        (doc_id, item_id, containment)
        for doc_id, doc_shingles in enumerate(map(set, map(plain_shingles, texts)))
        for item_id, item_shingles in enumerate(map(set, map(plain_shingles, items)))
        if (containment := len(doc_shingles & item_shingles) / len(item_shingles))
        >= 0.8
    ]
    assert any(containment < 0.9 for *_, containment in expected)
    docs, items = documents(spark, texts), make_benchmark(spark, enumerate(items))
    config = ContainmentConfig(block_bytes=block_bytes)
    assert_rows_equal(find_leaks(docs, items, config), expected)
    clean_ids = set(range(len(texts))) - {doc_id for doc_id, *_ in expected}
    assert_rows_equal(
        decontaminate(docs, items, config).select("doc_id"),
        [(doc_id,) for doc_id in clean_ids],
    )


@pytest.mark.parametrize(
    ("search", "expected"), [(find_leaks, [0, 2, 2]), (decontaminate, [1])]
)
def test_multiple_blocks_are_indexed_on_executors_and_searched_in_one_pass(
    spark, monkeypatch, search, expected
):
    items = [generate_text(seed, 40) for seed in range(30)]
    rows_read = spark.sparkContext.accumulator(0)
    docs = documents(
        spark, [items[0], generate_text(99, 50), f"{items[14]} {items[29]}"]
    )

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    for name in ("toLocalIterator", "toArrow"):
        monkeypatch.setattr(
            type(docs),
            name,
            lambda *_: pytest.fail("the items must stay in the cluster"),
        )
    config = ContainmentConfig(block_bytes=2_000)
    result = search(
        docs.mapInArrow(count_rows, docs.schema),
        make_benchmark(spark, enumerate(items)),
        config,
    )
    assert (
        sorted(row.doc_id for row in result.collect()) == expected
        and rows_read.value == 3
    )


def test_handles_edge_case_rows_without_shuffle(spark):
    trailing_text = " ".join(EDGE_CASE_ROWS[-1][1].split()[-12:])
    items = [
        (1, None),
        (2, ""),
        (3, "two words"),
        (4, trailing_text),
        (None, generate_text(8, 20)),
        *[(5, generate_text(6, 9))] * 2,
    ]
    docs = make_edge_case_documents(spark)
    items = make_benchmark(spark, items).selectExpr(
        "*", "1 AS doc_id", "2 AS containment"
    )
    assert_rows_equal(
        find_leaks(docs, items),
        [(2**63 - 1, 4, 1.0), (None, None, 1.0), *[(6, 5, 1.0)] * 4],
    )
    clean_docs = decontaminate(docs, items)
    assert clean_docs.columns == docs.columns and "Exchange" not in physical_plan(
        clean_docs
    )
    assert_rows_equal(
        clean_docs.select("doc_id"),
        [(doc_id,) for doc_id in (1, 2, 3, 4, 5, 6, -(2**63))],
    )


def test_empty_tables(spark):
    assert find_leaks(
        documents(spark, []), make_benchmark(spark, [(1, generate_text(1, 20))])
    ).isEmpty()
    assert (
        decontaminate(
            documents(spark, [generate_text(1, 20)]), make_benchmark(spark, [])
        ).count()
        == 1
    )


def test_job_matches_exact_shingle_join(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(benchmark_leaks(spark, data_dir), BENCHMARK_LEAKS_SQL, data_dir)
