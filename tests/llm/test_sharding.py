from __future__ import annotations

from collections import Counter, defaultdict
from zlib import crc32

from pyspark.sql.functions import col, lit

from everthen.llm.jobs import document_shards, table
from everthen.llm.sharding import assign_shards, shard_documents, write_shards
from tests.compare import assert_rows_equal, physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_edge_case_documents


def assert_contiguous_slots(rows) -> None:
    counts = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, n) for s in sorted(counts) for n in range(counts[s])
    ]


def test_only_hot_key_is_split_across_shards(spark):
    records = spark.range(30_000).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 3 = 1 THEN id % 40 * 997 ELSE id END AS k",
        "1 + id % 50 AS bytes",
    )
    sharded = assign_shards(records, 8, col("k"), col("bytes"), col("id"))
    assert "Python" not in physical_plan(sharded) and "Arrow" not in physical_plan(
        sharded
    )
    rows = sharded.orderBy("shard", "slot").collect()
    assert sorted(row.id for row in rows) == list(range(30_000))
    assert [row.k for row in rows] == sorted(row.k for row in rows)
    assert_contiguous_slots(rows)
    sizes, shards_by_key = Counter(), defaultdict(set)
    for row in rows:
        sizes[row.shard] += row.bytes
        shards_by_key[row.k].add(row.shard)
    assert len(sizes) == 8 and max(sizes.values()) < 1.08 * sizes.total() / 8
    assert [key for key, shards in shards_by_key.items() if len(shards) > 1] == [7]
    assert_rows_equal(
        assign_shards(records.repartition(3), 8, col("k"), col("bytes"), col("id")),
        rows,
    )


def test_edge_case_rows_round_trip_through_written_shards(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    sharded = shard_documents(docs.withColumn("shard", lit("stale")), 3)
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    write_shards(sharded, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(
        written.select(*docs.columns[:5], "range"),
        [(*row, "mine") for row in EDGE_CASE_ROWS],
    )
    assert_contiguous_slots(written.select("shard", "slot").collect())


def test_empty_input(spark):
    assert shard_documents(documents(spark, []), 8).isEmpty()


def test_job_balances_bytes_across_shards(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = document_shards(spark, data_dir).collect()
    sizes = Counter()
    texts = {
        row.doc_id: row.text.encode()
        for row in table(spark, data_dir, "documents").collect()
    }
    assert_rows_equal(
        [row[:3] for row in rows],
        [(doc_id, len(text) + 1, crc32(text)) for doc_id, text in texts.items()],
    )
    assert_contiguous_slots(rows)
    for row in rows:
        sizes[row.shard] += row.size
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.1 * min(
        sizes.values()
    )
