from __future__ import annotations

import random

from everthen.llm.jobs import table
from everthen.llm.quality import CoTrainingConfig, QualityModel
from tests.compare import assert_rows_equal, physical_plan
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    split_on_whitespace,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_held_out_accuracy(spark, data_root):
    docs, labels = (
        table(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    model = QualityModel.fit(docs, labels.filter("doc_id % 3 > 0"))
    predictions = (
        model.score(docs).join(labels.filter("doc_id % 3 = 0"), "doc_id").collect()
    )
    assert sum((row.score >= 0.5) == row.quality for row in predictions) > 0.98 * len(
        predictions
    )
    assert sum((row.score - row.quality) ** 2 for row in predictions) < 0.02 * len(
        predictions
    )
    filtered = model.filter(docs)
    assert physical_plan(filtered).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(filtered)
    assert_rows_equal(
        filtered.select("doc_id"),
        model.score(docs).filter("score >= 0.5").select("doc_id"),
    )


def test_co_training_lets_content_view_learn_unlabelled_noise_from_metadata(spark):
    # Two kinds of synthetic noise from the same source: exclamation marks (labelled) and symbol runs (unlabelled).
    rng, rows = random.Random(0), []
    for doc_id in range(900):
        text = generate_text(doc_id, rng.randrange(40, 80)).replace(
            " ", [" ", "!! ", "### "][doc_id % 3]
        )
        rows.append(
            (
                doc_id,
                text.translate(str.maketrans("0123456789", "aeioustnrl")),
                "en",
                f"s{min(doc_id % 3, 1)}",
                1,
            )
        )
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(300) if doc_id % 3 < 2],
        LABEL_SCHEMA,
    )
    baseline, co_trained = (
        QualityModel.fit(docs, labels, CoTrainingConfig(rounds=rounds))
        for rounds in (0, 2)
    )
    symbol_docs = docs.filter("doc_id % 3 = 2")
    before, after = (
        model.score(symbol_docs).groupBy().avg("content_score").first()[0]
        for model in (baseline, co_trained)
    )
    assert before > 0.5 > 0.05 > after
    assert min(co_trained.taught.values()) > 0


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    label_rows = [
        (1, 1),
        (4, 0),
        (5, 1),
        (5, 0),
        (6, 1),
        (6, 1),
        (None, 0),
        (2, None),
        (-(2**63), 0),
        (2**63 - 1, 1),
    ]
    model = QualityModel.fit(docs, spark.createDataFrame(label_rows, LABEL_SCHEMA))
    scores = model.score(docs).collect()
    assert_rows_equal(
        [(row.doc_id, row.score > 0) for row in scores],
        [(r[0], bool(split_on_whitespace(r[1]))) for r in EDGE_CASE_ROWS],
    )
    assert all(0 <= score <= 1 for row in scores for score in row[1:])
    assert model.filter(docs).columns == docs.columns


def test_empty_labels_and_empty_input(spark):
    empty_labels = spark.createDataFrame([], LABEL_SCHEMA)
    empty_docs = documents(spark, [])
    single_doc = documents(spark, ["some words"])
    assert QualityModel.fit(single_doc, empty_labels).filter(single_doc).count() == 1
    model = QualityModel.fit(empty_docs, empty_labels)
    assert (
        model.score(empty_docs).isEmpty()
        and model.score(single_doc).first().score == 0.5
    )
