"""Toxicity model tests. Made-up words and phrases stand in for offensive content."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from everthen.llm.jobs import table, toxicity_scores
from everthen.llm.text_cnn import TextCnnConfig, TextCnn
from everthen.llm.toxicity import ToxicityModel, calibrate_thresholds
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_gradients_match_finite_differences():
    config = TextCnnConfig(buckets=64, dimensions=3, filters_per_width=2)
    rng = np.random.default_rng(0)
    network = TextCnn(config, rng)
    network.embeddings[1:] = rng.normal(size=(63, 3))
    # Without a bias, padding has a pre-activation of zero, where ReLU is not differentiable.
    network.filter_bias[:] = 0.1
    texts = config.encode(pa.array([generate_text(seed, 9) for seed in range(4)]))
    labels = np.array([True, False, True, False])
    (filter_grads, bias_grad, output_grad, _), row_indices, row_grads = (
        network.gradients(texts, labels)
    )
    embedding_grad = np.zeros((64, 3))
    np.add.at(embedding_grad, row_indices, row_grads)
    parameters = (
        network.filters[0],
        network.embeddings[1:],
        network.filter_bias,
        network.output,
    )
    for weights, gradient in zip(
        parameters, (filter_grads[0], embedding_grad[1:], bias_grad, output_grad)
    ):
        direction = rng.normal(size=weights.shape) / 2000
        loss_before = network.loss(texts, labels)
        weights += direction
        assert network.loss(texts, labels) - loss_before == pytest.approx(
            (gradient * direction).sum(), rel=0.02
        )


def test_wide_filters_learn_toxic_phrase_of_individually_benign_words():
    def make_text(seed: int) -> str:
        middle = "zorp blat" if seed % 2 else f"blat {generate_text(-seed, 4)} zorp"
        return f"{generate_text(seed, 4)} {middle} {generate_text(seed + 10**6, 4)}"

    config = TextCnnConfig(buckets=1 << 16)
    labels = np.arange(2400) % 2 == 1
    texts = pa.array(map(make_text, range(2400)))
    network = TextCnn.trained(
        config.encode(texts[:2000]), labels[:2000], np.arange(2000) % 5 == 0, config
    )
    assert (
        np.mean((network.chances(texts[2000:]).to_numpy() > 0.5) == labels[2000:])
        > 0.95
    )


def test_multiple_distant_borderline_words_score_higher_than_one():
    borderline_words = "zorp blat quix snerg flum drob".split()

    def make_text(seed: int) -> str:
        words = np.random.default_rng(seed).choice(
            borderline_words, 3 if seed % 2 else 1, replace=False
        )
        return " ".join(
            f"{generate_text(9 * seed + n, 30 // len(words))} {word}"
            for n, word in enumerate(words)
        )

    config = TextCnnConfig(buckets=1 << 16)
    labels = np.arange(2400) % 2 == 1
    texts = pa.array(map(make_text, range(2400)))
    network = TextCnn.trained(
        config.encode(texts[:2000]), labels[:2000], np.arange(2000) % 5 == 0, config
    )
    assert (
        np.mean((network.chances(texts[2000:]).to_numpy() > 0.5) == labels[2000:])
        > 0.95
    )


def test_detects_toxic_word_at_end_of_long_text_and_scores_edge_case_rows(spark):
    texts = [
        f"{generate_text(doc_id, 30)} {'zorp' * (doc_id % 4 == 0)} {generate_text(-doc_id, 9)}"
        for doc_id in range(300)
    ]
    label_rows = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)),
        (0, 1),
        (1, 1),
        (2, None),
        (None, 1),
    ]
    labels = spark.createDataFrame(label_rows, LABEL_SCHEMA)
    model = ToxicityModel.fit(documents(spark, texts), labels)
    clean_text = " ".join(texts[1::4] * 80)
    eval_docs = documents(
        spark, [clean_text, f"{clean_text} Zorp!", None, "", texts[7], "x", texts[7]]
    )
    clean, toxic, null, empty, original, _, duplicate = (
        score for (score,) in eval_docs.select(model.score("text")).collect()
    )
    assert clean < 0.3 < toxic and null == empty < 0.3 and original == duplicate

    flagged = model.flag(make_edge_case_documents(spark), labels).selectExpr(
        "doc_id", "score BETWEEN 0 AND 1", "threshold"
    )
    assert_rows_equal(flagged, [(doc_id, True, 0.5) for doc_id, *_ in EDGE_CASE_ROWS])
    refitted = ToxicityModel.fit(
        documents(spark, texts, sources=7).repartition(3), labels
    )
    assert np.array_equal(refitted.network.embeddings, model.network.embeddings)


def test_calibrates_separating_threshold_per_language(spark):
    scores = {"low": (0.05, 0.2), "high": (0.7, 0.9), "wide": (0.1, 1.0)}
    rows = [
        (lang, score, toxic)
        for lang, score_pair in scores.items()
        for score, toxic in zip(score_pair, (False, True))
    ] * 3
    rows += [("few", 0.1, True), ("few", 0.0, False)]
    examples = spark.createDataFrame(rows, "lang string, score double, label boolean")
    assert_rows_equal(
        calibrate_thresholds(examples, default=0.5, min_examples=3),
        [("low", 0.2), ("high", 0.71), ("wide", 0.5)],
    )


def test_calibration_uses_all_labelled_texts_except_training_examples(spark):
    texts = [
        f"{generate_text(doc_id, 12)} {'zorp' * (doc_id % 2)}" for doc_id in range(140)
    ]
    labels = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(100)], LABEL_SCHEMA
    )
    model = ToxicityModel.fit(
        documents(spark, texts[:100]), labels, TextCnnConfig(min_steps=8)
    )
    # Calibrated thresholds are multiples of 0.01, so none can equal this default.
    default = 0.555
    assert (
        model.flag(documents(spark, texts[100:]), labels, default).first().threshold
        != default
    )
    assert (
        model.flag(documents(spark, texts[60:100]), labels, default).first().threshold
        == default
    )


def test_edge_case_and_empty_training_sets(spark):
    empty_labels = spark.createDataFrame([], LABEL_SCHEMA)
    empty_docs = documents(spark, [])
    model = ToxicityModel.fit(empty_docs, empty_labels)
    assert model.flag(empty_docs, empty_labels).isEmpty()
    assert model.flag(
        documents(spark, ["any text"]), empty_labels
    ).first().score == pytest.approx(0.1, abs=0.02)
    labels = spark.createDataFrame(
        [(doc_id, (doc_id or 0) % 2) for doc_id, *_ in EDGE_CASE_ROWS], LABEL_SCHEMA
    )
    model = ToxicityModel.fit(
        make_edge_case_documents(spark), labels, TextCnnConfig(min_steps=8)
    )
    assert model.flag(make_edge_case_documents(spark), labels).filter(
        "score BETWEEN 0 AND 1"
    ).count() == len(EDGE_CASE_ROWS)


def test_job_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted * row.toxic for row in rows)
    assert true_positives > 0.85 * sum(
        row.toxic for row in rows
    ) and true_positives > 0.93 * sum(row.predicted for row in rows)
