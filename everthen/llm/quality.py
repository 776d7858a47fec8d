"""A quality classifier co-trained on two views of a document: its text and its page metadata.

Each view has its own classifier. In every round, each classifier scores all unlabelled documents and passes a sample
of high-confidence pseudo-labels to the other, as in Blum and Mitchell, "Combining labeled and unlabeled data with
co-training" (1998). Both are calibrated on held-out ground-truth labels, so a weak view makes few confident
predictions, produces few pseudo-labels and contributes little to the combined score. Pseudo-labels that
significantly increase the other view's held-out loss are rejected.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from everthen.functions.columns import literal_array, union_by_name
from everthen.llm.arrays import GOLDEN_RATIO_64, RaggedArray, to_list_array
from everthen.llm.rows import sample_by_hash, resolve_document_labels
from everthen.llm.words import Words, map_text_batches, shingles
from everthen.session import scratch

QUALITY_THRESHOLD = 0.5
# SQL expressions over a document's columns. Each is treated as a categorical feature.
PAGE_METADATA = ("source", "lang", "floor(2 * log2(n_chars))")

# Character classes whose ratios are used as features. Lower-case and non-ASCII letters make up the remainder.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_FOLDS = 5
_SAMPLE_ORDER = ("draw", "metadata", "label")
# Tolerance for total log loss over the ground-truth labels. Smaller differences may be noise.
_CHANCE_NATS = 2.0


@dataclass(frozen=True)
class CoTrainingConfig:
    """Hyperparameters for co-training the two views.

    Attributes:
        max_labelled: the maximum number of labelled documents sampled for training.
        rounds: the number of pseudo-label exchange rounds.
        per_round: the increase in each view's pseudo-label budget per round, split by the ground-truth class ratio.
        confidence: the minimum calibrated probability for a pseudo-label.
    """

    metadata: Sequence[str] = PAGE_METADATA
    max_labelled: int = 50_000
    rounds: int = 3
    per_round: int = 1_000
    confidence: float = 0.95


@dataclass(frozen=True)
class ContentView:
    """Logistic regression on document-level text statistics."""

    width: ClassVar[int] = len(_CHARACTER_CLASSES) + 5
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> ContentView:
        return cls(*_fit_logistic_regression(features, labels, penalty=1.0))

    def logits(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def logit(self, features: Column) -> Column:
        return _array_sum(
            zip_with(
                features, literal_array(self.weights, "double"), lambda x, w: x * w
            ),
            self.bias,
        )


@dataclass(frozen=True)
class MetadataView:
    """Naive Bayes on hashed categories. Smoothing gives rare categories little weight and unseen ones zero weight."""

    width: ClassVar[int] = 1 << 13
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> MetadataView:
        positive_rate = _smoothed_positive_rate(labels)
        smoothing = 20
        pos_counts, neg_counts = (
            np.bincount(features[mask].ravel(), minlength=cls.width)
            for mask in (labels, ~labels)
        )
        odds = (pos_counts + smoothing * positive_rate) / (
            neg_counts + smoothing * (1 - positive_rate)
        )
        return cls(np.log(odds) - _log_odds(positive_rate), _log_odds(positive_rate))

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.weights[features].sum(axis=1) + self.bias

    def logit(self, features: Column) -> Column:
        weights = literal_array(self.weights.round(6), "double")
        return _array_sum(
            transform(features, lambda bucket: weights[bucket]), self.bias
        )


View = ContentView | MetadataView
_VIEWS = {"content": ContentView, "metadata": MetadataView}


@dataclass(frozen=True)
class QualityModel:
    """Calibrated views, the positive class's prior log odds, and each view's last accepted pseudo-label count."""

    views: dict[str, View]
    prior: float
    taught: dict[str, int]
    metadata: Sequence[str]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: CoTrainingConfig = CoTrainingConfig(),
    ) -> QualityModel:
        """Co-train on `docs`, given `labels` (`doc_id`, `quality` 1 or 0) for a subset. Texts are read once.

        Documents with a null id, a null label or conflicting labels are treated as unlabelled. Texts without words
        are excluded, and duplicates count once. Without labels, every text scores 0.5.
        """
        features = docs.select(
            "doc_id", *_feature_columns(config.metadata), xxhash64("text").alias("draw")
        )
        with scratch(docs.sparkSession, "quality") as materialize:
            features = materialize(features).filter("content IS NOT NULL")
            features = features.join(
                resolve_document_labels(labels, "quality"), "doc_id", "left"
            ).drop("doc_id")
            features = materialize(features.distinct())
            labelled = features.filter("label IS NOT NULL")
            sample = sample_by_hash(
                labelled, labelled.count(), config.max_labelled, *_SAMPLE_ORDER
            ).toArrow()
            positive_rate = _smoothed_positive_rate(_labels(sample))

            baselines = {
                name: _fit_calibrated_view(name, sample, sample.schema.empty_table())
                for name in _VIEWS
            }
            views = {name: view for name, (view, _) in baselines.items()}
            pseudo_label_counts = dict.fromkeys(_VIEWS, 0)
            for round_idx in range(config.rounds):
                budget = (round_idx + 1) * config.per_round
                pseudo_labels = _exchange_pseudo_labels(
                    features.filter("label IS NULL"),
                    views,
                    budget,
                    positive_rate,
                    config.confidence,
                )
                for name, pseudo_labelled in pseudo_labels.items():
                    view, loss = _fit_calibrated_view(name, sample, pseudo_labelled)
                    if loss <= baselines[name][1] + _CHANCE_NATS:
                        views[name], pseudo_label_counts[name] = view, len(
                            pseudo_labelled
                        )
        return cls(
            views, _log_odds(positive_rate), pseudo_label_counts, config.metadata
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and the quality probabilities `content_score`, `metadata_score` and `score` for each row.

        Null texts and texts without words score 0. Long texts are not truncated. Null metadata is treated as a
        separate category, and other columns are ignored.
        """
        scores = (column.alias(name) for name, column in self._scores().items())
        return docs.select("doc_id", *_feature_columns(self.metadata)).select(
            "doc_id", *scores
        )

    def filter(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return rows that score at least `threshold`, preserving all columns. Does not trigger a shuffle."""
        featurized = docs.select(
            struct("*").alias("row"), *_feature_columns(self.metadata)
        )
        return featurized.filter(self._scores()["score"] >= threshold).select("row.*")

    def _scores(self) -> dict[str, Column]:
        content, metadata = (view.logit(col(name)) for name, view in self.views.items())
        logits = {
            "content_score": content,
            "metadata_score": metadata,
            "score": content + metadata - self.prior,
        }
        return {
            name: coalesce(1 / (1 + exp(-logit)), lit(0.0))
            for name, logit in logits.items()
        }


def content_features(texts: pa.Array) -> pa.Array:
    """Compute character-class, unusual-word and repetition ratios, which depend little on language or length."""
    words = Words(texts)
    hashes = words.hashes()
    char_classes = _BYTE_TO_CLASS[words.text_bytes.values]
    text_indices = hashes.owners()
    trigrams = shingles(hashes, 3)
    is_duplicate_trigram = np.ones(len(trigrams.values), bool)
    is_duplicate_trigram[
        np.unique(
            trigrams.values + trigrams.owners().astype(np.uint64) * GOLDEN_RATIO_64,
            return_index=True,
        )[1]
    ] = False
    repeats_previous_word = (hashes.values == np.roll(hashes.values, 1)) & (
        np.diff(text_indices, prepend=-1) == 0
    )

    def compute_ratio(mask: np.ndarray, items: RaggedArray) -> np.ndarray:
        # Smooth the denominator to avoid extreme ratios for very short texts.
        return np.diff(
            np.searchsorted(np.flatnonzero(mask), np.cumsum(items.counts)), prepend=0
        ) / (items.counts + 10)

    ratios = [
        compute_ratio(char_classes == class_id, words.text_bytes)
        for class_id in range(1, len(_CHARACTER_CLASSES) + 1)
    ]
    ratios += [
        compute_ratio(mask, hashes)
        for mask in (
            words.lengths == 1,
            words.lengths > 24,
            char_classes[words.starts] > 1,
        )
    ]
    ratios += [
        compute_ratio(repeats_previous_word, hashes),
        compute_ratio(is_duplicate_trigram, trigrams),
    ]
    features = to_list_array(
        np.column_stack(ratios).astype(np.float32).ravel(),
        np.full(len(texts), len(ratios)),
    )
    return features.take(pa.array(np.arange(len(texts)), mask=words.counts == 0))


def _feature_columns(metadata: Sequence[str]) -> list[Column]:
    buckets = (
        pmod(F.hash(lit(expr), F.expr(expr).cast("string")), MetadataView.width)
        for expr in metadata
    )
    return [
        map_text_batches(content_features, "array<float>", "text").alias("content"),
        array(*buckets).alias("metadata"),
    ]


def _exchange_pseudo_labels(
    unlabelled: DataFrame,
    views: dict[str, View],
    budget: int,
    positive_rate: float,
    min_confidence: float,
) -> dict[str, pa.Table]:
    """Return, for each view, a sample of documents that the other view labels with high confidence.

    Documents are resampled every round so early errors can be corrected. Sampling is pseudorandom because the
    highest-confidence documents are also outliers in other respects, such as length.
    """
    confidence_filters = {
        (student, label): sign * views[teacher].logit(col(teacher))
        >= _log_odds(min_confidence)
        for student, teacher in zip(views, reversed(views))
        for label, sign in ((True, 1), (False, -1))
    }
    samples = []
    for (student, label), row_count in zip(
        confidence_filters,
        unlabelled.agg(*map(count_if, confidence_filters.values())).first(),
    ):
        sample_size = math.ceil(
            budget * (positive_rate if label else 1 - positive_rate)
        )
        sample = sample_by_hash(
            unlabelled.filter(confidence_filters[student, label]),
            row_count,
            sample_size,
            *_SAMPLE_ORDER,
        )
        samples.append(sample.withColumns({"label": lit(label), "pupil": lit(student)}))
    pseudo_labelled = union_by_name(samples).toArrow()
    return {
        name: pseudo_labelled.filter(pseudo_labelled["pupil"].to_numpy() == name)
        for name in views
    }


def _fit_calibrated_view(
    name: str, labelled: pa.Table, pseudo_labelled: pa.Table
) -> tuple[View, float]:
    """Fit a view and calibrate it against ground-truth labels using out-of-fold logits (Platt scaling, 1999).

    Returns the view and its out-of-fold log loss. Falls back to a prior-only baseline if the view does not beat that
    baseline by at least the noise tolerance.
    """
    view_cls, labels = _VIEWS[name], _labels(labelled)
    prior = _log_odds(_smoothed_positive_rate(labels))
    baseline = view_cls(np.zeros(view_cls.width), prior), _log_loss(
        np.full(len(labels), prior), labels
    )
    texts, text_indices = np.unique_inverse(labelled["draw"].to_numpy())
    if len(texts) < _FOLDS:
        return baseline
    values = [
        table[name].combine_chunks().flatten().to_numpy()
        for table in (labelled, pseudo_labelled)
    ]
    targets = np.r_[labels, _labels(pseudo_labelled)]
    features = np.concatenate(values).reshape(len(targets), -1)
    folds = np.r_[text_indices % _FOLDS, np.full(len(pseudo_labelled), -1)]
    oof_logits = np.empty(len(labels))
    for fold in range(_FOLDS):
        held_out = folds == fold
        oof_logits[held_out[: len(labels)]] = view_cls.fit(
            features[~held_out], targets[~held_out]
        ).logits(features[held_out])

    smoothed_labels = np.where(
        labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    (slope,), intercept = _fit_logistic_regression(
        oof_logits[:, None], smoothed_labels, penalty=0.01
    )
    loss = _log_loss(slope * oof_logits + intercept, labels)
    if slope < 0 or loss > baseline[1] - _CHANCE_NATS:
        return baseline
    view = view_cls.fit(features, targets)
    return view_cls(slope * view.weights, slope * view.bias + intercept), loss


def _log_loss(logits: np.ndarray, targets: np.ndarray) -> float:
    return float((np.logaddexp(0, logits) - targets * logits).sum())


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit weights and bias using Newton's method on standardized features, with backtracking line search."""
    mean = features.mean(axis=0, dtype=float)
    std = features.std(axis=0, dtype=float) + 0.01
    design = np.c_[(features - mean) / std, np.ones(len(features))]

    def compute_loss(weights: np.ndarray) -> float:
        return _log_loss(design @ weights, targets) + penalty * weights @ weights / 2

    weights = np.zeros(design.shape[1])
    while True:
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (probs - targets) + penalty * weights
        )
        prev_loss = compute_loss(weights)
        while compute_loss(weights - step) > prev_loss:
            step /= 2
        weights -= step
        if prev_loss - compute_loss(weights) < 1e-6:
            return weights[:-1] / std, float(weights[-1] - weights[:-1] @ (mean / std))


def _labels(table: pa.Table) -> np.ndarray:
    return table["label"].to_numpy().astype(bool)


def _smoothed_positive_rate(labels: np.ndarray) -> float:
    return float(labels.sum() + 1) / (len(labels) + 2)


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _array_sum(values: Column, start: float) -> Column:
    return aggregate(values, lit(float(start)), lambda acc, x: acc + x)
