"""A small convolutional network over hashed word embeddings, based on Kim (2014) and trained in NumPy.

Each word vector is the sum of three embedding rows: two for the word, to tolerate a single hash collision, and one
for its stem, to generalize to unseen forms of a known word. Filters of several widths are convolved over the whole
text, followed by k-max pooling and a logistic output layer. K-max pooling (Kalchbrenner, Grefenstette and Blunsom,
2014) lets the model distinguish one suspicious word in a long text from several.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from everthen.llm.arrays import RaggedArray, batch_slices, spans
from everthen.llm.words import Words

_STEM_BYTES = 4
_WORDS_PER_BATCH = 1 << 15
# Trained filters and embeddings are rounded to this step, so their sums are exact and batching cannot affect scores.
_QUANTIZATION_STEP = 1 / 128


@dataclass(frozen=True)
class TextCnnConfig:
    """Network architecture and training hyperparameters.

    Attributes:
        maxima: the number of largest distinct activations pooled per filter (the k in k-max pooling).
        word_dropout: the occurrence count in the training set at which a word is dropped with probability 0.5.
    """

    buckets: int = 1 << 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    maxima: int = 3
    epochs: int = 3
    min_steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 4.0
    word_dropout: float = 4.0
    seed: int = 0

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Map words to embedding indices. Texts are left-padded with index 0, the zero vector, to separate them."""
        words = Words.plain(texts)
        padding = max(self.widths)
        hashes = words.hashes().values
        keys = np.stack(
            [hashes, hashes >> np.uint64(32), words.stem_hashes(_STEM_BYTES)], axis=1
        ).astype(np.uint32)
        encoded = RaggedArray(
            np.zeros((len(hashes) + padding * len(texts), 3), np.int32),
            words.counts + padding,
        )
        encoded.values[spans(encoded.starts() + padding, words.counts)] = (
            1 + keys % np.uint32(self.buckets - 1)
        )
        return encoded


class TextCnn:
    """A convolutional text classifier: its weights, forward pass and backward pass."""

    def __init__(self, config: TextCnnConfig, rng: np.random.Generator) -> None:
        self.shape = config
        widths = np.repeat(config.widths, config.filters_per_width)
        # Filters are zero-padded to the maximum width using this mask. Axes: (offset, filter, dimension).
        self._inside = (np.arange(max(config.widths))[:, None] < widths)[
            :, :, None
        ].astype(np.float32)
        self.filters = self._inside * rng.normal(
            0, 0.2, (*self._inside.shape[:2], config.dimensions)
        ).astype("f")
        self.embeddings = rng.standard_normal(
            (config.buckets, config.dimensions), np.float32
        ) * np.float32(0.01)
        self.embeddings[0] = 0
        self.filter_bias = np.zeros(len(widths), np.float32)
        # Only the top activation starts with a nonzero weight. Otherwise weak signals would add up in long texts.
        self.output = np.zeros((config.maxima, len(widths)))
        self.output[0] = rng.normal(0, 0.1, len(widths))
        self.output_bias = np.zeros(1)

    @classmethod
    def trained(
        cls,
        texts: RaggedArray,
        labels: np.ndarray,
        val_mask: np.ndarray,
        config: TextCnnConfig,
    ) -> TextCnn:
        """Train on the encoded texts outside `val_mask` and keep the weights with the lowest validation loss."""
        rng = np.random.default_rng(config.seed)
        network = cls(config, rng)
        train_idx = np.flatnonzero(~val_mask)
        network._start_from_counts(texts.take(train_idx), labels[train_idx])
        val_idx = np.flatnonzero(val_mask) if val_mask.any() else train_idx
        val_texts = texts.take(val_idx)
        val_labels = labels[val_idx]

        steps = (
            max(config.min_steps, config.epochs * len(train_idx) // config.batch_size)
            if len(train_idx)
            else 0
        )
        optimizer = _Adam(network._dense(), config.learning_rate)
        best_loss = np.inf
        best_weights = []
        # Drop rare embedding rows more often, because new texts contain rare words not seen in training.
        row_counts = np.bincount(
            texts.take(train_idx).values.ravel(), minlength=config.buckets
        )
        drop_probs = (
            config.word_dropout / (config.word_dropout + np.maximum(row_counts, 1))
        ).astype(np.float32)
        for step in range(1, steps + 1):
            batch, batch_labels = _add_concatenated_negative(
                texts, labels, rng.choice(train_idx, config.batch_size)
            )
            batch.values[
                rng.random((len(batch.values), 1), np.float32)
                < drop_probs[batch.values]
            ] = 0
            gradients, rows, row_gradients = network.gradients(batch, batch_labels)
            optimizer.step(gradients)
            np.subtract.at(
                network.embeddings,
                rows,
                np.float32(config.embedding_rate) * row_gradients,
            )
            network.embeddings[0] = 0
            if (
                step * 8 % steps < 8
                and (loss := network.loss(val_texts, val_labels)) < best_loss
            ):
                best_loss = loss
                best_weights = [
                    weights.copy()
                    for weights in (*network._dense(), network.embeddings)
                ]
        for weights, saved in zip(
            (*network._dense(), network.embeddings), best_weights
        ):
            weights[:] = saved
        for weights in (network.filters, network.embeddings):
            weights[:] = np.rint(weights / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
        return network

    def chances(self, texts: pa.Array) -> pa.Array:
        return pa.array(_sigmoid(self.logits(self.shape.encode(texts))))

    def logits(self, texts: RaggedArray) -> np.ndarray:
        pooled = []
        for rows in batch_slices(texts.counts, _WORDS_PER_BATCH):
            batch = texts.take(np.r_[rows])
            pooled.append(
                np.stack(
                    list(self._maxima(self._responses(self._vectors(batch)), batch)),
                    axis=1,
                )
            )
        return self._read_out(np.concatenate(pooled))[1]

    def loss(self, texts: RaggedArray, labels: np.ndarray) -> float:
        logits = self.logits(texts)
        return float(np.mean(np.logaddexp(0, logits) - labels * logits))

    def gradients(
        self, texts: RaggedArray, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Backpropagate the loss. Return the dense gradients, the affected embedding indices and their gradients."""
        vectors = self._vectors(texts)
        starts = texts.starts()
        activations = self._responses(vectors)
        pooled = []
        argmaxes = []
        for max_values in self._maxima(activations, texts):
            pooled.append(max_values)
            argmaxes.append(
                starts[:, None]
                + [x.argmax(axis=1) for x in np.split(activations, starts[1:], axis=1)]
            )
        hidden, logits = self._read_out(np.stack(pooled, axis=1))

        errors = (_sigmoid(logits) - labels) / len(labels)
        pooled_grad = np.concatenate(
            errors[:, None, None] * self.output * (hidden > 0)
        ).astype(np.float32)
        windows = (
            np.concatenate(np.stack(argmaxes, axis=1))
            + np.arange(len(self.filters))[:, None, None]
        )
        filter_grad = (
            np.einsum("tf,otfd->ofd", pooled_grad, vectors[windows]) * self._inside
        )
        word_grad = pooled_grad[None, :, :, None] * self.filters[:, None]
        in_bounds = windows < len(texts.values)
        dense_grads = [
            filter_grad,
            pooled_grad.sum(axis=0),
            np.tensordot(errors, hidden, 1),
            errors.sum(keepdims=True),
        ]
        return (
            dense_grads,
            texts.values[windows[in_bounds]],
            word_grad[in_bounds][:, None],
        )

    def _dense(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.output, self.output_bias]

    def _vectors(self, texts: RaggedArray) -> np.ndarray:
        vectors = np.zeros(
            (len(texts.values) + len(self.filters) - 1, self.shape.dimensions),
            np.float32,
        )
        for rows in texts.values.T:
            vectors[: len(rows)] += self.embeddings.take(rows, axis=0)
        return vectors

    def _responses(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the convolution: each filter's activation for the window starting at each word."""
        num_words = len(vectors) - len(self.filters) + 1
        activations = self.filters[0] @ vectors[:num_words].T
        for offset in range(1, len(self.filters)):
            activations += self.filters[offset] @ vectors[offset : offset + num_words].T
        return activations

    def _maxima(
        self, activations: np.ndarray, texts: RaggedArray
    ) -> Iterator[np.ndarray]:
        """Yield the top distinct activations per text and filter, masking each in place before finding the next."""
        max_values = None
        for _ in range(self.shape.maxima):
            if max_values is not None:
                activations[
                    activations == np.repeat(max_values, texts.counts, axis=1)
                ] = -np.inf
            max_values = np.maximum.reduceat(activations, texts.starts(), axis=1)
            yield max_values.T

    def _read_out(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.ascontiguousarray(np.maximum(pooled + self.filter_bias, 0))
        return hidden, (hidden * self.output).sum(axis=2).sum(axis=1) + self.output_bias

    def _start_from_counts(self, texts: RaggedArray, labels: np.ndarray) -> None:
        """Initialize the first embedding dimension with positive-class evidence scores, and one filter to read it.

        Max pooling propagates gradients to only a few windows per filter. With random initialization these would
        rarely contain the one informative word among thousands, and the network would overfit instead.
        """
        self.embeddings[1:, 0] += (
            4 * _positive_evidence_scores(texts, labels, self.shape.buckets)[1:]
        )
        self.filters[0, 0, 0], self.output[0, 0] = 1, 1
        self.output_bias[0] = np.log((labels.sum() + 1) / ((~labels).sum() + 9))


def _add_concatenated_negative(
    texts: RaggedArray, labels: np.ndarray, batch_idx: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Augment a batch with its negatives concatenated into one text, to counter the length bias of max pooling."""
    negative_idx = batch_idx[~labels[batch_idx]]
    rows = np.r_[batch_idx, negative_idx]
    group_starts = np.arange(len(batch_idx) + bool(len(negative_idx)))
    selected = texts.take(rows)
    return (
        RaggedArray(selected.values, np.add.reduceat(selected.counts, group_starts)),
        labels[rows[group_starts]],
    )


def _positive_evidence_scores(
    texts: RaggedArray, labels: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Score each embedding row from 0 to 1 by how strongly positive labels can be attributed to it."""
    class_counts = np.zeros((2, num_buckets))
    positive_text_rows = []
    for words, label in zip(texts.split(), labels):
        rows, counts = np.unique_counts(words)
        class_counts[int(label), rows] += np.minimum(counts, 3) ** 0.5
        positive_text_rows += [rows] * int(label)
    base_rate = (class_counts[1].sum() + 1) / (class_counts.sum() + 2)
    # Additive smoothing downweights rare rows, and the exponent downweights rows that also occur in negative texts.
    positive_rate = (class_counts[1] + base_rate) / (class_counts.sum(axis=0) + 1)
    evidence = (np.maximum(positive_rate - base_rate, 0) / (1 - base_rate)) ** 4
    # Each positive text distributes one unit of credit. Words that merely co-occur with a predictive word, as in
    # duplicated texts, receive little.
    credit = np.ones(num_buckets)
    for _ in range(3):
        weights = evidence * credit + 1e-12
        credit = np.zeros(num_buckets)
        for rows in positive_text_rows:
            credit[rows] += weights[rows] / weights[rows].sum()
        credit = np.minimum(4 * credit, 1)
    return evidence * credit


class _Adam:
    def __init__(self, weights: list[np.ndarray], rate: float) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._rate, self._steps = rate, 0

    def step(self, gradients: list[np.ndarray]) -> None:
        self._steps += 1
        rate = self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (weights, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
