"""Document-level toxicity scoring with a convolutional network and per-language threshold calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    row_number,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from everthen.llm.arrays import RaggedArray
from everthen.llm.rows import sample_by_hash, resolve_document_labels
from everthen.llm.text_cnn import TextCnnConfig, TextCnn
from everthen.llm.words import map_text_batches, text_chunks
from everthen.session import scratch, stored

_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and the hashes of its training texts (`fitted`). Scores depend only on the input text."""

    network: TextCnn
    fitted: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TextCnnConfig = TextCnnConfig(),
        max_documents: int = 20_000,
        max_bytes: int = 32 << 20,
    ) -> ToxicityModel:
        """Train on a sample of the labelled texts, holding out a fifth as a validation set to select the weights.

        Documents with a null id, a null label or conflicting labels are treated as unlabelled, and texts are
        deduplicated. Without labels, every text scores about 0.1.

        Args:
            docs: `doc_id` and `text`.
            labels: `doc_id` and `toxic`, 1 or 0.
            max_documents, max_bytes: limits on the sample size. Texts are never truncated.
        """
        labelled = resolve_document_labels(labels, "toxic").join(
            docs, "doc_id", "left_semi"
        )
        sampled_labels = sample_by_hash(
            labelled, labelled.count(), max_documents, xxhash64("doc_id")
        )
        examples = docs.select(
            "doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text")
        )
        examples = (
            examples.join(broadcast(sampled_labels), "doc_id")
            .select("text", "label")
            .distinct()
        )
        with scratch(docs.sparkSession, "toxicity") as materialize:
            examples = examples.withColumns(
                {"draw": xxhash64("text", "label"), "size": octet_length("text") + 1}
            )
            examples = materialize(
                examples.withColumn("text_hash", _text_hash()).filter(
                    col("size") <= max_bytes
                )
            )
            candidates = (
                examples.select("draw", "size")
                .orderBy("draw")
                .limit(max_documents)
                .toArrow()
            )
            sample_keys, sizes = (column.to_numpy() for column in candidates.columns)
            cutoff = int(
                sample_keys[np.cumsum(sizes) <= max_bytes].max(initial=-(2**63))
            )
            sample = examples.filter(col("draw") <= cutoff).toArrow().sort_by("draw")

        chunks = [
            chunk["text"] for chunk in text_chunks(sample.to_batches(), 1 << 20)
        ] or [pa.array([], pa.string())]
        texts = RaggedArray(*map(np.concatenate, zip(*map(config.encode, chunks))))
        is_toxic = sample["label"].to_numpy().astype(bool)
        hashes = sample["text_hash"].to_numpy()
        val_mask = hashes % 5 == 0
        return cls(
            TextCnn.trained(texts, is_toxic, val_mask, config), hashes[~val_mask]
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Texts are not truncated, and null is scored as empty text."""
        return map_text_batches(self.network.chances, "double", text)

    def flag(
        self,
        docs: DataFrame,
        labels: DataFrame,
        default: float = 0.5,
        min_examples: int = 20,
    ) -> DataFrame:
        """Return `doc_id`, `score`, the per-`lang` `threshold` and `flagged` for each row of `docs`.

        Each language's threshold maximizes F1 on all its labelled texts outside the training set, with ties going to
        the value closest to `default`. A null language, or one with fewer than `min_examples` such texts in either
        class, falls back to `default`. Other columns are ignored, and empty input gives an empty result.
        """
        scores = docs.select(
            "doc_id",
            "lang",
            self.score("text").alias("score"),
            _text_hash().alias("text_hash"),
        )
        scores = stored(scores, "toxicity-scores")
        train_hashes = broadcast(
            docs.sparkSession.createDataFrame(pa.table({"text_hash": self.fitted}))
        )
        examples = scores.join(train_hashes, "text_hash", "left_anti").join(
            resolve_document_labels(labels, "toxic"), "doc_id"
        )
        thresholds = stored(
            calibrate_thresholds(examples, default, min_examples), "toxicity-thresholds"
        )
        threshold = coalesce("threshold", lit(default))
        return scores.join(thresholds, "lang", "left").select(
            "doc_id",
            "score",
            threshold.alias("threshold"),
            (col("score") >= threshold).alias("flagged"),
        )


def calibrate_thresholds(
    examples: DataFrame, default: float, min_examples: int
) -> DataFrame:
    """Find the F1-optimal `threshold` per `lang`, in steps of 0.01, from `lang`, `score` and a boolean `label`."""
    score_bin = floor(col("score") * _THRESHOLD_STEPS).alias("step")
    histogram = examples.groupBy("lang", "label", score_bin).count()
    candidates = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )

    def count_if(condition: str) -> Column:
        return F.sum(when(expr(condition), col("count")).otherwise(0))

    f1 = try_divide(
        2 * count_if("label AND step >= cut"),
        count_if("step >= cut") + count_if("label"),
    )
    candidates = candidates.groupBy(
        "lang", (col("cut") / _THRESHOLD_STEPS).alias("threshold")
    )
    candidates = candidates.agg(
        f1.alias("f1"),
        least(count_if("label"), count_if("NOT label")).alias("examples"),
    )
    window = Window.partitionBy("lang").orderBy(
        desc("f1"), F.abs(col("threshold") - default), "threshold"
    )
    ranked = candidates.filter(col("examples") >= min_examples).withColumn(
        "rank", row_number().over(window)
    )
    return ranked.filter("rank = 1").select("lang", "threshold")


def _text_hash() -> Column:
    """Hash the text as the network receives it, so duplicates of training texts cannot leak into evaluation."""
    return xxhash64(make_valid_utf8(coalesce("text", lit(""))))
