"""Deduplication, label resolution and sampling for documents whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Deterministically select one row per key, returning `row_key` and the original columns in a `row` struct.

    Nesting the caller's columns prevents name collisions with an operator's intermediate columns.
    """
    keyed_docs = docs.select(key.alias("row_key"), struct("*").alias("row"))
    window = Window.partitionBy("row_key").orderBy(
        col("row").dropFields("text").cast("string")
    )
    return (
        keyed_docs.withColumn("nth", row_number().over(window))
        .filter("nth = 1")
        .drop("nth")
    )


def resolve_document_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one boolean `label` per `doc_id`, ignoring nulls and dropping documents with conflicting labels."""
    label = col(label_column).cast("boolean")
    labels_by_doc = labels.filter("doc_id IS NOT NULL").groupBy("doc_id")
    labels_by_doc = labels_by_doc.agg(
        F.min(label).alias("label"), F.max(label).alias("other")
    )
    return labels_by_doc.filter("label = other").drop("other")


def sample_by_hash(
    df: DataFrame,
    row_count: int,
    sample_size: int,
    hash_column: Column | str,
    *tiebreakers: str,
) -> DataFrame:
    """Sample up to `sample_size` of the `row_count` input rows, taking those with the smallest 64-bit `hash_column`.

    A plain limit would collect `sample_size` rows from every task, so larger hashes are filtered out first.
    """
    fraction = (2 * sample_size + 100) / max(row_count, 1)
    hash_column = col(hash_column) if isinstance(hash_column, str) else hash_column
    return (
        df.filter(hash_column / 2.0**64 + 0.5 <= fraction)
        .orderBy(hash_column, *tiebreakers)
        .limit(sample_size)
    )
