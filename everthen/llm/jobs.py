"""Jobs that run each operator on the tables in a corpus directory, using production settings."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    crc32,
    expr,
    lit,
    regexp_extract,
    struct,
)

from everthen.llm.decontamination import find_leaks
from everthen.llm.mixing import MixConfig, mix_sources
from everthen.llm.near_duplicates import cluster_near_duplicates
from everthen.llm.quality import QUALITY_THRESHOLD, QualityModel
from everthen.llm.sharding import document_size, shard_documents
from everthen.llm.suffix_tree import SuffixTreeModel
from everthen.llm.toxicity import ToxicityModel
from everthen.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    mine_rules,
    url_path,
)
from everthen.llm.vector_search import nearest_neighbours


def _cyclic_weights(sources: Sequence[str | None]) -> list[int]:
    return list(islice(cycle([3, 1, 2]), len(sources)))


MIX_CONFIG = MixConfig(_cyclic_weights, total_share=1.5, max_passes=2)
NUM_SHARDS = 8
TOXICITY_THRESHOLD = 0.3
SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and maximum containment."""
    docs = table(spark, data_dir, "documents")
    leaks = find_leaks(docs, table(spark, data_dir, "benchmark")).groupBy(
        col("doc_id").alias("leaking")
    )
    leaks = leaks.agg(
        count_distinct(struct("item_id")).alias("items"),
        F.max("containment").alias("containment"),
    )
    doc_leak_stats = docs.select("doc_id").join(
        leaks, col("doc_id").eqNullSafe(col("leaking")), "left"
    )
    return doc_leak_stats.selectExpr(
        "doc_id",
        "items IS NOT NULL AS contaminated",
        "coalesce(items, 0) AS items",
        "coalesce(containment, 0) AS containment",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document for a source-weighted mix 1.5 times the corpus size."""
    return mix_sources(table(spark, data_dir, "documents"), MIX_CONFIG).report()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL using site rules, falling back to rules mined from low-quality or toxic pages.

    Pages are joined to document labels on `doc_id`, which is parsed from the last number in the URL path.
    """
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    labels = table(spark, data_dir, "labels")
    doc_id = regexp_extract(url_path("url"), r"(?<!\d)(\d++)\D*+$", 1).try_cast(
        "bigint"
    )
    labels = labels.selectExpr("doc_id", "quality = 0 OR toxic = 1 AS unwanted")
    labelled_pages = pages.withColumn("doc_id", doc_id).join(labels, "doc_id")
    return classify_urls(pages, mine_rules(labelled_pages), SITE_RULES)


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and flag the canonical document to keep."""
    return cluster_near_duplicates(table(spark, data_dir, "documents")).drop(
        "rows", "row_key"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text, metadata and combined quality probabilities, with a `keep` flag."""
    docs = table(spark, data_dir, "documents")
    scores = QualityModel.fit(docs, table(spark, data_dir, "labels")).score(docs)
    return scores.withColumn("keep", col("score") >= QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on 75% of the labels.

    `predicted` uses a global threshold, while `flagged` uses the threshold calibrated for the document's language.
    """
    docs = table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4)
    labels = table(spark, data_dir, "labels").filter(~held_out)
    scores = ToxicityModel.fit(docs, labels).flag(
        docs, labels, default=TOXICITY_THRESHOLD
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "threshold", "flagged"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model trained on 6/7 of the documents."""
    docs = table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=7)
    model = SuffixTreeModel.fit(docs.filter(~held_out))
    scores = model.score(docs).withColumns(
        {"held_out": held_out, "train_tokens": expr(f"{model.tree.tokens}L")}
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in eight shards balanced by bytes, with a checksum of the sharded text."""
    return shard_documents(
        table(spark, data_dir, "documents").select("doc_id", "text"), NUM_SHARDS
    ).select(
        "doc_id",
        document_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _is_held_out(folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)
