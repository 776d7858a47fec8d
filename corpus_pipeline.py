"""Build training shards from raw documents: quality filtering, deduplication, decontamination, mixing and sharding.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages except the last
preserve the input columns. Every stage processes texts without truncation, passes through extra columns regardless
of their names, accepts null ids and metadata, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from everthen.llm.decontamination import decontaminate
from everthen.llm.jobs import MIX_CONFIG, NUM_SHARDS, table
from everthen.llm.mixing import mix_sources
from everthen.llm.near_duplicates import drop_near_duplicates
from everthen.llm.quality import QualityModel
from everthen.llm.sharding import shard_documents
from everthen.session import scratch, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents accepted by the co-trained quality classifier.

    Null texts and texts with no words are dropped. Duplicate rows get the same outcome. The threshold is inclusive.
    """
    return QualityModel.fit(docs, table(spark, sf_dir, "labels")).filter(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group.

    Null and empty texts form one group. Identical rows are reduced to one. Null ids sort last, and ties on id are
    broken by a hash of the text.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept. Duplicate rows get the same outcome. Containment at the threshold counts as a match.
    """
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Partially sampled documents keep only their selected blocks.

    Null texts and texts with no words have no blocks and are dropped. Duplicates each count. Null is a valid source.
    """
    return (
        mix_sources(docs, MIX_CONFIG)
        .documents()
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, overwriting any existing columns with those names.

    Null texts are weighted like empty texts. Identical texts and duplicate rows are placed next to each other.
    """
    return shard_documents(docs, NUM_SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage's output is written to Parquet and read back by the next."""
    docs, (*intermediate_stages, (_, final_stage)) = (
        table(spark, sf_dir, "documents"),
        STAGES,
    )
    with scratch(spark, "corpus-stages") as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir), "corpus")
