"""Synthetic test corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row row_key nth node root size key tie range content metadata label score start order item_id chunk".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(num_words))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def plain_shingles(text: str | None) -> list[tuple[str, ...]]:
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, texts: Iterable[str | None], sources: int = 3
) -> DataFrame:
    rows = [
        (doc_id, text, "en", f"s{doc_id % sources}", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit("mine") for name in CONFLICTING_COLUMNS}
    return df.withColumns({**extra_columns, "a.b": create_map(lit(1), lit(2))})


EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\n", "en", "a", 3),
    (4, "?!", "en", None, -2),
    (5, "two words", None, "b", 9),
    (6, generate_text(6, 40), "en", "a", 200),
    (6, generate_text(6, 40), "en", "a", 200),
    (6, generate_text(7, 40), "en", "b", 200),
    (None, generate_text(8, 40), "fr", "b", 200),
    (-(2**63), "Ünï\u00a0cödé \x00 \U0001f600 " + "y" * 5000, "de", "ß", 5000),
    (2**63 - 1, generate_text(9, 250_000), "en", "a", 1_400_000),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENT_SCHEMA).coalesce(2)
    )
