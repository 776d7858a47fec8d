from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from everthen.llm.components import connected_components
from everthen.llm.near_duplicates import cluster_near_duplicates, drop_near_duplicates
from everthen.llm.order_minhash import OrderMinHash, within_edit_distance
from everthen.session import scratch
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    plain_shingles,
    generate_text,
)


def edit_distance(left, right) -> int:
    previous_row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        current_row = [i]
        for j, right_item in enumerate(right):
            current_row.append(
                min(
                    previous_row[j + 1] + 1,
                    current_row[-1] + 1,
                    previous_row[j] + (left_item != right_item),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def label_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_clusters(texts: list[str]) -> list[int]:
    kmers = [plain_shingles(text) for text in texts]

    def is_near_duplicate(left: list, right: list) -> bool:
        max_length = max(len(left), len(right))
        return (
            2 * len({*left} & {*right}) > len({*left})
            and 5 * edit_distance(left, right) <= max_length
        )

    pairs = combinations(range(len(texts)), 2)
    return label_connected_components(
        len(texts), ((i, j) for i, j in pairs if is_near_duplicate(kmers[i], kmers[j]))
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.integers(0, 3), max_size=80),
    st.lists(st.integers(0, 3), max_size=80),
    st.integers(-2, 2),
)
def test_banded_edit_distance_matches_full_matrix(left, right, slack):
    distance = edit_distance(left, right)
    max_distance = max(distance + slack, 0)
    assert within_edit_distance(np.array(left), np.array(right), max_distance) == (
        distance <= max_distance
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    first = generate_text(1, 300)
    second = generate_text(2, 300)
    texts = [
        f"{first} {second}",
        f"{second} {first}",
        apply_random_edits(f"{first} {second}", 1, 0),
        f"{first} {second} " * 3,
    ]
    original, swapped, edited, tripled = np.array(
        OrderMinHash(sketches=400).describe(pa.array(texts)).field(2).tolist()
    )
    assert (edited == original).mean() > 0.9
    assert 0.15 < (swapped == original).mean() < 0.35
    assert (tripled == original).mean() < 0.1


@pytest.mark.parametrize("tile_kmers", [400_000, 600], ids=["roomy", "crowded"])
def test_clusters_match_brute_force(spark, tile_kmers):
    passage = generate_text(1, 60)
    chain = [generate_text(2, 70)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], 2, step))
    texts = [
        *chain,
        *(
            apply_random_edits(generate_text(3, 80), 3 + seed % 3, seed)
            for seed in range(50)
        ),
        *(
            f"{passage} {generate_text(100 + seed % 30, 5 + seed % 30)} {generate_text(200 + seed, 3)}"
            for seed in range(45)
        ),
        *[generate_text(4, 50)] * 60,
        generate_text(4, 50).upper().replace(" ", ",\n"),
        f"{generate_text(5, 40)} {generate_text(6, 40)}",
        f"{generate_text(6, 40)} {generate_text(5, 40)}",
        *("again " * repeats for repeats in (50, 55, 100)),
    ]
    random.Random(0).shuffle(texts)
    expected = brute_force_clusters(texts)
    actual = cluster_near_duplicates(
        documents(spark, texts), tile_kmers=tile_kmers
    ).drop("rows", "row_key")
    assert_rows_equal(
        actual,
        [
            (doc_id, root, expected.count(root), doc_id == root)
            for doc_id, root in enumerate(expected)
        ],
    )


def test_connected_components_on_path_and_star_graphs(spark):
    rng, nodes = random.Random(1), list(range(120))
    rng.shuffle(nodes)
    edges = [
        *zip(nodes[:39], nodes[1:40]),
        *((nodes[40], leaf) for leaf in nodes[40:100]),
        (nodes[1], nodes[0]),
    ]
    with scratch(spark, "test") as materialize:
        actual = connected_components(
            spark.createDataFrame(edges, "node bigint, other bigint"), materialize
        ).collect()
    assert_rows_equal(
        actual,
        [
            (node, root)
            for node, root in enumerate(label_connected_components(120, edges))
            if node != root
        ],
    )


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    long_near_duplicate = docs.filter("n_chars > 1000000").selectExpr(
        "99L", "text || ' end'", "* EXCEPT (doc_id, text)"
    )
    deduplicated = drop_near_duplicates(docs.union(long_near_duplicate))
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "root"),
        [(doc_id, "mine") for doc_id in (1, 3, 4, 5, 6, 6, None, -(2**63), 99)],
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
