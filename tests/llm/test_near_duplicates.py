"""Test near-duplicate clustering of texts and vectors against brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations
from statistics import median_low

import numpy as np
import pytest

from sitelens.llm.components import connected_components
from sitelens.llm.embedding_dedup import near_duplicate_vectors
from sitelens.llm.minhash_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    label_connected_components,
    apply_random_edits,
    collect_sorted_rows,
    in_order,
    generate_text,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
CLASS_COLUMNS = ("doc_id", "class_id", "class_size", "kept")
VECTOR_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def expected_text_classes(rows):
    texts = sorted({text for _, text in rows})
    shingle_counts = []
    for words in (text.lower().split() for text in texts):
        shingle_counts.append(
            Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        )
    doc_freqs = Counter(shingle for counts in shingle_counts for shingle in counts)
    weighted_freqs = Counter()
    for counts in shingle_counts:
        estimated_copies = median_low(
            doc_freqs[shingle] for shingle in counts.elements()
        )
        weighted_freqs.update(dict.fromkeys(counts, 1 / estimated_copies))
    idf = {
        shingle: 1 + math.log((1 + len(texts)) / (1 + max(n, 1)))
        for shingle, n in weighted_freqs.items()
    }

    def sum_weights(shingles):
        return sum(idf[shingle] * n for shingle, n in shingles.items())

    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if not shingle_counts[a].keys().isdisjoint(shingle_counts[b])
        and sum_weights(shingle_counts[a] & shingle_counts[b])
        >= 0.8 * sum_weights(shingle_counts[a] | shingle_counts[b])
    ]
    labels = dict(zip(texts, label_connected_components(len(texts), edges)))
    for doc_id, text in rows:
        member_ids = [
            other_id
            for other_id, other_text in rows
            if labels[other_text] == labels[text]
        ]
        yield doc_id, min(member_ids), len(member_ids), doc_id == min(member_ids)


def expected_vector_components(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    labels = label_connected_components(
        len(unit_vectors), zip(*np.nonzero(np.triu(adjacency)))
    )
    return [
        (n, int(adjacency[n].sum()), label, n == label)
        for n, label in enumerate(labels)
    ]


@pytest.mark.parametrize("tile_texts", [512, 4])
def test_text_classes_match_brute_force(spark, tile_texts):
    texts = [generate_text(n, 80) for n in range(30)]
    texts += [
        apply_random_edits(generate_text(40, 200), n, 1 + n % 6) for n in range(1, 50)
    ]
    # Each text in a chain is similar only to its neighbours, so comparing with pivots alone would miss edges.
    for chain in range(3):
        texts.append(generate_text(50 + chain, 150))
        for step in range(25):
            texts.append(apply_random_edits(texts[-1], 100 * chain + step + 1, 2))
    texts += [
        texts[0],
        texts[0],
        texts[1].upper(),
        "la " * 100,
        "la " * 90,
        "la " * 40,
        "Hi you",
        "hi  you",
    ]
    texts += [
        generate_text(60, 30_000),
        apply_random_edits(generate_text(60, 30_000), 1, 100),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    result = near_duplicate_classes(
        spark.createDataFrame(rows, DOCS_SCHEMA), MinHashConfig(tile_texts=tile_texts)
    )
    assert collect_sorted_rows(result, *CLASS_COLUMNS) == in_order(
        expected_text_classes(rows)
    )


def test_large_near_duplicate_class_is_not_split_and_shared_footer_is_downweighted(
    spark,
):
    near_duplicates = [
        apply_random_edits(generate_text(1, 200), n, 2) for n in range(1, 301)
    ]
    footer = generate_text(2, 60)
    unique_texts = [f"{generate_text(1000 + n, 100)} {footer}" for n in range(100)]
    unique_texts += [f"{generate_text(2000 + n, 5)} {footer}" for n in range(2)]
    docs = spark.createDataFrame(
        list(enumerate(near_duplicates + unique_texts)), DOCS_SCHEMA
    )
    expected = [
        (n, 0 if n < len(near_duplicates) else n)
        for n in range(len(near_duplicates + unique_texts))
    ]
    assert collect_sorted_rows(
        near_duplicate_classes(docs), "doc_id", "class_id"
    ) == in_order(expected)


def test_keeps_one_row_per_class_with_nulls_and_duplicate_rows(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [(1, None), (2, None), (3, ""), (4, ""), (None, text), (6, text), (6, text)]
    rows += [
        (7, apply_random_edits(text, 1, 1)),
        (None, other_text),
        (None, other_text),
        (8, " "),
    ]
    docs = spark.createDataFrame(
        [(*row, "x", "y") for row in rows], f"{DOCS_SCHEMA}, digest string, kept string"
    )
    assert collect_sorted_rows(drop_near_duplicates(docs), "*") == in_order(
        (*row, "x", "y")
        for row in [
            (1, None),
            (2, None),
            (3, ""),
            (6, text),
            (None, other_text),
            (8, " "),
        ]
    )


@pytest.mark.parametrize("tile_size", [256, 16])
def test_vector_links_are_counted_exactly_once(spark, tile_size):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(150, 48))
    cluster = centroids[0] + rng.uniform(0.05, 0.3, (120, 1)) * rng.normal(
        size=(120, 48)
    )
    near_threshold = centroids[1:100] + 0.32 * rng.normal(size=(99, 48))
    vectors = rng.permutation(
        np.vstack([centroids, cluster, near_threshold, cluster[:3], 7 * centroids[5:8]])
    )
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    result = near_duplicate_vectors(vectors_df, tile_size=tile_size)
    assert collect_sorted_rows(result, *VECTOR_COLUMNS) == in_order(
        expected_vector_components(vectors)
    )


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, -0.0]),
        (None, [1e-300, 0.0]),
        (21, [1e300, 1.0]),
        (22, [1.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*enumerate(invalid_vectors), *valid_rows], VECTORS_SCHEMA
    ).selectExpr("*", "1 AS id")
    linked = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (None, 3, 20, False),
        (21, 3, 20, False),
    ]
    singletons = [(n, 0, n, True) for n in [*range(12), 22]]
    assert collect_sorted_rows(
        near_duplicate_vectors(vectors_df), *VECTOR_COLUMNS
    ) == in_order([*linked, *singletons])


def test_blank_texts_have_no_shingles(spark):
    docs = spark.createDataFrame([(1, ""), (2, " ")], DOCS_SCHEMA)
    assert collect_sorted_rows(near_duplicate_classes(docs), "doc_id", "class_id") == [
        (1, 1),
        (2, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_classes(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []
    )
    assert (
        near_duplicate_vectors(spark.createDataFrame([], VECTORS_SCHEMA)).collect()
        == []
    )


def test_connected_components_does_not_coalesce_edges_into_one_task(spark, monkeypatch):
    edges_df = spark.createDataFrame(
        [(1, 2), (2, 3), (3, 4), (5, 6), (7, 7)], "src long, dst long"
    )
    monkeypatch.setattr(
        type(edges_df), "coalesce", lambda *_: pytest.fail("the links went to one task")
    )
    components = (
        connected_components(edges_df)
        .groupBy("label")
        .agg({"id": "collect_list"})
        .collect()
    )
    assert sorted(sorted(ids) for _, ids in components) == [[1, 2, 3, 4], [5, 6], [7]]
    assert connected_components(edges_df.filter("src > 7")).collect() == []


@pytest.mark.parametrize("links_per_task", [1000, 20, 0])
def test_connected_components_is_independent_of_links_per_task(spark, links_per_task):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(100)] + [
        tuple(rng.sample(range(101, 300), 2)) for _ in range(110)
    ]
    edges_df = spark.createDataFrame(edges, "src long, dst long")
    labels = dict(connected_components(edges_df, links_per_task).collect())
    expected = label_connected_components(300, edges)
    assert set(labels) == {node for edge in edges for node in edge}
    assert all(expected[node] == expected[label] for node, label in labels.items())
    assert len(set(labels.values())) == len({expected[node] for node in labels})
