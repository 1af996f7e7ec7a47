"""Tests for mixing data sources according to target weights."""

from collections import Counter
from itertools import cycle

import pytest

from sitelens.llm import mixing
from sitelens.llm.queries import MIX
from tests.llm.corpora import DOCS_SCHEMA, collect_sorted_rows, generate_text

SOURCED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, source string"
SOURCES = ["hot"] * 6 + ["Z", "a", "é", None, "😀", "￿"]
ROWS = [
    (n, generate_text(n, n % 50).replace(" a", "\n a"), SOURCES[n % 12])
    for n in range(240)
]
ROWS += [
    (None, "no id", "a"),
    (300, None, "a"),
    (301, " ", "wordless"),
    (302, generate_text(1, 9000), "hot"),
]


def targets(sizes):
    """Allocate the budget by weight, capping sources at their limit and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sorted_sources, cycle([5, 2, 1]))), {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def totals(pairs):
    sums = Counter()
    for key, amount in pairs:
        sums[key] += amount
    return sums


def test_each_source_contributes_exactly_its_budget(spark):
    docs = spark.createDataFrame(ROWS, SOURCED_DOCS_SCHEMA).selectExpr(
        "*", "1 AS key", "2 AS epochs", "3 AS row"
    )
    sizes = totals((source, len((text or "").split())) for _, text, source in ROWS)
    expected = targets(sizes)
    allocations = mixing.allocate(docs, MIX).collect()
    assert len(allocations) == len(ROWS)
    for alloc in allocations:
        assert (
            alloc.source_size == sizes[alloc.source] and alloc.taken <= 2 * alloc.size
        )
        assert alloc.target == pytest.approx(expected[alloc.source])
    for source, allocated_words in totals(
        (alloc.source, alloc.taken) for alloc in allocations
    ).items():
        assert abs(allocated_words - expected[source]) <= 0.5

    mixed = mixing.mix(docs.repartition(3), MIX).collect()
    text_by_id = {row[0]: row[1] for row in ROWS}
    assert totals((row.doc_id, row.n_words) for row in mixed) == totals(
        (a.doc_id, a.taken) for a in allocations
    )
    for row in mixed:
        assert (
            text_by_id[row.doc_id].startswith(row.text)
            and len(row.text.split()) == row.n_words
        )
        assert row.epoch in (0, 1) and (row.key, row.epochs, row.row) == (1, 2, 3)


def test_allocates_with_named_weights_and_duplicate_rows(spark):
    rows = [(1, generate_text(1, 10), "a")] * 3 + [
        (2, generate_text(2, 70), None),
        (3, generate_text(3, 100), "left out"),
    ]
    config = mixing.MixConfig(mixing.weights_by_name({"a": 2, None: 3}), max_epochs=4)
    allocations = mixing.allocate(
        spark.createDataFrame(rows, SOURCED_DOCS_SCHEMA), config
    )
    assert collect_sorted_rows(allocations, "doc_id", "target", "taken") == [
        *[(1, 80, 26)] * 3,
        (2, 120, 120),
        (3, 0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        mixing.mix(spark.createDataFrame([], SOURCED_DOCS_SCHEMA), MIX).collect() == []
    )
