"""Test word-level and byte-level substring deduplication against brute-force references."""

import random
from collections import Counter

import pytest

from sitelens.llm import repeats
from sitelens.llm.substring_dedup import remove_repeated_words
from sitelens.llm.suffix_dedup import remove_repeated_bytes
from sitelens.llm.units import Words
from tests.llm.corpora import (
    DOCS_SCHEMA,
    collect_sorted_rows,
    in_order,
    generate_text,
    find_contiguous_runs,
    make_docs_with_duplicates,
)

TUNING_CONFIGS = [{}, {"crowd": 3, "shard_pieces": 200}]


def repeated_words(rows, window=13):
    docs = [
        (float("inf") if key is None else key, (text or "").encode().split())
        for key, text in rows
    ]
    first_doc_by_ngram = {}
    for key, words in sorted(docs, reverse=True):
        first_doc_by_ngram |= {
            tuple(words[i : i + window]): key for i in range(len(words) - window + 1)
        }
    for (doc_id, _), (key, words) in zip(rows, docs):
        starts = [
            i
            for i in range(len(words) - window + 1)
            if first_doc_by_ngram[tuple(words[i : i + window])] < key
        ]
        removed_positions = {i + offset for i in starts for offset in range(window)}
        yield doc_id, find_contiguous_runs(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def expected_repeated_bytes(rows, window=200):
    docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[i : i + window] for _, data in docs for i in range(len(data) - window + 1)
    )
    for doc_id, data in docs:
        starts = {
            i for i in range(len(data) - window + 1) if counts[data[i : i + window]] > 1
        }
        removed_positions = {
            i
            for start, end in find_contiguous_runs(starts)
            for i in range(start, end + window - 1)
        }
        yield doc_id, find_contiguous_runs(removed_positions), bytes(
            byte for i, byte in enumerate(data) if i not in removed_positions
        )


@pytest.mark.parametrize("tuning", TUNING_CONFIGS)
def test_removes_word_spans_seen_in_earlier_documents(spark, tuning):
    result = remove_repeated_words(
        spark.createDataFrame(make_docs_with_duplicates(), DOCS_SCHEMA).repartition(12),
        **tuning,
    )
    actual = collect_sorted_rows(result, "doc_id", "spans", "kept_text")
    actual = [
        (doc_id, spans, (text or "").encode().split()) for doc_id, spans, text in actual
    ]
    assert in_order(actual) == in_order(repeated_words(make_docs_with_duplicates()))


@pytest.mark.parametrize("tuning", TUNING_CONFIGS)
def test_removes_all_occurrences_of_repeated_substrings(spark, tuning):
    result = remove_repeated_bytes(
        spark.createDataFrame(make_docs_with_duplicates(), DOCS_SCHEMA).repartition(12),
        **tuning,
    )
    assert collect_sorted_rows(result, "doc_id", "spans", "kept_bytes") == in_order(
        expected_repeated_bytes(make_docs_with_duplicates())
    )


def test_dense_overlapping_repeats_with_binary_alphabet(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab", [9, rng.randint(1, 9)], k=rng.randint(0, 90)))
        for _ in range(900)
    ]
    byte_rows = [(n // 2, text) for n, text in enumerate(texts)]
    result = remove_repeated_bytes(
        spark.createDataFrame(byte_rows, DOCS_SCHEMA), min_bytes=21, anchor=17, crowd=9
    )
    assert collect_sorted_rows(result, "doc_id", "spans", "kept_bytes") == in_order(
        expected_repeated_bytes(byte_rows, 21)
    )

    word_rows = [(doc_id, " ".join(text)) for doc_id, text in byte_rows]
    result = remove_repeated_words(
        spark.createDataFrame(word_rows, DOCS_SCHEMA), min_words=19
    )
    assert collect_sorted_rows(result, "doc_id", "spans") == in_order(
        row[:2] for row in repeated_words(word_rows, 19)
    )


def test_preserves_whitespace_and_passes_through_other_columns(spark):
    rows = [
        (1, "a b c", 1, 2, 3),
        (2, "x\n\ny a  b\tc z\n", 4, 5, 6),
        (3, None, 7, 8, 9),
    ]
    docs = spark.createDataFrame(
        rows, f"{DOCS_SCHEMA}, spans int, version int, `an.chor` int"
    )
    assert collect_sorted_rows(
        remove_repeated_words(docs, min_words=3), "version", "`an.chor`", "kept_text"
    ) == [
        (2, 3, "a b c"),
        (5, 6, "x\n\ny z\n"),
        (8, 9, None),
    ]


def test_partial_utf8_sequences_do_not_merge_in_kept_text(spark):
    docs = spark.createDataFrame(
        [(1, "<éabcdé>"), (2, "[©abcdè]"), (3, None)], DOCS_SCHEMA
    )
    assert collect_sorted_rows(
        remove_repeated_bytes(docs, min_bytes=5), "doc_id", "kept_text", "kept_bytes"
    ) == [
        (1, "<>", "<é>".encode()),
        (2, "[]", "[¨]".encode()),
        (3, None, b""),
    ]


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []


def test_line_shared_by_all_documents_does_not_skew_shards(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 9)} {generate_text(-1000, 14)} {generate_text(n + 2000, 9)}",
        )
        for n in range(600)
    ]

    def check_shard_size(shard):
        assert len(shard) < 150
        empty = shard["doc_id"].to_numpy()[:0]
        return empty, empty, empty

    sharding = repeats.Sharding(Words, 13, 7, shard_pieces=100, crowd=40)
    assert (
        repeats.with_repeated_spans(
            spark.createDataFrame(rows, DOCS_SCHEMA), sharding, check_shard_size
        ).count()
        == 600
    )
