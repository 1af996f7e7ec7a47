"""Tests that compare task-local data structures with brute-force implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitelens.llm import arrays, suffixes
from sitelens.llm.cap_filters import CapFilters
from sitelens.llm.fm_index import FMIndex, WaveletTree
from sitelens.llm.units import Words
from sitelens.llm.weighted_minhash import WeightedMinHash

fast_settings = settings(max_examples=60, deadline=None, database=None)


def test_difference_cover_generates_all_residues():
    differences = {
        (a - b) % suffixes.PERIOD
        for a in suffixes.DIFFERENCE_COVER
        for b in suffixes.DIFFERENCE_COVER
    }
    assert len(differences) == suffixes.PERIOD


@fast_settings
@given(st.lists(st.tuples(st.binary(max_size=70), st.integers(1, 12)), max_size=4))
def test_concatenated_buckets_equal_suffix_array(segments):
    text = b"".join(segment * repeats for segment, repeats in segments)
    sorter = suffixes.BlockwiseSuffixSorter(np.frombuffer(text, np.uint8))
    suffix_array = np.concatenate(list(sorter.buckets(np.arange(len(text)), 100)))
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])


def test_bucket_size_is_bounded_for_repetitive_text():
    sorter = suffixes.BlockwiseSuffixSorter(np.full(20_000, 97, np.uint8))
    assert max(map(len, sorter.buckets(np.arange(20_000), 1000))) < 2000


@fast_settings
@given(st.lists(st.integers(0, 9), min_size=1, max_size=100))
def test_wavelet_tree_ranks_match_prefix_counts(symbols):
    tree = WaveletTree(np.array(symbols))
    positions = np.arange(len(symbols) + 1)
    for symbol in set(symbols):
        result = tree.descend(np.full(len(positions), symbol), positions)
        assert (result - result[0]).tolist() == [
            symbols[:pos].count(symbol) for pos in positions
        ]


texts_with_owner_ids = st.lists(
    st.tuples(st.text("\1\2\3", max_size=20), st.integers(0, 4)), max_size=8
)


@fast_settings
@given(texts_with_owner_ids, texts_with_owner_ids)
def test_matching_statistics_only_match_lower_owner_ids(corpus, queries):
    def flatten(texts):
        symbols = np.frombuffer("".join(text for text, _ in texts).encode(), np.uint8)
        lengths = np.array([len(text) for text, _ in texts], int)
        return (
            symbols,
            arrays.lengths_to_offsets(lengths),
            np.array([owner_id for _, owner_id in texts], int),
        )

    def longest_match_length(text, owner_id):
        candidates = [doc for doc, doc_owner_id in corpus if doc_owner_id < owner_id]
        return sum(
            any(text[:n] in doc for doc in candidates) for n in range(1, len(text) + 1)
        )

    corpus = [*corpus, ("\1\2\3", 2)]
    expected = [
        longest_match_length(text[pos:], owner_id)
        for text, owner_id in queries
        for pos in range(len(text))
    ]
    assert (
        FMIndex(*flatten(corpus)).matching_statistics(*flatten(queries)).tolist()
        == expected
    )


@fast_settings
@given(st.lists(st.text(" \t\n\v\f\r\x1c\xa0\0aé", max_size=30), max_size=5))
def test_splits_words_on_ascii_whitespace_only(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [text.encode().split() for text in texts]
    joined = words.excerpts(words.offsets[:-1], words.offsets[1:])
    assert joined.to_pylist() == [b" ".join(tokens) for tokens in expected]
    assert len(set(words.hashes(0, words.offsets[-1]))) == len(
        {token for tokens in expected for token in tokens}
    )


@fast_settings
@given(st.lists(st.integers(0, 12), max_size=60), st.integers(1, 9), st.integers(1, 9))
def test_rebatching_keeps_each_key_in_one_batch(keys, input_size, target_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        input_size
    )
    rebatched = [
        batch["key"].to_pylist()
        for batch in arrays.rebatch_by_key(batches, "key", target_size)
    ]
    assert sum(rebatched, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))
    assert all(batch.index(batch[-1]) < target_size for batch in rebatched)


@pytest.mark.parametrize("spread", [0.1, 1, 4])
def test_minhash_collision_rate_approximates_weighted_jaccard(spread):
    rng = np.random.default_rng(0)
    features = rng.integers(1 << 64, size=700, dtype=np.uint64)
    weights_a, weights_b = np.exp(spread * rng.random((2, 700)))
    sampler = WeightedMinHash(bands=1000, rows=4)
    collision_rate = np.mean(
        sampler.samples(features, weights_a)
        == sampler.samples(features[:600], weights_b[:600])
    )
    weights_b[600:] = 0
    assert collision_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.03,
    )


def test_list_decoding_returns_exactly_the_filters_above_threshold():
    filters = CapFilters.design(100, 0.95, 0.999, seed=0)
    vectors = np.random.default_rng(0).normal(size=(40, 64))
    scores = filters.scores(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), code=3
    )
    dot_products = (
        scores[0][:, :, None, None]
        + scores[1][:, None, :, None]
        + scores[2][:, None, None, :]
    )
    expected = np.nonzero(dot_products.reshape(40, -1) >= filters.threshold)
    assert len(expected[0]) > 40 and np.array_equal(filters.decode(scores), expected)


@pytest.mark.parametrize("count, dimensions", [(1000, 3), (1000, 768), (10**7, 64)])
def test_pairs_at_similarity_threshold_share_a_filter(count, dimensions):
    # Generate pairs of orthonormal vectors.
    vectors, orthogonal = np.linalg.qr(
        np.random.default_rng(1).normal(size=(1000, dimensions, 2))
    ).Q.T
    neighbors = 0.95 * vectors + (1 - 0.95**2) ** 0.5 * orthogonal
    filters = CapFilters.design(count, 0.95, 0.999, seed=0)
    collisions = set(zip(*filters.passed(vectors.T))) & set(
        zip(*filters.passed(neighbors.T))
    )
    assert len({pair_id for pair_id, _ in collisions}) >= 995
