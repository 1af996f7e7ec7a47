"""TF-IDF vectors of word shingles, with exact document frequencies over a whole corpus.

Most shingles occur in only one document and cannot contribute to an intersection, so a vector
stores only its shared shingles and aggregates the rest into a single total weight.

Near-duplicates must not downweight their own content as boilerplate, or their similarity would drop
as the cluster grows. Shingles are therefore counted in two passes. The first computes document
frequencies to estimate each document's copy count. The second weights each document by the inverse
of that count (its vote), so that a whole cluster counts roughly once.

Documents are processed in blocks. Each block shuffles its distinct shingles to the aggregation
tasks in packed rows and receives totals only for those found in multiple documents. A shingle that
is in every document therefore costs its task one entry per block. The larger the corpus, the fewer
shingles are packed into each row; the worst case is one row per shingle, as in a plain ``groupBy``.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from sitelens.llm import arrays
from sitelens.llm.arrays import Batches
from sitelens.llm.units import RollingHash, Words
from sitelens.plans.lineage import materialize

_PROFILES_SCHEMA = "id long, block long, unshared long, vote long, shingles binary"
_VECTORS_SCHEMA = "id long, own double, shared double, features binary, weights binary"

_BLOCK_BYTES = 8 << 20
_BYTES_PER_BUCKET = 8 << 20
_WEIGHT_BATCH_BYTES = 2 << 20
_DENSE_COLUMNS = 2048
# Votes are fixed-point integers, so their sums do not depend on document order.
_VOTE_SCALE = 1 << 28


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each shingle, sorted by row and then by hash."""
    words = Words(pc.utf8_lower(texts))
    lengths = np.diff(words.offsets)
    total_words = words.offsets[-1]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = arrays.concat_ranges(words.offsets[:-1], counts)
    ends = starts + np.repeat(np.minimum(lengths, width), counts)
    hashes = arrays.mix64(
        RollingHash(total_words)(words.hashes(0, total_words), starts, ends)
    )
    for start, end in pairwise(arrays.lengths_to_offsets(counts).tolist()):
        hashes[start:end].sort()
    return arrays.row_indices(counts), hashes


def _unpack_shared_shingles(profiles: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = arrays.unpack(profiles["shingles"], np.uint64)
    return arrays.row_indices(np.diff(offsets)), hashes


def _occurrence_indices(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the zero-based occurrence index of each shingle within its row."""
    return arrays.concat_ranges(0, np.diff(arrays.run_offsets(rows, hashes)))


def _pack_by_key(
    key_column: str, keys: np.ndarray, shingles: np.ndarray, counts: np.ndarray
) -> dict:
    """Pack shingles and counts into one row per run of equal keys."""
    offsets = arrays.run_offsets(keys)
    return {
        key_column: keys[offsets[:-1]].astype(np.int64),
        "shingles": arrays.pack(shingles, offsets),
        "counts": arrays.pack(counts.astype(np.int64), offsets),
    }


def _pack_by_bucket(
    block_id: pa.Scalar, buckets: int, shingles: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    columns = _pack_by_key("bucket", (shingles >> 32) * buckets >> 32, shingles, counts)
    return pa.record_batch(
        {**columns, "block": pa.repeat(block_id, len(columns["bucket"]))}
    )


def _emit_shingle_counts(width: int, buckets: int, batches: Batches) -> Batches:
    """Yield each block's shingles and their document counts in that block, packed by hash bucket."""
    for texts in arrays.rebatch_by_key(batches, "block", 1):
        hashed = (
            _hash_shingles(batch["text"], width)
            for batch in arrays.blocks([texts], "text", _WEIGHT_BATCH_BYTES)
        )
        distinct_hashes = np.concatenate(
            [hashes[_occurrence_indices(rows, hashes) == 0] for rows, hashes in hashed]
        )
        yield _pack_by_bucket(
            texts["block"][0], buckets, *np.unique(distinct_hashes, return_counts=True)
        )


def _emit_shingle_votes(buckets: int, batches: Batches) -> Batches:
    """Like :func:`_emit_shingle_counts`, but sum the document votes for each shared shingle."""
    for profiles in arrays.rebatch_by_key(batches, "block", 1):
        rows, hashes = _unpack_shared_shingles(profiles)
        is_first = _occurrence_indices(rows, hashes) == 0
        shingles, shingle_indices = np.unique(hashes[is_first], return_inverse=True)
        votes = np.zeros(len(shingles), np.int64)
        np.add.at(votes, shingle_indices, np.asarray(profiles["vote"])[rows[is_first]])
        yield _pack_by_bucket(profiles["block"][0], buckets, shingles, votes)


def _sum_bucket_counts(batches: Batches) -> Batches:
    """Sum the counts in each bucket and yield the totals of shared shingles, packed by source block."""
    for bucket in arrays.rebatch_by_key(batches, "bucket", 1):
        shingles, offsets = arrays.unpack(bucket["shingles"], np.uint64)
        order = np.argsort(shingles)
        run_offsets = arrays.run_offsets(shingles[order])
        totals = np.add.reduceat(
            arrays.unpack(bucket["counts"], np.int64)[0][order], run_offsets[:-1]
        )
        counts = np.empty_like(order)
        counts[order] = np.repeat(totals, np.diff(run_offsets))
        shared_indices = np.flatnonzero(counts > 1)
        block_ids = np.asarray(bucket["block"])[
            np.searchsorted(offsets, shared_indices, "right") - 1
        ]
        yield pa.record_batch(
            _pack_by_key(
                "block", block_ids, shingles[shared_indices], counts[shared_indices]
            )
        )


def _aggregate_shingle_totals(
    df: DataFrame, emit_counts: Callable[[Batches], Batches]
) -> GroupedData:
    """Sum the output of ``emit_counts`` over the corpus; return shared-shingle totals grouped by block."""
    return materialize(
        df.mapInArrow(
            emit_counts, "bucket long, shingles binary, counts binary, block long"
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_sum_bucket_counts, "block long, shingles binary, counts binary")
    ).groupBy("block")


def _unpack_shingle_totals(totals: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted shared shingles and their corpus-wide totals."""
    vocabulary, first_indices = np.unique(
        arrays.unpack(totals["shingles"], np.uint64)[0], return_index=True
    )
    return vocabulary, arrays.unpack(totals["counts"], np.int64)[0][first_indices]


def _build_profiles(width: int, texts: pa.Table, totals: pa.Table) -> pa.Table:
    """Return the shared shingles, unshared count and vote of each document that shares a shingle."""
    vocabulary, frequencies = _unpack_shingle_totals(totals)
    vocabulary = np.append(vocabulary, ~np.uint64(0))
    frequencies = np.append(frequencies, 1)
    profiles = []
    for batch in arrays.blocks(texts.to_batches(), "text", _WEIGHT_BATCH_BYTES):
        rows, hashes = _hash_shingles(batch["text"], width)
        vocab_indices = np.searchsorted(vocabulary, hashes)
        doc_freqs = np.where(
            vocabulary[vocab_indices] == hashes, frequencies[vocab_indices], 1
        )
        lengths = np.bincount(rows, minlength=len(batch))
        shared_counts = np.bincount(rows[doc_freqs > 1], minlength=len(batch))
        has_shared = shared_counts > 0
        median_indices = arrays.lengths_to_offsets(lengths)[:-1] + (lengths - 1) // 2
        copy_counts = doc_freqs[
            np.lexsort((doc_freqs, rows))[median_indices[has_shared]]
        ]
        profiles.append(
            {
                "id": batch["id"].filter(has_shared),
                "block": batch["block"].filter(has_shared),
                "unshared": (lengths - shared_counts)[has_shared],
                "vote": np.maximum(_VOTE_SCALE // copy_counts, 1),
                "shingles": arrays.pack(
                    hashes[doc_freqs > 1],
                    arrays.lengths_to_offsets(shared_counts[has_shared]),
                ),
            }
        )
    return pa.concat_tables(map(pa.table, profiles))


def _compute_tfidf_weights(
    num_docs: int, min_shared_ratio: float, profiles: pa.Table, totals: pa.Table
) -> pa.Table:
    vocabulary, votes = _unpack_shingle_totals(totals)
    frequencies = np.append(np.maximum(votes / _VOTE_SCALE, 1), 1)
    idf = 1 + np.log((1 + num_docs) / (1 + frequencies))
    vectors = []
    for batch in arrays.blocks(profiles.to_batches(), "shingles", _WEIGHT_BATCH_BYTES):
        rows, hashes = _unpack_shared_shingles(batch)
        weights = idf[np.searchsorted(vocabulary, hashes)]
        shared_weight = np.bincount(rows, weights, len(batch))
        unshared_weight = np.asarray(batch["unshared"]) * idf[-1]
        meets_threshold = shared_weight >= min_shared_ratio * (
            shared_weight + unshared_weight
        )
        indices = np.flatnonzero(meets_threshold[rows])
        offsets = arrays.run_offsets(rows[indices])
        features = (
            hashes[indices]
            + _occurrence_indices(rows, hashes)[indices].astype(np.uint64)
            * arrays.GOLDEN_GAMMA
        )
        vectors.append(
            {
                "id": batch["id"].filter(meets_threshold),
                "own": unshared_weight[meets_threshold],
                "shared": shared_weight[meets_threshold],
                "features": arrays.pack(features, offsets),
                "weights": arrays.pack(weights[indices], offsets),
            }
        )
    return pa.concat_tables(map(pa.table, vectors))


def tfidf_vectors(
    texts: DataFrame,
    num_docs: int,
    total_bytes: int,
    width: int,
    min_shared_ratio: float,
) -> DataFrame:
    """Return the TF-IDF vectors with at least ``min_shared_ratio`` of their weight in shared shingles.

    ``texts`` has ``num_docs`` rows of ``id, text`` with a combined size of ``total_bytes``. Runs of
    consecutive ids perform best. Words are lowercased, and a document shorter than ``width`` words is
    a single shingle. Each shingle occurrence has weight ``1 + ln((1 + num_docs) / (1 + frequency))``.

    The frequency is the sum of the votes of the documents containing the shingle, with a minimum of 1.
    A document's vote is the inverse of the lower median of its shingles' document frequencies.
    A footer common to many different documents therefore gets a low weight, while the body shared by
    many near-duplicates keeps a high one.

    ``own`` and ``shared`` are the total weights of the unshared and shared shingles. ``features``
    packs a separate hash for each occurrence of a shared shingle and ``weights`` packs the matching
    weights, so the features common to two documents have total weight ``sum(min(tf) * idf)``.
    """
    docs_per_block = max(1, _BLOCK_BYTES * num_docs // max(total_bytes, 1))
    texts = texts.select("id", expr(f"id DIV {docs_per_block} AS block"), "text")
    buckets = max(1, math.ceil(total_bytes / _BYTES_PER_BUCKET))

    def build_block_profiles(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _build_profiles(width, block, totals)

    def compute_block_weights(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _compute_tfidf_weights(num_docs, min_shared_ratio, block, totals)

    doc_freqs = _aggregate_shingle_totals(
        texts.drop("id"), partial(_emit_shingle_counts, width, buckets)
    )
    profiles = materialize(
        texts.groupBy("block")
        .cogroup(doc_freqs)
        .applyInArrow(build_block_profiles, _PROFILES_SCHEMA)
    )
    votes = _aggregate_shingle_totals(profiles, partial(_emit_shingle_votes, buckets))
    return (
        profiles.groupBy("block")
        .cogroup(votes)
        .applyInArrow(compute_block_weights, _VECTORS_SCHEMA)
    )


def _iter_dense_blocks(vectors: pa.Table, features: np.ndarray) -> Iterator[np.ndarray]:
    """Yield dense weight matrices for the sorted ``features``, up to ``_DENSE_COLUMNS`` columns each."""
    hashes, offsets = arrays.unpack(vectors["features"], np.uint64)
    order = np.argsort(hashes)
    hashes = hashes[order]
    rows = arrays.row_indices(np.diff(offsets))[order]
    weights = arrays.unpack(vectors["weights"], np.float64)[0][order]
    for block_start in range(0, len(features), _DENSE_COLUMNS):
        block_features = features[block_start : block_start + _DENSE_COLUMNS]
        starts = np.searchsorted(hashes, block_features)
        counts = np.searchsorted(hashes, block_features, "right") - starts
        indices = arrays.concat_ranges(starts, counts)
        matrix = np.zeros((len(vectors), len(block_features)))
        matrix[rows[indices], arrays.row_indices(counts)] = weights[indices]
        yield matrix


def weighted_jaccard(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Return the pairwise weighted Jaccard similarity matrix of the left and right vectors."""
    features = [
        np.sort(arrays.unpack(side["features"], np.uint64)[0]) for side in (left, right)
    ]
    common = np.intersect1d(
        *(side[arrays.run_offsets(side)[:-1]] for side in features), assume_unique=True
    )
    overlaps = np.zeros((len(left), len(right)))
    for left_block, right_block in zip(
        _iter_dense_blocks(left, common), _iter_dense_blocks(right, common)
    ):
        overlaps += left_block @ np.sign(right_block).T
    totals = [
        np.add(*arrays.columns_to_numpy(side, "own", "shared"))
        for side in (left, right)
    ]
    return overlaps / (np.add.outer(*totals) - overlaps)


def pair_overlaps(
    features: pa.Array, weights: pa.Array, other_features: pa.Array
) -> pa.Array:
    """Return the total weight of the features common to both vectors in each row."""
    overlaps = []
    for left, left_weights, right in zip(features, weights, other_features):
        left, right = (np.frombuffer(side.as_py(), np.uint64) for side in (left, right))
        right = np.sort(right)
        is_common = right.take(np.searchsorted(right, left), mode="clip") == left
        overlaps.append(np.frombuffer(left_weights.as_py()) @ is_common)
    return pa.array(overlaps, pa.float64())
