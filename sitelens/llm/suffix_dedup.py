"""Exact substring deduplication of long byte sequences using suffix arrays (Lee et al., 2022)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, size, when

from sitelens.llm import arrays, frames, repeats
from sitelens.llm.suffixes import BlockwiseSuffixSorter
from sitelens.llm.units import Bytes

_BUCKET_SUFFIXES = 1 << 16


def _is_duplicate_window(
    data: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the starts whose window has a duplicate. Duplicates are adjacent in suffix order."""
    sorter = BlockwiseSuffixSorter(data)
    previous_suffix = starts[:0]
    is_duplicate = np.zeros(len(data), bool)
    for bucket in sorter.buckets(starts, _BUCKET_SUFFIXES):
        suffixes = np.concatenate([previous_suffix, bucket])
        match_indices = sorter.agreeing(suffixes[:-1], suffixes[1:], window)
        is_duplicate[suffixes[match_indices]] = is_duplicate[
            suffixes[match_indices + 1]
        ] = True
        previous_suffix = suffixes[-1:]
    return is_duplicate[starts]


def _search_shard(window: int, shard: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Find duplicate spans. Identical chunks are indexed once, but their suffixes count once per copy."""
    chunks = shard["text"].dictionary_encode()
    texts = Bytes(chunks.dictionary)
    chunk_ids = np.asarray(chunks.indices)
    copy_counts = np.bincount(chunk_ids, 1 + np.asarray(shard["has_copy"]))
    window_counts = np.diff(texts.offsets) - window + 1
    window_chunk_ids = arrays.row_indices(window_counts)
    positions = arrays.concat_ranges(0, window_counts)
    is_duplicate = _is_duplicate_window(
        texts.data, texts.offsets[window_chunk_ids] + positions, window
    )
    is_duplicate |= (copy_counts > 1)[window_chunk_ids]

    run_offsets = arrays.run_offsets(window_chunk_ids, is_duplicate)
    first, last = (
        bounds[is_duplicate[run_offsets[:-1]]]
        for bounds in (run_offsets[:-1], run_offsets[1:] - 1)
    )
    # Expand the spans of each distinct chunk to every row that contains it.
    span_counts = np.bincount(window_chunk_ids[first], minlength=len(window_counts))
    span_ids = arrays.concat_ranges(
        arrays.lengths_to_offsets(span_counts)[chunk_ids], span_counts[chunk_ids]
    )
    return (
        arrays.row_indices(span_counts[chunk_ids]),
        positions[first[span_ids]],
        positions[last[span_ids]] + window,
    )


def _split_around_spans(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, row_spans in zip(texts.fill_null(b"").to_pylist(), spans.to_pylist()):
        starts = [0, *(span["end"] for span in row_spans)]
        ends = [*(span["start"] for span in row_spans), len(text)]
        yield [text[start:end] for start, end in zip(starts, ends)]


def _deduplicate_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        [b"".join(parts) for parts in _split_around_spans(texts, spans)], pa.binary()
    )


def _deduplicate_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    decode = partial(bytes.decode, errors="ignore")
    return pa.array(
        ["".join(map(decode, parts)) for parts in _split_around_spans(texts, spans)],
        pa.string(),
    )


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, **tuning: int
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    ``docs`` has ``doc_id`` and ``text`` columns. All occurrences are removed, including the first, even
    if they overlap or are in the same document. Matches never cross document boundaries. Every row
    is returned with these columns added, replacing any existing columns of the same name:

    - ``spans``: the maximal removed spans as zero-based ``start, end`` UTF-8 byte offsets, end exclusive;
    - ``kept_bytes``: the exact remaining bytes;
    - ``kept_text``: the remaining bytes as valid text, dropping any partially removed characters.

    Null text yields no spans, empty ``kept_bytes`` and a null ``kept_text``. Each row is a separate
    document regardless of its id, even a null one, so duplicate rows count as duplicate text. Empty
    input produces no rows. ``tuning`` overrides fields of :class:`repeats.Sharding`.
    """
    sharding = repeats.Sharding(
        Bytes, min_bytes, **{"anchor": (min_bytes + 2) // 3, **tuning}
    )
    docs_with_spans = repeats.with_repeated_spans(
        docs, sharding, partial(_search_shard, min_bytes)
    )
    has_duplicates = size("spans") > 0
    udf_args = when(has_duplicates, frames.text_bytes()), col("spans")
    # Mark the UDFs nondeterministic so a downstream filter does not re-evaluate them in a second worker.
    deduplicated_bytes = arrow_udf(_deduplicate_bytes, "binary").asNondeterministic()(
        *udf_args
    )
    deduplicated_text = arrow_udf(_deduplicate_text, "string").asNondeterministic()(
        *udf_args
    )
    return docs_with_spans.withColumns(
        {
            "kept_bytes": when(has_duplicates, deduplicated_bytes).otherwise(
                frames.text_bytes()
            ),
            "kept_text": when(has_duplicates, deduplicated_text).otherwise(col("text")),
        }
    )
