"""Shard a corpus by content, so that all copies of a window are indexed in the same shard.

A *window* is a fixed number of consecutive bytes or words. Its *anchor* is the shorter n-gram
inside it with the minimum hash (winnowing: Schleimer, Wilkerson and Aiken, 2003), so identical
windows have the same anchor. Adjacent windows that share an anchor form a *chunk* of their document.

1. Anchors are counted without the text. A chunk whose anchor is unique cannot contain a repeat.
2. The remaining chunks are extracted. Identical chunks within an input block are combined before
   the shuffle.
3. Chunks with a skewed anchor are split again with longer anchors, up to the full window, so even
   boilerplate found in a third of all documents is distributed across many tasks.
4. Chunks are shuffled by anchor, and tasks index them in shards of bounded size.

Hashes only determine partitioning. Repeats are detected on the text itself, so a hash collision
adds a little work but never changes the result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    pmod,
    xxhash64,
)

from sitelens.llm import arrays, frames
from sitelens.llm.arrays import Batches
from sitelens.llm.units import Bytes, RollingHash, Words
from sitelens.plans.lineage import materialize, save_with_metrics
from sitelens.plans.skew import broadcast_if_small

# Takes a shard's ``doc_id, text, has_copy`` and returns the row, start and end of each repeated span.
# ``has_copy`` indicates that an identical chunk was combined with this one upstream.
ShardSearch = Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]

# A ``span`` is packed into a long as start * 2**32 + end.
_ANCHORS_SCHEMA = "anchor long, doc_id long, version int, span long, shared boolean"
_CHUNKS_SCHEMA = "anchor long, doc_id long, version int, starts array<long>, length long, has_copy boolean, text binary"
_MATCHES_SCHEMA = "doc_id long, version int, starts array<long>, start long, end long"

_HASH_BATCH_SIZE = 1 << 15
_EXCERPT_WINDOWS = 1 << 13
_COUNT_BATCH_BYTES = 8 << 20
_SPLIT_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class Sharding:
    """Sharding parameters. ``window`` and ``anchor`` are lengths measured in ``units``.

    A shard holds about ``shard_pieces`` chunks. An anchor with more than ``crowd`` chunks is treated
    as skewed and split. Only ``units`` and ``window`` affect the result.
    """

    units: type[Bytes] | type[Words]
    window: int
    anchor: int
    shard_pieces: int = 12_000
    crowd: int = 2_000

    def __post_init__(self):
        if not 1 <= self.anchor <= self.window:
            raise ValueError(
                "the anchor must be between one unit and a whole window long"
            )

    def finer(self) -> Iterator["Sharding"]:
        """Yield shardings with progressively longer anchors.

        The final pass only combines the duplicates left by the previous pass.
        """
        slack = self.window - self.anchor
        while slack:
            slack //= 12
            yield replace(self, anchor=self.window - slack)
        yield replace(self, anchor=self.window)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _anchor_runs(
    ngram_hashes: np.ndarray, ngrams_per_window: int, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and anchor of each run of same-anchor windows, also splitting at ``boundaries``."""
    min_hashes = _sliding_minimum(ngram_hashes, ngrams_per_window)
    is_start = np.concatenate([[True], min_hashes[1:] != min_hashes[:-1]])
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(min_hashes))]] = True
    # A run containing its anchor twice may repeat internally. Split it once so the anchor counts twice.
    recurrences = 1 + np.flatnonzero(
        (ngram_hashes[: len(min_hashes) - 1] == min_hashes[:-1]) & ~is_start[1:]
    )
    is_start[
        recurrences[
            arrays.run_offsets(np.searchsorted(np.flatnonzero(is_start), recurrences))[
                :-1
            ]
        ]
    ] = True
    starts = np.flatnonzero(is_start)
    return starts, min_hashes[starts]


def _split_spans(
    starts: np.ndarray, ends: np.ndarray, window: int, max_windows: int
) -> tuple[np.ndarray, ...]:
    """Split spans into overlapping parts of at most ``max_windows`` windows each.

    Returns the span index, start and end of each part.
    """
    part_counts = np.maximum(ends - starts - window + max_windows, 0) // max_windows
    span_idx = arrays.row_indices(part_counts)
    starts = starts[span_idx] + max_windows * arrays.concat_ranges(0, part_counts)
    return (
        span_idx,
        starts,
        np.minimum(starts + max_windows + window - 1, ends[span_idx]),
    )


def _find_chunks(texts: Bytes | Words, sharding: Sharding) -> tuple[np.ndarray, ...]:
    """Return the row, start, end and anchor of each chunk. Every window is in exactly one chunk."""
    window = sharding.window
    anchor_length = sharding.anchor
    total_units = texts.offsets[-1]
    ngrams_per_window = window - anchor_length + 1
    rolling_hash = RollingHash(_HASH_BATCH_SIZE + window)
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for batch_start in range(0, total_units - window + 1, _HASH_BATCH_SIZE):
        unit_hashes = texts.hashes(
            batch_start, min(batch_start + _HASH_BATCH_SIZE + window - 1, total_units)
        )
        ngram_hashes = rolling_hash(
            unit_hashes, np.s_[:-anchor_length], np.s_[anchor_length:]
        )
        run_starts, run_anchors = _anchor_runs(
            ngram_hashes, ngrams_per_window, texts.offsets - batch_start
        )
        starts.append(batch_start + run_starts)
        anchors.append(run_anchors)
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts, total_units)[1:], texts.offsets[rows + 1] - window + 1
    )
    # Periodic text has the same anchor throughout, so long runs are also split into short chunks.
    run_idx, starts, ends = _split_spans(
        starts, stops + window - 1, window, 2 * ngrams_per_window
    )
    return rows[run_idx], starts, ends, anchors[run_idx].view(np.int64)


def _emit_anchors(sharding: Sharding, batches: Batches) -> Batches:
    """Emit one row per chunk, marked ``shared`` if its anchor occurs more than once in the block."""
    for docs in arrays.blocks(batches, "text", _COUNT_BATCH_BYTES):
        texts = sharding.units(docs["text"])
        rows, starts, ends, anchors = _find_chunks(texts, sharding)
        order = np.argsort(anchors)
        duplicate_idx = np.flatnonzero(np.diff(anchors[order]) == 0)
        is_shared = np.zeros(len(anchors), bool)
        is_shared[order[duplicate_idx]] = is_shared[order[duplicate_idx + 1]] = True
        # Only one chunk per block needs the real anchor; salt the rest so they can go to any task.
        anchors[order[duplicate_idx + 1]] += duplicate_idx + 1
        spans = (starts - texts.offsets[rows]) << 32 | (ends - texts.offsets[rows])
        keys = {name: docs[name].take(rows) for name in ("doc_id", "version")}
        yield pa.record_batch(
            {"anchor": anchors, **keys, "span": spans, "shared": is_shared}
        )


def _merge_span_lists(span_lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Merge each row's spans into maximal intervals and return their row, start and end."""
    spans = np.asarray(span_lists.flatten())
    rows = arrays.row_indices(np.asarray(span_lists.value_lengths()))
    return arrays.merge_spans(rows, spans >> 32, spans & 0xFFFFFFFF)


def _split_into_chunks(sharding: Sharding, batches: Batches) -> Batches:
    """Split excerpts into chunks. Among identical chunks, only the first document's keep their text."""
    for excerpts in arrays.blocks(batches, "text", _SPLIT_BATCH_BYTES):
        texts = sharding.units(excerpts["text"])
        rows, starts, ends, anchors = _find_chunks(texts, sharding)
        chunks = texts.excerpts(starts, ends).dictionary_encode()
        codes = np.asarray(chunks.indices)
        columns = arrays.columns_to_numpy(
            excerpts, "doc_id", "version", "start", "has_copy"
        )
        doc_ids, versions, excerpt_starts, has_copy = (
            column[rows] for column in columns
        )
        order = np.lexsort((versions, doc_ids, codes))
        group_offsets = arrays.run_offsets(
            codes[order], doc_ids[order], versions[order]
        )
        first_idx = order[group_offsets[:-1]]
        first_doc_ids = doc_ids[order[arrays.run_offsets(codes[order])[:-1]]]
        is_later_doc = doc_ids[first_idx] > first_doc_ids[codes[first_idx]]
        positions = (excerpt_starts + starts - texts.offsets[rows])[order]
        yield pa.record_batch(
            {
                "anchor": anchors[first_idx],
                "doc_id": doc_ids[first_idx],
                "version": versions[first_idx],
                "starts": pa.ListArray.from_arrays(group_offsets, positions),
                "length": (ends - starts)[first_idx],
                "has_copy": np.bincount(codes, 1 + has_copy)[codes[first_idx]] > 1,
                "text": chunks.dictionary.take(
                    pa.array(codes[first_idx], mask=is_later_doc)
                ),
            }
        )


def _extract_excerpts(sharding: Sharding, batches: Batches) -> Batches:
    """Extract the text covered by each document's ``spans`` as excerpts of bounded length."""
    for docs in arrays.blocks(batches, "text", _COUNT_BATCH_BYTES):
        texts = sharding.units(docs["text"])
        rows, starts, ends = _merge_span_lists(docs["spans"])
        span_idx, starts, ends = _split_spans(
            starts, ends, sharding.window, _EXCERPT_WINDOWS
        )
        rows = rows[span_idx]
        excerpts = texts.excerpts(
            texts.offsets[rows] + starts, texts.offsets[rows] + ends
        )
        keys = {name: docs[name].take(rows) for name in ("doc_id", "version")}
        has_copy = np.zeros(len(rows), bool)
        yield pa.record_batch(
            {**keys, "start": starts, "has_copy": has_copy, "text": excerpts}
        )


def _search_shards(
    sharding: Sharding, search: ShardSearch, batches: Batches
) -> Batches:
    for shard in arrays.rebatch_by_key(batches, "anchor", sharding.shard_pieces):
        rows, starts, ends = search(shard)
        locations = {
            name: shard[name].take(rows) for name in ("doc_id", "version", "starts")
        }
        yield pa.record_batch({**locations, "start": starts, "end": ends})


def _merge_per_document(batches: Batches) -> Batches:
    for docs in batches:
        rows, starts, ends = _merge_span_lists(docs["spans"])
        bounds = [starts.astype(np.int32), ends.astype(np.int32)]
        spans = pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(docs) + 1)),
            pa.StructArray.from_arrays(bounds, ["start", "end"]),
        )
        yield docs.drop_columns("spans").append_column("spans", spans)


def _collect_spans_per_document(spans: DataFrame) -> DataFrame:
    # Each task has few spans per document, so partial aggregation before the shuffle would not help.
    spans = spans.select("doc_id", "version", "span").repartition("doc_id", "version")
    return spans.groupBy("doc_id", "version").agg(collect_list("span").alias("spans"))


def _chunks_with_shared_anchors(texts: DataFrame, sharding: Sharding) -> DataFrame:
    anchors = texts.mapInArrow(partial(_emit_anchors, sharding), _ANCHORS_SCHEMA)
    anchor_counts = anchors.withColumn(
        "blocks", count("*").over(Window.partitionBy("anchor"))
    )
    candidate_spans = materialize(
        _collect_spans_per_document(anchor_counts.filter("shared OR blocks > 1"))
    )
    return texts.join(candidate_spans, ["doc_id", "version"]).mapInArrow(
        lambda batches: _split_into_chunks(
            sharding, _extract_excerpts(sharding, batches)
        ),
        _CHUNKS_SCHEMA,
    )


def _split_skewed_anchors(chunks: DataFrame, sharding: Sharding) -> DataFrame:
    """Re-split chunks so that no anchor has too many, while covering the same windows."""
    chunks, unskewed_dfs = materialize(chunks), []
    for finer_sharding in sharding.finer():
        num_salts = ceil(count("*") / sharding.crowd).alias("salts")
        skewed_anchors, metrics = save_with_metrics(
            chunks.filter("text IS NOT NULL")
            .groupBy("anchor")
            .agg(num_salts)
            .filter("salts > 1"),
            anchors=count("*"),
        )
        if not metrics["anchors"]:
            break
        joined = chunks.join(
            broadcast_if_small(skewed_anchors, metrics["anchors"]), "anchor", "left"
        )
        is_skewed = expr("salts IS NOT NULL AND text IS NOT NULL")
        unskewed_dfs.append(joined.filter(~is_skewed).drop("salts"))
        excerpts = (
            joined.filter(is_skewed)
            .repartition("anchor", pmod(xxhash64("doc_id", "version"), col("salts")))
            .sortWithinPartitions("anchor")
            .select(
                "doc_id",
                "version",
                explode("starts").alias("start"),
                "has_copy",
                "text",
            )
        )
        chunks = materialize(
            excerpts.mapInArrow(
                partial(_split_into_chunks, finer_sharding), _CHUNKS_SCHEMA
            )
        )
    return reduce(DataFrame.unionByName, unskewed_dfs, chunks)


def _find_repeated_spans(
    docs: DataFrame, sharding: Sharding, search: ShardSearch
) -> DataFrame:
    texts = docs.select(*frames.document_key(docs), frames.text_bytes().alias("text"))
    chunks = _split_skewed_anchors(
        _chunks_with_shared_anchors(texts, sharding), sharding
    )
    matches = (
        chunks.filter("text IS NOT NULL")
        .drop("length")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_search_shards, sharding, search), _MATCHES_SCHEMA)
    )
    known_duplicates = chunks.filter("text IS NULL").selectExpr(
        "doc_id", "version", "starts", "0L", "length"
    )
    spans = (
        matches.union(known_duplicates)
        .withColumn("origin", explode("starts"))
        .withColumn("span", expr("shiftleft(origin + start, 32) + origin + end"))
    )
    schema = f"doc_id long, version int, spans {frames.SPANS_SCHEMA}"
    return _collect_spans_per_document(spans).mapInArrow(_merge_per_document, schema)


def with_repeated_spans(
    docs: DataFrame, sharding: Sharding, search: ShardSearch
) -> DataFrame:
    """Add a ``spans`` column with the merged, sorted unit ranges that ``search`` reports in any shard.

    ``search`` must treat an exact copy of an earlier document's chunk as a repeat, because such
    copies may have been combined before they reach a shard.
    """
    repeated_spans = frames.materialize_and_clean_up(
        docs.sparkSession, partial(_find_repeated_spans, docs, sharding, search)
    )
    spans = coalesce("spans", array().cast(frames.SPANS_SCHEMA))
    return frames.join_findings(docs, repeated_spans, "spans").withColumn(
        "spans", spans
    )
