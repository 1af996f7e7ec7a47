"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton."""

from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    size,
)

from sitelens.llm import arrays, frames
from sitelens.llm.units import RollingHash, Words
from sitelens.plans.lineage import materialize
from sitelens.plans.ordering import with_exclusive_prefix_sum

_HITS_SCHEMA = f"struct<n_words: long, words: {frames.SPANS_SCHEMA}, spans: {frames.SPANS_SCHEMA}, items: array<string>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_HITS_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "words": _SPANS_ARROW_TYPE,
        "spans": _SPANS_ARROW_TYPE,
        "items": pa.list_(pa.string()),
    }
)
# Lowercases A-Z and replaces non-alphanumeric ASCII with spaces, preserving byte offsets.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_SCAN_BATCH_BYTES = 2 << 20
_SCAN_BATCH_WORDS = 1 << 16


def _normalize_texts(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    data, offsets = arrays.unpack(texts, np.uint8)
    return arrays.pack(
        np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8), offsets
    )


def _hashes_to_letters(hashes: np.ndarray) -> str:
    """Map each word hash to one of 64 letters. Transition lookup is linear, so more would be slow."""
    return ((hashes >> 58).astype(np.uint8) + ord("0")).tobytes().decode("ascii")


class _Matcher:
    """Finds word n-grams of benchmark items (``item_id, text``) in a single pass over a text.

    An automaton of all n-grams would need many states per byte. This one needs at most one per word:
    it encodes each word as one letter, and indexes each item as consecutive chunks of half a window,
    or whole if it is shorter than a window. Every n-gram contains a chunk, so each chunk match is
    expanded to the surrounding n-grams, which are then verified against the items by exact comparison.
    """

    def __init__(self, items: pa.Table, window: int):
        self._window = window
        self._half = (window + 1) // 2
        self._items = Words(_normalize_texts(items["text"]))
        self._item_ids = items["item_id"].combine_chunks()
        hashes = self._items.hashes(0, self._items.offsets[-1])

        letters, (_, starts, ends) = _hashes_to_letters(hashes), self._ranges(
            self._half, self._half
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for start, end in zip(starts, ends):
            self._automaton.add_word(letters[start:end])
        self._automaton.make_automaton()

        # Sort by hash to group duplicates, then build an inverted index from distinct n-grams to items.
        item_indices, starts, ends = self._ranges(window, 1)
        ngram_hashes = RollingHash(len(hashes))(hashes, starts, ends)
        order = np.argsort(ngram_hashes)
        self._owners = item_indices[order].astype(np.int32)
        self._owner_offsets = arrays.run_offsets(ngram_hashes[order]).astype(np.int32)
        unique_indices = order[self._owner_offsets[:-1]]
        self._keys = ngram_hashes[unique_indices]
        self._places = np.stack(
            [starts[unique_indices], ends[unique_indices]], dtype=np.int32
        )

    def _ranges(self, length: int, stride: int) -> tuple[np.ndarray, ...]:
        """Return item index, start and end of ``length``-word spans at ``stride``. Short items stay whole."""
        word_counts = np.diff(self._items.offsets)
        is_short = word_counts < self._window
        span_counts = np.where(
            is_short, word_counts > 0, (word_counts - length) // stride + 1
        )
        item_indices = arrays.row_indices(span_counts)
        starts = self._items.offsets[item_indices] + stride * arrays.concat_ranges(
            0, span_counts
        )
        return (
            item_indices,
            starts,
            starts + np.where(is_short, word_counts, length)[item_indices],
        )

    def _candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the start and end of each automaton match and each n-gram containing a matched chunk."""
        last_indices, lengths = np.fromiter(
            self._automaton.iter(_hashes_to_letters(hashes)), (np.int64, 2)
        ).T
        ends = last_indices + 1
        lookbacks = np.arange(self._half, self._window + 1)
        ngram_starts = np.unique(
            np.subtract.outer(ends[lengths == self._half], lookbacks)
        )
        ngram_starts = ngram_starts[
            (ngram_starts >= 0) & (ngram_starts + self._window <= len(hashes))
        ]
        return np.block(
            [[ends - lengths, ngram_starts], [ends, ngram_starts + self._window]]
        )

    def find(self, texts: Words) -> np.ndarray:
        """Return the start and end word offsets and the n-gram id of each match, sorted by start."""
        matches = [np.empty((3, 0), np.int64)]
        total_words = texts.offsets[-1] if len(self._keys) else 0
        rolling_hash = RollingHash(_SCAN_BATCH_WORDS + self._window)
        for batch_start in range(0, total_words, _SCAN_BATCH_WORDS):
            hashes = texts.hashes(
                batch_start,
                min(batch_start + _SCAN_BATCH_WORDS + self._window, total_words),
            )
            candidate_spans = self._candidates(hashes)
            ngram_hashes = rolling_hash(hashes, *candidate_spans)
            ngram_ids = np.searchsorted(self._keys, ngram_hashes)
            is_indexed = self._keys.take(ngram_ids, mode="clip") == ngram_hashes
            (starts, ends), ngram_ids = (
                batch_start + candidate_spans[:, is_indexed],
                ngram_ids[is_indexed],
            )
            is_exact_match = pc.equal(
                texts.excerpts(starts, ends),
                self._items.excerpts(*self._places[:, ngram_ids]),
            )
            is_within_doc = (
                ends <= texts.offsets[np.searchsorted(texts.offsets, starts, "right")]
            )
            matches.append(
                np.stack([starts, ends, ngram_ids])[
                    :, np.asarray(is_exact_match) & is_within_doc
                ]
            )
        matches = np.hstack(matches)
        return matches[:, np.argsort(matches[0])]

    def item_ids(self, ngram_ids: np.ndarray) -> set[str]:
        """Return the ids of the items that contain any of the given n-grams."""
        ngram_ids = np.unique(ngram_ids)
        starts = self._owner_offsets[ngram_ids]
        ends = self._owner_offsets[ngram_ids + 1]
        item_indices = np.unique(
            self._owners[arrays.concat_ranges(starts, ends - starts)]
        )
        return set(self._item_ids.take(item_indices).to_pylist()) - {None}


def _character_spans(
    normalized_text: bytes, starts: np.ndarray, ends: np.ndarray
) -> list[tuple[int, int]]:
    """Convert word spans to character spans in the original text."""
    data = np.frombuffer(normalized_text, np.uint8)
    word_boundaries = np.flatnonzero(np.diff(data != 32, prepend=False, append=False))
    byte_spans = np.stack(
        [word_boundaries[2 * starts], word_boundaries[2 * ends - 1]], axis=1
    )
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    return list(
        map(tuple, byte_spans - np.searchsorted(continuation_bytes, byte_spans))
    )


def _scan(matcher: _Matcher, docs: pa.RecordBatch) -> Iterator[tuple]:
    """Yield a ``_HITS_SCHEMA`` row per ``text``, merged with the hits from ``earlier`` benchmark shards."""
    normalized_texts = _normalize_texts(docs["text"])
    texts = Words(normalized_texts)
    matches = matcher.find(texts)
    match_offsets = np.searchsorted(matches[0], texts.offsets).tolist()
    word_counts = np.diff(texts.offsets).tolist()
    for row, previous_hits in enumerate(docs["earlier"].to_pylist()):
        if match_offsets[row] == match_offsets[row + 1] and not previous_hits:
            yield word_counts[row], [], [], []
            continue
        doc_matches = matches[:, match_offsets[row] : match_offsets[row + 1]]
        word_spans = doc_matches[:2].T - texts.offsets[row]
        item_ids = matcher.item_ids(doc_matches[2])
        if previous_hits:
            word_spans = np.vstack(
                [
                    word_spans,
                    [(span["start"], span["end"]) for span in previous_hits["words"]],
                ]
            )
            item_ids.update(previous_hits["items"])
        _, starts, ends = arrays.merge_spans(
            np.zeros(len(word_spans), int), *word_spans.T
        )
        char_spans = _character_spans(normalized_texts[row].as_py(), starts, ends)
        yield word_counts[row], list(zip(starts, ends)), char_spans, sorted(item_ids)


def _find_hits(matcher: Broadcast, previous_hits: Column) -> Column:
    @arrow_udf(_HITS_SCHEMA)
    def scan(texts: pa.Array, previous_hits_array: pa.Array) -> pa.Array:
        batches = arrays.blocks(
            [pa.record_batch({"text": texts, "earlier": previous_hits_array})],
            "text",
            _SCAN_BATCH_BYTES,
        )
        return pa.array(
            [hits for docs in batches for hits in _scan(matcher.value, docs)],
            _HITS_ARROW_TYPE,
        )

    return scan(frames.text_bytes(), previous_hits)


def _split_benchmark_items(items: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Split the items into shards of about ``shard_bytes``. Nearly all benchmarks fit in one."""
    item_bytes = F.length("text") + coalesce(octet_length("item_id"), lit(0))
    items = items.filter(F.length("text") > 0).withColumn("size", item_bytes)
    total_bytes = items.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= shard_bytes:
        return [items]
    items_with_offsets = materialize(
        with_exclusive_prefix_sum(
            items.distinct(), ["item_id", "text"], "size", "before"
        )
    )
    return [
        items_with_offsets.filter(f"before DIV {shard_bytes} = {shard}")
        for shard in range(total_bytes // shard_bytes + 1)
    ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 13,
    words_per_hit: int = 20,
    automaton_bytes: int = 16 << 20,
) -> DataFrame:
    """Flag the words in ``docs`` (``doc_id, text``) that overlap with a benchmark item.

    ``benchmark`` has ``item_id`` and the text columns ``fields``, such as a question and an answer.
    Texts are tokenized into words of digits, letters and non-ASCII characters, with A-Z lowercased.
    Each n-gram of ``window`` words in a field is a pattern, as is a whole field with fewer words.
    The following columns are added, replacing any with the same name:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match;
    - ``spans``: runs of matched words, as ``start, end`` character offsets in the original text;
    - ``items``: the ids of the matched items, as sorted strings;
    - ``contaminated``: true if there are hits and at least one in ``words_per_hit`` words matches.

    Null text has no words. Items with a null id still match but are not listed, and rows sharing an
    ``item_id`` form one item. Duplicate documents get identical results. Either table may be empty.

    An automaton uses about ten times the memory of its text, so a benchmark larger than
    ``automaton_bytes`` is split into shards, with one corpus scan each. The result is the same.
    """
    sc = docs.sparkSession.sparkContext
    hits_column = frames.unique_column_name(docs, "hits")
    texts = explode(array(*map(frames.text_bytes, fields))).alias("text")
    shards = _split_benchmark_items(
        benchmark.select(col("item_id").cast("string"), texts), automaton_bytes
    )
    hits = col(hits_column)
    scanned_docs = docs.withColumn(hits_column, lit(None).cast(_HITS_SCHEMA))
    for shard_number, shard in enumerate(shards, 1):
        matcher = sc.broadcast(
            _Matcher(shard.select("item_id", "text").toArrow(), window)
        )
        scanned_docs = scanned_docs.withColumn(hits_column, _find_hits(matcher, hits))
        if shard_number < len(shards):
            doc_hits = scanned_docs.select(
                *frames.document_key(scanned_docs), hits
            ).filter(size(hits.words) > 0)
            scanned_docs = frames.join_findings(
                docs, materialize(doc_hits.distinct()), hits_column
            )
            matcher.destroy()
    n_hit = col("n_hit")
    return (
        scanned_docs.withColumns(
            {
                "n_words": hits.n_words,
                "n_hit": frames.total_span_length(f"{hits_column}.words"),
            }
        )
        .withColumns({"spans": hits.spans, "items": hits["items"]})
        .withColumn(
            "contaminated", (n_hit > 0) & (words_per_hit * n_hit >= hits.n_words)
        )
        .drop(hits_column)
    )
