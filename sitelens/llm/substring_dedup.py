"""Deduplicate word sequences that appear in an earlier document, using one FM-index per shard."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, size, when

from sitelens.llm import arrays, frames, repeats
from sitelens.llm.fm_index import FMIndex
from sitelens.llm.units import Words


def _search_shard(window: int, shard: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Index each distinct chunk under its lowest document id, then match all chunks against the index."""
    chunks = shard["text"].dictionary_encode()
    texts = Words(chunks.dictionary)
    chunk_ids = np.asarray(chunks.indices)
    symbols = np.asarray(texts.words.dictionary_encode().indices) + 1
    doc_ids = np.asarray(shard["doc_id"])
    min_doc_ids = np.full(len(chunks.dictionary), doc_ids.max())
    np.minimum.at(min_doc_ids, chunk_ids, doc_ids)
    index = FMIndex(symbols, texts.offsets, min_doc_ids)

    lengths = np.diff(texts.offsets)[chunk_ids]
    offsets = arrays.lengths_to_offsets(lengths)
    query_symbols = symbols[arrays.concat_ranges(texts.offsets[chunk_ids], lengths)]
    match_lengths = index.matching_statistics(query_symbols, offsets, doc_ids)
    match_positions = np.flatnonzero(match_lengths >= window)
    rows = np.searchsorted(offsets, match_positions, "right") - 1
    starts = match_positions - offsets[rows]
    return arrays.merge_spans(rows, starts, starts + match_lengths[match_positions])


def _remove_word_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 32) | (data - 9 < 5)
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    starts = [0, *(word_starts[span["end"]] for span in spans)]
    ends = [*(word_starts[span["start"]] for span in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(starts, ends))


def _deduplicate_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [text and _remove_word_spans(text, row_spans) for text, row_spans in rows],
        pa.binary(),
    )


def remove_repeated_words(
    docs: DataFrame, min_words: int = 13, **tuning: int
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words also found in a document with a lower id.

    ``docs`` has ``doc_id`` and ``text`` columns. Words are split on ASCII whitespace and compared
    without normalization. A sequence is retained in the first document that contains it. Every row
    is returned with these columns added, replacing any existing columns of the same name:

    - ``spans``: the maximal removed spans as zero-based ``start, end`` word offsets, end exclusive;
    - ``kept_text``: the text without those words and their trailing whitespace.

    Null text has no spans and stays null. Rows with the same id, such as duplicate rows, are not
    deduplicated against each other, and null ids sort last. Empty input produces no rows.
    ``tuning`` overrides fields of :class:`repeats.Sharding`.
    """
    sharding = repeats.Sharding(
        Words, min_words, **{"anchor": (min_words + 1) // 2, **tuning}
    )
    docs_with_spans = repeats.with_repeated_spans(
        docs, sharding, partial(_search_shard, min_words)
    )
    affected_text = when(size("spans") > 0, frames.text_bytes())
    # Mark the UDF nondeterministic so a downstream filter does not re-evaluate it in a second worker.
    deduplicated = arrow_udf(_deduplicate_text, "binary").asNondeterministic()(
        affected_text, "spans"
    )
    return docs_with_spans.withColumn(
        "kept_text", coalesce(deduplicated.cast("string"), "text")
    )
