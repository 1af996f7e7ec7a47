"""Compression-based language identification.

Each language's model is a sample of its text, used as a raw-content Zstandard dictionary. The
predicted language is the one whose dictionary gives the smallest compressed size.
"""

import string
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain
from typing import Any

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count_distinct,
    create_map,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
)

from sitelens.llm import frames
from sitelens.plans.lineage import IterationCheckpointer
from sitelens.plans.ordering import top_k_per_group

UNDETERMINED = "und"

_PREDICTION_ARROW_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "smallest": pa.list_(pa.int64())}
)
_NON_LETTERS = (string.punctuation + string.digits).encode()
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
# Compress long texts in chunks, or matches within the text would soon outweigh the dictionary.
_PART_BYTES = 1024
# Zstandard stores short inputs raw unless compression saves enough. This padding ensures it does.
_PADDING = bytes(64)
_COMPRESSION_LEVEL = 5
_MIN_EXCERPT_LENGTH = 128
_OVERSAMPLING_FACTOR = 4
_MIN_SAMPLES = 100
_LANGUAGES_PER_PASS = 1000


def _has_letter(text: Column) -> Column:
    return coalesce(text.rlike(r"\p{L}"), lit(False))


def _normalize(text: str) -> bytes:
    return (
        b" ".join(text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split())
        + b" "
    )


def _chunk_languages(
    by_language: Mapping[str, Any], chunk_size: int
) -> list[dict[str, Any]]:
    items = list(by_language.items())
    return [
        dict(items[offset : offset + chunk_size])
        for offset in range(0, len(items), chunk_size)
    ]


def _sample_dictionaries(
    labelled: DataFrame, counts: Mapping[str, int], n_docs: int, max_bytes: int
) -> dict[str, bytes]:
    """Build a dictionary for each language in ``counts``, which maps languages to distinct text counts."""
    count = try_element_at(create_map(*map(lit, chain(*counts.items()))), col("lang"))
    excerpt_length = (max_bytes / least(count, lit(n_docs)) + 1).cast("int")
    text_hash = xxhash64("text")
    start = 1 + pmod(text_hash, greatest(length("text") - excerpt_length + 1, lit(1)))
    excerpt = make_valid_utf8(substring("text", start.cast("int"), excerpt_length))
    # Shuffle only the lowest hashes, oversampling so random variation still leaves enough distinct texts.
    is_candidate = (
        text_hash / 2.0**64 + 0.5
        <= max(_OVERSAMPLING_FACTOR * n_docs, _MIN_SAMPLES) / count
    )
    excerpts = labelled.filter(is_candidate).select(
        "lang", text_hash.alias("draw"), excerpt.alias("text")
    )
    sample = top_k_per_group(excerpts.distinct(), ["lang"], ["draw", "text"], n_docs)
    excerpts_by_lang = {lang: [] for lang in counts}
    for lang, _, text in sorted(sample.select("lang", "position", "text").collect()):
        excerpts_by_lang[lang].append(_normalize(text))
    return {
        lang: b"".join(texts)[:max_bytes] for lang, texts in excerpts_by_lang.items()
    }


def train_dictionaries(
    docs: DataFrame,
    sample_docs: int = 2000,
    dictionary_bytes: int = 256 << 10,
    model_bytes: int = 32 << 20,
    max_languages: int = _LANGUAGES_PER_PASS,
) -> dict[str, bytes]:
    """Train one dictionary per non-null ``lang``, most frequent first, on rows with a letter in ``text``.

    Up to ``sample_docs`` distinct texts per language are sampled by hash, in passes of at most
    ``max_languages`` languages. Each contributes an equal-length excerpt, so no single passage can
    determine a prediction. Dictionaries are capped at ``dictionary_bytes``, or less if a full pass would
    exceed ``model_bytes``, which therefore limits how much is collected and broadcast at a time.
    """
    labelled = docs.filter(col("lang").isNotNull() & _has_letter(col("text")))
    language_stats = labelled.groupBy("lang").agg(
        F.count("*").alias("rows"), count_distinct(xxhash64("text")).alias("texts")
    )
    counts = {
        row.lang: row.texts
        for row in sorted(language_stats.collect(), key=lambda r: (-r.rows, r.lang))
    }
    if not counts:
        return {}
    max_bytes = min(dictionary_bytes, model_bytes // min(len(counts), max_languages))
    n_docs = min(sample_docs, max_bytes // _MIN_EXCERPT_LENGTH + 1)
    dictionaries = {}
    for chunk in _chunk_languages(counts, max_languages):
        dictionaries |= _sample_dictionaries(labelled, chunk, n_docs, max_bytes)
    return dictionaries


def _create_compressor(
    dictionary: bytes, max_dict_size: int
) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_PART_BYTES,
        dict_size=max_dict_size,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary.rjust(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=parameters)


class Classifier:
    """Classify text by compressed size. A single language is scored against a no-dictionary baseline."""

    def __init__(self, dictionaries: Mapping[str, bytes], max_dict_size: int):
        self._compressors = {
            lang: _create_compressor(text, max_dict_size)
            for lang, text in dictionaries.items()
        }
        self._plain = _create_compressor(b"", max_dict_size)

    def __call__(
        self, text: str | None, leader: str = UNDETERMINED, smallest: Sequence[int] = ()
    ) -> tuple[str, float, list[int]]:
        """Return the best language, its relative margin over the runner-up, and both compressed sizes.

        ``leader`` and ``smallest`` are the best language and the two smallest sizes from previous passes.
        """
        if text is None or not self._compressors:
            return UNDETERMINED, 0.0, []
        data = b" " + _normalize(text)
        chunks = [
            data[offset : offset + _PART_BYTES] + _PADDING
            for offset in range(0, len(data), _PART_BYTES)
        ]

        def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
            return sum(map(len, map(compressor.compress, chunks)))

        sizes = {
            lang: compressed_size(compressor)
            for lang, compressor in self._compressors.items()
        }
        best_lang = min(sizes, key=sizes.get)
        if not smallest or sizes[best_lang] < smallest[0]:
            leader = best_lang
        smallest = sorted([*smallest, *sizes.values()])[:2]
        runner_up_size = (
            smallest[1] if len(smallest) > 1 else compressed_size(self._plain)
        )
        return leader, max(0.0, 1 - smallest[0] / runner_up_size), smallest


def _update_predictions(
    docs: DataFrame, pred_col: str, dictionaries: dict[str, bytes], max_dict_size: int
) -> DataFrame:
    """Score each text against additional dictionaries and update the prediction in ``pred_col``."""
    model = docs.sparkSession.sparkContext.broadcast(dictionaries)

    @arrow_udf("lang_pred string, score double, smallest array<long>")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = Classifier(model.value, max_dict_size)
        for batch in batches:
            yield pa.array(
                [classifier(**row.as_py()) for row in batch], _PREDICTION_ARROW_TYPE
            )

    text = col("text")
    prev_prediction = col(pred_col)
    arguments = struct(
        when(_has_letter(text), make_valid_utf8(text)).alias("text"),
        prev_prediction.lang_pred.alias("leader"),
        prev_prediction.smallest.alias("smallest"),
    )
    return docs.withColumn(pred_col, classify(arguments))


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.01,
    max_languages: int = _LANGUAGES_PER_PASS,
) -> DataFrame:
    """Predict each row's language from its full ``text``, adding or overwriting these columns.

    - ``lang_pred``: the language with the smallest compressed size, with ties broken by dictionary order;
    - ``score``: the margin from 0 to 1, as the size reduction relative to the runner-up;
    - ``rejected``: whether the margin is below ``min_margin``, e.g. for noise or an unseen script.

    Texts that are null or contain no letters are rejected as ``und`` with score 0, as are all texts if
    ``dictionaries`` is empty. Rows are classified independently, without a shuffle, in one pass per
    ``max_languages`` dictionaries. The number of passes does not change the result.
    """
    pred_col = frames.unique_column_name(docs, "prediction")
    max_dict_size = max(map(len, dictionaries.values()), default=0)
    prediction = col(pred_col)
    empty_sizes = array().cast("array<long>")
    docs = docs.withColumn(
        pred_col,
        struct(lit(UNDETERMINED).alias("lang_pred"), empty_sizes.alias("smallest")),
    )
    *initial_chunks, last_chunk = _chunk_languages(dictionaries, max_languages) or [{}]
    if initial_chunks:
        checkpointer = IterationCheckpointer(docs.sparkSession, "languages")
        for chunk in initial_chunks:
            docs = checkpointer.store(
                _update_predictions(docs, pred_col, chunk, max_dict_size)
            )
    return (
        _update_predictions(docs, pred_col, last_chunk, max_dict_size)
        .withColumns({"lang_pred": prediction.lang_pred, "score": prediction.score})
        .withColumn(
            "rejected",
            (prediction.score < min_margin) | (prediction.lang_pred == UNDETERMINED),
        )
        .drop(pred_col)
    )
