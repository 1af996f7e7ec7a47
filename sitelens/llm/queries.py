"""Queries that run each operator with production settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    nvl,
    regexp_extract_all,
    sha1,
    sha2,
    size,
)

from sitelens.llm import (
    decontamination,
    embedding_dedup,
    frames,
    language_id,
    minhash_dedup,
    mixing,
    substring_dedup,
    suffix_dedup,
    warc,
)
from sitelens.llm.units import WORD_PATTERN
from sitelens.plans.lineage import scratch_path
from sitelens.sources.tables import table_path

MIX = mixing.MixConfig(mixing.round_robin_weights(5, 2, 1), volume=1.5, max_epochs=2)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a table in the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences seen in an earlier document and summarize the result per document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = substring_dedup.remove_repeated_words(docs).withColumns(
        {"words": regexp_extract_all(nvl("kept_text", lit("")), lit(WORD_PATTERN), 0)}
    )
    return deduplicated.select(
        "doc_id",
        (size("words") + frames.total_span_length("spans")).alias("n_words"),
        frames.total_span_length("spans").alias("n_removed"),
        sha2(array_join("words", " "), 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once and summarize the result per document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeated_bytes(docs).select(
        "doc_id",
        length(frames.text_bytes()).cast("long").alias("n_bytes"),
        frames.total_span_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of them and marking the rest ``held_out``."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    dictionaries = language_id.train_dictionaries(docs.filter("NOT held_out"))
    predictions = language_id.identify_languages(docs, dictionaries)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive with deduplicated payloads, then read them back."""
    archive_dir = scratch_path(spark, "archive")
    index = warc.write_archive(read(spark, data_dir, "pages"), archive_dir)
    return warc.read_pages(index, archive_dir).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links at cosine similarity >= 0.95 and its connected component."""
    return embedding_dedup.near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under the ``MIX`` config."""
    return mixing.allocate(read(spark, data_dir, "documents"), MIX)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark contamination by matched words and benchmark items."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.find_contamination(
        docs, read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, at similarity >= 0.8 over five-word shingles."""
    return minhash_dedup.near_duplicate_classes(read(spark, data_dir, "documents"))
