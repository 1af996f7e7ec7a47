"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the
full output of the previous stage. All stages except the last preserve their input columns.

Usage: ``spark-submit corpus_pipeline.py <data folder> <new output folder>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from sitelens.llm import (
    decontamination,
    language_id,
    minhash_dedup,
    mixing,
    suffix_dedup,
)
from sitelens.llm.queries import MIX, read
from sitelens.llm.units import WORD_PATTERN
from sitelens.plans.lineage import IterationCheckpointer
from sitelens.session import session_builder


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, text, row``, nesting the non-text columns so operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))


def _unwrap_rows(wrapped_df: DataFrame, original_df: DataFrame) -> DataFrame:
    columns = [
        col("text") if name == "text" else col("row")[name]
        for name in original_df.columns
    ]
    return wrapped_df.select(columns).toDF(*original_df.columns)


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the ``lang`` labels and drop documents whose language is not confidently identified.

    Null texts and texts without letters are dropped. If no document has a ``lang``, the result is empty.
    """
    classified_df = language_id.identify_languages(
        _wrap_rows(docs), language_id.train_dictionaries(docs)
    )
    return _unwrap_rows(classified_df.filter("NOT rejected"), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each group. Null texts are kept."""
    return minhash_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated 200-byte substrings and drop documents left with no words as a result.

    Documents without such a substring, including null and empty ones, are unchanged.
    """
    deduped_df = suffix_dedup.remove_repeated_bytes(_wrap_rows(docs)).withColumn(
        "text", col("kept_text")
    )
    return _update_char_count(
        _unwrap_rows(
            deduped_df.filter((size("spans") == 0) | col("text").rlike(WORD_PATTERN)),
            docs,
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Null texts are kept."""
    flagged_df = decontamination.find_contamination(
        _wrap_rows(docs), read(spark, sf_dir, "benchmark")
    )
    return _unwrap_rows(flagged_df.filter("NOT contaminated"), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and truncate the sources according to ``MIX``, adding ``n_words`` and ``epoch``."""
    return _update_char_count(mixing.mix(docs, MIX))


STAGES = [
    ("language_id", keep_identified_languages),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark, "corpus")
    for _, stage in STAGES:
        docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the mix as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    run(session_builder("corpus pipeline").getOrCreate(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
