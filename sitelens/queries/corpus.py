"""Queries on the links, words and bigrams in all ``.html`` pages and in plain-text documents."""

from pyspark.sql import DataFrame, SparkSession

from sitelens.operators import corpus, links, sketches
from sitelens.sources.tables import read_table


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.select_pages(read_table(spark, data_dir, "web_pages", spread=True))


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.split_lines(_read_pages(spark, data_dir))


def link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw link value."""
    return corpus.link_counts(_read_lines(spark, data_dir))


def top_incoming_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five targets with the most incoming links."""
    return corpus.top_incoming_links(_read_lines(spark, data_dir))


def top_linking_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five pages with the most outgoing links."""
    return corpus.top_linking_pages(_read_lines(spark, data_dir))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's total count and document frequency."""
    return corpus.word_counts(_read_pages(spark, data_dir))


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each bigram."""
    return corpus.bigram_counts(_read_lines(spark, data_dir))


def top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent bigrams across all pages."""
    return corpus.top_bigrams(_read_lines(spark, data_dir))


def document_top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent bigrams per language in the plain-text documents."""
    documents = read_table(spark, data_dir, "documents", spread=True).fillna(
        {"lang": ""}
    )
    return corpus.top_bigrams(corpus.split_lines(documents, "text"), "lang")


def frequent_bigrams_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find bigrams that account for at least 0.1% of all occurrences."""
    return sketches.estimate_frequent_bigrams(_read_lines(spark, data_dir))


def corpus_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct links, words and bigrams."""
    return sketches.estimate_corpus_cardinality(_read_lines(spark, data_dir))
