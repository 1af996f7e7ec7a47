"""DataFrame utilities shared across operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, lit

from sitelens.plans.lineage import scratch_path, scratch_scope

SPANS_SCHEMA = "array<struct<start: int, end: int>>"

_MAX_ID = (1 << 63) - 1
_LOW_DISK_SETTINGS = {
    # Shuffle files are no longer needed once a step is materialized, even after executor loss.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}


@contextmanager
def _low_disk_settings(spark: SparkSession) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in _LOW_DISK_SETTINGS}
    try:
        for name, value in _LOW_DISK_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables and shuffle files."""
    path = scratch_path(spark, "result")
    with scratch_scope(spark), _low_disk_settings(spark):
        result = compute()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def document_key(docs: DataFrame) -> list[Column]:
    """Return the join key ``doc_id, version``, which lets findings be shuffled without the text.

    ``version`` distinguishes different texts with the same ID. Null IDs map to the maximum ID.
    """
    doc_id = coalesce(docs["doc_id"].cast("long"), lit(_MAX_ID))
    return [doc_id.alias("doc_id"), F.hash(docs["text"]).alias("version")]


def join_findings(docs: DataFrame, findings: DataFrame, name: str) -> DataFrame:
    """Left join column ``name`` from a materialized table with at most one row per document key."""
    docs = docs.drop(name)
    doc_id, version = document_key(docs)
    join_condition = (doc_id == findings["doc_id"]) & (version == findings["version"])
    return docs.join(findings, join_condition, "left").select(docs["*"], findings[name])


def text_bytes(name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(name).cast("binary"), lit(b""))


def total_span_length(spans_col: str) -> Column:
    """Return the total length of an array of disjoint spans."""
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
