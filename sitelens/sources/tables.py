"""Batch and streaming readers for the input tables, using explicit schemas."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from sitelens.sources import filesystem

SCHEMAS = {
    "web_pages": "name string, html string",
    "bucket_objects": "name string, content binary",
    "documents": "doc_id bigint, text string, lang string",
    "request_log": (
        "request_id bigint, ts timestamp, method string, path string, query string, "
        "x_country string, x_gender string, x_age string, x_income string, client_ip string, "
        "zone_path string, storage_error boolean, logged_at timestamp"
    ),
    "forbidden_messages": "message_id bigint, publish_time timestamp, payload binary",
    "site_clients": (
        "client_id bigint, gender string, age bigint, income_range_id bigint, ip_id bigint"
    ),
    "ips": "ip_id bigint, client_ip string, country string",
    "client_requests": "request_id bigint, client_id bigint",
    "income_ranges": "income_range_id bigint, min_income bigint, max_income bigint",
}

_SMALL_BYTES_PER_CORE = 32 << 20


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def _repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    is_small = filesystem.total_bytes(spark, path) < num_cores * _SMALL_BYTES_PER_CORE
    return df.repartition(num_cores) if is_small else df


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read an input table from ``data_dir``.

    Set ``spread`` when rows are expensive to process. It repartitions a table that is too small to
    give every core its own input split; larger tables are not shuffled.
    """
    path = table_path(data_dir, table_name)
    df = spark.read.schema(SCHEMAS[table_name]).parquet(path)
    return _repartition_if_small(df, path) if spread else df


def stream_files(
    spark: SparkSession, path: str, schema: str, max_bytes_per_trigger: int = 256 << 30
) -> DataFrame:
    """Stream Parquet files as they arrive, processing any backlog in bounded micro-batches.

    ``path`` is an existing file or directory, or a glob that need not match anything yet.
    """
    if filesystem.is_file(spark, path):
        # The streaming file source rejects a single file path, but accepts a glob that matches it.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, f"{{{name}}}")
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        # By default, Spark skips files more than a week older than the newest one.
        .option("maxFileAge", "36500d")
        .parquet(path)
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read an input table as a stream. See :func:`read_table` for the parameters."""
    path = table_path(data_dir, table_name)
    df = stream_files(spark, path, SCHEMAS[table_name])
    return _repartition_if_small(df, path) if spread else df
