"""Queries that run a streaming job over all available input, then read its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from sitelens.jobs.databases import extract_requests
from sitelens.jobs.request_handling import TOPIC
from sitelens.operators import messages
from sitelens.plans.lineage import scratch_path
from sitelens.sources.database import embedded_database
from sitelens.sources.store import BatchStore
from sitelens.sources.tables import read_table, stream_table
from sitelens.streaming import monitors, pages, requests, sessions, topic
from sitelens.streaming.catalog import STREAMS


def _create_store(spark: SparkSession) -> BatchStore:
    return BatchStore(spark, scratch_path(spark, "stream"))


def _run_available_now(spark: SparkSession, data_dir: str, job: str) -> BatchStore:
    store = _create_store(spark)
    STREAMS[job].start(data_dir, store).awaitTermination()
    return store


def request_logging_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per day and country in the request stream's three sinks."""
    return requests.read_ingest_totals(_run_available_now(spark, data_dir, "ingest"))


def request_database_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests and their failures into SQL tables and read them back.

    Uses an embedded database, which requires a local master. ``sitelens ingest`` accepts any JDBC URL.
    """
    log = stream_table(spark, data_dir, "request_log")
    objects = read_table(spark, data_dir, "bucket_objects")
    database = embedded_database(spark)
    requests.ingest_requests(
        log, objects, _create_store(spark), database=database
    ).awaitTermination()
    return extract_requests(spark, database)


def object_lookup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each GET request with the size in bytes of its stored response content."""
    responses = _run_available_now(spark, data_dir, "lookup").read(requests.RESPONSES)
    content_size = octet_length("content").cast("bigint")
    return responses.withColumn("content_bytes", content_size).drop("content")


def country_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the country of each request that lacks one, using a saved and reloaded model."""
    return _run_available_now(spark, data_dir, "score").read(requests.COUNTRY_SCORES)


def forbidden_log_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text log of the denial topic, with each line timestamped by its publish time."""
    store = _create_store(spark)
    deliveries = stream_table(spark, data_dir, "forbidden_messages")
    topic.append_log(deliveries, store, col("publish_time")).awaitTermination()
    return store.read(topic.LOG).toDF("line")


def forbidden_request_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish denied requests, log them from a separate subscriber and return the parsed text log."""
    producer_store = _run_available_now(spark, data_dir, "publish")
    subscriber_store = _create_store(spark)
    topic.append_log(
        topic.subscribe(spark, producer_store.pattern(TOPIC)), subscriber_store
    ).awaitTermination()
    return messages.parse_log_lines(subscriber_store.read(topic.LOG))


def forbidden_message_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denial topic as a typed table, with redeliveries deduplicated."""
    return _run_available_now(spark, data_dir, "messages").read(topic.MESSAGES)


def bad_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that cannot be decoded, with the failure reason and delivery count."""
    return topic.read_quarantined_messages(
        _run_available_now(spark, data_dir, "quarantine")
    )


def forbidden_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count denials per country and event-time hour, handling redeliveries and late messages."""
    return _run_available_now(spark, data_dir, "denials").read(topic.HOURLY_COUNTS)


def forbidden_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages matching each denied request; zero means its message was lost."""
    return _run_available_now(spark, data_dir, "deliveries").read(topic.DELIVERY_CHECKS)


def storage_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the storage error rate per zone over sliding windows, excluding late requests."""
    return _run_available_now(spark, data_dir, "errors").read(monitors.ERROR_WINDOWS)


def repeat_offender_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per client IP and day with five or more denials."""
    return _run_available_now(spark, data_dir, "offenders").read(monitors.ALERTS)


def heavy_hitters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent client IPs and paths using bounded-size sketches."""
    return monitors.read_heavy_hitters(_run_available_now(spark, data_dir, "hitters"))


def visitor_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests by client IP, ending a session after more than 30 minutes of inactivity."""
    return sessions.read_sessions(_run_available_now(spark, data_dir, "sessions"))


def corpus_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of links and bigrams over the pages ingested so far."""
    store = _create_store(spark)
    page_stream = stream_table(spark, data_dir, "web_pages", spread=True)
    pages.count_corpus(page_stream, store).awaitTermination()
    return store.read(pages.CORPUS_COUNTS)


def link_graph_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page degrees and unresolved link counts from an incrementally built link graph."""
    return pages.read_graph_status(_run_available_now(spark, data_dir, "graph"))
