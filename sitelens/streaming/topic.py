"""Producer and consumers for the denied-requests topic.

Consumers accept any stream of ``message_id, publish_time, payload`` rows.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from sitelens.functions import times
from sitelens.jobs.request_handling import TOPIC
from sitelens.operators import handlers, messages
from sitelens.plans.lineage import materialize, save_with_metrics
from sitelens.sources.merges import (
    MESSAGE_DEDUP_STATE,
    REQUEST_DEDUP_STATE,
    merge_with_existing,
)
from sitelens.sources.store import Batch, BatchStore, Table
from sitelens.sources.tables import stream_files
from sitelens.streaming.runner import start_batch_sink

LOG = Table("log", "value string", format="text")
ACCEPTED = Table("accepted", TOPIC.schema)
QUARANTINE = Table("quarantine", f"{TOPIC.schema}, reason string")
MESSAGES = Table(
    "messages",
    "message_id bigint, publish_time timestamp, country string, path string, method string, "
    "event_time timestamp",
)
HOURLY_COUNTS = Table(
    "hourly_counts",
    "hour_start timestamp, country string, messages bigint, late bigint",
    key=("hour_start", "country"),
    clock="unix_micros(hour_start)",
)
# Denial events from either the request log or the topic.
MATCH_EVENTS = Table(
    "sightings",
    "is_request boolean, id bigint, country string, target string, time timestamp",
    clock="unix_micros(time)",
)
MATCH_EVENT_DEDUP_STATE = Table(
    "receipts",
    "is_request boolean, id bigint, arrival timestamp",
    clock="unix_micros(arrival)",
)
DELIVERY_CHECKS = Table(
    "delivery_checks",
    "request_id bigint, country string, target string, messages bigint, first_message_id bigint",
    key=("request_id",),
)


def publish_events(
    log: DataFrame,
    store: BatchStore,
    profile: handlers.HandlerProfile = handlers.BASIC_PROFILE,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish one message per denied request to the store's ``TOPIC``."""

    def write_batch(df: DataFrame, batch: Batch) -> None:
        batch.write(
            TOPIC, messages.to_deliveries(handlers.build_forbidden_events(df, profile))
        )

    denied_requests = log.filter(profile.is_denied()).select(
        *REQUEST_DEDUP_STATE.columns, *handlers.DENIAL_COLUMNS
    )
    return start_batch_sink(
        denied_requests, store, write_batch, interval, REQUEST_DEDUP_STATE
    )


def subscribe(spark: SparkSession, topic: str) -> DataFrame:
    """Read a topic as a stream from Parquet delivery files or a store's ``pattern(TOPIC)``."""
    return stream_files(spark, topic, TOPIC.schema)


def _quarantine_invalid(
    deliveries: DataFrame, batch: Batch, *decoded_cols: str
) -> DataFrame:
    """Quarantine undecodable deliveries and return the valid ones with ``decoded_cols`` added."""
    events = messages.decode_events(deliveries).select(
        *QUARANTINE.columns, *decoded_cols
    )
    valid_df, invalid_df = messages.split_invalid_messages(materialize(events))
    batch.write(QUARANTINE, invalid_df)
    return valid_df


def append_log(
    deliveries: DataFrame,
    store: BatchStore,
    log_time: Column | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a line per delivery to the text ``LOG``, routing undecodable ones to ``QUARANTINE``.

    Redeliveries are logged again. Lines are timestamped with ``log_time`` (default: processing time).
    """
    log_time = current_timestamp() if log_time is None else log_time

    def write_batch(df: DataFrame, batch: Batch) -> None:
        batch.write(
            LOG,
            messages.format_log_lines(
                _quarantine_invalid(df, batch, "literal"), log_time
            ),
        )

    return start_batch_sink(deliveries, store, write_batch, interval)


def quarantine_bad_messages(
    deliveries: DataFrame, store: BatchStore, interval: str | None = None
) -> StreamingQuery:
    """Route each delivery, unchanged, to either ``ACCEPTED`` or ``QUARANTINE``."""

    def write_batch(df: DataFrame, batch: Batch) -> None:
        batch.write(ACCEPTED, _quarantine_invalid(df, batch))

    return start_batch_sink(deliveries, store, write_batch, interval)


def read_quarantined_messages(store: BatchStore) -> DataFrame:
    """Return the distinct quarantined messages with their ``deliveries`` count."""
    return (
        store.read(QUARANTINE)
        .groupBy(QUARANTINE.columns)
        .agg(count("*").alias("deliveries"))
    )


def tabulate_messages(
    deliveries: DataFrame, store: BatchStore, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate messages, decode them into typed columns and append valid ones to ``MESSAGES``."""

    def write_batch(df: DataFrame, batch: Batch) -> None:
        valid_df, _ = messages.split_invalid_messages(
            messages.decode_events(df.distinct())
        )
        batch.write(MESSAGES, valid_df)

    return start_batch_sink(
        deliveries, store, write_batch, interval, MESSAGE_DEDUP_STATE
    )


def count_hourly(
    deliveries: DataFrame,
    store: BatchStore,
    late_after_seconds: int = 600,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain message counts per country and event-time hour in ``HOURLY_COUNTS``.

    Messages without a valid event time fall back to their publish time.
    """
    event_time = coalesce("event_time", "publish_time")
    is_late = (
        times.micros_between(event_time, col("publish_time"))
        > late_after_seconds * times.SECOND
    )

    def write_batch(df: DataFrame, batch: Batch) -> None:
        batch_counts = (
            messages.decode_events(df.distinct())
            .filter(col("country").isNotNull())
            .groupBy(times.hour_start(event_time).alias("hour_start"), "country")
            .agg(count("*").alias("messages"), count_if(is_late).alias("late"))
        )
        merged_counts = merge_with_existing(
            batch_counts,
            HOURLY_COUNTS,
            store,
            messages=F.sum("messages"),
            late=F.sum("late"),
        )
        batch.write(HOURLY_COUNTS, merged_counts)

    return start_batch_sink(
        deliveries, store, write_batch, interval, MESSAGE_DEDUP_STATE
    )


def _find_requests_to_rematch(
    stored_events: DataFrame, new_events: DataFrame
) -> DataFrame:
    """Return the stored requests that a new message could match."""
    join_keys = ["country", "target", "second"]
    second = times.time_bucket(col("time"), times.SECOND)
    message_buckets = new_events.filter("NOT is_request").withColumn(
        "second", explode(array(second - 1, second))
    )
    return (
        stored_events.filter("is_request")
        .withColumn("second", second)
        .join(
            materialize(message_buckets.select(join_keys).distinct()),
            join_keys,
            "left_semi",
        )
        .drop("second")
    )


def _extract_denied_requests(events: DataFrame) -> DataFrame:
    """Return the deduplicated denied requests and the messages that describe a denial."""
    deliveries = (
        events.filter("NOT is_request").select("is_request", "id", "payload").distinct()
    )
    decoded_messages = messages.decode_events(deliveries).selectExpr(
        "is_request", "id", "country", "path AS target", "event_time AS time"
    )
    requests = events.filter("is_request").select(MATCH_EVENTS.columns).distinct()
    return requests.unionByName(decoded_messages.dropna())


def check_deliveries(
    log: DataFrame,
    deliveries: DataFrame,
    store: BatchStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``DELIVERY_CHECKS`` by matching denied requests to the messages received so far.

    Either side may arrive first, so both are stored in ``MATCH_EVENTS``.
    """
    request_events = log.filter(handlers.LOGGED_PROFILE.is_denied()).select(
        lit(True).alias("is_request"),
        col("request_id").alias("id"),
        col("logged_at").alias("arrival"),
        handlers.LOGGED_PROFILE.country().alias("country"),
        handlers.target().alias("target"),
        col("ts").alias("time"),
    )
    message_events = deliveries.selectExpr(
        "false AS is_request", "message_id AS id", "publish_time AS arrival", "payload"
    )

    def write_batch(df: DataFrame, batch: Batch) -> None:
        # A new message can match requests in its own one-second bucket or the previous one.
        lookback_start = MATCH_EVENTS.earliest() - 2 * times.SECOND
        new_events, metrics = save_with_metrics(
            _extract_denied_requests(df),
            partial(batch.write, MATCH_EVENTS),
            since=lookback_start,
        )
        stored_events = store.read_since(MATCH_EVENTS, metrics["since"])
        requests_to_match = new_events.filter("is_request")
        if store.batches():
            requests_to_match = requests_to_match.unionByName(
                _find_requests_to_rematch(stored_events, new_events)
            )
        candidate_messages = new_events.unionByName(stored_events).filter(
            "NOT is_request"
        )
        batch.write(
            DELIVERY_CHECKS,
            messages.match_messages(requests_to_match, candidate_messages),
        )

    events = request_events.unionByName(message_events, allowMissingColumns=True)
    return start_batch_sink(
        events, store, write_batch, interval, MATCH_EVENT_DEDUP_STATE
    )
