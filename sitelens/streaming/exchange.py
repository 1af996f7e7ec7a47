"""Produce and consume denied-request records on a broker topic that other producers may share."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from sitelens.jobs.request_handling import TOPIC
from sitelens.operators import handlers, messages
from sitelens.plans.lineage import materialize
from sitelens.sources.brokers import RECORD_SCHEMA, Topic
from sitelens.sources.merges import REQUEST_DEDUP_STATE
from sitelens.sources.store import Batch, BatchStore, Table
from sitelens.streaming.runner import start_batch_sink

_RECORD_METADATA_SCHEMA = (
    "topic_partition int, record_offset bigint, publish_time timestamp"
)

OUTBOX = Table("outbox", TOPIC.schema)
CONSUMED = Table(
    "consumed",
    f"{_RECORD_METADATA_SCHEMA}, accepted boolean, country string, path string, timestamp string",
)
DEAD_LETTERS = Table("set_aside", f"{RECORD_SCHEMA}, reason string")
RECORD_DEDUP_STATE = Table(
    "receipts", _RECORD_METADATA_SCHEMA, clock="unix_micros(publish_time)"
)


def produce_denials(
    log: DataFrame, topic: Topic, store: BatchStore, interval: str | None = None
) -> StreamingQuery:
    """Publish a JSON record to the topic for each request that the logging handler denies.

    Delivery is at-least-once: each micro-batch is committed to ``OUTBOX`` before it is sent, and the last
    one may be resent after a restart. Records are keyed by request ID so consumers can deduplicate.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        denial_messages = handlers.deduplicate_requests(
            batch_df, *handlers.DENIAL_COLUMNS
        ).select(
            col("request_id").alias("message_id"),
            col("ts").alias("publish_time"),
            handlers.build_denial_message(handlers.LOGGED_PROFILE)
            .cast("binary")
            .alias("payload"),
        )
        batch.write(OUTBOX, denial_messages)

    def send_batch(batch_id: int) -> None:
        topic.send(
            messages.to_kafka_records(store.read(OUTBOX, [batch_id]), topic.name)
        )

    denied_requests = log.filter(handlers.LOGGED_PROFILE.is_denied())
    projected_requests = denied_requests.select(
        *REQUEST_DEDUP_STATE.columns, *handlers.DENIAL_COLUMNS
    )
    return start_batch_sink(
        projected_requests,
        store,
        write_batch,
        interval,
        REQUEST_DEDUP_STATE,
        send_batch,
    )


def consume_records(
    topic: Topic, store: BatchStore, interval: str | None = None
) -> StreamingQuery:
    """Append each record's metadata and JSON string fields to ``CONSUMED``, once per partition and offset.

    A record is ``accepted`` if its value is a single strict JSON value in UTF-8. Rejected records,
    including those with a null value, are also written to ``DEAD_LETTERS`` with their original bytes.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        events = messages.decode_events(
            batch_df.distinct().withColumn("payload", coalesce("value", lit(b"")))
        )
        is_accepted = col("reason").isNull()
        flagged_events = events.withColumns(
            {"accepted": is_accepted, "value": when(~is_accepted, col("value"))}
        )
        flagged_events = materialize(
            flagged_events.select(*CONSUMED.columns, "value", "reason")
        )
        batch.write(CONSUMED, flagged_events)
        batch.write(DEAD_LETTERS, flagged_events.filter("NOT accepted"))

    return start_batch_sink(
        topic.follow(store.spark), store, write_batch, interval, RECORD_DEDUP_STATE
    )
