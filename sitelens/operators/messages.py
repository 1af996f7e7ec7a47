"""Convert, decode and match messages on the denied-requests topic.

A delivery is a ``message_id, publish_time, payload`` row, and a redelivery is an exact duplicate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    current_timestamp,
    desc,
    least,
    lit,
    pmod,
    regexp_extract,
    try_validate_utf8,
    unix_micros,
    when,
)

from sitelens.functions import payloads, times

_LOG_SEPARATOR = " - FORBIDDEN: "


def to_deliveries(events: DataFrame) -> DataFrame:
    """Convert denial events to deliveries, using the request id as the message id."""
    return events.select(
        col("request_id").alias("message_id"),
        current_timestamp().alias("publish_time"),
        col("message").cast("binary").alias("payload"),
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert batch or streaming Kafka source records from a single topic to deliveries.

    The message id is derived from the partition and offset, so a replayed record is an exact
    duplicate. A null value becomes an empty payload.
    """
    return records.selectExpr(
        "shiftleft(bigint(partition), 48) + offset AS message_id",
        "timestamp AS publish_time",
        "coalesce(value, X'') AS payload",
    )


def to_kafka_records(deliveries: DataFrame, topic: str) -> DataFrame:
    """Convert deliveries to Kafka producer records: ``topic, key, value, timestamp``."""
    return deliveries.select(
        lit(topic).alias("topic"),
        col("message_id").cast("string").cast("binary").alias("key"),
        col("payload").alias("value"),
        col("publish_time").alias("timestamp"),
    )


def decode_events(deliveries: DataFrame) -> DataFrame:
    """Decode each payload and add its fields as columns.

    ``reason`` is 'not_utf8' or 'not_json' for a payload that cannot be decoded, otherwise null.
    Any JSON value is valid, including ``{}`` and ``42``; ``literal`` holds it as a Python literal.
    ``country, path, method, timestamp`` are null if the field is missing or not a string, and
    ``event_time`` is the parsed timestamp, if valid.
    """
    reason = when(col("_text").isNull(), "not_utf8").when(
        col("_decoded.literal").isNull(), "not_json"
    )
    return (
        deliveries.withColumn("_text", try_validate_utf8(col("payload").cast("string")))
        .withColumn("_pieces", payloads.split_standard_layout(col("_text")))
        .withColumn("_decoded", payloads.decode(col("_text"), col("_pieces")))
        .select(
            *deliveries.columns,
            reason.alias("reason"),
            "_decoded.*",
            times.parse_iso(col("_decoded.timestamp")).alias("event_time"),
        )
    )


def split_invalid_messages(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split :func:`decode_events` output into valid and invalid deliveries."""
    return events.filter(col("reason").isNull()), events.filter(
        col("reason").isNotNull()
    )


def format_log_lines(events: DataFrame, timestamp: Column) -> DataFrame:
    """Format each decoded delivery as a log line (``value``) prefixed with ``timestamp``."""
    line = concat(times.iso_text(timestamp), lit(_LOG_SEPARATOR), "literal")
    return events.select(line.alias("value"))


def parse_log_lines(log: DataFrame) -> DataFrame:
    """Parse :func:`format_log_lines` output into ``country, path, timestamp, line``."""
    literal = regexp_extract("value", f"(?s){_LOG_SEPARATOR}(.*)", 1)
    lines = log.select(col("value").alias("line"), literal.alias("literal"))
    lines = lines.select(
        "line", payloads.literal_to_json(col("literal")).alias("payload")
    )
    return decode_events(lines).select("country", "path", "timestamp", "line")


def match_messages(denials: DataFrame, messages: DataFrame) -> DataFrame:
    """Count the matching messages within one second after each denied request, inclusive.

    Both inputs have ``id, country, target, time``. The result has ``request_id, country, target,
    messages, first_message_id``. No range join is needed: a request's matches fall in the rest of
    its one-second bucket and the start of the next, so two running totals cover them. A window
    partition holds at most one row per microsecond of a second, even for a hot key.
    """

    def with_time_bucket(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "second": times.time_bucket(col("time"), times.SECOND),
                "micro": pmod(unix_micros("time"), lit(times.SECOND)),
            }
        )

    bucket_keys = ["country", "target", "second"]
    denials = with_time_bucket(denials)
    replicated_messages = with_time_bucket(messages).selectExpr(
        "country",
        "target",
        "micro",
        "stack(2, second, id, NULL, second - 1, NULL, id) AS (second, this_id, next_id)",
    )
    suffix_window = Window.partitionBy(*bucket_keys).orderBy(desc("micro"))
    prefix_window = Window.partitionBy(*bucket_keys).orderBy("micro")
    matches = (
        replicated_messages.unionByName(
            denials.select(*bucket_keys, "micro"), allowMissingColumns=True
        )
        .groupBy(*bucket_keys, "micro")
        .agg(
            count("this_id").alias("this_count"),
            count("next_id").alias("next_count"),
            F.min("this_id").alias("this_id"),
            F.min("next_id").alias("next_id"),
        )
        .select(
            *bucket_keys,
            "micro",
            (
                F.sum("this_count").over(suffix_window)
                + F.sum("next_count").over(prefix_window)
            ).alias("messages"),
            least(
                F.min("this_id").over(suffix_window),
                F.min("next_id").over(prefix_window),
            ).alias("first_message_id"),
        )
    )
    return denials.join(matches, [*bucket_keys, "micro"]).select(
        col("id").alias("request_id"),
        "country",
        "target",
        "messages",
        "first_message_id",
    )
