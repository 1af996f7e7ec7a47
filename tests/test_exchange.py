"""Tests for the topic producer and consumer, using a file-backed topic instead of a broker."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from sitelens.operators import messages
from sitelens.sources.brokers import FileBackedTopic, KafkaTopic, open_topic
from sitelens.sources.store import BatchStore
from sitelens.sources.tables import stream_table, table_path
from sitelens.streaming import exchange
from tests.support import BASE_TIMESTAMP, make_request, rows, table


@pytest.fixture
def subscriber(spark, tmp_path):
    return BatchStore(spark, str(tmp_path / "subscriber"))


def test_open_topic_selects_backend_by_uri_scheme():
    assert open_topic("kafka://one:9092,two:9092", "denied") == KafkaTopic(
        "one:9092,two:9092", "denied"
    )
    assert open_topic("hdfs:///topics", "denied", 3) == FileBackedTopic(
        "hdfs:///topics", "denied", 3
    )


def test_consumer_deduplicates_records_and_dead_letters_invalid_payloads(
    spark, tmp_path, subscriber
):
    # Synthetic payloads; the last three are intentionally malformed.
    values = [
        b'{"country": 1, "path": "/a", "path": "/\\u00e9"}',
        b"42",
        b'{"path": ',
        b"\xff",
        None,
    ]
    deliveries = table(
        spark,
        "forbidden_messages",
        [(i, BASE_TIMESTAMP, value) for i, value in enumerate(values)],
    )
    partition_0, partition_1 = (
        open_topic(str(tmp_path), "denied", partition) for partition in (0, 1)
    )
    partition_0.send(messages.to_kafka_records(deliveries.union(deliveries), "denied"))
    exchange.consume_records(partition_0, subscriber).awaitTermination()
    partition_0.send(messages.to_kafka_records(deliveries, "denied"))
    partition_1.send(
        messages.to_kafka_records(deliveries.filter("message_id = 1"), "denied")
    )
    exchange.consume_records(partition_0, subscriber).awaitTermination()
    assert rows(
        subscriber.read(exchange.CONSUMED).drop("publish_time", "timestamp")
    ) == [
        (0, 0, True, None, "/é"),
        (0, 1, True, None, None),
        (0, 2, False, None, None),
        (0, 3, False, None, None),
        (0, 4, False, None, None),
        (1, 1, True, None, None),
    ]
    assert rows(subscriber.read(exchange.DEAD_LETTERS).drop("publish_time")) == [
        (0, 2, b'{"path": ', "not_json"),
        (0, 3, b"\xff", "not_utf8"),
        (0, 4, None, "not_json"),
    ]


@pytest.mark.parametrize("was_sent", [False, True])
def test_delivery_is_exactly_once_when_producer_fails_during_send(
    spark, tmp_path, monkeypatch, subscriber, was_sent
):
    log = [make_request(1, 0.12, x_country=" Iran\t", path="/é", query="")] * 2 + [
        make_request(2)
    ]
    table(spark, "request_log", log).write.parquet(table_path(tmp_path, "request_log"))
    stream = stream_table(spark, str(tmp_path), "request_log")
    topic = open_topic(str(tmp_path), "denied")
    producer_store = BatchStore(spark, str(tmp_path / "producer"))
    original_send = FileBackedTopic.send
    captured = []

    def failing_send(self, records):
        captured.extend(records.collect())
        if was_sent:
            original_send(self, records)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Interrupted"
    ):
        patch.setattr(FileBackedTopic, "send", failing_send)
        exchange.produce_denials(stream, topic, producer_store).awaitTermination()
    exchange.consume_records(topic, subscriber).awaitTermination()
    exchange.produce_denials(stream, topic, producer_store).awaitTermination()
    exchange.consume_records(topic, subscriber).awaitTermination()
    payload = {
        "country": "Iran",
        "path": "/é?",
        "timestamp": "2025-01-31T12:00:00.120000",
    }
    assert [
        (record.topic, record.key, json.loads(record.value)) for record in captured
    ] == [("denied", b"1", payload)]
    assert rows(subscriber.read(exchange.CONSUMED)) == [
        (0, 1, log[0]["ts"], True, *payload.values())
    ]
