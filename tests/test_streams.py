"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import json
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from sitelens.jobs.request_handling import TOPIC
from sitelens.jobs.request_logging import FAILED_REQUESTS, REQUESTS, log_requests
from sitelens.operators import messages
from sitelens.queries import requests_sql, streams_sql
from sitelens.sources import filesystem
from sitelens.sources.store import BatchStore
from sitelens.sources.tables import read_table, stream_table
from sitelens.streaming import monitors, pages, sessions, topic
from tests import odd_tables
from tests.support import (
    BASE_TIMESTAMP,
    assert_matches_sql,
    make_request,
    rows,
    run_sql,
)

STREAMED_TABLES = ("request_log", "forbidden_messages", "web_pages")


class StreamingDataFolder:
    """A test data directory whose streamed tables arrive in three parts, out of order and with duplicates."""

    def __init__(self, spark, folder, monkeypatch):
        self.tables = odd_tables.generate_tables()
        self.monkeypatch = monkeypatch
        self.input = folder / "input"
        static_tables = {
            name: records
            for name, records in self.tables.items()
            if name not in STREAMED_TABLES
        }
        self.dir = odd_tables.write(self.input, static_tables)
        self.log, self.deliveries, self.pages = (
            stream_table(spark, self.dir, n) for n in STREAMED_TABLES
        )
        self.objects = read_table(spark, self.dir, "bucket_objects")
        self.store = BatchStore(spark, str(folder / "output"))

    def arrive(self, part: int) -> None:
        for name in STREAMED_TABLES:
            odd_tables.append(self.input, name, self.tables[name][part::3])

    def crash(self, start_query, after_publishing: bool) -> None:
        original_publishing = filesystem.publishing

        @contextmanager
        def publish_with_failure(spark, folder):
            with original_publishing(spark, folder) as staging_dir:
                yield staging_dir
                if not after_publishing:
                    raise InterruptedError
            raise InterruptedError

        with self.monkeypatch.context() as patch:
            patch.setattr(filesystem, "publishing", publish_with_failure)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                start_query().awaitTermination()

    def run(self, start_query) -> None:
        """Restart the query for each part, failing the second part before and then just after its commit."""
        for part in range(3):
            self.arrive(part)
            if part == 1:
                self.crash(start_query, after_publishing=False)
                self.crash(start_query, after_publishing=True)
            start_query().awaitTermination()

    def check(self, result, sql: str) -> None:
        assert not result.isEmpty()
        assert_matches_sql(result, sql, self.dir)


@pytest.fixture
def site(spark, tmp_path, monkeypatch, settings):
    # Force the plan used for large tables, which filters them to each micro-batch's keys.
    settings({"spark.sql.autoBroadcastJoinThreshold": "0"})
    return StreamingDataFolder(spark, tmp_path, monkeypatch)


def test_subscriber_logs_every_valid_delivery(site):
    site.run(lambda: topic.append_log(site.deliveries, site.store, col("publish_time")))
    site.check(
        topic.read_quarantined_messages(site.store), streams_sql.BAD_MESSAGE_QUARANTINE
    )
    quarantined_ids = {
        row[0] for row in rows(run_sql(streams_sql.BAD_MESSAGE_QUARANTINE, site.dir))
    }
    expected = [
        f"{row['publish_time'].replace(tzinfo=None).isoformat()} - FORBIDDEN: "
        f"{json.loads(row['payload'])!r}"
        for row in site.tables["forbidden_messages"]
        if row["message_id"] not in quarantined_ids
    ]
    assert [line for (line,) in rows(site.store.read(topic.LOG))] == sorted(expected)


def test_each_delivery_is_accepted_or_quarantined(site):
    site.run(lambda: topic.quarantine_bad_messages(site.deliveries, site.store))
    site.check(
        topic.read_quarantined_messages(site.store), streams_sql.BAD_MESSAGE_QUARANTINE
    )
    all_deliveries = site.store.read(topic.ACCEPTED).union(
        site.store.read(topic.QUARANTINE).drop("reason")
    )
    site.check(all_deliveries, "FROM forbidden_messages")


def test_producer_and_subscriber_restart_independently(spark, site, tmp_path):
    topic_store = BatchStore(spark, str(tmp_path / "topic"))

    def start_producer():
        return topic.publish_events(site.log, topic_store)

    def start_subscriber():
        return topic.append_log(
            topic.subscribe(spark, topic_store.pattern(TOPIC)), site.store
        )

    for part in range(3):
        site.arrive(part)
        if part == 2:
            site.crash(start_producer, after_publishing=True)
        start_producer().awaitTermination()
        if part == 1:
            site.crash(start_subscriber, after_publishing=True)
    start_subscriber().awaitTermination()
    parsed_log = messages.parse_log_lines(site.store.read(topic.LOG))
    denials_sql = f"""SELECT country, path, timestamp FROM ({requests_sql.FORBIDDEN_EVENTS})
                  WHERE profile = 'basic'"""
    site.check(parsed_log.drop("line"), denials_sql)
    for country, path, timestamp, line in rows(parsed_log):
        assert line.endswith(
            f" - FORBIDDEN: {dict(country=country, path=path, timestamp=timestamp)}"
        )


def test_redelivered_messages_are_deduplicated(site):
    for part in (0, 1, 2, 0):
        site.arrive(part)
        topic.tabulate_messages(site.deliveries, site.store).awaitTermination()
    site.check(site.store.read(topic.MESSAGES), streams_sql.FORBIDDEN_MESSAGE_TABLE)


def test_late_messages_update_hourly_counts(site):
    site.run(lambda: topic.count_hourly(site.deliveries, site.store))
    site.check(
        site.store.read(topic.HOURLY_COUNTS), streams_sql.FORBIDDEN_HOURLY_COUNTS
    )


def test_requests_and_messages_match_in_either_order(site):
    site.run(lambda: topic.check_deliveries(site.log, site.deliveries, site.store))
    site.check(
        site.store.read(topic.DELIVERY_CHECKS), streams_sql.FORBIDDEN_DELIVERY_CHECK
    )


def test_late_requests_are_routed_to_separate_table(site):
    site.run(lambda: monitors.watch_storage_errors(site.log, site.store))
    site.check(
        site.store.read(monitors.ERROR_WINDOWS), streams_sql.STORAGE_ERROR_WINDOWS
    )
    late_sql = "SELECT DISTINCT * FROM request_log WHERE epoch_us(logged_at) - epoch_us(ts) > 600000000"
    site.check(site.store.read(monitors.LATE_REQUESTS), late_sql)


def test_late_denials_update_repeat_offender_alerts(site):
    site.run(lambda: monitors.alert_repeat_offenders(site.log, site.store))
    site.check(site.store.read(monitors.ALERTS), streams_sql.REPEAT_OFFENDER_ALERTS)


def test_sessions_do_not_depend_on_arrival_order(site):
    site.run(lambda: sessions.track_sessions(site.log, site.store))
    site.check(sessions.read_sessions(site.store), streams_sql.VISITOR_SESSIONS_STREAM)


def test_late_request_merges_two_sessions(site):
    batches = [
        (
            [
                make_request(1, 0),
                make_request(2, 3600, path="/b"),
                make_request(3, 5400.000001),
            ],
            [(1, 1)] * 3,
        ),
        ([make_request(4, 1800)], [(3, 2), (1, 1)]),
        ([make_request(4, 1800)], [(3, 2), (1, 1)]),
    ]
    for batch_rows, expected in batches:
        odd_tables.append(site.input, "request_log", batch_rows)
        sessions.track_sessions(site.log, site.store).awaitTermination()
        actual = rows(sessions.read_sessions(site.store))
        assert [row[3:] for row in actual] == expected and actual[0][
            1
        ] == BASE_TIMESTAMP


def test_heavy_hitters_stay_within_error_bounds(site):
    # Far more distinct paths than the sketch has counters.
    site.tables["request_log"] = log = [
        make_request(i, path=f"/é{i % 151 % 101}" if i % 2 else f"/{i}", client_ip="")
        for i in range(60_000)
    ]
    site.run(lambda: monitors.track_heavy_hitters(site.log, site.store))
    counts = Counter(("path", row["path"]) for row in log) + Counter(
        {("address", ""): len(log)}
    )
    estimates = {
        row[:2]: row[2:] for row in rows(monitors.read_heavy_hitters(site.store))
    }
    assert {item for item, count in counts.items() if count >= 0.005 * len(log)} <= set(
        estimates
    )
    for item, (estimate, total) in estimates.items():
        assert total == len(log) and counts[item] >= 0.003 * total
        assert abs(estimate - counts[item]) <= 0.001 * total


def test_corpus_counts_include_each_page_once(site):
    site.run(lambda: pages.count_corpus(site.pages, site.store))
    site.check(site.store.read(pages.CORPUS_COUNTS), streams_sql.CORPUS_COUNTS_STREAM)


def test_pending_links_resolve_to_edges(site):
    site.run(lambda: pages.grow_link_graph(site.pages, site.store))
    site.check(pages.read_graph_status(site.store), streams_sql.LINK_GRAPH_STREAM)


def test_running_stream_processes_new_data_and_cleans_scratch_dir(spark, site):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(scratch_dir.glob("sitelens-*/*"))
    query = sessions.track_sessions(site.log, site.store, interval="1 second")
    try:
        for part in range(3):
            site.arrive(part)
            query.processAllAvailable()
    finally:
        query.stop()
    site.check(sessions.read_sessions(site.store), streams_sql.VISITOR_SESSIONS_STREAM)
    assert set(scratch_dir.glob("sitelens-*/*")) == initial_paths


def test_long_running_session_writes_only_new_paths(site):
    for batch_id in range(10):
        # Each batch has 20 new paths and repeats 20 from the previous batch.
        batch_rows = [
            make_request(
                100 * batch_id + n, 1500 * batch_id + n, path=f"/{20 * batch_id + n}"
            )
            for n in range(40)
        ]
        odd_tables.append(site.input, "request_log", batch_rows)
        sessions.track_sessions(site.log, site.store).awaitTermination()
    rows_per_batch = [
        site.store.read(sessions.SESSION_PATHS, [batch_id]).count()
        for batch_id in range(10)
    ]
    assert rows_per_batch == [40, *[20] * 9]
    assert [row[3:] for row in rows(sessions.read_sessions(site.store))] == [(400, 220)]


def test_resolved_links_are_removed_from_pending_state(site):
    for page_id in range(4):
        html = f'<a href="graph/{page_id + 1}.html"> <a href="graph/never.html">'
        odd_tables.append(
            site.input, "web_pages", [{"name": f"graph/{page_id}.html", "html": html}]
        )
        pages.grow_link_graph(site.pages, site.store).awaitTermination()
    assert ("graph/0.html", "graph/1.html") not in rows(
        site.store.read(pages.EARLY_LINKS)
    )
    site.check(pages.read_graph_status(site.store), streams_sql.LINK_GRAPH_STREAM)
