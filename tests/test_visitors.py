"""Tests for click paths and peak rates: boundary cases and a gateway spanning many range partitions."""

import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, spark_partition_id

from sitelens.operators import visitors
from sitelens.plans import lineage, ordering, skew
from tests.support import BASE_TIMESTAMP, make_request, rows, table

PAGES = [
    (
        "a.html",
        b'<a HREF="b.html"> <a href="b.html"> <a href="a.html"> <a href="/c.html">',
    ),
    ("b.html", b'\xff <a href="c.html">'),
    ("c.html", b""),
    ("d.HTML", b""),
]


@pytest.fixture
def many_ranges(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def burst():
    """Return an unordered log skewed to one address, with many timestamp ties, and a copy with duplicates."""
    rng = random.Random(7)
    log = [
        make_request(
            i,
            rng.choice([0, 60, rng.randrange(200), rng.randrange(100_000)]),
            client_ip=rng.choice(["gateway"] * 8 + ["10.0.0.1", "visitor"]),
            path=f"/{rng.choice('abc')}.html",
        )
        for i in range(600)
    ]
    return log, log + log[::7]


@pytest.fixture(params=[0, 100], ids=["all gateways", "few gateways"])
def gateway_size(request, monkeypatch):
    monkeypatch.setattr(visitors, "MAX_ROWS_PER_ADDRESS", request.param)


def count_rows_per_task(df) -> list[int]:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return list(Counter(partition_ids.to_pylist()).values())


def test_skewed_page_views_are_split_across_tasks(spark, settings, many_ranges):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        }
    )
    log = table(
        spark,
        "request_log",
        [make_request(i % 4000, path="/a.html") for i in range(5000)],
    )
    row_counts = count_rows_per_task(
        visitors.extract_page_views(log, table(spark, "bucket_objects", PAGES))
    )
    assert sum(row_counts) == 4000 and max(row_counts) < 2000


def test_rows_sorted_per_task_stay_bounded_as_log_grows(spark, monkeypatch):
    monkeypatch.setattr(skew, "STORED_BYTES_PER_TASK", 8 << 10)
    cores = spark.sparkContext.defaultParallelism
    for num_rows in (2000 * cores, 6000 * cores):
        views = lineage.materialize(
            spark.range(num_rows, numPartitions=2).selectExpr("xxhash64(id) AS view")
        )
        lagged = ordering.with_last_value(
            views, ["view"], col("view"), "before", inclusive=False
        )
        sorted_views = [None, *(view for (view,) in rows(views))]
        assert rows(lagged) == [
            (view, previous) for previous, view in pairwise(sorted_views)
        ]
        assert max(count_rows_per_task(lagged)) < 1500


def test_click_paths_classify_transitions(spark):
    log = [
        make_request(1, 0, path="/a.html"),
        make_request(2, 0, path="//a.html"),
        make_request(3, 1, path="/c.html", x_country=" Iran "),
        make_request(4, 2, path="/c.html", storage_error=True),
        make_request(5, 3, path="/c.html", method="POST"),
        make_request(6, 4, path="/c.html", query=""),
        make_request(7, 5, path="/d.HTML"),
        make_request(8, 1800, path="/b.html"),
        make_request(9, 1801, path="/c.html"),
        make_request(10, 3601.000001, path="/a.html"),
        make_request(11, 3602, path="/c.html"),
        make_request(12, 3603, path="/b.html", client_ip="10.0.0.2"),
    ]
    transitions = visitors.compute_click_paths(
        table(spark, "request_log", log), table(spark, "bucket_objects", PAGES)
    )
    assert rows(transitions) == [
        ("", "a.html", "entry", 2, 2 / 3),
        ("", "b.html", "entry", 1, 1 / 3),
        ("a.html", "a.html", "reload", 1, 1 / 3),
        ("a.html", "b.html", "link", 1, 1 / 3),
        ("a.html", "c.html", "jump", 1, 1 / 3),
        ("b.html", "c.html", "jump", 1, 1.0),
    ]


def test_sessions_continue_across_range_partitions(spark, many_ranges, burst):
    requests, log = burst
    sorted_views = sorted(
        requests, key=lambda row: (row["client_ip"], row["ts"], row["request_id"])
    )
    expected = Counter([("", sorted_views[0]["path"][1:])])
    for previous, view in pairwise(sorted_views):
        within_timeout = view["ts"] - previous["ts"] <= timedelta(minutes=30)
        same_session = previous["client_ip"] == view["client_ip"] and within_timeout
        expected[previous["path"][1:] if same_session else "", view["path"][1:]] += 1
    transitions = visitors.compute_click_paths(
        table(spark, "request_log", log), table(spark, "bucket_objects", PAGES)
    )
    assert {
        (src, dst): views for src, dst, _, views, _ in rows(transitions)
    } == expected


def test_peak_window_is_end_exclusive_and_ties_resolve_to_earliest(spark, gateway_size):
    seconds = [0, 60, 60, 119.999999, 120, 500, 500, 500]
    log = [
        make_request(i, offset, path=f"/{i % 2}") for i, offset in enumerate(seconds)
    ]
    peaks = visitors.peak_rates(table(spark, "request_log", log + log[-1:]))
    assert rows(peaks) == [
        ("10.0.0.1", 8, BASE_TIMESTAMP + timedelta(seconds=60), 3, 2)
    ]


def test_peak_rates_match_brute_force_across_range_partitions(
    spark, many_ranges, burst, gateway_size
):
    requests, log = burst
    expected = []
    for address in sorted({row["client_ip"] for row in requests}):
        client_requests = sorted(
            (row["ts"], row["path"]) for row in requests if row["client_ip"] == address
        )
        windows = {
            start: [
                path
                for ts, path in client_requests
                if start <= ts < start + timedelta(seconds=60)
            ]
            for start, _ in client_requests
        }
        start, paths = max(windows.items(), key=lambda window: len(window[1]))
        expected.append(
            (address, len(client_requests), start, len(paths), len(set(paths)))
        )
    assert rows(visitors.peak_rates(table(spark, "request_log", log))) == expected


def test_peak_rates_handle_nulls_and_duplicate_request_ids(spark, gateway_size):
    log = [
        make_request(1, client_ip=None),
        make_request(2, client_ip="no time", ts=None),
        *(make_request(i, client_ip="some times", ts=None) for i in (3, 4, 4, 5)),
        make_request(6, 9, client_ip="some times", path=None),
        *(make_request(None, offset, client_ip="no id") for offset in (0, 0, 1)),
        *(make_request(7, i // 2, client_ip="one id", path=f"/{i}") for i in range(3)),
    ]
    assert rows(visitors.peak_rates(table(spark, "request_log", log))) == [
        ("no id", 2, BASE_TIMESTAMP, 2, 1),
        ("one id", 2, BASE_TIMESTAMP, 2, 3),
        ("some times", 4, BASE_TIMESTAMP + timedelta(seconds=9), 1, 0),
    ]


def test_non_gateway_requests_are_shuffled_once(spark, shuffled_rows):
    log = [make_request(i, 7 * i, client_ip=f"10.0.0.{i % 20}") for i in range(4000)]
    assert shuffled_rows(
        visitors.peak_rates, table(spark, "request_log", log)
    ) < 1.2 * len(log)


def test_gateway_is_excluded_from_per_address_windows(spark, monkeypatch, burst):
    def stub_gateway_peaks(log, length):
        return visitors._find_peaks_by_window(log.limit(0), length)

    monkeypatch.setattr(visitors, "MAX_ROWS_PER_ADDRESS", 100)
    monkeypatch.setattr(visitors, "_gateway_peaks", stub_gateway_peaks)
    peaks = visitors.peak_rates(table(spark, "request_log", burst[1]))
    assert [address for address, *_ in rows(peaks)] == ["10.0.0.1", "visitor"]
