"""Tests for the request handlers and the batch jobs built on them."""

import json
import random
from datetime import date
from unittest.mock import ANY
from urllib.parse import parse_qsl, unquote

import pytest

from sitelens.jobs import normalization, request_handling, request_logging, upserts
from sitelens.operators import clients, deny_list, handlers, zones
from sitelens.queries import clients as client_queries
from sitelens.queries import requests_sql
from sitelens.queries.catalog import QUERIES
from sitelens.sources.store import Batch, BatchStore
from sitelens.sources.tables import read_table
from tests import odd_tables
from tests.support import (
    BASE_TIMESTAMP,
    assert_matches_sql,
    make_request,
    rows,
    run_sql,
    table,
)


@pytest.fixture
def objects(spark):
    return table(
        spark, "bucket_objects", [("webdir/2.html", b"two"), ("logo.png", b"\xff")]
    )


def make_request_log_df(spark, *overrides: dict):
    return table(
        spark,
        "request_log",
        [make_request(request_id, **row) for request_id, row in enumerate(overrides)],
    )


def collect_responses(log, objects, profile) -> list[tuple]:
    classified = handlers.classify_requests(log, objects, profile)
    return [
        row[1:] for row in rows(classified.select("request_id", "status", "reason"))
    ]


def test_serverless_handler_serves_by_path_or_file_query_param(spark, objects):
    query_request = {"path": "/", "query": "file=2.html"}
    log = make_request_log_df(
        spark,
        {**query_request, "x_country": "USA"},
        {"x_country": "USA"},
        {"path": "/", "query": "file=99999.html", "x_country": "USA"},
        {**query_request, "x_country": "North Korea"},
        {**query_request, "x_country": "USA", "method": "POST"},
        {**query_request, "x_country": "Iran"},
    )
    statuses = [
        status
        for status, _ in collect_responses(log, objects, handlers.FUNCTION_PROFILE)
    ]
    assert statuses == [200, 200, 404, 400, 501, 400]
    assert rows(
        handlers.build_forbidden_events(log, handlers.FUNCTION_PROFILE).select(
            "request_id"
        )
    ) == [(3,), (5,)]


def test_edge_case_responses_differ_by_handler_profile(spark, objects):
    log = make_request_log_df(
        spark,
        {"path": "/", "x_country": "Iran"},
        {"x_country": " Syria "},
        {"storage_error": True},
        {"path": "/logo.png"},
        {"query": ""},
        {"path": "/"},
        {"method": "get"},
    )
    served = (200, None)
    not_found = (404, "404 Not Found")
    not_implemented = (501, "501 Not Implemented")
    denied = (400, "Permission Denied")
    banned = (400, "Forbidden Country")
    server_error = (500, "Internal Server Error")
    healthy = (200, "OK")
    assert {
        name: collect_responses(log, objects, profile)
        for name, profile in handlers.PROFILES.items()
    } == {
        "function": [
            denied,
            served,
            server_error,
            server_error,
            served,
            (400, "No file specified"),
            not_implemented,
        ],
        "basic": [
            denied,
            served,
            (None, None),
            served,
            not_found,
            not_found,
            not_implemented,
        ],
        "logged": [
            *(banned, banned, (500, "Storage Error"), served, not_found, not_found),
            (501, "Not Implemented"),
        ],
        "zonal": [
            healthy,
            served,
            server_error,
            served,
            not_found,
            healthy,
            not_implemented,
        ],
    }


def expected_audit(
    row: dict, object_key: str, status: int, reason: str
) -> list[tuple[str, dict]]:
    path, method = unquote(row["path"]), row["method"]
    query_params = dict(reversed(parse_qsl(row["query"] or "", keep_blank_values=True)))
    received = (
        "request_received",
        {"method": method, "path": path, "args": query_params},
    )
    timestamp = row["ts"].replace(tzinfo=None).isoformat()
    denial = {
        "country": row["x_country"],
        "path": path,
        "method": method,
        "timestamp": timestamp,
    }
    outcome = {
        501: ("501_error", {"method": method}),
        400: ("forbidden_country", denial),
        500: ("500_error", {"error": ANY}),
        404: ("404_error", {"file": object_key}),
        200: ("200_success", {"file": object_key}),
    }[status]
    return [received] if reason == "No file specified" else [received, outcome]


def test_audit_log_records_request_and_outcome_events(spark, odd_dir, tmp_path):
    log = {
        row["request_id"]: row for row in odd_tables.generate_tables()["request_log"]
    }
    expected = [
        (
            request_id,
            seq,
            event,
            log[request_id]["ts"].replace(tzinfo=None).isoformat(),
            details,
        )
        for request_id, *decision in rows(
            run_sql(requests_sql.FUNCTION_REQUEST_HANDLING, odd_dir)
        )
        for seq, (event, details) in enumerate(
            expected_audit(log[request_id], *decision), 1
        )
    ]
    tables = [
        read_table(spark, odd_dir, name) for name in ("request_log", "bucket_objects")
    ]
    events = rows(request_handling.write_audit_log(*tables, str(tmp_path / "out")))
    assert [(*event[:4], json.loads(event[6])) for event in events] == expected
    expected_path_and_file = [
        (details.get("path"), details.get("file")) for *_, details in expected
    ]
    assert [event[4:6] for event in events] == expected_path_and_file

    lines = rows(request_handling.AUDIT_LOG.read(spark, str(tmp_path / "out")))
    written_entries = sorted(repr(json.loads(line)) for (line,) in lines)
    expected_entries = [
        {"event": e[2], "timestamp": e[3], "details": json.loads(e[6])} for e in events
    ]
    assert written_entries == sorted(map(repr, expected_entries))


@pytest.mark.parametrize(
    "profile", handlers.PROFILES.values(), ids=list(handlers.PROFILES)
)
def test_handler_publishes_one_message_per_denial(spark, odd_dir, tmp_path, profile):
    tables = [
        read_table(spark, odd_dir, name) for name in ("request_log", "bucket_objects")
    ]
    request_handling.handle_requests(*tables, profile, str(tmp_path / "out"))
    topic = request_handling.TOPIC.read(spark, str(tmp_path / "out"))
    sql = f"""SELECT request_id AS message_id, encode(message) AS payload
              FROM ({requests_sql.FORBIDDEN_EVENTS}) WHERE profile = '{profile.name}'"""
    assert_matches_sql(topic.drop("publish_time"), sql, odd_dir)
    assert (tmp_path / "out" / "audit_log").exists() == (
        profile is handlers.FUNCTION_PROFILE
    )


def test_logging_skips_head_and_deduplicates_requests(spark, objects, tmp_path):
    store = BatchStore(spark, str(tmp_path / "logged"))
    first_batch = [
        {"x_country": "Iran"},
        {"x_country": "Iran", "method": "POST"},
        {"method": "HEAD"},
    ]
    for batch_rows in (first_batch, first_batch, [*first_batch, {}]):
        request_logging.log_requests(
            make_request_log_df(spark, *batch_rows), objects, store
        )
    logged = request_logging.read_logged_requests(store).select(
        "request_id", "is_banned", "error_code"
    )
    assert rows(logged) == [(0, True, 400), (1, False, 501), (3, False, None)]
    failures = [
        (BASE_TIMESTAMP, "/webdir/2.html", 400, 0),
        (BASE_TIMESTAMP, "/webdir/2.html", 501, 1),
    ]
    assert rows(store.read(request_logging.FAILED_REQUESTS)) == failures
    message = {
        "country": "Iran",
        "path": "/webdir/2.html",
        "timestamp": "2025-01-31T12:00:00",
    }
    assert [json.loads(row[2]) for row in rows(store.read(request_handling.TOPIC))] == [
        message
    ]


def test_evasion_requires_prior_denial_within_ten_minutes(spark):
    denied = {"x_country": "Iran"}
    log = make_request_log_df(
        spark,
        denied,
        denied,
        {},
        {"seconds": 600},
        {"seconds": 600.000001},
        {"seconds": -1},
    )
    assert rows(deny_list.find_evasions(log)) == [(3, "10.0.0.1", "", 1, "Iran", 600.0)]


def test_outage_counts_other_zone_requests_with_exclusive_bounds(spark):
    offsets = {
        "a": [0, 600, 1200.5],
        "b": [600, 600.25, 900, 900, 1200.25, 1200.5],
        None: [700],
    }
    log = make_request_log_df(
        spark,
        *({"zone_path": zone, "seconds": s} for zone in offsets for s in offsets[zone]),
    )
    assert [(row[0], *row[3:]) for row in rows(zones.detect_outages(log))] == [
        ("a", 600.5, 4)
    ]


def test_daily_upsert_is_idempotent_after_interruption(
    spark, odd_dir, tmp_path, monkeypatch
):
    log = read_table(spark, odd_dir, "request_log")
    store = BatchStore(spark, str(tmp_path / "daily"))
    upserts.merge_daily_traffic(log, store, until=date(2025, 1, 31))
    assert {row[-1] for row in rows(store.read(upserts.DAILY_TRAFFIC))} == {
        date(2025, 1, 31)
    }
    original_write = Batch.write

    def fail_on_third_batch(batch, *args):
        original_write(batch, *args)
        if len(store.batches()) == 2:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Batch, "write", fail_on_third_batch)
        upserts.merge_daily_traffic(log, store)
    for _ in range(2):
        upserts.merge_daily_traffic(log, store)
        assert_matches_sql(
            store.read(upserts.DAILY_TRAFFIC),
            requests_sql.DAILY_TRAFFIC_UPSERT,
            odd_dir,
        )


def test_daily_upsert_includes_late_rows_for_merged_days(spark, odd_dir, tmp_path):
    log = read_table(spark, odd_dir, "request_log")
    store = BatchStore(spark, str(tmp_path))
    upserts.merge_daily_traffic(log.filter("request_id % 2 = 0"), store)
    upserts.merge_daily_traffic(log, store)
    assert_matches_sql(
        store.read(upserts.DAILY_TRAFFIC), requests_sql.DAILY_TRAFFIC_UPSERT, odd_dir
    )


def test_ip_directory_upsert_sets_old_id_only_for_existing_addresses(spark, odd_dir):
    merged = rows(
        QUERIES["ip_directory_upsert"](spark, odd_dir).select(
            "ip_id", "old_ip_id", "action"
        )
    )
    existing = rows(read_table(spark, odd_dir, "ips").select("ip_id", "ip_id"))
    assert [row[:2] for row in merged if row[2] != "inserted"] == existing
    assert {row[1] for row in merged if row[2] == "inserted"} == {None}


@pytest.mark.parametrize("highest_id", [9, 2**63 - 1])
def test_address_merge_fills_missing_countries_and_is_idempotent(
    spark, tmp_path, highest_id
):
    existing = [
        (0, "a", "Old"),
        (1, "a", ""),
        (2, "b", None),
        (3, None, None),
        (highest_id, "c", None),
    ]
    requests = [
        ("a", 0, "X"),
        ("a", 5, "Y"),
        ("a", 5, " Z\t"),
        ("a", 9, " "),
        ("b", 0, None),
    ]
    requests += [("d", 0, "W"), ("e", 0, "")]
    log = make_request_log_df(
        spark,
        *({"client_ip": ip, "seconds": s, "x_country": c} for ip, s, c in requests),
    )
    store = BatchStore(spark, str(tmp_path / "directory"))
    upserts.merge_addresses(table(spark, "ips", existing), log, store)
    merged = rows(store.read(upserts.IP_DIRECTORY))
    expected = [
        (*row, "kept") if row[0] != 1 else (1, "a", "Z", "updated") for row in existing
    ]
    assert [row for row in merged if row[3] != "inserted"] == expected
    assert [row[1:3] for row in merged if row[3] == "inserted"] == [
        ("d", "W"),
        ("e", None),
    ]
    assert len({row[0] for row in merged}) == 7
    upserts.merge_addresses(table(spark, "ips", existing), log, store)
    assert rows(store.read(upserts.IP_DIRECTORY)) == merged


@pytest.mark.parametrize(
    "size", [clients.MAX_INLINE_RANGES - 4, 3 * clients.MAX_INLINE_RANGES]
)
def test_income_maps_to_lowest_matching_range_id(spark, size):
    rng = random.Random(size)
    min_long = -(2**63)
    max_long = 2**63 - 1
    starts = [rng.randrange(-100, 10**6) for _ in range(size)]
    bounds = [
        (start, start + rng.choice([-1, 0, 1, 64, 1000, 10**4])) for start in starts
    ]
    bounds += [(None, -50), (10**7, None), (-5, 5), (max_long, max_long)]
    ranges = [
        (range_id, *pair)
        for range_id, pair in enumerate(rng.sample(bounds, len(bounds)))
    ]
    endpoints = [bound for pair in bounds[:-1] for bound in pair if bound is not None]
    incomes = sorted(
        {
            0,
            min_long,
            max_long,
            *(bound + offset for bound in endpoints for offset in (-1, 0, 1)),
        }
    )

    def find_range_id(income: int) -> int | None:
        for range_id, low, high in ranges:
            if (
                income
                and (low is None or low <= income)
                and (high is None or income <= high)
            ):
                return range_id

    incomes_df = spark.createDataFrame(zip(incomes), "income bigint")
    actual = clients.with_income_range(
        incomes_df, table(spark, "income_ranges", ranges)
    )
    assert rows(actual) == [(income, find_range_id(income)) for income in incomes]


def test_normalized_tables_join_back_to_the_requests(spark, odd_dir):
    joined = client_queries.request_normalization(spark, odd_dir)
    denormalized_sql = f"""{requests_sql.REQUESTS}
        SELECT request_id, client_ip, country, gender, age, {requests_sql.INCOME_RANGE} income_range_id
        FROM requests WHERE logged"""
    assert_matches_sql(joined.drop("client_id", "ip_id"), denormalized_sql, odd_dir)
    for id_index, value_slice in ((1, slice(3, None)), (2, slice(3, 5))):
        pairs = {(row[id_index], row[value_slice]) for row in rows(joined)}
        assert (
            len(pairs)
            == len({surrogate_key for surrogate_key, _ in pairs})
            == len({v for _, v in pairs})
        )


def test_normalization_does_not_overwrite_existing_output(spark, odd_dir, tmp_path):
    requests = handlers.build_request_rows(read_table(spark, odd_dir, "request_log"))
    (tmp_path / "keep.txt").write_text("mine")
    ranges = read_table(spark, odd_dir, "income_ranges")
    with pytest.raises(FileExistsError):
        normalization.normalize_requests(requests, ranges, str(tmp_path))
    assert (tmp_path / "keep.txt").read_text() == "mine"
