"""Tests comparing column expressions with the Python standard library. Malformed inputs are synthetic."""

import json
import re
from datetime import datetime, timezone
from urllib.parse import parse_qsl, unquote, unquote_plus

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, current_timestamp

from sitelens.functions import headers, payloads, text, times, urls
from sitelens.operators import messages
from tests import odd_tables

few_batches = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def text_batches(*fragments: str):
    """Return a strategy for batches of strings built by concatenating edge-case fragments."""
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=9).map("".join),
        min_size=60,
        max_size=90,
    )


def evaluate_column_function(
    spark, column_fn, values: list, arrow_type=pa.string()
) -> list:
    df = spark.createDataFrame(pa.table({"value": pa.array(values, arrow_type)}))
    return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


@few_batches
@given(text_batches("a", " ", "\n", "\r", "\r\n", " ", "﻿"))
def test_lines_end_at_lf_or_crlf(spark, values):
    expected = [
        [re.sub(r"\r?\n\Z", "", line) for line in re.findall(r"[^\n]*\n|[^\n]+", value)]
        or None
        for value in values
    ]
    assert evaluate_column_function(spark, text.lines, values) == expected


@few_batches
@given(
    text_batches(
        "Für", "ß", "İ", "Σ", "x_1", "'", "-", " ", "́", "²", "½", "め", "&amp;", "٤"
    )
)
def test_tokenization_matches_python_word_regex(spark, values):
    assert evaluate_column_function(spark, text.words, values) == [
        re.findall(r"\w+", v.lower()) for v in values
    ]


def test_links_require_non_empty_double_quoted_href(spark):
    html = """HREF="a" data-href="b" href='c' href="" href = "d" href=e <!-- href=" f\n" -->"""
    assert evaluate_column_function(spark, text.links, [html, None]) == [
        ["a", "b", " f\n"],
        None,
    ]


@few_batches
@given(text_batches(*"% + a é %2B %25 %C3 %bc %E2 %82 %ED %a0 %F0 %90".split()))
@example(
    [
        "%ED%A0%80",
        "%F4%90%80%80",
        "%C0%80",
        "%E0%80%80",
        "%-1",
        "%+1",
        "%4",
        "%٤٤",
        "%F0%9F%98",
    ]
)
def test_url_decoding_is_lenient_like_urllib(spark, values):
    assert evaluate_column_function(spark, urls.percent_decode, values) == list(
        map(unquote, values)
    )
    assert evaluate_column_function(spark, urls.form_decode, values) == list(
        map(unquote_plus, values)
    )


@few_batches
@given(
    text_batches(
        "file", "file=", "fi%6Ce=", "FILE", "&", "&", "=", "+", "%26", "%", "x", "\n"
    )
)
def test_repeated_query_params_keep_first_value(spark, queries):
    expected_params = [
        dict(reversed(parse_qsl(query, keep_blank_values=True))) for query in queries
    ]
    assert (
        list(map(dict, evaluate_column_function(spark, urls.argument_map, queries)))
        == expected_params
    )
    files = evaluate_column_function(
        spark, lambda query: urls.first_query_param(query, "file"), queries
    )
    assert files == [params.get("file") or None for params in expected_params]


def test_header_integer_defaults_to_zero_for_invalid_values(spark):
    cases = {
        **{
            " 42 ": 42,
            "+7": 7,
            "-3": -3,
            " 12\t": 12,
            "0" * 40 + "5": 5,
            str(2**63 - 1): 2**63 - 1,
        },
        **dict.fromkeys(
            [
                "4.0",
                "4.",
                "1e3",
                "17-25",
                "",
                "+",
                "4L",
                "٤",
                "\x004",
                str(2**63),
                None,
            ],
            0,
        ),
    }
    assert evaluate_column_function(spark, headers.header_integer, list(cases)) == list(
        cases.values()
    )


def test_header_text_trims_only_unicode_whitespace(spark):
    values = ["　\u0085 a b \n", "​a", None]
    assert evaluate_column_function(spark, headers.header_text, values) == [
        "a b",
        "​a",
        "",
    ]


@few_batches
@given(st.lists(st.datetimes(), min_size=30))
@example([datetime(2025, 3, 9, 2, 30), datetime(1969, 12, 31, 23, 59, 59, 120000)])
def test_timestamp_functions_use_utc(spark, naive_timestamps):
    timestamps = [ts.replace(tzinfo=timezone.utc) for ts in naive_timestamps]
    arrow_type = pa.timestamp("us", "UTC")
    iso_strings = evaluate_column_function(
        spark, times.iso_text, timestamps, arrow_type
    )
    assert iso_strings == [ts.isoformat() for ts in naive_timestamps]
    assert evaluate_column_function(spark, times.parse_iso, iso_strings) == timestamps
    assert evaluate_column_function(spark, times.utc_day, timestamps, arrow_type) == [
        ts.date() for ts in naive_timestamps
    ]


def test_parse_iso_returns_null_for_invalid_timestamps(spark):
    values = [
        "2025-02-30T00:00:00",
        "2025-01-31T08:05:60",
        "2025-01-31 08:05:09",
        "2025-01-31T08:05:09Z",
    ]
    assert (
        evaluate_column_function(
            spark, times.parse_iso, [*values, "2025-01-31T08:05:09.", "soon"]
        )
        == [None] * 6
    )


def test_day_part_boundaries_are_noon_and_6pm(spark):
    timestamps = [
        datetime(2025, 1, 1, hour, tzinfo=timezone.utc) for hour in (0, 11, 12, 17, 18)
    ]
    day_parts = evaluate_column_function(
        spark, times.day_part, timestamps, pa.timestamp("us", "UTC")
    )
    assert day_parts == ["morning", "morning", "afternoon", "afternoon", "evening"]


def decode(spark, payloads: list[bytes]) -> list:
    return messages.decode_events(
        spark.createDataFrame(pa.table({"payload": payloads}))
    ).collect()


json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=5,
)
ascii_text = st.text(st.characters(max_codepoint=127), max_size=4)
typical_messages = st.tuples(ascii_text, ascii_text, ascii_text).map(
    lambda values: dict(zip(("country", "path", "timestamp"), values))
)


@few_batches
@given(st.lists(json_values | typical_messages, min_size=30))
def test_decoded_json_literal_matches_python_repr(spark, values):
    events = decode(spark, [json.dumps(value).encode() for value in values])
    assert [(event.reason, event.literal) for event in events] == [
        (None, repr(v)) for v in values
    ]


def test_payloads_must_be_strict_json(spark):
    reasons = [event.reason for event in decode(spark, odd_tables.PAYLOADS)]
    assert reasons == [None] * 5 + ["not_json"] * 9 + ["not_utf8"] + [None] * 6


def test_extreme_payloads_do_not_fail_the_job(spark):
    # Synthetic edge cases: a huge integer, an unpaired surrogate, deep unclosed nesting and a long path.
    long_path_payload = json.dumps(
        {"country": "Cuba", "path": "x" * 200_000, "timestamp": ""}
    ).encode()
    extreme_payloads = [
        b"9" * 5000,
        b'{"path": "\\ud800"}',
        b"[" * 10**5,
        long_path_payload,
    ]
    huge_integer, unpaired_surrogate, deeply_nested, long_path = decode(
        spark, extreme_payloads
    )
    assert huge_integer.literal == "9" * 5000
    assert (unpaired_surrogate.literal, unpaired_surrogate.path) == (
        "{'path': '\\ud800'}",
        "�",
    )
    assert deeply_nested.reason == "not_json"
    assert len(long_path.path) == 200_000


def test_decodes_deeply_nested_valid_json(spark):
    nested = '[{"a": ' * 10_000 + "1" + "}]" * 10_000
    valid, invalid = decode(
        spark, [f'{{"x": {nested}, "country": "Cuba"}}'.encode(), f"{nested}1".encode()]
    )
    assert (valid.reason, valid.country, invalid.reason) == (None, "Cuba", "not_json")
    assert valid.literal == f'{{"x": {nested}, "country": "Cuba"}}'.replace('"', "'")


@given(
    st.lists(
        st.sampled_from(['"a"', '"]\\""', '"', "NaN", "1", "-", "null", *"[[]]{},: "]),
        max_size=9,
    )
)
@example(["{", '"a"', ":", "[", "]", ",", '"a"', ":", "[", "1", "]", "}"])
def test_iterative_json_parser_matches_recursive_parser(tokens):
    def try_parse(parse):
        try:
            return parse(f"[{''.join(tokens)}]")
        except ValueError:
            return None

    assert try_parse(lambda s: payloads._loads_deeply_nested(s)[1]) == try_parse(
        lambda s: repr(payloads._loads(s))
    )


def test_log_lines_round_trip_with_extreme_json_values(spark):
    extra_values = [
        "1e999",
        "-1e999",
        "9" * 5000,
        "[" * 20_000 + "]" * 20_000,
        '["inf", true, null]',
    ]
    raw_payloads = [
        f'{{"path": "it\'s \\"None\\"", "x": {value}}}'.encode()
        for value in extra_values
    ]
    events = messages.decode_events(
        spark.createDataFrame(zip(raw_payloads), "payload binary")
    )
    log = messages.format_log_lines(events, current_timestamp())
    assert [row.path for row in messages.parse_log_lines(log).collect()] == [
        'it\'s "None"'
    ] * len(extra_values)


def test_converts_kafka_records_to_deliveries_and_back(spark):
    records = spark.createDataFrame(
        [(0, 7, b"{}"), (1, 7, None)], "partition int, offset long, value binary"
    )
    deliveries = messages.from_kafka(
        records.withColumn("timestamp", current_timestamp())
    )
    assert deliveries.columns == ["message_id", "publish_time", "payload"]
    output_records = (
        messages.to_kafka_records(deliveries, "denied").drop("timestamp").collect()
    )
    assert output_records == [
        ("denied", b"7", b"{}"),
        ("denied", b"%d" % (2**48 + 7), b""),
    ]
