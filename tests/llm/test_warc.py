"""Test writing and reading WARC archives."""

import gzip
import hashlib
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException

from sitelens.llm import warc
from tests.llm.corpora import collect_sorted_rows, in_order, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
COMMON, SHORT = "é" * 500, "s" * 999
# Synthetic pages, including a payload that mimics a record boundary and a URL that attempts header injection.
ROWS = [
    (n, f"http://example.com/{n}", COMMON if n % 2 else generate_text(n, 200))
    for n in range(40)
]
ROWS += [
    (50, None, None),
    (51, "", ""),
    (52, "x", SHORT),
    (53, "x", SHORT),
    (None, "x", COMMON),
]
ROWS += [
    (54, "a b\r\nWARC-Type: é", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (55, "big", generate_text(1, 400_000)),
    ROWS[39],
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc") / "archive"
    pages = spark.createDataFrame(ROWS, PAGES_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS file"
    )
    warc.write_archive(
        pages,
        str(folder),
        file_bytes=3000,
        date=datetime(2025, 1, 31, tzinfo=timezone.utc),
    )
    return folder


def test_pages_round_trip_with_full_payload(spark, archive):
    pages = warc.read_pages(
        warc.read_index(spark, str(archive)), str(archive), revisits_per_task=4
    )
    assert collect_sorted_rows(
        pages, "page_id", "payload", "record_type", "refers_to"
    ) == in_order(
        (
            page_id,
            (html or "").encode(),
            *(
                ("revisit", 39)
                if html == COMMON and page_id != 39
                else ("response", None)
            ),
        )
        for page_id, _, html in ROWS
    )


def test_index_points_to_gzip_members_with_complete_records(spark, archive):
    pages_by_id = {page_id: (url, (html or "").encode()) for page_id, url, html in ROWS}
    for entry in warc.read_index(spark, str(archive)).collect():
        url, payload = pages_by_id[entry.page_id]
        content = (archive / "records" / entry.file).read_bytes()
        record = gzip.decompress(content[entry.offset : entry.offset + entry.length])
        header, _, block = record.partition(b"\r\n\r\n")
        assert gzip.decompress(content).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        assert (
            header.count(b"\r\nWARC-Type: ") == 1
            and b"WARC-Date: 2025-01-31T00:00:00Z" in header
        )
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        assert block.endswith(
            b"\r\n\r\n%s\r\n\r\n"
            % (payload if entry.record_type == "response" else b"")
        )
        assert (entry.url, entry.payload_digest) == (
            url,
            hashlib.sha1(payload).hexdigest(),
        )


def test_revisit_resolves_response_outside_filtered_index(spark, archive):
    filtered_index = warc.read_index(spark, str(archive)).filter("page_id IN (1, 50)")
    assert collect_sorted_rows(
        warc.read_pages(filtered_index, str(archive)), "page_id", "url", "payload"
    ) == [
        (1, "http://example.com/1", COMMON.encode()),
        (50, None, b""),
    ]


def test_coalesces_nearby_records_into_one_range():
    records = [
        (0, 10),
        (10, 5),
        (10, 5),
        (19, 5),
        (100, 10),
        (110, 35),
        (145, 10),
        (155, 90),
    ]
    ranges = list(warc.coalesce_ranges(records, max_gap=4, max_bytes=50))
    assert [byte_range[:2] for byte_range in ranges] == [
        (0, 24),
        (100, 145),
        (145, 155),
        (155, 245),
    ]
    assert [record for byte_range in ranges for record in byte_range.records] == records


def test_reading_truncated_record_raises(spark, archive):
    corrupt_index = warc.read_index(spark, str(archive)).selectExpr(
        "* EXCEPT (length)", "length - 9 AS length"
    )
    with pytest.raises(PythonException):
        warc.read_records(corrupt_index, str(archive)).collect()


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    pages = spark.createDataFrame([], PAGES_SCHEMA)
    folder = str(tmp_path / "archive")
    assert warc.read_pages(warc.write_archive(pages, folder), folder).collect() == []
    with pytest.raises(FileExistsError):
        warc.write_archive(pages, folder)
