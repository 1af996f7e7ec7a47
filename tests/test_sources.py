"""Tests for file sources, exports and batch stores."""

import csv
import shutil

import pytest
from pyspark.errors import PythonException
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from sitelens.jobs.corpus_report import report_top_counts
from sitelens.sources import exports, files, filesystem
from sitelens.sources.merges import deduplicate_across_batches, merge_with_existing
from sitelens.sources.store import BatchStore, Table
from tests.support import rows, table

# Synthetic test data, including the invalid UTF-8 bytes.
FILE_CONTENTS = {
    "graph/a.html": b"one\r\ntwo\rtwo\n\nend\r",
    "graph/empty.html": b"",
    "graph/_hidden/.c d+%20:.html": b"\xef\xbb\xbfmark\n",
    "graph/binary.html": b"\xff",
    "graph/UP.HTML": b"upper",
    "graphics/b.html": b"other",
    "top.html": b"top",
}


@pytest.fixture
def site(tmp_path):
    root = tmp_path / "my site"
    for name, content in FILE_CONTENTS.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def test_pages_include_empty_hidden_and_unreadable_files(spark, site):
    assert dict(rows(files.scan_pages(spark, site, "graph/"))) == {
        "graph/a.html": "one\r\ntwo\rtwo\n\nend\r",
        "graph/empty.html": "",
        "graph/_hidden/.c d+%20:.html": "﻿mark\n",
        "graph/binary.html": "",
    }


def test_prefix_matches_partial_directory_name(spark, site):
    assert rows(files.list_pages(spark, site, "graphi")) == [("graphics/b.html", 5)]


@pytest.mark.parametrize("prefix", ["graph/UP", "missing/"])
def test_prefix_without_pages_raises(spark, site, prefix):
    with pytest.raises(FileNotFoundError):
        files.scan_pages(spark, site, prefix)


def test_file_deleted_after_listing_raises_unless_skipped(spark, site):
    listing = spark.createDataFrame([("gone.html", 3)], "name string, size_bytes long")
    assert rows(files.read_files(listing, site, skip_unreadable=True)) == [
        ("gone.html", None)
    ]
    with pytest.raises(PythonException, match="gone.html"):
        files.read_files(listing, site).collect()


@pytest.mark.parametrize(
    "pattern, expected",
    [
        ("*.html", [("top.html", "top")]),
        ("graph*/b.?tml", [("graphics/b.html", "other")]),
        (
            "**/a.html",
            [("graph/a.html", line) for line in ("", "end\r", "one", "two\rtwo")],
        ),
        ("graph/UP.HTML", [("UP.HTML", "upper")]),
        ("*.txt", []),
    ],
)
def test_scan_lines_reads_files_matching_glob(spark, site, pattern, expected):
    assert rows(files.scan_lines(spark, f"{site}/{pattern}")) == expected


def test_escaped_object_keys_round_trip_through_filesystem(spark, tmp_path):
    keys = [
        "a",
        "a/b",
        "a/",
        "",
        ".",
        "../x",
        "a//..",
        "ü +%~!*\0",
        "é" * 400,
        "x" * 200 + ".",
        "z.gz",
    ]
    objects = [(key, key.encode()) for key in keys] + [("binary", b"\xff\x00")]
    objects_df = table(spark, "bucket_objects", objects)
    escaped_df = objects_df.withColumn("name", files.escape_name(col("name")))
    files.write_files(escaped_df, str(tmp_path / "objects"))
    expected = [
        (key, data, len(data), None if key == "binary" else key)
        for key, data in objects
    ]
    assert rows(
        files.scan_objects(spark, str(tmp_path / "objects"), escaped=True)
    ) == sorted(expected)


def test_write_files_rejects_existing_directory_and_path_traversal(spark, tmp_path):
    objects = table(spark, "bucket_objects", [("../outside", b"x")])
    with pytest.raises(FileExistsError):
        files.write_files(objects, str(tmp_path))
    with pytest.raises(PythonException, match="below the root"):
        files.write_files(objects, str(tmp_path / "objects"))
    assert not (tmp_path / "outside").exists()


def test_csv_export_round_trips_through_standard_reader(spark, tmp_path):
    values = [(" padded ", 'say "hi", back\\slash'), ("", "two\nlines")]
    results = spark.createDataFrame(values, ["a", "b"]).coalesce(1)
    exports.write_predictions(results, str(tmp_path / "out"))
    with next((tmp_path / "out").glob("*.csv")).open(newline="") as csv_file:
        assert list(map(tuple, csv.reader(csv_file))) == [("a", "b"), *values]


def test_batches_commit_atomically_and_reads_return_latest_row_per_key(spark, tmp_path):
    log_table = Table("log", "k int, v string")
    keyed_table = Table("latest", "k int, v string", key=("k",))
    store = BatchStore(spark, str(tmp_path / "store"))
    assert rows(store.read(keyed_table)) == []

    def write_records(batch, *records):
        for output_table in (log_table, keyed_table):
            batch.write(output_table, spark.createDataFrame(records, log_table.schema))

    with store.new_batch(9) as batch:
        write_records(batch, (1, "a"), (2, "b"))
    with pytest.raises(InterruptedError), store.new_batch() as batch:
        write_records(batch, (1, "lost"))
        raise InterruptedError
    with store.new_batch() as batch:
        write_records(batch, (2, "c"))
        assert rows(store.read(log_table)) == [(1, "a"), (2, "b")]
    with pytest.raises(FileExistsError), store.new_batch(9):
        pass

    assert store.batches() == [9, 10]
    assert rows(store.read(keyed_table)) == [(1, "a"), (2, "c")]
    assert rows(spark.read.parquet(store.pattern(log_table))) == [
        (1, "a"),
        (2, "b"),
        (2, "c"),
    ]


def test_read_since_prunes_old_batches(spark, tmp_path):
    totals = Table("totals", "day bigint, n bigint", key=("day",), clock="day")
    store = BatchStore(spark, str(tmp_path / "store"))
    for batch_rows in ([(1, 1), (2, 1)], [], [(5, 1)], [(6, 1), (2, 10)], [(3, 1)]):
        batch_df = spark.createDataFrame(batch_rows, totals.schema)
        with store.new_batch() as batch:
            batch.write(
                totals, merge_with_existing(batch_df, totals, store, n=F.sum("n"))
            )

    assert rows(store.read(totals)) == [(1, 1), (2, 11), (3, 1), (5, 1), (6, 1)]
    assert rows(store.read(totals, [3])) == [(2, 11), (6, 1)]
    recent = BatchStore(spark, store.root).read_since(totals, 5)
    assert rows(recent) == [(5, 1), (6, 1)]
    assert {int(path.split("/")[-3][-1]) for path in recent.inputFiles()} == {2, 3}


def test_deduplicates_across_batches_regardless_of_lateness(spark, tmp_path):
    seen_ids = Table("receipts", "id bigint, time bigint", clock="time")
    store = BatchStore(spark, str(tmp_path / "store"))
    deduplicated = []
    old = (1, 0, "old")
    new = (2, 10**15, "new")
    late = (3, -5, "late")
    for batch_rows in ([old, old], [new], [], [old, late, new]):
        batch_df = spark.createDataFrame(batch_rows, f"{seen_ids.schema}, note string")
        with store.new_batch() as batch:
            deduplicated.append(
                rows(deduplicate_across_batches(batch_df, seen_ids, store, batch))
            )
    assert deduplicated == [[old, old], [new], [], [late]]


def test_large_listing_fetches_file_sizes_in_separate_tasks(spark, site, monkeypatch):
    monkeypatch.setattr(files, "_SIZES_PER_FOLDER", 1)
    monkeypatch.setattr(files, "_ARROW_BATCH_NAMES", 2)
    assert dict(rows(files.list_files(spark, site))) == {
        name: len(data) for name, data in FILE_CONTENTS.items()
    }


def test_unreadable_pages_are_counted(spark, site, tmp_path):
    (tmp_path / "my site/graph/broken.html").symlink_to(tmp_path / "nowhere")
    observation = Observation()
    assert ("graph/broken.html", "") in files.scan_pages(
        spark, site, "graph/", observation
    ).collect()
    assert observation.get == {"unreadable": 1}


def test_transient_read_failure_is_retried(monkeypatch):
    monkeypatch.setattr(files, "_RETRY_PAUSES", (0, 0))
    failures = [OSError("slow down")] * 2

    def flaky_read():
        if failures:
            raise failures.pop()
        return b"page"

    assert files._read_with_retry(flaky_read) == b"page"


@pytest.mark.parametrize("range_bytes", [1, 7, 100])
def test_large_file_is_split_across_partitions(spark, tmp_path, range_bytes):
    lines = ["", "é" * 90, "lone\rreturn", "", *map(str, range(200)), "last\r"]
    (tmp_path / "big.html").write_bytes("\r\n".join(lines).encode())
    lines_df = files.scan_lines(spark, f"{tmp_path}/*.html", range_bytes)
    actual = rows(lines_df.select("line", spark_partition_id()))
    assert [line for line, _ in actual] == sorted(lines) and len(
        {partition for _, partition in actual}
    ) > 1


def test_missing_input_directory_preserves_previous_report(spark, site, tmp_path):
    report_top_counts(spark, f"{site}/**/a.html", str(tmp_path / "top"))
    with pytest.raises(FileNotFoundError):
        report_top_counts(spark, f"{site}s/**/a.html", str(tmp_path / "top"))
    assert (tmp_path / "top/top_bigrams.txt").read_text() == "[('two two', 1)]\n"


def test_partially_committed_batch_is_invisible_until_recovered(
    spark, tmp_path, monkeypatch
):
    log_table = Table("log", "id bigint")
    store = BatchStore(spark, str(tmp_path))

    def copy_one_file_then_fail(_, source, target):
        part_file = next(tmp_path.glob("_pending-*/log/part-*"))
        (tmp_path / "batch-000000000000/log").mkdir(parents=True)
        shutil.copy(part_file, tmp_path / "batch-000000000000/log")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "_move_missing", copy_one_file_then_fail)
        with store.new_batch() as batch:
            batch.write(log_table, spark.range(8, numPartitions=4))
    assert store.batches() == [] and rows(store.read(log_table)) == []
    assert store.has(0) and rows(store.read(log_table)) == rows(spark.range(8))


def test_compaction_preserves_results_even_if_interrupted(spark, tmp_path, monkeypatch):
    keyed_table = Table("latest", "k int, v int", key=("k",))
    store = BatchStore(spark, str(tmp_path))

    def write_batch(*records):
        with store.new_batch() as batch:
            batch.write(keyed_table, spark.createDataFrame(records, keyed_table.schema))

    write_batch((1, 1), (2, 1))
    write_batch((2, 2), (3, 2))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(filesystem, "_move_missing", lambda *_: 1 / 0)
        store.compact(keyed_table)
    assert rows(store.read(keyed_table)) == [(1, 1), (2, 2), (3, 2)]
    store.compact(keyed_table)
    assert not any("batch-" in path for path in store.read(keyed_table).inputFiles())
    write_batch((3, 3))
    assert rows(store.read(keyed_table)) == [(1, 1), (2, 2), (3, 3)]
