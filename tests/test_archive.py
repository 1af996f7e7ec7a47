"""Test that the request archive commits loads atomically and without duplicates, even if interrupted."""

from itertools import count
from pathlib import Path

import pytest

from sitelens.jobs.archive import RequestArchive, archive_requests
from sitelens.sources import filesystem
from tests.support import BASE_TIMESTAMP, make_request, rows, table

SECONDS_PER_DAY = 86_400
# Three loads. The second and third each include a late-arriving request from the first day.
LOG_ROWS = [
    make_request(1, query=""),
    make_request(1, query=""),
    make_request(2, 0.000001, x_country=" Côte d'Ivoire "),
    make_request(3, 5, delay=SECONDS_PER_DAY),
    make_request(4, SECONDS_PER_DAY),
    make_request(5, 6, delay=2 * SECONDS_PER_DAY),
    make_request(6, 2 * SECONDS_PER_DAY),
]


def ids(archived_df) -> list[int]:
    return [row[0] for row in rows(archived_df.select("request_id"))]


@pytest.fixture
def log(spark):
    return table(spark, "request_log", LOG_ROWS)


@pytest.mark.parametrize("commits, visible", [(0, 0), (1, 2), (2, 4), (3, 6)])
def test_interrupted_job_exposes_only_committed_loads_and_rerun_recovers(
    spark, log, tmp_path, monkeypatch, commits, visible
):
    original_write_text = filesystem.write_text
    call_counter = count()

    def fail_mid_write(spark, path, text):
        should_fail = next(call_counter) == commits
        original_write_text(
            spark, path, text[: len(text) // 2] if should_fail else text
        )
        if should_fail:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "write_text", fail_mid_write)
        archive_requests(log, str(tmp_path))
    assert ids(RequestArchive(spark, str(tmp_path)).read()) == list(
        range(1, visible + 1)
    )
    archive = archive_requests(log, str(tmp_path))
    assert rows(archive.read().drop("day")) == rows(log.distinct())
    assert [len(pieces) for pieces in archive.manifest().days.values()] == [1, 1, 1]


def test_compaction_preserves_rows_and_deletes_replaced_files(spark, log, tmp_path):
    archive = RequestArchive(spark, str(tmp_path))
    archive.publish(log)
    rows_before = rows(archive.read())
    assert len(archive.manifest().pieces()) == 5
    archive.compact()
    assert rows(archive.read()) == rows_before
    assert len(list(tmp_path.rglob("*.parquet"))) == 3 and archive.unused_pieces() == []


def test_rerun_appends_only_new_requests(spark, log, tmp_path):
    version = archive_requests(log, str(tmp_path)).manifest().version
    assert archive_requests(log, str(tmp_path)).manifest().version == version
    updated_log = table(
        spark,
        "request_log",
        [
            *LOG_ROWS,
            make_request(7, SECONDS_PER_DAY + 1),
            make_request(7, SECONDS_PER_DAY + 1),
        ],
    )
    archive = archive_requests(updated_log, str(tmp_path))
    assert ids(archive.read()) == [1, 2, 3, 4, 5, 6, 7]
    (replaced_path,) = archive.unused_pieces()
    assert replaced_path.endswith("day=2025-02-01") and list(
        Path(replaced_path).glob("*.parquet")
    )


def test_reading_one_day_scans_only_its_partition(log, tmp_path):
    archive = archive_requests(log, str(tmp_path))
    first_day_df = archive.read(BASE_TIMESTAMP.date())
    assert ids(first_day_df) == [1, 2, 3, 5]
    assert ["day=2025-01-31" in path for path in first_day_df.inputFiles()] == [True]
    assert ids(archive.read(BASE_TIMESTAMP.date().replace(year=2024))) == []


def test_manifest_cannot_be_overwritten(spark, tmp_path):
    filesystem.write_text_atomically(spark, f"{tmp_path}/1.json", "first")
    with pytest.raises(FileExistsError):
        filesystem.write_text_atomically(spark, f"{tmp_path}/1.json", "second")
    assert (tmp_path / "1.json").read_text() == "first"
