"""Test the jobs end to end through the CLI."""

import pytest
from pyspark.errors import AnalysisException

from sitelens import cli
from sitelens.jobs.archive import RequestArchive
from sitelens.sources.tables import read_table
from tests.support import make_linked_pages, rows


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        cli.main(list(map(str, args)), spark)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def site(tmp_path):
    (tmp_path / "site" / "graph").mkdir(parents=True)
    links = {
        "graph/a.html": ["graph/b.html", "graph/b.html", "it's"],
        "graph/b.html": [],
    }
    for name, html in make_linked_pages(links):
        (tmp_path / "site" / name).write_text(html)
    return tmp_path / "site"


def test_link_report_counts_empty_page_as_node(run, site):
    report = run("analyze-links", site)
    assert "mean            0.50        0.50" in report
    assert report.endswith(
        "Highest PageRank\n  0.138750  graph/b.html\n  0.075000  graph/a.html\n"
    )
    with pytest.raises(SystemExit, match="no .html file"):
        run("analyze-links", site, "--prefix", "other/")


def test_rank_pages_writes_ranks(spark, run, site, tmp_path):
    assert (
        run("rank-pages", site, tmp_path / "out", "--tolerance", "0.9").count("change")
        == 1
    )
    assert spark.read.parquet(str(tmp_path / "out" / "ranks")).count() == 2


def test_top_counts_rerun_overwrites_output(run, site, tmp_path):
    output_dir = tmp_path / "out"
    run("top-counts", f"{site}/**/*.html", output_dir)
    assert (
        output_dir / "incoming_links.txt"
    ).read_text() == "[('graph/b.html', 2), (\"it's\", 1)]\n"
    run("top-counts", f"{site}/**/*.html", output_dir, "--k", 1)
    assert {file.name: file.read_text() for file in output_dir.glob("*.txt")} == {
        "outgoing_links.txt": "[('graph/b.html', 2)]\n",
        "incoming_links.txt": "[('graph/b.html', 2)]\n",
        "top_bigrams.txt": "[('a href', 3)]\n",
    }


@pytest.mark.parametrize(
    "command, written",
    [
        (["handle-requests", "--profile", "zonal"], "decisions"),
        (["log-requests"], "batch-*/failed_requests"),
        (["merge-addresses"], "batch-*/ips"),
        (["merge-traffic", "--until", "2025-01-31"], "batch-*/daily_traffic"),
        (["stream", "offenders"], "batch-*/alerts"),
        (["stream", "graph"], "batch-*/edges"),
        (["predict-income", "--neighbours", "3"], "results/*.csv"),
        (["predict-country"], "results/*.csv"),
    ],
)
def test_job_writes_output(run, odd_dir, tmp_path, command, written):
    run(*command, odd_dir, tmp_path / "out")
    assert list((tmp_path / "out").glob(written))


def test_subscribe_accepts_source_and_log_paths(run, odd_dir, tmp_path):
    run(
        "subscribe",
        f"{odd_dir}/forbidden_messages.parquet",
        tmp_path,
        "--clock",
        "published",
    )
    log = "".join(part.read_text() for part in tmp_path.glob("batch-*/log/*.txt"))
    assert "2025-01-31T12:00:00 - FORBIDDEN: {}\n" in log


def test_missing_source_path_raises(run, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run("subscribe", tmp_path / "no-such-topic", tmp_path / "log")


def test_query_prints_result(run, odd_dir):
    assert "client_without_label" in run("query", "client_integrity_report", odd_dir)


def test_imports_folders_as_tables(spark, run, site, tmp_path):
    (site / "logo.png").write_bytes(b"\xff")
    run("import-pages", site, tmp_path / "data")
    run("import-objects", site, tmp_path / "data")
    assert "|graph/a.html|graph/b.html|" in run(
        "query", "link_edges", tmp_path / "data"
    )
    assert ("logo.png", b"\xff") in rows(
        read_table(spark, str(tmp_path / "data"), "bucket_objects")
    )


def test_compacts_keyed_table(run, odd_dir, tmp_path):
    run("merge-addresses", odd_dir, tmp_path)
    run("compact", "ips", tmp_path)
    assert list(tmp_path.glob("as-of-*-ips/ips/*.parquet"))


def test_archives_request_log(spark, run, odd_dir, tmp_path):
    assert run("archive-requests", odd_dir, tmp_path) == ""
    archived_df = RequestArchive(spark, str(tmp_path)).read()
    assert rows(archived_df.drop("day")) == rows(
        read_table(spark, odd_dir, "request_log").distinct()
    )


def test_denied_requests_round_trip_through_topic(spark, run, odd_dir, tmp_path):
    with pytest.raises(SystemExit, match="does not exist"):
        run("consume", tmp_path / "broker", "denied", tmp_path / "subscriber")
    run(
        "produce",
        odd_dir,
        tmp_path / "broker",
        "denied",
        tmp_path / "producer",
        "--partition",
        4,
    )
    run("consume", tmp_path / "broker", "denied", tmp_path / "subscriber")
    consumed_df = spark.read.parquet(f"{tmp_path}/subscriber/batch-*/consumed")
    produced_df = spark.read.parquet(f"{tmp_path}/producer/batch-*/outbox").selectExpr(
        "4", "message_id", "true"
    )
    assert (
        rows(consumed_df.select("topic_partition", "record_offset", "accepted"))
        == rows(produced_df)
        != []
    )
