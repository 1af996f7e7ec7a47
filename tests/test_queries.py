"""Compare catalog queries with their DuckDB reference SQL, or run them on empty tables if they have none."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pathlib import Path

import pytest

from sitelens.queries.catalog import QUERIES
from tests.support import assert_matches_sql, rows

SQL_BY_QUERY = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
    for name, query in QUERIES.items()
}


@pytest.fixture(scope="module")
def folders(shared_dir, odd_dir, empty_dir):
    return {"shared": shared_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def query_runs(spark, folders, request):
    """Yield a future per selected test case. Small jobs mostly wait, so queries run concurrently."""

    def run_query(name: str, tables: str):
        return QUERIES[name](spark.newSession(), folders[tables]).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if "query_runs" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["shared", "odd", "empty"])
@pytest.mark.parametrize("name", [name for name, sql in SQL_BY_QUERY.items() if sql])
def test_query_matches_reference_sql(query_runs, folders, name, tables):
    assert_matches_sql(
        query_runs[name, tables].result(), SQL_BY_QUERY[name], folders[tables]
    )


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize(
    "name", [name for name, sql in SQL_BY_QUERY.items() if not sql]
)
def test_query_returns_only_fixed_rows_for_empty_input(query_runs, name, tables):
    fixed_rows = {
        "corpus_cardinality_approx": [("bigram", 0, 0), ("link", 0, 0), ("word", 0, 0)],
        "country_accuracy_report": [
            (group, 0, 0, None, None) for group in ("all", "seen", "unseen")
        ],
    }
    assert rows(query_runs[name, tables].result()) == fixed_rows.get(name, [])


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)` \|", query_docs, re.MULTILINE)) == set(QUERIES)
