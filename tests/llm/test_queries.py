"""Test the predefined queries on the shared tables."""

import zlib

import duckdb
import pyarrow as pa
import pytest

from sitelens.llm import queries, queries_sql
from tests.support import assert_same_rows, data_dir, rows


@pytest.mark.parametrize(
    "name", ["repeated_words", "archived_pages", "benchmark_overlap"]
)
def test_query_matches_reference_sql(spark, shared_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{shared_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(getattr(queries_sql, name.upper())))
    result = getattr(queries, name)(spark, shared_dir)
    assert result.columns == expected.column_names
    assert_same_rows(rows(result), rows(expected))


def test_language_prediction_accuracy_on_held_out_documents(spark):
    folder = data_dir("sf0.01")
    docs = queries.read(spark, folder, "documents")
    predictions = (
        queries.predicted_languages(spark, folder).join(docs, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    is_correct = [
        row.lang_pred == row.lang and not row.rejected
        for row in predictions
        if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0
