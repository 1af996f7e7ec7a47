"""Build the audit log of the serverless handler."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, struct, to_json, when

from sitelens.functions import times, urls
from sitelens.operators.handlers import FUNCTION_PROFILE, map_outcome

# The audit event emitted for each outcome. Requests without a file name have no outcome event.
OUTCOME_EVENTS = {
    "unsupported": "501_error",
    "denied": "forbidden_country",
    "storage_error": "500_error",
    "not_found": "404_error",
    "not_text": "500_error",
    "served": "200_success",
}
_ERROR_MESSAGES = {
    "storage_error": "reading the object failed",
    "not_text": "the object is not UTF-8 text",
}


def _when_outcome_in(column: str, *outcomes: str) -> Column:
    return when(col("outcome").isin(*outcomes), col(column))


def _json_object(**fields: Column) -> Column:
    aliased_fields = [value.alias(name) for name, value in fields.items()]
    return to_json(struct(*aliased_fields), {"ignoreNullFields": "true"})


def audit_events(classified_requests: DataFrame) -> DataFrame:
    """Return ``request_id, seq, event, timestamp, path, file, details`` for classified requests.

    Each request emits a received event, plus an outcome event unless it has no file name.
    ``details`` is JSON; its ``path`` and ``file`` fields are also exposed as columns.
    """
    requests = classified_requests.withColumns(
        {"path": FUNCTION_PROFILE.path(), "timestamp": times.iso_text(col("ts"))}
    )
    denied_path = _when_outcome_in("path", "denied")
    file = _when_outcome_in("object_key", "not_found", "served")
    received_details = _json_object(
        method=col("method"), path=col("path"), args=urls.argument_map(col("query"))
    )
    outcome_details = _json_object(
        country=_when_outcome_in("x_country", "denied"),
        path=denied_path,
        method=_when_outcome_in("method", "denied", "unsupported"),
        timestamp=_when_outcome_in("timestamp", "denied"),
        file=file,
        error=map_outcome(_ERROR_MESSAGES),
    )
    wide_events = requests.withColumns(
        {
            "received": received_details,
            "answer": map_outcome(OUTCOME_EVENTS),
            "denied_path": denied_path,
            "file": file,
            "answered": outcome_details,
        }
    )
    unpivot_expr = """stack(2, 1, 'request_received', path, NULL, received,
                               2, answer, denied_path, file, answered)"""
    return (
        wide_events.selectExpr(
            "request_id",
            "timestamp",
            f"{unpivot_expr} AS (seq, event, path, file, details)",
        )
        .filter(col("event").isNotNull())
        .select("request_id", "seq", "event", "timestamp", "path", "file", "details")
    )


def audit_lines(events: DataFrame) -> DataFrame:
    """Serialize each event as a JSON line (``value``), with ``details`` nested as an object."""
    json_parts = (
        lit('{"event":"'),
        "event",
        lit('","timestamp":"'),
        "timestamp",
        lit('","details":'),
        "details",
        lit("}"),
    )
    return events.select(concat(*json_parts).alias("value"))
