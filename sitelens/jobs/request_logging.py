"""Maintain the requests table, its child table of failures and the topic of denied requests."""

from pyspark.sql import DataFrame

from sitelens.jobs.request_handling import TOPIC
from sitelens.operators import handlers, messages
from sitelens.sources.merges import REQUEST_DEDUP_STATE, deduplicate_across_batches
from sitelens.sources.store import Batch, BatchStore, Table

REQUESTS = Table(
    "requests",
    "request_id bigint, country string, client_ip string, gender string, age bigint, "
    "income bigint, is_banned boolean, time_of_day timestamp, requested_file string",
)
FAILED_REQUESTS = Table(
    "failed_requests",
    "time_of_request timestamp, requested_file string, error_code int, request_id bigint",
)
LOG_COLUMNS = (
    "ts",
    "client_ip",
    "x_gender",
    "x_age",
    "x_income",
    *handlers.DECISION_COLUMNS,
)


def record_requests(log: DataFrame, objects: DataFrame, batch: Batch) -> None:
    """Write raw requests to the three outputs. ``log`` must contain only requests not yet logged.

    Each step scans only the columns it needs, which is cheaper than materializing the log.
    """
    requests = batch.write(REQUESTS, handlers.build_request_rows(log))
    object_names = handlers.prefilter_objects(log, objects, handlers.LOGGED_PROFILE)
    batch.write(FAILED_REQUESTS, handlers.build_failed_request_rows(log, object_names))
    batch.write(TOPIC, messages.to_deliveries(handlers.build_banned_events(requests)))


def log_requests(log: DataFrame, objects: DataFrame, store: BatchStore) -> None:
    """Append a raw log to the outputs as one batch, skipping requests that are already logged."""
    with store.new_batch() as batch:
        record_requests(
            deduplicate_across_batches(log, REQUEST_DEDUP_STATE, store, batch),
            objects,
            batch,
        )


def read_logged_requests(store: BatchStore) -> DataFrame:
    """Read all logged requests, with an ``error_code`` for those that failed."""
    failures = store.read(FAILED_REQUESTS).select("request_id", "error_code")
    return store.read(REQUESTS).join(failures, "request_id", "left")
