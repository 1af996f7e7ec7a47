"""Upsert request logs into the IP directory and daily traffic tables."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sitelens.functions import times
from sitelens.operators import clients, handlers, traffic
from sitelens.plans.lineage import materialize
from sitelens.sources.merges import REQUEST_DEDUP_STATE, merge_with_existing
from sitelens.sources.store import BatchStore, Table

IP_DIRECTORY = Table(
    "ips",
    "ip_id bigint, client_ip string, country string, action string",
    key=("ip_id",),
)
DAILY_TRAFFIC = Table(
    "daily_traffic",
    "day date, country string, requests bigint, denied bigint, late bigint, last_load date",
    key=("day", "country"),
    clock="unix_date(day)",
)


def merge_addresses(ips: DataFrame, log: DataFrame, store: BatchStore) -> None:
    """Insert a log's new IP addresses into the directory and backfill missing countries.

    A new directory is seeded from ``ips``. Each merge writes only the changed rows,
    and ``action`` records the last operation on a row: 'kept', 'updated' or 'inserted'.
    """
    if not store.has(0):
        with store.new_batch(0) as batch:
            batch.write(IP_DIRECTORY, ips.withColumn("action", lit("kept")))
    with store.new_batch() as batch:
        batch.write(
            IP_DIRECTORY, clients.directory_changes(store.read(IP_DIRECTORY), log)
        )


def _arrived_between(start_date: date | None, end_date: date | None) -> Column:
    """Build an inclusive filter on arrival date that supports predicate pushdown."""
    logged_at = col("logged_at")
    start_filter = logged_at >= times.day_start(start_date) if start_date else lit(True)
    return (
        start_filter & (logged_at < times.day_start(end_date + timedelta(days=1)))
        if end_date
        else start_filter
    )


def merge_daily_traffic(
    log: DataFrame,
    store: BatchStore,
    since: date | None = None,
    until: date | None = None,
) -> None:
    """Merge unprocessed requests into the daily traffic table, one batch per arrival date.

    Late-arriving requests update the totals for their event date. Merged requests are tracked in the
    deduplication state, so reprocessing a date adds only its new requests. ``since`` and ``until``
    limit the range of arrival dates, which avoids rescanning a large log.
    """
    store.recover()
    log = log.filter(_arrived_between(since, until)).select(
        *REQUEST_DEDUP_STATE.columns, *handlers.DENIAL_COLUMNS
    )
    if store.batches():
        processed_requests = store.read_since(
            REQUEST_DEDUP_STATE, log.agg(REQUEST_DEDUP_STATE.earliest()).first()[0]
        )
        log = materialize(
            log.join(
                processed_requests.distinct(), REQUEST_DEDUP_STATE.columns, "left_anti"
            )
        )
    daily_loads = materialize(traffic.aggregate_daily_loads(log))
    sum_exprs = {name: F.sum(name) for name in ("requests", "denied", "late")}
    for load_date, min_event_day in sorted(
        daily_loads.groupBy("last_load").agg(DAILY_TRAFFIC.earliest()).collect()
    ):
        updates = daily_loads.filter(col("last_load") == load_date)
        totals = merge_with_existing(
            updates,
            DAILY_TRAFFIC,
            store,
            min_event_day,
            **sum_exprs,
            last_load=F.max("last_load")
        )
        with store.new_batch() as batch:
            batch.write(DAILY_TRAFFIC, totals)
            batch.write(
                REQUEST_DEDUP_STATE, log.filter(_arrived_between(load_date, load_date))
            )
