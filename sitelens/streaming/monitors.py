"""Streaming jobs that monitor requests for errors, repeat offenders and heavy hitters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    inline,
    sort_array,
    struct,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from sitelens.functions import times
from sitelens.operators import handlers
from sitelens.operators.sketches import get_sketch_capacity
from sitelens.plans.ordering import top_k_per_group
from sitelens.sources.merges import REQUEST_DEDUP_STATE, merge_with_existing
from sitelens.sources.store import Batch, BatchStore, Table
from sitelens.sources.tables import SCHEMAS
from sitelens.streaming.runner import start_aggregate_sink, start_batch_sink

LATE_REQUESTS = Table("late_requests", SCHEMAS["request_log"])
ERROR_WINDOWS = Table(
    "error_windows",
    "window_start timestamp, zone string, requests bigint, errors bigint, error_rate double",
    key=("window_start", "zone"),
    clock="unix_micros(window_start)",
)
OFFENDERS = Table(
    "offenders",
    "client_ip string, day date, denied bigint, "
    "earliest array<struct<ts: timestamp, request_id: bigint>>",
    key=("client_ip", "day"),
    clock="unix_date(day)",
)
ALERTS = Table(
    "alerts",
    "client_ip string, day date, alert_request_id bigint, alert_time timestamp, denied bigint",
    key=("client_ip", "day"),
)
HEAVY_HITTERS = Table(
    "heavy_hitters", "kind string, item string, estimate bigint, total bigint"
)


def watch_storage_errors(
    log: DataFrame,
    store: BatchStore,
    length: str = "10 minutes",
    slide: str = "5 minutes",
    late_after_seconds: int = 600,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the storage error rate per zone and sliding window in ``ERROR_WINDOWS``.

    Requests logged more than ``late_after_seconds`` after their event time go to ``LATE_REQUESTS`` instead.
    Lateness is computed per row, so unlike a watermark it does not depend on batch boundaries.
    """
    delay = times.micros_between(col("ts"), col("logged_at"))
    is_late = delay > late_after_seconds * times.SECOND
    zone = handlers.zone().alias("zone")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch.write(LATE_REQUESTS, batch_df.filter(is_late).distinct())
        updates = (
            handlers.deduplicate_requests(
                batch_df.filter(~is_late), "ts", zone, "storage_error"
            )
            .groupBy(window("ts", length, slide)["start"].alias("window_start"), "zone")
            .agg(
                count("*").alias("requests"), count_if("storage_error").alias("errors")
            )
        )
        windows = merge_with_existing(
            updates,
            ERROR_WINDOWS,
            store,
            requests=F.sum("requests"),
            errors=F.sum("errors"),
        )
        batch.write(
            ERROR_WINDOWS, windows.withColumn("error_rate", expr("errors / requests"))
        )

    return start_batch_sink(log, store, write_batch, interval, REQUEST_DEDUP_STATE)


def _aggregate_denials(denials: DataFrame, limit: int) -> DataFrame:
    """Return the denial count and the earliest ``limit`` denials per client IP and day."""
    group_keys = list(OFFENDERS.key)
    earliest_denials = (
        top_k_per_group(denials, group_keys, ["ts", "request_id"], limit)
        .groupBy(*group_keys)
        .agg(sort_array(collect_list(struct("ts", "request_id"))).alias("earliest"))
    )
    return (
        denials.groupBy(*group_keys)
        .agg(count("*").alias("denied"))
        .join(earliest_denials, group_keys)
    )


def alert_repeat_offenders(
    log: DataFrame, store: BatchStore, threshold: int = 5, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row in ``ALERTS`` per client IP and day with at least ``threshold`` denials.

    The alert references the denial that reached the threshold, so late data can move it earlier.
    The state per client IP and day is limited to a count and the first ``threshold`` denials.
    """
    day = times.utc_day(col("ts")).alias("day")
    earliest_denials = F.slice(
        sort_array(flatten(collect_list("earliest"))), 1, threshold
    )
    triggering_denial = col("earliest")[threshold - 1]

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        updates = _aggregate_denials(
            handlers.deduplicate_requests(batch_df, "client_ip", day, "ts"), threshold
        )
        offenders = merge_with_existing(
            updates, OFFENDERS, store, denied=F.sum("denied"), earliest=earliest_denials
        )
        alerts = batch.write(OFFENDERS, offenders).filter(col("denied") >= threshold)
        alert_columns = {
            "alert_request_id": triggering_denial["request_id"],
            "alert_time": triggering_denial["ts"],
        }
        batch.write(ALERTS, alerts.withColumns(alert_columns))

    denied_requests = log.filter(handlers.LOGGED_PROFILE.is_denied()).select(
        *REQUEST_DEDUP_STATE.columns, "client_ip", "ts"
    )
    return start_batch_sink(
        denied_requests, store, write_batch, interval, REQUEST_DEDUP_STATE
    )


def track_heavy_hitters(
    log: DataFrame,
    store: BatchStore,
    share: float = 0.005,
    error: float = 0.001,
    interval: str | None = None,
) -> StreamingQuery:
    """After each micro-batch, write the client IPs and paths that make up at least ``share`` of all rows.

    Rows are not deduplicated. The only state is one frequent-items sketch per kind, whose
    estimation error is at most ``error`` times the total count.
    """
    top_k_sql = f"approx_top_k(item, {int(1 / (share - 2 * error))}, {get_sketch_capacity(error)})"
    heavy_hitters = (
        log.selectExpr("stack(2, 'address', client_ip, 'path', path) AS (kind, item)")
        .groupBy("kind")
        .agg(count("*").alias("total"), expr(top_k_sql).alias("frequent"))
        .select("kind", inline("frequent").alias("item", "estimate"), "total")
        .filter(col("estimate") >= col("total") * (share - error))
    )
    return start_aggregate_sink(
        heavy_hitters, store, HEAVY_HITTERS, "complete", interval
    )


def read_heavy_hitters(store: BatchStore) -> DataFrame:
    """Read the latest batch written by :func:`track_heavy_hitters`."""
    return store.read(HEAVY_HITTERS, store.batches()[-1:])
