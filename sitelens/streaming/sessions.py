"""Sessionize streaming requests by client IP.

Time is bucketed into slots as long as the session gap. Requests from one IP in the same slot
always belong to one session, so they are pre-aggregated and sessions are built from slots. This
avoids skew: a gateway with a third of the traffic has no more rows to sort than any steadily
active client. Unlike with ``session_window``, a session's paths are never collected into one row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sequence,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from sitelens.functions import times
from sitelens.operators.handlers import deduplicate_requests
from sitelens.plans.lineage import save_with_metrics
from sitelens.plans.skew import prefilter_by_keys
from sitelens.sources import filesystem
from sitelens.sources.merges import REQUEST_DEDUP_STATE
from sitelens.sources.store import Batch, BatchStore, Table
from sitelens.streaming.runner import start_batch_sink

# A session merged into an earlier one is replaced by a tombstone (a row with null requests).
SESSIONS = Table(
    "sessions",
    "client_ip string, session_start timestamp, session_end timestamp, requests bigint, "
    "paths bigint",
    key=("client_ip", "session_start"),
    clock="unix_micros(session_end)",
)
# Each path is stored once per session. Its slot still maps to the session if late data moves the start.
SESSION_PATHS = Table(
    "session_paths",
    "client_ip string, session_start timestamp, slot bigint, path string",
    clock="slot",
)


def _drop_tombstones(sessions: DataFrame) -> DataFrame:
    return sessions.filter(col("requests").isNotNull())


def read_sessions(store: BatchStore) -> DataFrame:
    """Return all sessions so far, including open ones."""
    return _drop_tombstones(store.read(SESSIONS))


def _build_intervals(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Union per-slot request aggregates and stored sessions as ``start``/``end`` intervals."""
    new_intervals = requests.groupBy("client_ip", "slot").agg(
        F.min("ts").alias("start"),
        F.max("ts").alias("end"),
        count("*").alias("requests"),
        lit(True).alias("changed"),
    )
    stored_intervals = sessions.selectExpr(
        "client_ip",
        "session_start AS start",
        "session_end AS end",
        "requests",
        "false AS changed",
        "paths",
    )
    return new_intervals.drop("slot").unionByName(
        stored_intervals, allowMissingColumns=True
    )


def _merge_intervals(intervals: DataFrame, gap: int) -> DataFrame:
    """Merge intervals and return the changed sessions, plus tombstones for superseded ones.

    ``parts`` counts the stored sessions merged into a session, and ``paths`` sums their path counts.
    """
    client_window = Window.partitionBy("client_ip").orderBy("start", "changed")
    prev_max_end = F.max("end").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = times.micros_between(prev_max_end, col("start")) <= gap
    session = "struct(session_start, end, requests, changed, paths)"
    tombstone = "struct(start AS session_start, end, NULL AS requests, true AS changed, NULL AS paths)"
    rows_expr = f"IF(NOT changed AND start > session_start, array({session}, {tombstone}), array({session}))"
    return (
        intervals.withColumn("opens", when(within_gap, None).otherwise(col("start")))
        .withColumn("session_start", F.max("opens").over(client_window))
        .select("client_ip", inline(expr(rows_expr)))
        .groupBy(*SESSIONS.key)
        .agg(
            F.max("end").alias("session_end"),
            F.sum("requests").alias("requests"),
            F.max("changed").alias("changed"),
            F.sum("paths").alias("paths"),
            count("paths").alias("parts"),
        )
        .filter("changed")
    )


def _get_session_paths(
    sessions: DataFrame, slot_paths: DataFrame, gap: int
) -> DataFrame:
    """Return each session's distinct paths. Sessions of the same client never share a slot."""
    first_slot, last_slot = (
        times.time_bucket(col(bound), gap) for bound in ("session_start", "session_end")
    )
    return (
        sessions.withColumn("slot", explode(sequence(first_slot, last_slot)))
        .join(slot_paths, ["client_ip", "slot"])
        .groupBy(*SESSIONS.key, "path")
        .agg(F.max("slot").alias("slot"))
    )


def _with_path_count(
    sessions: DataFrame, paths: DataFrame, count_col: str
) -> DataFrame:
    counts = paths.groupBy(*SESSIONS.key).agg(count("*").alias(count_col))
    return sessions.join(counts, list(SESSIONS.key), "left")


def _upsert_sessions(
    sessions: DataFrame, requests: DataFrame, gap: int, store: BatchStore, batch: Batch
) -> None:
    """Append each session's new paths and upsert the sessions with updated path counts."""
    sessions, metrics = save_with_metrics(
        sessions,
        since=F.min(
            when(col("parts") > 0, times.time_bucket(col("session_start"), gap))
        ),
        joined=count_if(col("parts") > 1),
    )
    live_sessions = _drop_tombstones(sessions)
    stored_paths = store.read_since(SESSION_PATHS, metrics["since"]).drop(
        "session_start"
    )
    new_paths = _get_session_paths(live_sessions, requests, gap)
    if metrics["since"] is not None:
        seen_paths = _get_session_paths(
            live_sessions,
            prefilter_by_keys(stored_paths, requests.select("path", "client_ip")),
            gap,
        )
        new_paths = new_paths.join(seen_paths, [*SESSIONS.key, "path"], "left_anti")
    if metrics["joined"]:
        # Sessions merged by a late request may share paths, so recompute their distinct count.
        sessions = _with_path_count(
            sessions,
            _get_session_paths(sessions.filter("parts > 1"), stored_paths, gap),
            "united",
        )
        sessions = sessions.withColumn("paths", coalesce("united", "paths"))
    sessions = _with_path_count(
        sessions, batch.write(SESSION_PATHS, new_paths), "added"
    )
    batch.write(
        SESSIONS,
        sessions.withColumn("paths", expr("coalesce(paths + added, paths, added)")),
    )


def track_sessions(
    log: DataFrame,
    store: BatchStore,
    gap_minutes: int = 30,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``SESSIONS``. Inactivity longer than the gap ends a session; a late row may merge two."""
    filesystem.record_or_validate_parameters(
        store.spark, store.root, gap_minutes=gap_minutes
    )
    gap = gap_minutes * times.MINUTE
    slot = times.time_bucket(col("ts"), gap)

    def write_batch(df: DataFrame, batch: Batch) -> None:
        requests, metrics = save_with_metrics(
            deduplicate_requests(df, "client_ip", "ts", "path").withColumn(
                "slot", slot
            ),
            time=F.min(unix_micros("ts")) - gap,
        )
        recent_sessions = _drop_tombstones(store.read_since(SESSIONS, metrics["time"]))
        _upsert_sessions(
            _merge_intervals(_build_intervals(requests, recent_sessions), gap),
            requests,
            gap,
            store,
            batch,
        )

    request_stream = log.select(*REQUEST_DEDUP_STATE.columns, "client_ip", "ts", "path")
    return start_batch_sink(
        request_stream, store, write_batch, interval, REQUEST_DEDUP_STATE
    )
