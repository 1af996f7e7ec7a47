"""Load, errors and outages of the zones behind the load balancer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lit,
    timestamp_seconds,
    when,
)

from sitelens.functions import times
from sitelens.operators.handlers import (
    ZONAL_PROFILE,
    is_supported_method,
    has_storage_error,
    deduplicate_requests,
    zone,
)
from sitelens.plans.lineage import materialize
from sitelens.plans.ordering import with_exclusive_prefix_sum
from sitelens.plans.skew import salted_join


def aggregate_hourly_health(log: DataFrame) -> DataFrame:
    """Aggregate requests, health checks, server errors and share of hourly load per hour and zone."""
    reaches_store = (
        is_supported_method()
        & ~ZONAL_PROFILE.is_health_check()
        & ~ZONAL_PROFILE.is_denied()
    )
    zone_counts = materialize(
        deduplicate_requests(
            log,
            times.hour_start(col("ts")).alias("hour_start"),
            zone().alias("zone"),
            ZONAL_PROFILE.is_health_check().alias("health_check"),
            (reaches_store & has_storage_error()).alias("server_error"),
        )
        .groupBy("hour_start", "zone")
        .agg(
            count("*").alias("requests"),
            count_if("health_check").alias("health_checks"),
            count_if("server_error").alias("server_errors"),
        )
    )
    hourly_totals = zone_counts.groupBy("hour_start").agg(
        F.sum("requests").alias("hour_requests")
    )
    return (
        salted_join(zone_counts, hourly_totals, ["hour_start"], "zone")
        .withColumn("load_share", col("requests") / col("hour_requests"))
        .drop("hour_requests")
    )


def _find_traffic_gaps(requests: DataFrame, threshold_micros: int) -> DataFrame:
    """Return ``zone, last_seen, back_at`` for each traffic gap longer than ``threshold_micros``.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    timestamps matter. A zone's window partition grows with the time range, not with its traffic.
    """
    buckets = requests.groupBy(
        "zone", times.time_bucket(col("ts"), threshold_micros)
    ).agg(F.min("ts").alias("back_at"), F.max("ts").alias("latest"))
    last_seen = lag("latest").over(Window.partitionBy("zone").orderBy("back_at"))
    return buckets.select("zone", last_seen.alias("last_seen"), "back_at").filter(
        times.micros_between(col("last_seen"), col("back_at")) > threshold_micros
    )


def _count_cumulative_requests(requests: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Count the requests at and before each boundary timestamp as ``ts, requests, before``.

    Each second without a boundary is rolled up into one row, which keeps the sorted table small.
    """
    second = times.time_bucket(col("ts"), times.SECOND).alias("second")
    boundary_seconds = materialize(
        boundaries.select(second, lit(True).alias("marked")).distinct()
    )
    rollup_ts = when(col("marked"), col("ts")).otherwise(timestamp_seconds("second"))
    counts = (
        deduplicate_requests(requests, "ts")
        .select("ts", second)
        .join(boundary_seconds, "second", "left")
        .groupBy(rollup_ts.alias("ts"))
        .agg(count("*").alias("requests"))
    )
    return with_exclusive_prefix_sum(counts, ["ts"], "requests", "before")


def detect_outages(log: DataFrame, threshold_seconds: int = 600) -> DataFrame:
    """Return each zone's traffic gaps above the threshold, with other zones' request count during each."""
    requests = log.filter(col("zone_path").isNotNull()).withColumn("zone", zone())
    gaps = materialize(_find_traffic_gaps(requests, threshold_seconds * times.SECOND))
    cumulative_counts = _count_cumulative_requests(
        requests, gaps.selectExpr("stack(2, last_seen, back_at) AS ts")
    )
    gap_micros = times.micros_between(col("last_seen"), col("back_at"))
    return (
        gaps.join(
            cumulative_counts.selectExpr(
                "ts AS last_seen", "before + requests AS start"
            ),
            "last_seen",
        )
        .join(cumulative_counts.selectExpr("ts AS back_at", "before AS end"), "back_at")
        .select(
            "zone",
            "last_seen",
            "back_at",
            (gap_micros / times.SECOND).alias("silent_seconds"),
            (col("end") - col("start")).alias("other_requests"),
        )
    )
