"""Clickstream analysis by client IP: page transitions and peak request rates.

To handle skew, both operators range-partition the requests of a gateway (a high-volume IP) by IP
and time, which spreads them over many tasks even if they all arrive in one burst.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    countDistinct,
    dense_rank,
    explode,
    lit,
    size,
    struct,
    timestamp_micros,
    try_validate_utf8,
    unix_micros,
    when,
)

from sitelens.functions import times
from sitelens.operators import links
from sitelens.operators.handlers import LOGGED_PROFILE, deduplicate_requests
from sitelens.plans.lineage import materialize
from sitelens.plans.ordering import with_last_value, with_exclusive_prefix_sum
from sitelens.plans.skew import (
    materialize_lookup,
    prefilter_by_keys,
    estimate_num_partitions,
)

# An IP with more log rows is treated as a gateway. The threshold is well below one task's capacity.
MAX_ROWS_PER_ADDRESS = 10_000


def extract_page_views(log: DataFrame, objects: DataFrame) -> DataFrame:
    """Return ``request_id, client_ip, ts, page`` for each page view served by the logging handler."""
    store_requests = log.filter(LOGGED_PROFILE.reaches_store()).withColumn(
        "page", LOGGED_PROFILE.object_key()
    )
    stored_pages = links.select_pages(objects).select(col("name").alias("page"))
    # Deduplicate first. After the join, all views of a popular page would be compared in one task.
    requests = deduplicate_requests(store_requests, "client_ip", "ts", "page")
    return requests.join(stored_pages, "page", "left_semi").select(requests.columns)


def _count_transitions(views: DataFrame, timeout_micros: int) -> DataFrame:
    view = struct("client_ip", "ts", "page")
    gap = times.micros_between(col("before.ts"), col("ts"))
    is_same_session = (col("before.client_ip") == col("client_ip")) & (
        gap <= timeout_micros
    )
    source = when(is_same_session, col("before.page")).otherwise("")
    return (
        with_last_value(
            views, ["client_ip", "ts", "request_id"], view, "before", inclusive=False
        )
        .groupBy(source.alias("src"), col("page").alias("dst"))
        .agg(count("*").alias("views"))
    )


def compute_click_paths(
    log: DataFrame, objects: DataFrame, timeout_seconds: int = 1800
) -> DataFrame:
    """Count transitions between consecutive page views as ``src, dst, kind, views, share``.

    ``src`` is the IP's previous page, or '' if there is none within ``timeout_seconds``. ``share`` is the
    fraction of all transitions from ``src``. ``kind`` is 'entry' without a source, 'reload' for the same
    page, 'link' if the source is UTF-8 text that links to ``dst`` by its exact name, and otherwise 'jump'.
    """
    transitions = materialize(
        _count_transitions(
            extract_page_views(log, objects), timeout_seconds * times.SECOND
        )
    )
    # Materialize so that the join below is a plain join, in which a skewed source can be split.
    totals = materialize(transitions.groupBy("src").agg(F.sum("views").alias("total")))
    html = try_validate_utf8(col("content").cast("string"))
    sources = prefilter_by_keys(
        links.select_pages(objects), totals.select(col("src").alias("name"))
    )
    edges = links.build_candidate_edges(
        links.extract_link_targets(sources.withColumn("html", html))
    )
    kind = (
        when(col("src") == "", "entry")
        .when(col("src") == col("dst"), "reload")
        .when(col("is_linked"), "link")
        .otherwise("jump")
    )
    return (
        transitions.join(
            edges.withColumn("is_linked", lit(True)), ["src", "dst"], "left"
        )
        .join(totals, "src")
        .select(
            "src",
            "dst",
            kind.alias("kind"),
            "views",
            (col("views") / col("total")).alias("share"),
        )
    )


def _find_peaks_by_sweep(requests: DataFrame, length: int) -> DataFrame:
    """Return ``client_ip, requests, peak_start, peak_requests`` for windows of ``length`` microseconds.

    Uses a sweep line over the window start: a request enters (+1) just after ``ts - length`` and exits
    (-1) just after ``ts``. The running total before an exit is the count of the window starting at that
    request. Each IP's events sum to zero, so a single global prefix sum works for all IPs.
    """
    events = requests.selectExpr(
        "client_ip",
        "request_id",
        f"stack(2, unix_micros(ts) - {length}, 1, unix_micros(ts), -1) AS (start, step)",
    )
    window_counts = with_exclusive_prefix_sum(
        events, ["client_ip", "start", "step", "request_id"], "step", "held"
    )
    earliest_peak = F.max(struct("held", (-col("start")).alias("earliness")))
    return (
        window_counts.filter("step < 0")
        .groupBy("client_ip")
        .agg(count("*").alias("requests"), earliest_peak.alias("peak"))
        .withColumn("peak_start", timestamp_micros(-col("peak.earliness")))
        .selectExpr("client_ip", "requests", "peak_start", "peak.held AS peak_requests")
    )


def _gateway_peaks(log: DataFrame, length: int) -> DataFrame:
    """Find peak windows for IPs of any request volume, at the cost of several shuffles."""
    peaks = materialize(
        _find_peaks_by_sweep(deduplicate_requests(log, "client_ip", "ts"), length)
    )
    # A window overlaps at most two time buckets of its length. Joining on those spreads a gateway across tasks.
    bucket = times.time_bucket(col("peak_start"), length)
    return (
        log.withColumn("slot", times.time_bucket(col("ts"), length))
        .join(
            peaks.withColumn("slot", explode(array(bucket, bucket + 1))),
            ["client_ip", "slot"],
        )
        .filter(
            times.micros_between(col("peak_start"), col("ts")).between(0, length - 1)
        )
        .groupBy(peaks.columns)
        .agg(countDistinct("path").alias("peak_paths"))
    )


def _find_peaks_by_window(log: DataFrame, length: int) -> DataFrame:
    """Find peak windows with one shuffle and one sort, for IPs whose requests fit in a single task.

    Each IP's requests are dense-ranked in time order, so duplicates share a rank. A window's request
    count is the number of ranks from its first request to the last one before its end.
    """
    requests = log.select(
        "client_ip", "request_id", "path", unix_micros("ts").alias("start")
    )
    num_partitions = estimate_num_partitions(requests)
    partitioned = (
        requests.repartition(num_partitions, "client_ip")
        if num_partitions
        else requests
    )
    ip_window = Window.partitionBy("client_ip")
    lookahead_window = ip_window.orderBy("start").rangeBetween(
        Window.unboundedPreceding, length - 1
    )
    peak_candidate = when(
        col("start").isNotNull(), struct("held", (-col("start")).alias("earliness"))
    )
    peak_start = -col("peak.earliness")
    return (
        partitioned.withColumn(
            "number",
            dense_rank().over(ip_window.orderBy("start", "request_id")).cast("long"),
        )
        .withColumn("held", F.max("number").over(lookahead_window) - col("number") + 1)
        .withColumns(
            {
                "requests": F.max("number").over(ip_window),
                "peak": F.max(peak_candidate).over(ip_window),
            }
        )
        .filter((col("start") - peak_start).between(0, length - 1))
        .withColumns(
            {
                "peak_start": timestamp_micros(peak_start),
                "peak_requests": col("peak.held"),
            }
        )
        .groupBy("client_ip", "requests", "peak_start", "peak_requests")
        # The sets are small here, and ``countDistinct`` would need four hash tables in the same task.
        .agg(size(collect_set("path")).cast("long").alias("peak_paths"))
    )


def peak_rates(log: DataFrame, seconds: int = 60) -> DataFrame:
    """Return ``client_ip, requests, peak_start, peak_requests, peak_paths`` for each IP's busiest window.

    A window covers ``[ts, ts + seconds)``, starting at one of the IP's requests. Ties go to the
    earliest window, and ``peak_paths`` is its number of distinct raw paths.
    """
    if seconds <= 0:
        raise ValueError("a span must last at least a second")
    length = seconds * times.SECOND
    log = log.filter(col("client_ip").isNotNull())
    ip_counts = log.groupBy("client_ip").count()
    gateways = materialize_lookup(
        ip_counts.filter(col("count") > MAX_ROWS_PER_ADDRESS).select("client_ip")
    )
    visitor_peaks = _find_peaks_by_window(
        log.join(gateways, "client_ip", "left_anti"), length
    )
    return visitor_peaks.unionByName(
        _gateway_peaks(log.join(gateways, "client_ip", "left_semi"), length)
    )
