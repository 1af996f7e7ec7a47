"""Queries for request handling, logging and reporting over the raw request log."""

from pyspark.sql import DataFrame, SparkSession

from sitelens.jobs import archive, request_handling, upserts
from sitelens.jobs import request_logging as logging_job
from sitelens.operators import deny_list, handlers, sketches, traffic, visitors, zones
from sitelens.plans.lineage import scratch_path
from sitelens.sources.store import BatchStore
from sitelens.sources.tables import read_table


def _read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_log")


def _read_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bucket_objects")


def _run_handler(
    spark: SparkSession, data_dir: str, profile: handlers.HandlerProfile
) -> DataFrame:
    return request_handling.handle_requests(
        _read_request_log(spark, data_dir),
        _read_objects(spark, data_dir),
        profile,
        scratch_path(spark, profile.name),
    )


def function_request_handling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serverless handler's response to each request and write its audit log and messages."""
    responses = _run_handler(spark, data_dir, handlers.FUNCTION_PROFILE)
    return responses.select("request_id", "object_key", "status", "reason")


def basic_request_handling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basic file server's response to each request and write its denial messages."""
    responses = _run_handler(spark, data_dir, handlers.BASIC_PROFILE)
    return responses.select(
        "request_id", "object_key", "status", "reason", "content_bytes"
    )


def zonal_request_handling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load-balanced server's response to each request and write its denial messages."""
    return _run_handler(spark, data_dir, handlers.ZONAL_PROFILE).select(
        "request_id", "zone", "status", "reason"
    )


def request_logging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log into the request and failure tables and the topic; return requests with their failures."""
    store = BatchStore(spark, scratch_path(spark, "logged"))
    logging_job.log_requests(
        _read_request_log(spark, data_dir), _read_objects(spark, data_dir), store
    )
    return logging_job.read_logged_requests(store)


def failed_request_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time, target and error code of each request that fails in the logging handler."""
    return handlers.build_failed_request_rows(
        _read_request_log(spark, data_dir), _read_objects(spark, data_dir)
    )


def request_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a daily archive incrementally, compact it and return its deduplicated requests."""
    return archive.archive_requests(
        _read_request_log(spark, data_dir), scratch_path(spark, "archive")
    ).read()


def audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the serverless handler's audit events as JSON Lines and return them."""
    output_path = scratch_path(spark, "audit")
    return request_handling.write_audit_log(
        _read_request_log(spark, data_dir), _read_objects(spark, data_dir), output_path
    )


def forbidden_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message that each of the four handlers publishes for a denied request."""
    return handlers.build_forbidden_events(
        _read_request_log(spark, data_dir), *handlers.PROFILES.values()
    )


def handler_status_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests for each combination of the four handlers' status codes."""
    return handlers.compare_handler_statuses(
        _read_request_log(spark, data_dir), _read_objects(spark, data_dir)
    )


def header_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the absent, blank, padded and non-integer values of each client header."""
    return traffic.summarize_header_quality(_read_request_log(spark, data_dir))


def deny_list_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variants of denied country names that bypass the exact-match rule."""
    return deny_list.find_near_misses(_read_request_log(spark, data_dir))


def deny_list_evasion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests allowed within ten minutes after a denial for the same client IP."""
    return deny_list.find_evasions(_read_request_log(spark, data_dir))


def zone_hourly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request load and server errors per zone and hour."""
    return zones.aggregate_hourly_health(_read_request_log(spark, data_dir))


def zone_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over ten minutes in a zone's traffic and count other zones' requests during each gap."""
    return zones.detect_outages(_read_request_log(spark, data_dir))


def day_part_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests in the morning, afternoon and evening of each day."""
    return traffic.aggregate_traffic_by_day_part(_read_request_log(spark, data_dir))


def daily_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per day and status code."""
    return traffic.daily_status_report(
        _read_request_log(spark, data_dir), _read_objects(spark, data_dir)
    )


def daily_traffic_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic per country, built by upserting one batch per arrival day."""
    store = BatchStore(spark, scratch_path(spark, "daily-traffic"))
    upserts.merge_daily_traffic(_read_request_log(spark, data_dir), store)
    return store.read(upserts.DAILY_TRAFFIC)


def audience_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and denials by country, gender, age decade and income range."""
    income_ranges = read_table(spark, data_dir, "income_ranges")
    return traffic.aggregate_audience(_read_request_log(spark, data_dir), income_ranges)


def object_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests and bytes served for every stored object."""
    return traffic.aggregate_object_traffic(
        _read_request_log(spark, data_dir), _read_objects(spark, data_dir)
    )


def missing_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested object keys that do not exist in the bucket."""
    return traffic.missing_objects(
        _read_request_log(spark, data_dir), _read_objects(spark, data_dir)
    )


def top_files_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently served files per country."""
    return traffic.get_top_files_per_country(
        _read_request_log(spark, data_dir), _read_objects(spark, data_dir)
    )


def click_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between served pages and classify whether each follows a link."""
    return visitors.compute_click_paths(
        _read_request_log(spark, data_dir), _read_objects(spark, data_dir)
    )


def address_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each client IP's peak 60-second window, to detect crawlers and choose a rate limit."""
    return visitors.peak_rates(_read_request_log(spark, data_dir))


def distinct_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct client IPs per country, daily and over the trailing seven days."""
    return sketches.estimate_distinct_visitors(_read_request_log(spark, data_dir))


def income_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and quintiles of self-reported income per country using a sketch."""
    return sketches.estimate_income_quantiles(_read_request_log(spark, data_dir))
