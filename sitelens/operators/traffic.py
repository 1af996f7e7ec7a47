"""Reports on a raw request log. Requests are deduplicated, and days are in UTC.

Handler-dependent logic uses the logging handler's profile. Exact distinct counts are shuffled
by group and value together, so a skewed group does not end up in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    desc,
    lit,
    octet_length,
    when,
)

from sitelens.functions import headers, times, urls
from sitelens.operators import handlers
from sitelens.operators.clients import with_income_range
from sitelens.operators.handlers import LOGGED_PROFILE, deduplicate_requests
from sitelens.plans.ordering import top_k_per_group


def _day() -> Column:
    return times.utc_day(col("ts")).alias("day")


def _audience_aggregates() -> list[Column]:
    return [
        count("*").alias("requests"),
        count_if("denied").alias("denied"),
        countDistinct("client_ip").alias("addresses"),
    ]


def count_page_visits(log: DataFrame) -> DataFrame:
    """Count GET requests per undecoded path as ``name, requests``, ignoring query string and status."""
    name = urls.strip_leading_slashes(col("path")).alias("name")
    requests = deduplicate_requests(log.filter(handlers.is_supported_method()), name)
    return requests.groupBy("name").agg(count("*").alias("requests"))


def aggregate_traffic_by_day_part(log: DataFrame) -> DataFrame:
    """Count requests, denials and distinct IPs per day and day part (morning, afternoon or evening)."""
    day_part = times.day_part(col("ts")).alias("day_part")
    requests = deduplicate_requests(
        log, _day(), day_part, LOGGED_PROFILE.is_denied().alias("denied"), "client_ip"
    )
    return requests.groupBy("day", "day_part").agg(*_audience_aggregates())


def aggregate_daily_loads(log: DataFrame) -> DataFrame:
    """Count requests, denials and late arrivals per load date (``last_load``), event day and country."""
    requests = deduplicate_requests(
        log,
        times.utc_day(col("logged_at")).alias("last_load"),
        _day(),
        LOGGED_PROFILE.country().alias("country"),
        LOGGED_PROFILE.is_denied().alias("denied"),
    )
    return requests.groupBy("last_load", "day", "country").agg(
        count("*").alias("requests"),
        count_if("denied").alias("denied"),
        count_if(col("last_load") > col("day")).alias("late"),
    )


def daily_status_report(log: DataFrame, objects: DataFrame) -> DataFrame:
    """Report logged requests, distinct targets and share of daily traffic per day and status."""
    request_counts = handlers.preaggregate_requests(
        log.filter(handlers.is_logged()), _day()
    )
    return (
        handlers.classify_requests(request_counts, objects, LOGGED_PROFILE)
        .groupBy("day", "status")
        .agg(
            F.sum("requests").alias("requests"),
            countDistinct(handlers.target()).alias("targets"),
        )
        .withColumn(
            "share", col("requests") / F.sum("requests").over(Window.partitionBy("day"))
        )
    )


def aggregate_audience(log: DataFrame, income_ranges: DataFrame) -> DataFrame:
    """Count requests, denials and distinct IPs by each of country, gender, age decade and income range."""
    age = col("age")
    dimensions = {
        "country": col("country"),
        "gender": col("gender"),
        "age_decade": when(age > 0, age - age % 10),
        "income_range": col("income_range_id"),
    }
    dimension_cols = [
        coalesce(value.cast("string"), lit("unknown")).alias(name)
        for name, value in dimensions.items()
    ]
    denied = LOGGED_PROFILE.is_denied().alias("denied")
    parsed_requests = with_income_range(handlers.parse_requests(log), income_ranges)
    return (
        deduplicate_requests(parsed_requests, "client_ip", denied, *dimension_cols)
        .unpivot(["client_ip", "denied"], list(dimensions), "dimension", "value")
        .groupBy("dimension", "value")
        .agg(*_audience_aggregates())
    )


def summarize_header_quality(log: DataFrame) -> DataFrame:
    """Count requests and distinct values per header and verdict, showing what parsing would default or alter."""
    header_cols = ["x_country", "x_gender", "x_age", "x_income"]
    value = col("value")
    is_numeric_header = col("header").isin("x_age", "x_income")
    verdict = (
        when(value.isNull(), "absent")
        .when(headers.strip(value) == "", "blank")
        .when(
            is_numeric_header & headers.try_parse_integer(value).isNull(), "not_integer"
        )
        .when(headers.strip(value) != value, "padded")
        .otherwise("ok")
    )
    return (
        deduplicate_requests(log, *header_cols)
        .unpivot([], header_cols, "header", "value")
        .groupBy("header", "value")
        .agg(count("*").alias("requests"))
        .groupBy("header", verdict.alias("verdict"))
        .agg(
            F.sum("requests").alias("requests"), count("value").alias("distinct_values")
        )
    )


def _get_storage_reads(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return requests that query the object store without a storage error, with their ``object_key``."""
    reads = log.filter(
        handlers.is_supported_method()
        & ~LOGGED_PROFILE.is_denied()
        & ~handlers.has_storage_error()
    )
    return deduplicate_requests(
        reads, LOGGED_PROFILE.object_key().alias("object_key"), *columns
    )


def _aggregate_requests_by_key(log: DataFrame) -> DataFrame:
    """Pre-aggregate to one row per requested key to avoid hot keys in the join with the objects."""
    return (
        _get_storage_reads(log, "client_ip", "ts")
        .groupBy("object_key")
        .agg(
            count("*").alias("requests"),
            countDistinct("client_ip").alias("addresses"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )


def aggregate_object_traffic(log: DataFrame, objects: DataFrame) -> DataFrame:
    """Return requests and bytes served for every stored object, with zeros if it was never fetched."""
    sizes = objects.select(
        "name", octet_length("content").cast("bigint").alias("size_bytes")
    )
    return (
        sizes.join(
            _aggregate_requests_by_key(log), col("name") == col("object_key"), "left"
        )
        .fillna(0, ["requests", "addresses"])
        .selectExpr(
            "name",
            "size_bytes",
            "requests AS served",
            "size_bytes * requests AS bytes_served",
            "addresses",
            "last_seen AS last_served",
        )
    )


def missing_objects(log: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the requested keys that do not exist in the object store."""
    return _aggregate_requests_by_key(log).join(
        objects, col("object_key") == col("name"), "left_anti"
    )


def get_top_files_per_country(
    log: DataFrame, objects: DataFrame, k: int = 5
) -> DataFrame:
    """Return the k most served objects per country, breaking ties by key in code point order."""
    served = (
        _get_storage_reads(log, LOGGED_PROFILE.country().alias("country"))
        .groupBy("country", "object_key")
        .agg(count("*").alias("served"))
        .join(objects, col("object_key") == col("name"), "left_semi")
    )
    top = top_k_per_group(served, ["country"], [desc("served"), "object_key"], k)
    return top.select("country", "position", "object_key", "served")
