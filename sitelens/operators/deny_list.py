"""Detect requests that bypass the country deny list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    countDistinct,
    create_map,
    explode,
    lit,
    struct,
    try_element_at,
    when,
)

from sitelens.functions import headers, times
from sitelens.operators.handlers import (
    DENIED_COUNTRIES,
    LOGGED_PROFILE,
    is_supported_method,
    deduplicate_requests,
)
from sitelens.plans.lineage import materialize
from sitelens.plans.ordering import with_last_value


def find_near_misses(
    log: DataFrame, denied_countries: tuple[str, ...] = DENIED_COUNTRIES
) -> DataFrame:
    """Find header values that match a denied country only after trimming and ignoring ASCII case."""
    country_lookup = create_map(
        *(lit(text) for name in denied_countries for text in (name.lower(), name))
    )
    trimmed = headers.strip(col("x_country"))
    near_misses = (
        log.filter(is_supported_method() & ~col("x_country").isin(*denied_countries))
        .withColumn(
            "listed_country",
            try_element_at(country_lookup, headers.ascii_lower(trimmed)),
        )
        .filter(col("listed_country").isNotNull())
    )
    matches_after_trim = (trimmed == col("listed_country")).alias("caught_by_trimming")
    return (
        deduplicate_requests(near_misses, "x_country", "listed_country", "client_ip")
        .groupBy("x_country", "listed_country", matches_after_trim)
        .agg(
            count("*").alias("requests"), countDistinct("client_ip").alias("addresses")
        )
    )


def _filter_requests_near_denials(log: DataFrame, lookback_micros: int) -> DataFrame:
    """Keep GET requests whose IP address was denied in the same or the previous time bucket."""
    bucket = times.time_bucket(col("ts"), lookback_micros)
    denials = log.filter(LOGGED_PROFILE.is_denied())
    denial_buckets = denials.select(
        "client_ip", explode(array(bucket, bucket + 1)).alias("slot")
    ).distinct()
    requests = log.filter(is_supported_method()).withColumn("slot", bucket)
    return requests.join(
        materialize(denial_buckets), ["client_ip", "slot"], "left_semi"
    )


def find_evasions(log: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Match allowed GET requests to the latest earlier denial of their IP within ``within_seconds``.

    Requests near a denial are evenly range-partitioned by IP address and time, so a hot gateway IP
    is spread over many tasks, even if all of its requests arrive in one burst.
    """
    lookback_micros = within_seconds * times.SECOND
    requests = deduplicate_requests(
        _filter_requests_near_denials(log, lookback_micros),
        "client_ip",
        "ts",
        LOGGED_PROFILE.country().alias("country"),
        LOGGED_PROFILE.is_denied().alias("denied"),
    )
    # Denials sort last on timestamp ties, so allowed requests only match strictly earlier denials.
    sort_cols = ["client_ip", "ts", "denied", "request_id"]
    denial = when(col("denied"), struct("client_ip", "ts", "request_id", "country"))
    gap_micros = times.micros_between(col("denial.ts"), col("ts"))
    return (
        with_last_value(requests, sort_cols, denial, "denial")
        .filter(
            ~col("denied")
            & (col("denial.client_ip") == col("client_ip"))
            & (gap_micros <= lookback_micros)
        )
        .select(
            "request_id",
            "client_ip",
            "country",
            col("denial.request_id").alias("denied_request_id"),
            col("denial.country").alias("denied_country"),
            (gap_micros / times.SECOND).alias("gap_seconds"),
        )
    )
