"""Approximate aggregations using mergeable sketches, whose size is independent of the input size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from sitelens.functions import headers, times
from sitelens.operators import corpus
from sitelens.operators.degrees import unpivot_degrees
from sitelens.operators.handlers import LOGGED_PROFILE, deduplicate_requests

PERCENTILES = (20, 40, 50, 60, 80)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# The size of a KLL quantile sketch whose rank error is about 0.1%.
_KLL_SIZE = 2048
# Corpus-wide sketches are first merged in this many groups to avoid a single-task bottleneck.
_MERGE_GROUPS = 256


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def _quantile_array_sql() -> str:
    return f"array({', '.join(f'{percent / 100}D' for percent in PERCENTILES)})"


def _explode_percentiles(values_col: str, output_col: str) -> Column:
    return inline(arrays_zip(lit(list(PERCENTILES)), values_col)).alias(
        "percent", output_col
    )


def _distinct_sketch(value_col: str) -> Column:
    # Hash first because the sketch would skip empty strings.
    return hll_sketch_agg(xxhash64(value_col), _HLL_BITS)


def estimate_degree_quantiles(degrees: DataFrame) -> DataFrame:
    """Return ``direction, percent, nodes, degree``, with a rank error of at most 0.01% of the nodes."""
    estimates = expr(
        f"percentile_approx(degree, {_quantile_array_sql()}, 10000) AS estimates"
    )
    return (
        unpivot_degrees(degrees)
        .groupBy("direction")
        .agg(count("*").alias("nodes"), estimates)
        .select("direction", "nodes", _explode_percentiles("estimates", "degree"))
        .select("direction", "percent", "nodes", "degree")
    )


def estimate_income_quantiles(log: DataFrame) -> DataFrame:
    """Return ``country, percent, requests, income`` over requests that report a positive income.

    A KLL sketch preserves 64-bit values exactly, whereas ``percentile_approx`` casts them to doubles.
    """
    income_requests = log.withColumn(
        "income", headers.try_parse_integer(col("x_income"))
    ).filter("income > 0")
    sketch = f"kll_sketch_agg_bigint(income, {_KLL_SIZE})"
    estimates = expr(
        f"kll_sketch_get_quantile_bigint({sketch}, {_quantile_array_sql()}) AS estimates"
    )
    return (
        deduplicate_requests(
            income_requests, LOGGED_PROFILE.country().alias("country"), "income"
        )
        .groupBy("country")
        .agg(count("*").alias("requests"), estimates)
        .select("country", "requests", _explode_percentiles("estimates", "income"))
        .select("country", "percent", "requests", "income")
    )


def get_sketch_capacity(error: float) -> int:
    """Return the number of counters that bounds a frequent-items sketch's error by ``error * total``."""
    return int(3.5 / error)


def estimate_frequent_bigrams(
    lines: DataFrame, min_support: float = 0.001, error: float = 0.00025
) -> DataFrame:
    """Return ``bigram, estimate, total`` for every bigram with at least ``min_support * total`` occurrences.

    Estimates are off by at most ``error * total``, so no bigram with support below
    ``min_support - 2 * error`` is returned.
    """
    capacity = get_sketch_capacity(error)
    max_items = int(1 / (min_support - 2 * error))
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {max_items})"
    )
    return (
        corpus.bigrams(corpus.tokenize(lines))
        .groupBy(_merge_group())
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(bigram, {capacity}) sketch"),
        )
        # Group by a constant, because an ungrouped merge fails on an empty partition.
        .groupBy(lit("corpus"))
        .agg(F.sum("n").alias("total"), expr(f"{top_k_sql} AS frequent"))
        .select(inline("frequent").alias("bigram", "estimate"), "total")
        .filter(col("estimate") >= col("total") * (min_support - error))
    )


def estimate_corpus_cardinality(lines: DataFrame) -> DataFrame:
    """Compute ``kind, occurrences, distinct_estimate`` for links, words and bigrams in one pass."""
    kinds = ["link", "word", "bigram"]
    zero_counts = lines.sparkSession.range(1, numPartitions=1).select(
        explode(lit(kinds)).alias("kind"), lit(0).alias("occurrences")
    )
    return (
        corpus.corpus_items(lines, *kinds)
        .groupBy("kind", _merge_group())
        .agg(count("*").alias("occurrences"), _distinct_sketch("item").alias("sketch"))
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("kind")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def estimate_distinct_visitors(log: DataFrame, window_days: int = 7) -> DataFrame:
    """Return request counts and daily and rolling distinct IP estimates per day and country.

    The log is scanned once: each daily sketch is replicated to every trailing window that includes it.
    """
    day = times.utc_day(col("ts")).alias("day")
    is_current_day = col("age") == 0
    return (
        deduplicate_requests(
            log, day, LOGGED_PROFILE.country().alias("country"), "client_ip"
        )
        .groupBy("day", "country")
        .agg(
            count("*").alias("requests"), _distinct_sketch("client_ip").alias("sketch")
        )
        .withColumn("age", explode(lit(list(range(window_days)))))
        .groupBy(date_add("day", "age").alias("day"), "country")
        .agg(
            F.sum(when(is_current_day, col("requests"))).alias("requests"),
            F.sum(when(is_current_day, hll_sketch_estimate("sketch"))).alias(
                "day_addresses"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_addresses"),
        )
        .filter(col("requests").isNotNull())
    )
