"""Exact top-k counts that avoid aggregating or shuffling the long tail of rare items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, pmod, xxhash64

from sitelens.plans.lineage import materialize, save_with_metrics
from sitelens.plans.ordering import top_k_per_group
from sitelens.plans.skew import MAX_BROADCAST_ROWS

# Hash buckets per group. Pruning can isolate items with over 1 / BUCKETS of their group's occurrences.
BUCKETS = 1 << 14


def top_counts_per_group(
    occurrences: DataFrame,
    counts: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    k: int,
) -> DataFrame:
    """Return the top ``k`` rows of ``counts`` by ``n`` per group, materialized with their ``position``.

    ``counts`` is the lazy count of ``occurrences`` by ``group_cols`` and ``item_col``. Ties go to the
    lower item.

    A first pass counts occurrences per hash bucket. A bucket's total is an upper bound on its items'
    counts, so buckets below the group's k-th count can be pruned. That threshold is estimated first,
    and a second pass adds any buckets missed by an overestimate. Spark pushes the bucket filter below
    the aggregation, so tasks hold only candidate items.
    """
    group_cols, order_by = list(group_cols), [desc("n"), item_col]
    bucket = pmod(F.hash(item_col), lit(BUCKETS))
    totals = materialize(
        occurrences.groupBy(*group_cols, bucket.alias("_slot")).agg(
            count("*").alias("n")
        )
    )

    def select_candidate_buckets(ranked: DataFrame, factor: float) -> DataFrame:
        thresholds = ranked.filter(col("position") == k).select(
            *group_cols, (col("n") * factor).alias("_floor")
        )
        eligible_buckets = totals.join(thresholds, group_cols, "left").filter(
            "_floor IS NULL OR n >= _floor"
        )
        return eligible_buckets.select(xxhash64(*group_cols, "_slot").alias("_bucket"))

    required_buckets = select_candidate_buckets(
        top_k_per_group(totals, group_cols, [desc("n"), "_slot"], k), 0.5
    )
    # Adding buckets can only raise the k-th count, so this loop runs at most twice.
    while True:
        selected_buckets, metrics = save_with_metrics(
            required_buckets, count=count("*")
        )
        if metrics["count"] > MAX_BROADCAST_ROWS:
            return materialize(top_k_per_group(counts, group_cols, order_by, k))
        selected_buckets = broadcast(selected_buckets)
        candidates = counts.join(
            selected_buckets,
            xxhash64(*group_cols, bucket) == col("_bucket"),
            "left_semi",
        )
        top = materialize(top_k_per_group(candidates, group_cols, order_by, k))
        required_buckets = select_candidate_buckets(top, 1)
        if required_buckets.join(selected_buckets, "_bucket", "left_anti").isEmpty():
            return top
