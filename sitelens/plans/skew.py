"""Join and partitioning utilities for handling data skew.

Most joins do not need these: adaptive query execution (AQE) measures both sides, broadcasts one if
it is small, and otherwise splits skewed partitions. :func:`salted_join` covers the cases AQE misses:
joins against an aggregate on the same key, and joins that attach large values to small rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from sitelens.plans.lineage import materialize, save_with_metrics

# About 20 MB for rows with a few numeric columns.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 20 << 20
ROWS_PER_SALT = 250
# Rows expand to 10-20x their Parquet size in a hash table or sort.
STORED_BYTES_PER_TASK = 8 << 20

_MAX_PUSHED_KEYS = 200
# Above this task count, shuffle blocks get too small and it is cheaper to let larger tasks spill.
_MAX_SIZED_TASKS = 10_000


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_source_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, salting skewed keys.

    Each key gets salt buckets in proportion to its row count, and only skewed keys' lookup rows are
    replicated. The salt is a hash of ``salt_source_col``, so it is deterministic across task retries.
    """
    join_keys = list(join_keys)
    # More than a few salts per shuffle partition would not reduce skew any further.
    required_salts = least(
        ceil(F.count("*") / ROWS_PER_SALT), lit(4 * get_shuffle_partitions(rows))
    )
    skewed_keys_df = materialize(
        rows.groupBy(join_keys).agg(required_salts.alias("_salts")).filter("_salts > 1")
    )
    num_salts = coalesce("_salts", lit(1))
    salted_df = rows.join(skewed_keys_df, join_keys, "left").withColumn(
        "_salt", pmod(xxhash64(salt_source_col), num_salts)
    )
    replicated_lookup_df = lookup.join(skewed_keys_df, join_keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup_df, [*join_keys, "_salt"], how).drop(
        "_salt", "_salts"
    )


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Hint a broadcast join for a narrow DataFrame with a small row ``count``, else a sort-merge join.

    AQE would detect a small input only after shuffling the other side too. Spark also estimates
    from compressed sizes, so it can mistake millions of similar rows for a small table.
    """
    return broadcast(rows) if count <= MAX_BROADCAST_ROWS else rows.hint("merge")


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table so a join can broadcast it if small, or split skewed partitions."""
    lookup_df, metrics = save_with_metrics(rows, count=F.count("*"))
    return broadcast_if_small(lookup_df, metrics["count"])


def _is_broadcastable(table: DataFrame) -> bool:
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= table.sparkSession._jconf.autoBroadcastJoinThreshold()


def prefilter_by_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``table`` to rows matching ``keys_df`` before a join, without shuffling the table.

    ``keys_df`` must contain string columns of ``table``. Small key sets use a broadcast semi join, and
    very small ones are also pushed down to the scan to skip row groups. The table is returned
    unfiltered if the key set is too large or Spark would already broadcast the table.
    """
    if _is_broadcastable(table):
        return table
    size_bytes = F.sum(octet_length(concat(*keys_df.columns)))
    keys_df, metrics = save_with_metrics(
        keys_df.dropna().distinct(), count=F.count("*"), size=size_bytes
    )
    if (
        metrics["count"] > MAX_BROADCAST_ROWS
        or (metrics["size"] or 0) > MAX_BROADCAST_BYTES
    ):
        return table
    if metrics["count"] <= _MAX_PUSHED_KEYS:
        table = table.filter(
            col(keys_df.columns[0]).isin(sorted({key[0] for key in keys_df.collect()}))
        )
    return table.join(broadcast(keys_df), keys_df.columns, "left_semi").select(
        table.columns
    )


def repartition_by_keys(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions, capped at the shuffle partition count.

    Use where AQE sizes partitions poorly: small but compute-heavy inputs, or data that will be cached.
    """
    return rows.repartition(min(tasks, get_shuffle_partitions(rows)), *keys)


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source tables of ``rows``, ignoring those of unknown size."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    default_size = rows.sparkSession._jconf.defaultSizeInBytes()
    return sum(size for size in sizes if size < default_size)


def estimate_num_partitions(rows: DataFrame) -> int | None:
    """Return a partition count based on input size, or None if the default parallelism is enough."""
    num_partitions = (
        0
        if rows.isStreaming
        else math.ceil(_estimate_input_bytes(rows) / STORED_BYTES_PER_TASK)
    )
    if num_partitions <= rows.sparkSession.sparkContext.defaultParallelism:
        return None
    return min(num_partitions, max(_MAX_SIZED_TASKS, get_shuffle_partitions(rows)))


def distinct_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate mostly unique rows. The partitioning ``keys`` should be evenly distributed.

    Partial aggregation removes few rows, so large inputs are first repartitioned to a fixed size per
    task. This is the only shuffle, and it avoids building a hash table for a whole file in one task.
    """
    num_partitions = estimate_num_partitions(rows)
    return (
        rows.repartition(num_partitions, *keys) if num_partitions else rows
    ).distinct()


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the configured number of shuffle partitions, before AQE coalescing."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
