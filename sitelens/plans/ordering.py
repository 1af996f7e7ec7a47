"""Rankings and running totals that avoid processing a whole table or skewed group in one task."""

from collections.abc import Iterable, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    last,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from sitelens.plans.lineage import materialize
from sitelens.plans.skew import estimate_num_partitions

SortOrder = Sequence[Column | str]

_MAX_SINGLE_PARTITION_ROWS = 10_000


def top_k(rows: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``position``. Each task emits only its local top ``k``."""
    position = row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(k).select(position.alias("position"), "*")


def top_k_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    k: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows of each group with their 1-based position.

    Spark also applies the limit before the shuffle, so even a skewed group shuffles only ``k``
    rows per input partition.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn(output_col, position).filter(col(output_col) <= k)


def with_sorted_id(rows: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add a unique, non-consecutive ID that increases monotonically with ``order_by``.

    The result is materialized because recomputation could sample different range bounds and change the IDs.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(sorted_df.withColumn(output_col, monotonically_increasing_id()))


def _lookup_by_partition(values: dict[int, int]) -> Column:
    """Build an expression that looks up the ``_range`` partition ID in ``values``."""
    literals = ", ".join(
        f"{values.get(range_id, 0)}L" for range_id in range(max(values, default=0) + 1)
    )
    return expr(f"array({literals})[_range]")


def with_position(
    rows: DataFrame, order_by: SortOrder, output_col: str, count: int | None = None
) -> DataFrame:
    """Add a consecutive 0-based row number, ordered by ``order_by``.

    Range partitions are numbered independently, and only per-partition statistics are collected to
    the driver. If the row ``count`` is known and small, a single partition is used instead.
    """
    if count is not None and count <= _MAX_SINGLE_PARTITION_ROWS:
        sorted_df = rows.coalesce(1).sortWithinPartitions(*order_by)
        return sorted_df.withColumn(output_col, monotonically_increasing_id())
    partitioned_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned_df = materialize(
        partitioned_df.withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    range_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min(output_col), F.count("*")).collect()
    )
    start_positions = accumulate((size for _, _, size in range_stats), initial=0)
    offsets = {
        range_id: start - min_id
        for (range_id, min_id, _), start in zip(range_stats, start_positions)
    }
    return partitioned_df.withColumn(
        output_col, col(output_col) + _lookup_by_partition(offsets)
    ).drop("_range")


def _partition_by_range(rows: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition rows about evenly and add the partition ID as ``_range``. Materialize before use."""
    num_partitions = estimate_num_partitions(rows)
    partitioned_df = (
        rows.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else rows.repartitionByRange(*order_by)
    )
    return partitioned_df.withColumn("_range", spark_partition_id())


def _repartition_by_range_id(rows: DataFrame, range_ids: Iterable[int]) -> DataFrame:
    """Assign each ``_range`` its own partition; hash partitioning would distribute them unevenly."""
    return rows.repartitionById(max(range_ids, default=0) + 1, "_range")


def with_exclusive_prefix_sum(
    rows: DataFrame, order_by: SortOrder, value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of the integer ``value_col`` over all preceding rows. ``order_by`` must be unique.

    Range partitions are summed independently, and only their totals are collected to the driver.
    """
    partitioned_df = materialize(_partition_by_range(rows, order_by))
    totals = dict(
        sorted(partitioned_df.groupBy("_range").agg(F.sum(value_col)).collect())
    )
    offsets = dict(zip(totals, accumulate(totals.values(), initial=0)))
    local_sum = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy(*order_by)
    ) - col(value_col)
    return (
        _repartition_by_range_id(partitioned_df, totals)
        .withColumn(output_col, local_sum + _lookup_by_partition(offsets))
        .drop("_range")
    )


def with_last_value(
    rows: DataFrame,
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    inclusive: bool = True,
) -> DataFrame:
    """Forward-fill the last non-null ``value``, considering the current row only if ``inclusive``.

    ``order_by`` must be unique. Range partitions are filled independently. Each partition's last
    non-null value is prepended as a carry-over row to later partitions, up to and including the next
    one with a non-null value. Only one row ID per partition is collected to the driver.
    """
    partitioned_df = _partition_by_range(
        rows.withColumn(output_col, value), order_by
    ).sortWithinPartitions(*order_by)
    partitioned_df = materialize(
        partitioned_df.withColumn("_row", monotonically_increasing_id())
    )
    last_non_null_id = F.max(when(col(output_col).isNotNull(), col("_row")))
    last_id_by_range = dict(
        sorted(partitioned_df.groupBy("_range").agg(last_non_null_id).collect())
    )
    carryover_ids = {
        range_id: row_id
        for range_id, row_id in last_id_by_range.items()
        if row_id is not None
    }
    end_range_id = _lookup_by_partition(
        dict(pairwise([*carryover_ids, max(last_id_by_range, default=0)]))
    )
    carryover_df = (
        partitioned_df.filter(
            col("_row").isin(list(carryover_ids.values()))
            & (col("_range") < end_range_id)
        )
        .select("_range", "_row", output_col)
        .withColumn(
            "_range", explode(sequence(col("_range") + 1, end_range_id.cast("int")))
        )
    )
    partition_window = Window.partitionBy("_range").orderBy("_row")
    fill_window = partition_window.rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    combined_df = partitioned_df.withColumn("_own", lit(True)).unionByName(
        carryover_df, allowMissingColumns=True
    )
    return (
        _repartition_by_range_id(combined_df, last_id_by_range)
        .withColumn(output_col, last(output_col, True).over(fill_window))
        .filter("_own")
        .drop("_range", "_row", "_own")
    )
