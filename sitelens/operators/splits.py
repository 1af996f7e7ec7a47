"""Deterministic train/test splits with exact sizes.

Each row gets a seeded hash of its unique integer key, and the lowest hashes form the test set.
``xxhash64`` of one 64-bit value is one-to-one, so there are no ties, and the split does not
depend on row order or partitioning. To avoid a global sort, a histogram of the hashes locates the
bucket containing the cutoff, and only that bucket's rows are ranked.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from sitelens.plans.lineage import materialize, save_with_metrics
from sitelens.plans.ordering import with_position
from sitelens.plans.skew import broadcast_if_small

TEST_FRACTION = Fraction(1, 5)
SEED = 42

_ROWS_PER_BUCKET = 100_000


def _allocate_test_quotas(
    class_sizes: DataFrame, num_classes: int, total: int, test_fraction: Fraction
) -> DataFrame:
    """Allocate ``ceil(total * test_fraction)`` test rows by largest remainder; ties go to the lower class."""
    test_size = math.ceil(total * test_fraction)
    numerator = f"CAST(size AS decimal(19, 0)) * {test_size}"
    base_quotas = class_sizes.selectExpr(
        "_class",
        f"{numerator} DIV {max(total, 1)} AS whole",
        f"{numerator} % {max(total, 1)} AS remainder",
    )
    unallocated = (
        test_size - base_quotas.agg(F.sum("whole")).first()[0] if num_classes > 1 else 0
    )
    ranked = with_position(
        base_quotas, [desc("remainder"), "_class"], "place", num_classes
    )
    return ranked.selectExpr(
        "_class", f"whole + int(place < {unallocated}) AS label_test_rows"
    )


def _find_test_cutoffs(
    hashed: DataFrame, quotas: DataFrame, num_classes: int, max_class_size: int
) -> DataFrame:
    """Return the test quota and inclusive hash cutoff of each class with a non-zero quota."""
    bucket_bits = max(4, (max_class_size // _ROWS_PER_BUCKET).bit_length())
    bucketed = hashed.select(
        "_class", "_draw", shiftright("_draw", 64 - bucket_bits).alias("bucket")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("_class").orderBy("bucket")
    ) - col("count")
    cutoff_buckets = (
        bucketed.groupBy("_class", "bucket")
        .count()
        .join(broadcast_if_small(quotas, num_classes), "_class")
        .withColumn("missing", col("label_test_rows") - preceding_count)
        .filter("missing BETWEEN 1 AND count")
    )
    return (
        bucketed.join(
            broadcast_if_small(cutoff_buckets, num_classes), ["_class", "bucket"]
        )
        .withColumn(
            "place", row_number().over(Window.partitionBy("_class").orderBy("_draw"))
        )
        .filter("place = missing")
        .selectExpr("_class", "label_test_rows", "_draw AS _last_draw")
    )


def stratified_split(
    df: DataFrame,
    key: str,
    label: Column | str,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test``, stratified by label, and ``label_test_rows``, the test quota of the row's label.

    Labels must be non-null integers and may have any cardinality. ``df`` is scanned several times,
    so materialize it first if it is expensive to compute.
    """
    hashed = df.withColumns(
        {
            "_class": (col(label) if isinstance(label, str) else label).cast("bigint"),
            "_draw": xxhash64(lit(seed), col(key).cast("bigint")),
        }
    )
    class_sizes, metrics = save_with_metrics(
        hashed.groupBy("_class").agg(count("*").alias("size")),
        classes=count("*"),
        total=F.sum("size"),
        largest=F.max("size"),
    )
    num_classes = metrics["classes"]
    quotas = _allocate_test_quotas(
        class_sizes, num_classes, metrics["total"] or 0, test_fraction
    )
    cutoffs = materialize(
        _find_test_cutoffs(hashed, quotas, num_classes, metrics["largest"] or 0)
    )
    return hashed.join(
        broadcast_if_small(cutoffs, num_classes), "_class", "left"
    ).select(
        *df.columns,
        expr("coalesce(label_test_rows, 0) AS label_test_rows"),
        expr("(_draw <= _last_draw) IS TRUE AS is_test"),
    )


def random_split(
    df: DataFrame, key: str, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, true for exactly ``ceil(n * test_fraction)`` rows."""
    return stratified_split(df, key, lit(0), test_fraction, seed).drop(
        "label_test_rows"
    )
