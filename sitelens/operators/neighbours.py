"""Exact k nearest neighbours in a standardised :class:`FeatureSpace`, using equi-joins.

The squared distance between two rows decomposes by feature. Each category on which they differ
adds a *cost* for each of the two levels (the inverse of the indicator's variance), and the amounts
add their squared scaled difference. The search uses this to avoid a cross join:

1. Rows with equal features share one *point*. Query points are deduplicated, and only the k lowest
   keys of each training point are kept.
2. For every subset of categories on which two rows may differ, the training rows are grouped by
   their remaining levels. Within such a *group*, rows of equal cost form a *bucket*, in which
   distance depends only on the amount.
3. The k most central rows of a group bound a query's search radius, which prunes most buckets.
   In each remaining bucket, the k rows on either side of the query's amount are candidates.
4. Candidates are ordered by their distance in exact arithmetic, then by key.
"""

import math
from functools import partial
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_first,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    mode,
    pandas_udf,
    sequence,
    sort_array,
    struct,
    when,
)

from sitelens.operators.encoding import FeatureSpace
from sitelens.plans.lineage import materialize
from sitelens.plans.ordering import top_k_per_group

_GROUP_KEYS = ["differing", "shared"]
_BUCKET_KEYS = [*_GROUP_KEYS, "lane_sizes"]
# A probe looks up one amount in one bucket.
_PROBE_KEYS = [*_BUCKET_KEYS, "amount"]


def with_feature_point(rows: DataFrame, space: FeatureSpace) -> DataFrame:
    """Add ``point``, which is equal for two rows exactly when their scaled features are."""
    indexes = range(len(space.categories))
    levels = ", ".join(f"levels[{index}].level" for index in indexes)
    sizes = ", ".join(f"coalesce(levels[{index}].size, 0)" for index in indexes)
    amount = f"bigint({space.amount})" if space.amount_spread else "0L"
    point = f"struct(array({levels}) AS levels, array({sizes}) AS sizes, {amount} AS amount)"
    return space.with_levels(rows).withColumn("point", expr(point)).drop("levels")


def _explode_category_subsets(
    points: DataFrame, space: FeatureSpace, sizes: str
) -> DataFrame:
    """Return one row per point and subset of ``differing`` categories.

    ``shared`` holds the point's levels outside the subset. The column named by ``sizes`` holds the
    sizes of its levels inside the subset.
    """
    subset_structs = []
    for subset in product((False, True), repeat=len(space.categories)):
        flags = ", ".join(map(str, subset))
        shared = ", ".join(
            f"IF({d}, NULL, point.levels[{i}])" for i, d in enumerate(subset)
        )
        differing = ", ".join(
            f"IF({d}, point.sizes[{i}], 0)" for i, d in enumerate(subset)
        )
        subset_structs.append(
            f"struct(array({flags}), array({shared}), array({differing}))"
        )
    inline_sql = (
        f"inline(array({', '.join(subset_structs)})) AS (differing, shared, {sizes})"
    )
    return points.selectExpr("*", "point.amount AS amount", inline_sql)


def _categorical_cost(space: FeatureSpace) -> Column:
    """Return the squared distance contributed by a bucket's levels in the differing categories."""
    shares = [
        col("lane_sizes")[index] / space.rows for index in range(len(space.categories))
    ]
    return sum(
        when(share > 0, 1 / (share * (1 - share))).otherwise(0.0) for share in shares
    )


def _cost_tier(cost: Column) -> Column:
    """Bin costs into log2 tiers so that a range join on cost can run as an equi-join."""
    return floor(log2(cost + 1))


def _select_bucket_members(train: DataFrame, space: FeatureSpace, k: int) -> DataFrame:
    """Return the training rows with the k lowest keys per bucket and amount."""
    rows = _explode_category_subsets(train, space, "lane_sizes")
    rows = top_k_per_group(rows, _PROBE_KEYS, ["neighbour_id"], k)
    return rows.select(*_PROBE_KEYS, "neighbour_id", "neighbour_label", "point.levels")


def _build_probes(
    queries: DataFrame, members: DataFrame, space: FeatureSpace, k: int
) -> DataFrame:
    """Pair each query point with the buckets that may contain one of its neighbours."""
    members = members.withColumn("cost", _categorical_cost(space))
    centre_distance_sq = col("cost") + space.scaled_amount(col("amount")) ** 2
    group_bounds = (
        top_k_per_group(members, _GROUP_KEYS, [centre_distance_sq, "neighbour_id"], k)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.max("cost").alias("most"),
            F.min("amount").alias("low"),
            F.max("amount").alias("high"),
        )
    )
    max_gap = greatest(col("amount") - col("low"), col("high") - col("amount"))
    # Pad the radius so that floating-point error cannot prune a bucket on the boundary.
    radius_sq = (col("most") + space.scaled_gap(max_gap) ** 2) * (1 + 1e-4)
    buckets = members.select(
        *_BUCKET_KEYS, "cost", _cost_tier(col("cost")).alias("tier")
    ).distinct()
    return (
        _explode_category_subsets(queries, space, "own_sizes")
        .join(group_bounds, _GROUP_KEYS)
        .withColumn("reach", radius_sq)
        .withColumn("tier", explode(sequence(lit(0), _cost_tier(col("reach")))))
        .join(buckets, [*_GROUP_KEYS, "tier"])
        .where("cost <= reach")
        .select("point", "own_sizes", *_PROBE_KEYS)
    )


def _find_nearest_in_buckets(
    probes: DataFrame, members: DataFrame, k: int
) -> DataFrame:
    """Return the k nearest members for each bucket and amount in ``probes``, by ``gap`` then key.

    Members are numbered within their bucket once per search direction, so that ties on amount go
    to the lowest key either way. Amounts that count R events in total take at most sqrt(2R) + 1
    distinct values, which bounds the size of a bucket's window partition.
    """

    def running_member_count(key_order: Column) -> Column:
        bucket_window = Window.partitionBy(*_BUCKET_KEYS).orderBy("amount", key_order)
        return count("neighbour_id").over(
            bucket_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    numbered = materialize(
        members.unionByName(probes, allowMissingColumns=True).withColumns(
            {
                "up": running_member_count(asc_nulls_first("neighbour_id")),
                "down": running_member_count(desc_nulls_first("neighbour_id")),
            }
        )
    )
    member_positions = numbered.where("neighbour_id IS NOT NULL").selectExpr(
        *_BUCKET_KEYS,
        "amount AS neighbour_amount",
        "neighbour_id",
        "neighbour_label",
        "levels",
        "stack(2, true, up, false, down) AS (upwards, place)",
    )
    candidates = (
        numbered.where("neighbour_id IS NULL")
        .selectExpr(
            *_PROBE_KEYS,
            "up",
            f"explode(sequence(greatest(up - {k} + 1, 1), up + {k})) AS place",
        )
        .withColumn("upwards", col("place") > col("up"))
        # Force a sort-merge join: both sides compress so well that Spark would broadcast one of them.
        .join(member_positions.hint("merge"), [*_BUCKET_KEYS, "upwards", "place"])
        .withColumn("gap", F.abs(col("neighbour_amount") - col("amount")))
    )
    nearest = top_k_per_group(candidates, _PROBE_KEYS, ["gap", "neighbour_id"], k)
    return nearest.select(
        *_PROBE_KEYS, "gap", "neighbour_id", "neighbour_label", "levels"
    )


def _compute_exact_distances(
    rows: int, spread: int, gaps: pd.Series, *sizes: pd.Series
) -> pd.DataFrame:
    """Return distances with a binary sort key, ``order``, that preserves exact ordering and ties."""
    # Two unequal fractions differ by at least one over the product of their denominators.
    precision_bits = 2 * (spread * rows ** (2 * len(sizes))).bit_length()
    results = {}
    records = list(zip(gaps.tolist(), *(size.tolist() for size in sizes)))
    for record in set(records):
        numerator, denominator = record[0] ** 2, spread
        for variance in (size * (rows - size) for size in record[1:] if size):
            numerator = numerator * variance + denominator
            denominator = denominator * variance
        sort_key = ((numerator << precision_bits) // denominator).to_bytes(
            precision_bits // 8 + 18, "big"
        )
        results[record] = (sort_key, math.sqrt(rows**2 * numerator / denominator))
    return pd.DataFrame(
        [results[record] for record in records], columns=["order", "distance"]
    )


def find_nearest_neighbours(
    train: DataFrame,
    queries: DataFrame,
    space: FeatureSpace,
    key: str,
    label: str,
    k: int,
) -> DataFrame:
    """Return ``point, position, neighbour_id, neighbour_label, distance`` per distinct query point.

    Both inputs come from :func:`with_feature_point`. Distance ties go to the lower ``key``. A point
    has fewer than ``k`` rows only if there are fewer than ``k`` training rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    train = train.selectExpr(
        "point", f"{key} AS neighbour_id", f"{label} AS neighbour_label"
    )
    members = materialize(_select_bucket_members(train, space, k))
    probes = materialize(
        _build_probes(queries.select("point").distinct(), members, space, k)
    )
    candidates = probes.join(
        _find_nearest_in_buckets(probes.select(*_PROBE_KEYS).distinct(), members, k),
        _PROBE_KEYS,
    )

    indexes = range(len(space.categories))
    # A neighbour can match in several groups; keep the one that flags exactly the categories that differ.
    differing = ", ".join(
        f"NOT point.levels[{index}] <=> levels[{index}]" for index in indexes
    )
    compute_distances = partial(
        _compute_exact_distances, space.rows, space.amount_spread or 1
    )

    @pandas_udf("order binary, distance double")
    def distance_udf(*columns: pd.Series) -> pd.DataFrame:
        return compute_distances(*columns)

    sizes = [
        col(side)[index] for side in ("own_sizes", "lane_sizes") for index in indexes
    ]
    candidates = candidates.where(f"differing = array({differing})").select(
        "point",
        "neighbour_id",
        "neighbour_label",
        distance_udf("gap", *sizes).alias("exact"),
    )
    nearest = top_k_per_group(candidates, ["point"], ["exact.order", "neighbour_id"], k)
    return nearest.select(
        "point", "position", "neighbour_id", "neighbour_label", "exact.distance"
    )


def knn_classify(
    train: DataFrame,
    queries: DataFrame,
    space: FeatureSpace,
    key: str,
    label: str,
    k: int,
) -> DataFrame:
    """Return ``point, prediction, votes`` by plurality vote of the neighbours; ties go to the lower label."""
    votes = (
        find_nearest_neighbours(train, queries, space, key, label, k)
        .groupBy("point", col("neighbour_label").alias("prediction"))
        .agg(count("*").cast("int").alias("votes"))
    )
    predictions = top_k_per_group(votes, ["point"], [desc("votes"), "prediction"], 1)
    return materialize(predictions.drop("position"))


def evaluate_leave_one_out(
    rows: DataFrame, space: FeatureSpace, key: str, label: str, k_values: list[int]
) -> DataFrame:
    """Run leave-one-out cross-validation and return ``k, rows, correct`` for each k.

    A single search for ``max(k_values) + 1`` neighbours is reused for every k. Rows with the same
    label and the same neighbour labels are scored once, weighted by their count.
    """
    nearest = find_nearest_neighbours(rows, rows, space, key, label, max(k_values) + 1)
    neighbours = sort_array(
        collect_list(struct("position", "neighbour_id", "neighbour_label"))
    )
    other_neighbours = F.filter(
        "neighbours", lambda neighbour: neighbour["neighbour_id"] != col(key)
    )
    vote_keys = ["truth", "labels", "count", "k"]
    return (
        rows.join(
            materialize(nearest.groupBy("point").agg(neighbours.alias("neighbours"))),
            "point",
        )
        .groupBy(
            col(label).alias("truth"),
            other_neighbours["neighbour_label"].alias("labels"),
        )
        .count()
        .withColumn("k", explode(lit(k_values)))
        .select(*vote_keys, explode(F.slice("labels", lit(1), "k")).alias("vote"))
        .groupBy(*vote_keys)
        .agg(mode("vote", deterministic=True).alias("prediction"))
        .groupBy("k")
        .agg(
            F.sum("count").alias("rows"),
            expr("sum(IF(prediction = truth, count, 0)) correct"),
        )
    )
