"""A random forest (Breiman, 2001) of fully grown trees over one dense integer feature.

With a single feature, a tree grown until its leaves are pure has a closed form: its leaves are
the runs of equal labels in its bootstrap sample, and its thresholds are the midpoints between
runs, regardless of split order. The trees can therefore be built with aggregations and window
functions, with no limit on depth, feature cardinality or number of classes. MLlib's forest bins
the feature and caps depth at 30, so it cannot distinguish millions of addresses.

The model is a table of leaves, ``tree, low, high, label, share``, where ``share`` is the label's
probability, in billionths, for feature values from ``low`` to ``high``.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lag, lead, lit

from sitelens.plans.lineage import materialize
from sitelens.plans.ordering import top_k_per_group
from sitelens.plans.skew import repartition_by_keys

TREES = 100
SEED = 42

# Probabilities are fixed-point integers so that vote sums are exact and order-independent.
_WHOLE = 10**9
_CODES_PER_BLOCK = 2048
_CODES_PER_BUCKET = 64
_NONE = -1
_RUN_COLUMNS = ["tree", "block", "before", "first", "last", "after", "label", "share"]


def bootstrap_weights(rows: np.ndarray, seed: int, tree: int, block: int) -> np.ndarray:
    """Draw a tree's Poisson bootstrap weights, given the counts of identical training rows in ``rows``."""
    return np.random.default_rng([seed, tree, block]).poisson(rows)


def _find_label_runs(cells: pd.DataFrame, num_trees: int, seed: int) -> pd.DataFrame:
    """Find each tree's runs of equal labels in a block of codes, with the adjacent sampled codes.

    A code sampled with multiple labels forms its own run, with one row per label.
    """
    cells = cells.sort_values(["code", "label"])
    block = int(cells["block"].iloc[0])
    codes, labels, counts = (
        cells[name].to_numpy() for name in ("code", "label", "count")
    )
    runs = [np.empty((0, len(_RUN_COLUMNS)), dtype=np.int64)]
    for tree in range(num_trees):
        weights = bootstrap_weights(counts, seed, tree, block)
        in_bag = weights > 0
        if not in_bag.any():
            continue
        code = codes[in_bag]
        label = labels[in_bag]
        weight = weights[in_bag]
        unique_codes, index, label_counts = np.unique(
            code, return_inverse=True, return_counts=True
        )
        is_impure = label_counts[index] > 1
        share = np.rint(weight / np.bincount(index, weight)[index] * _WHOLE).astype(
            np.int64
        )
        starts = np.flatnonzero(
            np.r_[True, (label[1:] != label[:-1]) | is_impure[1:] | is_impure[:-1]]
        )
        ends = np.r_[starts[1:], len(code)] - 1
        padded = np.r_[_NONE, unique_codes, _NONE]
        prev_code = padded[index[starts]]
        next_code = padded[index[ends] + 2]
        columns = (
            tree,
            block,
            prev_code,
            code[starts],
            code[ends],
            next_code,
            label[starts],
            share[starts],
        )
        runs.append(np.column_stack(np.broadcast_arrays(*columns)))
    return pd.DataFrame(np.concatenate(runs), columns=_RUN_COLUMNS)


def grow_forest(
    train: DataFrame,
    feature: str,
    label: str,
    max_code: int,
    num_trees: int = TREES,
    seed: int = SEED,
    weight: str | None = None,
) -> DataFrame:
    """Train a forest on an integer label and return its leaves, covering codes 0 to ``max_code``.

    Identical rows are pre-aggregated, so a hot feature value reduces to one row per label.
    ``weight`` names an optional column of frequency weights.
    """

    def find_block_runs(cells: pd.DataFrame) -> pd.DataFrame:
        return _find_label_runs(cells, num_trees, seed)

    weighted_count = F.sum(weight or lit(1)).alias("count")
    cells = train.groupBy(col(feature).alias("code"), col(label).alias("label")).agg(
        weighted_count
    )
    cells = cells.withColumn("block", expr(f"code div {_CODES_PER_BLOCK}"))
    runs = materialize(
        repartition_by_keys(cells, max_code // _CODES_PER_BLOCK + 1, "block")
        .groupBy("block")
        .applyInPandas(
            find_block_runs, ", ".join(f"{name} long" for name in _RUN_COLUMNS)
        )
    )
    # Aggregate to one row per tree and block to find adjacent sampled codes across block boundaries.
    tree_window = Window.partitionBy("tree").orderBy("block")
    boundaries = runs.groupBy("tree", "block").agg(
        lag(F.max("last")).over(tree_window).alias("before_block"),
        lead(F.min("first")).over(tree_window).alias("after_block"),
    )
    prev_code_sql = f"IF(before = {_NONE}, before_block, before)"
    next_code_sql = f"IF(after = {_NONE}, after_block, after)"
    return runs.join(boundaries, ["tree", "block"]).selectExpr(
        "tree",
        f"coalesce(({prev_code_sql} + first) div 2 + 1, 0) AS low",
        f"coalesce((last + {next_code_sql}) div 2, {max_code}) AS high",
        "label",
        "share",
    )


def forest_classify(leaves: DataFrame, rows: DataFrame, feature: str) -> DataFrame:
    """Return ``feature, prediction`` for each distinct feature value in ``rows``.

    The prediction is the label with the highest total probability across trees; ties go to the
    lowest label. Bucketing the feature into short ranges turns the range join into an equi-join.
    """
    buckets = expr(
        f"sequence(low div {_CODES_PER_BUCKET}, high div {_CODES_PER_BUCKET})"
    )
    votes = (
        rows.selectExpr(feature, f"{feature} div {_CODES_PER_BUCKET} AS bucket")
        .distinct()
        .join(leaves.withColumn("bucket", explode(buckets)).hint("merge"), "bucket")
        .where(col(feature).between(col("low"), col("high")))
        .groupBy("bucket", feature, col("label").alias("prediction"))
        .agg(F.sum("share").alias("share"))
    )
    predictions = top_k_per_group(
        votes, ["bucket", feature], [desc("share"), "prediction"], 1
    )
    return predictions.select(feature, "prediction")
