"""Evaluation metrics for classification models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    try_divide,
)

from sitelens.plans.lineage import save_with_metrics
from sitelens.plans.skew import broadcast_if_small, repartition_by_keys

_LABELS_PER_CHUNK = 1000
_CELLS_PER_TASK = 1_000_000


def accuracy(label_col: str, prediction_col: str) -> Column:
    """Return an aggregate expression for accuracy on the ``is_test`` rows; null if there are none."""
    is_correct = col(label_col).eqNullSafe(col(prediction_col))
    return try_divide(count_if(col("is_test") & is_correct), count_if("is_test"))


def _build_label_pairs(labels: DataFrame) -> DataFrame:
    """Build every ordered pair of labels, chunking each matrix row to distribute it across tasks."""
    labels, metrics = save_with_metrics(
        labels.toDF("label").distinct(), count=count("*")
    )
    num_chunks = metrics["count"] // _LABELS_PER_CHUNK + 1
    label_chunks = labels.groupBy(
        expr(f"pmod(xxhash64(label), {num_chunks}) AS strip")
    ).agg(collect_list("label").alias("labels"))
    row_chunks = labels.selectExpr(
        "label", f"explode(sequence(0L, {num_chunks - 1})) AS strip"
    )
    row_chunks = repartition_by_keys(
        row_chunks, metrics["count"] ** 2 // _CELLS_PER_TASK + 1, "label", "strip"
    )
    return row_chunks.join(
        broadcast_if_small(label_chunks, metrics["count"]), "strip"
    ).selectExpr("label AS true_label", "explode(labels) AS pred_label", "0 AS n")


def confusion_matrix(
    predictions: DataFrame, label_col: str, prediction_col: str, labels: DataFrame
) -> DataFrame:
    """Return ``true_label, pred_label, n, true_total`` for every label pair, including zero counts.

    ``labels`` is a single-column DataFrame of the labels to cover.
    """
    return (
        _build_label_pairs(labels)
        .union(predictions.select(label_col, prediction_col, lit(1)))
        .groupBy("true_label", "pred_label")
        .agg(F.sum("n").alias("n"))
        .withColumn("true_total", F.sum("n").over(Window.partitionBy("true_label")))
        .filter(col("pred_label").isNotNull())
    )
