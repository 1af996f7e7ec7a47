"""Multiclass classification with MLlib gradient-boosted trees."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    concat,
    count_if,
    element_at,
    expr,
    lit,
    struct,
)
from pyspark.util import inheritable_thread_target

from sitelens.plans.lineage import IterationCheckpointer, materialize

# Weight of the class priors, in rows, when smoothing the target encoding of each category value.
_PRIOR_PSEUDOCOUNT = 2
_PARALLEL_FITS = 8


def _with_features(
    samples: DataFrame,
    categorical_cols: Sequence[str],
    numeric_col: str,
    priors: list[float],
) -> DataFrame:
    """Add a ``features`` vector of the target-encoded categorical columns and the numeric column.

    Each category value is encoded as its smoothed class frequencies in the training set, so a few
    numeric splits can separate any number of values. Null is treated as its own category.
    """
    encodings = []
    for column in categorical_cols:
        join_key = array(column).alias("_value")
        encoded_col = f"_{column}_shares"
        total = F.sum("rows") + _PRIOR_PSEUDOCOUNT
        smoothed = [
            (F.sum(col("class_rows")[index]) + _PRIOR_PSEUDOCOUNT * prior) / total
            for index, prior in enumerate(priors)
        ]
        encodings.append(
            (
                join_key,
                materialize(
                    samples.groupBy(join_key).agg(array(*smoothed).alias(encoded_col))
                ),
            )
        )
    for join_key, lookup in encodings:
        samples = samples.select("*", join_key).join(lookup, "_value").drop("_value")
    encoded_cols = [lookup.columns[1] for _, lookup in encodings]
    features = array_to_vector(
        concat(*encoded_cols, array(col(numeric_col).cast("double")))
    )
    return samples.withColumn("features", features).drop(*encoded_cols)


def _with_margins(
    samples: DataFrame, num_classes: int, iterations: int, max_depth: int, seed: int
) -> DataFrame:
    """Fit a one-vs-rest booster per entry of ``class_rows`` and add the raw scores as ``margins``."""

    @inheritable_thread_target(samples.sparkSession)
    def fit_booster(index: int):
        positives = f"class_rows[{index}]"
        examples = samples.selectExpr(
            "features",
            f"stack(2, 1, {positives}, 0, rows - {positives}) (label, weight)",
        )
        booster = GBTClassifier(
            weightCol="weight",
            maxIter=iterations,
            maxDepth=max_depth,
            stepSize=0.3,
            seed=seed,
        )
        return booster.fit(examples.filter("weight > 0"))

    with ThreadPoolExecutor(_PARALLEL_FITS) as pool:
        boosters = list(pool.map(fit_booster, range(num_classes)))
    scored, margins = samples, []
    for index, booster in enumerate(boosters):
        booster.setRawPredictionCol(f"raw_{index}").setPredictionCol(
            ""
        ).setProbabilityCol("")
        scored = booster.transform(scored)
        margins.append(vector_to_array(f"raw_{index}")[1])
    return scored.withColumn("margins", array(*margins))


def boosted_classify(
    df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_col: str,
    label_col: str,
    iterations: int = 8,
    max_depth: int = 3,
    seed: int = 42,
    max_boosters: int = 64,
) -> DataFrame:
    """Train on the rows where ``is_test`` is false, and add a ``prediction`` to every row.

    Fits a one-vs-rest booster per class and predicts the class with the highest margin, breaking ties
    by lowest label. Rows with identical features are trained on and scored as one weighted sample.

    Classes are fitted in batches of at most ``max_boosters``. Each batch target-encodes only its own
    classes, which bounds the row width and the number of models held at a time.
    """
    is_train = ~col("is_test")
    class_counts = dict(df.filter(is_train).groupBy(label_col).count().collect())
    if len(class_counts) < 2:
        return df.withColumn(
            "prediction", lit(min(class_counts, default=None)).cast("bigint")
        )
    classes = sorted(class_counts)
    train_count = sum(class_counts.values())
    sample_key = struct(*categorical_cols, numeric_col).alias("_cell")
    max_margin = array_max("margins")
    best_predictions = None
    checkpointer = IterationCheckpointer(df.sparkSession, "boosting")
    for start in range(0, len(classes), max_boosters):
        class_batch = classes[start : start + max_boosters]
        class_rows = array(
            *(count_if(is_train & (col(label_col) == label)) for label in class_batch)
        )
        samples = df.groupBy(*categorical_cols, numeric_col).agg(
            count_if(is_train).alias("rows"), class_rows.alias("class_rows")
        )
        priors = [class_counts[label] / train_count for label in class_batch]
        samples = materialize(
            _with_features(materialize(samples), categorical_cols, numeric_col, priors)
        )
        batch_label = element_at(
            lit(class_batch), array_position("margins", max_margin).cast("int")
        )
        predictions = _with_margins(
            samples, len(class_batch), iterations, max_depth, seed
        ).select(
            sample_key,
            batch_label.cast("bigint").alias("prediction"),
            max_margin.alias("margin"),
        )
        if best_predictions is not None:
            best_label = expr(
                "min_by(prediction, struct(-margin, prediction)) AS prediction"
            )
            predictions = (
                predictions.union(best_predictions)
                .groupBy("_cell")
                .agg(best_label, F.max("margin").alias("margin"))
            )
        best_predictions = checkpointer.store(predictions)
    return (
        df.select("*", sample_key)
        .join(best_predictions.drop("margin"), "_cell")
        .drop("_cell")
    )
