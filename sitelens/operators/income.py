"""Models that predict a client's income range from country, gender and number of requests.

The input is one row per client with ``client_id, country, gender, total_requests`` and the
nullable label ``income_range_id``. Age is not a feature. Feature scaling is fitted on all
labelled clients, before any train/test split.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, when

from sitelens.operators import boosting, metrics, neighbours, splits
from sitelens.operators.encoding import FeatureSpace
from sitelens.plans.lineage import materialize

KEY_COLUMN = "client_id"
LABEL_COLUMN = "income_range_id"
TRUE_LABEL_COLUMN = "true_income_range_id"
PREDICTION_COLUMN = "pred_income_range_id"
CATEGORICAL_COLUMNS = ("country", "gender")
NUMERIC_COLUMN = "total_requests"
NUM_NEIGHBOURS = 7


@dataclass(frozen=True)
class IncomeData:
    """The materialized model input and the feature space fitted on its labelled clients."""

    labelled: DataFrame
    unlabelled: DataFrame
    space: FeatureSpace


def prepare_income_features(clients: DataFrame) -> IncomeData:
    """Materialize the model input columns and fit the feature space."""
    model_input = materialize(
        clients.select(KEY_COLUMN, *CATEGORICAL_COLUMNS, NUMERIC_COLUMN, LABEL_COLUMN)
    )
    labelled = model_input.filter(col(LABEL_COLUMN).isNotNull())
    feature_space = FeatureSpace.fit(labelled, CATEGORICAL_COLUMNS, NUMERIC_COLUMN)
    return IncomeData(
        labelled, model_input.filter(col(LABEL_COLUMN).isNull()), feature_space
    )


def _format_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        KEY_COLUMN,
        *CATEGORICAL_COLUMNS,
        NUMERIC_COLUMN,
        col(LABEL_COLUMN).alias(TRUE_LABEL_COLUMN),
        "is_test",
        when(col("is_test"), col("prediction")).alias(PREDICTION_COLUMN),
    )


def predict_income(data: IncomeData, k: int = NUM_NEIGHBOURS) -> DataFrame:
    """Return a stratified split of the labelled clients, with k-NN predictions for the test rows."""
    df = neighbours.with_feature_point(
        splits.stratified_split(data.labelled, KEY_COLUMN, LABEL_COLUMN), data.space
    )
    df = materialize(df)
    train = df.filter("NOT is_test")
    test = df.filter("is_test")
    predictions = neighbours.knn_classify(
        train, test, data.space, KEY_COLUMN, LABEL_COLUMN, k
    )
    return _format_predictions(
        test.join(predictions, "point", "left").unionByName(
            train, allowMissingColumns=True
        )
    )


def predict_income_boosted(clients: DataFrame) -> DataFrame:
    """Predict income ranges with gradient-boosted trees, using the same split as :func:`predict_income`."""
    inputs = clients.select(
        KEY_COLUMN, *CATEGORICAL_COLUMNS, NUMERIC_COLUMN, LABEL_COLUMN
    )
    df = splits.stratified_split(
        materialize(inputs.filter(col(LABEL_COLUMN).isNotNull())),
        KEY_COLUMN,
        LABEL_COLUMN,
    )
    return _format_predictions(
        boosting.boosted_classify(df, CATEGORICAL_COLUMNS, NUMERIC_COLUMN, LABEL_COLUMN)
    )


def compute_income_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Compute the test set's confusion matrix over the labels from both splits."""
    labels = predictions.select(TRUE_LABEL_COLUMN)
    return metrics.confusion_matrix(
        predictions.filter("is_test"), TRUE_LABEL_COLUMN, PREDICTION_COLUMN, labels
    )


def _build_feature_points(data: IncomeData) -> tuple[DataFrame, DataFrame]:
    return (
        neighbours.with_feature_point(data.labelled, data.space),
        materialize(
            neighbours.with_feature_point(data.unlabelled, data.space).select(
                KEY_COLUMN, "point"
            )
        ),
    )


def find_unlabelled_neighbours(data: IncomeData, k: int = NUM_NEIGHBOURS) -> DataFrame:
    """Find the k nearest labelled neighbours of each unlabelled client, with labels and distances."""
    train, queries = _build_feature_points(data)
    nearest = neighbours.find_nearest_neighbours(
        train, queries, data.space, KEY_COLUMN, LABEL_COLUMN, k
    )
    return queries.join(materialize(nearest), "point").drop("point")


def impute_income_ranges(data: IncomeData, k: int = NUM_NEIGHBOURS) -> DataFrame:
    """Impute each unlabelled client's income range with k-NN and include its vote count."""
    train, queries = _build_feature_points(data)
    predictions = neighbours.knn_classify(
        train, queries, data.space, KEY_COLUMN, LABEL_COLUMN, k
    )
    return queries.join(predictions, "point").select(
        KEY_COLUMN, col("prediction").alias(PREDICTION_COLUMN), "votes"
    )


def select_k(data: IncomeData, k_values: range = range(1, 16, 2)) -> DataFrame:
    """Compute leave-one-out accuracy for each k; ``is_best`` marks the smallest k with the top score."""
    df = materialize(
        neighbours.with_feature_point(data.labelled, data.space).select(
            KEY_COLUMN, LABEL_COLUMN, "point"
        )
    )
    scores = neighbours.evaluate_leave_one_out(
        df, data.space, KEY_COLUMN, LABEL_COLUMN, list(k_values)
    )
    return scores.select(
        "k",
        col("rows").alias("clients"),
        "correct",
        (col("correct") / col("rows")).alias("accuracy"),
        # The unpartitioned window is safe because there is only one row per k.
        (row_number().over(Window.orderBy(desc("correct"), "k")) == 1).alias("is_best"),
    )
