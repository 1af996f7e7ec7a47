"""Train and evaluate the client models, and publish their results.

An output folder contains ``predictions`` (all rows, flagged as train or test), ``metrics.json``,
``results`` (the test rows as CSV) and, for income models, ``confusion_matrix``.
"""

import json
import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, concat_ws, count_if, lit

from sitelens.operators import country, income, metrics, splits
from sitelens.operators.clients import (
    client_profiles,
    requests_per_client,
    with_request_totals,
)
from sitelens.operators.encoding import FeatureSpace
from sitelens.operators.income import PREDICTION_COLUMN, TRUE_LABEL_COLUMN
from sitelens.plans.lineage import materialize, save_with_metrics
from sitelens.sources import filesystem
from sitelens.sources.exports import write_predictions, write_wide_csv
from sitelens.sources.store import Batch, Table, new_output
from sitelens.sources.tables import read_table

logger = logging.getLogger(__name__)

INCOME_PREDICTIONS = Table(
    "predictions",
    f"client_id bigint, {TRUE_LABEL_COLUMN} bigint, is_test boolean, {PREDICTION_COLUMN} bigint",
)
COUNTRY_PREDICTIONS = Table(
    "predictions",
    "client_id bigint, client_ip string, true_country string, is_test boolean, pred_country string",
)
CONFUSION_MATRIX = Table(
    "confusion_matrix",
    "true_label bigint, pred_label bigint, n bigint, true_total bigint",
)

_VALUES_PER_FILE = 10_000_000


@dataclass(frozen=True)
class Evaluation:
    """A model's published results. ``accuracy`` is None if the test set is empty."""

    predictions: DataFrame
    accuracy: float | None
    confusion: DataFrame | None = None


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clients in ``data_dir``, joined to their IP address and country."""
    clients = read_table(spark, data_dir, "site_clients")
    return client_profiles(clients, read_table(spark, data_dir, "ips"))


def read_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input for the income models: client profiles with ``total_requests``."""
    request_totals = requests_per_client(read_table(spark, data_dir, "client_requests"))
    return with_request_totals(read_profiles(spark, data_dir), request_totals)


def _write_predictions_and_metrics(
    batch: Batch,
    table: Table,
    predictions: DataFrame,
    label_column: str,
    prediction_column: str,
) -> DataFrame:
    """Write the predictions and their metrics, which are computed in the same pass."""
    saved_predictions, scores = save_with_metrics(
        predictions,
        partial(batch.write, table),
        test_rows=count_if("is_test"),
        accuracy=metrics.accuracy(label_column, prediction_column),
    )
    filesystem.write_text(
        batch.spark, f"{batch.folder}/metrics.json", json.dumps(scores) + "\n"
    )
    return saved_predictions


def _report_accuracy(spark: SparkSession, output: str) -> float | None:
    scores = json.loads(filesystem.read_text(spark, f"{output}/metrics.json"))
    logger.info(
        "%s: accuracy %s on %d test rows",
        output,
        scores["accuracy"],
        scores["test_rows"],
    )
    return scores["accuracy"]


def _write_income_scores(batch: Batch, predictions: DataFrame) -> DataFrame:
    saved_predictions = _write_predictions_and_metrics(
        batch, INCOME_PREDICTIONS, predictions, TRUE_LABEL_COLUMN, PREDICTION_COLUMN
    )
    batch.write(
        CONFUSION_MATRIX, income.compute_income_confusion_matrix(saved_predictions)
    )
    return saved_predictions


def _write_scaled_results(
    feature_space: FeatureSpace, test_df: DataFrame, folder: str
) -> None:
    num_features = feature_space.level_count + 1
    label_positions = test_df.sparkSession.range(
        num_features, num_features + 2, numPartitions=1
    )
    header = feature_space.feature_names().union(
        label_positions.select(
            "id",
            lit([TRUE_LABEL_COLUMN, PREDICTION_COLUMN])[
                label_positions.id - num_features
            ],
        )
    )
    label_values = array(
        *(concat_ws("", name) for name in (TRUE_LABEL_COLUMN, PREDICTION_COLUMN))
    )
    values = concat(col("features").cast("array<string>"), label_values)
    num_files = (
        feature_space.rows * num_features * splits.TEST_FRACTION // _VALUES_PER_FILE + 1
    )
    write_wide_csv(
        header,
        feature_space.standardize(test_df).select(
            values.alias("values"), income.KEY_COLUMN
        ),
        folder,
        num_files,
    )


def read_income_evaluation(spark: SparkSession, output: str) -> Evaluation:
    """Read the results published by an income model job."""
    return Evaluation(
        INCOME_PREDICTIONS.read(spark, output),
        _report_accuracy(spark, output),
        CONFUSION_MATRIX.read(spark, output),
    )


def run_income_neighbours(
    clients: DataFrame, output: str, k: int = income.NUM_NEIGHBOURS
) -> Evaluation:
    """Evaluate the nearest-neighbour model. The results CSV includes the scaled features."""
    dataset = income.prepare_income_features(clients)
    predictions = materialize(income.predict_income(dataset, k))
    with new_output(clients.sparkSession, output) as batch:
        _write_income_scores(batch, predictions)
        _write_scaled_results(
            dataset.space, predictions.filter("is_test"), f"{batch.folder}/results"
        )
    return read_income_evaluation(clients.sparkSession, output)


def run_income_boosting(clients: DataFrame, output: str) -> Evaluation:
    """Evaluate gradient-boosted trees on the same split as the nearest-neighbour model."""
    predictions = income.predict_income_boosted(clients)
    with new_output(clients.sparkSession, output) as batch:
        test_df = _write_income_scores(batch, predictions).filter("is_test")
        write_predictions(
            test_df.select(TRUE_LABEL_COLUMN, PREDICTION_COLUMN),
            f"{batch.folder}/results",
        )
    return read_income_evaluation(clients.sparkSession, output)


def run_country_forest(pairs: DataFrame, output: str) -> Evaluation:
    """Evaluate the country model. If ``pairs`` is empty, nothing is trained or written."""
    spark = pairs.sparkSession
    if pairs.isEmpty():
        logger.warning(
            "no client has both an address and a country; skipping the country model"
        )
        return Evaluation(spark.createDataFrame([], COUNTRY_PREDICTIONS.schema), None)
    predictions = country.predict_country(pairs)
    with new_output(spark, output) as batch:
        saved_predictions = _write_predictions_and_metrics(
            batch, COUNTRY_PREDICTIONS, predictions, "true_country", "pred_country"
        )
        results = saved_predictions.filter("is_test").select(
            "client_ip", "true_country", "pred_country"
        )
        write_predictions(results, f"{batch.folder}/results")
    return Evaluation(
        COUNTRY_PREDICTIONS.read(spark, output), _report_accuracy(spark, output)
    )


def ensure_country_model(pairs: DataFrame, folder: str) -> country.CountryModel:
    """Load the country model from ``folder``, first training it on all pairs if it does not exist."""
    spark = pairs.sparkSession
    if not filesystem.is_published(spark, folder):
        with filesystem.publishing(spark, folder) as staging_dir:
            country.train_country_model(pairs).save(staging_dir)
    return country.CountryModel.load(spark, folder)


def publish_encoded_pairs(pairs: DataFrame, output: str) -> DataFrame:
    """Write the IP address and country lookup tables and return the encoded pairs."""
    encoded = country.encode_pairs(pairs)
    with filesystem.publishing(pairs.sparkSession, output) as staging_dir:
        encoded.addresses.write.parquet(f"{staging_dir}/addresses")
        encoded.countries.write.parquet(f"{staging_dir}/countries")
    return encoded.rows


def publish_features(clients: DataFrame, output: str, scaled: bool) -> DataFrame:
    """Write the labelled clients' feature ``matrix`` and return it.

    Also writes a text file under ``feature_names`` listing the names in order, one per line.
    """
    spark = clients.sparkSession
    dataset = income.prepare_income_features(clients)
    encode = dataset.space.standardize if scaled else dataset.space.one_hot
    matrix = encode(dataset.labelled).select(
        income.KEY_COLUMN, income.LABEL_COLUMN, "features"
    )
    with filesystem.publishing(spark, output) as staging_dir:
        matrix.write.parquet(f"{staging_dir}/matrix")
        feature_names = (
            dataset.space.feature_names()
            .coalesce(1)
            .sortWithinPartitions("position")
            .select("name")
        )
        feature_names.write.text(f"{staging_dir}/feature_names")
    return spark.read.schema(matrix.schema).parquet(f"{output}/matrix")
