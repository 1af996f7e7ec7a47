"""Queries on the client database and the models that are trained on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from sitelens.jobs import models, normalization, upserts
from sitelens.jobs.log_to_model import run_log_to_model
from sitelens.operators import clients, country, handlers, income, splits
from sitelens.plans.lineage import materialize, scratch_path
from sitelens.sources.store import BatchStore
from sitelens.sources.tables import read_table


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def client_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client with its IP address and country."""
    return models.read_profiles(spark, data_dir)


def requests_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per client ID."""
    return clients.requests_per_client(read_table(spark, data_dir, "client_requests"))


def _load_ip_country_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return clients.ip_country_pairs(client_profiles(spark, data_dir))


def _load_income_data(spark: SparkSession, data_dir: str) -> income.IncomeData:
    return income.prepare_income_features(models.read_clients(spark, data_dir))


def request_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize logged requests into IP, client and request tables, then join them back together."""
    request_log, income_ranges = _read_tables(
        spark, data_dir, "request_log", "income_ranges"
    )
    requests = handlers.parse_requests(request_log.filter(handlers.is_logged()))
    output_dir = scratch_path(spark, "normalized")
    normalization.normalize_requests(requests, income_ranges, output_dir)
    return normalization.read_normalized_requests(spark, output_dir)


def ip_directory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP directory after upserting the log's IP addresses and reported countries."""
    store = BatchStore(spark, scratch_path(spark, "ip-directory"))
    upserts.merge_addresses(*_read_tables(spark, data_dir, "ips", "request_log"), store)
    old_ip_id = when(col("action") != "inserted", col("ip_id")).alias("old_ip_id")
    return store.read(upserts.IP_DIRECTORY).select(
        "ip_id", old_ip_id, "client_ip", "country", "action"
    )


def client_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign key violations, missing labels and conflicting countries in the client database."""
    table_names = ("site_clients", "ips", "client_requests", "income_ranges")
    return clients.integrity_report(*_read_tables(spark, data_dir, *table_names))


def ip_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode IP addresses and countries as consecutive codes in sort order and write both dictionaries."""
    return models.publish_encoded_pairs(
        _load_ip_country_pairs(spark, data_dir), scratch_path(spark, "codes")
    )


def income_one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the income model's unscaled features and write the feature names."""
    output_dir = scratch_path(spark, "features")
    return models.publish_features(
        models.read_clients(spark, data_dir), output_dir, scaled=False
    )


def income_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the income model's features standardized to zero mean and unit variance."""
    output_dir = scratch_path(spark, "features")
    return models.publish_features(
        models.read_clients(spark, data_dir), output_dir, scaled=True
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP-country pairs with exactly 20% assigned to the test set."""
    return splits.random_split(
        materialize(_load_ip_country_pairs(spark, data_dir)), "client_id"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled clients with 20% of each income range assigned to the test set."""
    labelled_df = read_table(spark, data_dir, "site_clients").filter(
        col(income.LABEL_COLUMN).isNotNull()
    )
    return splits.stratified_split(
        labelled_df.select(income.KEY_COLUMN, income.LABEL_COLUMN),
        income.KEY_COLUMN,
        income.LABEL_COLUMN,
    )


def income_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict income ranges with k-NN (k=7) and write the accuracy, confusion matrix and CSV."""
    output_dir = scratch_path(spark, "income")
    return models.run_income_neighbours(
        models.read_clients(spark, data_dir), output_dir
    ).predictions


def income_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for the test set of :func:`income_prediction`."""
    return income.compute_income_confusion_matrix(
        income.predict_income(_load_income_data(spark, data_dir))
    )


def income_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the seven nearest labelled neighbours of each unlabelled client."""
    return income.find_unlabelled_neighbours(_load_income_data(spark, data_dir))


def income_fill_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute an income range for each unlabelled client."""
    return income.impute_income_ranges(_load_income_data(spark, data_dir))


def income_k_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave-one-out k-NN accuracy for each odd k up to 15."""
    return income.select_k(_load_income_data(spark, data_dir))


def income_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict income ranges with gradient-boosted trees and write the accuracy, confusion matrix and CSV."""
    output_dir = scratch_path(spark, "boosted")
    return models.run_income_boosting(
        models.read_clients(spark, data_dir), output_dir
    ).predictions


def country_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict countries from IP addresses with a random forest and write the accuracy and CSV."""
    output_dir = scratch_path(spark, "country")
    return models.run_country_forest(
        _load_ip_country_pairs(spark, data_dir), output_dir
    ).predictions


def country_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accuracy of :func:`country_prediction` on seen and unseen IP addresses."""
    return country.accuracy_report(
        country.predict_country(_load_ip_country_pairs(spark, data_dir))
    )


def raw_log_to_income_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from the raw request log to client income predictions."""
    tables = _read_tables(
        spark, data_dir, "request_log", "bucket_objects", "income_ranges"
    )
    return run_log_to_model(*tables, scratch_path(spark, "log-to-model")).predictions
