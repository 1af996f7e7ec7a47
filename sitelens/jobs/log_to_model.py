"""Restartable pipeline from raw requests to an evaluated income model."""

from pyspark.sql import DataFrame

from sitelens.jobs import models, normalization, request_logging
from sitelens.operators import income
from sitelens.sources import filesystem
from sitelens.sources.store import BatchStore


def run_log_to_model(
    log: DataFrame,
    objects: DataFrame,
    income_ranges: DataFrame,
    output: str,
    k: int = income.NUM_NEIGHBOURS,
) -> models.Evaluation:
    """Write the ``logged``, ``normalized`` and ``model`` stages under ``output``, each feeding the next.

    A stage is published only once complete, and a rerun skips published stages. After the model
    stage has started, a rerun with a different ``k`` raises an error.
    """
    spark = log.sparkSession
    log_store = BatchStore(spark, f"{output}/logged")
    normalized_path = f"{output}/normalized"
    model_path = f"{output}/model"
    if not log_store.has(0):
        request_logging.log_requests(log, objects, log_store)
    if not filesystem.is_published(spark, normalized_path):
        requests = log_store.read(request_logging.REQUESTS)
        normalization.normalize_requests(requests, income_ranges, normalized_path)
    filesystem.record_or_validate_parameters(spark, output, k=k)
    if filesystem.is_published(spark, model_path):
        return models.read_income_evaluation(spark, model_path)
    return models.run_income_neighbours(
        models.read_clients(spark, normalized_path), model_path, k
    )
