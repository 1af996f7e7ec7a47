"""Normalize flat, typed requests into the three tables of the client database."""

from pyspark.sql import DataFrame, SparkSession

from sitelens.operators.clients import (
    assign_surrogate_keys,
    join_surrogate_keys,
    with_income_range,
)
from sitelens.operators.handlers import deduplicate_requests
from sitelens.plans.lineage import materialize
from sitelens.sources.store import Table, new_output
from sitelens.sources.tables import SCHEMAS

# Reuse the input table names so that the model jobs can read the output as their data folder.
IPS, CLIENTS, CLIENT_REQUESTS = (
    Table(f"{name}.parquet", SCHEMAS[name])
    for name in ("ips", "site_clients", "client_requests")
)

_ADDRESS_COLUMNS = ["client_ip", "country"]
_CLIENT_COLUMNS = [*_ADDRESS_COLUMNS, "gender", "age", "income_range_id"]


def normalize_requests(
    requests: DataFrame, income_ranges: DataFrame, output: str
) -> None:
    """Write the address, client and request tables to the new folder ``output``.

    The natural key of an address is ``client_ip`` and country; a client's key adds gender, age
    and income range. Addresses are derived from the clients, so requests are joined only once.
    Duplicate requests are dropped.
    """
    deduplicated = materialize(
        deduplicate_requests(
            with_income_range(requests, income_ranges), *_CLIENT_COLUMNS
        )
    )
    clients = materialize(
        assign_surrogate_keys(deduplicated, _CLIENT_COLUMNS, "client_id")
    )
    with new_output(requests.sparkSession, output) as batch:
        ips = batch.write(
            IPS, assign_surrogate_keys(clients, _ADDRESS_COLUMNS, "ip_id")
        )
        batch.write(CLIENTS, join_surrogate_keys(clients, ips, "ip_id"))
        batch.write(
            CLIENT_REQUESTS, join_surrogate_keys(deduplicated, clients, "client_id")
        )


def read_normalized_requests(spark: SparkSession, output: str) -> DataFrame:
    """Read the normalized requests, joined to their clients and addresses."""
    clients = CLIENTS.read(spark, output).join(IPS.read(spark, output), "ip_id")
    requests = CLIENT_REQUESTS.read(spark, output).join(clients, "client_id")
    return requests.select("request_id", "client_id", "ip_id", *_CLIENT_COLUMNS)
