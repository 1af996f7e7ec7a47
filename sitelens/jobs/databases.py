"""JDBC load and extract jobs for the site's request log database and client database.

Both have a table named ``requests``, so they must be separate databases. Missing tables are created,
and loads are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sitelens.jobs.request_logging import FAILED_REQUESTS, REQUESTS
from sitelens.operators.clients import with_request_totals
from sitelens.sources.database import (
    Database,
    append_table,
    ensure_index,
    ensure_table,
    key_range,
    read_sql,
)
from sitelens.sources.store import BatchStore


def ensure_request_tables(spark: SparkSession, database: Database) -> None:
    """Create ``requests``, ``failed_requests`` and their unique keys if they do not exist."""
    for table in (REQUESTS, FAILED_REQUESTS):
        ensure_table(table.read(spark), database, table.name, "request_id")


def append_requests(store: BatchStore, database: Database, *batch_ids: int) -> None:
    """Append the given batches of logged requests to ``requests`` and ``failed_requests``.

    Parent rows are committed first, so a failure is never visible without its request.
    """
    for table in (REQUESTS, FAILED_REQUESTS):
        append_table(
            store.read(table, list(batch_ids)), database, table.name, "request_id"
        )


def export_requests(
    store: BatchStore, database: Database, first_batch: int = 0
) -> None:
    """Append a store's logged requests and failures to a database, starting at ``first_batch``."""
    ensure_request_tables(store.spark, database)
    append_requests(
        store,
        database,
        *(batch_id for batch_id in store.batches() if batch_id >= first_batch),
    )


def extract_requests(spark: SparkSession, database: Database) -> DataFrame:
    """Read all requests from the database, with the ``error_code`` of those that failed."""
    bounds = key_range(spark, database, REQUESTS.name, "request_id")
    requests, failures = (
        read_sql(spark, database, f"SELECT * FROM {table.name}", "request_id", bounds)
        for table in (REQUESTS, FAILED_REQUESTS)
    )
    return requests.join(
        failures.select("request_id", "error_code"), "request_id", "left"
    )


def load_clients(
    database: Database, clients: DataFrame, ips: DataFrame, requests: DataFrame
) -> None:
    """Append to the ``ips``, ``clients`` and ``requests`` tables."""
    table_keys = {"ips": "ip_id", "clients": "client_id", "requests": "request_id"}
    for df, (table, key) in zip((ips, clients, requests), table_keys.items()):
        ensure_table(df, database, table, key)
        append_table(df, database, table, key)
    # This index supports the aggregation in extract_clients. It is faster to build after the load.
    ensure_index(requests.sparkSession, database, "requests", "client_id")


def extract_clients(spark: SparkSession, database: Database) -> DataFrame:
    """Read all clients with their IP address, country and request count.

    The IP join and the aggregation are pushed down to the database, with one client id range per
    connection, so individual request rows are never transferred.
    """
    q = database.quote
    profiles_sql = f"""
        SELECT c.{q("client_id")}, c.{q("gender")}, c.{q("age")}, c.{q("income_range_id")},
               i.{q("client_ip")}, i.{q("country")}
        FROM clients c LEFT JOIN ips i ON i.{q("ip_id")} = c.{q("ip_id")}
    """
    totals_sql = f"""
        SELECT {q("client_id")}, COUNT(*) AS {q("total_requests")}
        FROM requests GROUP BY {q("client_id")}
    """
    bounds = key_range(spark, database, "clients", "client_id")
    return with_request_totals(
        read_sql(spark, database, profiles_sql, "client_id", bounds),
        read_sql(spark, database, totals_sql, "client_id", bounds),
    ).withColumn("total_requests", col("total_requests").cast("bigint"))
