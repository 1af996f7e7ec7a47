"""Deduplicate and merge an incremental load or micro-batch against a store's existing data.

Both steps look back only as far as the earliest incoming row, so their cost depends on how late the
data is rather than on the age of the store. There is no cutoff for late data.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from sitelens.plans.lineage import save_with_metrics
from sitelens.sources.store import Batch, BatchStore, Table

# Deduplication state: the key of each input row, stored to detect duplicates in later batches.
REQUEST_DEDUP_STATE = Table(
    "receipts", "request_id bigint, logged_at timestamp", clock="unix_micros(logged_at)"
)
MESSAGE_DEDUP_STATE = Table(
    "receipts",
    "message_id bigint, publish_time timestamp",
    clock="unix_micros(publish_time)",
)


def deduplicate_across_batches(
    df: DataFrame, state_table: Table, store: BatchStore, batch: Batch
) -> DataFrame:
    """Record each row's key in ``state_table`` and return the rows not seen in an earlier batch.

    Duplicates within ``df`` are kept, so that a job can remove them when it prunes unused columns.
    """
    batch_keys, metrics = save_with_metrics(
        df.select(state_table.columns),
        partial(batch.write, state_table),
        since=state_table.earliest(),
    )
    if not store.batches():
        return df
    seen_keys = store.read_since(state_table, metrics["since"])
    duplicate_keys = batch_keys.distinct().join(
        seen_keys.distinct(), state_table.columns, "left_semi"
    )
    duplicate_keys, metrics = save_with_metrics(duplicate_keys, size=count("*"))
    return (
        df.join(duplicate_keys, state_table.columns, "left_anti")
        if metrics["size"]
        else df
    )


def merge_with_existing(
    updates: DataFrame,
    table: Table,
    store: BatchStore,
    since: int | None = None,
    **aggregations: Column
) -> DataFrame:
    """Merge ``updates`` (one row per key) with a keyed table and return the rows to upsert.

    ``aggregations`` maps each non-key column to an aggregate over the existing and incoming rows.
    If the minimum clock value of ``updates`` is known, pass it as ``since`` to avoid an extra scan.
    """
    if not store.batches():
        return updates
    if since is None:
        updates, metrics = save_with_metrics(updates, since=table.earliest())
        since = metrics["since"]
    existing = store.read_since(table, since).select(
        *table.key, *aggregations, lit(False).alias("touched")
    )
    return (
        existing.union(updates.select(*table.key, *aggregations, lit(True)))
        .groupBy(*table.key)
        .agg(
            F.max("touched").alias("touched"),
            *(expr.alias(name) for name, expr in aggregations.items())
        )
        .filter("touched")
        .drop("touched")
    )
