"""Helpers for starting streaming queries and writing their micro-batches exactly once.

Rows must be processed and deduplicated however late they arrive. A watermark cannot guarantee
that, and without one ``dropDuplicates`` would keep unbounded state on the executors and shuffle
all duplicates of a row to one task. Instead, seen IDs are stored as Parquet next to the output,
and results that late data can change are upserted into keyed tables.

Every stream takes a trigger ``interval``, such as "10 minutes", to keep running. Without one it
processes the available data and stops, and the next run resumes from the checkpoint.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sitelens.plans.lineage import scratch_scope
from sitelens.sources import filesystem
from sitelens.sources.merges import deduplicate_across_batches
from sitelens.sources.store import Batch, BatchStore, Table

BatchWriter = Callable[[DataFrame, Batch], object]

# Keep aggregation state off-heap in RocksDB unless the session is configured otherwise.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Optimize skewed joins even when that adds a shuffle downstream.
_JOIN_DEFAULTS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Apply defaults for unset config keys while a query starts; the query keeps its own copy."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _start_query(
    stream_df: DataFrame,
    store: BatchStore,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str,
    interval: str | None,
) -> StreamingQuery:
    if not filesystem.exists(store.spark, store.checkpoint) and store.batches():
        # A new query would treat its first micro-batches as already committed and skip them.
        raise FileExistsError(
            f"{store.root} holds batches but no checkpoint of a stream"
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", store.checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_batch_sink(
    stream_df: DataFrame,
    store: BatchStore,
    write_batch: BatchWriter,
    interval: str | None,
    dedup_table: Table | None = None,
    then: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Write each micro-batch as one store batch by calling ``write_batch(df, batch)``.

    If ``dedup_table`` is given, rows seen in earlier micro-batches are dropped first. ``then`` is
    called with each committed batch ID, and may be called again with the same ID after a restart.
    """

    def process_batch(df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            if not store.has(batch_id):
                with store.new_batch(batch_id) as batch:
                    write_batch(
                        (
                            deduplicate_across_batches(df, dedup_table, store, batch)
                            if dedup_table
                            else df
                        ),
                        batch,
                    )
            if then:
                then(batch_id)

    with _apply_default_conf(stream_df.sparkSession, _JOIN_DEFAULTS):
        return _start_query(stream_df, store, process_batch, "append", interval)


def start_aggregate_sink(
    agg_df: DataFrame,
    store: BatchStore,
    table: Table,
    output_mode: str,
    interval: str | None,
) -> StreamingQuery:
    """Write each micro-batch of a streaming aggregation as one store batch."""

    def process_batch(df: DataFrame, batch_id: int) -> None:
        if store.has(batch_id):
            # Already committed before a restart, but the rows must be consumed to update the state store.
            df.write.format("noop").mode("append").save()
            return
        with store.new_batch(batch_id) as batch:
            batch.write(table, df)
        if table.key and store.is_overgrown(table):
            store.compact(table)

    with _apply_default_conf(agg_df.sparkSession, _STATE_DEFAULTS):
        return _start_query(agg_df, store, process_batch, output_mode, interval)
