"""Incremental outputs, stored batch by batch as plain Parquet or text directories.

    <root>/batch-000000000007/requests/part-....parquet
    <root>/batch-000000000007/failed_requests/part-....parquet

All tables in a batch are committed together, so they are always mutually consistent, and a
replayed batch is detected by its existing directory. A root supports one writer at a time.
"""

import json
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, split_part
from pyspark.sql.types import StructType

from sitelens.plans.lineage import save_with_metrics
from sitelens.plans.ordering import top_k_per_group
from sitelens.sources import filesystem

_BATCH_PREFIX = "batch-"
# Compacted snapshots. This prefix sorts before the batch prefix, so later batches take precedence.
_COMPACTED_PREFIX = "as-of-"
_LATEST_FILE = "_latest"


@dataclass(frozen=True)
class Table:
    """An output table. Append-only without a key; with one, reads return the latest row per key.

    ``clock`` is a SQL expression for a row's time as an integer, which must never decrease for a key.
    Each batch records its maximum clock value, so reads of recent rows can skip old batches.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    clock: str | None = None
    format: str = "parquet"

    @cached_property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).names

    def earliest(self) -> Column:
        """Return an aggregate expression for the minimum clock value."""
        return F.min(expr(self.clock))

    def read(self, spark: SparkSession, *folders: str) -> DataFrame:
        """Read all of this table's rows from the given output directories."""
        paths = [f"{folder}/{self.name}" for folder in folders]
        df = spark.read.load(paths, self.format, self.schema)
        # limit(0) marks the table as empty at planning time, so the optimizer can eliminate joins against it.
        return df if paths else df.limit(0)


@dataclass(frozen=True)
class Batch:
    """An uncommitted batch that is not yet visible to readers."""

    spark: SparkSession
    folder: str

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Write ``df`` to ``table`` and return a DataFrame over the staged files, valid until commit."""
        path = f"{self.folder}/{table.name}"

        def write_and_reload(output_df: DataFrame) -> DataFrame:
            output_df.write.format(table.format).save(path)
            return table.read(self.spark, self.folder)

        if table.clock is None:
            return write_and_reload(df.select(table.columns))
        staged_df, metrics = save_with_metrics(
            df.select(table.columns), write_and_reload, latest=F.max(expr(table.clock))
        )
        filesystem.write_text(
            self.spark, f"{path}/{_LATEST_FILE}", json.dumps(metrics["latest"])
        )
        return staged_df


@contextmanager
def new_output(spark: SparkSession, folder: str) -> Iterator[Batch]:
    """Yield a batch whose tables are committed together to the new ``folder`` on exit."""
    with filesystem.publishing(spark, folder) as staging_dir:
        yield Batch(spark, staging_dir)


class BatchStore:
    """Storage for one job's output tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        # Store the streaming checkpoint inside the output directory so the two stay together.
        self.checkpoint = f"{root}/_checkpoint"
        self._latest: dict[str, int | None] = {}

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = filesystem.list_published_names(self.spark, self.root)
        return sorted(
            int(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        )

    def folder(self, batch_id: int) -> str:
        """Return the directory that a batch is committed to."""
        return f"{self.root}/{_BATCH_PREFIX}{batch_id:012d}"

    def has(self, batch_id: int) -> bool:
        """Run recovery and return whether a batch is committed. For the writer only."""
        self.recover()
        return filesystem.exists(self.spark, self.folder(batch_id))

    def recover(self) -> None:
        """Complete any interrupted commit. For the writer only, to be called before it reads."""
        filesystem.recover_pending_publishes(self.spark, self.root)

    def pattern(self, table: Table) -> str:
        """Return a glob that any batch or streaming reader can use to find a table's files."""
        return f"{self.root}/{_BATCH_PREFIX}*/{table.name}"

    def new_batch(self, batch_id: int | None = None) -> AbstractContextManager[Batch]:
        """Open a batch for writing, by default the next one. Reads see only earlier batches until it commits."""
        if batch_id is None:
            if filesystem.exists(self.spark, self.checkpoint):
                raise FileExistsError(
                    f"{self.root} belongs to a stream, which numbers its batches"
                )
            self.recover()
            batch_id = max(self.batches(), default=-1) + 1
        return new_output(self.spark, self.folder(batch_id))

    def read(self, table: Table, batch_ids: list[int] | None = None) -> DataFrame:
        """Read a table's current state, or its state based only on the given batches."""
        folders = (
            self._current_folders(table)
            if batch_ids is None
            else list(map(self.folder, batch_ids))
        )
        df = table.read(self.spark, *folders)
        if not table.key or len(folders) <= 1:
            return df
        batch_name = split_part("_metadata.file_path", lit("/"), lit(-3))
        versions = df.withColumn("_batch", batch_name)
        return top_k_per_group(versions, table.key, [desc("_batch")], 1).select(
            table.columns
        )

    def read_since(self, table: Table, since: int | None) -> DataFrame:
        """Read the table's current rows with a clock value of at least ``since``.

        Returns no rows if ``since`` is None, which is the minimum clock value of an empty input.
        """
        if since is None:
            return self.read(table, [])
        recent_batch_ids = [
            batch_id
            for batch_id in self.batches()
            if self._reaches(table, batch_id, since)
        ]
        return self.read(table, recent_batch_ids).filter(expr(table.clock) >= since)

    def compact(self, table: Table, df: DataFrame | None = None) -> None:
        """Write a snapshot of the table's current rows, or of ``df`` if given, as the base for later reads.

        Existing batches are not modified, so an interrupted compaction has no effect.
        """
        if batch_ids := self.batches():
            folder = f"{self.root}/{_COMPACTED_PREFIX}{batch_ids[-1]:012d}-{table.name}"
            if not filesystem.is_published(self.spark, folder):
                with new_output(self.spark, folder) as output:
                    output.write(table, self.read(table) if df is None else df)

    def is_overgrown(self, table: Table, *superseding_tables: Table) -> bool:
        """Return whether the data written since the last compaction is at least as large as its snapshot.

        Compacting only at this threshold keeps the total cost linear. Writes to ``superseding_tables``
        also count, since their rows may make this table's rows obsolete.
        """
        folders = self._current_folders(table)
        delta_paths = [
            f"{folder}/{tbl.name}"
            for folder in folders[1:]
            for tbl in (table, *superseding_tables)
        ]
        get_size = partial(filesystem.total_bytes, self.spark)
        return bool(delta_paths) and sum(map(get_size, delta_paths)) >= get_size(
            f"{folders[0]}/{table.name}"
        )

    def _current_folders(self, table: Table) -> list[str]:
        """Return the directories of the table's latest snapshot, if any, and all subsequent batches."""
        pattern = re.compile(rf"{_COMPACTED_PREFIX}(\d+)-{table.name}")
        names = filesystem.list_published_names(self.spark, self.root)
        matches = [match for name in names if (match := pattern.fullmatch(name))]
        last_compacted_id = int(matches[-1][1]) if matches else -1
        delta_folders = [
            self.folder(batch_id)
            for batch_id in self.batches()
            if batch_id > last_compacted_id
        ]
        return [f"{self.root}/{match[0]}" for match in matches[-1:]] + delta_folders

    def _reaches(self, table: Table, batch_id: int, since: int) -> bool:
        path = f"{self.folder(batch_id)}/{table.name}/{_LATEST_FILE}"
        if path not in self._latest:
            self._latest[path] = json.loads(filesystem.read_text(self.spark, path))
        return self._latest[path] is not None and self._latest[path] >= since
