"""Date-partitioned archive of the request log, for storage without atomic directory renames.

    <root>/pieces/<write>/load=2025-02-01/day=2025-01-31/part-....parquet
    <root>/pieces/<write>/day=2025-01-31/part-....parquet          after compaction
    <root>/manifests/000000000017.json                             {"2025-01-31": [piece, ...], ...}

A load contains the rows logged on one UTC day, partitioned by request date. A piece is a leaf partition
directory and is visible only if the latest manifest references it. A manifest is a single object, so
each load or compaction commits atomically. Concurrent writers are not supported.
"""

import json
import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from sitelens.functions import times
from sitelens.plans.lineage import save_with_metrics
from sitelens.plans.skew import broadcast_if_small
from sitelens.sources import filesystem
from sitelens.sources.store import Table
from sitelens.sources.tables import SCHEMAS

logger = logging.getLogger(__name__)

_LOG_TABLE = Table("request_log", SCHEMAS["request_log"])


@dataclass(frozen=True)
class Manifest:
    """Archive snapshot mapping each ISO date to its partition directories, relative to the root."""

    version: int
    days: dict[str, list[str]]

    def pieces(self, days: Iterable[str] | None = None) -> list[str]:
        """Return the partition directories for the given days, or for all days by default."""
        return [
            partition_dir
            for day in (self.days if days is None else days)
            for partition_dir in self.days.get(day, [])
        ]


class RequestArchive:
    """Request archive stored under ``root`` on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._written: set[str] = set()

    def manifest(self) -> Manifest:
        """Load the latest manifest."""
        version = self._version()
        manifest_json = (
            filesystem.read_text(self.spark, self._manifest_path(version))
            if version
            else "{}"
        )
        return Manifest(version, json.loads(manifest_json))

    def read(self, day: date | None = None) -> DataFrame:
        """Read archived requests with a ``day`` column, pruning other partitions if ``day`` is given."""
        while True:
            manifest = self.manifest()
            df = self._scan(manifest.pieces([day.isoformat()] if day else None))
            # Retry on a version change: a concurrent compaction may have deleted files during listing.
            if self._version() == manifest.version:
                return df

    def publish(self, log: DataFrame) -> None:
        """Append requests that are not yet archived, writing in one pass and committing once per load."""
        manifest = self.manifest()
        missing_df = self._missing(log.select(_LOG_TABLE.columns), manifest)
        if missing_df is None:
            return
        write_dir = self._write(missing_df.distinct(), load="logged_at", day="ts")
        for _, load_dir in sorted(self._partitions(write_dir).items()):
            new_dirs = self._partitions(load_dir)
            self._written.update(new_dirs.values())
            manifest = self._commit(
                manifest,
                {day: [*manifest.pieces([day]), new_dirs[day]] for day in new_dirs},
            )

    def compact(self) -> None:
        """Compact each day that has multiple partition directories into one.

        Replaced directories are removed from the manifest immediately, but deleted only if this instance
        wrote them. Those from earlier runs must be cleaned up separately; see :meth:`unused_pieces`.
        """
        manifest = self.manifest()
        replaced_dirs = manifest.pieces(
            day
            for day, partition_dirs in manifest.days.items()
            if len(partition_dirs) > 1
        )
        if not replaced_dirs:
            return
        compacted_dirs = self._partitions(
            self._write(self._scan(replaced_dirs), day="ts")
        )
        self._written.update(compacted_dirs.values())
        self._commit(
            manifest,
            {day: [partition_dir] for day, partition_dir in compacted_dirs.items()},
        )
        for partition_dir in self._written.intersection(replaced_dirs):
            fs, path = filesystem.hadoop_path(
                self.spark, f"{self.root}/{partition_dir}"
            )
            fs.delete(path, True)

    def unused_pieces(self) -> list[str]:
        """List replaced or uncommitted directories, which are safe to delete when no job is writing."""
        write_dirs = [
            f"pieces/{name}"
            for name in filesystem.list_dir(self.spark, f"{self.root}/pieces")
        ]
        referenced_dirs = set(self.manifest().pieces())
        unused_dirs = []
        for write_dir in write_dirs:
            partition_dirs = self._partitions(write_dir).values()
            leaf_dirs = {
                leaf_dir
                for partition_dir in partition_dirs
                for leaf_dir in self._pieces_of(partition_dir)
            }
            unused_dirs += (
                leaf_dirs - referenced_dirs
                if leaf_dirs & referenced_dirs
                else [write_dir]
            )
        paths = (f"{self.root}/{directory}" for directory in sorted(unused_dirs))
        return [path for path in paths if filesystem.total_bytes(self.spark, path)]

    def _missing(self, log: DataFrame, manifest: Manifest) -> DataFrame | None:
        """Return unarchived rows, if any, comparing only request ids and scanning only the log's days."""
        if not manifest.days:
            return log
        days = log.select(times.utc_day(col("ts")).cast("string")).distinct().collect()
        archived_df = self._scan(manifest.pieces(day for day, in days))
        missing_ids = (
            log.select("request_id")
            .distinct()
            .join(archived_df, "request_id", "left_anti")
        )
        missing_ids, metrics = save_with_metrics(missing_ids, count=count("*"))
        if not metrics["count"]:
            return None
        return log.join(
            broadcast_if_small(missing_ids, metrics["count"]), "request_id", "left_semi"
        )

    def _scan(self, partition_dirs: list[str]) -> DataFrame:
        paths = [f"{self.root}/{partition_dir}" for partition_dir in partition_dirs]
        df = self.spark.read.load(
            paths, "parquet", _LOG_TABLE.schema, recursiveFileLookup=True
        )
        return df.select(
            "request_id", times.utc_day(col("ts")).alias("day"), *_LOG_TABLE.columns[1:]
        )

    def _write(self, df: DataFrame, **partition_cols: str) -> str:
        """Write to a new directory, partitioned by the UTC date of each given timestamp column."""
        write_dir = f"pieces/{uuid.uuid4().hex}"
        partitioned_df = df.withColumns(
            {
                name: times.utc_day(col(ts_col))
                for name, ts_col in partition_cols.items()
            }
        )
        # Rebalance so small partitions produce one file and large ones split into evenly sized files.
        partitioned_df = partitioned_df.hint(
            "rebalance", *partition_cols
        ).sortWithinPartitions(*partition_cols, "ts")
        partitioned_df.write.partitionBy(*partition_cols).parquet(
            f"{self.root}/{write_dir}"
        )
        return write_dir

    def _partitions(self, parent_dir: str) -> dict[str, str]:
        """Map each partition value to its ``column=value`` subdirectory of ``parent_dir``."""
        names = filesystem.list_dir(self.spark, f"{self.root}/{parent_dir}")
        return {
            name.partition("=")[2]: f"{parent_dir}/{name}"
            for name in names
            if "=" in name
        }

    def _pieces_of(self, partition_dir: str) -> Iterable[str]:
        return (
            self._partitions(partition_dir).values()
            if "/load=" in partition_dir
            else [partition_dir]
        )

    def _version(self) -> int:
        names = filesystem.list_dir(self.spark, f"{self.root}/manifests")
        return max(
            (int(name.removesuffix(".json")) for name in names if name[0].isdigit()),
            default=0,
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version:012d}.json"

    def _commit(self, current: Manifest, changes: dict[str, list[str]]) -> Manifest:
        updated = Manifest(current.version + 1, current.days | changes)
        manifest_json = json.dumps(updated.days, indent=1, sort_keys=True)
        filesystem.write_text_atomically(
            self.spark, self._manifest_path(updated.version), manifest_json
        )
        logger.info(
            "%s, version %d: changed %s",
            self.root,
            updated.version,
            ", ".join(sorted(changes)),
        )
        return updated


def archive_requests(log: DataFrame, root: str) -> RequestArchive:
    """Append new requests to the archive at ``root`` and compact it. Safe to rerun if interrupted."""
    archive = RequestArchive(log.sparkSession, root)
    archive.publish(log)
    archive.compact()
    return archive
