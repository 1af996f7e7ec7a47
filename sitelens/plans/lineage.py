"""Fault-tolerant lineage truncation that tolerates executor loss.

Intermediate results are written as Parquet to the shared directory set by ``spark.checkpoint.dir``.
Unlike ``checkpoint()``, this gives the optimizer accurate size statistics, so size estimates do not
compound across iterations.
"""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from sitelens.sources.filesystem import hadoop_path

logger = logging.getLogger(__name__)

_scratch_roots: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_base_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    sc = spark.sparkContext
    if sc not in _scratch_roots:
        root = f"{_get_scratch_base_dir(spark).rstrip('/')}/sitelens-{uuid.uuid4().hex}"
        filesystem, root_path = hadoop_path(spark, root)
        filesystem.mkdirs(root_path)
        filesystem.deleteOnExit(root_path)
        _scratch_roots[sc] = root
    return f"{_scope.get() or _scratch_roots[sc]}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so streaming jobs do not accumulate them."""
    scope_dir = scratch_path(spark, "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        filesystem, scope_path = hadoop_path(spark, scope_dir)
        filesystem.delete(scope_path, True)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and return a DataFrame that reads the result."""
    return _write_and_read(rows, scratch_path(rows.sparkSession, "table"))


def save_with_metrics(
    rows: DataFrame,
    save: Callable[[DataFrame], DataFrame] = materialize,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``rows`` using ``save`` and compute aggregate metrics in the same pass."""
    if not metrics:
        return save(rows), {}
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return save(rows.observe(observation, *metric_exprs)), observation.get


class IterationCheckpointer:
    """Checkpoint the state of each iteration, retaining only the latest unless ``keep_all`` is set."""

    def __init__(self, spark: SparkSession, label: str, keep_all: bool = False):
        self._spark = spark
        self._label = label
        self._folder = scratch_path(spark, label)
        self._keep_all = keep_all
        self._paths: list[str] = []
        self._schema = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Write the next checkpoint and return a DataFrame that reads it."""
        path = f"{self._folder}/{len(self._paths)}"
        checkpoint_df = _write_and_read(rows, path)
        if self._paths and not self._keep_all:
            filesystem, previous_path = hadoop_path(self._spark, self._paths[-1])
            filesystem.delete(previous_path, True)
        self._paths.append(path)
        self._schema = rows.schema
        return checkpoint_df

    def save(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write a checkpoint with :meth:`store` and also return its aggregate metrics."""
        checkpoint_df, metric_values = save_with_metrics(rows, self.store, **metrics)
        logger.info("%s, step %d: %s", self._label, len(self._paths), metric_values)
        return checkpoint_df, metric_values

    def read_all(self) -> DataFrame:
        """Read all retained checkpoints in a single scan."""
        return self._spark.read.schema(self._schema).parquet(*self._paths)
