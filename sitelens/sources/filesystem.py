"""Lightweight metadata operations on any file system accessible to the Spark session."""

import json
import logging
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

_NOTE_PREFIX = "_publishing-"


def hadoop_path(spark: SparkSession, path: str):
    """Return Hadoop's ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.exists(jvm_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.exists(jvm_path) and filesystem.getFileStatus(jvm_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark would resolve it."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.makeQualified(jvm_path).toString()


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create a directory and any missing parents."""
    filesystem, jvm_path = hadoop_path(spark, folder)
    filesystem.mkdirs(jvm_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """The names directly inside a folder; none if it does not exist."""
    filesystem, jvm_path = hadoop_path(spark, folder)
    if not filesystem.exists(jvm_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(jvm_path)]


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or directory tree."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.getContentSummary(jvm_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    filesystem, jvm_path = hadoop_path(spark, path)
    with closing(filesystem.open(jvm_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    filesystem, jvm_path = hadoop_path(spark, path)
    with closing(filesystem.create(jvm_path, True)) as stream:
        stream.write(text.encode("utf-8"))


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically, even on file systems that expose partial writes."""
    temp_path = f"{posixpath.dirname(path)}/_pending-{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    filesystem, jvm_path = hadoop_path(spark, path)
    if filesystem.exists(jvm_path) or not filesystem.rename(
        hadoop_path(spark, temp_path)[1], jvm_path
    ):
        raise FileExistsError(f"could not publish {path}; is another job writing it?")


def record_or_validate_parameters(
    spark: SparkSession, folder: str, **parameters: object
) -> None:
    """Record an output's parameters on the first run, and raise if a later run uses different ones."""
    path = f"{folder}/_parameters.json"
    current_json = json.dumps(parameters, sort_keys=True)
    saved_json = read_text(spark, path) if exists(spark, path) else ""
    if not saved_json:
        write_text(spark, path, current_json)
    elif saved_json != current_json:
        raise FileExistsError(
            f"{folder} was begun with {saved_json}, not {current_json}; take a new output"
        )


def _publish_marker_path(folder: str) -> str:
    parent, name = posixpath.split(folder)
    return f"{parent}/{_NOTE_PREFIX}{name}"


def list_published_names(spark: SparkSession, parent: str) -> list[str]:
    """List the names in ``parent``, skipping ``_`` entries and any whose :func:`publishing` is incomplete."""
    names = set(list_dir(spark, parent))
    return sorted(
        name
        for name in names
        if name[0] != "_" and f"{_NOTE_PREFIX}{name}" not in names
    )


def _move_missing(spark: SparkSession, source: str, target: str) -> None:
    filesystem, source_path = hadoop_path(spark, source)
    if not exists(spark, target):
        if not filesystem.rename(source_path, hadoop_path(spark, target)[1]):
            raise OSError(f"could not publish {target}; is another job writing it?")
    elif not is_file(spark, target):
        for name in list_dir(spark, source):
            _move_missing(spark, f"{source}/{name}", f"{target}/{name}")


def is_published(spark: SparkSession, folder: str) -> bool:
    """Complete any interrupted publish of ``folder`` and return whether it exists. For the writer only."""
    folder = qualify_path(spark, folder)
    if exists(spark, marker_path := _publish_marker_path(folder)) and (
        staging_name := read_text(spark, marker_path)
    ):
        _move_missing(spark, f"{posixpath.dirname(folder)}/{staging_name}", folder)
        _move_missing(spark, marker_path, f"{folder}/_committed-{uuid.uuid4().hex}")
    return exists(spark, folder)


def recover_pending_publishes(spark: SparkSession, parent: str) -> None:
    """Complete every interrupted publish in ``parent``. The caller must be the writer of all its outputs."""
    for name in list_dir(spark, parent):
        if name.startswith(_NOTE_PREFIX):
            is_published(spark, f"{parent}/{name.removeprefix(_NOTE_PREFIX)}")


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging directory, then move it to ``folder``, which must not exist yet.

    Plain object stores rename directories file by file, so a marker next to the target records that a
    move is in progress. The final step renames it to the target's ``_committed-`` marker. Until then the
    output is uncommitted, and the next run moves the remaining staged files. An attempt that fails
    before writing the marker leaves only a ``_pending-`` directory, which Spark's readers skip.
    """
    target = qualify_path(spark, folder)
    if is_published(spark, target):
        raise FileExistsError(f"{folder} exists already")
    staging_name = f"_pending-{uuid.uuid4().hex}"
    yield f"{posixpath.dirname(target)}/{staging_name}"
    if exists(spark, target):
        raise OSError(f"could not publish {folder}; is another job writing it?")
    write_text(spark, _publish_marker_path(target), staging_name)
    is_published(spark, target)
    logger.info("published %s", folder)
