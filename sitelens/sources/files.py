"""Distributed listing, reading and writing of page and object files.

Spark's built-in file sources are a poor fit for object store contents: they skip empty files and
names that start with ``_`` or ``.``, and they hold the whole listing on the driver. Here the listing
is a DataFrame, and tasks access the files through Arrow's file systems (POSIX, HDFS, S3, GCS).
"""

import logging
import math
import os
import posixpath
import re
import time
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    replace,
    try_validate_utf8,
    url_decode,
    url_encode,
)

from sitelens.functions import text
from sitelens.plans.lineage import IterationCheckpointer, materialize
from sitelens.sources import filesystem

PAGE_SUFFIX = ".html"

_TASK_BYTES = 128 << 20
_ARROW_BATCH_BYTES = 16 << 20
_ARROW_BATCH_NAMES = 10_000
# Estimated cost of opening a file, expressed as bytes read.
_OPEN_COST_BYTES = 32 << 10
_SIZES_PER_FOLDER = 10_000
_LINE_END_BYTES = 64 << 10
_RETRY_PAUSES = (0.2, 1.0, 5.0)
_WILDCARDS = {"**/": "(?:.*/)?", "**": ".*", "*": "[^/]*", "?": "[^/]"}

RecordBatches = Iterator[pa.RecordBatch]


def connect(root: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and base path for a fully qualified Hadoop path."""
    if root.startswith("file:"):
        return fs.LocalFileSystem(), root.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", root))


def _size(entry: os.DirEntry) -> int:
    return entry.stat().st_size if entry.is_file() else 0


def _iter_dir_entries(
    store: fs.FileSystem, folder: str
) -> Iterator[tuple[str, int | None, bool]]:
    """Yield ``(name, size_bytes, is_folder)`` for each entry in a directory.

    POSIX listings are streamed. Each size costs a stat call, so sizes past ``_SIZES_PER_FOLDER`` entries
    are deferred to other tasks. Other stores include sizes in the listing, which Arrow cannot stream.
    """
    if not isinstance(store, fs.LocalFileSystem):
        for info in store.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
            yield info.base_name, info.size or 0, info.type == fs.FileType.Directory
    elif os.path.isdir(folder):
        with os.scandir(folder) as listing:
            for index, entry in enumerate(listing):
                yield entry.name, (
                    _size(entry) if index < _SIZES_PER_FOLDER else None
                ), entry.is_dir()


def _list_folders(root: str, batches: RecordBatches) -> RecordBatches:
    store, base_path = connect(root)
    entry_type = pa.struct(
        {"name": pa.string(), "size_bytes": pa.int64(), "is_folder": pa.bool_()}
    )
    for batch in batches:
        for folder in batch["name"].to_pylist():
            listing = _iter_dir_entries(store, posixpath.join(base_path, folder))
            while entries := list(islice(listing, _ARROW_BATCH_NAMES)):
                rows = [
                    (posixpath.join(folder, name), *rest) for name, *rest in entries
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(rows, entry_type))


def _fetch_sizes(root: str, batches: RecordBatches) -> RecordBatches:
    store, base_path = connect(root)
    for batch in batches:
        file_infos = store.get_file_info(
            [f"{base_path}/{name}" for name in batch["name"].to_pylist()]
        )
        yield batch.append_column(
            "size_bytes", pa.array([info.size or 0 for info in file_infos], pa.int64())
        )


def _read_with_retry(read: Callable[[], bytes]) -> bytes:
    """Call ``read``, retrying with backoff on potentially transient errors such as throttling."""
    for delay in _RETRY_PAUSES:
        try:
            return read()
        except (FileNotFoundError, PermissionError):
            raise
        except OSError:
            time.sleep(delay)
    return read()


def _read_file(store: fs.FileSystem, path: str) -> bytes:
    with store.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _read_lines(store: fs.FileSystem, path: str, start: int, end: int) -> bytes:
    """Read the complete lines that begin in the byte range ``[start, end)``."""
    with store.open_input_file(path) as source:
        source.seek(max(start - 1, 0))
        content = source.read(end - source.tell())
        chunks = [content.partition(b"\n")[2] if start else content]
        while chunks[-1] and not chunks[-1].endswith(b"\n"):
            chunks.append(b"".join(source.read(_LINE_END_BYTES).partition(b"\n")[:2]))
        return b"".join(chunks)


def _read_contents(
    root: str, read: Callable[..., bytes], skip_unreadable: bool, batches: RecordBatches
) -> RecordBatches:
    store, base_path = connect(root)
    schema = pa.schema({"name": pa.string(), "content": pa.binary()})
    rows, buffered_bytes = [], 0
    for batch in batches:
        for name, *byte_range in zip(*batch.to_pydict().values()):
            try:
                content = _read_with_retry(
                    partial(read, store, f"{base_path}/{name}", *byte_range)
                )
            except OSError as error:
                if not skip_unreadable:
                    raise
                logging.getLogger(__name__).warning("cannot read %s: %s", name, error)
                content = None
            rows.append({"name": name, "content": content})
            buffered_bytes += len(content or b"")
            if buffered_bytes >= _ARROW_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _write_contents(root: str, batches: RecordBatches) -> RecordBatches:
    store, base_path = connect(root)
    for batch in batches:
        names = batch["name"].to_pylist()
        for name in names:
            if {"", ".", ".."} & set(name.split("/")):
                raise ValueError(
                    f"{name!r} is not a file name below the root; escape it"
                )
        for folder in {posixpath.dirname(name) for name in names}:
            store.create_dir(posixpath.join(base_path, folder))
        for name, content in zip(names, batch["content"].to_pylist()):
            with store.open_output_stream(
                f"{base_path}/{name}", compression=None
            ) as stream:
                stream.write(content or b"")
        yield pa.record_batch({"files": [len(names)]})


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Return ``name, size_bytes`` for each file under ``root`` whose relative path starts with ``prefix``.

    The tree is listed breadth-first, with each level's directories distributed across tasks.
    Raises ``FileNotFoundError`` if ``root`` does not exist.
    """
    if not filesystem.exists(spark, root):
        raise FileNotFoundError(f"{root} does not exist")
    root = filesystem.qualify_path(spark, root)
    list_folders = partial(_list_folders, root)
    checkpointer = IterationCheckpointer(spark, "listing", keep_all=True)
    missing_size_count = 0
    folders = spark.range(1, numPartitions=1).select(
        lit(posixpath.dirname(prefix)).alias("name")
    )
    while True:
        entries = folders.mapInArrow(
            list_folders, "name string, size_bytes long, is_folder boolean"
        )
        entries, metrics = checkpointer.save(
            entries.filter(col("name").startswith(prefix)),
            folders=count_if("is_folder"),
            unsized=count_if(isnull("size_bytes")),
        )
        missing_size_count += metrics["unsized"]
        if not metrics["folders"]:
            break
        num_partitions = min(
            metrics["folders"], 4 * spark.sparkContext.defaultParallelism
        )
        folders = entries.filter("is_folder").select("name").repartition(num_partitions)
    files = checkpointer.read_all().filter(~col("is_folder")).drop("is_folder")
    if not missing_size_count:
        return files
    names = files.filter("size_bytes IS NULL").select("name")
    names = names.repartition(spark.sparkContext.defaultParallelism, "name")
    return files.dropna().union(
        materialize(names.mapInArrow(partial(_fetch_sizes, root), files.schema))
    )


def _read_in_parallel(
    splits: DataFrame, read: Callable[[RecordBatches], RecordBatches]
) -> DataFrame:
    """Read file splits in parallel, choosing the partition count from their sizes and open cost."""
    total_cost_bytes = (
        splits.agg(F.sum(col("size_bytes") + _OPEN_COST_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        splits.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_cost_bytes / _TASK_BYTES),
    )
    splits = splits.drop("size_bytes")
    return splits.repartition(num_partitions, *splits.columns).mapInArrow(
        read, "name string, content binary"
    )


def read_files(files: DataFrame, root: str, skip_unreadable: bool = False) -> DataFrame:
    """Return ``name, content`` for the listed files.

    An unreadable file fails the job, or gets null content if ``skip_unreadable`` is set.
    """
    root = filesystem.qualify_path(files.sparkSession, root)
    read = partial(_read_contents, root, _read_file, skip_unreadable)
    return _read_in_parallel(files.select("name", "size_bytes"), read)


def write_files(files: DataFrame, root: str) -> None:
    """Write each ``name, content`` row as one file under ``root``, which must not exist yet.

    Null content produces an empty file. Task retries are idempotent: they overwrite the same files.
    """
    spark = files.sparkSession
    if filesystem.exists(spark, root):
        raise FileExistsError(f"{root} exists already")
    filesystem.make_dirs(spark, root)
    write = partial(_write_contents, filesystem.qualify_path(spark, root))
    contents = files.select("name", col("content").cast("binary"))
    contents.mapInArrow(write, "files long").write.format("noop").mode("append").save()


def escape_name(name: Column) -> Column:
    """Encode any object key as a safe file path, including ``a`` alongside ``a/b``, ``..`` and long keys.

    The key is form-encoded, which frees ``~`` to terminate directory names and ``!`` to mark a segment
    boundary that is not part of the key.
    """
    encoded = replace(url_encode(name), lit("%2F"), lit("~/"))
    segmented = regexp_replace(encoded, r"([^/~]{200})(?=[^/~])", "$1!/")
    return regexp_replace(segmented, r"((?:\A|/)\.{0,2})\z", "$1!")


def unescape_name(name: Column) -> Column:
    """Decode a path produced by :func:`escape_name` back to its object key."""
    return url_decode(regexp_replace(name, "!/?|~", ""))


def list_pages(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Return ``name, size_bytes`` for the page files matching ``prefix``, raising if there are none."""
    pages = list_files(spark, root, prefix).filter(col("name").endswith(PAGE_SUFFIX))
    if pages.isEmpty():
        raise FileNotFoundError(
            f"no {PAGE_SUFFIX} file under {root} starts with {prefix!r}"
        )
    return pages


def scan_pages(
    spark: SparkSession,
    root: str,
    prefix: str = "",
    observation: Observation | None = None,
) -> DataFrame:
    """Return ``name, html`` for the page files matching ``prefix``.

    ``html`` is empty for files that are unreadable or not valid UTF-8. Once the pages have been read,
    ``observation`` reports the number of failed reads in its ``unreadable`` metric.
    """
    pages = read_files(list_pages(spark, root, prefix), root, skip_unreadable=True)
    if observation:
        pages = pages.observe(
            observation, expr("count_if(content IS NULL) AS unreadable")
        )
    html = try_validate_utf8(col("content").cast("string"))
    return pages.select("name", coalesce(html, lit("")).alias("html"))


def scan_lines(
    spark: SparkSession, pattern: str, range_bytes: int = 16 << 20
) -> DataFrame:
    """Return ``name, line`` for each line of the files matching a glob such as ``site/**/*.html``.

    ``*`` and ``?`` match within a path segment and ``**`` matches recursively. Names are relative to
    the last directory before the first wildcard, which must exist. Large files are read in parallel,
    in splits of ``range_bytes``.
    """
    literal_prefix = re.split(r"[*?]", pattern)[0]
    root, prefix = posixpath.split(literal_prefix)
    tokens = re.split(r"(\*\*/?|[*?])", prefix + pattern.removeprefix(literal_prefix))
    regex = "".join(_WILDCARDS.get(token, re.escape(token)) for token in tokens)
    root = root or "."
    files = list_files(spark, root, prefix).filter(
        col("name").rlike(rf"(?s)\A{regex}\z")
    )
    content = make_valid_utf8(col("content").cast("string"))
    start_offsets = expr(f"explode(sequence(0L, size_bytes, {range_bytes}L))")
    splits = files.withColumn("start", start_offsets).selectExpr(
        "name",
        "start",
        f"least(start + {range_bytes}, size_bytes) AS end",
        "end - start AS size_bytes",
    )
    read = partial(
        _read_contents, filesystem.qualify_path(spark, root), _read_lines, False
    )
    chunks = _read_in_parallel(splits.filter("start < end"), read).select(
        "name", content.alias("text")
    )
    return chunks.select("name", explode(text.lines(col("text"))).alias("line"))


def scan_objects(spark: SparkSession, root: str, escaped: bool = False) -> DataFrame:
    """Return ``name, content, size_bytes, content_text`` per file; the text is null for invalid UTF-8."""
    name = unescape_name(col("name")) if escaped else col("name")
    return read_files(list_files(spark, root), root).select(
        name.alias("name"),
        "content",
        octet_length("content").cast("bigint").alias("size_bytes"),
        try_validate_utf8(col("content").cast("string")).alias("content_text"),
    )
