"""Write indexed WARC 1.1 archives (ISO 28500) and read selected records by byte range.

Each record is a separate gzip member, so it can be read independently. An archive is a directory with
WARC files in ``records/`` and a Parquet table in ``index/``. Each task attempt writes its own files
and Spark commits the index, so the index references only files from successful attempts.
"""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from contextlib import closing
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    lit,
    make_valid_utf8,
    md5,
    regexp_replace,
    struct,
    to_json,
)

from sitelens.llm import arrays, frames
from sitelens.llm.arrays import Batches
from sitelens.plans.lineage import materialize
from sitelens.plans.skew import materialize_lookup, get_shuffle_partitions
from sitelens.sources import filesystem
from sitelens.sources.files import connect

INDEX_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, refers_to_record string, "
    "payload_bytes long, payload_digest string, file string, offset long, length long"
)
_RECORD_FIELDS = {
    "page_id": ("long", pa.int64()),
    "url": ("string", pa.string()),
    "record_id": ("string", pa.string()),
    "record_type": ("string", pa.string()),
    "refers_to_record": ("string", pa.string()),
    "payload": ("binary", pa.binary()),
}
RECORDS_SCHEMA = ", ".join(
    f"{name} {spark_type}" for name, (spark_type, _) in _RECORD_FIELDS.items()
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"
_URL_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_GZIP_LEVEL = 3
_WRITE_BATCH_BYTES = 4 << 20
_READ_BATCH_BYTES = 4 << 20
_DECOMPRESS_BATCH_BYTES = 8 << 20
# Each file's records are distributed across tasks in splits of this many bytes.
_FILE_SPLIT_BYTES = 4 << 20


class ByteRange(NamedTuple):
    """A ``start:end`` file range fetched in one read, with the offset and length of each record in it."""

    start: int
    end: int
    records: list[tuple[int, int]]


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return gzip.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, _GZIP_LEVEL, mtime=0
    )


def _serialize_page(page: dict, date: str) -> bytes:
    is_revisit = page["record_type"] == "revisit"
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": (
            _PLACEHOLDER_URL
            if page["url"] is None
            else quote(page["url"], _URL_SAFE_CHARACTERS)
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['payload_digest'])).decode()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to_record"],
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['payload_bytes']}"
    )
    return _serialize_record(
        headers, http_headers.encode() + _BLANK_LINE + page["payload"]
    )


class _RollingWriter:
    """Appends records to new WARC files, rolling over once a file reaches ``file_bytes``."""

    def __init__(self, folder: str, date: str, file_bytes: int):
        self._store, self._folder = connect(folder)
        self._date, self._file_bytes = date, file_bytes
        self._name, self._stream = "", None

    def _start_file(self) -> None:
        self.close()
        file_id = uuid.uuid4()
        self._name = f"{file_id.hex}.warc.gz"
        self._store.create_dir(self._folder)
        self._stream = self._store.open_output_stream(
            f"{self._folder}/{self._name}", compression=None, buffer_size=1 << 20
        )
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{file_id.urn}>",
            "WARC-Date": self._date,
            "WARC-Filename": self._name,
            "Content-Type": "application/warc-fields",
        }
        self._stream.write(
            _serialize_record(
                headers, b"software: sitelens\r\nformat: WARC File Format 1.1\r\n"
            )
        )

    def append(self, page: dict) -> tuple[str, int, int]:
        """Write a page's record and return its file name, offset and length."""
        if self._stream is None or self._stream.tell() >= self._file_bytes:
            self._start_file()
        return (
            self._name,
            self._stream.tell(),
            self._stream.write(_serialize_page(page, self._date)),
        )

    def close(self) -> None:
        if self._stream is not None:
            self._stream.close()


def _write(folder: str, date: str, file_bytes: int, batches: Batches) -> Batches:
    with closing(_RollingWriter(folder, date, file_bytes)) as writer:
        for pages in arrays.blocks(batches, "payload", _WRITE_BATCH_BYTES):
            entries = pages.drop_columns("payload")
            location_columns = zip(*map(writer.append, pages.to_pylist()))
            for name, values in zip(("file", "offset", "length"), location_columns):
                entries = entries.append_column(name, pa.array(values))
            yield entries


def write_archive(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to a new ``folder`` and return the archive's index.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the highest id is
    written as the ``response``, and the rest as ``revisit`` records that reference it and have no
    payload. All records are timestamped with ``date``, which defaults to the current time.

    Null ``html`` becomes an empty payload, and null ids sort first. In headers, URLs are
    percent-encoded as needed and a null URL becomes ``about:invalid``; the index stores the original
    URL. Duplicate rows are each written as the same record. Empty input produces an empty index.
    """
    spark = pages.sparkSession
    if filesystem.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    record_hash = md5(to_json(struct("page_id", "url", "payload_digest")))
    # Format the MD5 hash as a name-based (version 3) UUID.
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    pages_with_metadata = (
        pages.select(
            col("page_id").cast("long"),
            make_valid_utf8("url").alias("url"),
            frames.text_bytes("html").alias("payload"),
        )
        .selectExpr(
            "*",
            "bigint(length(payload)) AS payload_bytes",
            "sha1(payload) AS payload_digest",
        )
        .withColumn("record_id", record_id)
    )
    originals = (
        pages_with_metadata.filter(col("payload_bytes") >= revisit_bytes)
        .groupBy("payload_digest")
        .agg(
            expr("max(struct(page_id, record_id)).record_id AS original"),
            count("*").alias("n"),
        )
        .filter("n > 1")
    )
    records = pages_with_metadata.join(
        materialize_lookup(originals), "payload_digest", "left"
    )
    warc_date = f"{(date or datetime.now(timezone.utc)).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(
        _write,
        filesystem.qualify_path(spark, f"{folder}/records"),
        warc_date,
        file_bytes,
    )
    records.selectExpr(
        "page_id",
        "url",
        "record_id",
        "if(original != record_id, 'revisit', 'response') AS record_type",
        "nullif(original, record_id) AS refers_to_record",
        "payload_bytes",
        "payload_digest",
        "if(original != record_id, X'', payload) AS payload",
    ).mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's index with ``INDEX_SCHEMA``. Filter the result to select records to read."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def coalesce_ranges(
    records: list[tuple[int, int]], max_gap: int, max_bytes: int
) -> Iterator[ByteRange]:
    """Merge sorted ``offset, length`` pairs into fewer reads, skipping gaps larger than ``max_gap``."""
    start, end, members = 0, 0, []
    for offset, length in records:
        if members and (offset - end > max_gap or offset + length - start > max_bytes):
            yield ByteRange(start, end, members)
            members = []
        start = start if members else offset
        end = offset + length
        members.append((offset, length))
    if members:
        yield ByteRange(start, end, members)


def _parse_record(gzip_member: bytes) -> dict:
    header_bytes, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    payload = body[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]
    is_response = headers["WARC-Type"] == "response"
    url = headers["WARC-Target-URI"]
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    if is_response and hashlib.sha1(payload).digest() != digest:
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None,
        "url": None if url == _PLACEHOLDER_URL else url,
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload": payload if is_response else None,
    }


def _read_record_batches(folder: str, max_gap: int, batches: Batches) -> Batches:
    """Add a ``record`` column read from each row's location. Rows must be sorted by file and offset."""
    fs, base_path = connect(folder)
    struct_type = pa.struct(
        {name: arrow_type for name, (_, arrow_type) in _RECORD_FIELDS.items()}
    )
    for entries in arrays.blocks(batches, "payload_bytes", _DECOMPRESS_BATCH_BYTES):
        locations = entries.select(["file", "offset", "length"]).to_pylist()
        records = []
        for file_name, file_locations in groupby(
            locations, lambda location: location["file"]
        ):
            file_locations = [
                (location["offset"], location["length"]) for location in file_locations
            ]
            with fs.open_input_file(f"{base_path}/{file_name}") as source:
                for start, end, members in coalesce_ranges(
                    file_locations, max_gap, _READ_BATCH_BYTES
                ):
                    data = source.read_at(end - start, start)
                    records += [
                        _parse_record(data[offset - start : offset - start + size])
                        for offset, size in members
                    ]
        yield entries.append_column("record", pa.array(records, struct_type))


def _with_records(
    entries: DataFrame, folder: str, max_gap: int, *partition_keys: str
) -> DataFrame:
    read = partial(
        _read_record_batches,
        filesystem.qualify_path(entries.sparkSession, f"{folder}/records"),
        max_gap,
    )
    schema = entries.withColumn(
        "record", lit(None).cast(f"struct<{RECORDS_SCHEMA}>")
    ).schema
    # Index rows are small but expensive to process, so AQE must not coalesce their partitions.
    split_id = expr(f"offset DIV {_FILE_SPLIT_BYTES}")
    repartitioned = entries.repartition(
        get_shuffle_partitions(entries), "file", split_id, *partition_keys
    )
    return repartitioned.sortWithinPartitions("file", "offset").mapInArrow(read, schema)


def read_records(
    index_df: DataFrame, folder: str, max_gap: int = 256 << 10
) -> DataFrame:
    """Read the records for the given index rows with ``RECORDS_SCHEMA``. Revisits have no payload.

    Records within ``max_gap`` bytes of each other are fetched in a single read. A corrupt record
    or a payload digest mismatch fails the job.
    """
    entries = index_df.select("file", "offset", "length", "payload_bytes")
    return _with_records(entries, folder, max_gap).select("record.*")


def read_pages(
    index_df: DataFrame,
    folder: str,
    max_gap: int = 256 << 10,
    revisits_per_task: int = 250,
) -> DataFrame:
    """Return ``page_id, url, record_type, refers_to, payload`` for the given index rows.

    Each revisit resolves to the payload and page id (``refers_to``) of the response referenced in its
    header, even if that response is not in ``index_df``. Responses with many revisits are salted
    across several tasks to avoid skew.
    """
    responses = read_records(
        index_df.filter("record_type = 'response'"), folder, max_gap
    )
    revisits = read_records(index_df.filter("record_type = 'revisit'"), folder, max_gap)
    revisits = materialize(
        revisits.select("page_id", "url", "record_type", "refers_to_record")
    )
    num_salts = ceil(count("*") / revisits_per_task).alias("salts")
    locations = read_index(index_df.sparkSession, folder).selectExpr(
        "record_id AS refers_to_record", "file", "offset", "length", "payload_bytes"
    )
    originals = locations.join(
        revisits.groupBy("refers_to_record").agg(num_salts), "refers_to_record"
    )
    originals = materialize_lookup(originals.dropDuplicates(["refers_to_record"]))
    revisit_entries = revisits.join(originals, "refers_to_record")
    revisit_entries = revisit_entries.withColumn(
        "salt", expr("pmod(xxhash64(page_id, url), salts)")
    )
    resolved = _with_records(revisit_entries, folder, max_gap, "salt").selectExpr(
        "page_id", "url", "record_type", "record.page_id AS refers_to", "record.payload"
    )
    return resolved.union(
        responses.selectExpr("page_id", "url", "record_type", "NULL", "payload")
    )
