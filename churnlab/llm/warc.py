"""Write web pages to WARC archives and read them back, one archive at a time per task.

Archives are streamed through PyArrow filesystems, so they can be stored on a shared mount, on
HDFS or in an object store.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    regexp_extract,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from churnlab.llm.corpus import select_rows_with_id, text_or_empty
from churnlab.llm.tasks import SLICE_BYTES, distribute_library
from churnlab.llm.warc_records import (
    CorruptArchiveError,
    WarcRecord,
    decode_record,
    encode_record,
    iter_gzip_members,
    labelled_sha1,
    parse_digest,
)
from churnlab.operators.frames import join_lookup
from churnlab.sources.files import Folder
from churnlab.sources.tables import materialize, store

MIN_REVISIT_BYTES = 1000
PAGE_URN = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
STREAM_BUFFER_BYTES = 2**20

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "captured_at": pa.string(),
        "media_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "damage": pa.string(),
    }
)


def parse_page_id(record_id_col: str) -> Column:
    """Extract the page ID from a record ID written by ``write_archives``; null for other IDs."""
    return regexp_extract(record_id_col, rf"^<{PAGE_URN}(-?\d+)>$", 1).try_cast("long")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a PyArrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _target_uri(page_id: int, url: str) -> str:
    return quote(url, safe=punctuation) or f"{PAGE_URN}{page_id}"


def _encode_page(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{PAGE_URN}{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["page_id"], page["url"]),
        "WARC-Payload-Digest": labelled_sha1(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = f"<{PAGE_URN}{original['page_id']}>"
        headers["WARC-Refers-To-Target-URI"] = _target_uri(**original)
        headers["WARC-Refers-To-Date"] = date
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    return encode_record(headers, http_head if is_revisit else http_head + payload)


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    """Write one archive to a hidden temp file, then rename it so task retries are idempotent."""
    pages = (page for batch in batches for page in batch.to_pylist())
    first_page = next(pages, None)
    if first_page is None:
        return
    filesystem, path = _resolve_filesystem(folder)
    filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    n_records = 0
    n_bytes = 0
    with filesystem.open_output_stream(temp_path, None, STREAM_BUFFER_BYTES) as stream:
        for page in chain([first_page], pages):
            n_bytes += stream.write(_encode_page(page, date))
            n_records += 1
    filesystem.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch(
        {
            "archive": [f"{folder}/{filename}"],
            "n_records": [n_records],
            "n_bytes": [n_bytes],
        }
    )


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to ``.warc.gz`` files in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is
    stored as a response and the others as revisit records that refer to it. Returns
    ``archive, n_records, n_bytes`` for each file, as saved in the folder's ``_manifest``.

    Null HTML becomes an empty payload. Pages without a URL use their ID as the target URI, and
    characters not allowed in a header are percent-encoded. Duplicate input rows are all written.
    """
    spark = pages_df.sparkSession
    output_folder = Folder(spark, folder)
    if output_folder.exists():
        raise FileExistsError(folder)
    distribute_library(spark)

    payload = text_or_empty("html").cast("binary").alias("payload")
    digest = when(F.length("payload") >= min_revisit_bytes, unhex(sha2("payload", 256)))
    df = select_rows_with_id(
        pages_df, "page_id", text_or_empty("url").alias("url"), payload
    )
    # Small payloads get a non-matching join key derived from the page ID to avoid null-key skew.
    keyed_df = df.withColumn("content", coalesce(digest, unhex(F.hex("page_id"))))
    originals_df = (
        keyed_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
    )
    duplicated_df = materialize(originals_df.where(col("copies") > 1).drop("copies"))
    records_df = join_lookup(keyed_df, duplicated_df, ["content"], "left").drop(
        "content"
    )

    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_fn = partial(_write_partition, folder=output_folder.uri(), date=date)
    manifest_df = records_df.mapInArrow(
        write_fn, "archive string, n_records long, n_bytes long"
    )
    return store(manifest_df, f"{folder}/_manifest/archives")


def _record_to_row(record: WarcRecord) -> dict:
    headers, http_headers, payload = record
    digest = headers.get("warc-payload-digest")
    length = http_headers.get("content-length", "")
    revisited_bytes = int(length) if length.isdecimal() else None
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "target_uri": headers.get("warc-target-uri"),
        "captured_at": headers.get("warc-date"),
        "media_type": (http_headers or headers).get("content-type"),
        "payload_digest": digest and parse_digest(digest)[1].hex(),
        "payload_bytes": revisited_bytes if payload is None else len(payload),
        "payload": payload,
    }


def _scan_archive(uri: str) -> Iterator[dict]:
    """Yield one row per record or corruption error. A corrupt gzip member ends the scan."""
    filesystem, path = _resolve_filesystem(uri)
    next_offset = 0
    with filesystem.open_input_stream(path, None, STREAM_BUFFER_BYTES) as stream:
        try:
            for offset, length, content in iter_gzip_members(stream):
                next_offset = offset + length
                try:
                    fields = _record_to_row(decode_record(content))
                except CorruptArchiveError as error:
                    fields = {"damage": str(error)}
                yield {"archive": uri, "offset": offset, "length": length, **fields}
        except CorruptArchiveError as error:
            yield {"archive": uri, "offset": next_offset, "damage": str(error)}


def _read_partition(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    uris = (uri for batch in batches for uri in batch["path"].to_pylist())
    rows, buffered_bytes = [], 0
    for row in chain.from_iterable(map(_scan_archive, uris)):
        if strict and "damage" in row:
            raise CorruptArchiveError(
                "{archive} at byte {offset}: {damage}".format(**row)
            )
        rows.append(row)
        buffered_bytes += row.get("length", 0) + len(row.get("payload") or b"")
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read all records from the ``.warc.gz`` files at ``path``, using ``RECORD_SCHEMA``.

    ``offset`` and ``length`` locate a record's gzip member. ``payload_digest`` is hex-encoded.
    Revisit records have a null ``payload`` but report the digest and size of the referenced one.
    Corrupt data fails the job if ``strict``; otherwise it yields a row with its location and error.
    """
    distribute_library(spark)
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    read_fn = partial(_read_partition, strict=strict)
    return files_df.select("path").mapInArrow(read_fn, from_arrow_schema(RECORD_SCHEMA))
