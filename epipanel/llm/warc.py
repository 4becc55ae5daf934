"""Read and write web pages as dictionary-compressed WARC archives."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from epipanel.errors import MalformedInputError
from epipanel.llm.arrays import split_batches
from epipanel.llm.documents import text_bytes
from epipanel.llm.shuffles import checkpoint_and_free_shuffles
from epipanel.llm.warc_format import (
    EMPTY_SKIPPABLE_FRAME,
    Record,
    compress_archive,
    decompress_archive,
    format_message,
    format_record,
    format_digest,
    parse_message,
    parse_record,
)
from epipanel.operators.joins import lookup_join
from epipanel.sources.files import Folder

SUFFIX = ".warc.zst"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "urn:x-page:unknown"
_BATCH_BYTES = 1 << 22
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f<>]")
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "compressed_bytes": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 26,
    dictionary_bytes: int = 112_640,
    level: int = 3,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new ``folder``.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a *response* record
    and the others become *revisit* records. Duplicate rows produce duplicate records, and a null id
    sorts lowest. A null URL is written as ``UNKNOWN_URL``, and characters that would break a header
    are percent-encoded. Other columns are ignored.

    Each archive holds about ``archive_bytes`` of uncompressed records and has its own dictionary
    of at most ``dictionary_bytes``. Files go through Spark's commit protocol, so task retries do
    not leave duplicates.
    """
    payload = text_bytes("html")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit(UNKNOWN_URL)).alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
        F.length(payload).alias("size"),
    )
    page_key = F.struct("page_id", "url")
    by_digest = hashed_pages.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.max(page_key).alias("original"), F.count("*").alias("copies")
    )
    originals = originals.where(F.col("copies") > 1).drop("copies")
    joined = lookup_join(hashed_pages, originals, ["digest"], "page_id")
    joined = joined.withColumn(
        "original", F.when(F.col("original") != page_key, F.col("original"))
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    compress = partial(compress_archive, dictionary_bytes=dictionary_bytes, level=level)

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _group_records_by_archive(batches, date, archive_bytes):
            yield pa.record_batch(
                {"archive": pa.array([compress(records)], pa.binary())}
            )

    # The text writer emits bytes unchanged. The line separator is a frame that readers skip.
    archives = joined.mapInArrow(build_archives, "archive binary").select(
        F.col("archive").cast("string")
    )
    writer = archives.write.option("maxRecordsPerFile", 1)
    writer.text(folder, compression="none", lineSep=EMPTY_SKIPPABLE_FRAME.decode())
    output_folder = Folder(pages.sparkSession, folder)
    for name in output_folder.names():
        if name.startswith("part-"):
            output_folder.rename(name, name.removesuffix(".txt") + SUFFIX)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives in ``folder``, returning one row per response or revisit record.

    Each row has ``page_id``, ``url``, ``record_type``, ``payload`` (null for a revisit), the
    ``payload_bytes`` and hexadecimal SHA-1 ``payload_digest`` of the full payload, ``refers_to``
    (a revisit's original page), and the ``archive``, ``offset`` and ``compressed_bytes`` of its
    frame. Tasks load a whole archive into memory. A corrupt archive fails the job with an error
    that includes its path.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    return files.select("path", "content").mapInArrow(
        _read_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` per record, filling revisits from their response."""
    records = checkpoint_and_free_shuffles(
        records.select("page_id", "url", "payload", "payload_digest")
    )
    responses = records.dropna(subset="payload")
    revisits = records.where(F.isnull("payload"))
    referenced = responses.join(
        revisits.select("payload_digest").distinct(), "payload_digest"
    )
    # Checkpointing both sides lets AQE split the skewed join for a page with many revisits.
    payloads = checkpoint_and_free_shuffles(
        referenced.groupBy("payload_digest").agg(F.first("payload").alias("payload"))
    )
    resolved_revisits = revisits.drop("payload").join(
        payloads, "payload_digest", "left"
    )
    html = F.col("payload").cast("string").alias("html")
    return responses.unionByName(resolved_revisits).select("page_id", "url", html)


def _group_records_by_archive(
    batches: Iterator[pa.RecordBatch], date: str, archive_bytes: int
) -> Iterator[list[bytes]]:
    records, size = [], 0
    for batch in split_batches(batches, "payload", _BATCH_BYTES):
        for page in batch.to_pylist():
            records = records or [_format_warcinfo_record(page, date)]
            records.append(_format_page_record(page, date))
            size += len(records[-1])
            if size >= archive_bytes:
                yield records
                records, size = [], 0
    if records:
        yield records


def _format_warcinfo_record(first_page: dict, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _build_record_id(first_page, "warcinfo", date),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        fields, b"software: epipanel\r\nformat: WARC File Format 1.1\r\n"
    )


def _format_page_record(page: dict, date: str) -> bytes:
    original = page["original"]
    digest = page["digest"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _build_target_uri(page),
        "WARC-Payload-Digest": format_digest(bytes.fromhex(digest)),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _build_target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["size"],
    }
    body = b"" if original else page["payload"]
    return format_record(fields, format_message("HTTP/1.1 200 OK", http_headers, body))


def _build_record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic id, so that a revisit can reference a record in another archive."""
    name = f"{page['page_id']} {digest} {date} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_target_uri(page: dict) -> str:
    return _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), page["url"])


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            try:
                yield from _read_archive(path, memoryview(content.as_buffer()))
            except MalformedInputError as error:
                raise MalformedInputError(f"{path}: {error}") from error


def _read_archive(path: str, archive: memoryview) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for offset, length, data in decompress_archive(archive):
        record = parse_record(data)
        if record.fields.get("warc-type") in ("response", "revisit"):
            frame_location = {
                "archive": path,
                "offset": offset,
                "compressed_bytes": length,
            }
            rows.append(_record_to_row(record) | frame_location)
            size += len(data)
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(record: Record) -> dict:
    fields, (http_headers, payload) = record.fields, parse_message(record.block)
    if fields["warc-type"] == "response":
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    else:
        algorithm, _, encoded_digest = fields.get("warc-payload-digest", "").partition(
            ":"
        )
        payload = None
        size = _parse_optional_int(http_headers.get("content-length"))
        digest = base64.b32decode(encoded_digest).hex() if algorithm == "sha1" else None
    url = fields.get("warc-target-uri")
    return {
        "page_id": _parse_optional_int(fields.get("page-id")),
        "url": None if url == UNKNOWN_URL else url,
        "record_type": fields["warc-type"],
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
    }


def _parse_optional_int(value: str | None) -> int | None:
    return None if value is None else int(value)
