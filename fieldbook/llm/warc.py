"""Write web pages to WARC 1.1 archives with payload deduplication, and read them back.

Each record is a separate gzip member, so it can be read from its offset. Tasks write and read whole archives. A folder's
``manifest`` table lists only the archives of successful tasks, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.frames import to_utf8_bytes, write_table
from fieldbook.operators.dedup import first_per_key
from fieldbook.operators.joins import lookup, union_all
from fieldbook.operators.tasks import spread
from fieldbook.runtime import register_module_by_value
from fieldbook.sources.folders import Folder

register_module_by_value(__name__)

# Payloads below this size take less space than a revisit reference would.
MIN_REVISIT_BYTES = 100

# Roll over to a new archive once the current one reaches this size.
ARCHIVE_BYTES = 1 << 28

# Defaults for pages with no URL or capture time.
UNKNOWN_URL = "about:blank"
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

_MANIFEST_SCHEMA = "archive string, n_records bigint, n_bytes bigint"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_GZIP, _GZIP_LEVEL = 31, 3
_READ_BYTES = 1 << 14
_BATCH_BYTES = 1 << 22

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def _build_record(page: dict) -> bytes:
    """Serialize a page as a WARC record.

    An original's record ID is derived from its payload digest, so revisits only need the digest to refer to it.
    """
    is_revisit = page["payload"] is None
    original_id = uuid.uuid5(uuid.NAMESPACE_OID, page["digest"])
    block = _HTTP_HEAD % page["size"] + (page["payload"] or b"")
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{(original_id if page['is_original'] else uuid.uuid4()).urn}>",
        "WARC-Date": page["date"],
        "WARC-Target-URI": _UNSAFE_IN_URL.sub(
            lambda match: quote(match[0]), page["url"] or UNKNOWN_URL
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{original_id.urn}>" if is_revisit else None,
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
        "Payload-Length": page["size"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _write_partition(
    folder: Folder, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    members = (
        zlib.compress(_build_record(page), _GZIP_LEVEL, _GZIP)
        for batch in batches
        for page in batch.to_pylist()
    )
    for first_member in members:
        name, n_bytes = f"{uuid.uuid4().hex}.warc.gz", 0
        with folder.draft_of(name) as temp_name, folder.create(temp_name) as archive:
            for n_records, member in enumerate(
                itertools.chain([first_member], members), 1
            ):
                n_bytes += archive.write(member)
                if n_bytes >= archive_bytes:
                    break
        yield pa.record_batch(
            {"archive": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder, and return its manifest.

    The payload is the full HTML in UTF-8, or empty for null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: one row with the smallest ``page_id`` (nulls last) becomes a ``response``, and all others, including
    duplicate rows, become ``revisit`` records. Spaces and control characters in URLs are percent-encoded, and a missing
    URL or capture time defaults to ``UNKNOWN_URL`` or ``UNKNOWN_TIME``. Empty input produces an empty manifest.
    """
    capture_time = F.coalesce(F.lit(captured_at).cast("timestamp"), F.lit(UNKNOWN_TIME))
    utc_time = F.timestamp_add(
        "SECOND",
        F.unix_timestamp(capture_time),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
    payload = to_utf8_bytes("html")
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        F.concat(F.translate(utc_time.cast("string"), " ", "T"), F.lit("Z")).alias(
            "date"
        ),
        F.sha2(payload, 256).alias("digest"),
        F.length(payload).alias("size"),
        payload.alias("payload"),
    )
    large_pages = pages.where(F.col("size") >= min_revisit_bytes)
    # Shuffle only the payloads that will be stored. Revisits are computed without the payload column.
    originals = first_per_key(
        large_pages, ["digest"], [F.asc_nulls_last("page_id"), "date", "url"]
    )
    duplicates = large_pages.drop("payload").exceptAll(originals.drop("payload"))
    revisits = lookup(
        duplicates, originals.selectExpr("digest", "page_id AS refers_to"), ["digest"]
    )
    small_records = union_all(
        [revisits, pages.where(F.col("size") < min_revisit_bytes)]
    ).hint("rebalance")
    records = union_all(
        [originals.withColumn("is_original", F.lit(True)), small_records]
    )
    manifest = records.mapInArrow(
        partial(_write_partition, Folder(folder), archive_bytes), _MANIFEST_SCHEMA
    )
    return write_table(manifest, f"{folder}/manifest")


def _iter_gzip_members(archive: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer or (buffer := archive.read(_READ_BYTES)):
        decompressor = zlib.decompressobj(_GZIP)
        parts = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (chunk := archive.read(_READ_BYTES)):
                raise ValueError(f"the record at {offset} is cut off")
            parts.append(decompressor.decompress(chunk))
        buffer = decompressor.unused_data
        end = archive.tell() - len(buffer)
        yield offset, end - offset, b"".join(parts)
        offset = end


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes | None]:
    """Return a record's header fields and, for a response, its payload validated against the digest."""
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    if fields["WARC-Type"] != "response":
        return fields, None
    payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
    if fields["WARC-Payload-Digest"] != f"sha256:{hashlib.sha256(payload).hexdigest()}":
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return fields, payload


def _read_partition(
    folder: Folder, payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for name in (name for batch in batches for name in batch["archive"].to_pylist()):
        with folder.open(name) as archive:
            for offset, length, record in _iter_gzip_members(archive):
                fields, payload = _parse_record(record)
                rows.append(
                    (name, offset, length, fields, payload if payloads else None)
                )
                if (n_bytes := n_bytes + len(record)) >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read a folder written by :func:`write_archives`, one row per record. A corrupt archive raises an error.

    ``payload_bytes`` and ``payload_digest`` always describe the full payload. For a revisit, ``payload`` is null and
    ``refers_to`` identifies the page that stores it. If ``payloads`` is false, payloads are validated but not returned.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    n_tasks = (manifest.agg(F.sum("n_bytes")).first()[0] or 0) // ARCHIVE_BYTES
    schema = "archive string, offset bigint, length bigint, fields map<string, string>, payload binary"
    records = spread(manifest, at_least=n_tasks).mapInArrow(
        partial(_read_partition, Folder(folder), payloads), schema
    )
    fields = F.col("fields")
    return records.select(
        fields["Page-ID"].cast("long").alias("page_id"),
        fields["Payload-Length"].cast("long").alias("payload_bytes"),
        F.substring_index(fields["WARC-Payload-Digest"], ":", -1).alias(
            "payload_digest"
        ),
        fields["WARC-Type"].alias("record_type"),
        fields["Refers-To-Page-ID"].cast("long").alias("refers_to"),
        fields["WARC-Target-URI"].alias("url"),
        fields["WARC-Date"].cast("timestamp").alias("captured_at"),
        *["archive", "offset", "length", *(["payload"] if payloads else [])],
    )


def with_revisits_resolved(records: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload`` from the response with the same digest."""
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'")
    payloads = responses.select("payload_digest", "payload")
    return responses.unionByName(
        lookup(revisits.drop("payload"), payloads, ["payload_digest"], "inner")
    )
