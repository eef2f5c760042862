"""Reads and writes WARC archives using streaming I/O on the executors."""

from __future__ import annotations

import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from climasift.frames import aggregate, select, with_columns
from climasift.llm.arrays import chunk_batches
from climasift.llm.tables import materialize, materialize_lookup
from climasift.llm.warc_format import encode_record, format_digest, read_records
from climasift.sources.stores import resolve_filesystem
from climasift.storage import exists, qualified_uri

MIN_REVISIT_BYTES = 1000
_MANIFEST_SCHEMA = "path string, records long, bytes long"
_RECORDS_SCHEMA = (
    "path string, offset long, length long, headers map<string, string>, http_headers binary, payload binary, "
    "error string"
)
_RECORD_ARROW_TYPE = pa.struct(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BUFFER_BYTES = 2**20


def write_warc(
    pages: DataFrame,
    directory: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = 2**30,
    compression_level: int = 4,
    crawled_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row to ``*.warc.gz`` files in a new directory and return the manifest (one row per file).

    The payload is the UTF-8 encoded ``html``, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` is stored as a response record
    and the others as revisit records that refer to it. Duplicate rows produce identical records, a row with a
    null ID is always a response, and extra columns are ignored. Payloads are never split across records, and
    empty input produces no archives.

    Each file is written to a temporary path and renamed once complete, and a retried task overwrites its own
    files. The manifest is also saved in the directory, and exists only if every write succeeded.
    """
    spark = pages.sparkSession
    if exists(spark, f"{directory}/manifest"):
        raise FileExistsError(f"{directory} already holds archives")
    uri = qualified_uri(spark, directory)
    date = (
        (crawled_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_filesystem(uri)
        rows = (
            row
            for batch in chunk_batches(batches, "payload", _BUFFER_BYTES)
            for row in batch.to_pylist()
        )
        members = (
            encode_record(*_build_record(date, **row), compression_level)
            for row in rows
        )
        for file_index, first_member in enumerate(members):
            file_name = (
                f"part-{TaskContext.get().partitionId():05}-{file_index:03}.warc.gz"
            )
            temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
            num_records = 0
            num_bytes = 0
            file_system.create_dir(root)
            with file_system.open_output_stream(
                temp_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as stream:
                for member in chain([first_member], members):
                    num_records, num_bytes = num_records + 1, num_bytes + stream.write(
                        member
                    )
                    if num_bytes >= file_bytes:
                        break
            file_system.move(temp_path, f"{root}/{file_name}")
            yield pa.record_batch(
                {
                    "path": [f"{uri}/{file_name}"],
                    "records": [num_records],
                    "bytes": [num_bytes],
                }
            )

    _with_originals(pages, min_revisit_bytes).mapInArrow(
        write, _MANIFEST_SCHEMA
    ).write.parquet(f"{directory}/manifest")
    return read_manifest(spark, directory)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read the manifest saved by :func:`write_warc`, with ``path``, ``records`` and ``bytes`` for each file."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{directory}/manifest")


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the ``path`` of every ``*.warc.gz`` file, for directories without a manifest."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return reader.load(directory).selectExpr("_metadata.file_path AS path")


def read_warc(files: DataFrame) -> DataFrame:
    """Read the archives at the URIs in the ``path`` column, one row per record. Supports third-party archives.

    Each row has ``path`` and the fields of :class:`warc_format.Record`. Nothing is silently skipped: corrupt
    data, length mismatches and digest mismatches are reported in ``error``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            file_system, path = resolve_filesystem(uri)
            rows, batch_bytes = [], 0
            with file_system.open_input_stream(
                path, compression=None, buffer_size=_BUFFER_BYTES
            ) as stream:
                for record in read_records(stream):
                    rows.append((uri, *record))
                    if (
                        batch_bytes := batch_bytes + record.length + len(record.payload)
                    ) >= _BUFFER_BYTES:
                        yield pa.RecordBatch.from_struct_array(
                            pa.array(rows, _RECORD_ARROW_TYPE)
                        )
                        rows, batch_bytes = [], 0
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _RECORD_ARROW_TYPE))

    paths = files.select("path").dropna()
    return paths.repartition(max(paths.count(), 1)).mapInArrow(read, _RECORDS_SCHEMA)


def index_archived_pages(records: DataFrame) -> DataFrame:
    """Index the records written by :func:`write_warc`, resolving each revisit to its response.

    Returns one row per record: ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-1), ``record_type``,
    ``refers_to`` (the referenced page ID), ``url``, ``path`` and ``offset``. The size and digest are computed from
    the full payload as read. The job fails on a corrupt record or a revisit with no response of the same digest.
    """

    def page_id_expr(header: str) -> str:
        return f"try_cast(regexp_extract(headers['{header}'], '^<urn:page:([^:]*)') AS bigint)"

    type_expr = "if(error IS NULL, headers['warc-type'], raise_error(concat_ws(' ', path, 'at', offset, ':', error)))"
    response_key = "coalesce(headers['warc-refers-to'], headers['warc-record-id']) || headers['warc-payload-digest']"
    index_exprs = {
        "page_id": page_id_expr("warc-record-id"),
        "payload": "struct(bigint(length(payload)) AS payload_bytes, sha1(payload) AS payload_digest)",
        "record_type": type_expr,
        "refers_to": page_id_expr("warc-refers-to"),
        "url": "headers['warc-target-uri']",
        "response": response_key,
    }
    index = materialize(select(records, ["path", "offset"], index_exprs), "records")
    agg_exprs = {
        "rows": "count(*)",
        "full": "min(payload) FILTER (WHERE record_type = 'response')",
    }
    lookup = materialize_lookup(
        aggregate(index, ["response"], agg_exprs).where("rows > 1"), "response", "rows"
    )
    payload_expr = "if(record_type = 'revisit', coalesce(full, raise_error('No response ' || response)), payload)"
    resolved_df = with_columns(
        lookup.join(index, {"full": "full"}, "left"), {"payload": payload_expr}
    )
    return resolved_df.select(
        "page_id", "payload.*", "record_type", "refers_to", "url", "path", "offset"
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page that each revisit refers to. Groups by digest, never by the payload itself."""
    page_exprs = {
        "page_id": "bigint(page_id)",
        "url": "binary(url)",
        "payload": "binary(coalesce(html, ''))",
    }
    # WARC headers use SHA-1, but deduplication needs SHA-256 to resist deliberately crafted collisions.
    pages = with_columns(
        select(pages, [], page_exprs), {"digest": "unhex(sha2(payload, 256))"}
    )
    digests = materialize(
        pages.where(f"length(payload) >= {min_revisit_bytes}").drop("payload"),
        "digests",
    )
    groups = aggregate(
        digests,
        ["digest"],
        {"copies": "count(*)", "original": "max(struct(page_id, url))"},
    )
    dupes = materialize_lookup(groups.where("copies > 1"), "digest", "copies").join(
        digests, {"original": "original"}
    )
    revisits = dupes.where("page_id != original.page_id").drop("url").distinct()
    return pages.join(
        materialize(revisits, "revisits"), ["page_id", "digest"], "left"
    ).drop("digest")


def _build_record(
    date: str,
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    original: dict | None,
) -> tuple[dict[str, str], bytes]:
    """Build the WARC headers and content block for one page."""
    digest = hashlib.sha1(payload).digest()

    def format_record_id(record_page_id: int | None) -> str:
        return f"<urn:page:{'' if record_page_id is None else record_page_id}:{format_digest(digest)}>"

    def encode_target_uri(raw_url: bytes | None) -> str:
        return quote(raw_url or b"about:blank", string.punctuation)

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": format_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(url),
        "WARC-Payload-Digest": format_digest(digest),
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if not original:
        return headers, http_head + payload
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": format_record_id(original["page_id"]),
        "WARC-Refers-To-Target-URI": encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return headers | revisit_headers, http_head
