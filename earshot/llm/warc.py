"""Read and write web archives in the WARC 1.1 format (ISO 28500).

All I/O uses Spark's built-in readers and writers, so any file system that Spark supports will work,
and failed or retried tasks leave no partial files behind.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnull,
    lit,
    md5,
    min_by,
    regexp_extract,
    regexp_replace,
    sha2,
    split,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.llm.bloom import BloomFilter
from earshot.llm.corpus import MAX_BATCH_BYTES, limit_arrow_batch_bytes
from earshot.operators.joins import lookup
from earshot.session import run_in_parallel, materialize
from earshot.sources.filesystem import FileSystem

MIN_REVISIT_BYTES = 100
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, concurrent_to array<string>, "
    "refers_to string, declared_digest string, start_line string, "
    "fields array<struct<name: string, value: string>>, payload binary, file string"
)

# The standard WARC profile for a revisit record whose payload is identical to an earlier one.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_CRLF = "\r\n"
_MAX_LINE_BYTES = 1 << 26
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_ROW_TERMINATOR = b"\x00"
_PART_DELIMITER = b"WARC/"


class WarcError(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    revisit_from_bytes: int = MIN_REVISIT_BYTES,
    pages_per_file: int = 10_000,
) -> None:
    """Write (`page_id`, `url`, `html`) rows as gzipped archives. `output_dir` must not already exist.

    Each page produces three records: a request, a response or revisit, and metadata with the `page-id`.
    Identical payloads of at least `revisit_from_bytes` are deduplicated: the page with the lowest id is
    stored and the others become revisit records. A null html gives an empty payload, a null url omits the
    target URI, and null ids sort last. Control characters and spaces in URLs are percent-encoded.

    Record ids are derived from the page and `captured_at`, so duplicate rows produce identical records,
    while a recrawl produces a new capture. Other columns are ignored, and empty input gives a directory
    with no records. Files end in `.warc.gz`, and each record is a separate gzip member so that replay
    tools can seek to it.
    """
    payload = (
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload")
    )
    df = pages.select(col("page_id").cast("bigint"), col("url").cast("string"), payload)
    df = df.withColumn("digest", sha2("payload", 256))
    timestamp = (captured_at or datetime.now(UTC)).astimezone(UTC)
    capture_key = struct(
        "page_id", "url", "digest", lit(timestamp.isoformat()).alias("captured_at")
    )
    df = df.withColumn("capture", md5(to_json(capture_key)))
    is_large = F.length("payload") >= revisit_from_bytes

    original = min_by(
        struct("capture", "url"), struct(isnull("page_id"), "page_id", "capture")
    )
    groups = (
        df.where(is_large)
        .groupBy("digest")
        .agg(original.alias("original"), count("*").alias("size"))
    )
    originals = materialize(groups.where(col("size") > 1).drop("size"))
    unique_df, candidates_df = BloomFilter.of_keys(originals, "digest").split(
        df, "digest"
    )
    captures = unique_df.unionByName(
        lookup(candidates_df, originals, "digest"), allowMissingColumns=True
    )

    _write_gzip_members(
        captures.select(*_build_capture_records(f"{timestamp:%Y-%m-%dT%H:%M:%SZ}")),
        output_dir,
        pages_per_file,
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the uncompressed or gzipped archives at `path` into one `RECORD_SCHEMA` row per record.

    For an HTTP message, `start_line` and `fields` hold the start line and headers, and `payload` holds the
    raw body. A warc-fields block populates only `fields`, and any other block goes entirely to `payload`.

    Files ending in `.gz` are streamed a few records at a time and have no size limit. Other files are
    loaded fully into memory and are limited to 2 GB. Corrupt files raise an error.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in batches
            for part in zip(*batch.to_pydict().values(), strict=True)
        )
        for file_path, file_parts in groupby(parts, itemgetter(0)):
            for records in _parse_file(
                file_path,
                io.BufferedReader(_ReassembledStream(map(itemgetter(1), file_parts))),
            ):
                yield pa.RecordBatch.from_pylist(records, arrow_schema)

    # Spark's text reader streams a gzipped file and never splits it across tasks, so parts arrive in order.
    limit_arrow_batch_bytes(spark)
    file_path = col("_metadata.file_path")
    is_gzipped = col("_metadata.file_name").endswith(".gz")
    gzip_df = spark.read.text(path, lineSep=_PART_DELIMITER.decode()).where(is_gzipped)
    binary_df = spark.read.format("binaryFile").load(path).where(~is_gzipped)
    parts_df = gzip_df.select(file_path, col("value").cast("binary")).union(
        binary_df.select(file_path, "content")
    )
    return parts_df.mapInArrow(parse_files, schema)


class _ReassembledStream(io.RawIOBase):
    """A byte stream that reassembles a file from its parts, restoring the delimiter between them."""

    def __init__(self, parts: Iterator[bytes]) -> None:
        self._parts = parts
        self._unread = memoryview(next(parts))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if not self._unread and (part := next(self._parts, None)) is not None:
            self._unread = memoryview(_PART_DELIMITER + part)
        size = min(len(buffer), len(self._unread))
        buffer[:size], self._unread = self._unread[:size], self._unread[size:]
        return size


def _write_gzip_members(
    records: DataFrame, output_dir: str, rows_per_file: int
) -> None:
    """Compress and write rows of records with Spark's text writer, then rename the files to `.warc.gz`."""
    spark = records.sparkSession
    limit_arrow_batch_bytes(spark)
    members = records.mapInArrow(_compress_rows, "members binary").select(
        col("members").cast("string")
    )
    writer = members.write.option("maxRecordsPerFile", rows_per_file)
    writer.text(output_dir, compression="none", lineSep=_ROW_TERMINATOR.decode())

    fs = FileSystem(spark, output_dir)
    part_files = [path for path in fs.children(output_dir) if path.endswith(".txt")]
    run_in_parallel(
        spark,
        lambda path: fs.rename(path, path.removesuffix(".txt") + ".warc.gz"),
        part_files,
    )


def _compress_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(column.to_pylist() for column in batch.columns), strict=True)
        yield pa.record_batch(
            {"members": pa.array(map(_encode_gzip_members, rows), pa.binary())}
        )


def _encode_gzip_members(records: tuple[bytes, ...]) -> bytes:
    """Encode each record as a gzip member, omitting the final byte, which the row terminator restores.

    That byte is the most significant byte of the last record's uncompressed size. It is always zero
    because a capture ends with a short metadata record.
    """
    terminated = (record + 2 * _CRLF.encode() for record in records)
    compressed = b"".join(
        zlib.compress(record, zlib.Z_BEST_SPEED, _GZIP_WBITS) for record in terminated
    )
    return compressed.removesuffix(_ROW_TERMINATOR)


def _build_capture_records(date: str) -> list[Column]:
    """Build a capture's request, response and metadata records, without their trailing blank lines."""
    capture = col("capture")
    original = col("original")
    is_revisit = coalesce(original["capture"] != capture, lit(False))
    url = _escape_url(col("url"))
    response_id = _record_id(capture, "response")

    def build_record(
        record_type: Column,
        record_id: Column,
        block: Column,
        extra_fields: dict[str, Column],
    ) -> Column:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": lit(date),
            "WARC-Target-URI": url,
            **extra_fields,
            "Content-Length": F.length(block),
        }
        return concat(_format_header(lit("WARC/1.1"), fields), block)

    def build_concurrent_record(
        record_type: str, content_type: str, block: Column
    ) -> Column:
        extra_fields = {
            "WARC-Concurrent-To": response_id,
            "Content-Type": lit(content_type),
        }
        return build_record(
            lit(record_type), _record_id(capture, record_type), block, extra_fields
        )

    response_header = _format_header(
        lit("HTTP/1.1 200 OK"),
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    response = build_record(
        when(is_revisit, "revisit").otherwise("response"),
        response_id,
        when(is_revisit, response_header).otherwise(concat(response_header, "payload")),
        {
            "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
            "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
            "WARC-Refers-To": when(
                is_revisit, _record_id(original["capture"], "response")
            ),
            "WARC-Refers-To-Target-URI": when(is_revisit, _escape_url(original["url"])),
            "WARC-Refers-To-Date": when(is_revisit, date),
            "Content-Type": lit("application/http; msgtype=response"),
        },
    )
    host, target = (
        regexp_extract(url, r"^(?:[^/?#]*//([^/?#]*))?/?([^#]*)", group)
        for group in (1, 2)
    )
    request_header = _format_header(
        concat_ws("", lit("GET /"), target, lit(" HTTP/1.1")), {"Host": host}
    )
    request = build_concurrent_record(
        "request", "application/http; msgtype=request", request_header
    )
    metadata = build_concurrent_record(
        "metadata",
        "application/warc-fields",
        _format_header_fields({"page-id": col("page_id")}),
    )
    return [
        request.alias("request"),
        response.alias("response"),
        metadata.alias("metadata"),
    ]


def _format_header_fields(fields: dict[str, Column]) -> Column:
    """Format each non-null field as a `name: value` line."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string"), lit(_CRLF))
        for name, value in fields.items()
    )
    return concat_ws("", *lines).cast("binary")


def _format_header(start_line: Column, fields: dict[str, Column]) -> Column:
    line_end = lit(_CRLF.encode())
    return concat(
        start_line.cast("binary"), line_end, _format_header_fields(fields), line_end
    )


def _record_id(capture: Column, record_type: str) -> Column:
    """Return a name-based UUID derived from the capture and record type."""
    hex_digest = md5(concat(capture, lit(record_type)))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _escape_url(url: Column) -> Column:
    unsafe = r"[\x00-\x20\x7F<>]"

    def escape(character: Column) -> Column:
        return when(
            character.rlike(unsafe), concat(lit("%"), F.hex(character))
        ).otherwise(character)

    return when(
        url.rlike(unsafe), array_join(transform(split(url, ""), escape), "")
    ).otherwise(url)


def _parse_file(
    file_path: str, stream: io.BufferedReader
) -> Iterator[list[dict[str, Any]]]:
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    records, batch_bytes = [], 0
    try:
        for header, block in _split_records(stream):
            records.append(_parse_record(header, block) | {"file": file_path})
            batch_bytes += len(block) + 1024
            if batch_bytes >= MAX_BATCH_BYTES:
                yield records
                records, batch_bytes = [], 0
    except (WarcError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise WarcError(f"{file_path}: {error}") from error
    yield records


def _split_records(stream: BinaryIO) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Yield each record's header (a mapping of lowercase field names to values) and content block."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcError(f"expected a record, found {line[:40]!r}")
        lines = []
        while (line := stream.readline(_MAX_LINE_BYTES)).strip(b"\r\n"):
            lines.append(line)
        header: dict[str, list[str]] = {}
        for name, value in _parse_header_fields(b"".join(lines)):
            header.setdefault(name.lower(), []).append(value)
        length = header.get("content-length", [""])[0]
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise WarcError("a record lacks its Content-Length or is shorter")
        yield header, block


def _parse_header_fields(lines: bytes) -> list[tuple[str, str]]:
    """Parse (name, value) pairs in order. A line starting with whitespace continues the previous line."""
    unfolded = re.sub(r"\r?\n[ \t]+", " ", lines.decode(errors="replace"))
    parts = (line.partition(":") for line in unfolded.split("\n"))
    return [(name, value.strip(" \t\r")) for name, colon, value in parts if colon]


def _parse_record(header: dict[str, list[str]], block: bytes) -> dict[str, Any]:
    def get_all(name: str) -> list[str]:
        return [
            value.removeprefix("<").removesuffix(">") for value in header.get(name, [])
        ]

    def get_first(name: str) -> str | None:
        return get_all(name)[0] if name in header else None

    content_type = (get_first("content-type") or "").lower()
    start_line, fields, payload = None, [], block
    if content_type.startswith("application/http"):
        http_header, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
        first_line, _, field_lines = http_header.partition(b"\n")
        start_line = first_line.decode(errors="replace").rstrip()
        fields = _parse_header_fields(field_lines)
        payload = b"".join(body)
    elif content_type.startswith("application/warc-fields"):
        fields, payload = _parse_header_fields(block), b""
    return {
        "record_id": get_first("warc-record-id"),
        "record_type": get_first("warc-type"),
        "target_uri": get_first("warc-target-uri"),
        "date": get_first("warc-date"),
        "concurrent_to": get_all("warc-concurrent-to"),
        "refers_to": get_first("warc-refers-to"),
        "declared_digest": get_first("warc-payload-digest"),
        "start_line": start_line,
        "fields": fields,
        "payload": payload,
    }
