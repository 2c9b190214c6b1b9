"""Tests for WARC archives: lossless round trips, third-party archives and capture assembly."""

import gzip
import hashlib
import io
import random
import tracemalloc
import zlib
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from earshot.llm import queries, warc
from earshot.llm.captures import assemble_captures, field
from earshot.llm.warc import read_records, write_archives
from earshot.session import materialize
from tests.llm.corpora import (
    assert_matches_reference_sql,
    make_corpus_df,
    generate_prose,
)
from tests.support import to_multiset

PAGE_SCHEMA = "page_id bigint, url string, html string"

# Synthetic pages. Some mimic WARC record framing, and one URL attempts header injection.
PAGES = [
    (1, "https://example.org/a?b=1#c", "é" * 50),
    (2, None, "é" * 50),
    (3, "", "é" * 50),
    (4, "https://example.org/short", "x" * 99),
    (5, "https://example.org/short", "x" * 99),
    (6, "https://example.org/none", None),
    (7, "https://example.org/empty", ""),
    (
        8,
        "https://example.org/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00\n",
    ),
    (9, "https://example.org/中文", generate_prose(1, 200_000)),
    *(
        (page_id, f"https://example.org/{page_id}", "copy " * 40)
        for page_id in range(10, 60)
    ),
]


def make_warc_record(kind, name, *concurrent_to, block=b"", more=""):
    link_headers = "".join(
        f"WARC-Concurrent-To: <urn:{linked_name}>\r\n" for linked_name in concurrent_to
    )
    header = f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:{name}>\r\n{link_headers}{more}"
    return (
        header.encode()
        + b"Content-Length: %d\r\n\r\n" % len(block)
        + block
        + b"\r\n\r\n"
    )


def iter_gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        yield decompressor.decompress(content)
        assert decompressor.eof
        content = decompressor.unused_data


def reference_archive_records(pages):
    first_id_by_payload = {}
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_original_id = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), hashlib.sha256(
            payload
        ).hexdigest(), *type_and_original_id


def test_round_trip_preserves_payloads(scattered, tmp_path):
    rows = [
        *PAGES,
        PAGES[0],
        PAGES[1],
        (None, None, "é" * 50),
        (None, "https://example.org/", "other"),
    ]
    archive_dir = tmp_path / "archives"
    crawl_time = datetime(2026, 5, 4, tzinfo=UTC)
    write_archives(
        make_corpus_df(scattered, rows, PAGE_SCHEMA),
        str(archive_dir),
        crawl_time,
        pages_per_file=7,
    )
    captures = assemble_captures(read_records(scattered, str(archive_dir)))
    capture_rows = captures.withColumn(
        "page_id", field(col("metadata"), "Page-ID").cast("bigint")
    ).collect()
    payloads = [
        (row.page_id, (row.original or row.response).payload.decode())
        for row in capture_rows
    ]
    assert to_multiset(payloads) == to_multiset(
        (page_id, html or "") for page_id, _, html in set(rows)
    )
    assert all(len(row.requests) == len(row.metadata) == 1 for row in capture_rows)

    by_page = {row.page_id: row for row in capture_rows}
    assert by_page[1].requests[0].start_line == "GET /a?b=1 HTTP/1.1"
    assert by_page[1].response.date == "2026-05-04T00:00:00Z"
    assert (by_page[2].response.payload, by_page[2].original.record_id) == (
        b"",
        by_page[1].capture_id,
    )
    assert (
        by_page[8].response.target_uri
        == "https://example.org/%0D%0AWARC-Type:%20revisit"
    )

    files = list(archive_dir.glob("part-*"))
    members = [
        member for file in files for member in iter_gzip_members(file.read_bytes())
    ]
    assert all(file.name.endswith(".warc.gz") for file in files)
    assert len(members) == 3 * len(rows)
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )


@pytest.mark.parametrize("rows", [PAGES, []])
def test_archived_pages_matches_reference_sql_on_edge_cases(spark, tmp_path, rows):
    pages = make_corpus_df(spark, rows, PAGE_SCHEMA)
    pq.write_table(pages.toArrow(), tmp_path / "pages.parquet")
    report = materialize(queries.archived_pages(spark, str(tmp_path)))
    assert_matches_reference_sql(report, str(tmp_path), "archived_pages")
    assert to_multiset(report) == to_multiset(reference_archive_records(rows))


def test_recrawling_unchanged_page_creates_separate_capture(spark, tmp_path):
    pages = make_corpus_df(spark, PAGES[:2], PAGE_SCHEMA)
    for month in (1, 6):
        write_archives(
            pages, str(tmp_path / f"crawl{month}"), datetime(2026, month, 1, tzinfo=UTC)
        )
    captures = assemble_captures(read_records(spark, f"{tmp_path}/crawl*"))
    actual = captures.selectExpr(
        "left(response.date, 7)", "left(original.date, 7)", "size(requests)"
    )
    assert to_multiset(actual) == to_multiset(
        (month, original_month, 1)
        for month in ("2026-01", "2026-06")
        for original_month in (None, month)
    )


def test_reads_arbitrary_binary_payloads_from_gzipped_archive(spark, tmp_path):
    rng = random.Random(1)
    fragments = [b"WARC/", b"WARC", b"W", b"\r\n", b"\xff\xfe\x00", rng.randbytes(999)]
    blocks = [
        b"".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(300)
    ]
    members = (
        gzip.compress(make_warc_record("resource", "a", block=block))
        for block in blocks
    )
    (tmp_path / "large.warc.gz").write_bytes(b"".join(members))
    assert [
        row.payload for row in read_records(spark, str(tmp_path)).collect()
    ] == blocks


def test_parser_memory_is_bounded_for_large_archive():
    chunk = make_warc_record("resource", "a", block=bytes(100_000)).removeprefix(
        b"WARC/"
    )
    stream = io.BufferedReader(warc._ReassembledStream(iter([b"", *[chunk] * 2000])))
    tracemalloc.start()
    try:
        assert sum(map(len, warc._parse_file("endless", stream))) == 2000
        assert tracemalloc.get_traced_memory()[1] < 12 << 20
    finally:
        tracemalloc.stop()


def test_archived_pages_matches_reference_sql(spark, sample):
    assert_matches_reference_sql(
        queries.archived_pages(spark, sample), sample, "archived_pages"
    )


def test_assembles_captures_across_files_and_link_directions(scattered, tmp_path):
    http_kwargs = {
        "block": b"HTTP/1.1 200 OK\r\nX-Long: one\r\n two\r\n\r\nbody",
        "more": "Content-Type: application/http\r\n",
    }
    plain_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("response", "a", "a-request", **http_kwargs),
        make_warc_record("request", "b-request", "b"),
        make_warc_record("metadata", "a-notes", "a-request"),
        make_warc_record("request", "unanswered", "lost"),
    ]
    gzip_records = [
        make_warc_record("request", "a-request"),
        make_warc_record("request", "b-request", "b"),
        make_warc_record(
            "revisit", "b", "b-request", more="WARC-Refers-To: <urn:a>\r\n"
        ),
        make_warc_record("metadata", "b-notes", "b", "b-request"),
        make_warc_record("metadata", "b-links", "b"),
        make_warc_record("metadata", "unanswered-notes", "unanswered"),
        make_warc_record("revisit", "c", more="WARC-Refers-To: <urn:lost>\r\n"),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records))
    )

    def get_record_ids(records):
        return [record.record_id.removeprefix("urn:") for record in records if record]

    captures = sorted(
        assemble_captures(read_records(scattered, str(tmp_path))).collect()
    )
    record_groups = [
        [[row.response, row.original], row.requests, row.metadata] for row in captures
    ]
    assert [list(map(get_record_ids, capture)) for capture in record_groups] == [
        [["a"], ["a-request"], ["a-notes"]],
        [["b", "a"], ["b-request"], ["b-links", "b-notes"]],
        [["c"], [], []],
        [[], ["unanswered"], ["unanswered-notes"]],
    ]
    assert (captures[0].response.fields, captures[0].response.payload) == (
        [("X-Long", "one two")],
        b"body",
    )


@pytest.mark.parametrize(
    "content", [b"<html>", make_warc_record("resource", "a", block=b"0123456789")[:-9]]
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    # Synthetic files, deliberately corrupted for this test.
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(Exception, match="WarcError: .*damaged.warc"):
        read_records(spark, str(tmp_path)).collect()
