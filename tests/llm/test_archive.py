"""Tests for byte-exact WARC round trips through the archive and files, and for payload deduplication."""

import gzip
import hashlib

import duckdb
import pytest
from pyspark.sql import functions as F

from nightcast.llm import queries, queries_sql, warc
from nightcast.llm.archive import Archive
from tests.building import nov_timestamp, stopped_at_write
from tests.comparing import assert_same_result, collect_sorted
from tests.llm.corpus import prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
BOUNDARY_HTML = "é" * 500
EDGE_CASE_PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", BOUNDARY_HTML)
        for page_id in (-4, 2, 3, 3, None)
    ),
    (4, None, BOUNDARY_HTML[1:] + "x"),
    (5, "http://example.org/\r\n\r\nWARC-Type: revisit", BOUNDARY_HTML[1:] + "x"),
    (6, "", None),
    (7, "", ""),
    (8, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00😀\r\n"),
    (9, "", prose(1, 400_000)),
]


def make_external_record(content_type: bytes, block: bytes) -> bytes:
    """Build a synthetic WARC record as a third-party tool might write it."""
    header = b"WARC/1.0\r\ncontent-type:%s\r\nX-Odd: \xff\r\nCONTENT-LENGTH:  %d" % (
        content_type,
        len(block),
    )
    return header + warc.BLANK_LINE + block + warc.BLANK_LINE


BINARY_PAYLOAD = bytes(range(256)) + b"\r\n\r\n\xf0"
EXTERNAL_RECORDS = [
    make_external_record(b"image/png", BINARY_PAYLOAD),
    make_external_record(
        b"application/http", b"HTTP/1.1 200 OK\r\nDate: one\r\n\r\n" + BINARY_PAYLOAD
    ),
    make_external_record(
        b"application/http", b"HTTP/1.1 200 OK\r\nDate: two\r\n\r\n" + BINARY_PAYLOAD
    ),
    make_external_record(b"application/http", b"HTTP/1.1 200 cut off"),
    make_external_record(b"text/plain", b""),
]


@pytest.mark.parametrize(
    "rows", [None, EDGE_CASE_PAGES, []], ids=["whole table", "odd rows", "empty"]
)
def test_archived_pages_matches_reference_sql(spark, make, medium_data, tmp_path, rows):
    pages_df = (
        spark.read.parquet(f"{medium_data}/pages.parquet")
        if rows is None
        else make.frame(PAGES_SCHEMA, *rows)
    )
    pages_df = with_conflicting_columns(
        pages_df, "payload", "digest", "record", "original"
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    connection = duckdb.connect()
    connection.read_parquet(str(tmp_path / "pages.parquet/*.parquet")).create_view(
        "pages"
    )
    expected = connection.sql(queries_sql.ARCHIVED_PAGES).to_arrow_table()
    assert_same_result(queries.archived_pages(spark, str(tmp_path)), expected)


def test_serializes_page_as_warc_record(make):
    ((record,),) = collect_sorted(
        warc.build_page_records(
            make.frame(PAGES_SCHEMA, (1, "http://example.org/", "é")), nov_timestamp(15)
        )
    )
    block = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 2\r\n\r\né"
    assert record.decode().split("\r\n", 8) == [
        "WARC/1.1",
        "WARC-Type: response",
        f"WARC-Record-ID: <urn:x-page:1:{hashlib.sha256('é'.encode()).hexdigest()[:16]}>",
        "WARC-Date: 2023-11-15T12:00:00Z",
        "WARC-Target-URI: http://example.org/",
        f"WARC-Payload-Digest: sha1:{hashlib.sha1('é'.encode()).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block.encode())}",
        f"\r\n{block}\r\n\r\n",
    ]


def test_deduplicates_payloads_and_restores_records_exactly(make, warehouse):
    page_records = collect_sorted(
        warc.build_page_records(
            make.frame(PAGES_SCHEMA, *EDGE_CASE_PAGES), nov_timestamp(15)
        )
    )
    first_batch = [*zip(EXTERNAL_RECORDS), *page_records, (b"no",), (b"",)]
    second_batch = [(EXTERNAL_RECORDS[0],), (make_external_record(b"a/b", b"new"),)]
    Archive(warehouse).add(make.frame("record binary", *first_batch, (None,)))
    Archive(warehouse).add(
        with_conflicting_columns(
            make.frame("record binary", *second_batch), "header", "start", "digest"
        )
    )
    assert collect_sorted(Archive(warehouse).records()) == sorted(
        first_batch + second_batch
    )
    expected_payloads = {
        BINARY_PAYLOAD,
        b"new",
        *(html.encode() for _, _, html in EDGE_CASE_PAGES if html),
    }
    assert collect_sorted(Archive(warehouse).payloads.read(), "payload") == sorted(
        zip(expected_payloads)
    )


def test_retry_after_failure_between_payload_and_header_writes_adds_no_duplicates(
    make, warehouse
):
    records_df = make.frame("record binary", *zip(EXTERNAL_RECORDS))
    with stopped_at_write(1, committed=True):
        Archive(warehouse).add(records_df)
    Archive(warehouse).add(records_df)
    assert (
        collect_sorted(Archive(warehouse).records()) == collect_sorted(records_df)
        and Archive(warehouse).payloads.read().count() == 1
    )


@pytest.mark.parametrize(
    "damage", [lambda df: df.withColumn("payload", F.lit(b"x")), lambda df: df.limit(0)]
)
def test_corrupt_or_missing_payload_raises(make, warehouse, damage):
    archive = Archive(warehouse)
    archive.add(make.frame("record binary", (EXTERNAL_RECORDS[0],)))
    archive.payloads.replace(damage(archive.payloads.read()))
    with pytest.raises(Exception, match="missing or damaged payload"):
        archive.records().collect()


def test_warc_files_round_trip(spark, make, tmp_path):
    records_df = warc.build_page_records(
        make.frame(PAGES_SCHEMA, *EDGE_CASE_PAGES), nov_timestamp(15)
    ).union(make.frame("record binary", *zip(EXTERNAL_RECORDS)))
    expected = collect_sorted(records_df)
    warc.write_warc_files(records_df.repartition(2), str(tmp_path / "out"))
    written_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "out").glob("*.gz")
    )
    assert len(written_bytes) == sum(len(record) for (record,) in expected)
    assert all(record in written_bytes for (record,) in expected)
    (tmp_path / "out/by_member.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_RECORDS))
    )
    assert collect_sorted(warc.read_warc_files(spark, str(tmp_path / "out"))) == sorted(
        [*expected, *zip(EXTERNAL_RECORDS)]
    )


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(EXTERNAL_RECORDS[0][:-30]))
    with pytest.raises(Exception, match="middle of a record"):
        warc.read_warc_files(spark, str(tmp_path)).collect()
