"""Build and parse WARC 1.1 records, and read and write ``.warc.gz`` files.

Records are represented as DataFrames with one binary column, ``record``, which holds the complete raw record.
"""

import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcast.functions.parsing import once
from nightcast.llm.support.batches import ship_library
from nightcast.llm.support.lookups import materialize_lookup_table
from nightcast.operators.joins import join_dimension
from nightcast.storage.files import escape_glob
from nightcast.storage.scratch import materialize

MIN_REVISIT_BYTES = 1000
BLANK_LINE = b"\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Build one WARC record per row of ``pages`` (``page_id, url, html``); other columns are ignored.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
    response record, and the others become revisit records that refer to it. Duplicate rows with that id and payload
    each produce a response. A null html becomes an empty payload, a null url becomes ``about:blank``, and a null id
    sorts lowest. Line breaks in a url are percent-encoded.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    by_digest = payloads.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = by_digest.agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    ).filter("copies > 1")
    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original")
    )

    def format_record_id(id_column: str) -> Column:
        return F.format_string("<urn:x-page:%d:%.16s>", id_column, "digest")

    url = F.coalesce("url", F.lit("about:blank"))
    for character in "\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.length("payload"),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    block = F.when(is_revisit, http_header).otherwise(F.concat(http_header, "payload"))
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": format_record_id("page_id"),
        "WARC-Date": captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
        "WARC-Refers-To": F.when(is_revisit, format_record_id("original")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length("block"),
    }
    blocks = payloads.join(
        materialize_lookup_table(originals), "digest", "left"
    ).withColumn("block", block)
    return blocks.select(
        F.concat(
            _build_header("WARC/1.1", warc_fields), "block", F.lit(BLANK_LINE)
        ).alias("record")
    )


def split_records(records: DataFrame) -> DataFrame:
    """Split each record losslessly into ``header, payload, trailer``, even if malformed. Null records are skipped.

    For an HTTP message, ``header`` holds both the WARC and HTTP headers, since the latter differs between captures.
    """
    record = F.col("record")
    is_http = F.lower(get_header_field(record, "Content-Type")).startswith(
        "application/http"
    )
    headers = F.when(is_http, _before_blank_line(record, 2)).otherwise(
        _before_blank_line(record, 1)
    )
    payload_end = F.greatest(F.length(record) - len(BLANK_LINE), F.lit(0))
    payload_start = F.least(F.octet_length(headers) + len(BLANK_LINE), payload_end)
    non_null = records.select(once(record).alias("record")).filter(record.isNotNull())
    with_offsets = non_null.select(
        record, once(payload_start).alias("start"), payload_end.alias("end")
    )
    return with_offsets.select(
        F.substring(record, 1, F.col("start")).alias("header"),
        F.substring(record, F.col("start") + 1, F.col("end") - F.col("start")).alias(
            "payload"
        ),
        F.substring(record, F.col("end") + 1, len(BLANK_LINE)).alias("trailer"),
    )


def get_header_field(record: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing."""
    pattern = rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r]*)"
    return F.get(F.regexp_extract_all(_before_blank_line(record, 1), F.lit(pattern)), 0)


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by ``build_page_records``."""
    return F.regexp_extract(record_id, r"^<urn:x-page:(-?\d+):", 1).try_cast("long")


def build_record_index(records: DataFrame) -> DataFrame:
    """Return ``record_id, record_type, url, refers_to, payload_bytes, payload_digest`` for each record.

    Size and SHA-1 are computed from the payload bytes. A revisit takes them from the record that it refers to, or
    gets nulls if that record is missing.
    """
    fields = {
        "record_id": "Record-ID",
        "record_type": "Type",
        "url": "Target-URI",
        "refers_to": "Refers-To",
    }
    header_columns = [
        get_header_field(F.col("header"), f"WARC-{field}").alias(name)
        for name, field in fields.items()
    ]
    size = F.length("payload").cast("long").alias("payload_bytes")
    digest = F.sha1("payload").alias("payload_digest")
    index = materialize(
        split_records(records).select(
            *header_columns, F.struct(size, digest).alias("own")
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = index.filter(~is_revisit)
    originals = non_revisits.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.max("own").alias("own")
    )
    resolved_revisits = join_dimension(
        index.filter(is_revisit).drop("own"), originals.dropna(), ["refers_to"]
    )
    return non_revisits.unionByName(resolved_revisits).select(*fields, "own.*")


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write each partition as one gzipped WARC file in the new directory ``path``."""
    # The text sink writes string bytes without validating them, and appends the line separator to each row.
    body = F.substring("record", 1, F.length("record") - len(BLANK_LINE)).cast("string")
    records.filter("record IS NOT NULL").select(body).write.text(
        path, compression="gzip", lineSep=BLANK_LINE.decode()
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the ``.gz`` files in ``path``, streaming each file in one task. A corrupt file raises."""
    ship_library(spark)
    lines = spark.read.text(escape_glob(path), lineSep="\n", pathGlobFilter="*.gz")
    file_lines = lines.select(
        F.col("value").cast("binary").alias("line"),
        F.xxhash64("_metadata.file_path").alias("file"),
    )
    return file_lines.mapInArrow(_assemble_records, "record binary")


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header terminated by a blank line, omitting fields with null values."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws("\r\n", F.lit(first_line), *lines).cast("binary"), F.lit(BLANK_LINE)
    )


def _before_blank_line(record: Column, occurrence: int) -> Column:
    return F.substring_index(record.cast("string"), BLANK_LINE.decode(), occurrence)


def _assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = bytearray()
    expected_size = 0
    current_file = None
    for batch in batches:
        records = []
        for line, file in zip(batch["line"].to_pylist(), batch["file"].to_pylist()):
            if buffer and file != current_file:
                raise ValueError("a WARC file ends in the middle of a record")
            current_file = file
            if buffer or line.strip():
                buffer += line + b"\n"
            if not expected_size and buffer.endswith(BLANK_LINE):
                expected_size = (
                    len(buffer) + _parse_content_length(buffer) + len(BLANK_LINE)
                )
            if expected_size and len(buffer) >= expected_size:
                if len(buffer) > expected_size or not buffer.endswith(BLANK_LINE):
                    raise ValueError(
                        "a WARC record does not end where its Content-Length says"
                    )
                records.append(bytes(buffer))
                buffer, expected_size = bytearray(), 0
        yield pa.record_batch({"record": pa.array(records, pa.binary())})
    if buffer:
        raise ValueError("a WARC file ends in the middle of a record")


def _parse_content_length(header: bytearray) -> int:
    match = _CONTENT_LENGTH.search(header)
    if not header.startswith(b"WARC/") or not match:
        raise ValueError(f"not a WARC header: {bytes(header[:80])!r}")
    return int(match[1])
