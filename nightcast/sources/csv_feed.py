"""Parser for the CSV format of the occupancy feed.

Each resource has its own header, and headers differ in spelling, field order and field set. Each line is joined
to its resource's header layout and its fields are extracted by position, so all resources are read in one pass.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightcast.functions.parsing import once, parse_feed_field
from nightcast.functions.text import snake_case
from nightcast.operators.joins import join_dimension
from nightcast.schemas import BIGINT, DOUBLE, FEED_FIELDS

# End-of-line sentinel. Unicode noncharacters are reserved for internal use and never appear in published text.
_END_MARK = "\ufdd0"

# Matches a line whose quoted fields are all closed. A quote inside an unquoted field, as in 6" mats, is a literal.
_CLOSED = r'\A(?:(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)(?:,|\z))*+\z'

# Broadcast the header layouts up to this total header size to avoid shuffling the lines for the join.
BROADCAST_HEADER_BYTES = 1_000_000


def csv_records(resources: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one typed record per well-formed line. Missing, empty and unparseable fields are null."""
    well_formed = _split_lines(_parse_header_layouts(resources), lines).filter(
        F.col("malformed").isNull()
    )
    raw_records = well_formed.select("line_id", "resource_id", _extract_feed_fields())
    return raw_records.select(
        "line_id", "resource_id", *map(parse_feed_field, FEED_FIELDS)
    )


def find_invalid_lines(resources: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines that fail validation, each with the first ``reason`` that applies."""
    invalid_number_checks = [
        F.col(name).isNotNull() & parse_feed_field(name).isNull()
        for name, data_type in FEED_FIELDS.items()
        if data_type in (BIGINT, DOUBLE)
    ]
    content_error = (
        F.when(parse_feed_field("occupancy_date").isNull(), "bad_date")
        .when(F.col("program_id").isNull(), "no_program")
        .when(F.greatest(*invalid_number_checks), "bad_number")
    )
    reason = once(F.coalesce("malformed", content_error)).alias("reason")
    raw_records = _split_lines(_parse_header_layouts(resources), lines).select(
        "*", _extract_feed_fields()
    )
    return raw_records.select("line_id", "resource_id", reason, "line_text").filter(
        F.col("reason").isNotNull()
    )


def profile_headers(resources: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each header field with its snake-case name and empty-value count, to help detect schema drift."""
    layouts = _parse_header_layouts(resources)
    well_formed = _split_lines(layouts, lines).filter(F.col("malformed").isNull())
    non_null_counts = F.array(
        *(F.count(F.col("fields")[index]) for index in range(layouts.widest))
    )
    counts = well_formed.groupBy("resource_id").agg(
        F.count("*").alias("n_lines"), non_null_counts.alias("filled")
    )
    headers = layouts.headers.join(counts, "resource_id", "left")
    fields = headers.select(
        "*", F.posexplode("names").alias("index", "raw_name")
    ).fillna("", ["raw_name"])
    name = snake_case(F.col("raw_name"))
    occurrence = F.row_number().over(
        Window.partitionBy("resource_id", name).orderBy("index")
    )
    return fields.select(
        "resource_id",
        (F.col("index") + 1).alias("field_no"),
        "raw_name",
        F.concat_ws("_", name, F.when(occurrence > 1, occurrence)).alias("clean_name"),
        F.zeroifnull("n_lines").alias("n_lines"),
        F.zeroifnull(F.col("n_lines") - F.get("filled", "index")).alias("n_empty"),
    )


class _HeaderLayouts(NamedTuple):
    """Each header's field ``names`` and feed field ``indexes``, plus a field count upper bound and total size."""

    headers: DataFrame
    widest: int
    total_bytes: int


def _parse_header_layouts(resources: DataFrame) -> _HeaderLayouts:
    headers = resources.filter(F.col("header_line") != "").select(
        "resource_id", "header_line"
    )
    size_stats = headers.agg(
        F.max(F.array_size(F.split("header_line", ","))),
        F.sum(F.octet_length("header_line")),
    )
    max_fields, total_bytes = size_stats.first()
    names = F.slice(
        "fields", 1, F.nullifzero(F.array_position("fields", _END_MARK)) - 1
    )
    parsed = _with_parsed_fields(headers, "header_line", max_fields or 1).select(
        *headers.columns, names.alias("names")
    )
    normalized_names = F.transform(
        "names", lambda name: F.lower(F.regexp_replace(name, r"[^\p{L}\p{N}]", ""))
    )
    expected_names = F.lit([name.replace("_", "") for name in FEED_FIELDS])
    indexes = F.transform(
        expected_names,
        lambda name: (F.array_position(normalized_names, name) - 1).cast("int"),
    )
    return _HeaderLayouts(
        parsed.withColumn("indexes", indexes), max_fields or 1, total_bytes or 0
    )


def _with_parsed_fields(rows: DataFrame, line_col: str, max_fields: int) -> DataFrame:
    """Parse ``line_col`` into a ``fields`` array: untrimmed values, null where empty, followed by the sentinel.

    Spark's CSV parser silently pads short lines and closes unterminated quotes. The sentinel detects both: it is
    at the wrong index if a line has too few or too many fields, and becomes part of an unterminated quoted field.
    """
    names = [f"_field_{index}" for index in range(max_fields + 1)]
    schema = ",".join(f"{name} string" for name in names)
    parsed = F.from_csv(
        F.concat(line_col, F.lit(f",{_END_MARK}")), schema, {"escape": '"'}
    )
    return rows.select("*", F.inline(F.array(parsed))).select(
        *rows.columns, F.array(*names).alias("fields")
    )


def _split_lines(layouts: _HeaderLayouts, lines: DataFrame) -> DataFrame:
    """Return each line with its ``fields``, its resource's ``indexes`` and its ``malformed`` reason, if any."""
    line = F.col("line_text")
    # A later quoted field can accidentally close an open quote, so lines with an odd quote count get a regex check.
    n_quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    has_valid_shape = F.get("fields", F.array_size("names")).eqNullSafe(_END_MARK) & (
        (n_quotes % 2 == 0) | line.rlike(_CLOSED)
    )
    malformed_reason = (
        F.when(line.isNull() | (line == ""), "blank")
        .when(line == F.col("header_line"), "header_repeat")
        .when(~has_valid_shape, "bad_shape")
    )
    headers = (
        F.broadcast(layouts.headers)
        if layouts.total_bytes <= BROADCAST_HEADER_BYTES
        else layouts.headers
    )
    joined = join_dimension(lines, headers, ["resource_id"])
    return _with_parsed_fields(joined, "line_text", layouts.widest).withColumn(
        "malformed", malformed_reason
    )


def _extract_feed_fields() -> Column:
    """Extract the feed fields of a split line as strings. Using a generator evaluates each field only once."""
    field_exprs = (
        f"get(fields, get(indexes, {index})) AS {name}"
        for index, name in enumerate(FEED_FIELDS)
    )
    return F.expr(f"inline(array(struct({', '.join(field_exprs)})))")
