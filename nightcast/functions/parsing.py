"""Parsers for untrusted text. They return null for malformed input and never raise, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightcast.schemas import BIGINT, DATE, FEED_FIELDS, STRING, TIMESTAMP

_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_FEED_DATE_PATTERN = r"\A(?:\d\d){1,2}-\d\d-\d\d\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def once(expr: Column) -> Column:
    """Force an expensive expression to be evaluated only once per row.

    Predicate pushdown inlines a projected expression into each filter pushed below the projection, which would
    parse the same text several times. Wrapping the expression in a generator blocks the pushdown.
    """
    return F.explode(F.array(expr))


def parse_json_document(payload: Column, schema: str) -> Column:
    """Parse a JSON payload of any size with ``schema``. Return null unless it is exactly one valid object.

    Spark's parser stops after the first value and tolerates errors within it. The payload is therefore first
    validated inside an envelope, whose last field is only reached if there is no syntax error or trailing content.
    """
    envelope = F.concat(F.lit('{"body":['), payload, F.lit('],"closed":true}'))
    parsed_envelope = parse_json_object(
        envelope, "struct<body:array<struct<_none:string>>,closed:boolean>"
    )
    is_valid = F.exists(
        F.array(parsed_envelope), lambda x: x["closed"] & _is_single_object(x["body"])
    )
    return F.when(is_valid, parse_json_object(payload, schema))


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse valid JSON with ``schema``. Fields of the wrong type become null; duplicate keys use the last value.

    Declare arrays as ``array<string>`` and parse each element separately, or one bad element nulls the whole array.
    """
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_number(text: Column) -> Column:
    """Parse a decimal number as a double. Unlike a plain cast, this rejects ``NaN``, ``inf`` and ``1d``."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double")


def parse_feed_date(text: Column) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` or ``yy-MM-dd`` format. Two-digit years are read as 20yy."""
    return F.when(text.rlike(_FEED_DATE_PATTERN), F.lpad(text, 10, "20")).try_cast(
        "date"
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO timestamp with an explicit UTC offset or ``Z`` suffix."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text).try_cast(TIMESTAMP)


def parse_epoch_millis(text: Column) -> Column:
    """Parse 1 to 13 ASCII digits as a timestamp in epoch milliseconds."""
    return F.timestamp_millis(
        F.when(text.rlike(r"\A[0-9]{1,13}\z"), text).try_cast("bigint")
    )


def parse_feed_field(name: str) -> Column:
    """Convert the string column ``name`` to its type in the feed schema. String fields are returned unchanged."""
    text, data_type = F.col(name), FEED_FIELDS[name]
    if data_type == STRING:
        return text
    if data_type == BIGINT:
        return text.try_cast(BIGINT).alias(name)
    return (parse_feed_date(text) if data_type == DATE else parse_number(text)).alias(
        name
    )


def _is_single_object(values: Column) -> Column:
    return (F.array_size(values) == 1) & F.get(values, 0).isNotNull()
