"""Parser for the GeoJSON format of the occupancy feed: pages of features, each with one record in its properties."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightcast.functions.parsing import (
    once,
    parse_json_document,
    parse_feed_field,
    parse_json_object,
)
from nightcast.schemas import FEED_FIELDS

# Read properties as strings and cast them with the CSV parsing rules, so both formats give the same values.
_PROPERTIES = ",".join(f"{name.upper()}:string" for name in FEED_FIELDS)
FEATURE_SCHEMA = f"struct<properties:struct<{_PROPERTIES}>>"


def explode_features(payload: Column) -> Column:
    """Explode a payload into each feature's ``index`` and JSON ``text``. Truncated or invalid JSON yields no rows."""
    return F.posexplode(
        parse_json_document(payload, "struct<features:array<string>>")["features"]
    ).alias("index", "text")


def geojson_records(pages: DataFrame) -> DataFrame:
    """Return one typed record per feature of the valid pages."""
    exploded = pages.select(
        "page_id", "resource_id", explode_features(F.col("payload"))
    )
    parsed = exploded.withColumn(
        "feature", once(parse_json_object(F.col("text"), FEATURE_SCHEMA))
    )
    position_exprs = ("page_id", "index + 1 AS feature_no", "resource_id")
    property_exprs = (
        f"nullif(feature.properties.{name.upper()}, '') AS {name}"
        for name in FEED_FIELDS
    )
    raw_records = parsed.selectExpr(*position_exprs, *property_exprs)
    return raw_records.select(
        "page_id", "feature_no", "resource_id", *map(parse_feed_field, FEED_FIELDS)
    )
