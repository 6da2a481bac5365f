"""Coordinate lookup for forecast locations from stored geocoder responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightcast.functions.text import format_address
from nightcast.operators.dedup import deduplicate_by_key
from nightcast.operators.joins import join_dimension


def resolve_location_coordinates(df: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per location in ``df``, with the best geocoder match across its addresses, if any.

    Responses are deduplicated by address before the join, to avoid fan-out when an address has many
    candidate matches and is shared by many locations.
    """
    match_order = [F.desc_nulls_last("match_score"), F.asc_nulls_last("reply_id")]
    best_matches = deduplicate_by_key(
        responses.filter(_has_coordinates()), ["address"], match_order
    )
    candidates = join_dimension(
        _distinct_addresses(df).filter(F.col("location_id").isNotNull()),
        best_matches,
        ["address"],
    )
    matched_address = F.when(F.col("reply_id").isNotNull(), F.col("address")).alias(
        "address"
    )
    return deduplicate_by_key(candidates, ["location_id"], match_order).select(
        "location_id", matched_address, "lat", "lon"
    )


def find_unresolved_addresses(df: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the addresses in ``df`` that lack coordinates, with a ``reason`` showing whether they were requested."""
    addresses = (
        _distinct_addresses(df)
        .groupBy("address")
        .agg(F.count("*").alias("n_locations"))
    )
    requested_addresses = responses.groupBy("address").agg(
        F.bool_or(_has_coordinates()).alias("resolved")
    )
    reason = F.when(F.col("resolved").isNull(), "never_asked").when(
        ~F.col("resolved"), "no_coordinates"
    )
    status_df = addresses.join(requested_addresses, "address", "left").select(
        "address", reason.alias("reason"), "n_locations"
    )
    return status_df.filter(F.col("reason").isNotNull())


def _distinct_addresses(df: DataFrame) -> DataFrame:
    return df.select("location_id", format_address().alias("address")).distinct()


def _has_coordinates() -> Column:
    return F.col("lat").isNotNull() & F.col("lon").isNotNull()
