"""Unified access to the published occupancy feed across its CSV and GeoJSON resources."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcast.sources import landed
from nightcast.sources.csv_feed import csv_records
from nightcast.sources.geojson_feed import geojson_records
from nightcast.sources.manifest import get_latest_resource_id
from nightcast.sources.tables import read_table


@dataclass(frozen=True)
class Feed:
    """The feed's resource manifest, CSV lines and optional GeoJSON pages."""

    resources: DataFrame
    lines: DataFrame
    pages: DataFrame | None = None

    @classmethod
    def from_tables(
        cls, spark: SparkSession, folder: str, with_pages: bool = True
    ) -> "Feed":
        """Load the feed from the input tables."""
        pages = read_table(spark, folder, "feed_geojson") if with_pages else None
        return cls(
            read_table(spark, folder, "feed_resources"),
            read_table(spark, folder, "feed_lines"),
            pages,
        )

    @classmethod
    def from_files(cls, spark: SparkSession, folder: str) -> "Feed":
        """Load the feed from a folder of downloads, treating each CSV or GeoJSON file as a resource."""
        csv_resources, lines = landed.split_csv_resources(
            landed.read_csv_lines(spark.read, folder)
        )
        geojson_resources, pages = landed.read_geojson_resources(spark, folder)
        return cls(
            csv_resources.unionByName(geojson_resources, allowMissingColumns=True),
            lines,
            pages,
        )

    def records(self) -> DataFrame:
        """Return ``resource_id``, the position and the typed feed fields of every parseable line and feature."""
        records = csv_records(self.resources, self.lines).withColumn(
            "feature_no", F.lit(1)
        )
        if self.pages is None:
            return records
        return records.unionByName(
            geojson_records(self.pages).withColumnRenamed("page_id", "line_id")
        )

    def records_of(self, resource_id: int | None) -> DataFrame:
        """Return the position and typed feed fields of one resource's records, or no rows for ``None``."""
        return (
            self.records()
            .filter(F.col("resource_id") == resource_id)
            .drop("resource_id")
        )

    def current_csv(self, current_year: int) -> DataFrame:
        """Return ``line_id`` and the typed feed fields of the latest non-archive CSV resource, if there is one."""
        resource_id = get_latest_resource_id(
            self.resources, current_year, current_year, formats=["csv"]
        )
        records = csv_records(self.resources, self.lines)
        return records.filter(F.col("resource_id") == resource_id).drop("resource_id")
