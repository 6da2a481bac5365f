"""Select which file to load from the publisher's resource manifest."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightcast.operators.dedup import deduplicate_by_key
from nightcast.settings import FIRST_YEAR

LOADABLE_FORMATS = ("csv", "geojson")


def get_latest_resources(resources: DataFrame, current_year: int) -> DataFrame:
    """Return the latest loadable resource for each data year that has one."""
    years = range(FIRST_YEAR, current_year + 1)
    covered_years = F.array_compact(
        F.array(*(F.when(_covers_year(year, current_year), year) for year in years))
    )
    candidates = _filter_loadable(resources, LOADABLE_FORMATS).withColumn(
        "data_year", F.explode(covered_years)
    )
    return deduplicate_by_key(candidates, ["data_year"], _latest_first_order()).select(
        "data_year",
        "resource_id",
        "resource_name",
        "file_format",
        "last_modified",
        F.year("last_modified").alias("last_modified_year"),
    )


def get_latest_resource_id(
    resources: DataFrame,
    year: int,
    current_year: int,
    formats: Sequence[str] = LOADABLE_FORMATS,
) -> int | None:
    """Return the ID of the latest resource for ``year``. Filtering on a literal ID enables predicate pushdown."""
    candidates = _filter_loadable(resources, formats).filter(
        _covers_year(year, current_year)
    )
    latest = candidates.orderBy(*_latest_first_order()).select("resource_id").first()
    return latest.resource_id if latest else None


def _filter_loadable(resources: DataFrame, formats: Sequence[str]) -> DataFrame:
    has_metadata = (
        F.col("resource_name").isNotNull() & F.col("last_modified").isNotNull()
    )
    return resources.filter(has_metadata & F.lower("file_format").isin(*formats))


def _covers_year(year: int, current_year: int) -> Column:
    """Match resources for ``year``. Archive names contain their year; the current feed's has no archived year."""
    name = F.col("resource_name")
    if year < current_year:
        return name.contains(str(year))
    archived_years = F.lit(list(range(FIRST_YEAR, current_year))).cast("array<string>")
    return ~F.exists(archived_years, lambda archived_year: name.contains(archived_year))


def _latest_first_order() -> list[Column]:
    return [F.desc("last_modified"), F.asc("resource_id")]
