"""Queries that clean the occupancy history, join it with weather and profile it."""

from pyspark.sql import DataFrame, SparkSession

from nightcast.jobs import marts
from nightcast.plans import history, profiling
from nightcast.settings import MODELING_WINDOW
from nightcast.sources.tables import read_table
from nightcast.storage.warehouse import Warehouse


def current_actuals_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the actuals table with the latest cleaned record per program key and night."""
    return marts.build_current_actuals(
        _read_history(spark, data_dir), Warehouse.scratch(spark)
    ).read()


def history_weather_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of actuals joined with observed weather by city and date."""
    weather_df = read_table(spark, data_dir, "weather_history")
    return marts.build_history_weather(
        _read_history(spark, data_dir), weather_df, Warehouse.scratch(spark)
    ).read()


def location_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's names with their effective date ranges."""
    return history.find_location_name_periods(_read_history(spark, data_dir))


def program_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a program reported no data."""
    return history.find_reporting_gaps(_read_history(spark, data_dir))


def organizations_by_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank organizations by location count, the criterion used to select the cohort."""
    return profiling.rank_organizations(
        _read_history(spark, data_dir), MODELING_WINDOW.start
    )


def history_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null values in each history column, overall and within the cohort."""
    return profiling.profile_nulls(_read_history(spark, data_dir))


def approx_organization_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each organization's distinct locations and programs, monthly and overall, from stored sketches."""
    sketches_table = marts.build_reach_sketches(
        _read_history(spark, data_dir), Warehouse.scratch(spark)
    )
    return profiling.estimate_reach(sketches_table.read())


def approx_predictor_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each predictor's cardinality to help choose its encoding."""
    return profiling.estimate_predictor_cardinality(_read_history(spark, data_dir))


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shelter_nights")
