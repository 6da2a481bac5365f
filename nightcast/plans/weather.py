"""Observed and forecast temperatures, aggregated to one row per city and night."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightcast.functions.dates import utc_date
from nightcast.functions.occupancy import is_full
from nightcast.operators.dedup import deduplicate_by_key
from nightcast.operators.joins import join_dimension
from nightcast.schemas import TEMPERATURE_COLUMNS

MISSING_VALUE_SENTINEL = 9999.9
FILL_MODES = ("last", "all")
CITY_NIGHT_KEY = ("city_key", "occupancy_date")
FORECAST_KEY = ("city_key", "forecast_date")


def aggregate_observations_by_city(observations: DataFrame) -> DataFrame:
    """Return the station count and mean temperatures per city and night."""
    readings = observations.select(
        "station_id", "city_key", "observed_date", *TEMPERATURE_COLUMNS
    ).distinct()
    means = (
        F.avg(F.nullif(F.col(name), F.lit(MISSING_VALUE_SENTINEL))).alias(name)
        for name in TEMPERATURE_COLUMNS
    )
    by_city_night = readings.groupBy(
        "city_key", F.col("observed_date").alias("occupancy_date")
    )
    return by_city_night.agg(F.count("*").alias("n_stations"), *means)


def with_observed_weather(df: DataFrame, observations: DataFrame) -> DataFrame:
    """Add the observed temperatures for each row's city and night. All rows are kept, and gaps are not imputed.

    The join key is city and month, and each row looks up its day in a map. Joining by date would spread each
    program's rows across all partitions, where they compress several times worse than when co-located.
    """
    month = F.trunc("occupancy_date", "month").alias("_month")
    day = F.zeroifnull(F.dayofmonth("occupancy_date"))
    weather_by_day = F.map_from_entries(
        F.collect_list(F.struct(day, F.struct("n_stations", *TEMPERATURE_COLUMNS)))
    )
    monthly_weather = (
        aggregate_observations_by_city(observations)
        .groupBy("city_key", month)
        .agg(weather_by_day.alias("_days"))
    )
    joined = join_dimension(
        df.select("*", month), monthly_weather, ["city_key", "_month"]
    )
    with_weather = joined.withColumn("_observed", F.try_element_at("_days", day))
    return with_weather.select(*df.columns, "_observed.*").fillna(0, ["n_stations"])


def get_first_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the earliest fetched forecast and the number of distinct forecasts for each city and date."""
    dated_forecasts = forecasts.filter(F.col("forecast_date").isNotNull()).distinct()
    tie_breakers = (
        expr
        for name in TEMPERATURE_COLUMNS
        for expr in (F.col(name).isNull(), F.col(name))
    )
    first_forecasts = dated_forecasts.groupBy(*FORECAST_KEY).agg(
        F.min_by(
            F.struct("fetched_at", *TEMPERATURE_COLUMNS),
            F.struct("fetched_at", *tie_breakers),
        ).alias("first"),
        F.count("*").alias("n_forecasts"),
    )
    return first_forecasts.select(*FORECAST_KEY, "first.*", "n_forecasts")


def build_nightly_weather(
    df: DataFrame,
    forecasts: DataFrame,
    as_of: date,
    fill_modes: Sequence[str] = FILL_MODES,
) -> DataFrame:
    """Return temperatures for every city and night in ``df``, with one row per fill mode.

    Each night uses its earliest fetched complete forecast. Nights without one can be imputed with the means of
    the city's forecasts: mode ``last`` imputes only the city's latest missing night, and mode ``all`` imputes each.
    ``temp_source`` indicates whether the values are ``forecast``, ``imputed`` or ``missing``.
    """
    if not fill_modes or not set(fill_modes) <= set(FILL_MODES):
        raise ValueError(f"fill modes must be among {FILL_MODES}, not {fill_modes}")
    complete_forecasts = forecasts.filter(F.col("forecast_date") >= as_of).dropna(
        subset=list(TEMPERATURE_COLUMNS)
    )
    first_forecasts = deduplicate_by_key(
        complete_forecasts,
        FORECAST_KEY,
        [F.asc(name) for name in ("fetched_at", *TEMPERATURE_COLUMNS)],
    )
    required_nights = (
        df.filter(F.col("city_key").isNotNull())
        .select(*CITY_NIGHT_KEY, F.lit(True).alias("needed"))
        .distinct()
    )
    joined = required_nights.join(
        first_forecasts.withColumnRenamed("forecast_date", "occupancy_date"),
        list(CITY_NIGHT_KEY),
        "full",
    )

    city_window = Window.partitionBy("city_key")
    is_gap = F.col("fetched_at").isNull()
    city_stats = {
        f"mean_{name}": F.avg(name).over(city_window) for name in TEMPERATURE_COLUMNS
    }
    city_stats["latest_gap"] = F.max(F.when(is_gap, F.col("occupancy_date"))).over(
        city_window
    )
    with_fill_mode = (
        joined.withColumns(city_stats)
        .filter("needed")
        .withColumn("fill_mode", F.explode(F.lit(list(fill_modes))))
    )

    can_impute = (F.col("fill_mode") == "all") | (
        F.col("occupancy_date") == F.col("latest_gap")
    )
    temp_source = F.when(~is_gap, "forecast").when(
        can_impute & F.col("mean_temp_avg").isNotNull(), "imputed"
    )
    return with_fill_mode.select(
        "fill_mode",
        *CITY_NIGHT_KEY,
        *(
            F.coalesce(name, F.when(can_impute, F.col(f"mean_{name}"))).alias(name)
            for name in TEMPERATURE_COLUMNS
        ),
        temp_source.otherwise("missing").alias("temp_source"),
    )


def compute_forecast_errors(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute the MAE and bias of forecast mean temperatures against observations, per city and lead time."""
    valid_forecasts = forecasts.filter(
        F.col("forecast_date").isNotNull() & F.col("temp_avg").isNotNull()
    ).distinct()
    observed = aggregate_observations_by_city(observations).select(
        "city_key",
        F.col("occupancy_date").alias("forecast_date"),
        F.col("temp_avg").alias("observed"),
    )
    pairs = join_dimension(
        valid_forecasts,
        observed.filter(F.col("observed").isNotNull()),
        FORECAST_KEY,
        "inner",
    )
    lead_days = F.datediff("forecast_date", utc_date(F.col("fetched_at"))).alias(
        "lead_days"
    )
    error = F.col("temp_avg") - F.col("observed")
    return pairs.groupBy("city_key", lead_days).agg(
        F.count("*").alias("n_pairs"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("bias"),
    )


def compute_occupancy_by_temperature_band(
    actuals: DataFrame, observations: DataFrame, band_width: int = 10
) -> DataFrame:
    """Compute capacity utilization per sector and daily mean temperature band of ``band_width`` degrees."""
    in_service = actuals.filter(
        F.col("occupied").isNotNull() & (F.col("capacity_actual") > 0)
    )
    # Round first so that floating-point error cannot push a mean on a band boundary into the band below.
    band = (
        (F.floor(F.round("temp_avg", 6) / band_width) * band_width)
        .cast("int")
        .alias("temp_band")
    )
    bands = aggregate_observations_by_city(observations).select(*CITY_NIGHT_KEY, band)
    return (
        join_dimension(in_service, bands, CITY_NIGHT_KEY)
        .groupBy("sector", "temp_band")
        .agg(
            F.count("*").alias("n_actuals"),
            (F.sum("occupied") / F.sum("capacity_actual")).alias("occupancy_share"),
            F.count_if(is_full(F.col("occupancy_rate"))).alias("n_full"),
        )
    )
