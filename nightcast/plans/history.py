"""Transformations of the append-only occupancy history: latest records, high-water mark, name changes and gaps."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightcast.functions.occupancy import full_label
from nightcast.functions.text import trim_white_space
from nightcast.operators.dedup import deduplicate_by_key
from nightcast.operators.hot_keys import HOT_KEY_ROWS, split_hot_keys
from nightcast.schemas import (
    FEED_POSITION_FIELDS,
    MEASURE_COLUMNS,
    NIGHT_KEY,
    PROGRAM_NIGHT_KEY,
)

# Later loads supersede earlier ones. Within a load, the highest record id takes precedence.
VERSION_COLUMNS = ("extract_date", "record_id")


def actuals(history: DataFrame, keys: Sequence[str] = NIGHT_KEY) -> DataFrame:
    """Return the latest record for each combination of ``keys`` (program key and night by default).

    Apply filters on non-key columns to the result, not the input, because a correction may change any of them.
    """
    return deduplicate_by_key(
        history, keys, [F.desc(column) for column in VERSION_COLUMNS]
    )


def apply_by_program(
    history: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Apply a ``transform`` that processes each program key independently, such as ``actuals``.

    The transform needs only one shuffle, and each key's rows stay in one partition. They share most of their values,
    so they compress well in the shuffle and downstream. Hot keys, with more than ``hot_key_rows`` rows, are
    processed separately and partitioned by the transform itself.
    """
    regular_df, hot_df = split_hot_keys(history, ["pkey"], hot_key_rows)
    return (
        transform(regular_df)
        if hot_df is None
        else transform(regular_df).unionByName(transform(hot_df))
    )


def clean_actuals(history: DataFrame) -> DataFrame:
    """Return the actuals with trimmed addresses, the fully-occupied label and the number of loaded versions."""
    value_columns = (
        "location_id",
        "location_address",
        "location_city",
        *MEASURE_COLUMNS,
    )
    versions = history.select(*NIGHT_KEY, *VERSION_COLUMNS, *value_columns).distinct()
    latest = versions.groupBy(*NIGHT_KEY).agg(
        F.max_by(
            F.struct("record_id", *value_columns), F.struct(*VERSION_COLUMNS)
        ).alias("latest"),
        F.count("*").alias("n_versions"),
    )
    label = full_label(F.col("latest.occupancy_rate")).alias("fully_occupied")
    trimmed_columns = {
        name: trim_white_space(F.col(name))
        for name in ("location_address", "location_city")
    }
    return latest.select(*NIGHT_KEY, "latest.*", label, "n_versions").withColumns(
        trimmed_columns
    )


def get_high_water_mark(history: DataFrame) -> date | None:
    """Return the latest stored occupancy date, or ``None`` for an empty table."""
    return history.agg(F.max("occupancy_date")).first()[0]


def get_max_record_id(history: DataFrame) -> int:
    """Return the highest record id, or 0 for an empty table. New records are numbered after it."""
    return history.agg(F.max("record_id")).first()[0] or 0


def last_lines(records: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the last record in feed order per program, night and ``extra_keys``, dropping null programs and nights."""
    order_by = [
        F.desc(column) for column in FEED_POSITION_FIELDS if column in records.columns
    ]
    return deduplicate_by_key(
        records.dropna(subset=list(PROGRAM_NIGHT_KEY)),
        [*PROGRAM_NIGHT_KEY, *extra_keys],
        order_by,
    )


def is_after_watermark(watermark: date | Column | None) -> Column:
    """Return whether a record is dated strictly after the watermark. A null watermark matches every dated record."""
    occupancy_date = F.col("occupancy_date")
    watermark = F.lit(watermark).cast("date")
    return occupancy_date.isNotNull() & (
        watermark.isNull() | (occupancy_date > watermark)
    )


def find_location_name_periods(history: DataFrame) -> DataFrame:
    """Group each location's consecutive reports with the same name into periods, numbered chronologically."""
    with_location = history.filter(F.col("location_id").isNotNull())
    location_nights = actuals(with_location, keys=("location_id", "occupancy_date"))
    location_window = Window.partitionBy("location_id").orderBy("occupancy_date")
    name_changed = ~F.col("location_name").eqNullSafe(
        F.lag("location_name").over(location_window)
    )
    flagged = location_nights.withColumns(
        {
            "starts_spell": name_changed | (F.row_number().over(location_window) == 1),
            "is_last": F.lead("occupancy_date").over(location_window).isNull(),
        }
    )
    numbered = flagged.withColumn(
        "spell_no", F.count_if("starts_spell").over(location_window).cast("int")
    )
    return numbered.groupBy("location_id", "spell_no", "location_name").agg(
        F.min("occupancy_date").alias("first_night"),
        F.max("occupancy_date").alias("last_night"),
        F.count("*").alias("n_nights"),
        F.bool_or("is_last").alias("is_current"),
    )


def find_reporting_gaps(history: DataFrame) -> DataFrame:
    """Return the ranges of missing dates between each program's consecutive reports."""
    reported_dates = history.select("program_id", "occupancy_date").distinct()
    next_date = F.lead("occupancy_date").over(
        Window.partitionBy("program_id").orderBy("occupancy_date")
    )
    gaps = reported_dates.withColumn("following", next_date).select(
        "program_id",
        F.date_add("occupancy_date", 1).alias("gap_start"),
        F.date_sub("following", 1).alias("gap_end"),
        (F.datediff("following", "occupancy_date") - 1).alias("n_missing"),
    )
    return gaps.filter(F.col("n_missing") > 0)
