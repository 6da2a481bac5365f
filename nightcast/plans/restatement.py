"""Restatement of the history and its derived metrics after feed corrections and late-arriving rows."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightcast.operators.columns import union_by_name
from nightcast.operators.dedup import deduplicate_by_key
from nightcast.plans.codes import with_cohort_flags, with_program_key
from nightcast.plans.history import actuals
from nightcast.plans.predictions import newest, postprocess_predictions
from nightcast.schemas import (
    MEASURE_COLUMNS,
    NIGHT_KEY,
    PROGRAM_FIELDS,
    PROGRAM_NIGHT_KEY,
    WEEKLY_MEAN_COLUMNS,
)
from nightcast.settings import NIGHTS_PER_WEEK


def compute_history_changes(
    source: DataFrame, codes: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the rows needed to upsert ``source`` into the history, each labeled with its ``cause``.

    ``source`` must have one feed record per program and night. An update is the stored row with the source's
    measures, so it keeps its program key. An insert derives its key from ``codes``.
    """
    existing = actuals(
        _filter_to_date_range(history, source, nights=0), PROGRAM_NIGHT_KEY
    )
    joined = source.join(
        existing.select(*PROGRAM_NIGHT_KEY, F.struct("*").alias("old")),
        list(PROGRAM_NIGHT_KEY),
        "left",
    )
    has_changed = F.struct(*MEASURE_COLUMNS) != F.struct(
        *(f"old.{name}" for name in MEASURE_COLUMNS)
    )
    preserved_columns = (
        f"old.{name}" for name in (*PROGRAM_FIELDS, "model_cohort_adj")
    )
    updates = joined.filter(F.col("old").isNotNull() & has_changed).select(
        *preserved_columns, "occupancy_date", *MEASURE_COLUMNS, "line_id"
    )
    inserts = with_cohort_flags(
        with_program_key(joined.filter("old IS NULL").drop("old"), codes), history
    )
    changes = union_by_name(
        [
            updates.withColumn("cause", F.lit("updated")),
            inserts.withColumn("cause", F.lit("inserted")),
        ]
    )
    return deduplicate_by_key(changes, NIGHT_KEY, [F.desc("line_id")]).drop("line_id")


def restated_figures(
    history: DataFrame, changes: DataFrame, predictions: DataFrame, since: date
) -> DataFrame:
    """Return the occupied count, rolling weekly means and forecast error before and after applying ``changes``.

    Only actuals with a change in their trailing week are included. Errors use the latest predictions for nights
    on or after ``since``.
    """
    relevant_history = _filter_to_date_range(
        history, changes, NIGHTS_PER_WEEK - 1
    ).join(changes.select("pkey"), "pkey", "left_semi")
    old_actuals = actuals(relevant_history).select(
        *NIGHT_KEY, F.struct(*MEASURE_COLUMNS).alias("old")
    )
    joined = old_actuals.join(
        changes.select(*NIGHT_KEY, "cause", F.struct(*MEASURE_COLUMNS).alias("new")),
        list(NIGHT_KEY),
        "full",
    )

    week_window = (
        Window.partitionBy("pkey")
        .orderBy(F.unix_date("occupancy_date"))
        .rangeBetween(1 - NIGHTS_PER_WEEK, 0)
    )
    old = F.col("old")
    new = F.coalesce("new", "old")
    weekly_means = {}
    for measure, name in WEEKLY_MEAN_COLUMNS.items():
        weekly_means[f"old_{name}"] = F.when(
            old.isNotNull(), F.avg(old[measure]).over(week_window)
        )
        weekly_means[name] = F.avg(new[measure]).over(week_window)
    affected = joined.withColumns(
        {**weekly_means, "n_changes": F.count("cause").over(week_window)}
    ).filter("n_changes > 0")

    forecasts = postprocess_predictions(
        newest(predictions.filter(F.col("occupancy_date") >= since))
    )
    return affected.join(
        forecasts.select(*NIGHT_KEY, "pred_occupied_adj"), list(NIGHT_KEY), "left"
    ).select(
        *NIGHT_KEY,
        F.coalesce("cause", F.lit("same_week")).alias("cause"),
        old["occupied"].alias("old_occupied"),
        new["occupied"].alias("occupied"),
        *weekly_means,
        (F.col("pred_occupied_adj") - old["occupied"]).alias("old_forecast_error"),
        (F.col("pred_occupied_adj") - new["occupied"]).alias("forecast_error"),
    )


def _filter_to_date_range(
    history: DataFrame, reference_df: DataFrame, nights: int
) -> DataFrame:
    """Filter the history to the date range of ``reference_df``, extended by ``nights`` on each side.

    The bounds are collected as literals to enable predicate pushdown.
    """
    min_date, max_date = reference_df.agg(
        F.min("occupancy_date"), F.max("occupancy_date")
    ).first()
    margin = timedelta(days=nights)
    return history.filter(
        F.col("occupancy_date").between(min_date - margin, max_date + margin)
        if min_date
        else F.lit(False)
    )
