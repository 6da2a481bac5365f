"""Queries that generate forecasts and monitor stored predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcast.functions.aggregates import count_distinct_with_null
from nightcast.functions.dates import utc_date
from nightcast.jobs.daily import run_daily_jobs
from nightcast.jobs.forecast import ForecastInputs, get_predictions_table, run_forecast
from nightcast.jobs.shelter import SHELTER_JOB
from nightcast.plans import predictions, report
from nightcast.queries.snapshot import RUN_TS, TODAY
from nightcast.schemas import NIGHT_KEY, TEMPERATURE_COLUMNS
from nightcast.sources.tables import read_table
from nightcast.storage.maintenance import maintain, get_partition_stats
from nightcast.storage.scratch import materialize
from nightcast.storage.upload import upload
from nightcast.storage.warehouse import Warehouse


def nightly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the models from scratch, score the cohort's next five nights and return the stored predictions."""
    warehouse = Warehouse.scratch(spark)
    run_forecast(ForecastInputs.from_tables(spark, data_dir), warehouse, TODAY, RUN_TS)
    return (
        get_predictions_table(warehouse)
        .read()
        .select(
            *NIGHT_KEY,
            "organization_id",
            "location_id",
            "program_id",
            "pred_capacity_actual",
            "pred_occupied",
            "pred_fully_occupied",
            "prob_yes",
            "pred_occupancy_rate",
            "pred_occupied_adj",
            "pred_available",
            "pred_occupancy_rate_adj",
            "pred_fully_occupied_adj",
            "flag",
            "pred_ts",
            "pred_time",
        )
    )


def stacked_ensemble_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored predictions of both tuned ensembles, with weather features and base model outputs."""
    warehouse = Warehouse.scratch(spark)
    run_forecast(ForecastInputs.from_tables(spark, data_dir), warehouse, TODAY, RUN_TS)
    return (
        get_predictions_table(warehouse)
        .read()
        .select(
            *NIGHT_KEY,
            "program_id",
            "pred_capacity_actual",
            "avg_occupied_l7d",
            *TEMPERATURE_COLUMNS,
            "base_probs",
            "prob_yes",
            "pred_fully_occupied",
            "base_scores",
            "occupied_score",
            "pred_occupied_adj",
            "pred_available",
            "flag",
        )
    )


def daily_run_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the daily pipeline after its first job, restart it and return the run log."""
    warehouse = Warehouse.scratch(spark)
    run_daily_jobs(data_dir, warehouse, RUN_TS, stop_after=SHELTER_JOB)
    return run_daily_jobs(data_dir, warehouse, RUN_TS).select(
        "job", "run_ts", "status", "n_rows", "min_date", "max_date"
    )


def feed_to_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline end to end and return the cohort's outlook.

    Features are derived from the occupancy and weather data ingested by the same run.
    """
    warehouse = Warehouse.scratch(spark)
    run_daily_jobs(data_dir, warehouse, RUN_TS, derive_features=True)
    return report.outlook(
        report.report_rows(get_predictions_table(warehouse).read(), TODAY)
    )


def forecast_postprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-process raw model outputs: round, cap at capacity, compute rates and flag model disagreement."""
    output_cols = (
        "pred_capacity_actual",
        "occupied_score",
        "pred_fully_occupied",
        "pred_ts",
    )
    deduped_df = predictions.deduplicate_predictions(
        _read_predictions(spark, data_dir), *output_cols
    )
    return predictions.with_local_run_time(
        predictions.postprocess_predictions(deduped_df)
    ).drop("occupied_score", "pred_fully_occupied", "pred_ts")


def prediction_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored predictions and rank them by recency within each program key and night."""
    return predictions.rank_predictions(
        _read_predictions(spark, data_dir), "occupied_score"
    ).select("*", predictions.lead_days())


def model_agreement_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions capped at capacity and disagreements between the two models for each forecast run."""
    return predictions.summarize_run_agreement(_read_predictions(spark, data_dir))


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how the forecast for each program key and night changed across successive runs."""
    return predictions.compute_revisions(_read_predictions(spark, data_dir))


def forecast_night_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the next five nights are missing a forecast for each program key."""
    return predictions.compute_night_coverage(_read_predictions(spark, data_dir), TODAY)


def predictions_table_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load predictions in daily batches and return per-night statistics before and after table maintenance."""
    warehouse = Warehouse.scratch(spark)
    predictions_df = _read_predictions(spark, data_dir)
    key_cols = ["prediction_id"]
    table = warehouse.table("predictions", predictions_df.schema)
    run_date_col = utc_date(F.col("pred_ts"))
    for (run_date,) in sorted(predictions_df.select(run_date_col).distinct().collect()):
        upload(predictions_df.filter(run_date_col == run_date), warehouse, table.name)
    stats_before_df = materialize(get_partition_stats(table, key_cols))
    maintain(table, key_cols)

    nightly_stats_df = (
        table.read()
        .groupBy("occupancy_date", table.period())
        .agg(
            F.count_distinct("pred_ts").alias("n_runs"),
            count_distinct_with_null(F.col("pkey")).alias("n_keys"),
            F.sum("occupied_score").alias("occupied_score_sum"),
        )
    )
    counts_before_df = stats_before_df.selectExpr(
        "period", "n_rows AS n_rows_before", "n_files AS n_files_before"
    )
    metric_cols = (
        "n_rows_before",
        "n_rows",
        "n_runs",
        "n_keys",
        "occupied_score_sum",
        "n_files_before",
        "n_files",
    )
    return (
        nightly_stats_df.join(counts_before_df, "period")
        .join(get_partition_stats(table, key_cols), "period")
        .select("occupancy_date", *metric_cols)
    )


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_predictions")
