"""Nightly forecast job: score upcoming nights with both saved models and publish the predictions."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcast.concurrency import run_concurrently
from nightcast.jobs.log import JobLog, LogEntry, make_load_id
from nightcast.jobs.marts import build_forecast_features, read_extended_history
from nightcast.jobs.training import PRODUCTION_MODELS, ModelingSets, train
from nightcast.jobs.weather import get_forecast_table
from nightcast.ml.model import OccupancyModel, score_both_targets
from nightcast.ml.search import FULL_SEARCH, SearchConfig
from nightcast.operators.columns import create_literal_df
from nightcast.operators.ranking import with_sequential_ids
from nightcast.plans.features import build_scoring_input
from nightcast.plans.predictions import postprocess_predictions, with_local_run_time
from nightcast.schemas import INPUT_SCHEMAS, NIGHT_KEY, TEMPERATURE_COLUMNS
from nightcast.settings import COHORT_ORGANIZATION_IDS, MODELING_WINDOW, ModelingWindow
from nightcast.sources.tables import read_tables
from nightcast.storage.files import Folder
from nightcast.storage.table import Table
from nightcast.storage.upload import upload
from nightcast.storage.warehouse import Warehouse

FORECAST_JOB = "forecast"


@dataclass(frozen=True)
class ForecastInputs:
    """Inputs to the forecast job. History and weather observations are only needed to train missing models."""

    features: DataFrame
    weather: DataFrame
    history: DataFrame
    observations: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, input_dir: str) -> "ForecastInputs":
        """Read the inputs directly from the input tables."""
        table_names = (
            "forecast_features",
            "weather_forecasts",
            "shelter_nights",
            "weather_history",
        )
        return cls(*read_tables(spark, input_dir, *table_names))

    @classmethod
    def from_loads(
        cls, input_dir: str, warehouse: Warehouse, current_year: int
    ) -> "ForecastInputs":
        """Union the input tables with the ingested data and build features from the extended history."""
        table_names = ("weather_forecasts", "shelter_nights", "weather_history")
        weather, history, observations = read_tables(
            warehouse.spark, input_dir, *table_names
        )
        weather = weather.unionByName(
            get_forecast_table(warehouse).read().select(*weather.columns)
        )
        history = read_extended_history(history, warehouse, current_year)
        return cls(
            build_forecast_features(history, warehouse).read(),
            weather,
            history,
            observations,
        )


def get_predictions_table(warehouse: Warehouse) -> Table:
    """Return the predictions table for all runs, with raw model outputs (used by reports) and published columns."""
    empty_df = create_literal_df(
        warehouse.spark, [], INPUT_SCHEMAS["model_predictions"]
    )
    extra_types = dict.fromkeys(TEMPERATURE_COLUMNS, "double") | dict.fromkeys(
        ("base_probs", "base_scores"), "array<double>"
    )
    template_df = empty_df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in extra_types.items()}
    )
    return warehouse.table(
        "predictions", with_local_run_time(postprocess_predictions(template_df)).schema
    )


def load_all_predictions(previous_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Union the raw model outputs in ``previous_df`` with those stored in the warehouse."""
    return previous_df.unionByName(
        get_predictions_table(warehouse).read().select(*previous_df.columns)
    )


def run_forecast(
    inputs: ForecastInputs,
    warehouse: Warehouse,
    as_of: date,
    run_ts: datetime,
    model_dir: Folder | None = None,
    cohort: Sequence[int] = COHORT_ORGANIZATION_IDS,
    window: ModelingWindow = MODELING_WINDOW,
    fill_strategy: str = "last",
    plan: SearchConfig = FULL_SEARCH,
) -> LogEntry:
    """Append the cohort's forecast to the predictions table. Idempotent for a given ``run_ts``.

    If a target has no saved model, its production ensemble is trained first using the search config ``plan``.
    """
    model_dir = model_dir or warehouse.models
    table = get_predictions_table(warehouse)
    load_id = make_load_id(FORECAST_JOB, run_ts)
    features = inputs.features.filter(F.col("organization_id").isin(*cohort))

    def prepare_scoring_input() -> DataFrame:
        scoring_df = build_scoring_input(features, inputs.weather, as_of, fill_strategy)
        return with_sequential_ids(
            scoring_df, "prediction_id", table.id_floor(), NIGHT_KEY
        )

    def train_missing_models() -> None:
        missing = {
            target: name
            for target, name in PRODUCTION_MODELS.items()
            if not OccupancyModel.is_saved(model_dir, target)
        }
        if missing:
            datasets = ModelingSets.build(
                inputs.history, inputs.observations, cohort, window
            )
            train(datasets, missing, warehouse, plan, model_dir)

    if not table.has_load(load_id) and not features.isEmpty():
        scoring_df, _ = run_concurrently(
            warehouse.spark, prepare_scoring_input, train_missing_models
        )
        run_cols = {
            "pred_ts": F.lit(run_ts),
            "pred_capacity_actual": F.col("avg_capacity_actual_l7d"),
        }
        predictions = with_local_run_time(
            postprocess_predictions(
                score_both_targets(scoring_df, model_dir).withColumns(run_cols)
            )
        )
        upload(
            predictions.select(*table.schema.names),
            warehouse,
            table.name,
            job_id=load_id,
        )
    return JobLog(warehouse).record(
        LogEntry.describing(
            FORECAST_JOB, run_ts, table.read(load=load_id), "occupancy_date"
        )
    )
