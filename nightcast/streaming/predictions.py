"""Streaming jobs that upsert the latest predictions and evaluate all predictions as actuals arrive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcast.operators.pairs import pairs_by_key
from nightcast.plans.predictions import newest, postprocess_predictions
from nightcast.schemas import NIGHT_KEY
from nightcast.storage.scratch import cached
from nightcast.storage.table import BY_NIGHT, Table
from nightcast.storage.warehouse import Warehouse
from nightcast.streaming.runner import upsert_batch, run_micro_batches


def track_newest(predictions: DataFrame, warehouse: Warehouse) -> Table:
    """Upsert the latest prediction per program key and night, so reports need not scan all runs."""
    table = warehouse.table("newest_predictions", predictions.schema, BY_NIGHT)
    run_micro_batches(
        predictions,
        table,
        lambda batch_df, load_id: upsert_batch(batch_df, table, newest, load_id),
    )
    return table


def evaluate_forecasts(
    predictions: DataFrame, history: DataFrame, warehouse: Warehouse, since: date
) -> Table:
    """Join predictions to actuals on key and night, appending each pair exactly once regardless of arrival order.

    A correction can arrive at any time, so a stream-stream join could never evict its state. Both sides are
    stored in a state table partitioned by night instead, and each batch reads only the partitions it affects.
    """
    forecasts_df = _side(
        postprocess_predictions(predictions),
        "forecast",
        "prediction_id",
        "pred_occupied_adj",
    )
    combined_df = forecasts_df.unionByName(
        _side(history, "actual", "record_id", "occupied")
    )
    events_df = combined_df.filter(
        (F.col("occupancy_date") >= since) & F.col("pkey").isNotNull()
    )
    state_table = warehouse.table("graded_arrivals", events_df.schema, BY_NIGHT)
    results_table = warehouse.table(
        "forecast_grades", _join_forecasts_to_actuals(events_df, events_df).schema
    )

    def evaluate_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df.distinct()) as deduped_df:
            partitions = state_table.periods_of(deduped_df)
            state_table.append(
                deduped_df.join(
                    state_table.read(partitions), ["side", "id"], "left_anti"
                ),
                load_id,
            )
        new_df = state_table.read(load=load_id)
        state_df = state_table.read(partitions)
        old_df = state_df.join(new_df, ["side", "id"], "left_anti")
        results_table.append(
            _join_forecasts_to_actuals(new_df, state_df).unionByName(
                _join_forecasts_to_actuals(old_df, new_df)
            ),
            load_id,
        )

    run_micro_batches(events_df, results_table, evaluate_batch)
    return results_table


def _side(df: DataFrame, side: str, id_col: str, count_col: str) -> DataFrame:
    return df.select(
        F.lit(side).alias("side"),
        F.col(id_col).alias("id"),
        *NIGHT_KEY,
        F.col(count_col).alias("units")
    )


def _join_forecasts_to_actuals(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join the forecast rows of ``left_df`` to the actuals in ``right_df`` and compute the forecast error."""
    forecasts_df = left_df.filter(F.col("side") == "forecast").select(
        F.col("id").alias("prediction_id"),
        *NIGHT_KEY,
        F.col("units").alias("pred_occupied_adj")
    )
    actuals_df = right_df.filter(F.col("side") == "actual").select(
        F.col("id").alias("record_id"), *NIGHT_KEY, F.col("units").alias("occupied")
    )
    error_col = (F.col("pred_occupied_adj") - F.col("occupied")).alias("forecast_error")
    joined_df = pairs_by_key(forecasts_df, actuals_df, NIGHT_KEY)
    return joined_df.select(
        "prediction_id",
        "record_id",
        *NIGHT_KEY,
        "pred_occupied_adj",
        "occupied",
        error_col
    )
