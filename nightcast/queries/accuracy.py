"""Queries that evaluate stored forecasts against actuals."""

from pyspark.sql import DataFrame, SparkSession

from nightcast.plans import accuracy
from nightcast.queries.snapshot import ACCURACY_SINCE
from nightcast.sources.tables import read_table, read_tables


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every stored prediction to the actual reported count."""
    return accuracy.join_actuals(*_read_inputs(spark, data_dir), ACCURACY_SINCE)


def actuals_weekday_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nights and actuals per weekday in the evaluation period."""
    return accuracy.compute_weekday_coverage(
        read_table(spark, data_dir, "shelter_nights"), ACCURACY_SINCE
    )


def program_drilldown(
    spark: SparkSession, data_dir: str, pkey: str | None = None
) -> DataFrame:
    """Return nightly actuals and predictions for one program key, by default the one with the most predictions."""
    predictions, history = _read_inputs(spark, data_dir)
    return accuracy.drilldown(
        predictions,
        history,
        pkey or accuracy.find_most_predicted_key(predictions),
        ACCURACY_SINCE,
    )


def accuracy_by_lead_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per lead time and compare them with the weekly mean baseline."""
    return accuracy.compute_error_by_lead_time(
        accuracy.pair_all_predictions(*_read_inputs(spark, data_dir), ACCURACY_SINCE)
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the absolute error per lead time."""
    return accuracy.compute_error_quantiles(
        accuracy.pair_all_predictions(*_read_inputs(spark, data_dir), ACCURACY_SINCE)
    )


def accuracy_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics and fully-occupied label accuracy for each program key's latest forecasts."""
    return accuracy.compute_error_by_program(_read_latest_pairs(spark, data_dir))


def accuracy_by_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted and actual bed and room totals per organization and night."""
    return accuracy.compute_nightly_totals(_read_latest_pairs(spark, data_dir))


def full_label_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrices of the fully-occupied label for the classifier and the capped regressor."""
    return accuracy.compute_confusion_matrices(_read_latest_pairs(spark, data_dir))


def full_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the classifier's predicted probabilities with the observed frequency of full occupancy."""
    return accuracy.compute_calibration(_read_latest_pairs(spark, data_dir))


def full_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of the latest forecasts at each decision threshold for full occupancy."""
    return accuracy.compute_threshold_metrics(_read_latest_pairs(spark, data_dir))


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "model_predictions", "shelter_nights")


def _read_latest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.pair_latest_predictions(
        *_read_inputs(spark, data_dir), ACCURACY_SINCE
    )
