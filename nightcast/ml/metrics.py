"""Evaluation metrics for ``score`` against ``label``. Probabilities are binned into histograms to avoid sorting rows."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightcast.shipping import ship_library

# Number of probability bins used for computing AUC and for selecting a threshold.
AUC_STEPS = 100_000
THRESHOLD_STEPS = 100

DEFAULT_THRESHOLD = 0.5

# Keeps floating-point error from pushing a score on a bin edge, such as 0.29, into the bin below.
_EPSILON = 1e-9


def rmse(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the root mean squared error (``value``) and ``n_rows`` per group."""
    error = F.col("score") - F.col("label")
    return scored_df.groupBy(*group_cols).agg(
        F.sqrt(F.avg(error * error)).alias("value"), F.count("*").alias("n_rows")
    )


def auc(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the area under the ROC curve (``value``) and ``n_rows`` per group. A single-class group gets 0.5."""
    negatives_below = (
        F.sum("no").over(Window.partitionBy(*group_cols).orderBy("step"))
        - F.col("no") / 2
    )
    histogram_df = _score_histogram(scored_df, group_cols, AUC_STEPS).withColumn(
        "outranked", negatives_below
    )
    area = F.try_divide(
        F.sum(F.col("yes") * F.col("outranked")),
        F.sum("yes").cast("double") * F.sum("no"),
    )
    return histogram_df.groupBy(*group_cols).agg(
        F.coalesce(area, F.lit(DEFAULT_THRESHOLD)).alias("value"),
        (F.sum("yes") + F.sum("no")).alias("n_rows"),
    )


def compute_auc_by_model(
    df: DataFrame, scores: Mapping[str, Column], fold: Column
) -> DataFrame:
    """Compute ``auc`` for each ``model`` in ``scores`` and each ``fold`` on a large dataset.

    Rows are not duplicated per model. Each task aggregates its partition into one histogram per model and fold, and
    shuffles each histogram as a single value.
    """
    ship_library(df.sparkSession)
    wide_df = df.select(
        fold, "label", *(score.alias(name) for name, score in scores.items())
    )
    histograms_df = wide_df.mapInArrow(
        _build_partition_histograms, "model string, fold long, cells binary"
    ).repartition("model", "fold")
    return histograms_df.mapInArrow(
        _auc_from_histograms, "model string, fold long, value double, n_rows long"
    )


def compute_threshold_curve(
    scored_df: DataFrame, n_bins: int = THRESHOLD_STEPS
) -> DataFrame:
    """Return precision, recall and F1 for predicting full occupancy at or above each ``threshold``.

    Only thresholds that some score rounds down to are listed, since the others yield the same predictions.
    """
    cumulative_window = Window.orderBy(F.desc("step"))
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts_df = _score_histogram(scored_df, [], n_bins).select(
        (F.col("step") / n_bins).alias("threshold"),
        F.sum(F.col("yes") + F.col("no")).over(cumulative_window).alias("n_called"),
        F.sum("yes").over(cumulative_window).alias("n_hits"),
        F.sum("yes").over(unbounded_window).alias("n_full"),
    )
    return counts_df.withColumns(
        {
            "precision": F.col("n_hits") / F.col("n_called"),
            "recall": F.try_divide("n_hits", "n_full"),
            "f1": 2 * F.col("n_hits") / (F.col("n_called") + F.col("n_full")),
        }
    )


def find_best_threshold(scored_df: DataFrame) -> float:
    """Return the threshold with the highest F1, or ``DEFAULT_THRESHOLD`` if there are no positive labels."""
    best = (
        compute_threshold_curve(scored_df)
        .filter(F.col("f1") > 0)
        .orderBy(F.desc("f1"), "threshold")
        .first()
    )
    return best.threshold if best else DEFAULT_THRESHOLD


def _score_histogram(
    scored_df: DataFrame, group_cols: Sequence[str], n_bins: int
) -> DataFrame:
    score_bin = F.floor(F.col("score") * n_bins + _EPSILON).alias("step")
    is_positive = F.col("label") == 1
    return scored_df.groupBy(*group_cols, score_bin).agg(
        F.count_if(is_positive).alias("yes"), F.count_if(~is_positive).alias("no")
    )


def _build_partition_histograms(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a sparse histogram per model and fold. Each bin has two adjacent counts: negatives, then positives."""
    histograms = defaultdict(lambda: np.zeros(2 * (AUC_STEPS + 1), np.uint32))
    for batch in batches:
        folds, labels, *scores = (column.to_numpy() for column in batch.columns)
        for fold in np.unique(folds).tolist():
            row_indices = np.flatnonzero(folds == fold)
            is_positive = labels.take(row_indices) == 1
            for model, score in zip(batch.schema.names[2:], scores):
                bins = (score.take(row_indices) * AUC_STEPS + _EPSILON).astype(np.intp)
                np.add.at(histograms[model, fold], 2 * bins + is_positive, np.uint32(1))
    for (model, fold), counts in histograms.items():
        indices = np.flatnonzero(counts).astype(np.uint32)
        yield pa.record_batch(
            {
                "model": [model],
                "fold": [fold],
                "cells": [np.stack([indices, counts[indices]]).tobytes()],
            }
        )


def _auc_from_histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    histograms = defaultdict(lambda: np.zeros(2 * (AUC_STEPS + 1)))
    for batch in batches:
        for model, fold, sparse_histogram in zip(*batch.columns):
            indices, counts = np.frombuffer(
                sparse_histogram.as_py(), np.uint32
            ).reshape(2, -1)
            histograms[model.as_py(), fold.as_py()][indices] += counts
    for (model, fold), counts in histograms.items():
        negatives, positives = counts.reshape(-1, 2).T
        n_pairs = positives.sum() * negatives.sum()
        area = (
            (positives * (negatives.cumsum() - negatives / 2)).sum() / n_pairs
            if n_pairs
            else DEFAULT_THRESHOLD
        )
        yield pa.record_batch(
            {
                "model": [model],
                "fold": [fold],
                "value": [area],
                "n_rows": [int(counts.sum())],
            }
        )
