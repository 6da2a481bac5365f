"""The two prediction targets and their evaluation metrics."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightcast.functions.occupancy import is_full
from nightcast.ml.metrics import auc, rmse

# Keeps the log odds finite for probabilities of 0 or 1.
_PROBABILITY_EPSILON = 1e-4


class Target(StrEnum):
    """Prediction target: whether a program is ``full`` on a night, or how many of its beds or rooms are ``occupied``."""

    FULL = "full"
    OCCUPIED = "occupied"

    @property
    def metric(self) -> str:
        """The name of the metric used to compare models."""
        return "auc" if self is Target.FULL else "rmse"

    @property
    def source(self) -> str:
        """The column the label is derived from."""
        return "occupancy_rate" if self is Target.FULL else "occupied"

    def label(self) -> Column:
        """Return the label expression, which is null for rows that cannot be used for training."""
        return (
            is_full(F.col(self.source)).cast("double")
            if self is Target.FULL
            else F.col(self.source)
        )

    def labelled(self, df: DataFrame) -> DataFrame:
        """Add the ``label`` column and drop rows where it is null."""
        return df.withColumn("label", self.label()).filter(F.col("label").isNotNull())

    def link(self, mean_expr: str) -> str:
        """Return SQL that applies the link function to a label mean: logit for ``FULL``, identity otherwise."""
        return (
            f"ln(({mean_expr} + {_PROBABILITY_EPSILON}) / (1 - {mean_expr} + {_PROBABILITY_EPSILON}))"
            if self is Target.FULL
            else mean_expr
        )

    def unlink(self, linear_predictor: Column) -> Column:
        """Apply the inverse link function to get a probability or a count."""
        return (
            1 / (1 + F.exp(-linear_predictor))
            if self is Target.FULL
            else linear_predictor
        )

    def loss(self, metric_value: float) -> float:
        """Convert a metric value to a loss, where lower is better."""
        return -metric_value if self is Target.FULL else metric_value

    def measure(self, scored_df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
        """Evaluate ``score`` against ``label`` in one pass, returning the metric ``value`` and ``n_rows`` per group."""
        return (
            auc(scored_df, group_columns)
            if self is Target.FULL
            else rmse(scored_df, group_columns)
        )
