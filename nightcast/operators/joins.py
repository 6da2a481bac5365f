"""Null-safe many-to-one join for dimension tables and group aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(
    df: DataFrame, dimension_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``dimension_df`` to ``df`` on ``keys`` using null-safe equality.

    No broadcast hint is added, because dimensions grow with the data: Spark broadcasts the dimension if it is
    below the auto-broadcast threshold and shuffles it otherwise. Null-safe join keys also force a separate
    shuffle on each side, even one that was just grouped by the same columns. Adaptive query execution (AQE)
    needs those shuffles to split a skewed partition across multiple tasks.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(dimension_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )
