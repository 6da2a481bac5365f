"""Categorical levels of the nine ID columns.

Programs, locations and shelters have too high a cardinality to index in memory, so their levels stay in a table.
Joining it once per ID column would shuffle the data nine times. Instead, each distinct ID combination is resolved
first, and the input rows, which repeat their combination every night, are joined once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightcast.operators.columns import unpivot_columns
from nightcast.operators.joins import join_dimension
from nightcast.schemas import KEY_ID_COLUMNS
from nightcast.storage.scratch import materialize

LEVEL_KEY = ("predictor", "level")
NOVEL_LEVEL = "new"


def explode_id_levels() -> Column:
    """Return a generator expression that unpivots the nine ID columns into ``predictor`` and ``level`` pairs."""
    return unpivot_columns({name: [name] for name in KEY_ID_COLUMNS}, *LEVEL_KEY)


def with_level_aggregates(
    df: DataFrame, levels_df: DataFrame, aggregates: Sequence[Column]
) -> DataFrame:
    """Add ``aggregates`` to each row, computed over the rows of ``levels_df`` that match its nine IDs."""
    join_key = F.struct(*KEY_ID_COLUMNS).alias("_ids")
    id_levels_df = join_dimension(
        df.select(*KEY_ID_COLUMNS)
        .distinct()
        .select(*KEY_ID_COLUMNS, explode_id_levels()),
        levels_df,
        LEVEL_KEY,
    )
    # Materialize the lookup so Spark knows its size and can broadcast it when small enough, avoiding a shuffle.
    lookup_df = materialize(
        id_levels_df.groupBy(*KEY_ID_COLUMNS)
        .agg(join_key, *aggregates)
        .drop(*KEY_ID_COLUMNS)
    )
    return join_dimension(df.select("*", join_key), lookup_df, ["_ids"]).drop("_ids")


def get_known_levels(train_df: DataFrame) -> DataFrame:
    """Return the distinct non-null values of each ID column in the training data."""
    return (
        train_df.select(*KEY_ID_COLUMNS)
        .distinct()
        .select(explode_id_levels())
        .dropna()
        .distinct()
    )


def map_novel_levels(df: DataFrame, levels_df: DataFrame) -> DataFrame:
    """Cast IDs to strings, map non-null values missing from ``levels_df`` to ``new``, and count those as ``n_new``."""
    is_novel = F.col("level").isNotNull() & F.col("known").isNull()
    novel_predictors = F.collect_list(F.when(is_novel, F.col("predictor"))).alias(
        "_novel"
    )
    flagged_df = with_level_aggregates(
        df, levels_df.withColumn("known", F.lit(True)), [novel_predictors]
    )
    mapped_columns = {
        name: F.when(F.array_contains("_novel", name), NOVEL_LEVEL).otherwise(
            F.col(name).cast("string")
        )
        for name in KEY_ID_COLUMNS
    }
    return flagged_df.withColumns(
        {**mapped_columns, "n_new": F.array_size("_novel")}
    ).drop("_novel")


def count_unseen_levels(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """For each ID column, count the scoring levels not seen in training and the rows that have them."""
    train_ids_df = (
        train_df.select(*KEY_ID_COLUMNS)
        .distinct()
        .withColumns({"trained": F.lit(True), "n": F.lit(0)})
    )
    scoring_ids_df = scoring_df.groupBy(*KEY_ID_COLUMNS).agg(
        F.lit(False).alias("trained"), F.count("*").alias("n")
    )
    id_levels_df = train_ids_df.unionByName(scoring_ids_df).select(
        explode_id_levels(), "trained", "n"
    )
    # A null level with a zero count keeps every ID column in the result even if both inputs are empty.
    null_ids_df = train_df.sparkSession.range(1).select(
        *(F.lit(None).cast("bigint").alias(name) for name in KEY_ID_COLUMNS)
    )
    placeholders_df = null_ids_df.select(
        explode_id_levels(), F.lit(False).alias("trained"), F.lit(0).alias("n")
    )
    levels_df = (
        id_levels_df.unionByName(placeholders_df)
        .groupBy(*LEVEL_KEY)
        .agg(F.bool_or("trained").alias("trained"), F.sum("n").alias("n"))
    )
    is_not_null = F.col("level").isNotNull()
    n_rows = F.col("n")
    is_unseen = is_not_null & ~F.col("trained")
    return levels_df.groupBy("predictor").agg(
        F.count_if(is_not_null & F.col("trained")).alias("n_train_levels"),
        F.count_if(is_not_null & (n_rows > 0)).alias("n_scoring_levels"),
        F.count_if(is_unseen).alias("n_unseen_levels"),
        F.sum(F.when(is_unseen, n_rows).otherwise(0)).alias("n_unseen_rows"),
        F.sum(F.when(is_not_null, 0).otherwise(n_rows)).alias("n_null_rows"),
    )
