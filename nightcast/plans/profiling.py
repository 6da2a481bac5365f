"""Data profiling of the history before training: organization sizes, null counts and cardinality."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcast.functions.aggregates import count_distinct_with_null
from nightcast.operators.columns import unpivot_columns, union_by_name
from nightcast.operators.ranking import rank_by_count
from nightcast.plans.modeling import in_cohort
from nightcast.schemas import KEY_ID_COLUMNS
from nightcast.settings import COHORT_ORGANIZATION_IDS

# Each HyperLogLog (HLL) sketch has 2**14 registers, for a standard error of about 0.8%.
SKETCH_BITS = 14


def rank_organizations(history: DataFrame, since: date) -> DataFrame:
    """Rank organizations by the number of distinct locations reported on or after ``since``."""
    recent = history.filter(F.col("occupancy_date") >= since)
    location_counts = recent.groupBy("organization_id", "organization_name").agg(
        count_distinct_with_null(F.col("location_id")).alias("n_locations")
    )
    return rank_by_count(location_counts, "n_locations", "location_rank")


def profile_nulls(
    history: DataFrame, cohort: Sequence[int] = COHORT_ORGANIZATION_IDS
) -> DataFrame:
    """Count the nulls in each column, overall and within the modeling cohort, in a single scan."""
    is_cohort_row = F.col("_modelled")
    non_null_counts = (F.count(column).alias(column) for column in history.columns)
    group_counts = history.groupBy(in_cohort(cohort).alias("_modelled")).agg(
        F.count("*").alias("_rows"), *non_null_counts
    )
    row_count = F.col("_rows")
    null_counts = {column: F.col("_rows") - F.col(column) for column in history.columns}
    totals = group_counts.agg(
        *(
            F.array(F.sum(count), F.sum(F.when(is_cohort_row, count))).alias(name)
            for name, count in {"_rows": row_count, **null_counts}.items()
        )
    )
    unpivoted = totals.select(
        row_count,
        unpivot_columns(
            {column: [column] for column in null_counts}, "column_name", "nulls"
        ),
    )
    return unpivoted.select(
        "column_name",
        F.zeroifnull(row_count[0]).alias("n_rows"),
        F.zeroifnull(F.col("nulls")[0]).alias("n_null"),
        F.zeroifnull(row_count[1]).alias("n_cohort_rows"),
        F.zeroifnull(F.col("nulls")[1]).alias("n_cohort_null"),
    )


def find_constant_predictors(training_df: DataFrame) -> DataFrame:
    """Count each predictor's distinct values, over ``all`` rows and per organization, and flag constant predictors.

    Programs, nights and capacities are deduplicated separately first. Each set is far smaller than the input,
    which is close to the cross product of programs and nights.
    """
    predictor_groups = (KEY_ID_COLUMNS, ["occupancy_date"], ["capacity_actual"])
    values = union_by_name(
        _values_by_organization(training_df, predictors)
        for predictors in predictor_groups
    )
    with_scope = values.withColumn(
        "model_scope", F.explode(F.array_compact(F.array(F.lit("all"), "organization")))
    )
    counts = with_scope.groupBy("model_scope", "predictor").agg(
        F.count_distinct("value").alias("n_values")
    )
    return counts.withColumn("dropped", F.col("n_values") < 2)


def _values_by_organization(df: DataFrame, predictors: Sequence[str]) -> DataFrame:
    combinations = df.select(
        F.col("organization_id").alias("organization"), *predictors
    ).distinct()
    string_columns = {
        predictor: [F.col(predictor).cast("string")] for predictor in predictors
    }
    return combinations.select(
        F.col("organization").cast("string"),
        unpivot_columns(string_columns, "predictor", "value"),
    )


def estimate_predictor_cardinality(history: DataFrame) -> DataFrame:
    """Return each predictor's non-null count, approximate distinct count and whether it is constant."""
    predictors = {name: F.col(name) for name in (*KEY_ID_COLUMNS, "pkey", "city_key")}
    predictors["occupancy_date"] = F.unix_date("occupancy_date")
    summaries = history.agg(
        *(
            F.struct(
                F.count(column).alias("n_filled"),
                F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS)).alias(
                    "approx_levels"
                ),
                F.min(column).eqNullSafe(F.max(column)).alias("is_constant"),
            ).alias(name)
            for name, column in predictors.items()
        )
    )
    unpivoted = summaries.select(
        unpivot_columns({name: [name] for name in predictors}, "predictor", "summary")
    )
    return unpivoted.select("predictor", "summary.*")


def build_monthly_reach_sketches(history: DataFrame) -> DataFrame:
    """Return row counts and mergeable HLL sketches of locations and programs per organization and month."""
    month = F.trunc("occupancy_date", "month").alias("month")
    program_counts = history.groupBy(
        "organization_id", month, "location_id", "program_id"
    ).count()
    return program_counts.groupBy("organization_id", "month").agg(
        F.sum("count").alias("n_rows"),
        F.hll_sketch_agg("location_id", SKETCH_BITS).alias("locations"),
        F.hll_sketch_agg("program_id", SKETCH_BITS).alias("programs"),
    )


def estimate_reach(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate each organization's distinct locations and programs per month and over ``all`` months.

    Only the output of ``build_monthly_reach_sketches`` is needed.
    """
    time_spans = F.array(
        F.substring_index(F.col("month").cast("string"), "-", 2), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("time_span", F.explode(time_spans))
        .groupBy("organization_id", "time_span")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("locations")).alias(
                "approx_locations"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("programs")).alias("approx_programs"),
        )
    )
