"""Data marts derived from the raw history to feed the models. Each build overwrites the previous one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcast.jobs.shelter import read_raw_records
from nightcast.plans.codes import (
    to_history_rows,
    build_category_texts,
    assign_missing_codes,
)
from nightcast.plans.features import build_horizon_features
from nightcast.plans.history import (
    actuals,
    apply_by_program,
    clean_actuals,
    get_high_water_mark,
    is_after_watermark,
)
from nightcast.plans.modeling import to_modeling_table, build_window_examples
from nightcast.plans.profiling import build_monthly_reach_sketches
from nightcast.plans.weather import with_observed_weather
from nightcast.schemas import (
    BIGINT,
    BOOLEAN,
    INPUT_SCHEMAS,
    MEASURE_COLUMNS,
    NIGHT_KEY,
    STRING,
    TEMPERATURE_COLUMNS,
    TIMESTAMP,
    build_schema,
)
from nightcast.settings import COHORT_ORGANIZATION_IDS, MODELING_WINDOW, ModelingWindow
from nightcast.storage.scratch import materialize
from nightcast.storage.table import BY_MONTH, Table
from nightcast.storage.warehouse import Warehouse

CODE_SCHEMA = build_schema(
    {"category": STRING, "category_text": STRING, "code": BIGINT, "is_new": BOOLEAN}
)
CORRECTION_SCHEMA = build_schema(
    {
        **{field.name: field.dataType for field in INPUT_SCHEMAS["shelter_nights"]},
        "cause": STRING,
        "run_ts": TIMESTAMP,
    }
)


def assign_category_codes(
    history: DataFrame, records: DataFrame, warehouse: Warehouse
) -> Table:
    """Add new category values from the history and the feed to the code table. Existing codes never change."""
    table = warehouse.table("category_codes", CODE_SCHEMA)
    table.replace(
        assign_missing_codes(
            materialize(build_category_texts(history, records, table.read()))
        )
    )
    return table


def build_keyed_nights(
    history: DataFrame, warehouse: Warehouse, current_year: int
) -> Table:
    """Write the raw records past the high-water mark of ``history``, conformed to its keys and schema."""
    records = read_raw_records(warehouse, current_year).filter(
        is_after_watermark(get_high_water_mark(history))
    )
    codes = assign_category_codes(history, records, warehouse).read()
    table = warehouse.table("keyed_nights", history.schema)
    table.replace(to_history_rows(records, codes, history))
    return table


def get_corrections_table(warehouse: Warehouse) -> Table:
    """Return the table of late inserts and updates to the history, stored as newer row versions."""
    return warehouse.table("history_corrections", CORRECTION_SCHEMA, BY_MONTH)


def read_loaded_history(
    history: DataFrame, warehouse: Warehouse, current_year: int
) -> DataFrame:
    """Union ``history`` with the nights ingested after its high-water mark."""
    return history.unionByName(
        build_keyed_nights(history, warehouse, current_year).read()
    )


def read_extended_history(
    history: DataFrame, warehouse: Warehouse, current_year: int
) -> DataFrame:
    """Return ``read_loaded_history`` plus all corrections: the single source for features, training and accuracy."""
    corrections = get_corrections_table(warehouse).read().select(*history.columns)
    return read_loaded_history(history, warehouse, current_year).unionByName(
        corrections
    )


def build_current_actuals(history: DataFrame, warehouse: Warehouse) -> Table:
    """Write one cleaned row per program key and night, publishing only if the uniqueness check passes."""
    table = warehouse.table("current_actuals")
    table.replace(apply_by_program(history, clean_actuals), unique=NIGHT_KEY)
    return table


def build_history_weather(
    history: DataFrame, observations: DataFrame, warehouse: Warehouse
) -> Table:
    """Write the actuals joined with weather observations by city and night."""
    joined = with_observed_weather(apply_by_program(history, actuals), observations)
    table = warehouse.table("history_weather")
    table.replace(
        joined.select(
            *NIGHT_KEY,
            "city_key",
            *MEASURE_COLUMNS,
            "model_cohort_adj",
            "n_stations",
            *TEMPERATURE_COLUMNS
        )
    )
    return table


def build_forecast_features(history: DataFrame, warehouse: Warehouse) -> Table:
    """Write the feature table for the next forecast, with every column the forecast job reads."""
    table = warehouse.table("forecast_features")
    table.replace(build_horizon_features(history))
    return table


def build_modeling_sets(
    history: DataFrame,
    observations: DataFrame,
    warehouse: Warehouse,
    cohort: Sequence[int] = COHORT_ORGANIZATION_IDS,
    window: ModelingWindow = MODELING_WINDOW,
) -> tuple[Table, Table]:
    """Write the cohort's training set and test set."""
    train_table = warehouse.table("modeling_train")
    test_table = warehouse.table("modeling_test")
    examples = materialize(
        to_modeling_table(build_window_examples(history, observations, cohort, window))
    )
    train_table.replace(examples.filter(F.col("split") == "train"))
    test_table.replace(examples.filter(F.col("split") == "test"))
    return train_table, test_table


def build_reach_sketches(history: DataFrame, warehouse: Warehouse) -> Table:
    """Write monthly reach sketches per organization, which can be merged to estimate any range of months."""
    table = warehouse.table("reach_summaries")
    table.replace(build_monthly_reach_sketches(history))
    return table
