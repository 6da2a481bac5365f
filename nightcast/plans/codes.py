"""Surrogate ids for the five category columns, and conversion of feed records to keyed history rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcast.functions.text import program_key
from nightcast.operators.columns import unpivot_columns, union_by_name
from nightcast.operators.dedup import deduplicate_by_key
from nightcast.operators.joins import join_dimension
from nightcast.operators.ranking import with_row_numbers, with_sequential_ids
from nightcast.plans.history import VERSION_COLUMNS, get_max_record_id, last_lines
from nightcast.schemas import CATEGORY_COLUMNS, PROGRAM_NIGHT_KEY

CATEGORY_TEXT_KEY = ("category", "category_text")


def build_category_texts(
    history: DataFrame, records: DataFrame, existing_codes: DataFrame
) -> DataFrame:
    """Return one row per category and text that has an id in the history, or is in the feed or ``existing_codes``.

    ``code`` is the previously assigned code, falling back to the lowest id in the history, then to null.
    ``highest`` is the maximum id in use for the text. Null texts are included because their ids cannot be reused.
    """
    column_pairs = {
        category: (category, f"{category}_id") for category in CATEGORY_COLUMNS
    }
    combinations = history.select(
        *(column for pair in column_pairs.values() for column in pair)
    ).distinct()
    history_texts = combinations.select(
        unpivot_columns(column_pairs, *CATEGORY_TEXT_KEY, "stored_id")
    ).dropna(subset="stored_id")
    feed_texts = records.select(
        unpivot_columns(
            {category: [category] for category in CATEGORY_COLUMNS}, *CATEGORY_TEXT_KEY
        )
    )
    all_texts = union_by_name([history_texts, feed_texts, existing_codes])
    return all_texts.groupBy(*CATEGORY_TEXT_KEY).agg(
        F.coalesce(F.min("code"), F.min("stored_id")).alias("code"),
        F.coalesce(F.bool_or("is_new"), F.min("stored_id").isNull()).alias("is_new"),
        F.greatest(F.max("code"), F.max("stored_id")).alias("highest"),
    )


def assign_missing_codes(texts: DataFrame) -> DataFrame:
    """Build the code table from the output of ``build_category_texts``.

    Texts without a code get their category's next ids, in Unicode code point order.
    """
    max_ids = texts.groupBy("category").agg(
        F.zeroifnull(F.max("highest")).alias("ceiling")
    )
    non_null_texts = texts.filter(F.col("category_text").isNotNull()).drop("highest")
    unassigned_texts = with_row_numbers(
        non_null_texts.filter(F.col("code").isNull()),
        ["category"],
        [F.asc("category_text")],
    )
    new_codes = join_dimension(unassigned_texts, max_ids, ["category"]).withColumn(
        "code", F.col("ceiling") + F.col("position")
    )
    return non_null_texts.filter(F.col("code").isNotNull()).unionByName(
        new_codes.select(*non_null_texts.columns)
    )


def with_program_key(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the five category ids and the nine-part composite ``pkey`` to feed records."""
    for category in CATEGORY_COLUMNS:
        id_lookup = codes.filter(F.col("category") == category).select(
            F.col("category_text").alias(category),
            F.col("code").alias(f"{category}_id"),
        )
        records = join_dimension(records, id_lookup, [category])
    return records.withColumn("pkey", program_key())


def to_history_rows(
    records: DataFrame, codes: DataFrame, history: DataFrame
) -> DataFrame:
    """Convert the last feed record per program, night and load to the ``history`` schema."""
    latest_records = last_lines(records, "extract_date")
    load_order = ["extract_date", *PROGRAM_NIGHT_KEY]
    keyed_df = with_program_key(
        with_sequential_ids(
            latest_records, "record_id", get_max_record_id(history), load_order
        ),
        codes,
    )
    return with_cohort_flags(keyed_df, history).select(*history.columns)


def with_cohort_flags(keyed_df: DataFrame, history: DataFrame) -> DataFrame:
    """Add the training eligibility flag, which the feed lacks, from each key's latest history row, if any."""
    latest_rows = deduplicate_by_key(
        history,
        ["pkey"],
        [F.desc(column) for column in ("occupancy_date", *VERSION_COLUMNS)],
    )
    return join_dimension(
        keyed_df, latest_rows.select("pkey", "model_cohort_adj"), ["pkey"]
    )
