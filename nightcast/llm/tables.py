"""Readers for the corpus tables, each stored as ``<folder>/<name>.parquet``.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcast.operators.partitioning import repartition_small_scan
from nightcast.storage.files import escape_glob

# Tables that are expensive to process per row, mapped to their repartition keys.
_TEXT_TABLE_ID_COLUMNS = {"documents": "doc_id", "pages": "page_id"}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table with its full stored schema."""
    df = spark.read.parquet(escape_glob(f"{folder}/{name}.parquet"))
    return (
        repartition_small_scan(df, _TEXT_TABLE_ID_COLUMNS[name])
        if name in _TEXT_TABLE_ID_COLUMNS
        else df
    )


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quality labels, excluding the holdout set."""
    return read_corpus_table(spark, folder, "labels").filter(~is_quality_holdout())


def is_quality_holdout() -> Column:
    """Return a predicate for the third of documents held out to evaluate the quality model."""
    return _assign_fold(3) == 1


def is_language_holdout() -> Column:
    """Return a predicate for the fifth of documents held out to evaluate the language model."""
    return _assign_fold(5) == 0


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
