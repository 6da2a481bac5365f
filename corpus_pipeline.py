"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the corpus tables, and processes the full output of
the previous stage. All but the last preserve the columns of ``docs``, including any extra ones. Each stage handles
null ids, null texts and empty tables as documented by its operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcast.llm import (
    decontamination,
    packing,
    quality,
    randomness,
    secret_scan,
    simhash,
)
from nightcast.llm.tables import read_corpus_table, read_training_labels
from nightcast.storage.warehouse import Warehouse


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``labels``. Keep all documents if there are no labels."""
    return quality.keep_good_documents(
        docs, quality.fit_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact duplicates, near duplicates and repeated rows, keeping one row with the lowest id per group."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any ``benchmark`` item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No documents are dropped."""
    model = randomness.fit_randomness_model(randomness.bootstrap_samples(docs))
    return secret_scan.redact_secrets(docs, model).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum and its position in a training sequence."""
    return packing.pack_chunks(
        packing.tokenize_and_chunk(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared scratch directory."""
    return run_checkpointed(Warehouse.scratch(spark), sf_dir)


def run_checkpointed(warehouse: Warehouse, sf_dir: str) -> DataFrame:
    """Run all stages, checkpointing each output in ``warehouse`` as a Parquet table named after the stage.

    Stages with a complete table are skipped, so an interrupted run resumes where it stopped. For the same reason,
    each corpus needs its own warehouse.
    """
    docs = read_corpus_table(warehouse.spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = warehouse.table(name)
        if not table.exists():
            table.replace(stage(warehouse.spark, docs, sf_dir))
        docs = table.read()
    return docs
