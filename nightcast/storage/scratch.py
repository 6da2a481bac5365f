"""Checkpointing and caching for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from nightcast.storage.files import Folder, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to the system temp directory."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty folder in the checkpoint directory. It is deleted when the application exits."""
    return Folder(spark, get_checkpoint_dir(spark)).temporary_child()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to the checkpoint directory and read them back, truncating their lineage."""
    return _written(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def materialized_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the block exits."""
    folder = create_scratch_folder(rows.sparkSession)
    try:
        yield _written(rows, folder)
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _written(rows: DataFrame, folder: Folder) -> DataFrame:
    path = folder.child("rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
