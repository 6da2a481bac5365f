"""Helpers for running streaming queries over the currently available files."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from nightcast.storage.files import escape_glob
from nightcast.storage.table import Table

logger = logging.getLogger(__name__)

# Retain the previous version as well, for readers that are still using it.
RETAINED_VERSIONS = 2


def run_micro_batches(
    stream_df: DataFrame, target: Table, batch_fn: Callable[[DataFrame, str], object]
) -> None:
    """Call ``batch_fn(batch_df, load_id)`` for each new micro-batch until all available files are processed.

    The checkpoint is stored inside ``target``. After a restart, Spark replays the interrupted batch with the
    same load ID, which lets tables skip writes that are already committed. The load ID includes the query ID,
    so batches from a new checkpoint do not collide with earlier ones. Superseded data is expired after each
    batch, and the number of late rows dropped by a watermark is logged.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_fn(batch_df, f"{query_id}-{batch_id}")
        target.expire(RETAINED_VERSIONS)

    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    query = writer.option(
        "checkpointLocation", target.home.child("_checkpoint").path
    ).start()
    query.awaitTermination()
    late_row_count = sum(
        state.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for state in progress.stateOperators
    )
    if late_row_count:
        logger.warning(
            "%s: %d rows landed behind the watermark and were left out",
            target.name,
            late_row_count,
        )


def as_single_batch(stream_df: DataFrame, target: Table) -> DataFrame:
    """Return a stream that delivers all rows received since the last run in a single micro-batch.

    This lets an order-dependent job sort the data itself, regardless of file and batch boundaries. The rows are
    staged inside ``target`` using Spark's file sink, which guarantees exactly-once writes.
    """
    staging_path = target.home.child("staged").path
    checkpoint_path = target.home.child("_staging").path
    writer = stream_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", checkpoint_path
    )
    writer.start(staging_path, "parquet").awaitTermination()
    return stream_df.sparkSession.readStream.schema(stream_df.schema).parquet(
        escape_glob(staging_path)
    )


def upsert_batch(
    batch_df: DataFrame,
    target: Table,
    deduplicate: Callable[[DataFrame], DataFrame],
    load_id: str,
) -> None:
    """Upsert a batch into ``target``, using ``deduplicate`` to select one row per key.

    Existing and new rows are deduplicated by the same rule, so the result is independent of arrival order and
    batch size. Only the partitions affected by the batch are read and rewritten.
    """
    target.merge(
        deduplicate(batch_df),
        lambda existing_df, updates_df: deduplicate(
            existing_df.unionByName(updates_df)
        ),
        load_id,
    )
