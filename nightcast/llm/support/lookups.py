"""Join narrow lookup tables to wide rows, broadcasting the lookup when it is small enough to avoid a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightcast.storage.scratch import materialize

MAX_BROADCAST_ROWS = 1_000_000


def materialize_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize fixed-width ``rows``, adding a broadcast hint if there are at most ``MAX_BROADCAST_ROWS``."""
    lookup_df = materialize(rows)
    return (
        F.broadcast(lookup_df) if lookup_df.count() <= MAX_BROADCAST_ROWS else lookup_df
    )


def text_hash(docs: DataFrame) -> Column:
    """Hash ``text``. With ``doc_id``, this forms a composite key that handles null and duplicate ids."""
    return F.xxhash64(docs["text"])


def document_join_condition(docs: DataFrame, lookup_df: DataFrame) -> Column:
    """Return the condition for joining ``docs`` to a lookup table on ``doc_id`` (null-safe) and ``text_hash``."""
    return docs["doc_id"].eqNullSafe(lookup_df["doc_id"]) & (
        text_hash(docs) == lookup_df["text_hash"]
    )
