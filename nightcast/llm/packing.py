"""Pack tokenized documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightcast.llm.models.bin_packing import BinPattern, plan_bins
from nightcast.llm.support.batches import map_batches
from nightcast.llm.text.token_ids import TOKEN_ID_BYTES, shared_encoder
from nightcast.llm.text.words import sizes_to_offsets, owners
from nightcast.storage.scratch import materialize

MAX_SEQUENCE_LENGTH = 2048
EOD_TOKEN_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"

_SLICE_BYTES = 1 << 21
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eod_token_id: int = EOD_TOKEN_ID,
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id, text``) and return ``doc_id, piece, start, length, ids`` for each chunk.

    ``eod_token_id`` is appended to every document, so a null or empty text has length 1. Documents longer than
    ``capacity`` are split: the first chunk holds the remainder and the rest are full. ``ids`` holds little-endian
    unsigned 32-bit integers. Rows with null or duplicate ids are processed normally, and other columns are ignored.
    The ``tokenizers`` file, read from ``$TOKENIZER_DIR`` by default, is shipped to the executors.
    """
    tokenizer_json = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    ).read_text("utf-8")

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Each Spark task has a single core
        ids, offsets = shared_encoder(tokenizer_json).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eod_token_id).astype("<u4")
        doc_lengths = np.diff(offsets) + 1
        chunk_offsets = sizes_to_offsets(-(-doc_lengths // capacity))
        doc_index = owners(chunk_offsets)
        chunk_index = np.arange(len(doc_index)) - chunk_offsets[doc_index]
        end = (doc_lengths[doc_index] - 1) % capacity + 1 + chunk_index * capacity
        length = np.minimum(end, capacity)
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(length) * TOKEN_ID_BYTES),
            pa.py_buffer(ids),
        ]
        return {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": chunk_index,
            "start": end - length,
            "length": length,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(chunk_index), buffers),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        docs.select("doc_id", "text"), chunk_batch, schema, "text", _SLICE_BYTES
    )


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, overwriting any existing columns with those names.

    Each row must have a ``length`` between 1 and ``capacity``. The bin-packing plan is computed globally from the
    length histogram, which has at most ``capacity`` rows, so the number of sequences is independent of partitioning.
    Chunks are then ranked within each length and assigned to that length's slots in rank order; which chunk gets
    which slot is unspecified. Empty input produces no sequences.
    """
    input_df = chunks.drop("sequence_id", "offset")
    staged_df = materialize(
        input_df.select(
            F.struct("*").alias("row"), "length", F.spark_partition_id().alias("lane")
        )
    )
    partition_counts = materialize(staged_df.groupBy("length", "lane").count())
    validated_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = dict(
        partition_counts.groupBy(validated_length).agg(F.sum("count")).collect()
    )
    slots = _build_slot_table(chunks.sparkSession, plan_bins(histogram, capacity))

    relative_rank = F.col("rank") - F.col("first_rank")
    assigned_df = (
        _rank_within_length(staged_df, partition_counts)
        .join(F.broadcast(slots), "length")
        .filter("first_rank <= rank AND rank < end_rank")
    )
    return assigned_df.select(
        "row.*",
        (
            F.col("first_sequence")
            + F.call_function("div", relative_rank, F.col("copies"))
        ).alias("sequence_id"),
        (
            F.col("first_offset") + relative_rank % F.col("copies") * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return ``sequence_id, ids, offsets, doc_ids``: each sequence's token ids and its documents' start offsets."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped_df = packed_df.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return grouped_df.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.offset").alias("offsets"),
        F.col("parts.doc_id").alias("doc_ids"),
    )


def _rank_within_length(staged_df: DataFrame, partition_counts: DataFrame) -> DataFrame:
    """Rank chunks from 0 within each length. Windowing by source partition (``lane``) avoids skew on common lengths."""
    partition_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    local_rank = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy(F.xxhash64("row"))
    )
    ranked_df = staged_df.withColumn("in_lane", local_rank)
    joined_df = ranked_df.join(
        partition_counts.select("length", "lane", partition_offset.alias("earlier")),
        ["length", "lane"],
    )
    return joined_df.select(
        "row", "length", (F.col("earlier") + F.col("in_lane") - 1).alias("rank")
    )


def _build_slot_table(spark: SparkSession, patterns: list[BinPattern]) -> DataFrame:
    """Return the range of chunk ranks assigned to each length in each pattern. The capacity bounds the row count."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for length_counts, num_bins in patterns:
        offset = 0
        for length, copies in length_counts:
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + copies * num_bins,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += copies * num_bins
            offset += copies * length
        sequence_id += num_bins
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
