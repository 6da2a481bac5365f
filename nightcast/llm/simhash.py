"""Near-duplicate detection with SimHash, using pigeonhole blocking to find fingerprints within a Hamming distance."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from nightcast.llm.support.batches import ship_library, make_text_udf
from nightcast.llm.support.components import connected_components
from nightcast.llm.support.lookups import (
    materialize_lookup_table,
    document_join_condition,
    text_hash,
)
from nightcast.operators.joins import join_dimension
from nightcast.storage.scratch import materialize

SHINGLE_SIZE = 4
MAX_HAMMING_DISTANCE = 4
BUCKET_SIZE = 2048

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: Column | str, shingle_size: int = SHINGLE_SIZE) -> Column:
    """Return the 64-bit SimHash as a long. A bit is set if it is set in over half of the word shingles' XXH64 hashes.

    Text is split on ASCII whitespace with A-Z lowercased, and duplicate shingles each count. A text with fewer than
    ``shingle_size`` words forms a single shingle. A null text, or one with no words, has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> list[int]:
        return [
            _compute_simhash(text or b"", shingle_size)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]

    return make_text_udf(fingerprint_batch, "long")(text)


def group_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, text_hash, fingerprint, root, component_id`` for each row of ``docs`` (``doc_id, text``).

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each connected component is a group.
    ``root`` is the group's smallest fingerprint and ``component_id`` its smallest id, null only if all its ids are
    null. Null and empty texts have fingerprint 0, so they share a group. Duplicate rows are preserved, and other
    columns are ignored.
    """
    grouped_docs = _assign_component_roots(docs, shingle_size, max_distance)
    return join_dimension(
        grouped_docs,
        grouped_docs.groupBy("root").agg(F.min("doc_id").alias("component_id")),
        ["root"],
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns: the smallest ``doc_id``, nulls last.

    Ties on id are broken by the smallest text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    grouped_docs = _assign_component_roots(docs, shingle_size, max_distance)
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"
    )
    duplicate_groups = (
        grouped_docs.groupBy("root")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    candidates = join_dimension(grouped_docs, duplicate_groups, ["root"], "inner")
    decisions = candidates.groupBy(
        "doc_id", "text_hash", (sort_key == F.col("first")).alias("stays")
    )
    affected_keys = materialize_lookup_table(
        decisions.count().filter(~F.col("stays") | (F.col("count") > 1))
    )
    unaffected_docs = docs.join(
        affected_keys, document_join_condition(docs, affected_keys), "left_anti"
    )
    exact_duplicate_keys = affected_keys.filter("stays")
    if exact_duplicate_keys.isEmpty():
        return unaffected_docs
    deduplicated_docs = docs.join(
        exact_duplicate_keys,
        document_join_condition(docs, exact_duplicate_keys),
        "left_semi",
    ).dropDuplicates(["doc_id", "text"])
    return unaffected_docs.union(deduplicated_docs)


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``node, parent`` edges over ``fingerprint`` values with the same connectivity as all matching pairs.

    Bits are split into ``max_distance + 1`` blocks, so any pair within ``max_distance`` agrees on at least one block
    and shares its bucket. Buckets with more than ``bucket_size`` fingerprints are split recursively on the bits that
    still vary within them. This misses no pairs and bounds the work per task regardless of corpus or group size.
    """
    if not 0 <= max_distance < bucket_size.bit_length():
        raise ValueError("bucket_size must be at least 2 to the power of max_distance")
    num_blocks = max_distance + 1
    all_bits = fingerprints.sparkSession.range(-1, 0, numPartitions=1)
    initial_columns = {
        "bucket": F.lit(0),
        "masks": F.lit(
            all_bits.select(_build_block_masks(F.col("id"), num_blocks)).first()[0]
        ),
    }
    members = _assign_buckets(
        fingerprints.select("fingerprint").distinct().withColumns(initial_columns)
    )
    finalized_dfs = []
    while not (
        oversized_buckets := materialize_lookup_table(
            _find_oversized_buckets(members, bucket_size, num_blocks)
        )
    ).isEmpty():
        finalized_dfs.append(members.join(oversized_buckets, "bucket", "left_anti"))
        members = materialize(
            _assign_buckets(members.join(oversized_buckets, "bucket"))
        )
    ship_library(fingerprints.sparkSession)
    buckets = (
        reduce(DataFrame.unionByName, finalized_dfs, members)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return buckets.mapInArrow(
        partial(_verify_buckets, max_distance=max_distance), "node long, parent long"
    )


def _assign_component_roots(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    fingerprint_col = fingerprint("text", shingle_size).alias("fingerprint")
    fingerprints = materialize(
        docs.select("doc_id", text_hash(docs).alias("text_hash"), fingerprint_col)
    )
    roots = connected_components(
        find_spanning_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    joined_df = join_dimension(fingerprints, roots, ["fingerprint"])
    return materialize(joined_df.withColumn("root", F.coalesce("root", "fingerprint")))


def _compute_simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_size, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _build_block_masks(varying_bits: Column, num_blocks: int) -> Column:
    """Distribute the set bits of ``varying_bits`` round-robin across ``num_blocks`` bitmasks."""
    one = F.lit(1).cast("long")
    single_bit_masks = F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda position: F.call_function("shiftleft", one, position),
    )
    set_bits = F.filter(single_bit_masks, lambda bit: bit.bitwiseAND(varying_bits) != 0)

    def build_mask(block: int) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % num_blocks == block)
        return F.aggregate(
            block_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.array(*map(build_mask, range(num_blocks)))


def _assign_buckets(members: DataFrame) -> DataFrame:
    exploded_df = members.select(
        "bucket", "fingerprint", F.explode("masks").alias("mask")
    )
    block_value = F.col("fingerprint").bitwiseAND(F.col("mask"))
    return exploded_df.select(
        F.xxhash64("bucket", "mask", block_value).alias("bucket"), "fingerprint"
    )


def _find_oversized_buckets(
    members: DataFrame, bucket_size: int, num_blocks: int
) -> DataFrame:
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    oversized_buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), varying_bits)
        .filter(F.col("size") > bucket_size)
    )
    return oversized_buckets.select(
        "bucket", _build_block_masks(F.col("varying"), num_blocks).alias("masks")
    )


def _verify_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for a partition sorted by bucket. A batch's last bucket is buffered, as it may span batches."""
    buckets = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        split_index = np.searchsorted(buckets, batch["bucket"][0].as_py())
        yield _build_spanning_forest(
            buckets[:split_index], fingerprints[:split_index], max_distance
        )
        buckets = np.concatenate([buckets[split_index:], batch["bucket"].to_numpy()])
        fingerprints = np.concatenate(
            [fingerprints[split_index:], batch["fingerprint"].to_numpy()]
        )
    yield _build_spanning_forest(buckets, fingerprints, max_distance)


def _build_spanning_forest(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each bucket and link each fingerprint to the smallest one in its component."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = fingerprints.view(np.uint64)
    left = np.arange(len(fingerprints))
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    offset = 1
    while len(left := left[left + offset < bucket_ends[left]]):
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        roots = _union_components(
            roots, node_indices[matches], node_indices[matches + offset]
        )
        offset += 1
    has_parent = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
