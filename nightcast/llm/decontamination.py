"""Detect benchmark contamination in training documents with greedy string tiling, even if sentences are reordered.

Texts are compared as lowercase words without punctuation. A *seed* is the hash of a word n-gram of length
``min_tile``; every tile consists of seeds shared by the document and the benchmark item. The corpus is scanned once
and its text is never shuffled:

1. A Bloom filter of the benchmark's seeds reduces each document to an *excerpt*, the words that could be in a tile.
2. Excerpts and items are joined on seeds to generate candidate pairs.
3. Each candidate pair is tiled and reported as a match if the item's coverage reaches the threshold.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightcast.llm.support.batches import map_batches
from nightcast.llm.support.lookups import (
    materialize_lookup_table,
    document_join_condition,
    text_hash,
)
from nightcast.llm.text.tiling import greedy_string_tiling
from nightcast.llm.text.words import tokenize_normalized, hash_ngrams
from nightcast.storage.scratch import materialize

MIN_TILE = 4
MIN_COVERAGE = 0.5

_MAX_FILTER_SLOTS = (
    1 << 22
)  # 8 bytes per slot; saturation only adds false positives, which exact matching removes
_ITEM = ["item_id", "item_hash"]
_DOCUMENT = ["doc_id", "text_hash"]
_EXCERPT_SCHEMA = """doc_id long, text_hash long, seeds array<long>,
    excerpt array<struct<word: long, place: long, start: long, end: long>>"""
_MATCH_SCHEMA = """doc_id long, text_hash long, item_id long, coverage double,
    tiles array<struct<start: long, end: long, item_word: long, words: long>>"""


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile: int = MIN_TILE,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id, text_hash, item_id, coverage, tiles`` for pairs with item coverage of at least ``min_coverage``.

    ``docs`` needs ``doc_id, text`` and ``benchmark`` needs ``item_id, text``; other columns are ignored. Each tile
    holds its code point span in the document, its starting word index in the item and its length in words. Texts
    that are null, empty or shorter than ``min_tile`` words never match. Duplicate rows count once, and null IDs are
    treated as regular values. If either input is empty, the result is empty.
    """
    if min_tile < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_tile must be positive, and min_coverage above 0 and at most 1"
        )
    items = materialize(_prepare_benchmark_items(benchmark, min_tile))
    excerpts = materialize(
        _extract_candidate_excerpts(docs, _build_bloom_filter(items), min_tile)
    )
    document_seeds = excerpts.select("document", F.explode("seeds").alias("seed"))
    prefix_seeds = _prefix_filter_seeds(items, document_seeds, min_tile, min_coverage)
    candidates = (
        document_seeds.join(prefix_seeds, "seed").select("document", "item").distinct()
    )
    pairs = candidates.join(items.drop("seeds"), "item").join(
        excerpts.drop("seeds"), "document"
    )
    compute_coverage = partial(_compute_pair_coverage, min_tile=min_tile)
    scored_pairs = map_batches(
        pairs.select("document.*", "item.item_id", "words", "excerpt"),
        compute_coverage,
        _MATCH_SCHEMA,
    )
    return scored_pairs.filter(F.col("coverage") >= min_coverage)


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile: int = MIN_TILE,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, coverage`` per row of ``docs``, with the best match's coverage or 0."""
    matches = find_benchmark_matches(docs, benchmark, min_tile, min_coverage)
    match_stats = materialize_lookup_table(
        matches.groupBy(_DOCUMENT).agg(
            F.count("*").alias("items"), F.max("coverage").alias("best")
        )
    )
    return docs.join(
        match_stats, document_join_condition(docs, match_stats), "left"
    ).select(
        docs["doc_id"],
        match_stats["items"].isNotNull().alias("contaminated"),
        F.coalesce(match_stats["items"], F.lit(0)).alias("n_items"),
        F.coalesce(match_stats["best"], F.lit(0.0)).alias("coverage"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile: int = MIN_TILE,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return the rows of ``docs`` that match no benchmark item, preserving all columns."""
    contaminated = materialize_lookup_table(
        find_benchmark_matches(docs, benchmark, min_tile, min_coverage).select(
            _DOCUMENT
        )
    )
    return docs.join(
        contaminated, document_join_condition(docs, contaminated), "left_anti"
    )


def _prepare_benchmark_items(benchmark: DataFrame, min_tile: int) -> DataFrame:
    """Tokenize the benchmark into ``item, words, seeds``, where seed ``i`` starts at word ``i``."""

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        words, _ = tokenize_normalized(batch["text"])
        starts, seeds = hash_ngrams(words, min_tile)
        return {name: batch[name] for name in _ITEM} | {
            "words": pa.ListArray.from_arrays(
                words.firsts, words.hashes.view(np.int64)
            ),
            "seeds": pa.ListArray.from_arrays(
                np.searchsorted(starts, words.firsts), seeds.view(np.int64)
            ),
        }

    texts = benchmark.select(
        "item_id", text_hash(benchmark).alias("item_hash"), "text"
    ).distinct()
    items = map_batches(
        texts,
        tokenize_batch,
        "item_id long, item_hash long, words array<long>, seeds array<long>",
        "text",
    )
    return items.select(F.struct(_ITEM).alias("item"), "words", "seeds")


def _get_bloom_positions(
    seeds: np.ndarray, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's Bloom filter slot and the mask of its three bits. ``num_slots`` must be a power of two."""
    bit1, bit2, bit3 = (1 << ((seeds >> shift) & 63) for shift in (0, 6, 12))
    return (seeds >> 18) & (num_slots - 1), bit1 | bit2 | bit3


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    seeds = items.select(F.explode("seeds").alias("seed"))
    num_slots = min(1 << seeds.count().bit_length() + 1, _MAX_FILTER_SLOTS)

    def compute_positions(batch: pa.RecordBatch) -> dict:
        return dict(
            zip(
                ("slot", "bits"),
                _get_bloom_positions(batch["seed"].to_numpy(), num_slots),
            )
        )

    slot_masks = (
        map_batches(seeds, compute_positions, "slot long, bits long")
        .groupBy("slot")
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_slots, np.int64)
    bloom_filter[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
    return bloom_filter


def _extract_candidate_excerpts(
    docs: DataFrame, bloom_filter: np.ndarray, min_tile: int
) -> DataFrame:
    """Return ``document, seeds, excerpt`` for each distinct document with at least one Bloom filter hit."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_excerpts(batch: pa.RecordBatch) -> dict:
        words, offsets = tokenize_normalized(batch["text"])
        starts, seeds = hash_ngrams(words, min_tile)
        slots, masks = _get_bloom_positions(
            seeds.view(np.int64), len(broadcast_filter.value)
        )
        is_hit = broadcast_filter.value[slots] & masks == masks
        starts = starts[is_hit]
        seeds = seeds[is_hit].view(np.int64)
        word_idx = np.unique(starts[:, None] + np.arange(min_tile))
        doc_idx = np.searchsorted(words.firsts, word_idx, "right") - 1
        fields = {
            "word": words.hashes[word_idx].view(np.int64),
            "place": word_idx - words.firsts[doc_idx],
            "start": words.starts[word_idx] - offsets[doc_idx],
            "end": words.ends[word_idx] - offsets[doc_idx],
        }
        entries = pa.record_batch(fields).to_struct_array()
        return {name: batch[name] for name in _DOCUMENT} | {
            "seeds": pa.ListArray.from_arrays(
                np.searchsorted(starts, words.firsts), seeds
            ),
            "excerpt": pa.ListArray.from_arrays(
                np.searchsorted(word_idx, words.firsts), entries
            ),
        }

    texts = docs.select("doc_id", text_hash(docs).alias("text_hash"), "text")
    excerpts = (
        map_batches(texts, extract_excerpts, _EXCERPT_SCHEMA, "text")
        .filter(F.size("seeds") > 0)
        .dropDuplicates(_DOCUMENT)
    )
    return excerpts.select(
        F.struct(_DOCUMENT).alias("document"),
        F.array_distinct("seeds").alias("seeds"),
        "excerpt",
    )


def _prefix_filter_seeds(
    items: DataFrame, document_seeds: DataFrame, min_tile: int, min_coverage: float
) -> DataFrame:
    """Apply prefix filtering, returning ``item, seed`` rows such that every match contains at least one of them.

    An item's most frequent seeds are dropped as long as they cannot reach ``min_coverage`` on their own. This keeps
    boilerplate shared by many items and documents from generating candidate pairs, with no false negatives.
    """
    item_seeds = items.select(
        "item",
        F.size("words").alias("size"),
        F.posexplode("seeds").alias("first", "seed"),
    )
    seed_freqs = item_seeds.join(
        document_seeds.groupBy("seed").count(), "seed"
    ).repartition("item")
    seed_words = seed_freqs.withColumn(
        "word", F.explode(F.sequence("first", F.col("first") + min_tile - 1))
    )
    freq_desc = F.desc("count")
    is_new = (
        F.row_number().over(Window.partitionBy("item", "word").orderBy(freq_desc)) == 1
    )
    # The window frame includes ties, so it counts the words covered by all seeds at least as frequent as this one.
    covered_count = F.count_if("is_new").over(
        Window.partitionBy("item").orderBy(freq_desc)
    )
    cumulative_coverage = seed_words.withColumn("is_new", is_new).withColumn(
        "reach", covered_count / F.col("size")
    )
    return (
        cumulative_coverage.filter(F.col("reach") >= min_coverage)
        .select("item", "seed")
        .distinct()
    )


def _compute_pair_coverage(batch: pa.RecordBatch, min_tile: int) -> dict:
    coverages, tilings = [], []
    for item_words, excerpt in zip(batch["words"], batch["excerpt"]):
        words, positions, starts, ends = (
            field.to_numpy() for field in excerpt.values.flatten()
        )
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        words, starts, ends = (
            np.insert(values.astype(object), gaps, None)
            for values in (words, starts, ends)
        )
        tiles = greedy_string_tiling(
            item_words.values.to_numpy().tolist(), words, min_tile
        )
        coverages.append(sum(tile.length for tile in tiles) / len(item_words))
        tilings.append(
            sorted(
                (starts[pos], ends[pos + length - 1], item_pos, length)
                for item_pos, pos, length in tiles
            )
        )
    return {name: batch[name] for name in (*_DOCUMENT, "item_id")} | {
        "coverage": coverages,
        "tiles": tilings,
    }
