"""Tests that token IDs match the tokenizer's, dominance reduction stays optimal, and each chunk is packed exactly once."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nightcast.llm import queries
from nightcast.llm.models.bin_packing import (
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from nightcast.llm.packing import (
    TOKENIZER_FILE,
    assemble_sequences,
    pack_chunks,
    tokenize_and_chunk,
)
from nightcast.llm.text.token_ids import TokenEncoder
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    *"\xa0\u2003\u3000",
    "'s",
    "'",
    "a",
    "Bé",
    "字",
    "😀",
    "7",
    "!",
    "<|endoftext|>",
]
FRAGMENTS += [*"Àíàÿ×÷.,)", " the"]


@cache
def tokenizers(name: str = TOKENIZER_FILE) -> tuple[Tokenizer, TokenEncoder]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    return Tokenizer.from_str(tokenizer_json), TokenEncoder(tokenizer_json)


def reference_chunks(text: str | None, capacity: int) -> list[bytes]:
    ids = np.array(
        [*tokenizers()[0].encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )
    return [
        ids[max(end - capacity, 0) : end].tobytes()
        for end in range(len(ids), 0, -capacity)
    ][::-1]


def expand_bin_patterns(patterns: list) -> list[list[int]]:
    return [
        list(Counter(dict(size_counts)).elements())
        for size_counts, n_bins in patterns
        for _ in range(n_bins)
    ]


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    packings = {()}
    for size in sizes:
        placements = (
            (loads, index, load)
            for loads in packings
            for index, load in enumerate((*loads, 0))
        )
        candidates = (
            (*loads[:index], load + size, *loads[index + 1 :])
            for loads, index, load in placements
        )
        packings = {
            tuple(sorted(loads)) for loads in candidates if max(loads) <= capacity
        }
    return min(map(len, packings))


def assert_contiguous(placements: list[tuple], capacity: int) -> int:
    """Assert that ``(sequence_id, offset, length)`` placements are contiguous and within capacity; return the sequence count."""
    next_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == next_offsets[sequence_id] <= capacity - length
        next_offsets[sequence_id] += length
    return len(next_offsets)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    tokenizer, encoder = tokenizers(name)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]
    ] == expected


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(3, 24), max_size=9))
def test_dominance_reduction_preserves_optimality(sizes):
    fixed_bins, remainder = reduce_by_dominance(Counter(sizes), 30)
    assert sum(map(Counter, expand_bin_patterns(fixed_bins)), remainder) == Counter(
        sizes
    )
    assert all(sum(item_sizes) <= 30 for item_sizes in expand_bin_patterns(fixed_bins))
    assert len(expand_bin_patterns(fixed_bins)) + optimal_bin_count(
        list(remainder.elements()), 30
    ) == optimal_bin_count(sizes, 30)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max((load for load in loads if load + size <= 20), default=0)
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + size)
    assert sorted(
        map(sum, expand_bin_patterns(best_fit_decreasing(Counter(sizes), 20)))
    ) == sorted(loads)


def test_dominance_reduction_fixes_singles_pairs_and_triples():
    fixed_bins, remainder = reduce_by_dominance(
        {100: 1, 70: 2, 30: 2, 40: 1, 28: 2}, 100
    )
    assert (
        expand_bin_patterns(fixed_bins) == [[100], [70, 30], [70, 30], [40, 28, 28]]
        and not remainder
    )


def test_bin_planning_scales_independently_of_item_count():
    histogram = {size: 10**12 // size for size in range(1, 2049)}
    patterns = plan_bins(histogram, 2048)
    assert sum(len(size_counts) for size_counts, _ in patterns) < 100_000
    assert (
        sum(n_bins for _, n_bins in patterns)
        <= 1.0001 * sum(size * count for size, count in histogram.items()) / 2048
    )


def test_packed_chunks_query_matches_reference_and_packs_densely(spark, medium_data):
    table = pq.read_table(f"{medium_data}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            chunk_index,
            sum(map(len, chunks[:chunk_index])) // 4,
            len(ids) // 4,
            zlib.crc32(ids),
        )
        for doc_id, chunks in zip(
            table["doc_id"], (reference_chunks(text, 2048) for text in table["text"])
        )
        for chunk_index, ids in enumerate(chunks)
    ]
    actual = collect_sorted(queries.packed_chunks(spark, medium_data))
    assert [row[:5] for row in actual] == sorted(expected)
    assert (
        assert_contiguous([(*row[5:], row[3]) for row in actual], 2048)
        <= 1.01 * sum(row[3] for row in actual) / 2048
    )


def test_edge_case_rows_round_trip_through_assembled_sequences(make):
    rows = [*make_edge_case_documents(), (1, " a" * 63), (2, " a" * 64)]
    docs = with_conflicting_columns(
        make.frame(DOCS_SCHEMA, *rows).repartition(3), "length", "ids"
    )
    packed = pack_chunks(
        with_conflicting_columns(
            tokenize_and_chunk(docs, capacity=64), "offset", "lane", "rank", "row"
        ),
        64,
    )
    assert_contiguous(collect_sorted(packed, "sequence_id", "offset", "length"), 64)
    restored = Counter(
        (doc_id, ids[4 * start : 4 * end])
        for _, ids, offsets, doc_ids in collect_sorted(assemble_sequences(packed))
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 64])
    )
    assert restored == Counter(
        (doc_id, ids) for doc_id, text in rows for ids in reference_chunks(text, 64)
    )


def test_handles_empty_input_and_rejects_invalid_lengths(make):
    assert (
        collect_sorted(pack_chunks(tokenize_and_chunk(make.frame(DOCS_SCHEMA)))) == []
    )
    for length in (None, 0, 11):
        with pytest.raises(ValueError, match="between 1 and 10"):
            pack_chunks(make.frame("length long", (length,)), 10)
