"""Tests that greedy string tiling matches a naive reference and that the prefilter and seed join miss no matches."""

import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightcast.llm import decontamination, queries
from nightcast.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
    drop_contaminated,
)
from nightcast.llm.text.tiling import greedy_string_tiling
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_greedy_tiling(pattern: list, text: list, min_length: int) -> list[tuple]:
    pattern = [*pattern, None]
    text = [*text, None]
    tiles = []
    while True:
        best = (0, 0, 0)
        for pattern_start in range(len(pattern)):
            for text_start in range(len(text)):
                length = 0
                while (
                    pattern[pattern_start + length] is not None
                    and pattern[pattern_start + length] == text[text_start + length]
                ):
                    length += 1
                best = (pattern_start, text_start, length) if length > best[2] else best
        pattern_start, text_start, length = best
        if length < min_length:
            return tiles
        pattern[pattern_start : pattern_start + length] = text[
            text_start : text_start + length
        ] = [None] * length
        tiles.append(best)


@settings(deadline=None, max_examples=300)
@given(
    pattern=st.lists(st.integers(-1, 1), max_size=40),
    text=st.lists(st.sampled_from([-1, 0, 0, 1, 1, None]), max_size=50),
    min_length=st.integers(1, 5),
)
def test_running_karp_rabin_matches_reference_tiling(pattern, text, min_length):
    assert greedy_string_tiling(pattern, text, min_length) == reference_greedy_tiling(
        pattern, text, min_length
    )


@pytest.mark.parametrize(
    "filter_slots", [1 << 22, 1], ids=["roomy filter", "full filter"]
)
def test_matches_equal_brute_force_on_small_vocabulary(make, monkeypatch, filter_slots):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_SLOTS", filter_slots)
    rng = random.Random(8)
    items, docs = (
        [rng.choices("abcde", k=rng.randint(2, max_words)) for _ in range(30)]
        for max_words in (20, 60)
    )
    coverages = {
        (doc_id, item_id): sum(
            tile[2] for tile in reference_greedy_tiling(item, doc, 3)
        )
        / len(item)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
    }
    dfs = (
        make.frame(schema, *enumerate(map(" ".join, texts)))
        for schema, texts in ((DOCS_SCHEMA, docs), (ITEMS_SCHEMA, items))
    )
    actual = collect_sorted(
        find_benchmark_matches(*dfs, min_tile=3), "doc_id", "item_id", "coverage"
    )
    assert (
        actual
        == [
            (*pair, coverage) for pair, coverage in coverages.items() if coverage >= 0.5
        ]
        and len(actual) > 50
    )


def test_contamination_query_flags_only_documents_containing_benchmark_items(
    spark, medium_data
):
    def read_normalized_texts(table_name: str) -> dict[int, str]:
        ids, texts = (
            column.to_pylist()
            for column in pq.read_table(f"{medium_data}/{table_name}.parquet").columns[
                :2
            ]
        )
        return {
            key: f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "
            for key, text in zip(ids, texts)
        }

    items = read_normalized_texts("benchmark").values()
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in read_normalized_texts("documents").items()
    ]
    assert collect_sorted(
        queries.benchmark_contamination(spark, medium_data), "doc_id", "contaminated"
    ) == sorted(expected)


def test_locates_reordered_and_reformatted_passages(make):
    first, second, third = (prose(seed, 10) for seed in (1, 2, 3))
    reordered_text = f"😀 {third.upper()}! {prose(4, 30)} {first.replace(' ', ', ')}."
    docs = make.frame(
        DOCS_SCHEMA,
        (1, reordered_text),
        (2, f"{prose(5, 30)} {second}"),
        (3, "他说：天地玄黄，宇宙洪荒。"),
    )
    items = make.frame(
        ITEMS_SCHEMA, (7, f"{first} {second} {third}"), (8, "宇宙洪荒天地玄黄")
    )
    latin_match, cjk_match = collect_sorted(
        find_benchmark_matches(docs, items), "doc_id", "item_id", "coverage", "tiles"
    )
    assert latin_match[:3] == (1, 7, 2 / 3) and cjk_match[:3] == (3, 8, 1.0)
    tiles = [
        (reordered_text[tile["start"] : tile["end"]], tile["item_word"])
        for tile in latin_match[3]
    ]
    assert tiles == [(third.upper(), 20), (first.replace(" ", ", "), 0)]


def test_handles_edge_case_rows(make):
    rows = make_edge_case_documents()
    leaked_text = prose(9, 20)
    doc_suffix = " ".join(rows[3][1].split()[-30:])
    docs = make.frame(
        DOCS_SCHEMA,
        *rows,
        (None, leaked_text),
        (1, leaked_text),
        (1, leaked_text),
        (1, "same id"),
    )
    docs = with_conflicting_columns(docs, "text_hash", "items", "best", "seeds")
    items = make.frame(
        ITEMS_SCHEMA,
        (1, None),
        (2, ""),
        (3, "once more"),
        (4, doc_suffix),
        (None, leaked_text),
        (None, leaked_text),
        (5, leaked_text),
    )
    flagged = collect_sorted(
        build_contamination_report(docs, items).filter("contaminated"),
        "doc_id",
        "n_items",
    )
    assert flagged == [(1, 2), (1, 2), (9003, 1), (None, 2)]
    clean_docs = drop_contaminated(
        docs, with_conflicting_columns(items, "item_hash", "words")
    )
    assert clean_docs.columns == docs.columns and collect_sorted(
        clean_docs, "doc_id", "text"
    ) == [(1, "same id"), *rows[:3], *rows[4:]]


def test_handles_empty_input(make):
    assert collect_sorted(
        build_contamination_report(
            make.frame(DOCS_SCHEMA, (1, "a b c d")), make.frame(ITEMS_SCHEMA)
        )
    ) == [(1, False, 0, 0.0)]
    assert (
        collect_sorted(
            drop_contaminated(
                make.frame(DOCS_SCHEMA), make.frame(ITEMS_SCHEMA, (1, "a b c d"))
            )
        )
        == []
    )
