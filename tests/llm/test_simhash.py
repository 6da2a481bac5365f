"""SimHash tests: fingerprints match a reference implementation, and blocking matches an all-pairs comparison."""

import random
import re

import pyarrow.parquet as pq
import pytest
import xxhash

from nightcast.llm import queries
from nightcast.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_spanning_edges,
)
from nightcast.llm.support.components import connected_components
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

ALL_BITS = 2**64 - 1


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    roots = {}
    for root in sorted(fingerprints):
        stack = [] if root in roots else [root]
        while stack:
            bits = fingerprints[stack.pop()]
            distances = {
                key: ((bits ^ other) & ALL_BITS).bit_count()
                for key, other in fingerprints.items()
            }
            neighbors = [
                key for key, distance in distances.items() if distance <= max_distance
            ]
            stack += [key for key in neighbors if key not in roots]
            roots |= dict.fromkeys(neighbors, root)
    return roots


def test_simhash_groups_match_brute_force(spark, medium_data):
    table = pq.read_table(f"{medium_data}/documents.parquet").to_pydict()
    fingerprints = dict(zip(table["doc_id"], map(plain_fingerprint, table["text"])))
    roots = reference_connected_components(fingerprints)
    expected = [
        (doc_id, f"{bits:016x}", roots[doc_id]) for doc_id, bits in fingerprints.items()
    ]
    assert collect_sorted(queries.simhash_groups(spark, medium_data)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(4, 2048), (4, 40), (2, 8), (0, 1)]
)
def test_spanning_edges_preserve_components_with_skewed_buckets_and_chains(
    make, configure, max_distance, bucket_size
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    rng = random.Random(4)

    def flip_random_bits(bits: int, count: int) -> int:
        return bits ^ sum(1 << position for position in rng.sample(range(64), count))

    center = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(60):
        chain.append(flip_random_bits(chain[-1], rng.choice([2, 4, 4, 4, 5])))
    values = {
        bits - 2**63
        for bits in [
            *chain,
            *(flip_random_bits(center, rng.randint(0, 6)) for _ in range(400)),
        ]
    }
    edges_df = find_spanning_edges(
        make.frame("fingerprint long", *zip(values)), max_distance, bucket_size
    )
    expected = reference_connected_components(
        {value: value for value in values}, max_distance
    )
    assert dict(collect_sorted(connected_components(edges_df))) == {
        node: root for node, root in expected.items() if node != root
    }


def test_group_near_duplicates_handles_edge_cases(make):
    rows = [
        *make_edge_case_documents(),
        (1, "ONCE\x0bMore"),
        (2, "a b c d e"),
        (3, "É\x1cé\x85"),
    ]
    docs_df = with_conflicting_columns(
        make.frame(DOCS_SCHEMA, *rows),
        "fingerprint",
        "root",
        "component_id",
        "text_hash",
    )
    actual = collect_sorted(
        group_near_duplicates(docs_df), "doc_id", "fingerprint", "component_id"
    )
    assert {doc_id: bits & ALL_BITS for doc_id, bits, _ in actual} == {
        n: plain_fingerprint(text) for n, text in rows
    }
    assert [row[2] for row in actual] == [
        1,
        2,
        3,
        9000,
        9000,
        9000,
        9003,
        9004,
        1,
        1,
        None,
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(make):
    long_text = prose(1, 3000)
    short_text = prose(2, 50)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (None, long_text),
        (7, short_text),
        (7, short_text),
        (7, "same id"),
        (8, None),
        (9, ""),
    ]
    docs_df = with_conflicting_columns(
        make.frame(DOCS_SCHEMA, *rows, (None, "alone")), "stays", "count", "text_hash"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (3, f"{long_text} more"),
        (7, short_text),
        (7, "same id"),
        (8, None),
        (None, "alone"),
    ]
    assert collect_sorted(deduplicated_df, "doc_id", "text") == expected


def test_empty_input_returns_no_rows(make):
    assert (
        collect_sorted(group_near_duplicates(make.frame(DOCS_SCHEMA)))
        == collect_sorted(drop_near_duplicates(make.frame(DOCS_SCHEMA)))
        == []
    )
