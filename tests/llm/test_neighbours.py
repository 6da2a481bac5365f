"""Check graph-based approximate nearest neighbour search against brute-force search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from nightcast.llm import queries
from nightcast.llm.models.proximity_graph import (
    NO_NODE,
    GraphSettings,
    beam_search,
    build_graph,
    robust_prune,
)
from nightcast.llm.neighbours import build_index
from tests.comparing import collect_sorted
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def exact_neighbours(
    vectors: dict[int, list[float]], query_id: int, k: int = 20
) -> list[int]:
    scored = sorted(
        (-np.dot(vector, vectors[query_id]), vec_id)
        for vec_id, vector in vectors.items()
    )
    return [vec_id for _, vec_id in scored if vec_id != query_id][:k]


def test_nearest_neighbours_query_recall_and_scores(spark, data_root):
    table = pq.read_table(data_root / "sf0.1/embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], map(np.array, table["embedding"])))
    results = collect_sorted(
        queries.nearest_neighbours(spark, str(data_root / "sf0.1"))
    )
    query_ids = [vec_id for vec_id in sorted(vectors) if vec_id % 20 == 0]
    exact_pairs = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in exact_neighbours(vectors, query_id)
    }
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 21)
    ]
    assert len(
        exact_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in results}
    ) >= 0.98 * len(exact_pairs)
    assert [row[3] for row in results] == pytest.approx(
        [vectors[row[0]] @ vectors[row[2]] for row in results], abs=1e-12
    )


@pytest.mark.parametrize("shape", ["sphere", "unequal lengths", "tight clusters"])
def test_single_graph_recall(shape):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 32))
    if shape == "unequal lengths":
        vectors *= rng.lognormal(0, 0.7, (3000, 1))
    if shape == "tight clusters":
        vectors = (
            rng.standard_normal((30, 32))[rng.integers(30, size=3000)] + 0.05 * vectors
        )
    approximate = beam_search(
        vectors, build_graph(vectors, GraphSettings()), vectors[:100], 64
    )[:, :20]
    exact = np.argsort(-vectors[:100] @ vectors.T, axis=1)[:, :20]
    assert (
        np.mean(
            [
                len(set(approximate_ids) & set(exact_ids))
                for approximate_ids, exact_ids in zip(approximate, exact)
            ]
        )
        >= 19
    )


def test_full_width_beam_reaches_every_node():
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((700, 8)) * rng.lognormal(0, 2, (700, 1))
    edges = build_graph(vectors, GraphSettings(degree=4, build_width=10))
    assert sorted(beam_search(vectors, edges, vectors[:1], 700)[0]) == list(range(700))


@pytest.mark.parametrize(("alpha", "kept"), [(1.0, [1, 3]), (3.0, [1, 3, 2])])
def test_robust_prune_prefers_diverse_directions(alpha, kept):
    angles = np.array([0.0, 0.1, 0.2, -0.3])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    edges = robust_prune(
        points,
        np.array([0]),
        np.array([[3, 2, 1, 1, 0, NO_NODE]]),
        GraphSettings(4, 4, alpha),
    )
    assert edges[edges != NO_NODE].tolist() == kept


def test_duplicate_vectors_break_ties_by_id_across_shards_and_query_blocks(make):
    rng = np.random.default_rng(3)
    vectors = {
        vec_id: rng.integers(1, 4, 3).astype(float).tolist() for vec_id in range(240)
    }
    vectors |= {vec_id: [3.0, 3.0, 3.0] for vec_id in range(0, 240, 3)}
    vectors_df = make.frame(VECTORS_SCHEMA, *vectors.items())
    results = build_index(vectors_df, max_shard_size=80).search(
        vectors_df.filter("vec_id % 20 = 0"), block_size=5
    )
    assert collect_sorted(results, "query_id", "rank", "vec_id") == [
        (query_id, rank, vec_id)
        for query_id in range(0, 240, 20)
        for rank, vec_id in enumerate(exact_neighbours(vectors, query_id), start=1)
    ]


def test_ignores_invalid_vectors(make):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [(0, [1.0, 2.0]), (1, [3.0]), (1, [3.0]), (2, [-1.0, 0.0, 5.0])]
    vectors_df = make.frame(
        VECTORS_SCHEMA, *valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])
    )
    vectors_df = with_conflicting_columns(
        vectors_df, "shard", "rank", "score", "place", "task"
    )
    assert collect_sorted(
        build_index(vectors_df).search(vectors_df.filter("vec_id != 2"))
    ) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, -1.0),
        (1, 1, 0, 3.0),
        (1, 2, 2, -3.0),
    ]


def test_empty_index_or_queries_return_no_rows(make):
    empty_df = make.frame(VECTORS_SCHEMA)
    single_row_df = make.frame(VECTORS_SCHEMA, (0, [1.0]))
    assert (
        collect_sorted(build_index(empty_df).search(single_row_df))
        == collect_sorted(build_index(single_row_df).search(empty_df))
        == []
    )
