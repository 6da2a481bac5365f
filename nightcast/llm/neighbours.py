"""Approximate nearest neighbours by inner product, over shards that each hold a robust-pruned graph.

A vector takes no part, as a query or as a candidate, if it is null, empty or zero, if a component is null or not
finite, or if its id is null. Shorter vectors count as filled up with zeros. Repeated rows count once, and columns
other than ``vec_id`` and ``embedding`` are ignored.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, LongType

from nightcast.llm.models.proximity_graph import (
    NO_NODE,
    GraphSettings,
    beam_search,
    build_graph,
)
from nightcast.llm.support.batches import ship_library
from nightcast.storage.scratch import materialize
from nightcast.storage.table import Table

NUM_NEIGHBOURS = 20
SEARCH_BEAM_WIDTH = 96
MAX_SHARD_SIZE = 100_000
QUERY_BLOCK_SIZE = 50_000

# There are as many shards as each has multiples of this size. So tasks multiply as the data grows, while the
# number of graphs that a query has to walk grows only with its square root.
_SHARD_SIZE_UNIT = 1500


@dataclass(frozen=True)
class GraphIndex:
    """``nodes`` has ``shard, node, vec_ids, embedding, edges``, one row per distinct vector."""

    nodes: DataFrame
    shards: int
    neighbours: int

    def save(self, table: Table) -> None:
        """Make this index the content of ``table``, where it outlasts the application."""
        table.replace(
            self.nodes.withColumns(
                {"shards": F.lit(self.shards), "neighbours": F.lit(self.neighbours)}
            )
        )

    @classmethod
    def load(cls, table: Table) -> "GraphIndex":
        """The index that was saved in ``table``."""
        stored = table.read()
        shards, neighbours = stored.select("shards", "neighbours").first() or (
            1,
            NUM_NEIGHBOURS,
        )
        return cls(stored.drop("shards", "neighbours"), shards, neighbours)

    def search(
        self,
        queries: DataFrame,
        width: int = SEARCH_BEAM_WIDTH,
        block_size: int = QUERY_BLOCK_SIZE,
    ) -> DataFrame:
        """``query_id, rank, vec_id, score``: the nearest found for each query but its own id, ties to smaller ids.

        A task walks one shard with one block of queries, keeping a beam of ``width`` nodes for each. Scores are exact
        inner products in double precision. Different queries under one id share one list. An empty index, or no
        query, gives no rows.
        """
        queries = _filter_valid_vectors(queries).distinct()
        wanted = self.neighbours + 1
        blocks = math.ceil(queries.count() / block_size) or 1
        every_shard, every_block = (
            F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (self.shards, blocks)
        )
        asking = queries.select(
            "*",
            every_shard.alias("shard"),
            F.pmod(F.hash("vec_id"), blocks).alias("block"),
        )

        def by_task(rows: DataFrame) -> GroupedData:
            numbered = rows.withColumn("task", F.col("shard") * blocks + F.col("block"))
            return numbered.repartitionById(self.shards * blocks, "task").groupBy(
                "task"
            )

        def walk(nodes: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(nodes, block, wanted, max(width, wanted))

        ship_library(queries.sparkSession)
        tasks = by_task(self.nodes.withColumn("block", every_block)).cogroup(
            by_task(asking)
        )
        found = tasks.applyInArrow(
            walk, "query_id long, vec_ids array<long>, score double"
        )
        others = found.select(
            "query_id", F.explode("vec_ids").alias("vec_id"), "score"
        ).where("vec_id != query_id")
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return others.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            F.col("rank") <= self.neighbours
        )


def build_index(
    vectors: DataFrame,
    neighbours: int = NUM_NEIGHBOURS,
    max_shard_size: int = MAX_SHARD_SIZE,
    settings: GraphSettings = GraphSettings(),
) -> GraphIndex:
    """Index all ``vectors`` for searches of ``neighbours`` results, in random shards of about equal size.

    Equal vectors become one node. It keeps their smallest ids, as many as can ever be in a result, so a vector with
    very many copies makes neither a large group nor a clump in the graph.
    """
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    leading = (
        _filter_valid_vectors(vectors)
        .distinct()
        .withColumn("place", place)
        .where(F.col("place") <= neighbours + 1)
    )
    distinct = leading.groupBy("embedding").agg(
        F.sort_array(F.collect_list("vec_id")).alias("vec_ids")
    )
    count = vectors.count()
    shards = math.ceil(
        max(math.sqrt(count / _SHARD_SIZE_UNIT), count / max_shard_size, 1)
    )
    dealt = distinct.withColumns(
        {"shard": F.pmod(F.hash("vec_ids"), shards), "draw": F.xxhash64("embedding")}
    )
    schema = (
        dealt.drop("draw")
        .schema.toNullable()
        .add("node", LongType())
        .add("edges", ArrayType(IntegerType()))
    )
    arrow_schema = to_arrow_schema(schema)

    def connect(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw").drop_columns("draw")
        edges = build_graph(*_to_matrices(shard["embedding"]), settings)
        return pa.table(
            [*shard.columns, np.arange(len(edges)), _to_list_array(edges)],
            schema=arrow_schema,
        )

    ship_library(vectors.sparkSession)
    nodes = (
        dealt.repartitionById(shards, "shard")
        .groupBy("shard")
        .applyInArrow(connect, schema)
    )
    return GraphIndex(materialize(nodes), shards, neighbours)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    nonzero = F.exists("embedding", lambda component: component != 0)
    named = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding"
    ).where("vec_id IS NOT NULL")
    return named.where(finite & nonzero)


def _search_shard(
    nodes: pa.Table, queries: pa.Table, wanted: int, width: int
) -> pa.Table:
    if not len(nodes) or not len(queries):
        return pa.table({})
    nodes = nodes.sort_by("node")
    vectors, targets = _to_matrices(nodes["embedding"], queries["embedding"])
    edges = nodes["edges"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    beams = beam_search(vectors, edges, targets, width)
    scores = np.column_stack(
        [(vectors[column] * targets).sum(axis=1) for column in beams.T]
    )

    vec_ids = nodes["vec_ids"].combine_chunks()
    smallest_ids = vec_ids.values.to_numpy()[vec_ids.offsets.to_numpy()[:-1]]
    best = np.lexsort((smallest_ids[beams], -scores, beams == NO_NODE))[:, :wanted]
    beams, scores = np.take_along_axis(beams, best, axis=1), np.take_along_axis(
        scores, best, axis=1
    )
    found = beams != NO_NODE
    query_ids = queries["vec_id"].take(np.nonzero(found)[0])
    return pa.table(
        {
            "query_id": query_ids,
            "vec_ids": vec_ids.take(beams[found]),
            "score": scores[found],
        }
    )


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Columns of vectors as double matrices of one width."""
    lists = [column.combine_chunks() for column in columns]
    lengths = [vectors.value_lengths().to_numpy() for vectors in lists]
    places = np.arange(max(map(np.max, lengths)))
    matrices = [np.zeros((len(vectors), len(places))) for vectors in lists]
    for matrix, vectors, sizes in zip(matrices, lists, lengths):
        matrix[places < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrices


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
