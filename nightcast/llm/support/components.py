"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcast.operators.joins import join_dimension
from nightcast.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node in ``edges``. A component's root is its smallest node.

    ``edges`` has columns ``node`` and ``parent``, with ``parent < node``. Neighbourhoods are only aggregated to their
    minimum, map-side, so the edges of a high-degree node are never collected in one task. Each iteration is
    materialized to shared storage, and the number of iterations is logarithmic in the length of the longest path.
    """
    edges = materialize(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("is_child").alias("parents"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("parents") > 0) & (F.col("links") > 1)).count() == 0


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return join_dimension(edges, grandparents, ["parent"]).select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's smallest parent."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined_df = join_dimension(edges, _get_min_parents(edges), ["node"])
    return joined_df.select(
        child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()
