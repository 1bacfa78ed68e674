"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menuflow.session import checkpoint_root


def _hang_larger_neighbours(edges: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on its smallest neighbour, or on itself if it is smaller."""
    both = edges.union(edges.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    smallest = both.groupBy("node").agg(F.least(F.min("parent"), F.col("node")).alias("root"))
    larger = both.where("parent > node").join(smallest, "node")
    return larger.select(F.col("parent").alias("node"), F.col("root").alias("parent"))


def _hang_smaller_neighbours(edges: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("parent").alias("root"))
    moved = edges.join(smallest, "node").where("parent > root").select(F.col("parent").alias("node"), "root")
    return moved.union(smallest).toDF("node", "parent").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, parent): every node that has an edge, with the smallest node it can reach.

    ``edges`` holds two columns of comparable node ids; direction, repeats, self-loops and
    nulls do not matter. The smallest node of a component has no row of its own. Stars grow
    around small nodes until nothing moves, in about log(nodes) steps; each step is
    checkpointed to the shared folder, so a lost executor costs one step. All joins are on
    node ids and can be split when a node has very many edges.
    """
    checkpoint_root(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns)
    stars = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
    stars = stars.where("node > parent").distinct().checkpoint()
    state = None
    while True:
        digest = F.sum(F.xxhash64("node", "parent").cast("decimal(20,0)"))
        before, state = state, stars.agg(F.count("*"), digest).first()
        if state == before or state[0] == 0:
            return stars
        stars = _hang_smaller_neighbours(_hang_larger_neighbours(stars)).checkpoint()
