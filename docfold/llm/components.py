"""Connected components of a graph held as an edge table.

The edges are rewritten until every node hangs directly on the smallest node
of its component.  One step links the larger neighbours of a node to its
smallest neighbour, the next does the same with the smaller ones (the star
contraction of Kiveris et al., 2014).  The number of steps grows with the
logarithm of the longest path, and no node's neighbours are ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch


def hang_on_smallest(edges: DataFrame, only: str) -> DataFrame:
    """Link the ``only`` (``larger`` or ``smaller``) neighbours of each node ``u`` to its smallest neighbour or itself."""
    near = edges.union(edges.select("v", "u")) if only == "larger" else edges
    least = near.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("root"))
    # Keys wrapped in a struct make both sides shuffle, so the rows of a hub can be split between tasks.
    left, right = near.select(F.struct("u").alias("key"), "u", "v"), least.select(F.struct("u").alias("key"), "root")
    linked = left.join(right, "key")
    if only == "larger":
        return linked.where("v > u").select(F.col("v").alias("u"), F.col("root").alias("v"))
    return linked.select(F.col("v").alias("u"), F.col("root").alias("v")).union(least.select("u", "root"))


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """The component of every node of ``edges``, which has two columns of one sortable type.

    Returns ``node`` and ``root``, the smallest node of its component; the root
    itself has no row.  Edges with a null end and edges from a node to itself
    are ignored, so such nodes, and those of an empty table, have no row either.
    """
    a, b = edges.columns
    edges = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    state = None
    while True:
        edges = scratch.store(edges.where("u > v").distinct())
        # Edges that no step changes are stars: every node has one edge, to its root.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
        edges = hang_on_smallest(hang_on_smallest(edges, "larger").where("u > v").distinct(), "smaller")
