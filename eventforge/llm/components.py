"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _linked_to_least(edges: DataFrame, up: bool) -> DataFrame:
    """Link each node's neighbours to the least node among them and itself.

    ``up`` moves the larger neighbours only, else the smaller ones and the node.
    """
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if up else edges
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = both.join(least, "a")
    if up:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``a``, ``b``, both long).

    ``root`` is the least node reachable.  Each round links neighbours to
    their least node, first the larger ones, then the smaller ones, until
    only stars are left; the number of rounds grows with the logarithm of the
    longest path.  No group is gathered anywhere: a node with very many links
    only takes part in aggregates and joins.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    state = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(now.select(F.col("b"), F.col("b")).distinct())
        state = tuple(found)
        now = stored(_linked_to_least(_linked_to_least(now, up=True), up=False), "components")
