"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import materialize


def _least_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node that has a link with the least node it can reach.

    ``links`` has columns ``a`` and ``b`` of one sortable type; direction,
    repeats, nulls and links of a node to itself don't matter. Returns node,
    component.

    Links are rewired until each component is a star around its least node.
    A step joins every node's neighbours to the least of them: once those
    that sort after the node, once those before it. Each step at most keeps
    the number of links, whatever a node's number of neighbours, and the
    number of steps grows with the logarithm of a component's size. Each
    pair of steps ends in a checkpoint.
    """
    a, b = F.col("a"), F.col("b")
    links = materialize(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    size = None
    while True:
        both = links.unionByName(links.select(b.alias("a"), a.alias("b")))
        # Larger neighbours move to the least one among a node and its neighbours.
        least = _least_neighbours(both).select("a", F.least("a", "least").alias("least"))
        large = (both.where(b > a).join(least, "a").select(b.alias("a"), F.col("least").alias("b")).distinct())
        # Then the node and its smaller neighbours do.
        least = _least_neighbours(large)
        small = (large.join(least, "a").select(b.alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b")))
                 .where(a != b).distinct())
        links = materialize(small)
        # In a star no link's end is the start of another, and the stars no longer change.
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == size:
            break
        size = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
