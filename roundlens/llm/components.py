"""Connected components of a large graph, as joins and sums over its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlens.llm.tables import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_lowest(nodes: DataFrame, upward: bool) -> DataFrame:
    """Link every node's neighbours, above it or else below it, to the lowest of them all."""
    lowest = nodes.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    if upward:
        return nodes.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    below = nodes.where("b < a")
    lowest = below.groupBy("a").agg(F.min("b").alias("low"))
    moved = below.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", F.col("low").alias("b")))


def _all_stars(links: DataFrame) -> bool:
    """Whether every node hangs on one lower node that hangs on none itself."""
    ends = links.select("a", F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
    nodes = ends.groupBy("a").agg(F.sum("up").alias("up"), F.min("up").alias("low"))
    return nodes.where("up > 1 or (up = 1 and low = 0)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``class_id``, the lowest id of its component, for every linked node but the lowest.

    ``links`` has the columns ``a`` and ``b``. Each round first hangs the higher neighbours of every
    node on its lowest one, then the lower neighbours. Links never get more, and long chains shrink
    fast. In the end each component is a star around its lowest node.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    state = stored(links.where("a <> b").select(high, low).distinct(), "components")
    while not _all_stars(state):
        upward = stored(_to_lowest(_both_ways(state), upward=True).where("a <> b").distinct(), "components")
        state = stored(_to_lowest(upward, upward=False).where("a <> b").distinct(), "components")
    return state.select(F.col("a").alias("id"), F.col("b").alias("class_id"))
