"""Connected components of links between rows, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .saved import saved


def _towards_least(pairs: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Per node ``u`` its least neighbour or itself, and ``pairs`` with that node as ``least``.

    The least neighbours are written first: their measured size lets the join be
    broadcast, or a node with very many links be split over tasks.
    """
    low = saved(pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least")), name)
    return low, pairs.join(low, "u")


def components(links: DataFrame, a: str, b: str, name: str = "components") -> DataFrame:
    """Return ``node, component`` for every node that has a link to another node.

    ``component`` is the least node reachable over ``links``. Nodes are whole numbers.
    Repeated links, links in both directions and links of a node to itself are allowed;
    links with a null end are left out. An empty table of links gives an empty result.
    Each round hangs every node on the least node it can see and takes a number of
    rounds that grows with the logarithm of the longest chain.
    """
    edges = saved(links.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), name)
    while True:
        roles = (edges.select(F.col("u").alias("node"), F.lit(1).alias("up"))
                 .union(edges.select("v", F.lit(0)).distinct())
                 .groupBy("node").agg(F.count("*").alias("n")))
        if roles.where("n > 1").isEmpty():
            break  # every node has one link, to a root: all trees are stars
        both = edges.union(edges.select("v", "u"))
        _, seen = _towards_least(both, name)
        large = saved(seen.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
                      .distinct(), name)
        low, seen = _towards_least(large, name)
        edges = saved(seen.where("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
                      .union(low).distinct(), name)
    return (edges.toDF("node", "component")
            .union(edges.select("v", "v").distinct()))
