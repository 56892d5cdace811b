"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import Workspace


def connected_components(work: Workspace, links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node that it can reach.

    ``links`` has long columns ``a`` and ``b``. Returns ``id, component`` for
    every node that isn't the smallest of its own component; nulls, repeated
    links and links of a node to itself count for nothing.

    This is union-find by alternating star operations: each round hangs every
    node's larger neighbours, then its smaller ones, below its smallest
    neighbour. The number of links never grows, the number of rounds grows with
    the logarithm of the longest path, and no step gathers a node's neighbours
    in one place: minima are partial aggregates, and joins can split hot nodes.
    """
    edges = work.keep(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    while not _is_star_forest(edges):
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        outer = work.keep(both.where("v > u").join(lowest, "u")
                          .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "outer")
        lowest = outer.groupBy("u").agg(F.min("v").alias("m"))
        inner = (outer.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lowest.select("u", F.col("m").alias("v"))))
        edges = work.keep(inner.distinct(), "edges")
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))


def _is_star_forest(edges: DataFrame) -> bool:
    """True if every node hangs below one root at most, and no root below another."""
    roles = edges.select(F.col("u").alias("n"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(
        edges.select("v", F.lit(0), F.lit(1)))
    return (roles.groupBy("n").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
            .where("below > 1 or (below = 1 and above = 1)").isEmpty())
