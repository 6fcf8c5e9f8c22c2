"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``root``.

    ``links`` has the columns ``a`` and ``b``, in any order and with repeats.
    Nodes that are their own root, and those without links, have no row.

    Every round hangs the larger neighbours of each node on the smallest
    one, then the smaller neighbours, until each component is a star round
    its smallest node.  Rounds grow with the logarithm of the longest chain.
    The minima are aggregates with partial results and their joins can be
    split by adaptive execution, so no task has to hold a large component.
    """
    larger = F.greatest("a", "b").alias("a")
    edges = stored(links.where("a <> b").select(larger, F.least("a", "b").alias("b")).distinct(), "components")
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        hung = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        nearest = hung.groupBy("a").agg(F.min("b").alias("least"))
        moved = hung.join(nearest, "a").select(
            F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b")
        )
        edges = stored(moved.unionByName(nearest.select("a", F.col("least").alias("b"))).distinct(), "components")
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a sum over them that tells two sets of edges apart."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
