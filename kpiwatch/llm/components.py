"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a``, ``b``, both bigint).

    ``component`` is the smallest node that links reach.  Each round hangs a
    node's larger neighbours, then its smaller ones, on the smallest of them
    all, until every component is a star around its smallest node.  There are
    never more rows than links.

    Each round is written to files, whose size is known.  Spark estimates the
    size of a checkpoint by multiplying those of the joined tables, and after
    some rounds that number alone would fill the driver's memory.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
                   .where("child > parent").distinct(), "links")
    state = _digest(edges)
    while True:
        both = edges.union(edges.select("parent", "child")).toDF("node", "other")
        edges = _hang(both, larger_only=True)
        edges = stored(_hang(edges.toDF("node", "other"), larger_only=False).distinct(), "links")
        before, state = state, _digest(edges)
        if state == before:
            break
    return (edges.toDF("node", "component")
            .union(edges.select("parent", "parent").distinct()))


def _hang(neighbours: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours, and the node itself, to the smallest of them.

    The smallest ones are stored: Spark splits the neighbours of a hot
    node over several tasks only if no aggregation lies between shuffle and join.
    """
    least = stored(neighbours.groupBy("node").agg(F.min("other").alias("least"))
                   .withColumn("least", F.least("node", "least")), "smallest-neighbours")
    joined = neighbours.join(least, "node")
    if larger_only:
        hung = joined.where("other > node").select(F.col("other").alias("child"), F.col("least").alias("parent"))
    else:
        hung = (joined.select(F.col("other").alias("child"), F.col("least").alias("parent"))
                .union(least.select("node", "least")))
    return hung.where("child > parent")


def _digest(edges: DataFrame) -> tuple:
    """Number of edges and a sum of their hashes: equal again when nothing has moved."""
    h = F.xxhash64("child", "parent").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(h)).first())
