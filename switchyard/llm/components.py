"""Connected components of a large, possibly very uneven graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.tables import written


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point neighbours of each ``u`` at the smallest node among them and ``u``.

    The smallest node is an aggregate that combines before the shuffle, so a
    node with very many neighbours is joined back, never gathered in a group.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = edges.join(least, "u")
    if larger_only:
        return joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return (
        joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
        .union(least.select("u", F.col("m").alias("v")))
        .where("u != v")
    )


def components(edges: DataFrame, job: str = "components") -> DataFrame:
    """``(node, component)`` for each node of ``edges(u, v)``; the component is
    its smallest node. Nodes without edges do not appear.

    Alternates two steps, each pointing neighbours at a local minimum, until
    every node points at the smallest node of its component. Each round is
    written to the shared folder; only a row count and a checksum come back.
    """
    edges = written(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), job)
    seen = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _stars(both, larger_only=True).where("u != v").distinct()
        small = _stars(large, larger_only=False).distinct()
        edges = written(small, job)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(edges.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()
