"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from meterline.llm.tables import saved


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (columns ``a`` and ``b``).

    Returns ``node`` and ``component``, the smallest node that can be reached.
    Nodes without a link to another node are not listed.

    Each step rewires the graph by joins and minima only: first every larger
    neighbour of a node is linked to the smallest one, then every smaller one.
    A node with very many links is never gathered in one task: its minimum is
    pre-aggregated, and the join back to its links can be split. The joins are
    merge joins: a table of many nodes is small on disk, but too large to send
    through the driver. The steps end when each component is a star around its
    smallest node.
    """
    edges = saved(
        links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    before = _checksum(edges)
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        large = (both.where("other > node").join(smallest.hint("merge"), "node")
                 .select(F.col("other").alias("high"), F.col("root").alias("low")).distinct())
        roots = large.groupBy("high").agg(F.min("low").alias("root"))
        small = (large.join(roots.hint("merge"), "high").where("low != root")
                 .select(F.col("low").alias("high"), F.col("root").alias("low")))
        edges = saved(small.union(roots).distinct(), "links")
        after = _checksum(edges)
        if after == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = after
