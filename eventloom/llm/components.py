"""Connected components of a table of links, by alternating stars.

Each step hangs every node's larger neighbours, then its smaller ones, below
the smallest node among them, until all members of a component hang below its
smallest member. Steps are joins and minima over the links, so no component is
gathered anywhere, and a node with very many links is split by the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.tables import staged


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """One step over edges ``(u, v)`` with ``u > v``; returns edges of the same form."""
    if larger:
        ends = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        top = ends.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("root"))
        moved = ends.join(top, "u").where("v > u").select(F.col("v").alias("u"), F.col("root").alias("v"))
    else:
        top = edges.groupBy("u").agg(F.min("v").alias("root"))
        moved = edges.join(top, "u").where("v != root").select(F.col("v").alias("u"), F.col("root").alias("v"))
        moved = moved.unionByName(top.withColumnRenamed("root", "v"))
    return moved.distinct()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of a link; the component is its smallest node.

    Links may repeat and point either way; those with a null end or from a
    node to itself link nothing.
    """
    edges = staged(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
        "links",
    )

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long")), F.sum(F.xxhash64("u", "v") % (1 << 31))).first()

    before = state(edges)
    while before[0]:
        edges = staged(_stars(_stars(edges, larger=True), larger=False), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
