"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.session import materialize


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """One pass that ties nodes to the smallest neighbour they can see.

    ``edges`` holds pairs (u, v) with u > v.  The small pass ties u and all its
    smaller neighbours to the smallest of them.  The large pass ties the larger
    neighbours of each node to the smallest node that it knows.  Minima come from a
    partial aggregation and a join, so a node with very many links can be split.
    """
    if small:
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        tied = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        return tied.where("u > v").union(least.select("u", F.col("m").alias("v"))).distinct()
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``; the component is its smallest node.

    ``links`` has two columns of node ids.  Alternates the large and the small pass
    until the set of edges no longer changes; then every edge leads from a node to
    the smallest node of its component.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    edges, before = materialize(edges), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == before:
            break
        before, edges = now, materialize(_star(_star(edges, small=False), small=True))
    roots = edges.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
