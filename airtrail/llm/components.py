"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrail.llm.tables import materialize


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node of edges (u, v) is either a root or has one root as its only neighbour."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                          F.struct(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e"))
    nodes = ends.select("e.*").groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not nodes.agg(F.count(F.when(F.col("up") + F.col("down") > 1, 1))).first()[0]


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of links (a, b); component is the smallest node reached.

    Each round joins every node's larger neighbours, then its smaller ones, to the smallest
    node of its neighbourhood, until all links lead straight to the smallest node. Rounds grow
    with the logarithm of the number of nodes, links never multiply, and minima are combined
    before the shuffle, so a node with very many links costs no single task. Links stay
    distributed; only a count reaches the driver. Null ends and self-links are ignored; no
    links give an empty result.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links")
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u")
                 .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.*").where("u <> v").distinct())
        edges = materialize(small, "links")
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
