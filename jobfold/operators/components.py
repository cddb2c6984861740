"""Connected components of a link table, by alternating star contraction.

Each step joins every node's neighbours to the least node around it, first
over larger neighbours, then over smaller ones, until each component is a star
around its least node. Steps are written to shared storage, so lineage stays
short and a lost executor costs only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobfold.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; component is the least node reachable.

    Ends of a link are of one orderable type. Links may repeat, run either way
    or join a node to itself; a node whose only link is to itself is left out,
    as are links with a missing end. No links give no rows.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = materialize(edges, "links")
    seen = _digest(edges)
    while True:
        edges = materialize(_small_star(_large_star(edges)), "links")
        now = _digest(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    # Only larger neighbours move, and those are the edges that name u as the smaller end.
    return (
        edges.select(F.col("v").alias("u"), F.col("u").alias("w"))
        .join(least, "u")
        .select(F.col("w").alias("u"), F.col("m").alias("v"))
        .where("u != v")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
