"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is its smallest node.

    Alternates two steps until nothing changes: every node first links its
    larger neighbours, then its smaller ones, to the smallest node that it
    knows.  Each step is one aggregation and one join over the edges, so a
    node with very many neighbours is summed before it is shuffled and its
    join is split by adaptive execution.  Edges from a node to itself and
    repeated edges change nothing; an empty table gives an empty result.
    """
    shared_dir(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")) \
        .where("u > v").distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")) \
            .select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .where("u > v").distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u")
        links = smaller.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .union(least).distinct().checkpoint()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")) \
        .union(links.select("v", "v")).distinct()
