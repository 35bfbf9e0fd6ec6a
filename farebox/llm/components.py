"""Connected components of a graph of any size, as alternating star contractions on DataFrames.

Every round points the larger neighbours of each node at its smallest neighbour, then does the same
for the smaller ones, until every component is a star around its smallest node.  Smallest neighbours
are an aggregate, and are written before the join back, so that Spark can split a node with very many
edges.  The number of rounds grows with the logarithm of a component's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import write_and_read


def is_stars(edges: DataFrame) -> bool:
    """Whether every larger end (a) has one edge, and no smaller end (b) is also a larger one."""
    ends = edges.select(F.col("a").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down")) \
        .union(edges.select("b", F.lit(0), F.lit(1)))
    counts = ends.groupBy("n").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return counts.where("up > 1 or (up > 0 and down > 0)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); ``root`` is the smallest node of its component.

    Repeated edges are allowed; edges from a node to itself and edges with nulls say nothing and are
    ignored, so a node that has no others is missing from the result.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = write_and_read(edges.distinct(), "edges")
    while not is_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = write_and_read(both.groupBy("a").agg(F.min("b").alias("m"))
                               .select(F.col("a").alias("b"), F.least("a", "m").alias("m")), "least")
        large = edges.join(least, "b").select("a", F.col("m").alias("b"))
        least = write_and_read(large.groupBy("a").agg(F.min("b").alias("m")), "least")
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = write_and_read(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
