"""Connected components of a graph of links, as a chain of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.common import materialize


def _hang(edges: DataFrame, keep_smaller: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest node next to it.

    With ``keep_smaller`` only smaller neighbours move (and the node itself),
    else only larger ones. Alternating both turns each component into a star.
    """
    if keep_smaller:
        sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    else:
        sides = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = sides.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    # Written first, as Spark splits the links of a node with very many only where no aggregation sits below the join.
    moved = sides.join(materialize(least, "least"), "a").select("a", "b", "least")
    if keep_smaller:
        moved = moved.select("b", "least").union(least.select("a", "least"))
    else:
        moved = moved.where("b > a").select("b", "least")
    return moved.toDF("a", "b").where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every other linked node.

    ``edges`` has two columns of comparable ids. Each round is written to the
    shared scratch folder, so lineage stays short; only a count and a checksum
    reach the Spark driver. The number of rounds grows with the logarithm of
    the longest chain.
    """
    edges = materialize(edges.toDF("a", "b").where("a != b"), "links")
    before = None
    while True:
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if after == before or not after[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
        edges = materialize(_hang(_hang(edges, False), True), "links")
