"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwell.operators.materialize import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``): the smallest node that the links (``a``, ``b``) lead to.

    Alternating large-star and small-star rounds: every node passes the smallest node it
    knows to its larger neighbours, then to its smaller ones, until the links are stars.
    Rounds grow with the logarithm of the longest path. Each round's links are written to
    the shared checkpoint folder, so a lost executor costs no earlier round. Nodes without
    links, or linked with themselves only, are left out.
    """
    greatest, least = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = materialize(links.filter("a != b").select(greatest, least).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = materialize(small.select("e.*").filter("a != b").distinct(), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
