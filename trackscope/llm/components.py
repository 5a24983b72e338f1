"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackscope.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of the edges (a, b) with the smallest node of its component: node, component.

    Each round points a node's larger neighbours, then its smaller ones, at
    its smallest neighbour, until only stars are left. Rounds grow with the
    logarithm of a component's diameter.
    """
    stars = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        for larger in (True, False):
            both = stars.union(stars.select("b", "a")) if larger else stars
            least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
            near = both.join(least, "a")
            if larger:
                stars = near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            else:
                stars = near.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
            stars = stars.where("a <> b").distinct()
        stars = materialize(stars, "links")
        now = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
