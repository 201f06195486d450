"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with.

    ``edges`` has two long columns ``a`` and ``b``; nodes that are their own
    root are left out. Each round hangs all neighbours of a node on the smallest
    of them, first the larger ones, then the smaller ones, so that a component
    becomes a star in about log(n) rounds. Only minima are aggregated; no
    neighbour list is ever gathered.
    """
    def fingerprint(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while (now := fingerprint(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = (both.join(least, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("m").alias("b"))
        edges = stored(smaller.distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
