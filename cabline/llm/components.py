"""Connected components of link tables that fit no single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabline.llm.frames import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Labels every node of ``links`` (a, b) with the smallest node it reaches.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Each step
    groups with partial aggregation, so nodes with very many links are fine.
    Returns (node, component); nodes without links to others don't occur.
    """
    links = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        up = (both.join(least, "a").where("b > a")
              .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        up = materialize(up, "links")
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(down.union(least).distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        state = now
