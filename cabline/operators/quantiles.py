"""Exact quantiles of value counts, found by rank.

A table of distinct values is small for most columns, and one task can then
read a key's quantiles from it.  Larger ones are cut into ranges of values.
The counts per range tell which one holds a wanted rank, and only those ranges
are put in order, each by itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabline.session import bounded_broadcast

# Distinct values that one task may hold, and ranges that more are cut into.
MOST_VALUES = 1_000_000
RANGES = 256


def exact_quantiles(counts: DataFrame, key: str, shares: Sequence[float], most: int = MOST_VALUES) -> DataFrame:
    """Quantiles per key of (key, v, c) rows, where ``c`` counts the value ``v``.

    Returns (key, q), with one entry of ``q`` per share, interpolated at
    (count - 1) * share.  ``counts`` is read several times: persist it first.
    """
    if counts.count() <= most:
        return counts.groupBy(key).agg(F.percentile("v", list(shares), F.col("c")).alias("q"))
    return ranked_quantiles(counts, key, shares)


def ranked_quantiles(counts: DataFrame, key: str, shares: Sequence[float]) -> DataFrame:
    """The same by ranges: no task holds all distinct values of a key."""
    # The cuts only balance the ranges; results do not depend on them.
    cuts = counts.groupBy(key).agg(
        F.percentile_approx("v", [i / RANGES for i in range(1, RANGES)]).alias("cuts"))
    placed = counts.join(bounded_broadcast(cuts), key).select(
        key, "v", "c", F.size(F.filter("cuts", lambda cut: cut < F.col("v"))).alias("range"))
    in_key = Window.partitionBy(key)
    ranges = placed.groupBy(key, "range").agg(F.sum("c").alias("size")).select(
        key, "range", "size", F.sum("size").over(in_key).alias("n"),
        (F.sum("size").over(in_key.orderBy("range")) - F.col("size")).alias("before"))
    at = [(F.col("n") - 1) * F.lit(float(p)) for p in shares]
    wanted = ranges.select(key, "range", "size", "before", F.posexplode(F.array(*at)).alias("i", "at"))
    wanted = wanted.select("*", F.explode(F.array_distinct(F.array(F.floor("at"), F.ceil("at")))).alias("rank"))
    wanted = wanted.where((F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("size")))
    up_to = F.sum("c").over(Window.partitionBy(key, "range").orderBy("v"))
    # Few rows: one or two per key and share.
    holding = bounded_broadcast(wanted.select(key, "range").distinct())
    ordered = placed.join(holding, [key, "range"], "left_semi").withColumn("up_to", up_to)
    found = ordered.join(bounded_broadcast(wanted), [key, "range"]).where(
        (F.col("rank") < F.col("before") + F.col("up_to")) & (F.col("rank") >= F.col("before") + F.col("up_to") - F.col("c")))
    weight = F.when(F.floor("at") == F.ceil("at"), 1.0).otherwise(1 - F.abs(F.col("at") - F.col("rank")))
    quantiles = found.groupBy(key, "i").agg(F.sum(F.col("v") * weight).alias("value"))
    return quantiles.groupBy(key).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("i", "value"))), lambda x: x["value"]).alias("q"))
