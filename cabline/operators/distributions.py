"""Histograms, kernel density curves and box statistics.

Every one starts with a single pass over the rows that pre-aggregates them to
(value, count) pairs; partial aggregation happens inside the scan stage, so
only distinct values are shuffled.  Ranges, means, exact medians (weighted
by count), bins and density terms are then computed from that small table,
which is cached for the few passes they need.  Only scalars and the final
result, which is bounded by the number of bins, grid points or keys, reach
the driver; the result is materialized so the cache can be released.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabline.functions.features import clip
from cabline.operators.quantiles import exact_quantiles

# Past this many bandwidths a Gaussian term underflows to exactly 0.0.
_KERNEL_REACH = 39.0


@dataclass
class HistogramSpec:
    """One column's binning: its kept range or cap and the number of bins."""
    column: str
    bins: int = 50
    keep: tuple[float, float] | None = None
    cap: float | None = None


def _kept_value(spec: HistogramSpec) -> Column:
    """The value when kept (null otherwise), capped when the spec caps."""
    c = F.col(spec.column).cast("double")
    ok = c.isNotNull() & ~F.isnan(c)
    if spec.keep is not None:
        ok = ok & c.between(spec.keep[0], spec.keep[1])
    v = clip(c, upper=spec.cap) if spec.cap is not None else c
    return F.when(ok, v)


def value_counts(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """(``k``, ``v``, ``c``): how often each non-null value ``v`` of each named
    expression ``k`` occurs, in one pass with map-side partial aggregation."""
    pairs = F.array(*[F.struct(F.lit(k).alias("k"), e.cast("double").alias("v"))
                      for k, e in values.items()])
    return (df.select(F.inline(pairs)).where(F.col("v").isNotNull())
            .groupBy("k", "v").agg(F.count(F.lit(1)).alias("c")))


def _edges(lo: float | None, hi: float | None) -> tuple[float, float] | None:
    if lo is None or hi is None:
        return None
    return (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)


def _bin_of(v: Column, lo: float, width: float, bins: int) -> Column:
    return F.least(F.floor((v - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")


def _map_lookup(key: Column, table: dict[str, float]) -> Column:
    return F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(v))])[key]


def histograms(df: DataFrame, specs: Sequence[HistogramSpec], stats: bool = True) -> DataFrame:
    """Equal-width histograms of several columns, empty bins included.

    Bins span each column's kept minimum to maximum (widened by 0.5 each way
    when they are equal); value v goes to bin floor((v - lo) / w) and the
    maximum to the last bin.  With ``stats`` the mean and exact median of the
    kept values are repeated on each of the column's rows.
    """
    spark = df.sparkSession
    counts = value_counts(df, {s.column: _kept_value(s) for s in specs}).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        aggs = [F.min("v").alias("lo"), F.max("v").alias("hi")]
        if stats:
            aggs += [(F.sum(F.col("v") * F.col("c")) / F.sum("c")).alias("mean"),
                     F.percentile("v", 0.5, F.col("c")).alias("median")]
        summary = {r["k"]: r for r in counts.groupBy("k").agg(*aggs).collect()}
        grid_rows, lows, widths, nbins = [], {}, {}, {}
        for s in specs:
            r = summary.get(s.column)
            edges = _edges(r["lo"], r["hi"]) if r else None
            if edges is None:
                continue
            lo, hi = edges
            w = (hi - lo) / s.bins
            lows[s.column], widths[s.column], nbins[s.column] = lo, w, float(s.bins)
            for b in range(s.bins):
                grid_rows.append((s.column, b, lo + b * w, lo + (b + 1) * w,
                                  r["mean"] if stats else None, r["median"] if stats else None))
        schema = ("column_name string, bin int, lower double, upper double, "
                  "kept_mean double, kept_median double")
        grid = spark.createDataFrame(grid_rows, schema)
        if not lows:
            return grid.withColumn("count", F.lit(0).cast("bigint"))
        k = F.col("k")
        lo, w, n = _map_lookup(k, lows), _map_lookup(k, widths), _map_lookup(k, nbins)
        b = F.least(F.floor((F.col("v") - lo) / w), n - 1).cast("int")
        binned = (counts.select(k.alias("column_name"), b.alias("bin"), "c")
                  .groupBy("column_name", "bin").agg(F.sum("c").alias("count")))
        out = (grid.join(binned, ["column_name", "bin"], "left")
               .select("column_name", "bin", "lower", "upper",
                       F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                       "kept_mean", "kept_median"))
        # One row per bin of the given specs, a size fixed by the call; it is
        # materialized so the cached counts can be released.
        return spark.createDataFrame(out.collect(), out.schema)
    finally:
        counts.unpersist()


def histogram(df: DataFrame, col: str, bins: int = 50, keep: tuple[float, float] | None = None,
              cap: float | None = None, stats: bool = True) -> DataFrame:
    """One column's histogram (see ``histograms``), without the column name."""
    out = histograms(df, [HistogramSpec(col, bins, keep, cap)], stats)
    return out.drop("column_name")


def density(df: DataFrame, col: str, bins: int = 30, grid: int = 200) -> DataFrame:
    """Histogram plus a Gaussian kernel density curve scaled to counts.

    Curve points x_k = min + k (max - min) / (grid - 1); bandwidth
    h = s * n^(-1/5) with s the sample deviation; value = density(x) * n * bin
    width.  Each distinct value only touches grid points within 39
    bandwidths: beyond that a term is exactly 0 in double precision.
    Output rows: ``kind`` bin or curve, ``idx``, ``x``, ``value``.
    """
    spark: SparkSession = df.sparkSession
    v = F.col(col).cast("double")
    counts = value_counts(df, {"x": F.when(~F.isnan(v), v)}).persist(
        StorageLevel.MEMORY_AND_DISK)
    schema = "kind string, idx int, x double, value double"
    try:
        s = counts.agg(F.sum("c").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"),
                       (F.sum(F.col("v") * F.col("c")) / F.sum("c")).alias("mean")).first()
        n, lo, hi, mean = s["n"], s["lo"], s["hi"], s["mean"]
        if not n:
            return spark.createDataFrame([], schema)
        ss = counts.agg(F.sum(F.col("c") * (F.col("v") - F.lit(mean)) ** 2)).first()[0]
        sd = math.sqrt(ss / (n - 1)) if n > 1 else None
        blo, bhi = _edges(lo, hi)
        width = (bhi - blo) / bins
        binned = (counts.select(_bin_of(F.col("v"), blo, width, bins).alias("idx"), "c")
                  .groupBy("idx").agg(F.sum("c").alias("cnt")))
        hist = (spark.range(bins).select(F.col("id").cast("int").alias("idx"))
                .join(binned, "idx", "left")
                .select(F.lit("bin").alias("kind"), "idx",
                        (F.lit(blo) + F.col("idx") * F.lit(width)).alias("x"),
                        F.coalesce(F.col("cnt"), F.lit(0)).cast("double").alias("value")))
        step = (hi - lo) / (grid - 1)
        h = sd * n ** (-0.2) if sd else None
        points = spark.range(grid).select(F.col("id").cast("int").alias("k"))
        if not h or h <= 0:
            curve = points.select(F.lit("curve").alias("kind"), F.col("k").alias("idx"),
                                  (F.lit(lo) + F.col("k") * F.lit(step)).alias("x"),
                                  F.lit(None).cast("double").alias("value"))
        else:
            scale = width / (h * math.sqrt(2.0 * math.pi))
            if step > 0:
                reach = _KERNEL_REACH * h
                k_lo = F.greatest(F.ceil((F.col("v") - F.lit(reach) - F.lit(lo)) / F.lit(step)),
                                  F.lit(0))
                k_hi = F.least(F.floor((F.col("v") + F.lit(reach) - F.lit(lo)) / F.lit(step)),
                               F.lit(grid - 1))
            else:
                k_lo, k_hi = F.lit(0), F.lit(grid - 1)
            near = counts.select("v", "c", F.explode(
                F.sequence(k_lo.cast("int"), k_hi.cast("int"))).alias("k"))
            z = (F.lit(lo) + F.col("k") * F.lit(step) - F.col("v")) / F.lit(h)
            sums = near.groupBy("k").agg(F.sum(F.col("c") * F.exp(F.lit(-0.5) * z * z)).alias("s"))
            curve = points.join(sums, "k", "left").select(
                F.lit("curve").alias("kind"), F.col("k").alias("idx"),
                (F.lit(lo) + F.col("k") * F.lit(step)).alias("x"),
                (F.coalesce(F.col("s"), F.lit(0.0)) * F.lit(scale)).alias("value"))
        out = hist.unionByName(curve)
        # bins + grid rows, fixed by the call; materialized so the cache can go.
        return spark.createDataFrame(out.collect(), out.schema)
    finally:
        counts.unpersist()


def box_stats(df: DataFrame, by: str, col: str, keys: Sequence[int]) -> DataFrame:
    """Quartiles, whiskers and outlier counts of ``col`` per selected key value.

    Quartiles are exact and interpolated (count-weighted percentiles of the
    distinct values).  Whiskers are the farthest observed values within 1.5
    IQR of the box; values beyond them are outliers.
    """
    spark = df.sparkSession
    rows = df.where(F.col(by).isin(list(keys))).select(by, F.col(col).cast("double").alias("v"))
    counts = (rows.where(F.col("v").isNotNull()).groupBy(by, "v")
              .agg(F.count(F.lit(1)).alias("c"))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quart = exact_quantiles(counts, by, [0.25, 0.5, 0.75]).select(
            by, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
            F.col("q")[2].alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
        low = F.col("q1") - F.lit(1.5) * F.col("iqr")
        high = F.col("q3") + F.lit(1.5) * F.col("iqr")
        # The quartile table has at most one row per selected key, a bound
        # known before it is built, so broadcasting it needs no size check.
        out = counts.join(F.broadcast(quart), by).groupBy(by, "q1", "median", "q3", "iqr").agg(
            F.min(F.when(F.col("v") >= low, F.col("v"))).alias("whisker_low"),
            F.max(F.when(F.col("v") <= high, F.col("v"))).alias("whisker_high"),
            F.sum(F.when((F.col("v") < low) | (F.col("v") > high), F.col("c")).otherwise(0))
            .cast("bigint").alias("outliers"),
            F.sum("c").cast("bigint").alias("trips"),
        )
        # At most one row per selected key; materialized so the cache can go.
        return spark.createDataFrame(out.collect(), out.schema)
    finally:
        counts.unpersist()
