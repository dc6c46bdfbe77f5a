"""Column summaries and missing-value profiles, one aggregate pass each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabline.operators.quantiles import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)


def _is_float(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType))


def present(df: DataFrame, col: str) -> Column:
    """The column with NaN turned into null, so aggregates skip both."""
    c = F.col(col)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c) if _is_float(df, col) else c


def missing(df: DataFrame, col: str) -> Column:
    """True when the value is null, or NaN in a floating column."""
    c = F.col(col)
    return c.isNull() | F.isnan(c) if _is_float(df, col) else c.isNull()


def describe(df: DataFrame, cols: Sequence[str], approx: bool = False,
             accuracy: int = 10000) -> DataFrame:
    """Per column: count, mean, sample deviation, min, quartiles, max and
    cv% = 100 * deviation / mean.  Nulls and NaN are ignored.

    Exact quartiles (the default) are interpolated at (count - 1) * p.  Each
    column's distinct values are counted first in one distributed aggregate,
    and every statistic is then taken from those counts, so no single task
    ever holds all values of a large column.  With ``approx`` the quartiles come from
    a mergeable sketch with rank error at most count / ``accuracy``, in a
    single pass over the rows.
    """
    if approx:
        return _describe_sketch(df, cols, accuracy)
    spark = df.sparkSession
    pairs = F.array(*[F.struct(F.lit(c).alias("k"), present(df, c).cast("double").alias("v"))
                      for c in cols])
    counts = (df.select(F.inline(pairs)).where(F.col("v").isNotNull())
              .groupBy("k", "v").agg(F.count(F.lit(1)).alias("c"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        v, c = F.col("v"), F.col("c")
        first = counts.groupBy("k").agg(
            F.sum(c).alias("n"), (F.sum(v * c) / F.sum(c)).alias("mean"),
            F.min(v).alias("min"), F.max(v).alias("max"))
        # One row per described column: a bound fixed by the call.
        spread = counts.join(F.broadcast(first.select("k", "mean")), "k").groupBy("k").agg(
            F.sum(c * (v - F.col("mean")) * (v - F.col("mean"))).alias("ss"))
        quartiles = exact_quantiles(counts, "k", QUARTILES)
        stats = {r["k"]: r for r in first.join(spread, "k").join(quartiles, "k").collect()}
    finally:
        counts.unpersist()
    rows = []
    for col in cols:
        r = stats.get(col)
        if r is None:
            rows.append((col, 0, None, None, None, None, None, None, None, None))
            continue
        n, mean = r["n"], r["mean"]
        std = (r["ss"] / (n - 1)) ** 0.5 if n > 1 else None
        cv = 100.0 * std / mean if std is not None and mean != 0 else None
        rows.append((col, n, mean, std, r["min"], float(r["q"][0]), float(r["q"][1]),
                     float(r["q"][2]), r["max"], cv))
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)


DESCRIBE_SCHEMA = ("column_name string, count bigint, mean double, std double, min double, "
                   "q25 double, q50 double, q75 double, max double, cv_pct double")


def _describe_sketch(df: DataFrame, cols: Sequence[str], accuracy: int) -> DataFrame:
    aggs = []
    for i, c in enumerate(cols):
        v = present(df, c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"),
                 F.stddev_samp(v).alias(f"std{i}"), F.min(v).alias(f"min{i}"),
                 F.max(v).alias(f"max{i}"),
                 F.percentile_approx(v, list(QUARTILES), accuracy).alias(f"q{i}")]
    wide = df.agg(*aggs)
    rows = F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"),
        F.col(f"n{i}").cast("bigint").alias("count"),
        F.col(f"mean{i}").alias("mean"),
        F.col(f"std{i}").alias("std"),
        F.col(f"min{i}").alias("min"),
        F.col(f"q{i}")[0].cast("double").alias("q25"),
        F.col(f"q{i}")[1].cast("double").alias("q50"),
        F.col(f"q{i}")[2].cast("double").alias("q75"),
        F.col(f"max{i}").alias("max"),
        F.when(F.col(f"mean{i}") != 0, F.lit(100.0) * F.col(f"std{i}") / F.col(f"mean{i}"))
        .alias("cv_pct"),
    ) for i, c in enumerate(cols)]))
    return wide.select(rows)


def missing_profile(df: DataFrame, only_missing: bool = True) -> DataFrame:
    """Per column: nulls (plus NaN in floating columns) and their share of rows.

    ``only_missing`` keeps columns with at least one missing value; otherwise
    every column is kept and ``clean`` tells whether the whole table has none.
    """
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)])
    total_missing = sum((F.col(f"m{i}") for i in range(len(cols))), F.lit(0))
    rows = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                       F.col(f"m{i}").cast("bigint").alias("missing"))
                              for i, c in enumerate(cols)]))
    long = wide.select("__rows", (total_missing == 0).alias("clean"), rows)
    if only_missing:
        return (long.where(F.col("missing") > 0)
                .select("column_name", "missing",
                        (F.lit(100.0) * F.col("missing") / F.col("__rows")).alias("missing_pct")))
    return long.select("column_name", "missing", "clean")
