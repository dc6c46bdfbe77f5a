"""Pearson correlations over pairwise complete rows, in one aggregate pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabline.operators.profile import present


def _r(sxy: Column, sxx: Column, syy: Column) -> Column:
    """sxy / sqrt(sxx * syy), clamped to [-1, 1]; null for a constant or a lone row."""
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when(r.isNotNull() & ~F.isnan(r), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long-form Pearson correlation of every ordered pair, diagonal included.

    Each pair uses only rows where both values are present (not null, not
    NaN).  Every row is unfolded into one (pair, x, y) record per unordered
    pair and the centred sums are aggregated per pair: three small
    aggregates that stay in generated code and combine map-side, instead of
    one very wide aggregate.  The matrix is mirrored from the pair sums.
    """
    vals = [present(df, c).cast("double") for c in cols]
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    unfolded = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), vals[i].alias("x"), vals[j].alias("y"))
        for i, j in pairs])))
    sums = unfolded.groupBy("i", "j").agg(
        F.regr_sxx("y", "x").alias("xx"), F.regr_syy("y", "x").alias("yy"),
        F.regr_sxy("y", "x").alias("xy"))
    names = F.create_map(*[x for k, c in enumerate(cols) for x in (F.lit(k), F.lit(c))])
    r = F.when(F.col("i") == F.col("j"), F.when(F.col("xx") > 0, F.lit(1.0))).otherwise(
        _r(F.col("xy"), F.col("xx"), F.col("yy")))
    half = sums.select("i", "j", r.alias("r"))
    mirrored = half.unionByName(half.where(F.col("i") != F.col("j")).select(
        F.col("j").alias("i"), F.col("i").alias("j"), "r"))
    # One row per ordered pair of the given columns: bounded by the call.
    full = F.broadcast(spark_pairs(df, len(cols)))
    return (full.join(mirrored, ["i", "j"], "left")
            .select(names[F.col("i")].alias("col_a"), names[F.col("j")].alias("col_b"), "r"))


def spark_pairs(df: DataFrame, n: int) -> DataFrame:
    """Every ordered pair of column positions, so pairs with no rows still appear."""
    return df.sparkSession.createDataFrame([(i, j) for i in range(n) for j in range(n)],
                                           "i int, j int")


def top_correlations(matrix: DataFrame, order: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` largest pairs of the strict lower triangle by signed r.

    ``col_a`` comes after ``col_b`` in ``order``; null r drops; ties go by
    ``col_a`` then ``col_b`` in that order.  The matrix is small (one row per
    pair), so ranking it in one window is cheap.
    """
    pos = F.create_map(*[x for i, c in enumerate(order) for x in (F.lit(c), F.lit(i))])
    ranked = (matrix.withColumns({"__ia": pos[F.col("col_a")], "__ib": pos[F.col("col_b")]})
              .where((F.col("__ia") > F.col("__ib")) & F.col("r").isNotNull())
              .withColumn("rank", F.row_number().over(
                  Window.orderBy(F.col("r").desc(), "__ia", "__ib")).cast("int")))
    return ranked.where(F.col("rank") <= k).select("rank", "col_a", "col_b", "r")


def code_by_text(df: DataFrame, col: str) -> dict[str, int]:
    """Codes 0, 1, ... for a label column's distinct non-null values in code-point order."""
    found = df.select(col).where(F.col(col).isNotNull()).distinct()
    return {v: i for i, v in enumerate(sorted(r[0] for r in found.toLocalIterator()))}


def target_correlations(df: DataFrame, target: str, features: Sequence[str],
                        codes: Mapping[str, Mapping[str, int]] | None = None) -> DataFrame:
    """Correlation of each feature with the target, ranked ascending, nulls last.

    ``codes`` maps text features to integer codes first.  Rows are unfolded
    to one (feature, x, y) record per feature and aggregated per feature.
    Ties rank by feature name.
    """
    codes = dict(codes or {})
    y = present(df, target).cast("double")
    xs = []
    for f in features:
        if f in codes:
            mapping = F.create_map(*[x for k, v in codes[f].items() for x in (F.lit(k), F.lit(v))])
            xs.append(F.try_element_at(mapping, F.col(f)).cast("double"))
        else:
            xs.append(present(df, f).cast("double"))
    unfolded = df.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), x.alias("x"), y.alias("y"))
        for f, x in zip(features, xs)])))
    sums = unfolded.groupBy("feature").agg(
        F.regr_sxx("y", "x").alias("xx"), F.regr_syy("y", "x").alias("yy"),
        F.regr_sxy("y", "x").alias("xy"))
    # One row per requested feature: bounded by the call.
    names = F.broadcast(df.sparkSession.createDataFrame([(f,) for f in features], "feature string"))
    long = names.join(sums, "feature", "left").select(
        "feature", _r(F.col("xy"), F.col("xx"), F.col("yy")).alias("r"))
    rank = F.row_number().over(Window.orderBy(F.col("r").asc_nulls_last(), "feature"))
    return long.withColumn("rank", rank.cast("int"))
