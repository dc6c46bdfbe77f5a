"""Summaries, histograms, densities, correlations and box statistics,
checked against NumPy and pandas on small inputs built here."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cabline.operators import correlation, distributions, profile, reports


def frame(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def test_describe_quartiles_match_pandas(spark):
    row = profile.describe(frame(spark, [1.0, 2.0, 4.0, 10.0, None, float("nan")]), ["x"]).first()
    assert (row["count"], row.q25, row.q50, row.q75) == (4, 1.75, 3.0, 5.5)
    s = pd.Series([1.0, 2.0, 4.0, 10.0])
    assert row.std == pytest.approx(s.std()) and row.cv_pct == pytest.approx(100 * s.std() / s.mean())


def test_describe_single_value_and_zero_mean(spark):
    one = profile.describe(frame(spark, [5.0]), ["x"]).first()
    assert one.std is None and one.cv_pct is None
    zero = profile.describe(frame(spark, [-1.0, 1.0]), ["x"]).first()
    assert zero.cv_pct is None


def test_approx_quartiles_within_rank_error(spark):
    rng = np.random.default_rng(3)
    vals = rng.normal(size=5000).round(4)
    row = profile.describe(frame(spark, vals.tolist()), ["x"], approx=True).first()
    srt = np.sort(vals)
    for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
        ranks = np.nonzero(srt == q)[0]
        assert ranks.size and abs(ranks - p * len(vals)).min() <= 0.01 * len(vals)


def test_missing_profile(spark):
    df = spark.createDataFrame([(1.0, None, ""), (float("nan"), "a", None)], "a double, b string, c string")
    got = {r.column_name: (r.missing, r.missing_pct) for r in profile.missing_profile(df).collect()}
    assert got == {"a": (1, 50.0), "b": (1, 50.0), "c": (1, 50.0)}
    full = profile.missing_profile(df.where(F.col("c").isNotNull()), only_missing=False).collect()
    assert [r.clean for r in full] == [False] * 3


def test_correlation_pairwise_complete(spark):
    df = spark.createDataFrame([(1.0, 1.0, 2.0), (2.0, None, 2.0), (3.0, 4.0, 2.0), (9.0, 5.0, 2.0)],
                               "a double, b double, k double")
    m = {(r.col_a, r.col_b): r.r for r in correlation.correlation_matrix(df, ["a", "b", "k"]).collect()}
    assert m[("a", "b")] == pytest.approx(0.846154, abs=1e-6) and m[("b", "a")] == m[("a", "b")]
    assert m[("a", "k")] is None and m[("k", "k")] is None and m[("a", "a")] == 1.0


def test_top_correlations_lower_triangle_signed(spark):
    mat = spark.createDataFrame([("b", "a", 0.5), ("a", "b", 0.5), ("c", "a", -0.9),
                                 ("c", "b", 0.7), ("a", "a", 1.0)], "col_a string, col_b string, r double")
    out = correlation.top_correlations(mat, ["a", "b", "c"], 2).collect()
    assert [(r.col_a, r.col_b) for r in out] == [("c", "b"), ("b", "a")]


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(7)
    vals = rng.gamma(2.0, 10.0, 2000).round(2)
    out = distributions.histogram(frame(spark, vals.tolist()), "x", bins=50, keep=(0.0, 100.0)).orderBy("bin").collect()
    kept = vals[(vals >= 0) & (vals <= 100)]
    counts, edges = np.histogram(kept, bins=50, range=(kept.min(), kept.max()))
    assert [r["count"] for r in out] == counts.tolist()
    assert out[0].lower == pytest.approx(edges[0]) and out[-1].upper == pytest.approx(edges[-1])
    assert out[0].kept_median == pytest.approx(np.median(kept))


def test_histogram_constant_and_cap(spark):
    out = distributions.histogram(frame(spark, [3.0, 3.0]), "x", bins=4).orderBy("bin").collect()
    assert out[0].lower == 2.5 and out[-1].upper == 3.5 and sum(r["count"] for r in out) == 2
    capped = distributions.histogram(frame(spark, [1.0, 50.0, 200.0]), "x", bins=2, cap=80.0).collect()
    assert sum(r["count"] for r in capped) == 3 and capped[0].kept_mean == pytest.approx(131 / 3)


def test_density_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    vals = rng.normal(5, 2, 500).round(1)
    out = distributions.density(frame(spark, vals.tolist()), "x", bins=30).where("kind = 'curve'") \
        .orderBy("idx").collect()
    n, sd = len(vals), vals.std(ddof=1)
    h = sd * n ** (-0.2)
    xs = np.linspace(vals.min(), vals.max(), 200)
    width = (vals.max() - vals.min()) / 30
    dens = np.exp(-0.5 * ((xs[:, None] - vals[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert np.allclose([r.value for r in out], dens * n * width, rtol=1e-9, atol=1e-9)


def test_box_stats_match_numpy(spark):
    rng = np.random.default_rng(5)
    hours = rng.integers(0, 3, 600)
    vals = np.where(rng.random(600) < 0.05, 300.0, rng.normal(20, 5, 600)).round(2)
    df = spark.createDataFrame(list(zip(hours.tolist(), vals.tolist())), "h int, v double")
    out = {r.h: r for r in distributions.box_stats(df, "h", "v", [0, 2]).collect()}
    assert set(out) == {0, 2}
    for h, r in out.items():
        x = vals[hours == h]
        q1, q3 = np.percentile(x, [25, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert r.q1 == pytest.approx(q1) and r.whisker_low == x[x >= lo].min()
        assert r.whisker_high == x[x <= hi].max() and r.outliers == ((x < lo) | (x > hi)).sum()


def test_value_shares_rank_and_pct(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",), (None,)], "k string")
    out = reports.value_shares(df, "k").orderBy("rank").collect()
    assert [(r.k, r.trips, r.rank) for r in out] == [("a", 2, 1), ("b", 2, 2), ("c", 1, 3)]
    assert sum(r.pct for r in out) == pytest.approx(100.0)


def test_headline_ties_pick_smallest(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0, 5, "B"), (3.0, 1.0, 1.0, 3, "A"),
                                (2.0, 1.0, 1.0, 3, "B"), (4.0, 1.0, 1.0, 5, "A")],
                               "fare_amount double, trip_distance double, trip_duration_minutes double, "
                               "pickup_hour int, pickup_borough string")
    row = reports.headline(df).first()
    assert (row.busiest_hour, row.busiest_borough, row.median_fare) == (3, "A", 2.5)


def test_pivot_has_all_hours(spark):
    df = spark.createDataFrame([(1, 3, 10.0), (1, 3, 20.0), (2, 23, 5.0)],
                               "pickup_day_of_week int, pickup_hour int, label double")
    out = reports.weekday_hour_pivot(df).orderBy("pickup_day_of_week").collect()
    assert len(out[0]) == 25 and out[0].h3 == 15.0 and out[0].h4 is None and out[1].h23 == 5.0


def test_busiest_picks_smallest_on_tie(spark):
    df = spark.createDataFrame([(3,), (5,), (5,), (3,), (None,), (None,), (None,)], "h int")
    assert reports.busiest(df, "h") == 3
