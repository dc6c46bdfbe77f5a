"""Exact quantiles by rank against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from cabline.operators.quantiles import exact_quantiles

SHARES = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]


@pytest.mark.parametrize("most", [0, 10**6])
def test_quantiles_equal_numpy(spark, most):
    rng = np.random.default_rng(3)
    values = {
        "many": rng.normal(size=5000).round(3), "few": rng.integers(-3, 4, 1001).astype(float), "one": np.array([2.5]),
        "two": np.array([1.0, 2.0]), "hot": np.concatenate([np.zeros(4000), rng.random(500)]),
    }
    rows = [(k, float(v), int(c)) for k, vs in values.items() for v, c in zip(*np.unique(vs, return_counts=True))]
    counts = spark.createDataFrame(rows, "k string, v double, c long").repartition(5).cache()
    got = {r.k: r.q for r in exact_quantiles(counts, "k", SHARES, most).collect()}
    assert got.keys() == values.keys()
    for k, vs in values.items():
        assert got[k] == pytest.approx(np.quantile(vs, SHARES).tolist())
    assert exact_quantiles(counts.limit(0), "k", SHARES, most).count() == 0
