"""Histogram trees against splits found by trying each one, on made-up rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cabline.operators import trees

LEVELS = 400


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    frame = pd.DataFrame({"x": rng.integers(0, 9, 3000).astype(float), "zone": rng.integers(0, LEVELS, 3000).astype(float)})
    frame["label"] = 3.0 * (frame.x > 4) + 400.0 * (frame.zone == 7) + rng.normal(0, 0.1, 3000)
    return spark.createDataFrame(frame).repartition(3).cache()


def squared_error(y):
    return ((y - y.mean()) ** 2).sum() if len(y) else 0.0


def test_first_split_is_the_best_of_all(rows):
    data = rows.toPandas()
    sides = {("x", b): data.x > b + 0.5 for b in range(8)} | {("zone", k): data.zone == k for k in range(LEVELS - 1)}
    gains = {k: squared_error(data.label) - squared_error(data.label[s]) - squared_error(data.label[~s]) for k, s in sides.items()}
    model = trees.TreeRegressor(["x"], ["zone"], [LEVELS], depth=1).fit(rows)
    tree, best = model.groups[0], max(gains, key=gains.get)
    assert best == ("zone", 7) and (tree.column[0, 0], tree.low[0, 0], tree.high[0, 0]) == (1, 7, 7)
    assert tree.gain[0, 0] == pytest.approx(gains[best])
    assert len(model.featureImportances) == LEVELS and model.featureImportances[1 + 7] == 1.0
    means = model.transform(rows).groupBy((F.col("zone") == 7).alias("hit")).agg(F.avg("label"), F.min("prediction"), F.max("prediction"))
    for _, mean, low, high in means.collect():
        assert low == high == pytest.approx(mean)


def test_a_row_is_as_small_with_many_levels(rows):
    few, many = (trees.pack(rows, trees.Coding(("x",), ((4.5,),), ("zone",), (n,)), "label") for n in (LEVELS, 60_000))
    assert few.map(lambda b: b[1].nbytes).sum() == many.map(lambda b: b[1].nbytes).sum() == 3000 * 2 * 2


@pytest.mark.parametrize("settings", [{"count": 4, "bagged": True, "depth": 4}, {"count": 30, "rate": 0.2, "depth": 2}])
def test_ensembles_learn_repeat_and_reload(rows, scratch, settings):
    fitted = [trees.TreeRegressor(["x"], ["zone"], [LEVELS], **settings).fit(rows) for _ in range(2)]
    path = f"{scratch}/{settings['count']}"
    fitted[0].write().save(path)
    first, second, loaded = (m.transform(rows).orderBy("x", "zone", "label").toPandas() for m in (*fitted, trees.TreeModel.load(path)))
    assert ((first.prediction - first.label) ** 2).mean() < 0.1
    assert (first.prediction == second.prediction).all() and (first.prediction == loaded.prediction).all()


def test_bootstrap_draws_each_row_once_on_average():
    drawn = trees.bootstrap(1, (0, 0), 3, 200_000)
    assert drawn.mean() == pytest.approx(1, abs=0.01) and (drawn == 0).mean() == pytest.approx(np.exp(-1), abs=0.01)


def test_columns_counted_together_give_each_column_its_sums():
    rng = np.random.default_rng(3)
    coding = trees.Coding(("a", "b", "c"), ((0.5,), tuple(range(30)), (0.5, 1.5)), ("zone",), (LEVELS,))
    codes = np.array([rng.integers(0, w, 5000) for w in coding.widths]).astype(np.uint16)
    node, labels, weights = rng.integers(0, 4, 5000), rng.normal(size=5000), rng.integers(1, 4, 5000).astype(float)
    assert len(trees.shared_columns(coding.widths, trees.SHARED_CELLS // 4)) < len(codes)
    found, start = trees.node_sums(coding, codes, node, weights, labels, 4), 0
    for column, width in zip(codes, coding.widths):
        for side, values in zip(found, (weights, labels)):
            want = np.zeros((4, width))
            np.add.at(want, (node, column), values)
            assert np.allclose(side[:, start:start + width], want)
        start += width


def test_rows_reach_the_leaf_that_their_splits_lead_to():
    rng = np.random.default_rng(4)
    forest, codes = trees.Trees(1, 7), rng.integers(0, 9, (3, 500)).astype(np.uint8)
    for i in range(2 ** 7 - 1):
        if i in (0, 1, 2) or rng.random() < 0.8:
            forest.column[0, i], forest.low[0, i], forest.high[0, i], forest.left[0, i] = i % 3, *sorted(rng.integers(0, 9, 2)), 2 * i + 1
    for steps in (0, 3, 7):
        node = np.zeros(500, int)
        for r in range(500):
            for _ in range(steps):
                i = node[r]
                inside = forest.low[0, i] <= codes[forest.column[0, i], r] <= forest.high[0, i]
                node[r] = forest.left[0, i] + inside
        assert (forest.nodes_of(0, codes, steps) == node).all()
