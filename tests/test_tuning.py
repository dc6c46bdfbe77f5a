"""Choice of the boosted model's depth, on made-up trips."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cabline.operators import tuning
from cabline.operators.models import FeatureSet, regression_metrics
from cabline.operators.tuning import FoldScore, mean_rmse
from cabline.plans import modelling
from cabline.plans.layers import LINEAGE_KEYS


def test_mean_error_leaves_out_folds_without_one():
    scores = [FoldScore(3, 0, 5, 5, 1.0), FoldScore(3, 1, 5, 5, 2.0), FoldScore(5, 0, 5, 5, None)]
    assert mean_rmse(scores, 3) == 1.5 and mean_rmse(scores, 5) is None


def test_depth_is_chosen_on_other_folds(spark):
    # The label needs two splits in a row: a depth of 1 cannot learn it.
    rows = spark.range(240).select((F.col("id") % 2).alias("a"), (F.floor(F.col("id") / 2) % 2).alias("b"),
                                   (F.floor(F.col("id") / 4) % 2).alias("fold"))
    rows = rows.withColumn("label", F.when(F.col("a") == F.col("b"), 10.0).otherwise(2.0) + F.col("a"))
    features = FeatureSet("two", ("a", "b"))
    tuned = tuning.tune_boosted(rows, features, (1, 2))
    assert tuned.max_depth == 2 and tuned.train_rows == 240
    assert [(s.max_depth, s.fold, s.fit_rows, s.fold_rows) for s in tuned.scores] == [
        (d, f, 120, 120) for d in (1, 2) for f in range(2)]
    assert tuned.cv_rmse[2] < 1 < tuned.cv_rmse[1]
    one = tuning.tune_boosted(rows.withColumn("fold", F.lit(4)), features, (2, 1))
    assert one.max_depth == 1 and [s.rmse for s in one.scores] == [None, None]


def test_winner_is_saved_and_logged(spark, small_tables, scratch, monkeypatch):
    rows = modelling.split_rows(spark, small_tables, engineered=True)
    got = modelling.tune_boosted_on(rows, scratch, f"{scratch}/table", depths=(1, 2), folds=2).collect()
    split = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    assert {r.fit_rows + r.fold_rows for r in got} == {split["train"]}
    assert len({r.max_depth for r in got if r.chosen}) == 1
    assert all((r.test_rmse is not None) == r.chosen for r in got)
    best = next(r for r in got if r.chosen)
    run = spark.read.parquet(f"{scratch}/table").first()
    assert run.experiment_name == "fare_engineered" and run.params["max_depth"] == str(best.max_depth)
    assert run.metrics["rmse"] == best.test_rmse
    stored = PipelineModel.load(f"{run.artifact_uri}/model")
    test = rows.where("split = 'test'").drop(*LINEAGE_KEYS)
    assert regression_metrics(stored.transform(test)).first().rmse == pytest.approx(best.test_rmse)
