"""Model fitting, evaluation and the runs table, on small frames built here."""

from __future__ import annotations

import datetime as dt
from threading import Barrier
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import DenseVector
from pyspark.sql import functions as F

from cabline.operators import models, runs, trees
from cabline.plans import modelling
from cabline.plans.modelling import prediction_gap, write_artifacts


@pytest.fixture(scope="module")
def trips(spark):
    # Made-up trips whose fare follows a known formula plus noise.
    rng = np.random.default_rng(42)
    n = 1500
    d = rng.uniform(0.5, 20, n).round(2)
    h = rng.integers(0, 24, n)
    boro = rng.choice(["Eastmoor", "Northgate", "Riverside"], n)
    y = (3 + 2.5 * d + 0.5 * h + rng.normal(0, 2, n)).round(2)
    split = np.where(rng.random(n) < 0.2, "test", "train")
    rows = [(float(y[i]), float(d[i]), 1.0, int(h[i]), int(i % 7 + 1), int(i % 30), int(i % 40),
             1.0, 1, str(boro[i]), str(boro[(i + 1) % n]), f"Z{i % 9}", f"Z{i % 4}", int(i % 11 == 0),
             str(split[i])) for i in range(n)]
    schema = ("label double, trip_distance double, passenger_count double, pickup_hour int, "
              "pickup_day_of_week int, PULocationID int, DOLocationID int, RatecodeID double, "
              "payment_type int, pickup_borough string, dropoff_borough string, pickup_zone string, "
              "dropoff_zone string, is_airport_trip int, split string")
    return spark.createDataFrame(rows, schema).cache()


def test_closed_form_line_and_ridge(spark, trips):
    pdf = trips.select("trip_distance", "label").toPandas()
    x, y = pdf.trip_distance.to_numpy(), pdf.label.to_numpy()
    sxx = ((x - x.mean()) ** 2).sum()
    sxy = ((x - x.mean()) * (y - y.mean())).sum()
    line = models.closed_form_line(trips, "trip_distance", "label").first()
    ridge = models.closed_form_line(trips, "trip_distance", "label", alpha=1.0).first()
    assert line.slope == pytest.approx(sxy / sxx) and ridge.slope == pytest.approx(sxy / (sxx + 1))
    assert line.intercept == pytest.approx(y.mean() - sxy / sxx * x.mean())


def test_spark_ridge_matches_closed_form(spark, trips):
    fs = models.FeatureSet("one", ("trip_distance",))
    enc = models.build_encoding(fs, {})
    from pyspark.ml import Pipeline
    est = models.estimators(fs, models.ridge_reg_param(trips, 1.0))["Generalized_Linear_Ridge"]
    fitted = Pipeline(stages=enc.stages + [est]).fit(trips).stages[-1]
    want = models.closed_form_line(trips, "trip_distance", "label", alpha=1.0).first()
    assert fitted.coefficients[0] == pytest.approx(want.slope, rel=1e-8)
    assert fitted.intercept == pytest.approx(want.intercept, rel=1e-8)


def test_metrics_match_numpy(spark, trips):
    scored = trips.withColumn("prediction", trips.trip_distance * 2.5 + 3)
    pdf = scored.select("label", "prediction").toPandas()
    e = pdf.label - pdf.prediction
    m = models.regression_metrics(scored).first()
    assert m.rmse == pytest.approx(np.sqrt((e ** 2).mean()))
    assert m.mae == pytest.approx(e.abs().mean())
    assert m.r2 == pytest.approx(1 - (e ** 2).sum() / ((pdf.label - pdf.label.mean()) ** 2).sum())
    r = models.residual_stats(scored).first()
    assert r.std_residual == pytest.approx(e.std(ddof=0))


def test_one_hot_levels_drop_first(spark, trips):
    lv = {(r.column_name, r.level): r.slot
          for r in models.one_hot_levels(trips, ["pickup_borough"]).collect()}
    assert lv == {("pickup_borough", "Eastmoor"): None, ("pickup_borough", "Northgate"): 0,
                  ("pickup_borough", "Riverside"): 1}


def test_compare_models_beat_the_mean_and_reload(spark, trips, scratch):
    train, test = trips.where("split = 'train'"), trips.where("split = 'test'")
    comp = models.compare_models(train, test, "gold")
    assert len(comp.names) == 9 + 2 * 2 + 8 + 3
    for name, _n_train, n_test, rmse, mae, r2 in comp.metrics:
        assert r2 > 0.5 and rmse >= mae >= 0 and n_test == test.count(), name
    for name, model in comp.models.items():
        w = dict(models.feature_weights(model, comp.names))
        assert all(v >= 0 for v in w.values())
        if "Tree" in name or "Forest" in name:
            assert sum(w.values()) == pytest.approx(1.0)
        path = f"{scratch}/{name}"
        model.write().overwrite().save(path)
        assert prediction_gap(model, PipelineModel.load(path), test) == 0.0


def test_trees_of_a_comparison_share_one_packing(trips, monkeypatch):
    packed, pack = [], trees.pack
    monkeypatch.setattr(trees, "pack", lambda *args: packed.append(args) or pack(*args))
    features = models.FeatureSet("two", ("trip_distance", "pickup_hour"), boost_depth=1)
    comp = models.compare_models(trips.where("split = 'train'"), trips.where("split = 'test'"), features,
                                 ("Gradient_Boosted_Trees", "Linear_Regression", "Decision_Tree"))
    assert len(packed) == 1 and [m[0] for m in comp.metrics] == ["Gradient_Boosted_Trees", "Linear_Regression", "Decision_Tree"]
    assert all(m[-1] > 0.5 for m in comp.metrics)


def test_prepared_partitions_do_not_grow_with_the_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(modelling, "PARTITION_ROWS", 500)
    prepared = modelling.prepare_split(spark, spark.range(10_000), scratch)
    sizes = prepared.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(sizes) == prepared.distinct().count() == 10_000 and max(sizes) <= 600
    prepared.unpersist()


def test_artifacts_score_each_row_once(spark, scratch):
    scored = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def predict(label):
        scored.add(1)
        return label / 2

    model = SimpleNamespace(stages=[SimpleNamespace(coefficients=DenseVector([2.0]))],
                            transform=lambda rows: rows.withColumn("prediction", predict("label")))
    rows = spark.range(40).selectExpr("0 AS source_partition", "id AS source_offset", "double(id) AS label")
    write_artifacts(spark, model, ["trip_distance"], rows, scratch)
    assert spark.read.parquet(f"{scratch}/prediction_points").count() == scored.value == 40


def test_models_are_recorded_side_by_side(spark, trips, scratch, monkeypatch):
    features = models.FeatureSet("two", ("trip_distance", "pickup_hour"))
    names = ("Linear_Regression", "Generalized_Linear_Ridge")
    comp = models.compare_models(trips.where("split = 'train'"), trips.where("split = 'test'"), features, names)
    # Passed only when both models are at this step at once.
    both = Barrier(2, timeout=60)
    monkeypatch.setattr(modelling, "write_artifacts", lambda *args: both.wait())
    run = modelling.TrainingRun(comp, trips, scratch, trips)
    ids = modelling.record_runs(spark, run, "fares", f"{scratch}/runs")
    stored = {r.run_id: r for r in spark.read.parquet(f"{scratch}/runs").collect()}
    assert [stored[i].run_name for i in ids] == list(names)
    for i, (_, _, _, rmse, _, _) in zip(ids, comp.metrics):
        assert stored[i].metrics["rmse"] == rmse and PipelineModel.load(f"{stored[i].artifact_uri}/model")


def test_unseen_level_is_coded_as_dropped_level(spark, trips):
    train = trips.where("pickup_zone != 'Z8'")
    fs = models.FeatureSet("z", ("trip_distance",), one_hot=("pickup_zone",))
    enc = models.build_encoding(fs, models.collect_levels(train, ["pickup_zone"]))
    from pyspark.ml import Pipeline
    model = Pipeline(stages=enc.stages).fit(train)
    vecs = {r.pickup_zone: r.features.toArray().tolist()
            for r in model.transform(trips.where("pickup_zone in ('Z0', 'Z8')")).collect()}
    assert vecs["Z8"][1:] == vecs["Z0"][1:] == [0.0] * 7


def _run(rid, mt, start, metrics, exp="fare_regression"):
    return (rid, exp, mt or "x", "FINISHED", start, start, {"model_type": mt} if mt else {},
            metrics, "a")


def run_rows():
    # Made-up runs for the test, with ties, a NaN metric and a missing model type.
    t = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    mk = _run
    return [
        mk("a1", "Decision_Tree", t, {"rmse": 2.0, "mae": 1.0, "r2_score": 0.8}),
        mk("a2", "Decision_Tree", t + dt.timedelta(seconds=5), {"rmse": 1.5, "r2_score": 0.9}),
        mk("a0", "Decision_Tree", t + dt.timedelta(seconds=5), {"rmse": 9.0}),
        mk("b1", "Linear_Regression", t, {"rmse": float("nan"), "mae": 0.5, "r2_score": 0.1}),
        mk("c1", None, t + dt.timedelta(days=1), {"rmse": 0.1}),
        mk("d1", "Linear_Regression", t + dt.timedelta(days=2), {"rmse": 0.1}, "other"),
    ]


def test_runs_search_latest_board_and_best(spark):
    df = spark.createDataFrame(run_rows(), runs.RUN_SCHEMA)
    searched = runs.search_runs(df, "fare_regression")
    assert searched.count() == 5
    latest = {r.model_type: r for r in runs.latest_runs(searched).collect()}
    assert latest["Decision_Tree"].run_id == "a0" and latest["Linear_Regression"].run_id == "b1"
    board = [(r.rank, r.model_type) for r in runs.leaderboard(runs.latest_runs(searched)).orderBy("rank").collect()]
    assert board == [(1, "Decision_Tree"), (2, "Linear_Regression")]
    best = {r.metric: r.model_type for r in runs.best_models(runs.latest_runs(searched)).collect()}
    assert best == {"rmse": "Decision_Tree", "mae": "Linear_Regression", "r2_score": "Linear_Regression"}
    long = {(r.model_type, r.metric): r.score for r in
            runs.metrics_long(runs.latest_runs(searched), searched).collect()}
    assert long[("Decision_Tree", "mae")] is None and long[("Linear_Regression", "mae")] == 0.5


def test_log_runs_appends(spark, scratch):
    path = f"{scratch}/runs"
    spark.createDataFrame(run_rows(), runs.RUN_SCHEMA).write.parquet(path)
    row = runs.new_run("fare_regression", "Random_Forest", {"model_type": "Random_Forest", "train_rows": 10},
                       {"rmse": 1.0, "mae": 0.5, "r2_score": 0.7}, scratch)
    ids = runs.log_runs(spark, path, [row])
    stored = spark.read.parquet(path)
    assert stored.count() == 7 and len(ids[0]) == 32
    got = runs.search_runs(stored, "fare_regression").where(f"run_id = '{ids[0]}'").first()
    assert got.model_type == "Random_Forest" and got.r2_score == 0.7
