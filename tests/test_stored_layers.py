"""Jobs over stored layers and runs, and the whole route, on made-up trips."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cabline.operators import runs
from cabline.operators.curate import type_zones
from cabline.plans import full_run, stored_layers
from cabline.plans.layers import LayerPaths
from cabline.schema import GOLD_FEATURES
from trip_messages import zones

RAW = ("VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count double, "
       "trip_distance double, RatecodeID double, PULocationID int, DOLocationID int, payment_type int, fare_amount double")


@pytest.fixture(scope="module")
def raw_trips(spark):
    """Made-up trips whose fare grows with the distance; every twentieth has no valid one."""
    i = F.col("id")
    start = F.expr("timestamp_ntz'2025-01-31 20:00:00' + make_dt_interval(0, 0, cast(id * 7 % 900 as int))")
    distance = (i % 40 + 1) / 4
    return spark.range(600).select(
        F.lit(1).alias("VendorID"), start.alias("tpep_pickup_datetime"),
        (start + F.expr("interval 10 minutes")).alias("tpep_dropoff_datetime"),
        F.when(i % 9 == 0, float("nan")).otherwise(i % 3).cast("double").alias("passenger_count"),
        distance.alias("trip_distance"), F.lit(None).cast("double").alias("RatecodeID"),
        (i % 4).cast("int").alias("PULocationID"), F.lit(2).alias("DOLocationID"), F.lit(1).alias("payment_type"),
        F.when(i % 20 == 7, -1.0).otherwise(3 + 2.5 * distance).alias("fare_amount")).to(
        spark.createDataFrame([], RAW).schema)


@pytest.fixture(scope="module")
def full(spark, raw_trips, tmp_path_factory):
    """One run of the whole route: its locations and its report."""
    root = str(tmp_path_factory.mktemp("full"))
    raw_trips.write.parquet(f"{root}/trips")
    zones(spark).write.parquet(f"{root}/zones")
    paths = LayerPaths(f"{root}/run")
    return paths, full_run.run_all(spark, f"{root}/trips", f"{root}/zones", paths).collect()


def test_every_stage_stores_its_rows(full):
    assert [tuple(r) for r in full[1]] == [
        (1, "topic", 600), (2, "bronze", 600), (3, "silver", 570), (4, "gold", 570), (5, "runs", 5)]


def test_no_stage_starts_after_a_failed_one(spark, full, scratch):
    paths = LayerPaths(f"{scratch}/run")
    with pytest.raises(AnalysisException):
        full_run.run_all(spark, f"{os.path.dirname(full[0].root)}/trips", f"{scratch}/no-zones", paths)
    assert os.path.exists(paths.bronze)
    assert not any(map(os.path.exists, (paths.silver, paths.gold, paths.runs)))


def test_gold_report_reads_only_its_columns(spark, full, scratch):
    report = stored_layers.gold_report(spark, full[0].gold)
    gold = spark.read.parquet(full[0].gold)
    want = {(c, float(r[0]), r[1], round(r[2], 9)) for c in stored_layers.REPORT_SECTIONS
            for r in gold.groupBy(c).agg(F.count("*"), F.avg("label")).collect()}
    assert {(r.section, r.item, r.trips, round(r.mean_fare, 9)) for r in report.collect()} == want
    plan = report._jdf.queryExecution().executedPlan().toString()
    read = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert {c.split(":")[0] for c in read.split(",")} == {"label", *stored_layers.REPORT_SECTIONS}
    with pytest.raises(AnalysisException):
        stored_layers.gold_report(spark, f"{scratch}/nothing-here")


def test_diagnostics_belong_to_the_latest_run(spark, full):
    table = spark.read.parquet(full[0].runs)
    found = stored_layers.model_diagnostics(spark, table, "fare_regression", "Random_Forest").collect()
    (run,) = {(r.run_id, r.model_type) for r in found}
    logged = runs.search_runs(table, "fare_regression").where(F.col("run_id") == run[0]).first()
    points = [r for r in found if r.kind == "point"]
    weights = [r.weight for r in found if r.kind == "weight"]
    assert math.sqrt(sum(r.residual ** 2 for r in points) / len(points)) == pytest.approx(logged.rmse)
    assert min(weights) >= 0 and sum(weights) == pytest.approx(1)
    with pytest.raises(LookupError):
        stored_layers.model_diagnostics(spark, table, "fare_regression", "random_forest")


def test_stored_model_predicts_every_raw_trip(spark, full, raw_trips):
    table, lookup = spark.read.parquet(full[0].runs), type_zones(zones(spark))
    odd = raw_trips.limit(3).withColumns({"trip_distance": F.lit(float("nan")), "PULocationID": F.lit(None).cast("int")})
    rows = raw_trips.unionByName(odd)
    got = stored_layers.predict_fares(spark, rows, lookup, table, "fare_regression")
    assert got.columns == ["fare_amount", *GOLD_FEATURES, "model_type", "predicted_fare"]
    best = runs.latest_runs(runs.search_runs(table, "fare_regression")).orderBy("rmse", "model_type").first()
    found = got.collect()
    assert len(found) == 603 and {r.model_type for r in found} == {best.model_type}
    assert all(r.predicted_fare is not None and not math.isnan(r.predicted_fare) for r in found)
    assert sum(r.trip_distance is None and r.PULocationID is None for r in found) == 3
    error = [abs(r.predicted_fare - r.fare_amount) for r in found if r.fare_amount > 0 and r.trip_distance]
    assert sum(error) / len(error) < 2
    # Neither money nor the dropoff time has any influence.
    other = rows.withColumns({"fare_amount": F.lit(99.0), "tpep_dropoff_datetime": F.col("tpep_pickup_datetime")})
    again = stored_layers.predict_fares(spark, other, lookup, table, "fare_regression")
    key = [*GOLD_FEATURES, "predicted_fare"]
    assert sorted(map(str, again.select(key).collect())) == sorted(map(str, got.select(key).collect()))
