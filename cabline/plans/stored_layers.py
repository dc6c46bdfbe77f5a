"""Jobs over what earlier runs stored: Gold tables, fitted models and their diagnostics.

They take locations and read what lies there.  Nothing is derived from the
topic again and no model is fitted; a missing table or run is an error.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cabline.functions.times import add_calendar
from cabline.operators import runs as tracked
from cabline.operators.curate import attach_zones, to_gold
from cabline.operators.profile import present
from cabline.schema import GOLD_FEATURES
from cabline.sources.tables import read_layer

REPORT_SECTIONS = ("pickup_hour", "pickup_day_of_week", "passenger_count")


def gold_report(spark: SparkSession, gold_path: str, fmt: str = "parquet") -> DataFrame:
    """Trips and mean label per hour, weekday and passenger count of a stored Gold table.

    One pass over the four columns used.
    """
    gold = read_layer(spark, gold_path, fmt).select("label", *[F.col(c).cast("double").alias(c) for c in REPORT_SECTIONS])
    sets = gold.groupingSets([[c] for c in REPORT_SECTIONS], *REPORT_SECTIONS).agg(
        F.grouping_id().alias("absent"), F.count(F.lit(1)).alias("trips"), F.avg("label").alias("mean_fare"))
    section, item = F.lit(None).cast("string"), F.lit(None).cast("double")
    for i, name in enumerate(REPORT_SECTIONS):
        here = F.col("absent").bitwiseAND(F.lit(1 << len(REPORT_SECTIONS) - 1 - i)) == 0
        section, item = F.when(here, name).otherwise(section), F.when(here, F.col(name)).otherwise(item)
    return sets.select(section.alias("section"), item.alias("item"), "trips", "mean_fare")


def latest_run(runs: DataFrame, experiment: str, model_type: str) -> Row:
    """The record of the newest run of one model type."""
    searched = tracked.search_runs(runs, experiment).where(F.col("model_type") == model_type)
    return _record(runs, tracked.latest_runs(searched).first(), f"{model_type} in {experiment}")


def best_run(runs: DataFrame, experiment: str) -> Row:
    """The record of the latest run with the lowest error, ties by smallest model type."""
    latest = tracked.latest_runs(tracked.search_runs(runs, experiment))
    scored = latest.where(F.col("rmse").isNotNull() & ~F.isnan("rmse")).orderBy("rmse", "model_type")
    return _record(runs, scored.first(), f"a scored model in {experiment}")


def _record(runs: DataFrame, found: Row | None, wanted: str) -> Row:
    if found is None:
        raise LookupError(f"no run of {wanted}")
    return runs.where(F.col("run_id") == found["run_id"]).select(
        "run_id", "artifact_uri", F.lit(found["model_type"]).alias("model_type")).first()


def model_diagnostics(spark: SparkSession, runs: DataFrame, experiment: str, model_type: str) -> DataFrame:
    """Stored predictions (kind ``point``) and feature weights (kind ``weight``) of
    the newest run of one model type, found through the run's record."""
    run = latest_run(runs, experiment, model_type)
    points = read_layer(spark, f"{run.artifact_uri}/prediction_points")
    weights = read_layer(spark, f"{run.artifact_uri}/feature_weights")
    items = points.select(F.lit("point").alias("kind"), "source_partition", "source_offset", "actual",
                          "predicted", "residual").unionByName(
        weights.select(F.lit("weight").alias("kind"), "feature", "weight"), allowMissingColumns=True)
    return items.select(F.lit(run.run_id).alias("run_id"), F.lit(run.model_type).alias("model_type"), "*")


def trip_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Gold's features of raw trip records, with their fare as given.

    No trip is dropped.  NaN counts as null, as in a decoded message.
    """
    known = trips.select("fare_amount", *[present(trips, c).alias(c) for c in trips.columns if c != "fare_amount"])
    timed = add_calendar(known, "tpep_pickup_datetime", ("hour", "day_of_week"))
    return to_gold(attach_zones(timed, zones), carry=("fare_amount",)).select("fare_amount", *GOLD_FEATURES)


def predict_fares(spark: SparkSession, trips: DataFrame, zones: DataFrame, runs: DataFrame,
                  experiment: str) -> DataFrame:
    """Fares of raw trips by the best model that the runs table knows, loaded from storage."""
    run = best_run(runs, experiment)
    model = PipelineModel.load(f"{run.artifact_uri}/model")
    scored = model.transform(trip_features(trips, zones))
    return scored.select("fare_amount", *GOLD_FEATURES, F.lit(run.model_type).alias("model_type"),
                         F.col("prediction").alias("predicted_fare"))
