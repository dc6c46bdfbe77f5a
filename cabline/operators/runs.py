"""The runs table: logging training runs and reading them back for reports.

A run is one row: id, experiment, name, status, start and end time,
parameters as a string map, metrics as a double map and an artifact location.
Logging appends; existing runs are never rewritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("experiment_name", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("artifact_uri", T.StringType()),
])

METRICS = ("rmse", "mae", "r2_score")


def new_run(experiment: str, name: str, params: Mapping[str, object],
            metrics: Mapping[str, float], artifact_root: str,
            start: dt.datetime | None = None, end: dt.datetime | None = None,
            status: str = "FINISHED") -> tuple:
    """One run row with a fresh 32-hex-digit id; parameters are stored as text."""
    run_id = uuid.uuid4().hex
    now = dt.datetime.now(dt.timezone.utc)
    return (run_id, experiment, name, status, start or now, end or now,
            {k: str(v) for k, v in params.items()},
            {k: float(v) if v is not None else None for k, v in metrics.items()},
            f"{artifact_root.rstrip('/')}/{experiment}/{run_id}/artifacts")


def log_runs(spark: SparkSession, runs_path: str, rows: Sequence[tuple],
             fmt: str = "parquet") -> list[str]:
    """Appends run rows to the runs table and returns their ids."""
    spark.createDataFrame(list(rows), RUN_SCHEMA).write.mode("append").format(fmt).save(runs_path)
    return [r[0] for r in rows]


def search_runs(runs: DataFrame, experiment: str) -> DataFrame:
    """An experiment's runs, any status, with model type and metrics as columns.

    Absent entries give null; a logged NaN stays NaN.
    """
    return runs.where(F.col("experiment_name") == F.lit(experiment)).select(
        "run_id", "run_name", "status", "start_time",
        F.try_element_at("params", F.lit("model_type")).alias("model_type"),
        *[F.try_element_at("metrics", F.lit(m)).alias(m) for m in METRICS])


def latest_runs(searched: DataFrame) -> DataFrame:
    """The newest run per model type (exact text), ties to the smallest run id.

    One aggregate per model type picks the run by (start time descending,
    run id ascending); no window sorts the runs.
    """
    row = F.struct("run_id", "start_time", "status", *METRICS)
    order = F.struct((-F.unix_micros("start_time")).alias("t"), F.col("run_id"))
    best = (searched.where(F.col("model_type").isNotNull())
            .groupBy("model_type").agg(F.min_by(row, order).alias("r")))
    return best.select("model_type", "r.run_id", "r.start_time", "r.status",
                       *[F.col(f"r.{m}").alias(m) for m in METRICS])


def metrics_long(latest: DataFrame, searched: DataFrame,
                 metrics: Sequence[str] = ("r2_score", "rmse", "mae")) -> DataFrame:
    """One row per model type and metric.

    A run lacking a metric gives null; a metric no run of the experiment
    logged at all gives 0, as the comparison chart draws it.
    """
    logged = searched.agg(*[F.count(m).alias(m) for m in metrics]).first()
    cols = [F.col(m) if logged[m] else F.lit(0.0) for m in metrics]
    return latest.select("model_type", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), c.cast("double").alias("score"))
        for m, c in zip(metrics, cols)])))


def leaderboard(latest: DataFrame) -> DataFrame:
    """Ranks model types 1..n by RMSE rounded to 3 places (half to even), null
    or NaN last, ties by model type; MAE to 3 places, R squared to 4."""
    rounded = latest.select(
        "model_type",
        F.bround("rmse", 3).alias("rmse"), F.bround("mae", 3).alias("mae"),
        F.bround("r2_score", 4).alias("r2_score"))
    bad = F.col("rmse").isNull() | F.isnan("rmse")
    rank = F.row_number().over(Window.orderBy(bad.asc(), F.col("rmse").asc(), "model_type"))
    return rounded.select(rank.cast("int").alias("rank"), "model_type", "rmse", "mae", "r2_score")


def best_models(latest: DataFrame, metrics: Mapping[str, bool] | None = None) -> DataFrame:
    """Per metric the best model type: lowest error, highest R squared.

    Missing or NaN values are not candidates; ties go to the smallest model type.
    """
    metrics = metrics or {"rmse": True, "mae": True, "r2_score": False}
    long = latest.select("model_type", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"),
                 (F.col(m) if low else -F.col(m)).alias("key"))
        for m, low in metrics.items()])))
    long = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    pick = F.min_by(F.struct("model_type", "value"), F.struct("key", "model_type"))
    return long.groupBy("metric").agg(pick.alias("b")).select(
        "metric", "b.model_type", "b.value")
