"""Jobs over the runs table: search, latest runs, leaderboards and logging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabline.operators import runs
from cabline.plans import stored_layers
from cabline.plans.layers import zones_table
from cabline.plans.modelling import EXPERIMENTS, record_runs, train
from cabline.session import new_run_dir, spread
from cabline.sources.tables import read_trips, table_path

FARE_EXPERIMENT = EXPERIMENTS["gold"]


def runs_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tracked training runs."""
    return spark.read.parquet(table_path(tables_dir, "model_runs"))


def search_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of the fare experiment with model type and metrics as columns."""
    return runs.search_runs(runs_table(spark, tables_dir), FARE_EXPERIMENT)


def latest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest run of each model type in the fare experiment."""
    return runs.latest_runs(search_runs(spark, tables_dir))


def run_metrics_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest runs' metrics in long form."""
    searched = search_runs(spark, tables_dir)
    return runs.metrics_long(runs.latest_runs(searched), searched)


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest runs ranked by rounded test RMSE."""
    return runs.leaderboard(latest_runs(spark, tables_dir))


def best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best model type per metric among the latest runs."""
    return runs.best_models(latest_runs(spark, tables_dir))


def log_training_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains the fare models, appends one run each to a copy of the runs
    table, and reads the new runs back through the run search."""
    path, ids = append_fare_runs(spark, tables_dir, artifacts=False)
    stored = spark.read.parquet(path)
    return runs.search_runs(stored, FARE_EXPERIMENT).where(F.col("run_id").isin(ids))


def append_fare_runs(spark: SparkSession, tables_dir: str, artifacts: bool = True) -> tuple[str, list[str]]:
    """Trains and saves the fare models and appends their runs to a copy of the
    runs table; returns its location and the new runs' ids."""
    path = f"{new_run_dir(spark, 'tracking')}/runs"
    runs_table(spark, tables_dir).write.parquet(path)
    run = train(spark, tables_dir, "gold")
    try:
        return path, record_runs(spark, run, FARE_EXPERIMENT, path, artifacts)
    finally:
        run.release()


def model_diagnostics(spark: SparkSession, tables_dir: str, model_type: str = "Random_Forest") -> DataFrame:
    """Stored predictions, residuals and feature weights of one fare model's latest run."""
    path, _ = append_fare_runs(spark, tables_dir)
    return stored_layers.model_diagnostics(spark, spark.read.parquet(path), FARE_EXPERIMENT, model_type)


def predict_trip_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fares of all raw trips, predicted by the best of the newly saved fare models."""
    path, ids = append_fare_runs(spark, tables_dir, artifacts=False)
    new = spark.read.parquet(path).where(F.col("run_id").isin(ids))
    trips = spread(read_trips(spark, table_path(tables_dir, "trip_records")))
    return stored_layers.predict_fares(spark, trips, zones_table(spark, tables_dir), new, FARE_EXPERIMENT)
