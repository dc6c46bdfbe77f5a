"""Training, comparison and evaluation jobs over Gold and the engineered set.

Rows are split by a seeded hash of their source message, so the split is
the same on every run and independent of partitioning.  The prepared split
is written once under the work folder and read back (cutting the lineage to
the JSON decode), then cached for the five fits.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabline.functions.features import engineer_features
from cabline.operators import models, runs, tuning
from cabline.operators.distributions import density
from cabline.operators.sampling import assign_split, seeded_hash
from cabline.plans.layers import LINEAGE_KEYS, gold_rows
from cabline.schema import GOLD_TEXT_COLUMNS
from cabline.session import new_run_dir, side_by_side, spread

log = logging.getLogger("cabline")

SPLIT_SEED = 42
TEST_SHARE = 0.2
# Prepared rows that one task reads, about.
PARTITION_ROWS = 1_000_000
ENGINEERED_TEXT = ["pickup_borough", "dropoff_borough", "distance_bin", "passenger_group"]

EXPERIMENTS = {"gold": "fare_regression", "engineered": "fare_engineered",
               "report": "fare_report", "duration": "duration_regression"}


def split_rows(spark: SparkSession, tables_dir: str, target: str = "fare_amount",
               engineered: bool = False) -> DataFrame:
    """Gold (or the engineered set) with lineage and a ``split`` column."""
    gold = gold_rows(spark, tables_dir, target, lineage=True)
    return split_gold(engineer_features(gold) if engineered else gold)


def split_gold(gold: DataFrame) -> DataFrame:
    """Adds the ``split`` column to Gold rows that carry their lineage."""
    return assign_split(gold, list(LINEAGE_KEYS), TEST_SHARE, SPLIT_SEED)


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each Gold row's source coordinates, label and split."""
    return split_rows(spark, tables_dir).select(*LINEAGE_KEYS, "label", "split")


def train_rows(spark: SparkSession, tables_dir: str, engineered: bool = False) -> DataFrame:
    """Training rows of the split."""
    return split_rows(spark, tables_dir, engineered=engineered).where(F.col("split") == "train")


def fare_distance_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of the fare on distance over the training rows."""
    return models.closed_form_line(train_rows(spark, tables_dir), "trip_distance", "label")


def fare_distance_ridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge line (penalty 1.0 on the slope) of the fare on distance."""
    return models.closed_form_line(train_rows(spark, tables_dir), "trip_distance", "label",
                                   alpha=1.0)


def label_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alphabetical codes of the engineered text columns, from training rows."""
    return models.label_codes(train_rows(spark, tables_dir, engineered=True), ENGINEERED_TEXT)


def one_hot_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dummy slots of Gold's text columns, from training rows."""
    return models.one_hot_levels(train_rows(spark, tables_dir), GOLD_TEXT_COLUMNS)


# ---------------------------------------------------------------- training runs

@dataclass
class TrainingRun:
    """One comparison: fitted models, results and where things were stored."""
    comparison: models.Comparison
    test: DataFrame
    root: str
    prepared: DataFrame

    def release(self) -> None:
        self.prepared.unpersist()


def prepare_split(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Writes the split rows once and reads them back cached, in partitions of bounded size."""
    path = f"{root}/prepared"
    spread(rows).write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    # Small files are read together, so that a task's share would grow with the table.
    needed = -(-stored.count() // PARTITION_ROWS)
    if needed > stored.rdd.getNumPartitions():
        stored = stored.repartition(needed)
    return stored.persist(StorageLevel.MEMORY_AND_DISK)


def train(spark: SparkSession, tables_dir: str, preset: str = "gold",
          target: str = "fare_amount") -> TrainingRun:
    """Fits the five regressors of a preset on the training split."""
    engineered = preset in ("engineered", "report")
    return train_on(split_rows(spark, tables_dir, target, engineered), preset,
                    new_run_dir(spark, f"train-{preset}"))


def train_on(rows: DataFrame, preset: str, root: str) -> TrainingRun:
    """Fits the five regressors of a preset on split rows; files go under ``root``."""
    prepared = prepare_split(rows.sparkSession, rows, root)
    train_df = prepared.where(F.col("split") == "train")
    test_df = prepared.where(F.col("split") == "test")
    comparison = models.compare_models(train_df, test_df, preset)
    for m in comparison.metrics:
        log.info("%s %s: rmse=%.4f mae=%.4f r2=%.4f", preset, m[0], m[3], m[4], m[5])
    return TrainingRun(comparison, test_df, root, prepared)


def record_runs(spark: SparkSession, run: TrainingRun, experiment: str, runs_path: str,
                artifacts: bool = True) -> list[str]:
    """Saves each model, writes its artifacts and appends one run per model."""
    comp = run.comparison

    def record(metrics: tuple) -> tuple:
        name, n_train, _n_test, rmse, mae, r2 = metrics
        params = {"model_type": name, "feature_count": len(comp.names),
                  "train_rows": n_train, **models.HYPERPARAMETERS[name]}
        row = runs.new_run(experiment, name, params,
                           {"rmse": rmse, "mae": mae, "r2_score": r2}, f"{run.root}/runs")
        art = row[-1]
        comp.models[name].write().overwrite().save(f"{art}/model")
        if artifacts:
            write_artifacts(spark, comp.models[name], comp.names, run.test, art)
        return row

    return runs.log_runs(spark, runs_path, side_by_side(record, comp.metrics))


def write_artifacts(spark: SparkSession, model: PipelineModel, names: list[str],
                    test: DataFrame, path: str) -> None:
    """Feature weights, residual distribution and prediction points of one model."""
    weights = models.feature_weights(model, names)
    spark.createDataFrame(weights, "feature string, weight double").write.mode(
        "overwrite").parquet(f"{path}/feature_weights")
    scored = model.transform(test).select(*LINEAGE_KEYS, "label", "prediction").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        resid = scored.select((F.col("label") - F.col("prediction")).alias("residual"))
        density(resid, "residual", bins=50).write.mode("overwrite").parquet(
            f"{path}/residual_distribution")
        models.prediction_points(scored, LINEAGE_KEYS).write.mode("overwrite").parquet(
            f"{path}/prediction_points")
    finally:
        scored.unpersist()


def _train_and_record(spark: SparkSession, tables_dir: str, preset: str, target: str,
                      experiment: str) -> DataFrame:
    run = train(spark, tables_dir, preset, target)
    try:
        record_runs(spark, run, experiment, f"{run.root}/runs_table",
                    artifacts=(preset == "gold" and target == "fare_amount"))
        return run.comparison.results(spark)
    finally:
        run.release()


def train_fare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five fare regressors on Gold, with recorded runs, models and artifacts."""
    return _train_and_record(spark, tables_dir, "gold", "fare_amount", EXPERIMENTS["gold"])


def train_engineered_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five regressors on the engineered feature set with label codes."""
    return _train_and_record(spark, tables_dir, "engineered", "fare_amount",
                             EXPERIMENTS["engineered"])


def train_report_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five regressors on the fare report's numeric feature set."""
    return _train_and_record(spark, tables_dir, "report", "fare_amount", EXPERIMENTS["report"])


def train_duration_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five regressors predicting trip duration from pre-trip features."""
    return _train_and_record(spark, tables_dir, "gold", "trip_duration_minutes",
                             EXPERIMENTS["duration"])


def save_and_reload_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves each fare model, loads it back and compares predictions on all test rows."""
    run = train(spark, tables_dir, "gold")
    try:
        def reload(name: str) -> tuple:
            model, path = run.comparison.models[name], f"{run.root}/models/{name}"
            model.write().overwrite().save(path)
            return name, run.comparison.test_rows, prediction_gap(model, PipelineModel.load(path), run.test)

        return spark.createDataFrame(side_by_side(reload, run.comparison.models), "model_type string, test_rows bigint, max_abs_diff double")
    finally:
        run.release()


def tune_boosted_on(rows: DataFrame, root: str, runs_path: str, depths: tuple[int, ...] = (3, 5),
                    folds: int = 5) -> DataFrame:
    """Chooses the boosted model's depth on the training rows of ``rows`` and tests the winner.

    Saves the refitted model and logs its run.  Returns one row per depth and fold.
    """
    spark = rows.sparkSession
    prepared = prepare_split(spark, rows.withColumn(
        "fold", F.pmod(seeded_hash(SPLIT_SEED, LINEAGE_KEYS), F.lit(folds)).cast("int")), root)
    try:
        tuned = tuning.tune_boosted(prepared.where("split = 'train'"), models.PRESETS["engineered"], depths)
        test = models.regression_metrics(tuned.model.transform(prepared.where("split = 'test'"))).first()
    finally:
        prepared.unpersist()
    params = {**models.HYPERPARAMETERS[tuning.BOOSTED], "model_type": tuning.BOOSTED, "max_depth": tuned.max_depth,
              "feature_count": len(tuned.names), "train_rows": tuned.train_rows}
    run = runs.new_run(EXPERIMENTS["engineered"], tuning.BOOSTED, params,
                       {"rmse": test["rmse"], "mae": test["mae"], "r2_score": test["r2"]}, f"{root}/runs")
    tuned.model.write().save(f"{run[-1]}/model")
    runs.log_runs(spark, runs_path, [run])
    found = [(s.max_depth, s.fold, s.fit_rows, s.fold_rows, s.rmse, tuned.cv_rmse[s.max_depth],
              s.max_depth == tuned.max_depth, test["rmse"] if s.max_depth == tuned.max_depth else None)
             for s in tuned.scores]
    return spark.createDataFrame(found, "max_depth int, fold int, fit_rows bigint, fold_rows bigint, rmse double, "
                                        "cv_rmse double, chosen boolean, test_rmse double")


def tune_boosted_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the boosted fare model per depth and fold, and of the chosen depth on test rows."""
    root = new_run_dir(spark, "tune-boosted")
    return tune_boosted_on(split_rows(spark, tables_dir, engineered=True), root, f"{root}/runs_table")


def prediction_gap(first: PipelineModel, second: PipelineModel, rows: DataFrame) -> float:
    """Largest absolute difference between two models' predictions over ``rows``.

    Both score the same rows in one plan: the second model runs on the first
    one's output (its own columns dropped again), so no join is needed.
    """
    cols = rows.columns
    once = first.transform(rows).select(*cols, F.col("prediction").alias("__p1"))
    twice = second.transform(once).select("__p1", F.col("prediction").alias("__p2"))
    gap = twice.agg(F.max(F.abs(F.col("__p1") - F.col("__p2"))).alias("g")).first()["g"]
    return float(gap) if gap is not None else 0.0


def top_feature_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten heaviest features of each fitted fare model."""
    run = train(spark, tables_dir, "gold")
    try:
        weights = {name: models.feature_weights(m, run.comparison.names)
                   for name, m in run.comparison.models.items()}
        return models.top_features(spark, weights, 10)
    finally:
        run.release()


def held_out_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows of the Gold split, with their source coordinates."""
    return split_rows(spark, tables_dir).where(F.col("split") == "test")
