"""Fare (or duration) regression: linear models of Spark MLlib and histogram trees.

Three feature presets mirror how the project trains: the full Gold set with
dummy-coded zones, the engineered set with alphabetical codes, and the
report's small numeric set.  Encoders are fitted on training rows only and
travel inside each saved ``PipelineModel``, so a reloaded model scores raw
Gold rows exactly as the original did.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabline.operators.trees import TreeRegressor, fit_together
from cabline.session import side_by_side

MODEL_TYPES = ("Linear_Regression", "Generalized_Linear_Ridge", "Decision_Tree",
               "Random_Forest", "Gradient_Boosted_Trees")


@dataclass(frozen=True)
class FeatureSet:
    """Which columns feed a model and how text columns are coded."""
    name: str
    numeric: tuple[str, ...]
    one_hot: tuple[str, ...] = ()
    label_coded: tuple[str, ...] = ()
    boost_depth: int = 3
    order: tuple[str, ...] = ()

    @property
    def inputs(self) -> list[str]:
        """Feature columns in their declared order."""
        if self.order:
            return list(self.order)
        return list(self.numeric) + list(self.label_coded) + list(self.one_hot)


_BASE_NUMERIC = ("trip_distance", "passenger_count", "pickup_hour", "pickup_day_of_week",
                 "PULocationID", "DOLocationID", "RatecodeID", "payment_type")

PRESETS: dict[str, FeatureSet] = {
    # All thirteen Gold features; boroughs and zones dummy-coded.
    "gold": FeatureSet(
        "gold", _BASE_NUMERIC + ("is_airport_trip",),
        one_hot=("pickup_borough", "dropoff_borough", "pickup_zone", "dropoff_zone"),
        boost_depth=3),
    # The engineered set: Gold without zone names plus the derived flags and
    # bins, text coded alphabetically.  Fare per mile is left out: it is
    # computed from the label.
    "engineered": FeatureSet(
        "engineered",
        _BASE_NUMERIC + ("is_airport_trip", "is_rush_hour", "is_weekend", "cross_borough"),
        label_coded=("pickup_borough", "dropoff_borough", "distance_bin", "passenger_group"),
        boost_depth=5,
        order=_BASE_NUMERIC + ("is_airport_trip", "pickup_borough", "dropoff_borough",
                               "is_rush_hour", "is_weekend", "distance_bin", "cross_borough",
                               "passenger_group")),
    # The fare report's small numeric set.
    "report": FeatureSet(
        "report",
        ("trip_distance", "passenger_count", "pickup_hour", "pickup_day_of_week",
         "PULocationID", "DOLocationID", "is_airport_trip", "is_rush_hour", "is_weekend",
         "cross_borough"),
        boost_depth=3),
}


# ---------------------------------------------------------------- encoders

def level_counts(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-null values of each text column among training rows, with
    their row counts: one aggregate over the unpivoted columns."""
    long = train.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "level")
    return (long.where(F.col("level").isNotNull())
            .groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("train_rows")))


def one_hot_levels(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Dummy slots per text column: levels in code-point order, the first one
    dropped (slot null), the others numbered from 0."""
    w = Window.partitionBy("column_name").orderBy("level")
    counts = level_counts(train, cols)
    pos = F.row_number().over(w) - 1
    return counts.select("column_name", "level",
                         F.when(pos > 0, pos - 1).cast("int").alias("slot"),
                         F.col("train_rows").cast("bigint"))


def label_codes(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Codes 0, 1, ... for each text column's training levels in code-point order."""
    w = Window.partitionBy("column_name").orderBy("level")
    return level_counts(train, cols).select(
        "column_name", F.col("level").alias("value"),
        (F.row_number().over(w) - 1).cast("int").alias("code"))


def collect_levels(train: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Sorted training levels per column.

    An encoder holds all levels of its columns, so they are fetched for it.
    """
    levels: dict[str, list[str]] = {c: [] for c in cols}
    for row in level_counts(train, cols).select("column_name", "level").toLocalIterator():
        levels[row[0]].append(row[1])
    return {c: sorted(v) for c, v in levels.items()}


@dataclass
class Encoding:
    """The fitted coding of one feature set: stages, feature names and coded columns."""
    stages: list
    names: list[str]
    levels: dict[str, list[str]] = field(default_factory=dict)
    columns: list[str] = field(default_factory=list)


def build_encoding(fs: FeatureSet, levels: Mapping[str, list[str]]) -> Encoding:
    """Transformers that turn Gold columns into a ``features`` vector.

    Numeric nulls and NaN become 0.  Dummy coding drops the first level; a
    value unseen in training is coded as that dropped level.  Alphabetical
    codes are plain numbers (no category metadata), as a label encoder gives.
    """
    stages: list = []
    selects = ["*"]
    for c in fs.numeric:
        selects.append(f"nanvl(coalesce(CAST(`{c}` AS DOUBLE), 0D), 0D) AS `{c}__num`")
    for c in fs.label_coded:
        labs = levels[c]
        stages.append(StringIndexerModel.from_labels(
            labs, inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep"))
        selects.append(f"if(`{c}` IS NULL, 0D, `{c}__idx` + 0D) AS `{c}__num`")
    oh_inputs, oh_outputs = [], []
    for c in fs.one_hot:
        labs = levels[c]
        if not labs:
            continue
        ordered = labs[1:] + labs[:1]  # the first level last, where dropLast removes it
        stages.append(StringIndexerModel.from_labels(
            ordered, inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep"))
        selects.append(f"least(`{c}__idx`, {len(labs) - 1}D) AS `{c}__code`")
        oh_inputs.append(f"{c}__code")
        oh_outputs.append(f"{c}__vec")
    stages.append(SQLTransformer(statement=f"SELECT {', '.join(selects)} FROM __THIS__"))
    names, inputs = [], []
    for c in fs.inputs:
        if c in fs.numeric or c in fs.label_coded:
            inputs.append(f"{c}__num")
            names.append(c)
    if oh_inputs:
        stages.append(OneHotEncoder(inputCols=oh_inputs, outputCols=oh_outputs, dropLast=True))
        for c, out in zip([c for c in fs.one_hot if levels[c]], oh_outputs):
            inputs.append(out)
            names += [f"{c}_{lv}" for lv in levels[c][1:]]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    return Encoding(stages, names, dict(levels), [i for i in inputs if i not in oh_outputs] + oh_inputs)


# ---------------------------------------------------------------- estimators

def ridge_reg_param(train: DataFrame, alpha: float, label: str = "label") -> float:
    """Spark's ``regParam`` equal to a penalty ``alpha`` on unscaled coefficients.

    Spark minimises SSE / (2 n) + regParam / 2 * |b|^2 on a label scaled by its
    deviation; ``alpha * stddev_pop(y) / n`` makes that SSE + alpha * |b|^2.
    """
    s = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(label).alias("sd")).first()
    if not s["n"] or not s["sd"]:
        return 0.0
    return alpha * float(s["sd"]) / float(s["n"])


def estimators(fs: FeatureSet, ridge_param: float, seed: int = 42,
               levels: Mapping[str, Sequence[str]] | None = None) -> dict[str, object]:
    """The five regressors with the project's settings.

    ``levels`` are the training levels of text columns.  Trees consider every
    feature at each split.
    """
    text = {f"{c}__code": len(levels[c]) for c in fs.one_hot if levels and levels[c]}
    columns = ([f"{c}__num" for c in fs.inputs if c not in fs.one_hot], list(text), list(text.values()))
    return {
        "Linear_Regression": LinearRegression(regParam=0.0, solver="normal"),
        "Generalized_Linear_Ridge": LinearRegression(
            regParam=ridge_param, elasticNetParam=0.0, standardization=False, solver="normal"),
        "Decision_Tree": TreeRegressor(*columns, depth=10, seed=seed),
        "Random_Forest": TreeRegressor(*columns, count=50, depth=10, bagged=True, seed=seed),
        "Gradient_Boosted_Trees": TreeRegressor(*columns, count=50, depth=fs.boost_depth, rate=0.1, seed=seed),
    }


HYPERPARAMETERS = {
    "Linear_Regression": {},
    "Generalized_Linear_Ridge": {"alpha": 1.0},
    "Decision_Tree": {"max_depth": 10, "random_state": 42},
    "Random_Forest": {"n_estimators": 50, "max_depth": 10, "random_state": 42},
    "Gradient_Boosted_Trees": {"n_estimators": 50, "learning_rate": 0.1, "random_state": 42},
}


# ---------------------------------------------------------------- evaluation

def regression_metrics(scored: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """n, RMSE, MAE and R squared = 1 - SSE / SST in one aggregate; R squared is
    null when the label is constant."""
    err = F.col(label) - F.col(prediction)
    agg = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.avg(err * err).alias("mse"),
                     F.avg(F.abs(err)).alias("mae"),
                     F.sum(err * err).alias("sse"),
                     F.var_pop(label).alias("vy"))
    sst = F.col("vy") * F.col("n")
    return agg.select(F.col("n").cast("bigint").alias("n"), F.sqrt("mse").alias("rmse"),
                      F.col("mae"),
                      F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst).alias("r2"))


def residuals(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Residual = actual - predicted for every scored row."""
    return scored.withColumn("residual", F.col(label) - F.col(prediction))


def residual_stats(scored: DataFrame, label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """n, mean, population deviation, minimum and maximum of the residuals."""
    r = F.col(label) - F.col(prediction)
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(r).alias("mean_residual"),
                      F.stddev_pop(r).alias("std_residual"), F.min(r).alias("min_residual"),
                      F.max(r).alias("max_residual"))


def prediction_points(scored: DataFrame, keys: Sequence[str] = (), label: str = "label",
                      prediction: str = "prediction") -> DataFrame:
    """Actual, predicted and residual per row, with the ends of the ideal line
    (smallest and largest actual), taken in a first one-row pass."""
    ends = scored.agg(F.min(label).alias("lo"), F.max(label).alias("hi")).first()
    return scored.select(*keys, F.col(label).alias("actual"), F.col(prediction).alias("predicted"),
                         (F.col(label) - F.col(prediction)).alias("residual"),
                         F.lit(ends["lo"]).cast("double").alias("line_lo"),
                         F.lit(ends["hi"]).cast("double").alias("line_hi"))


def feature_weights(model: PipelineModel, names: Sequence[str]) -> list[tuple[str, float]]:
    """Impurity importance (trees, summing to 1) or absolute coefficient (linear)."""
    last = model.stages[-1]
    if hasattr(last, "featureImportances"):
        w = last.featureImportances.toArray()
    else:
        w = [abs(x) for x in last.coefficients.toArray()]
    return [(n, float(v)) for n, v in zip(names, w)]


def top_features(spark: SparkSession, weights: Mapping[str, Sequence[tuple[str, float]]],
                 k: int = 10) -> DataFrame:
    """The ``k`` heaviest features per model, ties by feature name."""
    rows = [(m, f, float(w)) for m, ws in weights.items() for f, w in ws]
    df = spark.createDataFrame(rows, "model_type string, feature string, weight double")
    rank = F.row_number().over(Window.partitionBy("model_type")
                               .orderBy(F.col("weight").desc(), "feature"))
    return (df.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("model_type", "rank", "feature", "weight"))


# ---------------------------------------------------------------- comparison

@dataclass
class Comparison:
    """Fitted models of one split, their metrics and feature names."""
    models: dict[str, PipelineModel]
    metrics: list[tuple]
    names: list[str]
    levels: dict[str, list[str]]
    train_rows: int
    test_rows: int

    def results(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            self.metrics,
            "model_type string, train_rows bigint, test_rows bigint, rmse double, "
            "mae double, r2 double")


def compare_models(train: DataFrame, test: DataFrame, preset: str | FeatureSet = "gold",
                   model_types: Sequence[str] = MODEL_TYPES, ridge_alpha: float = 1.0,
                   seed: int = 42) -> Comparison:
    """Fits each regressor on ``train`` and scores it on ``test``.

    The caller persists both sides.  Their features are coded once and cached;
    every fit and score reads the coded rows.  The trees are fitted together,
    beside the linear models.
    """
    fs = PRESETS[preset] if isinstance(preset, str) else preset
    text_cols = list(fs.one_hot) + list(fs.label_coded)
    levels = collect_levels(train, text_cols) if text_cols else {}
    enc = build_encoding(fs, levels)
    ests = estimators(fs, ridge_reg_param(train, ridge_alpha), seed, levels)
    coder = Pipeline(stages=enc.stages).fit(train)
    coded = [coder.transform(rows).select("features", "label", *enc.columns).persist(StorageLevel.MEMORY_AND_DISK)
             for rows in (train, test)]
    try:
        n_train, n_test = (rows.count() for rows in coded)
        trees = [name for name in model_types if isinstance(ests[name], TreeRegressor)]
        groups = [[name] for name in model_types if name not in trees] + ([trees] if trees else [])

        def fit(names: list[str]) -> list:
            return fit_together([ests[name] for name in names], coded[0]) if names is trees else [ests[names[0]].fit(coded[0])]

        fitted = {name: model for names, found in zip(groups, side_by_side(fit, groups)) for name, model in zip(names, found)}
        scores = side_by_side(lambda name: regression_metrics(fitted[name].transform(coded[1])).first(), model_types)
        models, metrics = {}, []
        for name, m in zip(model_types, scores):
            models[name] = PipelineModel(coder.stages + [fitted[name]])
            metrics.append((name, n_train, n_test, m["rmse"], m["mae"], m["r2"]))
    finally:
        for rows in coded:
            rows.unpersist()
    return Comparison(models, metrics, enc.names, levels, n_train, n_test)


def closed_form_line(train: DataFrame, x: str, y: str, alpha: float = 0.0) -> DataFrame:
    """One-feature least squares (``alpha`` = 0) or ridge on the unscaled slope:
    slope = Sxy / (Sxx + alpha), intercept = mean(y) - slope * mean(x)."""
    agg = train.agg(F.count(F.lit(1)).alias("n"), F.regr_sxx(y, x).alias("sxx"),
                    F.regr_sxy(y, x).alias("sxy"), F.avg(x).alias("mx"), F.avg(y).alias("my"))
    slope = F.try_divide(F.col("sxy"), F.col("sxx") + F.lit(alpha))
    slope = F.when(F.col("sxx") + F.lit(alpha) != 0, slope)
    return agg.select(F.col("n").cast("bigint").alias("n"), slope.alias("slope"),
                      (F.col("my") - slope * F.col("mx")).alias("intercept"))

