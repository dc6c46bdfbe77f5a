"""Chooses the depth of the boosted model by cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from itertools import product

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabline.operators.models import FeatureSet, build_encoding, collect_levels, estimators, regression_metrics

BOOSTED = "Gradient_Boosted_Trees"


@dataclass
class FoldScore:
    """How a depth did on one fold, after a fit on all others."""
    max_depth: int
    fold: int
    fit_rows: int
    fold_rows: int
    rmse: float | None


@dataclass
class TunedModel:
    """The model of the chosen depth, fitted on all training rows."""
    scores: list[FoldScore]
    cv_rmse: dict[int, float | None]
    max_depth: int
    model: PipelineModel
    names: list[str]
    train_rows: int


def mean_rmse(scores: Sequence[FoldScore], depth: int) -> float | None:
    """Mean error of a depth over its folds; null if no fold could be scored."""
    found = [s.rmse for s in scores if s.max_depth == depth and s.rmse is not None]
    return sum(found) / len(found) if found else None


def tune_boosted(train: DataFrame, features: FeatureSet, depths: Sequence[int], fold: str = "fold",
                 seed: int = 42, parallel_fits: int = 5) -> TunedModel:
    """Fits each depth once per fold, then the best one on all rows of ``train``.

    The smallest mean error wins, on a tie the smaller depth.  Features are coded
    once for all fits, with the categories of all training rows; the codes follow the
    alphabet and know no label.  A single fold leaves nothing to fit on and has no
    error.  ``parallel_fits`` fits share the cluster, since each has many short jobs.
    """
    text = [*features.one_hot, *features.label_coded]
    levels = collect_levels(train, text) if text else {}
    encoding = build_encoding(features, levels)
    coder = Pipeline(stages=encoding.stages).fit(train)
    coded = coder.transform(train).select("label", fold, *encoding.columns).persist(StorageLevel.MEMORY_AND_DISK)

    def boosted(depth: int):
        return estimators(replace(features, boost_depth=depth), 0.0, seed, levels)[BOOSTED]

    try:
        sizes = {r[fold]: r["count"] for r in coded.groupBy(fold).count().orderBy(fold).collect()}
        total = sum(sizes.values())

        def score(case: tuple[int, int]) -> FoldScore:
            depth, number = case
            rmse = None
            if sizes[number] < total:
                fitted = boosted(depth).fit(coded.where(F.col(fold) != number))
                rmse = regression_metrics(fitted.transform(coded.where(F.col(fold) == number))).first()["rmse"]
            return FoldScore(depth, number, total - sizes[number], sizes[number], rmse)

        with ThreadPoolExecutor(parallel_fits) as pool:
            scores = list(pool.map(score, product(sorted(depths), sizes)))
        means = {depth: mean_rmse(scores, depth) for depth in sorted(depths)}
        best = min(means, key=lambda d: (means[d] is None, means[d] or 0.0, d))
        model = PipelineModel(coder.stages + [boosted(best).fit(coded)])
    finally:
        coded.unpersist()
    return TunedModel(scores, means, best, model, encoding.names, total)
