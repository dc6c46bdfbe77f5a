"""Regression trees over coded columns, grown level by level on Spark.

A row keeps one small code per column: the bin of a number, or the level of a
dummy-coded text.  Each pass counts rows and sums labels per tree node, column
and code; the sums are shuffled by node, where the best split is chosen.  The
dummies of a text column share its counts, so a row costs as much with ten
levels as with thousands, while every dummy stays a candidate at each split.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import DenseVector
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32
BLOCK_ROWS = 1 << 18
# Nodes whose sums travel together.
NODE_GROUP = 64
# Cells that columns may share when they are counted together; they fit a core's cache.
SHARED_CELLS = 1 << 13
# Levels whose splits are applied one by one to all rows.
TOP_LEVELS = 5


@dataclass(frozen=True)
class Coding:
    """How columns become codes.  ``thresholds`` part the numbers of each numeric
    column; ``levels`` counts each text column's levels, the last without a dummy."""
    numeric: tuple[str, ...]
    thresholds: tuple[tuple[float, ...], ...]
    text: tuple[str, ...] = ()
    levels: tuple[int, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [*self.numeric, *self.text]

    @property
    def widths(self) -> list[int]:
        """Number of codes per column."""
        return [len(t) + 1 for t in self.thresholds] + list(self.levels)

    def codes(self, columns: Sequence[pd.Series]) -> np.ndarray:
        """One row of codes per column."""
        n = len(self.numeric)
        found = [np.searchsorted(np.array(t), c.to_numpy(), "left") for t, c in zip(self.thresholds, columns[:n])]
        return np.array(found + [c.to_numpy() for c in columns[n:]], dtype=np.min_scalar_type(max(self.widths)))

    def splits(self) -> np.ndarray:
        """Candidate splits: column, and the lowest and highest code that go right."""
        found = [(j, b + 1, len(t)) for j, t in enumerate(self.thresholds) for b in range(len(t))]
        found += [(len(self.numeric) + j, k, k) for j, n in enumerate(self.levels) for k in range(n - 1)]
        return np.array(found + [(0, 1, 0)])  # the last one parts nothing

    def features(self) -> np.ndarray:
        """The feature that each candidate split looks at."""
        found = [j for j, t in enumerate(self.thresholds) for _ in t]
        return np.array(found + [len(self.numeric) + k for k in range(sum(n - 1 for n in self.levels))] + [0])


def learn_coding(rows: DataFrame, numeric: Sequence[str], text: Sequence[str] = (), levels: Sequence[int] = ()) -> Coding:
    """Bins for the numeric columns: one per value if there are few, else of about equal size."""
    sizes = rows.agg(*[F.approx_count_distinct(c).alias(c) for c in numeric]).first()
    shares = F.array(*[F.lit(i / BINS) for i in range(1, BINS)])
    found = rows.agg(*[F.collect_set(c).alias(c) if sizes[c] <= BINS else F.percentile_approx(c, shares, F.lit(10_000)).alias(c)
                       for c in numeric]).first()
    values = {c: sorted(set(found[c] or [])) for c in numeric}
    parts = [tuple((a + b) / 2 for a, b in zip(v, v[1:])) if sizes[c] <= BINS else tuple(v) for c, v in values.items()]
    return Coding(tuple(numeric), tuple(parts), tuple(text), tuple(levels))


class Trees:
    """Binary trees of limited depth.  The children of node i are 2i + 1 and 2i + 2."""

    def __init__(self, count: int, depth: int):
        shape = (count, 2 ** (depth + 1) - 1)
        self.depth = depth
        self.column, self.low, self.high = np.zeros(shape, np.int32), np.ones(shape, np.int32), np.zeros(shape, np.int32)
        # A leaf leads to itself.
        self.left = np.tile(np.arange(shape[1], dtype=np.int32), (count, 1))
        self.feature, self.gain, self.value = np.zeros(shape, np.int32), np.zeros(shape), np.zeros(shape)

    def __len__(self) -> int:
        return len(self.left)

    def nodes_of(self, tree: int, codes: np.ndarray, steps: int) -> np.ndarray:
        """The node that each row reaches after some steps from the root."""
        node, rows = np.zeros(codes.shape[1], np.uint8), np.arange(codes.shape[1])
        column, low, high, left = self.column[tree], self.low[tree], self.high[tree], self.left[tree]
        # Near the root, a comparison of whole columns per split is faster than looking up each row's split.
        for i in range(2 ** min(steps, TOP_LEVELS) - 1):
            if left[i] != i:
                code = codes[column[i]]
                right = (code >= low[i]) & (code <= high[i])
                node += (node == i) * (right + np.uint8(left[i] - i))
        node = node.astype(np.int32)
        flat, start = codes.ravel(), column.astype(np.intp) * codes.shape[1]
        for _ in range(steps - TOP_LEVELS):
            code = flat.take(start.take(node) + rows)
            node = left.take(node) + ((code >= low.take(node)) & (code <= high.take(node)))
        return node

    def predict(self, tree: int, codes: np.ndarray) -> np.ndarray:
        return self.value[tree][self.nodes_of(tree, codes, self.depth)]


def pack(rows: DataFrame, coding: Coding, label: str) -> RDD:
    """Blocks of (number, codes, labels), which passes read as arrays."""
    def blocks(number: int, records: Iterator) -> Iterator:
        for i, r in enumerate(records):
            labels = np.frombuffer(r.labels)
            yield (number, i), np.frombuffer(r.codes, r.kind).reshape(-1, len(labels)), labels

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0

        def block() -> pd.DataFrame:
            codes = np.concatenate([c for c, _ in waiting], axis=1)
            return pd.DataFrame({"codes": [codes.tobytes()], "kind": [codes.dtype.str],
                                 "labels": [np.concatenate([y for _, y in waiting]).tobytes()]})
        for frame in frames:
            waiting.append((coding.codes([frame[c] for c in coding.columns]), frame[label].to_numpy(np.float64)))
            size += len(frame)
            if size >= BLOCK_ROWS:
                yield block()
                waiting, size = [], 0
        if size:
            yield block()

    packed = rows.select(*coding.columns, label).mapInPandas(encode, "codes binary, kind string, labels binary")
    packed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Each task packs one partition; several are gathered only once they are small.
        packed.count()
        # Every task sends sums of all nodes, so there are no more tasks than cores.
        gathered = packed.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
        found = gathered.rdd.mapPartitionsWithIndex(blocks).persist(StorageLevel.MEMORY_AND_DISK)
        found.count()
    finally:
        packed.unpersist()
    return found


def shared_columns(widths: Sequence[int], cells: int) -> list[list[int]]:
    """Groups of columns whose combined codes need at most ``cells`` cells, or of a single column."""
    groups: list[list[int]] = []
    for j in sorted(range(len(widths)), key=lambda j: -widths[j]):
        group = next((g for g in groups if math.prod(widths[k] for k in g) * widths[j] <= cells), None)
        if group is None:
            groups.append([j])
        else:
            group.append(j)
    return groups


def node_sums(coding: Coding, codes: np.ndarray, node: np.ndarray, weights: np.ndarray | None, labels: np.ndarray,
              nodes: int) -> np.ndarray:
    """Rows and label sums by node and code, all columns side by side.

    Rows are counted by the combined codes of several columns, whose cells are then added up per column.
    Labels are summed per column: in another order, rounding would decide between equally good splits.
    """
    widths, rows = coding.widths, {}
    node = node.astype(np.uint16 if nodes * max(widths) < 1 << 16 else np.intp)
    for group in shared_columns(widths, SHARED_CELLS // nodes):
        cell, shape = node, (nodes, *[widths[j] for j in group])
        for j in group:
            cell = cell * widths[j] + codes[j]
        cells = np.bincount(cell, weights, math.prod(shape)).reshape(shape)
        for axis, j in enumerate(group, 1):
            rows[j] = cells.sum(axis=tuple(a for a in range(1, len(shape)) if a != axis))
    sums = [np.bincount(node * width + column, labels, nodes * width).reshape(nodes, width)
            for column, width in zip(codes, widths)]
    return np.array([np.concatenate([rows[j] for j in range(len(widths))], axis=1), np.concatenate(sums, axis=1)], dtype=np.float64)


def best_splits(coding: Coding, sums: np.ndarray) -> np.ndarray:
    """Per node: best candidate, its gain, and rows and label sums to the left and right."""
    ends = np.cumsum(coding.widths)
    total = sums[:, :, :ends[0]].sum(axis=2)
    right = []
    for j, (end, width) in enumerate(zip(ends, coding.widths)):
        cells = sums[:, :, end - width:end]
        right.append((total[:, :, None] - cells.cumsum(axis=2) if j < len(coding.numeric) else cells)[:, :, :-1])
    right = np.concatenate([*right, np.zeros((*total.shape, 1))], axis=2)
    left = total[:, :, None] - right
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = right[1] ** 2 / right[0] + left[1] ** 2 / left[0] - (total[1] ** 2 / total[0])[:, None]
    gain[(right[0] < 1) | (left[0] < 1)] = 0.0
    best = gain.argmax(axis=1)
    at = np.arange(len(best))
    return np.column_stack([best, gain[at, best], left[0][at, best], left[1][at, best], right[0][at, best], right[1][at, best]])


def bootstrap(seed: int, number: tuple[int, int], tree: int, rows: int) -> np.ndarray:
    """How often a tree draws each row: Poisson counts, the same in every pass."""
    chances = np.exp(-1.0) * np.cumsum(1 / np.cumprod([1, *range(1, 9)]))
    counts = np.searchsorted(chances, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float64)
    return counts[np.random.default_rng([seed, *number, tree]).integers(0, 1 << 16, rows, np.uint16)]


def grow(blocks: RDD, coding: Coding, count: int, depth: int, seed: int | None = None) -> Trees:
    """Grows ``count`` trees together; with a ``seed``, each on its own bootstrap of the rows."""
    trees, splits, features = Trees(count, depth), coding.splits(), coding.features()
    nodes = [np.array([0])] * count
    for level in range(depth):
        def sums(block: tuple, level: int = level, nodes: list = nodes) -> Iterator:
            number, all_codes, all_labels = block
            for tree, wanted in enumerate(nodes):
                if not len(wanted):
                    continue
                codes, labels, weights = all_codes, all_labels, None
                if seed is not None:
                    weights = bootstrap(seed, number, tree, len(labels))
                    drawn = np.flatnonzero(weights)
                    codes, weights = codes.take(drawn, axis=1), weights.take(drawn)
                    labels = labels.take(drawn) * weights
                place = np.full(trees.left.shape[1], -1)
                place[wanted] = np.arange(len(wanted))
                node = place[trees.nodes_of(tree, codes, level)]
                if node.min(initial=0) < 0:
                    inside = np.flatnonzero(node >= 0)
                    node, codes, labels = node.take(inside), codes.take(inside, axis=1), labels.take(inside)
                    weights = None if weights is None else weights[inside]
                found = node_sums(coding, codes, node, weights, labels, len(wanted))
                for first in range(0, len(wanted), NODE_GROUP):
                    yield (tree, first), found[:, first:first + NODE_GROUP]

        groups = sum(-(-len(wanted) // NODE_GROUP) for wanted in nodes)
        best = (blocks.flatMap(sums).reduceByKey(np.add, min(groups, blocks.context.defaultParallelism))
                .mapValues(lambda s: best_splits(coding, s)).collect())
        following: list[list] = [[] for _ in range(count)]
        for (tree, first), rows in best:
            for node, (split, gain, n_left, y_left, n_right, y_right) in zip(nodes[tree][first:first + NODE_GROUP], rows):
                if node == 0:
                    trees.value[tree, 0] = (y_left + y_right) / max(n_left + n_right, 1)
                # Rounding alone is no gain.
                if gain <= 1e-12 * (abs(y_left) + abs(y_right)) ** 2 / (n_left + n_right) or gain <= 0:
                    continue
                split, left = int(split), 2 * node + 1
                trees.column[tree, node], trees.low[tree, node], trees.high[tree, node] = splits[split]
                trees.feature[tree, node], trees.gain[tree, node], trees.left[tree, node] = features[split], gain, left
                trees.value[tree, left], trees.value[tree, left + 1] = y_left / n_left, y_right / n_right
                following[tree] += [child for child, n in ((left, n_left), (left + 1, n_right)) if n > 1]
        nodes = [np.array(sorted(f), dtype=np.int64) for f in following]
        if not any(map(len, nodes)):
            break
    return trees


def boost(blocks: RDD, coding: Coding, rounds: int, depth: int, rate: float) -> list[Trees]:
    """Fits each tree to what the ones before it leave of the labels; all but the first count by ``rate``."""
    found, rest, before = [], blocks, None
    for i in range(rounds):
        tree = grow(rest, coding, 1, depth)
        tree.value *= rate if i else 1.0
        found.append(tree)
        if before is not None:
            before.unpersist()
        before = rest if i else None
        rest = rest.map(lambda b, tree=tree: (b[0], b[1], b[2] - tree.predict(0, b[1]))).persist(StorageLevel.MEMORY_AND_DISK)
    for state in (before, rest):
        if state is not None:
            state.unpersist()
    return found


class TreeRegressor(Estimator):
    """One tree, a forest on bootstraps of the rows (``bagged``) or boosted trees (``rate``).

    Reads coded columns: numbers, and level indices of dummy-coded text.
    """

    def __init__(self, numeric: Sequence[str], text: Sequence[str] = (), levels: Sequence[int] = (), count: int = 1,
                 depth: int = 10, bagged: bool = False, rate: float | None = None, seed: int = 42, label: str = "label"):
        super().__init__()
        self.numeric, self.text, self.levels, self.label = numeric, text, levels, label
        self.count, self.depth, self.bagged, self.rate, self.seed = count, depth, bagged, rate, seed

    def _fit(self, dataset: DataFrame) -> TreeModel:
        return fit_together([self], dataset)[0]

    def fit_packed(self, blocks: RDD, coding: Coding) -> TreeModel:
        """Fits rows that ``pack`` prepared."""
        if self.rate is not None:
            return TreeModel(coding, boost(blocks, coding, self.count, self.depth, self.rate), mean=False)
        return TreeModel(coding, [grow(blocks, coding, self.count, self.depth, self.seed if self.bagged else None)])


def fit_together(regressors: Sequence[TreeRegressor], rows: DataFrame) -> list[TreeModel]:
    """Fits regressors of the same columns and label on rows that are coded and packed once.

    They share the cluster, since boosting has many short jobs that leave cores idle.
    """
    first = regressors[0]
    coding = learn_coding(rows, first.numeric, first.text, first.levels)
    blocks = pack(rows, coding, first.label)
    try:
        with ThreadPoolExecutor(len(regressors)) as pool:
            return list(pool.map(lambda r: r.fit_packed(blocks, coding), regressors))
    finally:
        blocks.unpersist()


class TreeModel(Model, MLReadable, MLWritable):
    """Fitted trees, whose predictions are averaged (``mean``) or added up."""

    def __init__(self, coding: Coding | None = None, groups: Sequence[Trees] = (), mean: bool = True):
        super().__init__()
        self.coding, self.groups, self.mean = coding, list(groups), mean

    @property
    def featureImportances(self) -> DenseVector:
        """Share of each feature in the decrease of squared error; trees of a mean count alike."""
        size = len(self.coding.numeric) + sum(n - 1 for n in self.coding.levels)
        found = np.zeros(size)
        for trees in self.groups:
            for feature, gain in zip(trees.feature, trees.gain):
                found += np.bincount(feature, gain, size) / ((gain.sum() or 1.0) if self.mean else 1.0)
        return DenseVector(found / (found.sum() or 1.0))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        coding, groups, scale = self.coding, self.groups, sum(map(len, self.groups)) if self.mean else 1

        @F.pandas_udf("double")
        def predict(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for columns in parts:
                codes = coding.codes(columns)
                yield pd.Series(sum(g.predict(t, codes) for g in groups for t in range(len(g))) / scale)
        return dataset.withColumn("prediction", predict(*coding.columns))

    def write(self) -> MLWriter:
        return TreeModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return TreeModelReader()


NODE_ARRAYS = {"column": "int", "low": "int", "high": "int", "left": "int", "feature": "int", "gain": "double", "value": "double"}


class TreeModelWriter(MLWriter):
    """Stores the coding with the metadata, and one row per tree."""

    def __init__(self, model: TreeModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        m = self.model
        DefaultParamsWriter.saveMetadata(m, path, self.sparkSession, {"coding": vars(m.coding), "mean": m.mean})
        rows = [(i, g.depth, *[getattr(g, a)[t].tolist() for a in NODE_ARRAYS]) for i, g in enumerate(m.groups) for t in range(len(g))]
        schema = "position int, depth int, " + ", ".join(f"{a} array<{kind}>" for a, kind in NODE_ARRAYS.items())
        self.sparkSession.createDataFrame([(i, *r[1:]) for i, r in enumerate(rows)], schema).write.parquet(f"{path}/trees")


class TreeModelReader(MLReader):
    """Loads what ``TreeModelWriter`` stored."""

    def load(self, path: str) -> TreeModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        groups = []
        for row in self.sparkSession.read.parquet(f"{path}/trees").orderBy("position").collect():
            trees = Trees(1, row.depth)
            for name in NODE_ARRAYS:
                setattr(trees, name, np.array([row[name]], getattr(trees, name).dtype))
            groups.append(trees)
        coding = Coding(**{k: tuple(tuple(x) if isinstance(x, list) else x for x in v) for k, v in metadata["coding"].items()})
        return TreeModel(coding, groups, metadata["mean"])._resetUid(metadata["uid"])
