"""Forests and boosting of regression trees, fitted on rows spread over many tasks.

Every feature is cut into at most BINS + 1 ranges. Nodes with many rows are split by
histograms summed over all tasks. Once a node of a forest holds no more than NODE_ROWS rows,
these move to one task, which grows the rest of the branch. So no task sees more rows
than that, and deep levels cost no pass each. On labels 0 and 1 the squared
loss chooses the same splits as the Gini impurity, and a leaf's mean is the share of label 1.
"""

from __future__ import annotations

import base64
import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, TaskContext, keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ship_package, work_path
from ledgerlens.sources.tables import read_table, write_table

BINS = 32
NODE_ROWS = 100_000
#: A split must gain more than this part of the node's sum of squares, which rounding alone doesn't reach.
ROUNDING = 1e-12
_TREES_A_BATCH = 32
_TREES_A_SUM = 10


@dataclass
class Trees:
    """Nodes of all trees in one set of arrays. A row goes to `child`, or to the node after it if its range lies above `cut`; a leaf is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    value: np.ndarray

    @classmethod
    def leaves(cls, count: int) -> Trees:
        at = np.arange(count)
        return cls(at, np.zeros(count, np.uint8), np.full(count, 255, np.uint8), at.copy(), np.zeros(count))

    def add(self, feature, cut, child, value) -> None:
        self.feature, self.cut = np.append(self.feature, feature).astype(np.uint8), np.append(self.cut, cut).astype(np.uint8)
        self.child, self.value = np.append(self.child, child), np.append(self.value, value)

    def split(self, node: int, feature: int, cut: int, left: float, right: float) -> tuple[int, int]:
        """Turn a leaf into a split with two new leaves of these values."""
        at = len(self.child)
        self.feature[node], self.cut[node], self.child[node] = feature, cut, at
        self.add([0, 0], [255, 255], [at, at + 1], [left, right])
        return at, at + 1

    def leaf_of(self, codes: np.ndarray, root: int) -> np.ndarray:
        at, rows = np.full(len(codes), root), np.arange(len(codes))
        while True:
            below = self.child[at] + (codes[rows, self.feature[at]] > self.cut[at])
            if np.array_equal(below, at):
                return at
            at = below

    def total(self, codes: np.ndarray, before: np.ndarray | float = 0.0) -> np.ndarray:
        """Sum of all trees' values for each row, added to `before`."""
        return sum((self.value[self.leaf_of(codes, r)] for r in self.roots), np.zeros(len(codes)) + before)


def ranges_of(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """The range that each feature of each row falls in; NaN counts as the largest value."""
    return np.stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(edges)], axis=1).astype(np.uint8)


def histograms(columns: np.ndarray, node: np.ndarray, nodes: int, sums: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For one feature after the other, each with a row in `columns`: sums per node and range, of each column in `sums`."""
    start, size = node * (BINS + 1), nodes * (BINS + 1)
    for ranges in columns:
        keys = start + ranges
        yield np.stack([np.bincount(keys, s, size) for s in sums]).reshape(-1, nodes, BINS + 1)


def best_splits(found: Iterable[np.ndarray], tried: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature, cut and gain of each node's best split among the features tried; gain 0 where none helps.

    `found` gives the features' histograms. Only one feature's are looked at together, so that deep
    levels with thousands of nodes stay small in memory.
    """
    for i, hist in enumerate(found):
        w, s = hist[:2].cumsum(axis=2)
        if not i:
            whole = w[:, -1:], s[:, -1:]
            feature, cut, most = np.zeros(len(w), np.int64), np.zeros(len(w), np.int64), np.zeros(len(w))
        at = np.arange(len(w)) if tried is None else np.flatnonzero(tried[:, i])
        all_w, all_s, w, s = (v[at] for v in (*whole, w[:, :-1], s[:, :-1]))
        least = 1e-9 * all_w
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where((w > least) & (all_w - w > least), s**2 / w + (all_s - s) ** 2 / (all_w - w) - all_s**2 / all_w, 0.0)
        best = gain.argmax(axis=1)
        gain = gain[np.arange(len(at)), best]
        more = gain > most[at]
        feature[at[more]], cut[at[more]], most[at[more]] = i, best[more], gain[more]
    scale = whole[1][:, 0] ** 2 / np.maximum(whole[0][:, 0], 1e-300)
    return feature, cut, np.where(most > ROUNDING * scale, most, 0.0)


def _tried(nodes: int, width: int, count: int, rng: np.random.Generator) -> np.ndarray | None:
    """For each node, which `count` of the features are tried; None for all."""
    return None if count >= width else rng.random((nodes, width)).argsort(axis=1) < count


def _tried_at(node: int, width: int, count: int, seed: int) -> np.ndarray | None:
    """The features tried at one node that all tasks split together."""
    return _tried(1, width, count, np.random.default_rng([seed, node]))


def grow(codes: np.ndarray, w: np.ndarray, wy: np.ndarray, depth: int, count: int, rng: np.random.Generator) -> tuple:
    """A branch of at most `depth` levels of splits as (feature, cut, child, value), and the gain of each feature."""
    node, nodes, first, width = np.zeros(len(w), np.int64), 1, 0, codes.shape[1]
    columns = np.ascontiguousarray(codes.T)
    levels, gains = [], np.zeros(width)
    for level in range(depth + 1):
        feature, cut, child = np.zeros(nodes, np.int64), np.full(nodes, 255), first + np.arange(nodes)
        value = np.bincount(node, wy, nodes) / np.bincount(node, w, nodes)
        levels.append((feature, cut, child, value))
        if level == depth:
            break
        f, c, gain = best_splits(histograms(columns, node, nodes, [w, wy]), _tried(nodes, width, count, rng))
        split = np.flatnonzero(gain)
        if not len(split):
            break
        feature[split], cut[split], child[split] = f[split], c[split], first + nodes + 2 * np.arange(len(split))
        gains += np.bincount(f[split], gain[split], width)
        place = np.full(nodes, -1)
        place[split] = np.arange(len(split))
        kept = np.flatnonzero(place[node] >= 0)
        if len(kept) < len(node):
            columns, w, wy, node = columns[:, kept], w[kept], wy[kept], node[kept]
        node = 2 * place[node] + (columns[feature[node], np.arange(len(node))] > cut[node])
        first, nodes = first + nodes, 2 * len(split)
    return *(np.concatenate(part) for part in zip(*levels)), gains


@dataclass
class _Block:
    """Some hundreds or thousands of rows: ranges of their features, weights and labels."""

    number: int
    codes: np.ndarray
    w: np.ndarray
    y: np.ndarray

    def drawn(self, seed: int, tree: int) -> np.ndarray:
        """How often each row is drawn, with replacement, for a tree."""
        return np.random.default_rng([seed, tree, self.number]).poisson(1.0, len(self.w))


def _block(r) -> _Block:
    w = np.frombuffer(r.w)
    return _Block(r.number, np.frombuffer(r.codes, np.uint8).reshape(len(w), -1), w, np.frombuffer(r.y))


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[_Block]:
    for batch in batches:
        yield from map(_block, batch.itertuples(index=False))


def stored_blocks(prepared: DataFrame, label: str, weight: str | None) -> tuple[DataFrame, list[np.ndarray]]:
    """The rows packed into blocks, written so that every pass sees the same ones, and the edges between each feature's ranges."""
    spark = prepared.sparkSession
    ship_package(spark)
    rows = prepared.select(
        vector_to_array("features").alias("x"), F.col(label).cast("double").alias("y"), (F.col(weight) if weight else F.lit(1.0)).cast("double").alias("w")
    )
    width = len(rows.first()["x"])
    at = [i / BINS for i in range(BINS)]
    found = rows.agg(*[F.struct(F.percentile_approx(F.col("x")[i], at, 10000), F.max(F.col("x")[i])) for i in range(width)]).first()
    edges = [np.unique([v for v in quantiles if v < most]) for quantiles, most in found]

    def pack(batches):
        part = TaskContext.get().partitionId()
        for i, b in enumerate(b for b in batches if len(b)):
            codes = ranges_of(np.stack(b["x"]), edges)
            yield pd.DataFrame({"number": [(part << 32) + i], "codes": [codes.tobytes()], "w": [b["w"].to_numpy(float).tobytes()], "y": [b["y"].to_numpy(float).tobytes()]})

    out = work_path(spark, "tree_rows")
    dealt = rows.repartition(spark.sparkContext.defaultParallelism)
    write_table(dealt.mapInPandas(pack, "number long, codes binary, w binary, y binary"), out)
    return read_table(spark, out).persist(StorageLevel.MEMORY_AND_DISK), edges


_SPLIT = "node long, feature int, cut int, gain double, w double, s double, n double, left_w double, left_s double, left_n double"


def _found_split(parts: pd.DataFrame, width: int, count: int, seed: int) -> pd.DataFrame:
    """The best split of one node from its histograms, and weight, weighted labels and rows of the node and of its left side."""
    node = int(parts["node"].iloc[0])
    hist = sum(np.frombuffer(h) for h in parts["hist"]).reshape(width, 3, 1, BINS + 1)
    f, c, gain = (v[0] for v in best_splits(hist, _tried_at(node, width, count, seed)))
    below = lambda feature, cut: hist[feature, :, 0].cumsum(axis=1)[:, cut]
    return pd.DataFrame([(node, int(f), int(c), gain, *below(0, -1), *below(f, c))], columns=[c.split()[0] for c in _SPLIT.split(", ")])


def fit_forest(prepared: DataFrame, label: str, weight: str | None, trees: int, depth: int, count: int | None, seed: int) -> tuple[Trees, list[np.ndarray], np.ndarray]:
    """Trees on rows drawn with replacement, `count` features tried at each node (None: the root of their number), the edges of the ranges, and each feature's importance."""
    blocks, edges = stored_blocks(prepared, label, weight)
    try:
        width = len(edges)
        count = count or int(np.ceil(np.sqrt(width)))
        forest, gains = Trees.leaves(trees), np.zeros((trees, width))
        levels, owner = dict.fromkeys(range(trees), 0), {t: t for t in range(trees)}  # of the leaves so far
        rows = blocks.agg(F.sum(F.length("w") / 8)).first()[0]
        large = set(range(trees)) if rows > NODE_ROWS else set()
        while large:
            of_tree: dict[int, list[int]] = {}
            for node in sorted(large):
                of_tree.setdefault(owner[node], []).append(node)
            splits = _large_splits(blocks, forest, of_tree, width, count, seed).toPandas().sort_values("node")  # however Spark dealt them
            for r in splits.itertuples(index=False):
                large.discard(r.node)
                if not r.gain:
                    forest.value[r.node] = r.s / r.w
                    del levels[r.node]
                    continue
                sides = forest.split(r.node, r.feature, r.cut, r.left_s / r.left_w, (r.s - r.left_s) / (r.w - r.left_w))
                level, tree = levels.pop(r.node) + 1, owner[r.node]
                gains[tree, r.feature] += r.gain
                for side, n in zip(sides, (r.left_n, r.n - r.left_n)):
                    owner[side] = tree
                    if level < depth:
                        levels[side] = level
                        if n > NODE_ROWS:
                            large.add(side)
        parts, at = [], len(forest.child)
        for r in _branches(blocks, forest, levels, depth, width, count, seed).toPandas().itertuples(index=False):
            feature, cut, child, value = (np.frombuffer(b, t) for b, t in ((r.feature, np.uint8), (r.cut, np.uint8), (r.child, np.int32), (r.value, float)))
            place = np.append(r.node, at + np.arange(len(child) - 1))  # the branch starts in the leaf's place
            forest.feature[r.node], forest.cut[r.node], forest.child[r.node], forest.value[r.node] = feature[0], cut[0], place[child[0]], value[0]
            parts.append((feature[1:], cut[1:], place[child[1:]], value[1:]))
            at += len(child) - 1
            gains[owner[r.node]] += np.frombuffer(r.gains)
        if parts:
            forest.add(*(np.concatenate(p) for p in zip(*parts)))
    finally:
        blocks.unpersist()
    sums = gains.sum(axis=1, keepdims=True)
    shares = np.divide(gains, sums, out=np.zeros_like(gains), where=sums > 0).sum(axis=0)
    forest.value /= trees
    return forest, edges, shares / max(shares.sum(), 1e-300)


def _large_histograms(blocks: Iterable[_Block], forest: Trees, large: dict[int, list[int]], width: int, count: int, seed: int) -> dict[int, np.ndarray]:
    """Histograms of the leaves in `large`, which names them by tree; other trees and features that a leaf doesn't try are left out."""
    total = {node: np.zeros((width, 3, 1, BINS + 1)) for nodes in large.values() for node in nodes}
    tried = {node: _tried_at(node, width, count, seed) for node in total}
    wanted = {node: np.arange(width) if t is None else np.union1d(0, np.flatnonzero(t)) for node, t in tried.items()}  # the first tells the node's sums
    for b in blocks:
        columns = np.ascontiguousarray(b.codes.T)
        for tree, nodes in large.items():
            times, leaf = b.drawn(seed, tree), forest.leaf_of(b.codes, tree)
            for node in nodes:
                at = np.flatnonzero((leaf == node) & (times > 0))
                w = times[at] * b.w[at]
                found = histograms(columns[np.ix_(wanted[node], at)], np.zeros(len(at), np.int64), 1, [w, w * b.y[at], times[at]])
                for feature, sums in zip(wanted[node], found):
                    total[node][feature] += sums
    return total


def _large_splits(blocks: DataFrame, forest: Trees, large: dict[int, list[int]], width: int, count: int, seed: int) -> DataFrame:
    """The best split of each leaf in `large`."""

    def run(batches):
        for node, hist in _large_histograms(_blocks(batches), forest, large, width, count, seed).items():
            yield pd.DataFrame({"node": [node], "hist": [hist.tobytes()]})

    return blocks.mapInPandas(run, "node long, hist binary").groupBy("node").applyInPandas(lambda parts: _found_split(parts, width, count, seed), _SPLIT)


def _branches(blocks: DataFrame, forest: Trees, levels: dict[int, int], depth: int, width: int, count: int, seed: int) -> DataFrame:
    """The branch below each leaf in `levels`, grown where its rows meet."""

    def deal(batches):
        for b in _blocks(batches):
            rows = []
            for tree in range(len(forest.roots)):
                times, leaf = b.drawn(seed, tree), forest.leaf_of(b.codes, tree)
                for node in np.unique(leaf[times > 0]).tolist():
                    if node in levels:
                        at = np.flatnonzero((leaf == node) & (times > 0))
                        w = times[at] * b.w[at]
                        rows.append((node, b.number, b.codes[at].tobytes(), w.tobytes(), (w * b.y[at]).tobytes()))
                if rows and (tree + 1) % _TREES_A_BATCH == 0:
                    yield pd.DataFrame(rows, columns=["node", "number", "codes", "w", "wy"])
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=["node", "number", "codes", "w", "wy"])

    def finish(parts):
        node, parts = int(parts["node"].iloc[0]), parts.sort_values("number")
        w, wy = np.frombuffer(b"".join(parts["w"])), np.frombuffer(b"".join(parts["wy"]))
        codes = np.frombuffer(b"".join(parts["codes"]), np.uint8).reshape(len(w), width)
        feature, cut, child, value, gains = grow(codes, w, wy, depth - levels[node], count, np.random.default_rng([seed, node]))
        packed = (feature.astype(np.uint8), cut.astype(np.uint8), child.astype(np.int32), value, gains)
        return pd.DataFrame([(node, *(p.tobytes() for p in packed))], columns=["node", "feature", "cut", "child", "value", "gains"])

    dealt = blocks.mapInPandas(deal, "node long, number long, codes binary, w binary, wy binary")
    return dealt.groupBy("node").applyInPandas(finish, "node long, feature binary, cut binary, child binary, value binary, gains binary")


def fit_boosting(prepared: DataFrame, label: str, trees: int, depth: int, rate: float, seed: int) -> tuple[Trees, list[np.ndarray]]:
    """Trees that each take `rate` of what those before them leave of the label, the first being its mean, and the edges of the ranges.

    Every level of a tree is one pass over the rows. The trees' sum is cached
    every _TREES_A_SUM trees; it follows from the stored rows and the trees so far, so a lost
    executor takes nothing with it.
    """
    blocks, edges = stored_blocks(prepared, label, None)
    cached = []
    try:
        width = len(edges)
        model = Trees.leaves(1)
        model.value[0] = prepared.agg(F.avg(F.col(label).cast("double"))).first()[0]
        for number in range(trees):
            if number % _TREES_A_SUM == 0:
                counted = len(model.roots)
                cached.append(_summed(blocks, model))
                for old in cached[:-1]:
                    old.unpersist()
            recent = replace(model, roots=model.roots[counted:])
            tree, level = Trees.leaves(1), [0]
            for _ in range(depth):
                found = _rest_histograms(cached[-1], recent, tree, level, width)
                parts = [pd.DataFrame({"node": [node], "hist": [found[:, :, [i]].tobytes()]}) for i, node in enumerate(level)]
                level = []
                for part in parts:
                    r = next(_found_split(part, width, width, seed).itertuples(index=False))
                    if r.node == 0:
                        tree.value[0] = r.s / r.w
                    if r.gain:
                        level += tree.split(r.node, r.feature, r.cut, r.left_s / r.left_w, (r.s - r.left_s) / (r.w - r.left_w))
                if not level:
                    break
            at = len(model.child)
            model.roots = np.append(model.roots, at)
            model.add(tree.feature, tree.cut, tree.child + at, tree.value * rate)
    finally:
        for rows in (blocks, *cached):
            rows.unpersist()
    return model, edges


def _summed(blocks: DataFrame, model: Trees) -> RDD:
    """Ranges of the rows' features, their labels and the sum of `model`, kept for the passes to come."""
    return blocks.rdd.map(_block).map(lambda b: (b.codes, b.y, model.total(b.codes))).persist(StorageLevel.MEMORY_AND_DISK)


def _rest_histograms(summed: RDD, recent: Trees, tree: Trees, level: list[int], width: int) -> np.ndarray:
    """Histograms of what the trees summed and the `recent` ones leave of the label, for the leaves of the next tree in `level`."""
    place = np.full(len(tree.child), -1)
    place[level] = np.arange(len(level))

    def run(parts):
        total = np.zeros((width, 3, len(level), BINS + 1))
        for codes, y, before in parts:
            node = place[tree.leaf_of(codes, 0)]
            at = node >= 0
            left, one = (y - recent.total(codes, before))[at], np.ones(at.sum())
            for sums, more in zip(total, histograms(codes[at].T, node[at], len(level), [one, left, one])):
                sums += more
        yield total

    return summed.mapPartitions(run).reduce(np.add)


class TreesModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees as a pipeline stage that adds `prediction`; with `binary`, also `probability` of the labels 0 and 1."""

    nodes = Param(Params._dummy(), "nodes", "packed nodes and edges", typeConverter=TypeConverters.toString)
    binary = Param(Params._dummy(), "binary", "whether the trees tell the chance of label 1", typeConverter=TypeConverters.toBoolean)
    importances = Param(Params._dummy(), "importances", "share of each feature in the gains", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, nodes=None, binary=None, importances=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @classmethod
    def of(cls, trees: Trees, edges: list[np.ndarray], binary: bool = False, importances=()) -> TreesModel:
        packed = io.BytesIO()
        np.savez_compressed(packed, **vars(trees), edges=np.concatenate(edges), sizes=[len(e) for e in edges])
        return cls(nodes=base64.b64encode(packed.getvalue()).decode(), binary=binary, importances=[float(v) for v in importances])

    @property
    def featureImportances(self) -> DenseVector:
        return DenseVector(self.getOrDefault(self.importances))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        packed = np.load(io.BytesIO(base64.b64decode(self.getOrDefault(self.nodes))))
        trees = Trees(*(packed[name] for name in ("roots", "feature", "cut", "child", "value")))
        edges = np.split(packed["edges"], np.cumsum(packed["sizes"])[:-1])

        @F.pandas_udf("double")
        def score(x: pd.Series) -> pd.Series:
            return pd.Series(trees.total(ranges_of(np.stack(x), edges)) if len(x) else [], dtype=float)

        value = score(vector_to_array("features"))
        if not self.getOrDefault(self.binary):
            return dataset.withColumn("prediction", value)
        chance = F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))  # a sum of shares may pass 1 by rounding
        scored = dataset.withColumn("probability", array_to_vector(F.array(1 - chance, chance)))
        return scored.withColumn("prediction", (vector_to_array("probability")[1] > 0.5).cast("double"))
