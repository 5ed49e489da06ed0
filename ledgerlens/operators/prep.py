"""Feature preparation as pyspark.ml transformers with their learned state in Params.

Each `fit_*` function learns its statistics with one distributed aggregate
(a few for the Yeo-Johnson search) and returns a Transformer whose
`transform` is a plain projection of Column expressions, so it stays inside
whole-stage code generation and saves and reloads inside a PipelineModel.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import clip
from ledgerlens.operators.ranking import column_quantiles
from ledgerlens.session import ship_package

#: Values that a task packs into arrays together while it looks for exponents.
PACKED_VALUES = 65_536


class _ColumnwiseModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Base for transformers that rewrite listed columns with per-column learned numbers."""

    inputCols = Param(Params._dummy(), "inputCols", "columns to rewrite", typeConverter=TypeConverters.toListString)
    a = Param(Params._dummy(), "a", "first learned number per column", typeConverter=TypeConverters.toListFloat)
    b = Param(Params._dummy(), "b", "second learned number per column", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, a=None, b=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def cols(self) -> list[str]:
        return list(self.getOrDefault(self.inputCols))

    def values(self, name: str) -> list[float | None]:
        raw = self.getOrDefault(getattr(self, name)) if self.isDefined(getattr(self, name)) else []
        return [None if (v is None or math.isnan(v)) else v for v in raw]

    def column(self, c: str, a: float | None, b: float | None) -> Column:
        raise NotImplementedError

    def _transform(self, df: DataFrame) -> DataFrame:
        a_vals, b_vals = self.values("a"), self.values("b") or [None] * len(self.cols())
        return df.withColumns({c: self.column(c, x, y) for c, x, y in zip(self.cols(), a_vals, b_vals)})


def _nan(v) -> float:
    return float("nan") if v is None else float(v)


class ClipModel(_ColumnwiseModel):
    """Clip each column to its learned [a, b]; NULL stays NULL; output is double."""

    def column(self, c, a, b):
        return clip(c, a, b)


class FillModel(_ColumnwiseModel):
    """Replace NULL by the learned value a (a column without one stays NULL); output is double."""

    def column(self, c, a, b):
        x = F.col(c).cast("double")
        return x if a is None else F.coalesce(x, F.lit(a))


class StandardizeModel(_ColumnwiseModel):
    """(x - a) / b with the population deviation b; a zero deviation gives 0."""

    def column(self, c, a, b):
        x = F.col(c).cast("double")
        if a is None:
            return x
        if not b:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(a)) / F.lit(b)


def yeo_johnson(x: Column, lam: float | Column) -> Column:
    """The Yeo-Johnson power transform with exponent lam (Yeo and Johnson 2000)."""
    if not isinstance(lam, Column):
        pos = F.log1p(x) if abs(lam) < 1e-12 else (F.pow(x + 1, F.lit(lam)) - 1) / F.lit(lam)
        neg = -F.log1p(-x) if abs(lam - 2) < 1e-12 else -(F.pow(1 - x, F.lit(2 - lam)) - 1) / F.lit(2 - lam)
        return F.when(x >= 0, pos).otherwise(neg)
    pos = F.when(F.abs(lam) < 1e-12, F.log1p(x)).otherwise((F.pow(x + 1, lam) - 1) / lam)
    neg = F.when(F.abs(lam - 2) < 1e-12, -F.log1p(-x)).otherwise(-(F.pow(1 - x, 2 - lam) - 1) / (2 - lam))
    return F.when(x >= 0, pos).otherwise(neg)


class YeoJohnsonModel(_ColumnwiseModel):
    """Apply the Yeo-Johnson transform with the learned exponent a per column."""

    def column(self, c, a, b):
        x = F.col(c).cast("double")
        return x if a is None else yeo_johnson(x, a)


class TextFillModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Replace NULL text by the learned most common value per column."""

    inputCols = Param(Params._dummy(), "inputCols", "columns to fill", typeConverter=TypeConverters.toListString)
    fills = Param(Params._dummy(), "fills", "fill value per column", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCols=None, fills=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df):
        cols = self.getOrDefault(self.inputCols)
        fills = self.getOrDefault(self.fills)
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) if v != "" else F.col(c) for c, v in zip(cols, fills)})


class IndicatorModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """One 0/1 column <col>_<level> per learned level; unseen levels and NULL are all zeros."""

    inputCol = Param(Params._dummy(), "inputCol", "category column", typeConverter=TypeConverters.toString)
    levels = Param(Params._dummy(), "levels", "sorted learned levels", typeConverter=TypeConverters.toListString)
    dropLevels = Param(Params._dummy(), "dropLevels", "levels left out", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol=None, levels=None, dropLevels=None):
        super().__init__()
        self._setDefault(dropLevels=[])
        self._set(**self._input_kwargs)

    def output_names(self) -> list[str]:
        c = self.getOrDefault(self.inputCol)
        drop = set(self.getOrDefault(self.dropLevels))
        return [f"{c}_{v}" for v in self.getOrDefault(self.levels) if v not in drop]

    def without_last(self) -> IndicatorModel:
        levels = self.getOrDefault(self.levels)
        return IndicatorModel(inputCol=self.getOrDefault(self.inputCol), levels=levels, dropLevels=levels[-1:])

    def _transform(self, df):
        c = self.getOrDefault(self.inputCol)
        drop = set(self.getOrDefault(self.dropLevels))
        return df.withColumns(
            {
                f"{c}_{v}": F.coalesce((F.col(c) == F.lit(v)).cast("double"), F.lit(0.0))
                for v in self.getOrDefault(self.levels)
                if v not in drop
            }
        )


class ProjectionModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Centred linear projection: out_j = sum_i (x_i - mean_i) * loading_ij."""

    inputCols = Param(Params._dummy(), "inputCols", "input columns", typeConverter=TypeConverters.toListString)
    outputCols = Param(Params._dummy(), "outputCols", "output columns", typeConverter=TypeConverters.toListString)
    means = Param(Params._dummy(), "means", "column means", typeConverter=TypeConverters.toListFloat)
    loadings = Param(Params._dummy(), "loadings", "loadings, output-major", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, means=None, loadings=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def matrix(self) -> np.ndarray:
        k = len(self.getOrDefault(self.outputCols))
        return np.array(self.getOrDefault(self.loadings)).reshape(k, -1)

    def _transform(self, df):
        cols = self.getOrDefault(self.inputCols)
        means = self.getOrDefault(self.means)
        m = self.matrix()
        out = {}
        for j, name in enumerate(self.getOrDefault(self.outputCols)):
            terms = [(F.col(c).cast("double") - F.lit(mu)) * F.lit(float(w)) for c, mu, w in zip(cols, means, m[j])]
            expr = terms[0]
            for t in terms[1:]:
                expr = expr + t
            out[name] = expr
        return df.withColumns(out)


def fit_clip(df: DataFrame, cols: Sequence[str], low: float = 0.01, high: float = 0.99) -> ClipModel:
    """Learn interpolated low and high percentiles of each column, ignoring NULL."""
    q = column_quantiles(df, list(cols), [low, high])
    return ClipModel(inputCols=list(cols), a=[_nan(q[c][0]) for c in cols], b=[_nan(q[c][1]) for c in cols])


def fit_median_fill(df: DataFrame, cols: Sequence[str]) -> FillModel:
    """Learn the exact median of each column (mean of the two middle values when even)."""
    q = column_quantiles(df, list(cols), [0.5])
    return FillModel(inputCols=list(cols), a=[_nan(q[c][0]) for c in cols])


def fit_mode_fill(df: DataFrame, cols: Sequence[str]) -> TextFillModel:
    """Learn the most common non-NULL value of each column, the smallest winning ties."""
    row = df.agg(*[F.mode(F.col(c), True).alias(c) for c in cols]).first()
    return TextFillModel(inputCols=list(cols), fills=["" if row[c] is None else str(row[c]) for c in cols])


def fit_standardize(df: DataFrame, cols: Sequence[str]) -> StandardizeModel:
    """Learn the mean and population standard deviation of each column."""
    row = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols],
    ).first()
    return StandardizeModel(inputCols=list(cols), a=[_nan(row[f"m_{c}"]) for c in cols], b=[_nan(row[f"s_{c}"]) for c in cols])


def fit_levels(df: DataFrame, col: str, drop_last: bool = False) -> IndicatorModel:
    """Learn the sorted distinct non-NULL levels of a category column; the model adds a column for each."""
    levels = [r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col).collect()]
    return IndicatorModel(inputCol=col, levels=[str(v) for v in levels], dropLevels=[str(levels[-1])] if drop_last and levels else [])


def fit_yeo_johnson(df: DataFrame, cols: Sequence[str]) -> YeoJohnsonModel:
    """Learn the maximum-likelihood Yeo-Johnson exponent of each column; a constant column keeps 1."""
    found = yeo_johnson_exponents(_long_values(df, list(cols)))
    return YeoJohnsonModel(inputCols=list(cols), a=[found.get(c, 1.0) for c in cols])


def _packed_logs(long: DataFrame) -> DataFrame:
    """sign(x) * log1p(|x|) of the values x, in arrays of one sample c each; a task packs PACKED_VALUES values at a time."""

    def pack(batches):
        held, size = [], 0
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                size += len(batch)
            if size and (batch is None or size >= PACKED_VALUES):
                rows = pd.concat(held)
                rows["x"] = np.copysign(np.log1p(rows["x"].abs()), rows["x"])
                yield pd.DataFrame([(c, x.to_numpy().tobytes()) for c, x in rows.groupby("c")["x"]], columns=["c", "logs"])
                held, size = [], 0

    return long.select("c", "x").mapInPandas(pack, "c string, logs binary")


def yeo_johnson_values(logs: np.ndarray, exponents: np.ndarray) -> np.ndarray:
    """Yeo-Johnson values, a row per exponent, from sign(x) * log1p(|x|); those of negative x come last."""

    def power(log, e):
        return np.where(np.abs(e) < 1e-12, log, (np.exp(e * log) - 1) / e)

    e, above = np.asarray(exponents)[:, None], logs >= 0
    with np.errstate(all="ignore"):
        return np.concatenate([power(logs[above], e), -power(-logs[~above], 2 - e)], axis=1)


def _variances(packed: DataFrame, grids: dict[str, list[float]], base: dict) -> dict[str, dict[float, float]]:
    """Population variance of each sample's transformed values for each exponent in its grid."""
    means = {c: np.copysign(np.log1p([abs(base[c]["m"])]), base[c]["m"]) for c in grids}

    def run(batches):
        # Sums of gaps to the transformed mean, which is near enough for their squares to lose no digits.
        total = {c: np.zeros((2, len(g))) for c, g in grids.items()}
        middle = {c: yeo_johnson_values(means[c], g) for c, g in grids.items()}
        with np.errstate(all="ignore"):
            for batch in batches:
                for c, logs in zip(batch["c"], batch["logs"]):
                    if c in total:
                        gaps = yeo_johnson_values(np.frombuffer(logs), grids[c]) - middle[c]
                        total[c] += gaps.sum(axis=1), (gaps * gaps).sum(axis=1)
        yield pd.DataFrame([(c, i, *sums) for c, t in total.items() for i, sums in enumerate(t.T)], columns=["c", "i", "s", "q"])

    sums = packed.mapInPandas(run, "c string, i int, s double, q double").groupBy("c", "i").agg(F.sum("s").alias("s"), F.sum("q").alias("q"))
    found: dict = {c: {} for c in grids}
    for r in sums.collect():  # a row per sample and exponent
        n = base[r["c"]]["n"]
        found[r["c"]][grids[r["c"]][r["i"]]] = r["q"] / n - (r["s"] / n) ** 2 if math.isfinite(r["q"]) else math.nan
    return found


def yeo_johnson_exponents(long: DataFrame, lo: float = -5.0, hi: float = 5.0, points: int = 41, refinements: int = 3) -> dict[str, float]:
    """Maximum-likelihood Yeo-Johnson exponent of the values x of each sample c, all samples and grid points in one job per round.

    The values' logarithms are packed into arrays once. In each round every task
    transforms its arrays by their sample's grid of exponents, so the shuffle
    carries one row of sums per task, sample and exponent. The
    profile log-likelihood -n/2 ln(var_pop(y)) + (l - 1) sum(sign(x) log1p(|x|))
    picks the best grid point; each round narrows the grid around it, and widens
    it when the best point is on an edge. Constant samples have no entry.
    """
    ship_package(long.sparkSession)
    base = {
        r["c"]: r
        for r in long.groupBy("c")
        .agg(F.count("x").alias("n"), F.avg("x").alias("m"), F.var_pop("x").alias("v"), F.sum(F.signum("x") * F.log1p(F.abs("x"))).alias("s"))
        .collect()
    }
    best: dict[str, float] = {}
    grids = {c: [float(v) for v in np.linspace(lo, hi, points)] for c, r in base.items() if r["v"]}
    packed = _packed_logs(long).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(refinements + 1):
            if not grids:
                break
            by_sample = _variances(packed, grids, base)
            nxt = {}
            for c, gs in grids.items():
                n, s = base[c]["n"], base[c]["s"]
                vals = by_sample[c]

                def score(lam):
                    v = vals.get(lam)
                    ok = v is not None and v > 0 and math.isfinite(v)
                    return -n / 2 * math.log(v) + (lam - 1) * s if ok else -math.inf

                j = max(range(len(gs)), key=lambda i: score(gs[i]))
                step = gs[1] - gs[0]
                best[c] = gs[j]
                if j in (0, len(gs) - 1):
                    half = (len(gs) // 2) * step
                    nxt[c] = [float(v) for v in np.linspace(gs[j] - half, gs[j] + half, len(gs))]
                else:
                    nxt[c] = [float(v) for v in np.linspace(gs[j] - step, gs[j] + step, 21)]
            grids = nxt
    finally:
        packed.unpersist()
    return best


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    sel = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    return sel.unpivot([], list(cols), "c", "x").where(F.col("x").isNotNull())


def leading_axes(cov: np.ndarray, k: int) -> np.ndarray:
    """The k eigenvectors of largest variance as rows, each signed so its largest loading is positive."""
    vals, vecs = np.linalg.eigh(cov)
    load = vecs[:, np.argsort(vals)[::-1][:k]].T
    for row in load:
        if row[np.argmax(np.abs(row))] < 0:
            row *= -1
    return load


def fit_pca(df: DataFrame, cols: Sequence[str], k: int = 2, output: Sequence[str] = ("pc1", "pc2")) -> ProjectionModel:
    """Leading k eigenvectors of the covariance matrix, each signed so its largest loading is positive.

    The d x d co-moments come from one aggregate; only that small matrix
    reaches the driver for the eigen-decomposition.
    """
    cols = list(cols)
    d = len(cols)
    x = [F.col(c).cast("double") for c in cols]
    aggs = [F.avg(x[i]).alias(f"m{i}") for i in range(d)]
    aggs += [F.covar_pop(x[i], x[j]).alias(f"c{i}_{j}") for i in range(d) for j in range(i, d)]
    row = df.agg(*aggs).first()
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    load = leading_axes(cov, k)
    return ProjectionModel(
        inputCols=cols, outputCols=list(output)[:k], means=[float(row[f"m{i}"] or 0.0) for i in range(d)], loadings=[float(v) for v in load.ravel()]
    )


def balanced_weights(train: DataFrame, label: str) -> DataFrame:
    """Per class c present: n_c and weight n / (classes * n_c)."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = train.agg(F.count(F.lit(1))).scalar()
    classes = counts.agg(F.count(F.lit(1))).scalar()
    return counts.select(F.col(label).cast("int").alias(label), F.col("n").cast("bigint"), (total / (classes * F.col("n"))).alias("weight"))


def check_inputs(cols: Sequence[str], forbidden: Sequence[str]) -> None:
    """Raise when a forbidden column is asked for as a model input."""
    bad = sorted(set(cols) & set(forbidden))
    if bad:
        raise ValueError(f"forbidden model inputs: {bad}")
