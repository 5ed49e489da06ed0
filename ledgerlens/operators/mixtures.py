"""Gaussian mixtures on a map of points, with all restarts advanced together.

Each iteration is one pass over the points; only the weighted sums of each component reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.restarts import START_ROWS
from ledgerlens.session import ship_package

#: Added to every variance, so that a component of equal points keeps a density.
LEAST_VARIANCE = 1e-6
#: Points that each component starts from.
START_POINTS = 5


@dataclass
class Mixture:
    """Components with full covariance on two coordinates."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def terms(self) -> np.ndarray:
        """For each component: constant, mean x and y, and the factors of dx * dx, dx * dy and dy * dy in the log of its weighted density."""
        inverse = np.linalg.inv(self.covariances)
        constant = np.log(np.maximum(self.weights, 1e-300)) - np.log(2 * np.pi) - np.log(np.linalg.det(self.covariances)) / 2
        return np.column_stack([constant, self.means, -inverse[:, 0, 0] / 2, -inverse[:, 0, 1], -inverse[:, 1, 1] / 2])

    def log_densities(self, coords: Sequence[str]) -> Column:
        """The logs of all components' weighted densities at a point."""
        x, y = (F.col(c) for c in coords)
        of = lambda c, mx, my, xx, xy, yy: c + xx * (x - mx) * (x - mx) + xy * (x - mx) * (y - my) + yy * (y - my) * (y - my)
        return F.array(*[of(*map(float, term)) for term in self.terms()])


def _expected(points: DataFrame, coords: Sequence[str], fits: dict[int, Mixture]) -> dict[int, tuple[float, np.ndarray]]:
    """Log-likelihood of each mixture, and per component the weighted sums of 1, x, y, x * x, x * y and y * y."""
    terms = {f: m.terms() for f, m in fits.items()}

    def run(batches):
        likelihood, sums = dict.fromkeys(terms, 0.0), {f: np.zeros((len(t), 6)) for f, t in terms.items()}
        for batch in batches:
            x, y = (batch[c].to_numpy(float) for c in coords)
            powers = np.stack([np.ones(len(x)), x, y, x * x, x * y, y * y], axis=1)
            for f, (constant, mx, my, xx, xy, yy) in ((f, t.T) for f, t in terms.items()):
                dx, dy = x[:, None] - mx, y[:, None] - my
                logs = constant + xx * dx * dx + xy * dx * dy + yy * dy * dy
                most = logs.max(axis=1, keepdims=True, initial=-np.inf)
                shares = np.exp(logs - most)
                whole = shares.sum(axis=1, keepdims=True)
                likelihood[f] += float((np.log(whole) + most).sum())
                sums[f] += (shares / whole).T @ powers
        yield pd.DataFrame([(f, likelihood[f], s.ravel().tolist()) for f, s in sums.items()], columns=["fit", "likelihood", "sums"])

    parts = points.mapInPandas(run, "fit int, likelihood double, sums array<double>").toPandas()  # a row per task and fit
    return {f: (rows["likelihood"].sum(), np.sum(np.stack(rows["sums"]), axis=0).reshape(-1, 6)) for f, rows in parts.groupby("fit")}


def _mixture(sums: np.ndarray) -> Mixture:
    n = np.maximum(sums[:, :1], 1e-300)
    x, y, xx, xy, yy = (sums[:, 1:] / n).T
    spread = lambda square, mean: np.maximum(square - mean * mean, 0) + LEAST_VARIANCE
    covariances = np.stack([spread(xx, x), xy - x * y, xy - x * y, spread(yy, y)], axis=1).reshape(-1, 2, 2)
    return Mixture(sums[:, 0] / sums[:, 0].sum(), np.column_stack([x, y]), covariances)


def fit_mixture(points: DataFrame, k: int, n_init: int, seed: int, tol: float, max_iter: int, coords: Sequence[str]) -> Mixture:
    """The mixture with the highest log-likelihood among `n_init` seeded fits.

    A fit ends once its log-likelihood changes by no more than `tol`, or after `max_iter`
    iterations. It starts from a few points for each component, out of START_ROWS chosen by a hash.
    """
    ship_package(points.sparkSession)
    points = points.select(*[F.col(c).cast("double").alias(c) for c in coords])
    sample = points.distinct().orderBy(F.xxhash64(*coords), *coords).limit(START_ROWS).toPandas().to_numpy()
    points = points.repartition(points.sparkSession.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits, likelihood = {}, dict.fromkeys(range(n_init), -np.inf)
        for i in range(n_init):
            drawn = sample[np.random.default_rng([seed, i]).integers(len(sample), size=(k, START_POINTS))]
            variances = drawn.var(axis=1) + LEAST_VARIANCE
            fits[i] = Mixture(np.full(k, 1 / k), drawn.mean(axis=1), variances[:, :, None] * np.eye(2))
        live = set(fits)
        for _ in range(max_iter):
            for i, (found, sums) in _expected(points, coords, {i: fits[i] for i in sorted(live)}).items():
                if abs(found - likelihood[i]) <= tol:
                    live.discard(i)
                fits[i], likelihood[i] = _mixture(sums), found
            if not live:
                break
        return fits[max(fits, key=lambda i: likelihood[i])]
    finally:
        points.unpersist()
