"""Ward agglomeration of a bounded set of weighted centroids (Ward 1963).

At each step the pair of clusters with the least increase in within-cluster
sum of squares, na * nb / (na + nb) * |ca - cb|^2, is merged. The input is a
summary with at most a few hundred rows, never the customer table.
"""

from __future__ import annotations

import numpy as np


def ward_labels(centroids: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Cluster label in 0..k-1 for each weighted centroid, numbered by first appearance."""
    c = np.asarray(centroids, dtype=float).copy()
    w = np.asarray(weights, dtype=float).copy()
    m = len(c)
    members = [[i] for i in range(m)]
    alive = np.ones(m, dtype=bool)
    while alive.sum() > k:
        idx = np.flatnonzero(alive)
        cc, ww = c[idx], w[idx]
        d2 = ((cc[:, None, :] - cc[None, :, :]) ** 2).sum(axis=2)
        cost = (ww[:, None] * ww[None, :]) / (ww[:, None] + ww[None, :]) * d2
        np.fill_diagonal(cost, np.inf)
        i, j = np.unravel_index(np.argmin(cost), cost.shape)
        a, b = idx[i], idx[j]
        total = w[a] + w[b]
        c[a] = (c[a] * w[a] + c[b] * w[b]) / total
        w[a] = total
        members[a] += members[b]
        alive[b] = False
    labels = np.empty(m, dtype=int)
    order = sorted((min(members[i]), i) for i in np.flatnonzero(alive))
    for lab, (_, i) in enumerate(order):
        labels[members[i]] = lab
    return labels
