"""Seeded, exact-size holdout splits that do not depend on row order or partitioning."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import hash_rank_split


def train_test_split(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add `role`: exactly ceil(test_size * n) rows are 'test', chosen by a seeded hash of the key."""
    n = df.count()
    n_test = math.ceil(test_size * n)
    out = hash_rank_split(df.withColumn("_quota", F.lit(n_test)), key, "_quota", seed).drop("_quota")
    return out.select(*df.columns, "role")


def stratified_quotas(class_counts: dict, test_size: float) -> dict:
    """Test rows per class: proportional shares, rounded by largest remainder so they total ceil(test_size * n)."""
    n = sum(class_counts.values())
    n_test = math.ceil(test_size * n)
    exact = {c: m * n_test / n for c, m in class_counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = n_test - sum(quota.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quota[c]), str(c)))[:left]:
        quota[c] += 1
    return quota


def stratified_split(df: DataFrame, key: str, label: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add `role` keeping each class's share of the test set; exact totals, seeded and repeatable."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    quota = stratified_quotas(counts, test_size)
    mapping = F.create_map(*[x for c, q in quota.items() for x in (F.lit(c), F.lit(q))])
    x = df.withColumn("_quota", F.coalesce(mapping[F.col(label)], F.lit(0)))
    out = hash_rank_split(x, key, "_quota", seed, strata=(label,)).drop("_quota")
    return out.select(*df.columns, "role")
