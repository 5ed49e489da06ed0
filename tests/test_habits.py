"""Unusual amounts and suggested categories on small ledgers made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import habits
from ledgerlens.operators.habits import suggested_categories, unusual_amounts
from ledgerlens.operators.ranking import keyed_quantiles


def test_quantiles_of_keys_of_any_size(spark):
    rng = random.Random(2)
    rows = [("big", float(rng.randrange(300))) for _ in range(3000)] + [("one", 5.0), ("two", 1.0), ("two", 2.0), (None, 1.0), ("big", None), ("none", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    got = keyed_quantiles(df, "k", "v", {"q": 0.25, "m": 0.5})
    at = lambda q: (F.col(q)["low"] + F.col(q)["part"] * (F.col(q)["high"] - F.col(q)["low"])).alias(q)
    want = df.where("k IS NOT NULL AND v IS NOT NULL").groupBy("k").agg(F.percentile("v", F.lit(0.25)), F.percentile("v", F.lit(0.5)))
    for found, expected in zip(sorted(got.select("k", at("q"), at("m")).collect()), sorted(want.collect()), strict=True):
        assert found[0] == expected[0] and found[1:] == pytest.approx(expected[1:])


def test_unusual_amounts(spark):
    usual = [10.0, 11.0, 12.0, 13.0, 14.0]
    rows = [(1, a) for a in [*usual, 400.0, 400.0]] + [(2, a * 0.37) for a in [*usual, 400.0, 400.0]]
    rows += [(3, 0.1 + 0.2)] * 9 + [(4, -5.0), (4, 0.0), (4, None), (4, float("inf")), (4, float("nan")), (None, 9e9)]
    got = unusual_amounts(spark.createDataFrame(rows, "customer_id_mask long, amount double"))
    # A long upper tail moves the quartiles of seven amounts, so nothing stands out; among more usual ones it does.
    more = rows + [(1, a) for a in usual * 3] + [(2, a * 0.37) for a in usual * 3]
    assert got.count() == 0
    found = unusual_amounts(spark.createDataFrame(more, "customer_id_mask long, amount double"))
    assert sorted((r["customer_id_mask"], r["amount"]) for r in found.collect()) == [(1, 400.0)] * 2 + [(2, 148.0)] * 2


def test_suggested_categories(spark):
    rows = [(1, "a"), (1, "b"), (2, "a"), (2, "b"), (2, "b"), (3, "a"), (3, "c"), (4, "a"), (5, "z"), (None, "a"), (6, None)]
    got = suggested_categories(spark.createDataFrame(rows, "customer_id_mask long, merchant_category string"))
    found = sorted((r[0], r[1], r[2], r[3]) for r in got.collect())
    b, c = round(2 / (4 * 2) ** 0.5, 6), round(1 / 4**0.5, 6)
    assert found == [(1, 1, "c", round(0.5 / 2, 6)), (2, 1, "c", round(0.5 / 2, 6)), (3, 1, "b", round(2 / 8**0.5 / 2, 6)), (4, 1, "b", b), (4, 2, "c", c)]


def test_scores_stay_in_their_task(spark, monkeypatch):
    monkeypatch.setattr(habits, "SCORES_A_TASK", 50)
    rows = [(c, f"m{(c * k) % 11}") for c in range(40) for k in range(1, 4)]
    plan = suggested_categories(spark.createDataFrame(rows, "customer_id_mask long, merchant_category string"))._jdf.queryExecution().executedPlan().toString()
    # Habits are dealt to tasks once; their scores don't move before the best are chosen.
    assert sum("Exchange hashpartitioning(id" in line and "REPARTITION_BY_NUM" in line for line in plan.splitlines()) == 1
    assert sum("Exchange hashpartitioning(id" in line for line in plan.splitlines()) <= 2
