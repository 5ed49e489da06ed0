import math
import random

from ledgerlens.operators.ranking import exact_quantiles, grouped_quantiles, kth_largest, order_statistics, running_sums, sum_of_largest
from ledgerlens.operators.splitting import stratified_quotas, stratified_split, train_test_split


def test_sum_of_largest_matches_brute_force(spark):
    rng = random.Random(7)
    for trial in range(4):
        values = [round(rng.lognormvariate(3, 2), 2) for _ in range(500)] + [5.0] * 40 + [None] * 7
        rng.shuffle(values)
        df = spark.createDataFrame([(v,) for v in values], "amount double").repartition(5)
        clean = sorted((v for v in values if v is not None), reverse=True)
        for k in (1, 3, 17, 250, len(clean)):
            assert math.isclose(sum_of_largest(df, "amount", k), sum(clean[:k]), rel_tol=1e-12)


def test_kth_largest_with_ties_at_the_boundary(spark):
    df = spark.createDataFrame([(v,) for v in [9.0, 7.0, 7.0, 7.0, 1.0]], "x double")
    r = kth_largest(df, "x", 3)
    assert (r.value, r.count_above, r.sum_above) == (7.0, 1, 9.0)
    assert sum_of_largest(df, "x", 3) == 23.0


def test_split_sizes_are_exact_and_repeatable(spark):
    df = spark.createDataFrame([(i,) for i in range(996)], "k long")
    a = {r["k"]: r["role"] for r in train_test_split(df, "k").collect()}
    b = {r["k"]: r["role"] for r in train_test_split(df.repartition(7), "k").collect()}
    assert sum(v == "test" for v in a.values()) == 200
    assert a == b


def test_stratified_split_quota(spark):
    assert stratified_quotas({1: 184, 0: 812}, 0.2) == {1: 37, 0: 163}
    df = spark.createDataFrame([(i, 1 if i < 184 else 0) for i in range(996)], "k long, y int")
    out = stratified_split(df, "k", "y").collect()
    test = [r for r in out if r["role"] == "test"]
    assert len(test) == 200 and sum(r["y"] for r in test) == 37
    assert out[0].asDict().keys() == {"k", "y", "role"}


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    from ledgerlens.operators.ranking import exact_quantiles

    rng = random.Random(11)
    values = [round(rng.lognormvariate(2, 1.5), 2) for _ in range(701)] + [3.0] * 50 + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(4)
    arr = np.array([v for v in values if v is not None])
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(df, "x", probs)
    assert np.allclose(got, np.quantile(arr, probs), rtol=1e-12)


def test_running_sums_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for g in ("a", "b", "c"):
        n = {"a": 300, "b": 5, "c": 1}[g]
        keys = rng.sample(range(10000), n)
        rows += [(g, float(k), rng.randint(-3, 9)) for k in keys]
    rows.append(("a", None, 4))  # a NULL order value
    df = spark.createDataFrame(rows, "g string, v double, w long").repartition(4)
    for descending in (False, True):
        got = {
            (r["g"], r["v"]): r["cum"]
            for r in running_sums(df, ["g"], "v", {"cum": "w"}, descending=descending, buckets=8).collect()
        }
        assert len(got) == len(rows)
        for g in ("a", "b", "c"):
            mine = [r for r in rows if r[0] == g]
            nulls = [r for r in mine if r[1] is None]
            vals = sorted((r for r in mine if r[1] is not None), key=lambda r: r[1], reverse=descending)
            seq = vals + nulls if descending else nulls + vals
            total = 0
            for r in seq:
                total += r[2]
                assert got[(g, r[1])] == total


def test_running_sums_without_groups(spark):
    df = spark.createDataFrame([(float(i), 1) for i in range(50)], "v double, w long")
    got = sorted((r["v"], r["n"]) for r in running_sums(df, [], "v", {"n": "w"}, buckets=5).collect())
    assert got == [(float(i), i + 1) for i in range(50)]


def test_infinite_and_nan_values_keep_their_place(spark):
    inf, nan = math.inf, math.nan
    values = [nan, inf, 1e308, 3.0, 2.5, 2.5, 5e-324, 0.0, -1e308, -inf, -inf, None]
    df = spark.createDataFrame([(v, "g") for v in values], "x double, g string")
    same = lambda a, b: a == b or math.isnan(a) and math.isnan(b)
    ordered = values[:-1]  # largest first, as Spark orders them
    for k in range(1, 12):
        assert same(kth_largest(df, "x", k, bins=4).value, ordered[k - 1])
    found = order_statistics(df, "x", list(range(1, 12)), bins=4)
    assert all(same(found[k], ordered[-k]) for k in range(1, 12))
    quantiles = grouped_quantiles(df, "g", "x", [0.0, 0.05, 0.5, 1.0])["g"]
    assert quantiles[:3] == [-inf, -inf, 2.5] and math.isnan(quantiles[3])
    assert exact_quantiles(df.where("x < 3"), "x", [0.5, 1.0]) == [0.0, 2.5]
