import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from ledgerlens.operators import prep


def _col(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k long, x double")


def test_winsorize_interpolates_and_keeps_null(spark):
    m = prep.fit_clip(_col(spark, [1.0, 2.0, 3.0, 4.0, None]), ["x"])
    got = [r["x"] for r in m.transform(_col(spark, [1.0, 2.0, 3.0, 4.0, None])).orderBy("k").collect()]
    assert got[:4] == pytest.approx([1.03, 2.0, 3.0, 3.97]) and got[4] is None


def test_median_fill_is_exact(spark):
    m = prep.fit_median_fill(_col(spark, [1.0, 2.0, 3.0, 4.0, None]), ["x"])
    assert m.transform(_col(spark, [None])).first()["x"] == 2.5


def test_mode_fill_smallest_on_ties(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    assert prep.fit_mode_fill(df, ["c"]).transform(df).where("c is null").count() == 0
    assert prep.fit_mode_fill(df, ["c"]).getOrDefault("fills") == ["a"]


def test_standardize_population_and_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "x double, y double")
    out = prep.fit_standardize(df, ["x", "y"]).transform(df).collect()
    assert [r["x"] for r in out] == [-1.0, 1.0] and [r["y"] for r in out] == [0.0, 0.0]


def test_levels_unseen_is_all_zero(spark):
    train = spark.createDataFrame([("a",), ("b",)], "c string")
    m = prep.fit_levels(train, "c")
    test = spark.createDataFrame([("a",), ("b",), ("z",)], "c string")
    assert [(r["c_a"], r["c_b"]) for r in m.transform(test).collect()] == [(1.0, 0.0), (0.0, 1.0), (0.0, 0.0)]


def _yj(x, lam):
    x = np.asarray(x, float)
    out = np.empty_like(x)
    p = x >= 0
    out[p] = np.log1p(x[p]) if abs(lam) < 1e-12 else ((x[p] + 1) ** lam - 1) / lam
    out[~p] = -np.log1p(-x[~p]) if abs(lam - 2) < 1e-12 else -((1 - x[~p]) ** (2 - lam) - 1) / (2 - lam)
    return out


def test_yeo_johnson_maximises_the_likelihood(spark):
    rng = np.random.default_rng(0)
    x = rng.lognormal(1.0, 0.8, 400) - 1.0
    m = prep.fit_yeo_johnson(_col(spark, list(map(float, x))), ["x"])
    lam = m.values("a")[0]

    def ll(lam):
        y = _yj(x, lam)
        return -len(x) / 2 * math.log(y.var()) + (lam - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))

    grid = np.linspace(-3, 3, 6001)
    brute = grid[np.argmax([ll(v) for v in grid])]
    assert abs(lam - brute) < 2e-3
    assert prep.fit_yeo_johnson(_col(spark, [2.0, 2.0, 2.0]), ["x"]).values("a") == [1.0]


def test_pca_signs_and_order(spark):
    rng = np.random.default_rng(2)
    z = rng.normal(size=(500, 2)) * [3.0, 1.0]
    rot = np.array([[0.8, -0.6], [0.6, 0.8]])
    pts = z @ rot.T
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "a double, b double")
    m = prep.fit_pca(df, ["a", "b"])
    load = m.matrix()
    for row in load:
        assert row[np.argmax(np.abs(row))] > 0
    out = np.array([(r["pc1"], r["pc2"]) for r in m.transform(df).collect()])
    assert abs(out.mean(axis=0)).max() < 1e-9
    assert out[:, 0].var() >= out[:, 1].var()
    assert abs(np.corrcoef(out.T)[0, 1]) < 1e-6


def test_fitted_stages_save_and_reload(spark, tmp_path):
    df = _col(spark, [1.0, 2.0, None, 10.0])
    stages = [prep.fit_median_fill(df, ["x"]), prep.fit_standardize(df, ["x"])]
    path = str(tmp_path / "pipe")
    PipelineModel(stages=stages).write().overwrite().save(path)
    a = [r["x"] for r in PipelineModel(stages=stages).transform(df).orderBy("k").collect()]
    b = [r["x"] for r in PipelineModel.load(path).transform(df).orderBy("k").collect()]
    assert a == b


def test_forbidden_inputs_raise():
    with pytest.raises(ValueError):
        prep.check_inputs(["age", "gender"], ["gender", "race"])
