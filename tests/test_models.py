import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ledgerlens.config import ModelConfig
from ledgerlens.numerics.ward import ward_labels
from ledgerlens.operators import models as mdl


def _planted(spark, n=400, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        a, b = rng.normal(), rng.normal()
        rel = "A" if i % 3 else "B"
        y = 3 * a - 2 * b + (1.5 if rel == "B" else 0) + rng.normal() * 0.1
        rows.append((i, float(a), float(b), rel, float(y), int(a + rng.normal() * 0.3 > 0)))
    return spark.createDataFrame(rows, "customer_id_mask long, a double, b double, relationship string, cltv double, churn_risk int")


def test_linear_recovers_planted_relation(spark):
    df = _planted(spark)
    p = mdl.fit_preparation(df, ["a", "b"], ["relationship"], drop_last_level=True)
    model = mdl.fit_candidate(df, p, mdl.regressors(ModelConfig())["linear"])
    pred = mdl.predict_regression(model, df)
    resid = pred.agg(F.sum(F.col("actual") - F.col("pred"))).first()[0]
    assert abs(resid) < 1e-6
    r2 = pred.agg(1 - F.sum((F.col("actual") - F.col("pred")) ** 2) / (F.var_pop("actual") * F.count("*"))).first()[0]
    assert r2 > 0.99


def test_boosting_beats_constant(spark):
    df = _planted(spark)
    cfg = ModelConfig(gbt_iter=20)
    p = mdl.fit_preparation(df, ["a", "b"], ["relationship"])
    model = mdl.fit_candidate(df, p, mdl.regressors(cfg)["gradient_boosting"])
    pred = mdl.predict_regression(model, df)
    r2 = pred.agg(1 - F.sum((F.col("actual") - F.col("pred")) ** 2) / (F.var_pop("actual") * F.count("*"))).first()[0]
    assert r2 > 0.5


def test_boosting_starts_from_the_mean_and_learns_at_its_rate(spark, tmp_path):
    # Each of three trees takes a tenth of what is left between the mean, 4, and the two levels, 0 and 6.
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 6.0), (3, 1.0, 6.0)], "customer_id_mask long, a double, cltv double")
    p = mdl.fit_preparation(df, ["a"], [])
    model = mdl.fit_candidate(df, p, mdl.regressors(ModelConfig(gbt_iter=3))["gradient_boosting"])
    model.write().save(f"{tmp_path}/m")
    for fitted in (model, PipelineModel.load(f"{tmp_path}/m")):
        found = [r["pred"] for r in mdl.predict_regression(fitted, df).orderBy("customer_id_mask").collect()]
        assert found == pytest.approx([4 * 0.9**3, 6 - 2 * 0.9**3, 6 - 2 * 0.9**3])


def test_logistic_scores_survive_save_and_load(spark, tmp_path):
    df = _planted(spark).withColumn("w", F.lit(1.0))
    p = mdl.fit_preparation(df, ["a", "b"], ["relationship"])
    model = mdl.fit_candidate(df, p, mdl.classifiers(ModelConfig(), 400.0)["logistic"])
    path = str(tmp_path / "m")
    model.write().overwrite().save(path)
    a = mdl.predict_proba(model, df).orderBy("customer_id_mask").collect()
    b = mdl.predict_proba(PipelineModel.load(path), df).orderBy("customer_id_mask").collect()
    assert [r["churn_proba"] for r in a] == pytest.approx([r["churn_proba"] for r in b])
    names = p.feature_names
    drivers = mdl.coefficient_extremes(model, names, 1)
    assert drivers[1][2] == "a"


def _blobs(spark, centres, n=60, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for g, (x, y) in enumerate(centres):
        for i in range(n):
            rows.append((g * 1000 + i, g, float(x + rng.normal() * 0.2), float(y + rng.normal() * 0.2)))
    return spark.createDataFrame(rows, "customer_id_mask long, truth int, pc1 double, pc2 double")


def _pure(df, label="segment"):
    groups = df.groupBy("truth").agg(F.count_distinct(label).alias("m")).collect()
    labels = df.groupBy(label).agg(F.count_distinct("truth").alias("m")).collect()
    return all(r["m"] == 1 for r in groups) and all(r["m"] == 1 for r in labels)


def test_ward_merges_least_cost_pair():
    labels = ward_labels(np.array([[0.0, 0], [0.1, 0], [5, 0], [5.2, 0]]), np.array([1.0, 1, 1, 1]), 2)
    assert list(labels) == [0, 0, 1, 1]


def test_one_preparation_serves_models_with_and_without_the_last_level(spark):
    rows = [(float(i % 5), "PCJS"[i % 4], float(i)) for i in range(40)]
    df = spark.createDataFrame(rows, "age double, relationship string, cltv double")
    whole = mdl.fit_preparation(df, ["age"], ["relationship"])
    alone = mdl.fit_preparation(df, ["age"], ["relationship"], drop_last_level=True)
    derived = whole.without_last_levels()
    assert derived.feature_names == alone.feature_names == whole.feature_names[:-1]
    features = lambda p: [r["features"] for r in p.transform(df).collect()]
    assert features(derived) == features(alone) and len(features(whole)[0]) == 5
