import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from ledgerlens.config import ModelConfig
from ledgerlens.operators import models as mdl
from ledgerlens.operators import trees


def _rows(spark, n=600):
    """A step in a, a slope in b and a feature without meaning."""
    rng = np.random.default_rng(1)
    x = rng.normal(size=(n, 3))
    y = np.where(x[:, 0] > 0, 5.0, 0.0) + x[:, 1]
    rows = [(i, r.tolist(), float(v), int(r[0] > 0)) for i, (r, v) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "customer_id_mask long, x array<double>, cltv double, churn_risk int")
    return df.select("*", array_to_vector("x").alias("features"), F.lit(0.7).alias("w"))


def _r2(model, df):
    found = model.transform(df).agg(1 - F.avg((F.col("cltv") - F.col("prediction")) ** 2) / F.var_pop("cltv"))
    return found.first()[0]


def _jobs(spark, run):
    """How many Spark jobs a call runs."""
    name = f"count {id(run)}"
    spark.sparkContext.setJobGroup(name, name)
    try:
        run()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_deeper_and_more_trees_need_no_further_passes(spark):
    df = _rows(spark).persist()
    df.count()
    fit = lambda count, depth: lambda: mdl.regressors(ModelConfig(trees=count, max_depth=depth))["random_forest"].fit(df)
    fit(1, 1)()
    assert _jobs(spark, fit(40, 10)) == _jobs(spark, fit(2, 2))


@pytest.mark.parametrize("node_rows", [100_000, 60])
def test_forest_learns_and_large_nodes_are_split_by_all_tasks(spark, monkeypatch, node_rows):
    monkeypatch.setattr(trees, "NODE_ROWS", node_rows)
    df = _rows(spark)
    model = mdl.regressors(ModelConfig(trees=20))["random_forest"].fit(df)
    assert _r2(model, df) > 0.95
    shares = model.featureImportances.toArray()
    assert shares.sum() == pytest.approx(1) and shares.argmax() == 0 and shares.argmin() == 2


def test_chances_survive_save_and_load(spark, tmp_path):
    df = _rows(spark)
    forest = mdl.classifiers(ModelConfig(trees=20), 420.0)["random_forest"]
    model = PipelineModel(stages=[forest.fit(df)])
    model.write().save(f"{tmp_path}/m")
    first, again = (
        {r["customer_id_mask"]: r["churn_proba"] for r in mdl.predict_proba(m, df).collect()} for m in (model, PipelineModel.load(f"{tmp_path}/m"))
    )
    assert first == again and all(0 <= p <= 1 for p in first.values())
    wrong = [r for r in df.collect() if (first[r["customer_id_mask"]] > 0.5) != r["churn_risk"]]
    assert len(wrong) < 12


def test_a_branch_splits_where_the_labels_change():
    codes = np.array([[0, 3], [1, 3], [2, 3], [3, 3]], np.uint8)
    w = np.ones(4)
    feature, cut, child, value, gains = trees.grow(codes, w, np.array([1.0, 1, 5, 5]), 3, 2, np.random.default_rng(0))
    assert (feature[0], cut[0], child.tolist(), value.tolist()) == (0, 1, [1, 1, 2], [3, 1, 5])
    assert gains.tolist() == [16, 0]


def test_only_trees_with_large_leaves_are_looked_at(monkeypatch):
    drawn, draw = [], trees._Block.drawn
    monkeypatch.setattr(trees._Block, "drawn", lambda block, seed, tree: drawn.append(tree) or draw(block, seed, tree))
    rng = np.random.default_rng(0)
    block = trees._Block(0, rng.integers(0, 33, (50, 9)).astype(np.uint8), np.ones(50), rng.random(50))
    forest = trees.Trees.leaves(4)
    found = trees._large_histograms([block], forest, {2: [2]}, 9, 3, 42)
    assert drawn == [2] and list(found) == [2]
    times = draw(block, 42, 2)
    tried = set(np.flatnonzero(trees._tried_at(2, 9, 3, 42))) | {0}
    assert len(tried) <= 4
    assert [h[2].sum() for h in found[2]] == [times.sum() if f in tried else 0 for f in range(9)]


def test_boosting_takes_a_pass_for_each_level_of_a_tree(spark):
    df = _rows(spark).persist()
    df.count()
    fit = lambda count: lambda: mdl.regressors(ModelConfig(gbt_iter=count))["gradient_boosting"].fit(df)
    fit(1)()
    assert _jobs(spark, fit(5)) - _jobs(spark, fit(2)) == 3 * ModelConfig().gbt_depth


def test_a_boosting_pass_replays_only_the_latest_trees(spark, monkeypatch):
    replayed, histograms = [], trees._rest_histograms

    def counted(summed, recent, *others):
        replayed.append(len(recent.roots))
        return histograms(summed, recent, *others)

    monkeypatch.setattr(trees, "_rest_histograms", counted)
    df = _rows(spark).persist()
    model = mdl.regressors(ModelConfig(gbt_iter=25))["gradient_boosting"].fit(df)
    assert len(replayed) == 75 and max(replayed) < 10
    assert _r2(model, df) > 0.9
