import os

from pyspark.sql import functions as F

from ledgerlens.plans import ledger


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_stays_in_the_jvm_and_pushes_the_age_filter(spark, sf001):
    plan = _plan(ledger.customer_features_of(spark, sf001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "LessThanOrEqual(age,120)" in plan


def test_narrow_projection_prunes_the_scan(spark, sf001):
    df = ledger.raw_ledger(spark, sf001).select("amount").where(F.col("amount") > 0)
    plan = _plan(df)
    assert "ReadSchema: struct<amount:double>" in plan and "GreaterThan(amount,0.0)" in plan


def test_features_do_not_depend_on_partitioning(spark, sf001, tmp_path):
    raw = ledger.raw_ledger(spark, sf001)
    path = str(tmp_path / "shuffled")
    raw.repartition(13).write.parquet(os.path.join(path, "card_ledger.parquet"))
    a = sorted(tuple(r) for r in ledger.customer_features_of(spark, sf001).select("customer_id_mask", "total_spend", "txn_count").collect())
    b = sorted(tuple(r) for r in ledger.customer_features_of(spark, path).select("customer_id_mask", "total_spend", "txn_count").collect())
    assert len(a) == len(b)
    assert all(x[0] == y[0] and abs(x[1] - y[1]) < 1e-6 and x[2] == y[2] for x, y in zip(a, b))
