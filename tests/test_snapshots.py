"""Features at past dates, the early warning built on them, and cleaned export files."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.config import ModelConfig
from ledgerlens.plans import ledger, modelling


@pytest.fixture(scope="module")
def cleaned(spark, sf001):
    return ledger.cleaned_ledger(spark, sf001).where("customer_id_mask IS NOT NULL").cache()


def test_later_rows_change_no_early_warning(spark, sf001, tmp_path):
    raw = ledger.raw_ledger(spark, sf001)
    last = ledger.cleaned_ledger(spark, sf001).agg(F.max("txn_date")).first()[0]
    month = last.replace(day=1)  # after the scoring date or on it
    later = F.col("txn_date").between(month.strftime("%Y%j"), last.strftime("%Y%j"))
    fewer = raw.where(~later | (F.col("customer_id_mask") % 3 == 0) | F.col("txn_date").startswith(last.strftime("%Y%j")))
    fewer.write.parquet(f"{tmp_path}/card_ledger.parquet")
    read = lambda folder: {r[0]: (r[1], r[2]) for r in modelling.churn_early_warning(spark, folder).collect()}
    whole, cut = read(sf001), read(str(tmp_path))
    assert whole.keys() == cut.keys() and all(0 <= p <= 1 for _, p in whole.values())
    assert all(abs(whole[k][1] - cut[k][1]) < 1e-9 for k in whole)
    assert sum(y for y, _ in cut.values()) > sum(y for y, _ in whole.values()) > 0
    rate = lambda y: sum(p for a, p in whole.values() if a == y) / sum(a == y for a, _ in whole.values())
    assert rate(1) > rate(0)


def test_later_rows_change_no_predicted_value(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(modelling, "MODEL", ModelConfig(trees=5, gbt_iter=5))
    rows = ledger.cleaned_ledger(spark, sf001).where("customer_id_mask IS NOT NULL")
    last = ledger.cleaned_ledger(spark, sf001).agg(F.max("txn_date")).first()[0]
    start = rows.select(F.add_months(F.lit(last), -3)).first()[0]
    raw = ledger.raw_ledger(spark, sf001)
    later = F.col("txn_date").between(start.strftime("%Y%j"), last.strftime("%Y%j")) & ~F.col("txn_date").startswith(last.strftime("%Y%j"))
    raw.where(~later | (F.col("customer_id_mask") % 3 == 0)).write.parquet(f"{tmp_path}/card_ledger.parquet")
    read = lambda folder: {r[0]: (r[1], r[2]) for r in modelling.customer_future_value(spark, folder).collect()}
    whole, cut = read(sf001), read(str(tmp_path))
    came = rows.where(F.col("txn_date") >= start).groupBy("customer_id_mask").agg(0.02 * F.coalesce(F.sum("amount"), F.lit(0.0))).collect()
    came = {r[0]: r[1] for r in came}
    assert whole.keys() == {r[0] for r in rows.where(F.col("txn_date") < start).select("customer_id_mask").distinct().collect()} == cut.keys()
    assert all(actual == pytest.approx(came.get(k, 0.0)) for k, (actual, _) in whole.items())
    assert all(whole[k][1] == pytest.approx(cut[k][1]) for k in whole)
    assert sum(a for a, _ in cut.values()) < sum(a for a, _ in whole.values())
