"""Whole-book jobs with small models: value at risk, run parameters and group backtests."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import with_rank
from ledgerlens.plans import evaluations, forecasts, ledger, modelling


@pytest.fixture
def small_models(monkeypatch):
    monkeypatch.setattr(modelling, "MODEL", replace(modelling.MODEL, trees=5, max_depth=4, gbt_iter=3))
    monkeypatch.setattr(modelling, "SEG", replace(modelling.SEG, n_init=2, k_max=4))


def test_ranks_equal_a_plain_sort(spark):
    rows = [(i, float(i * 7919 % 50)) for i in range(3000)] + [(3000 + i, 7.0) for i in range(2000)] + [(5000, None)]
    got = with_rank(spark.createDataFrame(rows, "k long, v double"), [F.desc("v"), F.asc("k")], "place").collect()
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [(r["k"], r["v"]) for r in sorted(got, key=lambda r: r["place"])] == want
    assert sorted(r["place"] for r in got) == list(range(1, 5002))


def test_every_customer_is_ranked_by_value_at_risk(spark, sf001, small_models):
    got = modelling.customer_value_at_risk(spark, sf001).collect()
    keys = {r[0] for r in ledger.customer_features_of(spark, sf001).select("customer_id_mask").collect()}
    assert len(got) == len(keys) and {r["customer_id_mask"] for r in got} == keys
    assert all(None not in tuple(r) and 0 <= r["churn_proba"] <= 1 for r in got)
    assert all(r["value_at_risk"] == pytest.approx(r["churn_proba"] * r["cltv_pred"]) for r in got)
    assert [r["risk_rank"] for r in sorted(got, key=lambda r: (-r["value_at_risk"], r["customer_id_mask"]))] == list(range(1, len(got) + 1))


def test_run_parameters_name_each_winner(spark, sf001, small_models):
    got = {(r["track"], r["parameter"]): (r["number"], r["text_value"]) for r in modelling.training_run_parameters(spark, sf001).collect()}
    n = ledger.customer_features_of(spark, sf001).count()
    for track, inputs in (("regression", 12), ("classification", 15)):
        assert got[track, "n_features"] == (inputs, None)
        assert got[track, "n_train"][0] + got[track, "n_test"][0] == n and got[track, "n_test"][0] == -(-n // 5)
    assert got["regression", "best_model"][1] in ("linear", "random_forest", "gradient_boosting")
    assert got["classification", "best_model"][1] in ("logistic_regression", "random_forest")
    assert got["forecasting", "best_method"][1] in ("moving_average", "arima") and got["forecasting", "arima_order"] == (None, "(1, 1, 1)")
    assert sum(track == "segmentation" for track, _ in got) == 10 and all((a is None) != (b is None) for a, b in got.values())


def test_group_forecasts_carry_their_backtest(spark, sf001):
    got = forecasts.merchant_group_forecast_backtest(spark, sf001).collect()
    plain = {(r["merchant_group"], r["month"]): r["spend"] for r in forecasts.merchant_group_forecast(spark, sf001).where("kind = 'forecast'").collect()}
    assert {(r["merchant_group"], r["month"]): r["spend"] for r in got} == pytest.approx(plain)
    for r in got:
        if r["status"] == "fallback":
            assert r["method"] == "ma" and r["rmse_arima"] is None and r["mape_arima"] is None
        else:
            assert r["method"] == ("arima" if r["rmse_arima"] < r["rmse_ma"] else "ma")


def test_every_score_leads_to_its_runs_parameters(spark, sf001):
    got = evaluations.metrics_table(spark, sf001).collect()
    parameters = {(r["run_id"], r["track"]) for r in got if r["kind"] == "parameter"}
    scores = [r for r in got if r["kind"] == "score"]
    assert {r["track"] for r in scores} == {"segmentation", "cltv", "churn", "forecasting"}
    assert all((r["run_id"], r["track"]) in parameters and r["model"] for r in scores)
