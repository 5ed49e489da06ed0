import datetime as dt

import numpy as np
import pytest
from ledgerlens.operators import timeseries as ts


def _series(spark, values, start=dt.date(2020, 1, 1), name="s"):
    rows = []
    for i, v in enumerate(values):
        y, m = divmod(start.month - 1 + i, 12)
        rows.append((name, dt.date(start.year + y, m + 1, 1), float(v[0]) if isinstance(v, tuple) else float(v), v[1] if isinstance(v, tuple) else 1))
    return spark.createDataFrame(rows, "series string, month date, spend double, n bigint")


def test_trim_keeps_first_to_last_full_month(spark):
    monthly = _series(spark, [(1, 1), (1, 10), (0, 0), (1, 10), (1, 10), (1, 2)])
    kept = [r["month"].month for r in ts.trim_partial_months(monthly, 0.6).orderBy("month").collect()]
    assert kept == [2, 3, 4, 5]


def test_moving_average_is_flat(spark):
    fc = ts.moving_average_forecast(_series(spark, [10, 20, 30, 40]), 3, 2).orderBy("step").collect()
    assert [r["forecast"] for r in fc] == [30.0, 30.0]
    assert [r["month"] for r in fc] == [dt.date(2020, 5, 1), dt.date(2020, 6, 1)]


def test_forecast_errors_example(spark):
    bt = spark.createDataFrame(
        [("s", "ma", dt.date(2020, 1, 1), 100.0, 110.0), ("s", "ma", dt.date(2020, 2, 1), 200.0, 180.0)],
        "series string, method string, month date, actual double, forecast double",
    )
    r = ts.forecast_errors(bt).first()
    assert r["rmse"] == pytest.approx(15.8114, abs=1e-4) and r["mape"] == pytest.approx(10.0)


def test_lag_regression_recovers_a_line(spark):
    values = [5.0]
    for _ in range(8):
        values.append(2.0 + 0.5 * values[-1])
    out = ts.lag_regression_forecast(_series(spark, values), 3).orderBy("step").collect()
    assert out[0]["a"] == pytest.approx(2.0) and out[0]["b"] == pytest.approx(0.5)
    f1 = 2.0 + 0.5 * values[-1]
    assert out[1]["forecast"] == pytest.approx(2.0 + 0.5 * f1)


def _arma11(phi, theta, n, seed):
    e = np.random.default_rng(seed).normal(size=n + 50)
    x = np.zeros(n + 50)
    for t in range(1, n + 50):
        x[t] = phi * x[t - 1] + e[t] + theta * e[t - 1]
    return x[50:]


def test_arima_groups_fall_back_for_short_or_constant(spark):
    rows = _series(spark, [5, 5, 5, 5, 5, 5, 5], name="flat").unionByName(_series(spark, [1, 2, 3], name="short"))
    out = {r["series"]: r for r in ts.arima_forecast(rows, 3).where("step = 1").collect()}
    assert out["flat"]["status"] == "fallback" and out["flat"]["forecast"] == 5.0
    assert out["short"]["status"] == "fallback" and out["short"]["forecast"] == 2.0


def test_customer_monthly_spend_fills_gaps_and_trailing_months(spark):
    d = dt.date
    rows = [
        (1, d(2020, 1, 5), 10.0),
        (1, d(2020, 1, 20), 5.0),
        (1, d(2020, 3, 2), 7.0),  # February is a gap
        (2, d(2020, 2, 9), None),  # an amount that is missing still counts as a row
        (2, d(2020, 2, 10), 3.0),
        (None, d(2020, 5, 1), 1.0),  # no customer, but it sets the ledger's last month
        (3, None, 9.0),  # no date: not in any month
    ]
    txn = spark.createDataFrame(rows, "customer_id_mask long, txn_date date, amount double")
    got = [
        (r["customer_id_mask"], r["month"], r["spend"], r["txn_count"])
        for r in ts.customer_monthly_spend(txn).orderBy("customer_id_mask", "month").collect()
    ]
    assert got == [
        (1, d(2020, 1, 1), 15.0, 2),
        (1, d(2020, 2, 1), 0.0, 0),
        (1, d(2020, 3, 1), 7.0, 1),
        (1, d(2020, 4, 1), 0.0, 0),
        (1, d(2020, 5, 1), 0.0, 0),
        (2, d(2020, 2, 1), 3.0, 2),
        (2, d(2020, 3, 1), 0.0, 0),
        (2, d(2020, 4, 1), 0.0, 0),
        (2, d(2020, 5, 1), 0.0, 0),
    ]
