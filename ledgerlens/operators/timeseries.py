"""Monthly spend series and their forecasts, for many series at once.

A series is identified by a text `series` column: 'ALL' for the whole book
and one value per merchant group. Every window is partitioned by series,
so each task holds one series' months, never the ledger.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import ForecastConfig
from ledgerlens.functions import month_start
from ledgerlens.session import ship_package

ALL_SERIES = "ALL"
SERIES_SCHEMA = "series string, month date, spend double"
FORECAST_SCHEMA = "series string, step int, month date, forecast double, status string"


def monthly_spend(txn: DataFrame, group_col: str | None = "merchant_group", total: bool = True) -> DataFrame:
    """Spend and rows per series and calendar month, gaps between a series' first and last month as 0.

    The book total and the per-group series come from one grouping-sets
    aggregate (one scan, one shuffle); a month spine per series fills gaps.
    """
    x = txn.where(F.col("txn_date").isNotNull()).select(
        month_start("txn_date").alias("month"),
        (F.col(group_col).cast("string") if group_col else F.lit(None).cast("string")).alias("grp"),
        "amount",
    )
    sets = []
    if total:
        sets.append(["month"])
    if group_col:
        sets.append(["grp", "month"])
    agg = x.groupingSets(sets, "grp", "month").agg(
        F.grouping_id().alias("gid"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).cast("double").alias("spend"),
        F.count(F.lit(1)).alias("n"),
    )
    series = F.when(F.col("gid") == 2, F.lit(ALL_SERIES)).otherwise(F.col("grp"))
    agg = agg.select(series.alias("series"), "month", "spend", "n").where(F.col("series").isNotNull())
    span = agg.groupBy("series").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select("series", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.join(agg, ["series", "month"], "left").select(
        "series",
        "month",
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def customer_monthly_spend(txn: DataFrame, key: str = "customer_id_mask") -> DataFrame:
    """Spend and rows per customer and calendar month, zero-filled from the customer's first month to the ledger's last.

    Running every customer to the ledger's latest month keeps trailing
    inactive months as zeros, which customer-level forecasts and decline
    flags need. Partial aggregation collapses a heavy customer map-side to
    one row per month before the shuffle; the month spine is output-sized.
    """
    x = txn.where(F.col("txn_date").isNotNull()).select(key, month_start("txn_date").alias("month"), "amount")
    last = x.agg(F.max("month")).scalar()
    agg = (
        x.where(F.col(key).isNotNull())
        .groupBy(key, "month")
        .agg(F.coalesce(F.sum("amount"), F.lit(0.0)).cast("double").alias("spend"), F.count(F.lit(1)).alias("n"))
    )
    first = agg.groupBy(key).agg(F.min("month").alias("lo"))
    months = first.select(key, F.explode(F.sequence("lo", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.join(agg, [key, "month"], "left").select(
        key,
        "month",
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("txn_count"),
    )


def trim_partial_months(monthly: DataFrame, min_share: float = 0.6) -> DataFrame:
    """Keep each series from its first to its last full month (n >= min_share * median n)."""
    med = monthly.groupBy("series").agg(F.median("n").alias("med"))
    x = monthly.join(med, "series")
    full = F.col("n") >= F.lit(min_share) * F.col("med")
    bounds = x.groupBy("series").agg(
        F.min(F.when(full, F.col("month"))).alias("first_full"), F.max(F.when(full, F.col("month"))).alias("last_full")
    )
    return (
        monthly.join(bounds, "series")
        .where(F.col("month").between(F.col("first_full"), F.col("last_full")))
        .select("series", "month", "spend", "n")
    )


def period_growth(kept: DataFrame) -> DataFrame:
    """Percent growth between each series' first and last kept month."""
    agg = kept.groupBy("series").agg(
        F.min_by(F.struct("month", "spend"), "month").alias("s"), F.max_by(F.struct("month", "spend"), "month").alias("e")
    )
    return agg.select(
        "series",
        F.col("s.month").alias("start_month"),
        F.col("e.month").alias("end_month"),
        F.col("s.spend").alias("start_spend"),
        F.col("e.spend").alias("end_spend"),
        F.when(F.col("s.spend") != 0, F.lit(100.0) * (F.col("e.spend") / F.col("s.spend") - 1)).alias("growth_pct"),
    )


def last_month_completeness(monthly: DataFrame, tail: int = 6) -> DataFrame:
    """The latest `tail` months of one series, newest first, against the median count of earlier months."""
    w = Window.partitionBy("series").orderBy(F.desc("month"))
    ranked = monthly.withColumn("rank", F.row_number().over(w))
    ref = ranked.groupBy("series").agg(
        F.max_by("n", "month").alias("last_n"), F.median(F.when(F.col("rank") > 1, F.col("n"))).alias("median_prior")
    )
    return (
        ranked.where(F.col("rank") <= tail)
        .join(ref, "series")
        .select(
            F.col("rank").cast("int"),
            "month",
            "n",
            "spend",
            F.col("last_n").cast("bigint"),
            F.col("median_prior").cast("double"),
            F.try_divide(F.col("last_n").cast("double"), F.col("median_prior")).alias("ratio"),
        )
    )


def holdout_split(kept: DataFrame, test_months: int = 3) -> DataFrame:
    """The latest `test_months` months of each series are 'test', earlier ones 'train'."""
    w = Window.partitionBy("series").orderBy(F.desc("month"))
    return kept.withColumn("_r", F.row_number().over(w)).select(
        "series", "month", "spend", F.when(F.col("_r") <= test_months, "test").otherwise("train").alias("role")
    )


def moving_average_forecast(series: DataFrame, window: int = 3, horizon: int = 3) -> DataFrame:
    """Mean of each series' last `window` points, repeated flat for `horizon` months after its last month."""
    w = Window.partitionBy("series").orderBy(F.desc("month"))
    agg = (
        series.withColumn("_r", F.row_number().over(w))
        .groupBy("series")
        .agg(F.avg(F.when(F.col("_r") <= window, F.col("spend"))).alias("forecast"), F.max("month").alias("last"))
    )
    return agg.select(
        "series", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), "last", "forecast"
    ).select("series", F.col("step").cast("int"), F.add_months("last", F.col("step")).alias("month"), "forecast")


def _arima_group(horizon: int, window: int, min_months: int):
    from ledgerlens.numerics.arima import arima111_forecast

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month")
        y = pdf["spend"].to_numpy(dtype=float)
        last = pd.Timestamp(pdf["month"].iloc[-1])
        months = [(last + pd.DateOffset(months=h)).date() for h in range(1, horizon + 1)]
        if len(y) < min_months or np.all(y == y[0]):
            values, status = np.repeat(np.mean(y[-window:]), horizon), "fallback"
        else:
            values, _, _ = arima111_forecast(y, horizon)
            status = "fitted"
        return pd.DataFrame(
            {
                "series": pdf["series"].iloc[0],
                "step": np.arange(1, horizon + 1, dtype="int32"),
                "month": months,
                "forecast": values,
                "status": status,
            }
        )

    return fit


def arima_forecast(series: DataFrame, horizon: int = 3, window: int = 3, min_months: int = 6) -> DataFrame:
    """ARIMA(1,1,1) forecasts per series, fitted in parallel, one series per group.

    A series is at most a few hundred monthly points, so one group always
    fits a task. Short or constant series get the moving average and status
    'fallback'.
    """
    ship_package(series.sparkSession)
    return (
        series.select("series", "month", "spend")
        .groupBy("series")
        .applyInPandas(_arima_group(horizon, window, min_months), FORECAST_SCHEMA)
    )


def backtest(split: DataFrame, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Forecasts of each method for every test month, fitted on the train months only.

    Returns (series, method, month, actual, forecast).
    """
    train = split.where(F.col("role") == "train")
    test = split.where(F.col("role") == "test").select("series", "month", F.col("spend").alias("actual"))
    ma = moving_average_forecast(train, cfg.window, cfg.test_months).withColumn("method", F.lit("ma"))
    ar = arima_forecast(train, cfg.test_months, cfg.window, cfg.min_fit_months).withColumn("method", F.lit("arima"))
    preds = ma.unionByName(ar.drop("status"))
    grid = test.select("*", F.explode(F.array(F.lit("ma"), F.lit("arima"))).alias("method"))
    return grid.join(preds.select("series", "method", "month", "forecast"), ["series", "method", "month"], "left")


def forecast_errors(bt: DataFrame) -> DataFrame:
    """RMSE and MAPE (percent, zero actuals skipped and counted) per series and method, with the winner."""
    e = F.col("actual") - F.col("forecast")
    agg = bt.groupBy("series", "method").agg(
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.lit(100.0) * F.avg(F.when(F.col("actual") != 0, F.abs(e / F.col("actual"))))).alias("mape"),
        F.count_if(F.col("actual") == 0).cast("int").alias("n_zero_actual"),
    )
    order = F.when(F.col("method") == "ma", 0).otherwise(1)
    best = agg.groupBy("series").agg(
        F.min_by("method", F.struct(F.coalesce(F.col("rmse"), F.lit(float("inf"))), order)).alias("best")
    )
    return agg.join(best, "series").select(
        "series", "method", "rmse", "mape", "n_zero_actual", (F.col("method") == F.col("best")).alias("winner")
    )


def forecast_with_winner(kept: DataFrame, errors: DataFrame, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Refit each series' winning method on its whole kept series and forecast `horizon` months.

    Returns (series, month, spend, kind, status): the kept months as 'actual'
    followed by the forecast rows. status is 'fallback' when the series is
    too short or constant for ARIMA, else 'fitted'.
    """
    winners = errors.where("winner").select("series", F.col("method").alias("winner"))
    ma = moving_average_forecast(kept, cfg.window, cfg.horizon)
    ar = arima_forecast(kept, cfg.horizon, cfg.window, cfg.min_fit_months)
    status = ar.groupBy("series").agg(F.first("status").alias("status"))
    both = ar.select("series", "step", "month", F.col("forecast").alias("ar")).join(
        ma.select("series", "step", F.col("forecast").alias("ma")), ["series", "step"]
    )
    fc = both.join(winners, "series", "left").join(status, "series").select(
        "series",
        "month",
        F.when((F.col("winner") == "arima") & (F.col("status") == "fitted"), F.col("ar")).otherwise(F.col("ma")).alias(
            "spend"
        ),
        F.lit("forecast").alias("kind"),
        "status",
    )
    actual = kept.join(status, "series").select("series", "month", "spend", F.lit("actual").alias("kind"), "status")
    return actual.unionByName(fc)


def forecast_run_rate(forecast: DataFrame, key: str = "series") -> DataFrame:
    """Per series: the last actual month and spend, the mean forecast and the percent change."""
    act = forecast.where(F.col("kind") == "actual").groupBy(key).agg(
        F.max_by(F.struct("month", "spend"), "month").alias("last")
    )
    fc = forecast.where(F.col("kind") == "forecast").groupBy(key).agg(F.avg("spend").alias("mean_forecast"))
    return act.join(fc, key).select(
        key,
        F.col("last.month").alias("last_actual_month"),
        F.col("last.spend").alias("last_actual_spend"),
        "mean_forecast",
        F.when(F.col("last.spend") != 0, F.lit(100.0) * (F.col("mean_forecast") / F.col("last.spend") - 1)).alias(
            "change_pct"
        ),
    )


def lag_regression_forecast(kept: DataFrame, horizon: int = 3, min_pairs: int = 3) -> DataFrame:
    """Regress spend on the previous month's spend per series, and iterate the fit `horizon` months ahead."""
    w = Window.partitionBy("series").orderBy("month")
    pairs = kept.withColumn("prev", F.lag("spend").over(w)).withColumn("prev_month", F.lag("month").over(w))
    pairs = pairs.where(F.col("prev_month") == F.add_months("month", -1))
    fit = pairs.groupBy("series").agg(
        F.regr_count("spend", "prev").alias("n"),
        F.regr_intercept("spend", "prev").alias("a"),
        F.regr_slope("spend", "prev").alias("b"),
        F.var_pop("prev").alias("vx"),
    )
    last = kept.groupBy("series").agg(F.max_by("spend", "month").alias("y_last"), F.max("month").alias("last"))
    ok = (F.col("n") >= min_pairs) & (F.col("vx") > 0)
    x = last.join(fit, "series", "left").select(
        "series", "last", "y_last", F.when(ok, F.col("a")).alias("a"), F.when(ok, F.col("b")).alias("b")
    )
    steps = x.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    iterate = F.aggregate(F.sequence(F.lit(1), F.col("step")), F.col("y_last"), lambda acc, _: F.col("a") + F.col("b") * acc)
    return steps.select(
        "series",
        F.col("step").cast("int"),
        F.add_months("last", F.col("step")).alias("month"),
        "a",
        "b",
        F.when(F.col("a").isNotNull(), iterate).alias("forecast"),
    )
