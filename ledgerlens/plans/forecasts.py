"""Monthly series and spend forecast jobs, for the book total and every merchant group."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import CUSTOMER_KEY, ForecastConfig
from ledgerlens.operators import timeseries as ts
from ledgerlens.plans.ledger import cleaned_ledger
from ledgerlens.plans.sqlparts import with_cleaned
from ledgerlens.session import work_path
from ledgerlens.sources.tables import read_table, write_table

log = logging.getLogger(__name__)
CFG = ForecastConfig()


def _monthly(spark: SparkSession, data_dir: str, group_col: str | None = "merchant_group", total: bool = True) -> DataFrame:
    columns = ["txn_date", "amount", *([group_col] if group_col else [])]
    return ts.monthly_spend(cleaned_ledger(spark, data_dir, columns=columns), group_col, total)


def _kept(spark: SparkSession, data_dir: str, group_col: str | None = "merchant_group", total: bool = True) -> DataFrame:
    return ts.trim_partial_months(_monthly(spark, data_dir, group_col, total), CFG.min_share)


def monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and rows per month for the book ('ALL') and each merchant group, gaps filled with 0."""
    return _monthly(spark, data_dir)


def customer_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and rows per customer and month, zero-filled up to the ledger's latest month."""
    return ts.customer_monthly_spend(cleaned_ledger(spark, data_dir, columns=[CUSTOMER_KEY, "txn_date", "amount"]))


def trim_partial_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each monthly series from its first to its last full month."""
    return _kept(spark, data_dir)


def period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent growth of each kept series between its first and last month."""
    return ts.period_growth(_kept(spark, data_dir))


def last_month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """The book's latest six months against the median count of all earlier months."""
    return ts.last_month_completeness(_monthly(spark, data_dir, None, True), 6)


def forecast_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last three kept months of each series as test, the rest as train."""
    return ts.holdout_split(_kept(spark, data_dir), CFG.test_months)


def moving_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat three-month moving average, three months ahead, per series."""
    return ts.moving_average_forecast(_kept(spark, data_dir), CFG.window, CFG.horizon)


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA(1,1,1) forecasts, three months ahead, per series."""
    return ts.arima_forecast(_kept(spark, data_dir), CFG.horizon, CFG.window, CFG.min_fit_months)


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest RMSE and MAPE of both methods on each series' last three kept months."""
    split = ts.holdout_split(_kept(spark, data_dir), CFG.test_months)
    return ts.forecast_errors(ts.backtest(split, CFG))


def _forecast(spark: SparkSession, data_dir: str, group_col: str | None, total: bool) -> tuple[DataFrame, DataFrame]:
    kept = _kept(spark, data_dir, group_col, total).select("series", "month", "spend")
    out = work_path(spark, "monthly_kept")
    write_table(kept, out)
    kept = read_table(spark, out)
    errors = ts.forecast_errors(ts.backtest(ts.holdout_split(kept, CFG.test_months), CFG))
    return ts.forecast_with_winner(kept, errors, CFG), errors


def spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the book's monthly spend: backtest both methods, refit the winner, forecast three months.

    The backtest errors and the forecast table are written beside each other.
    """
    fc, errors = _forecast(spark, data_dir, None, True)
    out = work_path(spark, "spend_forecast")
    write_table(errors, out + "_errors")
    write_table(fc.select("month", "spend", "kind"), out)
    for r in read_table(spark, out + "_errors").collect():
        log.info("backtest %s: rmse=%s mape=%s winner=%s", r["method"], r["rmse"], r["mape"], r["winner"])
    return read_table(spark, out)


def merchant_group_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spend forecast for every merchant group at once, each group choosing its own method."""
    fc, _ = _forecast(spark, data_dir, "merchant_group", False)
    return fc.select(F.col("series").alias("merchant_group"), "month", "spend", "kind", "status")


def merchant_group_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merchant group's forecast, with the backtest errors of both methods and the one chosen."""
    forecast, errors = _forecast(spark, data_dir, "merchant_group", False)
    error = lambda method, name: F.max(F.when(F.col("method") == method, F.col(name))).alias(f"{name}_{method}")
    errors = errors.groupBy("series").agg(
        *[error(m, e) for m in ("ma", "arima") for e in ("rmse", "mape")], F.max(F.when(F.col("winner"), F.col("method"))).alias("chosen")
    )
    fitted = F.col("status") == "fitted"
    return forecast.where("kind = 'forecast'").join(errors, "series", "left").select(
        F.col("series").alias("merchant_group"), "month", "spend",
        F.when(fitted & (F.col("chosen") == "arima"), "arima").otherwise("ma").alias("method"), "status", "rmse_ma", "mape_ma",
        F.when(fitted, F.col("rmse_arima")).alias("rmse_arima"), F.when(fitted, F.col("mape_arima")).alias("mape_arima"),
    )


def book_forecast_choice(spark: SparkSession, data_dir: str) -> tuple[int, str | None]:
    """How many months of the book's series count, and the method that its backtest chooses ('ma' or 'arima')."""
    kept = _kept(spark, data_dir, None, True)
    chosen = ts.forecast_errors(ts.backtest(ts.holdout_split(kept, CFG.test_months), CFG)).where("winner").first()
    return kept.count(), chosen["method"] if chosen else None


def forecast_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly forecast next to the last actual month, per merchant group."""
    return ts.forecast_run_rate(merchant_group_forecast(spark, data_dir), "merchant_group")


def lag_regression_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend regressed on the previous month per series, iterated three months ahead."""
    return ts.lag_regression_forecast(_kept(spark, data_dir), CFG.horizon)


# ---------------------------------------------------------------------------
# SQL statements of the same rules (DuckDB), used as test oracles.

_MONTHLY = """
, x AS (SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, merchant_group, amount FROM cleaned
        WHERE txn_date IS NOT NULL),
a AS (SELECT 'ALL' AS series, month, CAST(COALESCE(sum(amount), 0) AS DOUBLE) AS spend, count(*) AS n FROM x GROUP BY month
      UNION ALL
      SELECT merchant_group, month, CAST(COALESCE(sum(amount), 0) AS DOUBLE), count(*) FROM x
      WHERE merchant_group IS NOT NULL GROUP BY 1, 2),
span AS (SELECT series, min(month) AS lo, max(month) AS hi FROM a GROUP BY series),
grid AS (SELECT series, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span),
monthly AS (SELECT g.series, g.month, COALESCE(a.spend, 0.0) AS spend, CAST(COALESCE(a.n, 0) AS BIGINT) AS n
            FROM grid g LEFT JOIN a USING (series, month))
"""

_KEPT = _MONTHLY + """
, med AS (SELECT series, median(n) AS med FROM monthly GROUP BY series),
b AS (SELECT series, min(month) FILTER (WHERE n >= 0.6 * med) AS f, max(month) FILTER (WHERE n >= 0.6 * med) AS l
      FROM monthly JOIN med USING (series) GROUP BY series),
kept AS (SELECT m.series, m.month, m.spend, m.n FROM monthly m JOIN b USING (series) WHERE m.month BETWEEN b.f AND b.l)
"""

MONTHLY_SPEND_SQL = with_cleaned(_MONTHLY + "SELECT * FROM monthly")

CUSTOMER_MONTHLY_SPEND_SQL = with_cleaned("""
, x AS (SELECT customer_id_mask, CAST(date_trunc('month', txn_date) AS DATE) AS month, amount FROM cleaned
        WHERE txn_date IS NOT NULL),
a AS (SELECT customer_id_mask, month, CAST(COALESCE(sum(amount), 0) AS DOUBLE) AS spend, count(*) AS n FROM x
      WHERE customer_id_mask IS NOT NULL GROUP BY 1, 2),
span AS (SELECT customer_id_mask, min(month) AS lo, (SELECT max(month) FROM x) AS hi FROM a GROUP BY 1),
grid AS (SELECT customer_id_mask, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span)
SELECT g.customer_id_mask, g.month, COALESCE(a.spend, 0.0) AS spend, CAST(COALESCE(a.n, 0) AS BIGINT) AS txn_count
FROM grid g LEFT JOIN a USING (customer_id_mask, month)
""")

TRIM_PARTIAL_MONTHS_SQL = with_cleaned(_KEPT + "SELECT * FROM kept")

PERIOD_GROWTH_SQL = with_cleaned(_KEPT + """
SELECT series, min(month) AS start_month, max(month) AS end_month, arg_min(spend, month) AS start_spend,
  arg_max(spend, month) AS end_spend,
  CASE WHEN arg_min(spend, month) <> 0 THEN 100.0 * (arg_max(spend, month) / arg_min(spend, month) - 1) END AS growth_pct
FROM kept GROUP BY series
""")

LAST_MONTH_COMPLETENESS_SQL = with_cleaned(_MONTHLY + """
, allm AS (SELECT *, row_number() OVER (ORDER BY month DESC) AS rank FROM monthly WHERE series = 'ALL'),
ref AS (SELECT max(n) FILTER (WHERE rank = 1) AS last_n, CAST(median(n) FILTER (WHERE rank > 1) AS DOUBLE) AS median_prior
        FROM allm)
SELECT CAST(rank AS INTEGER) AS rank, month, n, spend, CAST(last_n AS BIGINT) AS last_n, median_prior,
  CASE WHEN median_prior <> 0 THEN last_n / median_prior END AS ratio
FROM allm, ref WHERE rank <= 6
""")

FORECAST_HOLDOUT_SPLIT_SQL = with_cleaned(_KEPT + """
SELECT series, month, spend,
  CASE WHEN row_number() OVER (PARTITION BY series ORDER BY month DESC) <= 3 THEN 'test' ELSE 'train' END AS role
FROM kept
""")

MOVING_AVERAGE_FORECAST_SQL = with_cleaned(_KEPT + """
, r AS (SELECT *, row_number() OVER (PARTITION BY series ORDER BY month DESC) AS rn FROM kept),
f AS (SELECT series, avg(spend) FILTER (WHERE rn <= 3) AS forecast, max(month) AS last FROM r GROUP BY series)
SELECT series, CAST(step AS INTEGER) AS step, CAST(last + to_months(CAST(step AS INTEGER)) AS DATE) AS month, forecast
FROM f, (SELECT unnest([1, 2, 3]) AS step)
""")

LAG_REGRESSION_FORECAST_SQL = with_cleaned(_KEPT + """
, p AS (SELECT series, month, spend, lag(spend) OVER (PARTITION BY series ORDER BY month) AS prev FROM kept),
fit AS (SELECT series, regr_count(spend, prev) AS n, regr_intercept(spend, prev) AS a, regr_slope(spend, prev) AS b,
        var_pop(prev) AS vx FROM p GROUP BY series),
last AS (SELECT series, arg_max(spend, month) AS y, max(month) AS last FROM kept GROUP BY series),
lx AS (SELECT l.series, l.last, l.y, CASE WHEN n >= 3 AND vx > 0 THEN a END AS a, CASE WHEN n >= 3 AND vx > 0 THEN b END AS b
      FROM last l LEFT JOIN fit USING (series))
SELECT series, 1 AS step, CAST(last + INTERVAL 1 MONTH AS DATE) AS month, a, b, a + b * y AS forecast FROM lx
UNION ALL SELECT series, 2, CAST(last + INTERVAL 2 MONTH AS DATE), a, b, a + b * (a + b * y) FROM lx
UNION ALL SELECT series, 3, CAST(last + INTERVAL 3 MONTH AS DATE), a, b, a + b * (a + b * (a + b * y)) FROM lx
""")
