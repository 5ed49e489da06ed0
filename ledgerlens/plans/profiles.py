"""Profiling and business-insight jobs over the cleaned ledger and the customer features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import (
    CATEGORICAL_PROFILE_COLUMNS,
    CORRELATION_FEATURES,
    CUSTOMER_KEY,
    DESCRIBE_FEATURES,
    LEDGER_COLUMNS,
    LEDGER_DATE_COLUMNS,
)
from ledgerlens.operators import insights, profiling
from ledgerlens.operators.cleaning import dummy_encode_long
from ledgerlens.operators.cleaning import tidy_columns as tidy
from ledgerlens.plans.ledger import cleaned_ledger, customer_features_of, materialized_customers
from ledgerlens.plans.sqlparts import with_cleaned, with_features

TIDY_CATEGORICAL = ("merchant_group", "txn_country", "channel", "card_type", "relationship")


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of the cleaned ledger: type and non-missing count per column, rows and columns."""
    return profiling.table_overview(cleaned_ledger(spark, data_dir))


def date_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest value of each date column of the cleaned ledger."""
    return profiling.date_spans(cleaned_ledger(spark, data_dir), LEDGER_DATE_COLUMNS)


def missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent missing per cleaned-ledger column that has any missing value."""
    return profiling.missingness(cleaned_ledger(spark, data_dir))


def txns_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and maximum cleaned rows per customer."""
    return profiling.rows_per_key(cleaned_ledger(spark, data_dir, columns=[CUSTOMER_KEY]), CUSTOMER_KEY)


def categorical_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct count, percent missing and the five commonest values of each text column."""
    return profiling.categorical_dictionary(cleaned_ledger(spark, data_dir, columns=CATEGORICAL_PROFILE_COLUMNS), CATEGORICAL_PROFILE_COLUMNS)


def sentinel_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven sentinel counts: three over ledger rows, four over customers."""
    txn = cleaned_ledger(spark, data_dir, columns=["amount"])
    cust = customer_features_of(spark, data_dir, spending=False)
    ledger_checks = profiling.sentinel_counts(
        txn, {"amount_le_zero": F.col("amount") <= 0, "amount_missing": F.col("amount").isNull()}
    )
    customer_checks = profiling.sentinel_counts(
        cust,
        {
            "age_zero": F.col("age") == 0,
            "limit_zero": F.col("credit_limit") == 0,
            "negative_balance": F.col("month_end_bal") < 0,
            "utilisation_above_one": F.col("credit_utilisation") > 1,
            "postcode_zero": F.col("customer_postcode").try_cast("double") == 0,
        },
    )
    return ledger_checks.unionByName(customer_checks)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles and maximum of twelve customer features."""
    return profiling.describe_numeric(materialized_customers(spark, data_dir), DESCRIBE_FEATURES)


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty equal-width bins of transaction amounts from the minimum to the maximum."""
    return profiling.histogram(cleaned_ledger(spark, data_dir, columns=["amount"]), "amount", 40)


def log_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixty equal-width bins of log10 of positive amounts."""
    txn = cleaned_ledger(spark, data_dir, columns=["amount"]).where(F.col("amount") > 0)
    return profiling.histogram(txn.select(F.log10("amount").alias("x")), "x", 60)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of positive amounts."""
    return profiling.box_stats(cleaned_ledger(spark, data_dir, columns=["amount"]).where(F.col("amount") > 0), "amount")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of fifteen customer features, every ordered pair."""
    return profiling.correlation_matrix(customer_features_of(spark, data_dir), CORRELATION_FEATURES)


def top_spend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of spend in the largest one percent of cleaned transactions."""
    return insights.top_spend_share(cleaned_ledger(spark, data_dir, columns=["amount"]))


def merchant_value_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, count, average ticket and shares of the twelve biggest merchant groups."""
    return insights.merchant_value_volume(cleaned_ledger(spark, data_dir, columns=["merchant_group", "amount"]), 12)


def top_merchant_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen merchant categories with most spend."""
    return insights.top_groups_by_spend(cleaned_ledger(spark, data_dir, columns=["merchant_category", "amount"]), "merchant_category", 15)


def age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per right-closed age band."""
    return insights.age_bands(customer_features_of(spark, data_dir, spending=False))


def behaviour_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, mean spend and mean utilisation by card type, relationship and age band."""
    return insights.behaviour_by_dimension(customer_features_of(spark, data_dir))


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value at four percentiles."""
    measures = {"recency": "recency_days", "frequency": "txn_count", "monetary": "total_spend"}
    return profiling.quantile_summary(materialized_customers(spark, data_dir), measures, (0.25, 0.5, 0.75, 0.9))


def utilisation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit utilisation clipped to [-0.5, 2] in forty bins."""
    return profiling.clipped_histogram(customer_features_of(spark, data_dir, spending=False), "credit_utilisation", -0.5, 2.0, 40)


def high_utilisation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers above 0.8 utilisation, with mean and median."""
    return insights.high_utilisation_share(customer_features_of(spark, data_dir, spending=False))


def churn_rate_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers flagged inactive under 1, 2, 3 and 6 month windows."""
    return insights.churn_rate_by_window(cleaned_ledger(spark, data_dir))


def postcode_area_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and spend per two-character postcode prefix."""
    return insights.postcode_area_summary(customer_features_of(spark, data_dir))


def dummy_encode_card_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """card_type as indicator rows per customer, the first sorted level dropped."""
    return dummy_encode_long(customer_features_of(spark, data_dir, spending=False), CUSTOMER_KEY, "card_type", drop_first=True)


def spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend growth per customer between the latest three months and the three before."""
    return insights.spend_trend(cleaned_ledger(spark, data_dir, columns=[CUSTOMER_KEY, "txn_date", "amount"]))


def category_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's dominant merchant group and its spend share."""
    return insights.category_focus(cleaned_ledger(spark, data_dir, columns=[CUSTOMER_KEY, "merchant_group", "amount"]))


def tidy_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned ledger with empty columns dropped and category text standardised."""
    return tidy(cleaned_ledger(spark, data_dir, columns=[CUSTOMER_KEY, "txn_date", "amount", *TIDY_CATEGORICAL]), TIDY_CATEGORICAL)


def offer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers flagged for an upsell or an instalment offer."""
    return insights.offer_candidates(materialized_customers(spark, data_dir))


# ---------------------------------------------------------------------------
# SQL statements of the same rules (DuckDB), used as test oracles.

_TYPES = ", ".join(f"('{n}', '{t}', {i})" for i, (n, t) in enumerate(LEDGER_COLUMNS))
_NONNULL = ", ".join(f"count({n}) AS {n}" for n, _ in LEDGER_COLUMNS)

TABLE_OVERVIEW_SQL = with_cleaned(f"""
, c AS (SELECT count(*) AS n_rows, {_NONNULL} FROM cleaned),
u AS (UNPIVOT (SELECT * EXCLUDE (n_rows) FROM c) ON COLUMNS(*) INTO NAME column_name VALUE non_null),
t AS (SELECT * FROM (VALUES {_TYPES}) v(column_name, data_type, pos))
SELECT t.column_name, t.data_type, CAST(u.non_null AS BIGINT) AS non_null, CAST(c.n_rows AS BIGINT) AS n_rows,
  CAST({len(LEDGER_COLUMNS)} AS INTEGER) AS n_columns
FROM t JOIN u USING (column_name), c
""")

DATE_SPANS_SQL = with_cleaned(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, min({c}) AS min_date, max({c}) AS max_date FROM cleaned" for c in LEDGER_DATE_COLUMNS
))

MISSINGNESS_SQL = with_cleaned(f"""
, c AS (SELECT {", ".join(f"CAST(count(*) - count({n}) AS DOUBLE) AS {n}" for n, _ in LEDGER_COLUMNS)},
  count(*) AS _n FROM cleaned),
u AS (UNPIVOT (SELECT * EXCLUDE (_n) FROM c) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
SELECT column_name, 100.0 * nulls / (SELECT _n FROM c) AS pct_missing FROM u WHERE nulls > 0
""")

TXNS_PER_CUSTOMER_SQL = with_cleaned("""
SELECT CAST(median(n) AS DOUBLE) AS median_rows, max(n) AS max_rows, count(*) AS n_customers
FROM (SELECT count(*) AS n FROM cleaned WHERE customer_id_mask IS NOT NULL GROUP BY customer_id_mask)
""")

CATEGORICAL_DICTIONARY_SQL = with_cleaned(
    ", long AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM cleaned" for c in CATEGORICAL_PROFILE_COLUMNS)
    + """),
counts AS (SELECT column_name, value, count(*) AS n FROM long GROUP BY ALL),
per AS (SELECT column_name, count(value) AS n_distinct,
  100.0 * sum(CASE WHEN value IS NULL THEN n ELSE 0 END) / sum(n) AS pct_missing FROM counts GROUP BY column_name),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS FIRST) AS rank FROM counts)
SELECT r.column_name, CAST(r.rank AS INTEGER) AS rank, r.value, r.n, p.n_distinct, p.pct_missing
FROM ranked r JOIN per p USING (column_name) WHERE r.rank <= 5
""")

SENTINEL_CHECKS_SQL = with_features("""
SELECT 'amount_le_zero' AS "check", count(*) FILTER (WHERE amount <= 0) AS n FROM cleaned
UNION ALL SELECT 'amount_missing', count(*) FILTER (WHERE amount IS NULL) FROM cleaned
UNION ALL SELECT 'age_zero', count(*) FILTER (WHERE age = 0) FROM features
UNION ALL SELECT 'limit_zero', count(*) FILTER (WHERE credit_limit = 0) FROM features
UNION ALL SELECT 'negative_balance', count(*) FILTER (WHERE month_end_bal < 0) FROM features
UNION ALL SELECT 'utilisation_above_one', count(*) FILTER (WHERE credit_utilisation > 1) FROM features
UNION ALL SELECT 'postcode_zero', count(*) FILTER (WHERE TRY_CAST(customer_postcode AS DOUBLE) = 0) FROM features
""")

DESCRIBE_NUMERIC_SQL = with_features(
    ", long AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM features" for c in DESCRIBE_FEATURES)
    + """)
SELECT column_name, count(v) AS n, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
  min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long WHERE v IS NOT NULL GROUP BY column_name
""")


def _histogram_sql(source: str, bins: int, lo: str = "min(x)", hi: str = "max(x)") -> str:
    return f"""
, src AS ({source}),
raw AS (SELECT {lo} AS lo0, {hi} AS hi0{" FROM src" if "(" in lo else ""}),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM raw),
c AS (SELECT LEAST(GREATEST(CAST(floor((x - lo) / ((hi - lo) / {bins})) AS INTEGER) + 1, 1), {bins}) AS bin, count(*) AS n
      FROM src, b GROUP BY 1),
s AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, {bins + 1}) t(i))
SELECT s.bin, lo + (s.bin - 1) * ((hi - lo) / {bins}) AS bin_lo, lo + s.bin * ((hi - lo) / {bins}) AS bin_hi,
  CAST(COALESCE(c.n, 0) AS BIGINT) AS n
FROM s LEFT JOIN c USING (bin), b
"""


AMOUNT_HISTOGRAM_SQL = with_cleaned(_histogram_sql("SELECT CAST(amount AS DOUBLE) AS x FROM cleaned WHERE amount IS NOT NULL", 40))

LOG_AMOUNT_HISTOGRAM_SQL = with_cleaned(_histogram_sql("SELECT log10(amount) AS x FROM cleaned WHERE amount > 0", 60))

UTILISATION_HISTOGRAM_SQL = with_features(_histogram_sql(
    "SELECT LEAST(GREATEST(credit_utilisation, -0.5), 2.0) AS x FROM features WHERE credit_utilisation IS NOT NULL",
    40, "-0.5", "2.0",
))

BOX_STATS_SQL = with_cleaned("""
, x AS (SELECT CAST(amount AS DOUBLE) AS x FROM cleaned WHERE amount > 0),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, count(*) AS n FROM x),
w AS (SELECT min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
             max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_hi FROM x, q)
SELECT q1, median, q3, whisker_lo, whisker_hi,
  (SELECT count(*) FROM x, w WHERE x < whisker_lo OR x > whisker_hi) AS n_outliers, n
FROM q, w
""")

CORRELATION_MATRIX_SQL = with_features(
    " UNION ALL ".join(
        f"SELECT '{a}' AS x, '{b}' AS y, CASE WHEN regr_sxx(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) * "
        f"regr_syy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) > 0 THEN regr_sxy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) / "
        f"sqrt(regr_sxx(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) * regr_syy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE))) END AS r, "
        f"CAST(regr_count(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) AS BIGINT) AS n FROM features"
        for a in CORRELATION_FEATURES
        for b in CORRELATION_FEATURES
    )
)

TOP_SPEND_SHARE_SQL = with_cleaned("""
, nk AS (SELECT count(*) AS n, GREATEST(1, CAST(floor(0.01 * count(*)) AS BIGINT)) AS k, sum(amount) AS total FROM cleaned),
r AS (SELECT amount, row_number() OVER (ORDER BY amount DESC) AS rn FROM cleaned WHERE amount IS NOT NULL)
SELECT n, k, (SELECT sum(amount) FROM r WHERE rn <= k) AS top_spend, total AS total_spend,
  (SELECT sum(amount) FROM r WHERE rn <= k) / total AS share FROM nk
""")

MERCHANT_VALUE_VOLUME_SQL = with_cleaned("""
, g AS (SELECT merchant_group, CAST(COALESCE(sum(amount), 0) AS DOUBLE) AS spend, count(*) AS n, avg(amount) AS avg_ticket
        FROM cleaned WHERE merchant_group IS NOT NULL GROUP BY 1),
t AS (SELECT (SELECT sum(amount) FROM cleaned WHERE merchant_group IS NOT NULL) AS known, (SELECT sum(amount) FROM cleaned) AS alls)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, merchant_group) AS INTEGER) AS rank, merchant_group, spend, n, avg_ticket,
  spend / known AS share_known, spend / alls AS share_all
FROM g, t QUALIFY rank <= 12
""")

TOP_MERCHANT_CATEGORIES_SQL = with_cleaned("""
, g AS (SELECT merchant_category, CAST(COALESCE(sum(amount), 0) AS DOUBLE) AS spend FROM cleaned
        WHERE merchant_category IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, merchant_category) AS INTEGER) AS rank, merchant_category, spend
FROM g QUALIFY rank <= 15
""")

_AGE_BAND_SQL = """CASE WHEN age > 0 AND age <= 25 THEN '<25' WHEN age > 25 AND age <= 35 THEN '25-34'
  WHEN age > 35 AND age <= 45 THEN '35-44' WHEN age > 45 AND age <= 55 THEN '45-54'
  WHEN age > 55 AND age <= 65 THEN '55-64' WHEN age > 65 AND age <= 200 THEN '65+' END"""

AGE_BANDS_SQL = with_features(f"SELECT {_AGE_BAND_SQL} AS age_band, count(*) AS customers FROM features GROUP BY 1")

BEHAVIOUR_BY_DIMENSION_SQL = with_features(f"""
, x AS (SELECT card_type, relationship, {_AGE_BAND_SQL} AS age_band, total_spend, credit_utilisation FROM features)
SELECT 'card_type' AS dimension, card_type AS level, count(*) AS customers, avg(total_spend) AS mean_spend,
  avg(credit_utilisation) AS mean_utilisation FROM x WHERE card_type IS NOT NULL GROUP BY 1, 2
UNION ALL SELECT 'relationship', relationship, count(*), avg(total_spend), avg(credit_utilisation)
  FROM x WHERE relationship IS NOT NULL GROUP BY 1, 2
UNION ALL SELECT 'age_band', age_band, count(*), avg(total_spend), avg(credit_utilisation)
  FROM x WHERE age_band IS NOT NULL GROUP BY 1, 2
""")

RFM_SUMMARY_SQL = with_features(" UNION ALL ".join(
    f"SELECT '{m}' AS measure, count({c}) AS n, avg({c}) AS mean, quantile_cont({c}, 0.25) AS p25, "
    f"quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, quantile_cont({c}, 0.9) AS p90 FROM features"
    for m, c in (("recency", "recency_days"), ("frequency", "txn_count"), ("monetary", "total_spend"))
))

HIGH_UTILISATION_SHARE_SQL = with_features("""
SELECT count(*) AS customers, count(*) FILTER (WHERE credit_utilisation > 0.8) / count(*) AS share_above,
  avg(credit_utilisation) AS mean_utilisation, CAST(median(credit_utilisation) AS DOUBLE) AS median_utilisation,
  count(*) FILTER (WHERE credit_utilisation IS NULL) AS n_null
FROM features
""")

CHURN_RATE_BY_WINDOW_SQL = with_cleaned("""
, m AS (SELECT max(txn_date) AS as_of FROM cleaned),
last AS (SELECT customer_id_mask, max(txn_date) AS last FROM cleaned WHERE customer_id_mask IS NOT NULL GROUP BY 1),
w AS (SELECT * FROM (VALUES (1), (2), (3), (6)) v(months))
SELECT CAST(months AS INTEGER) AS months, count(*) AS customers,
  count(*) FILTER (WHERE last < CAST(as_of - to_months(months) AS DATE)) AS flagged,
  count(*) FILTER (WHERE last < CAST(as_of - to_months(months) AS DATE)) / count(*) AS rate
FROM last, w, m GROUP BY months
""")

POSTCODE_AREA_SUMMARY_SQL = with_features("""
SELECT substring(customer_postcode, 1, 2) AS area, count(*) AS customers, CAST(sum(total_spend) AS DOUBLE) AS spend
FROM features GROUP BY 1
""")

DUMMY_ENCODE_CARD_TYPE_SQL = with_features("""
, levels AS (SELECT DISTINCT card_type AS level FROM features WHERE card_type IS NOT NULL
             ORDER BY level OFFSET 1)
SELECT customer_id_mask, level, CAST(COALESCE(card_type = level, false) AS INTEGER) AS flag FROM features, levels
""")

SPEND_TREND_SQL = with_cleaned("""
, m AS (SELECT max(txn_date) AS as_of FROM cleaned),
a AS (SELECT customer_id_mask,
  CAST(COALESCE(sum(amount) FILTER (WHERE txn_date > CAST(as_of - INTERVAL 6 MONTH AS DATE)
       AND txn_date <= CAST(as_of - INTERVAL 3 MONTH AS DATE)), 0) AS DOUBLE) AS prior_spend,
  CAST(COALESCE(sum(amount) FILTER (WHERE txn_date > CAST(as_of - INTERVAL 3 MONTH AS DATE) AND txn_date <= as_of), 0)
       AS DOUBLE) AS recent_spend
  FROM cleaned, m WHERE customer_id_mask IS NOT NULL GROUP BY 1)
SELECT customer_id_mask, prior_spend, recent_spend,
  CASE WHEN prior_spend <> 0 THEN 100.0 * (recent_spend / prior_spend - 1) END AS growth_pct,
  (prior_spend > 0 AND recent_spend < 0.5 * prior_spend) AS decline
FROM a
""")

CATEGORY_FOCUS_SQL = with_cleaned("""
, g AS (SELECT customer_id_mask, lower(trim(merchant_group)) AS grp, CAST(COALESCE(sum(amount), 0) AS DOUBLE) AS spend
        FROM cleaned WHERE customer_id_mask IS NOT NULL AND merchant_group IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id_mask ORDER BY spend DESC, grp) AS rn,
      sum(spend) OVER (PARTITION BY customer_id_mask) AS all_spend FROM g)
SELECT customer_id_mask, grp AS top_group, spend AS top_spend,
  CASE WHEN all_spend <> 0 THEN spend / all_spend END AS share,
  COALESCE(CASE WHEN all_spend <> 0 THEN spend / all_spend END >= 0.5, false) AS focused
FROM r WHERE rn = 1
""")

TIDY_COLUMNS_SQL = with_cleaned("""
SELECT customer_id_mask, txn_date, amount,
""" + ",\n".join(
    f"  NULLIF(upper(trim(regexp_replace({c}, '\\s+', ' ', 'g'))), '') AS {c}" for c in TIDY_CATEGORICAL
) + "\nFROM cleaned")

OFFER_CANDIDATES_SQL = with_features("""
, q AS (SELECT quantile_cont(credit_limit, 0.75) AS limit_hi, quantile_cont(total_spend * 0.02, 0.25) AS value_lo,
        quantile_cont(total_spend, 0.75) AS spend_hi, quantile_cont(month_end_bal, 0.75) AS bal_hi FROM features),
f AS (SELECT customer_id_mask,
  COALESCE(credit_limit >= limit_hi AND total_spend * 0.02 <= value_lo, false) AS upsell,
  COALESCE(total_spend >= spend_hi AND month_end_bal >= bal_hi, false) AS instalment FROM features, q)
SELECT * FROM f WHERE upsell OR instalment
""")
