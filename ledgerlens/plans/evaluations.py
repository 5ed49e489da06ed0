"""Jobs over stored holdout scores and segment assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import CHURN_NUMERIC, CLTV_NUMERIC, CUSTOMER_KEY, ForecastConfig, ModelConfig, SegmentationConfig
from ledgerlens.operators import clustering_eval as ce
from ledgerlens.operators import evaluation as ev
from ledgerlens.plans.ledger import materialized_customers
from ledgerlens.plans.sqlparts import with_features
from ledgerlens.sources.tables import read_table, table_path


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall, precision and F1 of each churn model at threshold 0.5."""
    return ev.classification_metrics(_t(spark, data_dir, "churn_scores"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual-by-predicted counts of each churn model, zero cells included."""
    return ev.confusion_matrix(_t(spark, data_dir, "churn_scores"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support of each churn model."""
    return ev.classification_report(_t(spark, data_dir, "churn_scores"))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thinned ROC curve of each churn model."""
    return ev.roc_curve(_t(spark, data_dir, "churn_scores"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each churn model, ties counting half."""
    return ev.roc_auc(_t(spark, data_dir, "churn_scores"))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of each churn model at every distinct score."""
    return ev.precision_recall_curve(_t(spark, data_dir, "churn_scores"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout R-squared, MAE and RMSE of each lifetime-value model."""
    return ev.regression_metrics(_t(spark, data_dir, "cltv_scores"))


def retention_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely churners (logistic model) split by boosted lifetime value into outreach tiers."""
    churn = _t(spark, data_dir, "churn_scores").where(F.col("model") == "logistic")
    cltv = _t(spark, data_dir, "cltv_scores").where(F.col("model") == "gradient_boosting")
    return ev.retention_tiers(churn, cltv)


def silhouette_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Euclidean silhouette of each clustering method on its map coordinates."""
    return ce.silhouette(_t(spark, data_dir, "segment_assignments"))


def adjusted_rand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of each method's labels with the K-Means labels."""
    return ce.adjusted_rand_index(_t(spark, data_dir, "segment_assignments"))


def compare_clusterings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette, agreement with K-Means and segments used, per method."""
    return ce.compare_clusterings(_t(spark, data_dir, "segment_assignments"))


def _kmeans_segments_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = _t(spark, data_dir, "segment_assignments").where(F.col("method") == "kmeans").select(CUSTOMER_KEY, "segment")
    return materialized_customers(spark, data_dir).join(seg, CUSTOMER_KEY)


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, medians, churn and shares of each K-Means segment."""
    return ce.segment_profile(_kmeans_segments_with_features(spark, data_dir))


def segment_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment medians as z-scores across segments."""
    return ce.segment_zscores(segment_profile(spark, data_dir))


def segment_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments with the top median spend, median utilisation and mean churn."""
    return ce.segment_leaders(segment_profile(spark, data_dir))


def segment_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares held by the two largest-spend and two smallest-spend segments."""
    return ce.segment_concentration(segment_profile(spark, data_dir))


def name_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-Means segment ids with their business names."""
    seg = _t(spark, data_dir, "segment_assignments").where(F.col("method") == "kmeans")
    return ce.name_segments(seg, _t(spark, data_dir, "segment_names"))


# ---------------------------------------------------------------------------
# SQL statements of the same rules (DuckDB), used as test oracles.

_COUNTS = """
WITH c AS (SELECT model, count(*) FILTER (WHERE churn_proba > 0.5 AND churn_actual = 1) AS tp,
  count(*) FILTER (WHERE churn_proba > 0.5 AND churn_actual <> 1) AS fp,
  count(*) FILTER (WHERE NOT churn_proba > 0.5 AND churn_actual = 1) AS fn,
  count(*) FILTER (WHERE NOT churn_proba > 0.5 AND churn_actual <> 1) AS tn FROM churn_scores GROUP BY model)
"""

CLASSIFICATION_METRICS_SQL = _COUNTS + """
, m AS (SELECT model, COALESCE(tp / NULLIF(tp + fn, 0), 0) AS recall, COALESCE(tp / NULLIF(tp + fp, 0), 0) AS precision FROM c)
SELECT model, recall, precision, COALESCE(2 * precision * recall / NULLIF(precision + recall, 0), 0) AS f1,
  CAST(row_number() OVER (ORDER BY recall DESC, model) AS INTEGER) AS rank FROM m
"""

CONFUSION_MATRIX_SQL = _COUNTS + """
SELECT model, 0 AS actual, 0 AS predicted, tn AS n FROM c UNION ALL SELECT model, 0, 1, fp FROM c
UNION ALL SELECT model, 1, 0, fn FROM c UNION ALL SELECT model, 1, 1, tp FROM c
"""

CLASSIFICATION_REPORT_SQL = _COUNTS + """
, k AS (SELECT model, tp, fp, fn, tn,
  COALESCE(tn / NULLIF(tn + fn, 0), 0) AS p0, COALESCE(tn / NULLIF(tn + fp, 0), 0) AS r0,
  COALESCE(tp / NULLIF(tp + fp, 0), 0) AS p1, COALESCE(tp / NULLIF(tp + fn, 0), 0) AS r1,
  tn + fp AS s0, tp + fn AS s1, tp + fp + fn + tn AS n FROM c),
f AS (SELECT *, COALESCE(2 * p0 * r0 / NULLIF(p0 + r0, 0), 0) AS f0, COALESCE(2 * p1 * r1 / NULLIF(p1 + r1, 0), 0) AS f1,
  COALESCE((tp + tn) / NULLIF(n, 0), 0) AS acc FROM k)
SELECT model, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT model, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT model, 'accuracy', acc, acc, acc, n FROM f
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT model, 'weighted avg', COALESCE((p0 * s0 + p1 * s1) / NULLIF(n, 0), 0),
  COALESCE((r0 * s0 + r1 * s1) / NULLIF(n, 0), 0), COALESCE((f0 * s0 + f1 * s1) / NULLIF(n, 0), 0), n FROM f
"""

_SCORES = """
WITH per AS (SELECT model, churn_proba AS t, count(*) FILTER (WHERE churn_actual = 1) AS pos,
  count(*) FILTER (WHERE churn_actual <> 1) AS neg FROM churn_scores WHERE churn_proba IS NOT NULL GROUP BY 1, 2),
sc AS (SELECT *, sum(pos) OVER (PARTITION BY model ORDER BY t DESC) AS tp, sum(neg) OVER (PARTITION BY model ORDER BY t DESC) AS fp,
  sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N FROM per)
"""

ROC_AUC_SQL = _SCORES + """
SELECT model, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos * ((N - fp) + 0.5 * neg)) / (max(P) * max(N)) END AS auc,
  CAST(max(P) AS BIGINT) AS positives, CAST(max(N) AS BIGINT) AS negatives FROM sc GROUP BY model
"""

ROC_CURVE_SQL = _SCORES + """
, pts AS (SELECT model, NULL::DOUBLE AS t, 0 AS tp, 0 AS fp, max(P) AS P, max(N) AS N FROM sc GROUP BY model
          UNION ALL SELECT model, t, tp, fp, P, N FROM sc),
x AS (SELECT *, lag(tp) OVER w AS tp0, lag(fp) OVER w AS fp0, lead(tp) OVER w AS tp1, lead(fp) OVER w AS fp1
      FROM pts WINDOW w AS (PARTITION BY model ORDER BY t DESC NULLS FIRST)),
k AS (SELECT * FROM x WHERE NOT (tp0 IS NOT NULL AND tp1 IS NOT NULL AND tp - tp0 = tp1 - tp AND fp - fp0 = fp1 - fp))
SELECT model, CAST(row_number() OVER (PARTITION BY model ORDER BY t DESC NULLS FIRST) - 1 AS INTEGER) AS idx,
  t AS threshold, fp / NULLIF(N, 0) AS fpr, tp / NULLIF(P, 0) AS tpr FROM k
"""

PRECISION_RECALL_CURVE_SQL = _SCORES + """
SELECT model, t AS threshold, tp / (tp + fp) AS precision, tp / NULLIF(P, 0) AS recall FROM sc
UNION ALL SELECT DISTINCT model, NULL, 1.0, 0.0 FROM sc
"""

REGRESSION_METRICS_SQL = """
WITH x AS (SELECT * FROM cltv_scores WHERE cltv_actual IS NOT NULL AND cltv_pred IS NOT NULL),
m AS (SELECT model, count(*) AS n, sum((cltv_actual - cltv_pred) ^ 2) AS sse, var_pop(cltv_actual) * count(*) AS sst,
  avg(abs(cltv_actual - cltv_pred)) AS mae, sqrt(avg((cltv_actual - cltv_pred) ^ 2)) AS rmse FROM x GROUP BY model),
r AS (SELECT model, n, CASE WHEN sst <> 0 THEN 1 - sse / sst END AS r2, mae, rmse FROM m)
SELECT *, CAST(row_number() OVER (ORDER BY r2 DESC NULLS LAST, model) AS INTEGER) AS rank FROM r
"""

RETENTION_TIERS_SQL = """
WITH x AS (SELECT c.customer_id_mask, c.churn_proba, v.cltv_pred FROM churn_scores c
  JOIN cltv_scores v ON c.customer_id_mask = v.customer_id_mask
  WHERE c.model = 'logistic' AND v.model = 'gradient_boosting' AND c.churn_proba > 0.5),
m AS (SELECT median(cltv_pred) AS v FROM x)
SELECT customer_id_mask, churn_proba, cltv_pred, CASE WHEN cltv_pred >= v THEN 'personal' ELSE 'automated' END AS tier FROM x, m
"""

SILHOUETTE_SCORES_SQL = """
WITH p AS (SELECT method, customer_id_mask AS k, segment, pc1, pc2 FROM segment_assignments),
d AS (SELECT a.method, a.k, a.segment AS own, b.segment AS lab,
  sum(sqrt((a.pc1 - b.pc1) ^ 2 + (a.pc2 - b.pc2) ^ 2)) AS dist, count(*) AS cnt
  FROM p a JOIN p b ON a.method = b.method GROUP BY ALL),
s AS (SELECT method, k, max(cnt) FILTER (WHERE lab = own) AS own_n, max(dist) FILTER (WHERE lab = own) AS own_d,
  min(dist / cnt) FILTER (WHERE lab <> own) AS b FROM d GROUP BY method, k),
sc AS (SELECT method, avg(CASE WHEN own_n <= 1 THEN 0 ELSE COALESCE((b - own_d / (own_n - 1)) /
  greatest(own_d / (own_n - 1), b), 0) END) AS sil FROM s GROUP BY method),
sz AS (SELECT method, count(*) AS n, count(DISTINCT segment) AS n_segments FROM p GROUP BY method)
SELECT method, CASE WHEN n_segments >= 2 THEN sil END AS silhouette, n, n_segments FROM sz LEFT JOIN sc USING (method)
"""

_ARI = """
WITH r AS (SELECT customer_id_mask, segment AS i FROM segment_assignments WHERE method = 'kmeans'),
o AS (SELECT method, customer_id_mask, segment AS j FROM segment_assignments WHERE method <> 'kmeans'),
nij AS (SELECT method, i, j, CAST(count(*) AS DOUBLE) AS n FROM o JOIN r USING (customer_id_mask) GROUP BY ALL),
a AS (SELECT method, sum(a * (a - 1) / 2) AS sa FROM (SELECT method, i, sum(n) AS a FROM nij GROUP BY ALL) GROUP BY method),
b AS (SELECT method, sum(b * (b - 1) / 2) AS sb FROM (SELECT method, j, sum(n) AS b FROM nij GROUP BY ALL) GROUP BY method),
t AS (SELECT method, sum(n * (n - 1) / 2) AS sij, sum(n) AS n FROM nij GROUP BY method),
ari AS (SELECT method, (sij - sa * sb / (n * (n - 1) / 2)) /
  NULLIF((sa + sb) / 2 - sa * sb / (n * (n - 1) / 2), 0) AS ari, CAST(n AS BIGINT) AS n FROM t JOIN a USING (method) JOIN b USING (method))
"""

ADJUSTED_RAND_INDEX_SQL = _ARI + "SELECT * FROM ari"

_PROFILE = """
, seg AS (SELECT f.*, s.segment FROM features f JOIN segment_assignments s USING (customer_id_mask) WHERE s.method = 'kmeans'),
profile AS (SELECT CAST(segment AS INTEGER) AS segment, count(*) AS customers,
  """ + ",\n  ".join(f"CAST(median({c}) AS DOUBLE) AS med_{c}" for c in ce.PROFILE_MEDIANS) + """,
  avg(churn_risk) AS churn_mean, CAST(median(churn_risk) AS DOUBLE) AS churn_median,
  100.0 * count(*) / (SELECT count(*) FROM seg) AS pct_customers,
  100.0 * sum(total_spend) / (SELECT sum(total_spend) FROM seg) AS pct_spend
  FROM seg GROUP BY segment)
"""

SEGMENT_PROFILE_SQL = with_features(_PROFILE + "SELECT * FROM profile")

SEGMENT_ZSCORES_SQL = with_features(_PROFILE + """
, long AS (UNPIVOT (SELECT segment, """ + ", ".join(f"med_{c} AS {c}" for c in ce.PROFILE_MEDIANS) + """, churn_median FROM profile)
  ON COLUMNS(* EXCLUDE (segment)) INTO NAME feature VALUE value)
SELECT segment, feature, value, CASE WHEN stddev_samp(value) OVER w <> 0
  THEN (value - avg(value) OVER w) / stddev_samp(value) OVER w END AS z FROM long WINDOW w AS (PARTITION BY feature)
""")

SEGMENT_LEADERS_SQL = with_features(_PROFILE + """
SELECT 'top_spend' AS role, arg_min(segment, (-med_total_spend, segment)) AS segment, max(med_total_spend) AS value FROM profile
UNION ALL SELECT 'top_utilisation', arg_min(segment, (-med_credit_utilisation, segment)), max(med_credit_utilisation) FROM profile
UNION ALL SELECT 'top_churn', arg_min(segment, (-churn_mean, segment)), max(churn_mean) FROM profile
""")

SEGMENT_CONCENTRATION_SQL = with_features(_PROFILE + """
, r AS (SELECT *, row_number() OVER (ORDER BY pct_spend DESC, segment) AS d,
  row_number() OVER (ORDER BY pct_spend ASC, segment DESC) AS u FROM profile)
SELECT 'top' AS group_name, CAST(count(*) AS INTEGER) AS segments, sum(pct_customers) AS pct_customers, sum(pct_spend) AS pct_spend
FROM r WHERE d <= 2
UNION ALL SELECT 'bottom', CAST(count(*) AS INTEGER), sum(pct_customers), sum(pct_spend) FROM r WHERE u <= 2
""")

NAME_SEGMENTS_SQL = """
SELECT s.customer_id_mask, s.segment, n.segment_name FROM segment_assignments s LEFT JOIN segment_names n USING (segment)
WHERE s.method = 'kmeans'
"""

COMPARE_CLUSTERINGS_SQL = _ARI + """
, p AS (SELECT method, customer_id_mask AS k, segment, pc1, pc2 FROM segment_assignments),
d AS (SELECT a.method, a.k, a.segment AS own, b.segment AS lab,
  sum(sqrt((a.pc1 - b.pc1) ^ 2 + (a.pc2 - b.pc2) ^ 2)) AS dist, count(*) AS cnt
  FROM p a JOIN p b ON a.method = b.method GROUP BY ALL),
s AS (SELECT method, k, max(cnt) FILTER (WHERE lab = own) AS own_n, max(dist) FILTER (WHERE lab = own) AS own_d,
  min(dist / cnt) FILTER (WHERE lab <> own) AS b FROM d GROUP BY method, k),
sc AS (SELECT method, avg(CASE WHEN own_n <= 1 THEN 0 ELSE COALESCE((b - own_d / (own_n - 1)) /
  greatest(own_d / (own_n - 1), b), 0) END) AS sil FROM s GROUP BY method),
sz AS (SELECT method, count(DISTINCT segment) AS n_segments FROM p GROUP BY method)
SELECT sz.method, CASE WHEN n_segments >= 2 THEN sil END AS silhouette,
  CASE WHEN sz.method = 'kmeans' THEN 1.0 ELSE ari.ari END AS ari, n_segments
FROM sz LEFT JOIN sc USING (method) LEFT JOIN ari USING (method)
"""


def track_parameters() -> dict[str, dict[str, float | str]]:
    """What each modelling track runs with, by track."""
    seg, model, forecast = SegmentationConfig(), ModelConfig(), ForecastConfig()
    shared = {"test_size": model.test_size, "seed": model.seed, "trees": model.trees, "max_depth": model.max_depth}
    return {
        "segmentation": {"features": ",".join(seg.features), "pca_components": seg.n_components, "k_min": seg.k_min, "k_max": seg.k_max, "restarts": seg.n_init, "seed": seg.seed},
        "cltv": shared | {"inputs": ",".join(CLTV_NUMERIC), "boosting_trees": model.gbt_iter, "boosting_depth": model.gbt_depth},
        "churn": shared | {"inputs": ",".join(CHURN_NUMERIC)},
        "forecasting": {"arima_order": "(1, 1, 1)", "ma_window": forecast.window, "test_months": forecast.test_months, "horizon": forecast.horizon},
    }


def metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every track's parameters and scores as one long table, written as JSON and reloaded.

    A row is a score of a model or a parameter that its whole track ran with (model is
    NULL then); text values stand in text_value. run_id links the scores to their run's parameters.

    Churn and lifetime-value scores come from the stored holdout tables,
    segmentation scores from the stored assignments, and forecasting scores
    from a backtest of the ledger's monthly series.
    """
    from ledgerlens.plans.forecasts import forecast_errors
    from ledgerlens.session import work_path

    churn = ev.classification_metrics(_t(spark, data_dir, "churn_scores")).join(
        ev.roc_auc(_t(spark, data_dir, "churn_scores")).select("model", "auc"), "model"
    )
    churn_long = churn.unpivot(["model"], ["recall", "precision", "f1", "auc"], "metric", "value").select(
        F.lit("churn").alias("track"), "model", "metric", "value"
    )
    cltv = ev.regression_metrics(_t(spark, data_dir, "cltv_scores"))
    cltv_long = cltv.select("model", "r2", "mae", "rmse").unpivot(["model"], ["r2", "mae", "rmse"], "metric", "value").select(
        F.lit("cltv").alias("track"), "model", "metric", "value"
    )
    seg = ce.compare_clusterings(_t(spark, data_dir, "segment_assignments"))
    seg_long = seg.select(
        F.col("method").alias("model"), "silhouette", "ari", F.col("n_segments").cast("double").alias("n_segments")
    ).unpivot(["model"], ["silhouette", "ari", "n_segments"], "metric", "value").select(
        F.lit("segmentation").alias("track"), "model", "metric", "value"
    )
    fc = forecast_errors(spark, data_dir).where(F.col("series") == "ALL")
    fc_long = fc.select("method", "rmse", "mape", F.col("winner").cast("double").alias("winner")).unpivot(
        ["method"], ["rmse", "mape", "winner"], "metric", "value"
    ).select(F.lit("forecasting").alias("track"), F.col("method").alias("model"), "metric", "value")
    long = churn_long.unionByName(cltv_long).unionByName(seg_long).unionByName(fc_long)
    out = work_path(spark, "metrics")
    parameters = spark.createDataFrame(
        [(track, name, *((None, v) if isinstance(v, str) else (float(v), None))) for track, own in track_parameters().items() for name, v in own.items()],
        "track string, parameter string, value double, text_value string",
    ).select("track", F.lit(None).cast("string").alias("model"), F.lit("parameter").alias("kind"), F.col("parameter").alias("metric"), "value", "text_value")
    scores = long.select("track", "model", F.lit("score").alias("kind"), "metric", "value", F.lit(None).cast("string").alias("text_value"))
    run_id = F.lit(out.rsplit("-", 1)[-1]).alias("run_id")
    rows = scores.unionByName(parameters).select(run_id, "*")
    rows.write.mode("overwrite").json(out)
    return spark.read.schema(rows.schema).json(out)
