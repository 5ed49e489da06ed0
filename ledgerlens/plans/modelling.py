"""Feature preparation, segmentation and supervised-model jobs over the customer features.

Each job first materialises the customer feature table under the shared
checkpoint folder, so the several passes that fitting needs read a compact
table instead of re-cleaning the ledger, and lineage stays short.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import (
    CHURN_FORBIDDEN,
    CHURN_NUMERIC,
    CLTV_FORBIDDEN,
    CLTV_NUMERIC,
    CUSTOMER_KEY,
    MODEL_CATEGORICAL,
    ForecastConfig,
    ModelConfig,
    SegmentationConfig,
)
from ledgerlens.operators import evaluation as ev
from ledgerlens.operators import models as mdl
from ledgerlens.operators import prep
from ledgerlens.operators import segmentation as seg
from ledgerlens.operators.features import FEATURE_INPUTS, cltv_target, features_at
from ledgerlens.operators.ranking import with_rank
from ledgerlens.operators.restarts import fit_restarts
from ledgerlens.operators.splitting import stratified_split as strat_split
from ledgerlens.operators.splitting import train_test_split as tt_split
from ledgerlens.plans.forecasts import book_forecast_choice
from ledgerlens.plans.ledger import cleaned_ledger, materialized_customers, repeated_ledger
from ledgerlens.plans.sqlparts import with_features
from ledgerlens.session import work_path
from ledgerlens.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

SEG = SegmentationConfig()
MODEL = ModelConfig()
FORECAST = ForecastConfig()
IMPUTE_COLUMNS = ("credit_limit", "month_end_bal", "monthly_payment", "age", "credit_utilisation", "payment_ratio")


# -- preparation --------------------------------------------------------------


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing numeric features filled with each column's exact median."""
    cust = materialized_customers(spark, data_dir)
    return prep.fit_median_fill(cust, IMPUTE_COLUMNS).transform(cust).select(CUSTOMER_KEY, *IMPUTE_COLUMNS)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing relationship and card type filled with the commonest value."""
    cust = materialized_customers(spark, data_dir)
    cols = ("relationship", "card_type")
    return prep.fit_mode_fill(cust, cols).transform(cust).select(CUSTOMER_KEY, *cols)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-filled numeric features centred and divided by the population deviation."""
    cust = materialized_customers(spark, data_dir)
    filled = prep.fit_median_fill(cust, IMPUTE_COLUMNS).transform(cust)
    return prep.fit_standardize(filled, IMPUTE_COLUMNS).transform(filled).select(CUSTOMER_KEY, *IMPUTE_COLUMNS)


def one_hot_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's relationship with its 0-based position among the sorted levels."""
    cust = materialized_customers(spark, data_dir)
    levels = prep.fit_levels(cust, "relationship").getOrDefault("levels")
    index = F.create_map(*[x for i, v in enumerate(levels) for x in (F.lit(v), F.lit(i))])
    return cust.select(
        CUSTOMER_KEY,
        "relationship",
        index[F.col("relationship")].cast("int").alias("level_index"),
        F.lit(len(levels)).cast("int").alias("n_levels"),
    )


def winsorize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine segmentation features clipped to their 1st and 99th percentiles."""
    cust = materialized_customers(spark, data_dir)
    return seg.fit_winsorize(cust, SEG).transform(cust).select(CUSTOMER_KEY, *SEG.features)


def yeo_johnson_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped, median-filled features after a fitted Yeo-Johnson transform, standardised.

    The fitted exponent of every column is logged and written beside the output.
    """
    cust = materialized_customers(spark, data_dir)
    emb = seg.fit_embedding(cust, SEG, until="standardize")
    out = work_path(spark, "yeo_johnson")
    spark.createDataFrame(list(emb.lambdas.items()), "column_name string, exponent double").write.mode("overwrite").parquet(
        out + "_exponents"
    )
    log.info("Yeo-Johnson exponents: %s", json.dumps(emb.lambdas))
    return emb.transform(cust).select(CUSTOMER_KEY, *SEG.features)


def _embedding(spark: SparkSession, data_dir: str) -> tuple[DataFrame, seg.Embedding, DataFrame]:
    return _embedded(materialized_customers(spark, data_dir))


def _embedded(cust: DataFrame) -> tuple[DataFrame, seg.Embedding, DataFrame]:
    spark = cust.sparkSession
    emb = seg.fit_embedding(cust, SEG)
    out = work_path(spark, "segment_map")
    write_table(emb.transform(cust).select(CUSTOMER_KEY, *seg.MAP_COLUMNS), out)
    return read_table(spark, out), emb, cust


def segment_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-dimensional map coordinates of every customer."""
    return _embedding(spark, data_dir)[0]


def assemble_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn model's input vector per customer, as an array of doubles."""
    cust = materialized_customers(spark, data_dir)
    p = mdl.fit_preparation(cust, CHURN_NUMERIC, MODEL_CATEGORICAL, CHURN_FORBIDDEN)
    return p.transform(cust).select(CUSTOMER_KEY, _vector_array("features").alias("features"))


def _vector_array(col: str):
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded split with exactly ceil(0.2 n) test customers."""
    cust = materialized_customers(spark, data_dir)
    return tt_split(cust.select(CUSTOMER_KEY), CUSTOMER_KEY, MODEL.test_size, MODEL.seed)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded split keeping the churn classes' shares in the test set."""
    cust = materialized_customers(spark, data_dir)
    return strat_split(cust.select(CUSTOMER_KEY, "churn_risk"), CUSTOMER_KEY, "churn_risk", MODEL.test_size, MODEL.seed)


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights n_train / (classes * n_c) on the stratified training customers."""
    split = stratified_split(spark, data_dir)
    return prep.balanced_weights(split.where(F.col("role") == "train"), "churn_risk")


# -- segmentation ---------------------------------------------------------------


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-Means with k = 6 on the map, best of twenty restarts; segment and squared distance."""
    emb, _, _ = _embedding(spark, data_dir)
    points = seg.persist_points(emb)
    try:
        model = fit_restarts(points, [6], SEG.n_init, SEG.seed, SEG.max_iter, seg.MAP_COLUMNS)[6]
        out = work_path(spark, "kmeans6")
        write_table(seg.kmeans_assign(model, points), out)
    finally:
        points.unpersist()
    return read_table(spark, out)


def select_segment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette for k = 2..8 and the chosen k."""
    emb, _, _ = _embedding(spark, data_dir)
    points = seg.persist_points(emb)
    try:
        scores, _, _ = seg.select_k(points, SEG)
        return scores
    finally:
        points.unpersist()


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segmentation stage: choose k by silhouette and attach a segment to every customer.

    The fitted preparation and clustering are saved as one PipelineModel and
    the silhouette per k is written beside it.
    """
    return _segmented(materialized_customers(spark, data_dir))


def _segmented(cust: DataFrame) -> DataFrame:
    spark = cust.sparkSession
    emb_df, emb, _ = _embedded(cust)
    points = seg.persist_points(emb_df)
    try:
        scores, k, model = seg.select_k(points, SEG)
    finally:
        points.unpersist()
    out = work_path(spark, "segmentation")
    seg.segmentation_pipeline(emb, model).write().overwrite().save(out + "_model")
    write_table(scores, out + "_silhouette")
    log.info("segmentation: chose k=%s", k)
    # The pipeline rewrites the feature columns in place; keep the raw values beside them.
    keep = {f"_raw_{c}": F.col(c) for c in SEG.features}
    labelled = PipelineModel.load(out + "_model").transform(cust.withColumns(keep))
    restored = [F.col(f"_raw_{c}").alias(c) if c in SEG.features else F.col(c) for c in cust.columns]
    write_table(labelled.select(*restored, F.col("prediction").cast("int").alias("segment")), out)
    return read_table(spark, out)


def gmm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian-mixture labels with k = 6, best of five restarts, with the winning posterior."""
    emb, _, _ = _embedding(spark, data_dir)
    points = seg.persist_points(emb)
    try:
        model = seg.best_gmm(points, 6, 5, SEG.seed, 0.001)
        out = work_path(spark, "gmm6")
        write_table(seg.gmm_assign(model, points), out)
    finally:
        points.unpersist()
    return read_table(spark, out)


def ward_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ward labels with k = 6 through at most 256 weighted micro-clusters."""
    emb, _, _ = _embedding(spark, data_dir)
    points = seg.persist_points(emb)
    try:
        out = work_path(spark, "ward6")
        write_table(seg.ward_segments(points, 6, 256, SEG.seed), out)
    finally:
        points.unpersist()
    return read_table(spark, out)


# -- lifetime value -----------------------------------------------------------------


@dataclass(frozen=True)
class Selection:
    """The winner among fitted candidates, the holdout predictions of all, and how many customers it learned from and was held to."""

    name: str
    model: PipelineModel
    scored: DataFrame
    n_train: int
    n_test: int


def _cltv_data(cust: DataFrame):
    """Training and holdout customers; their value so far is the target unless they bring one."""
    cust = cust if "cltv" in cust.columns else cltv_target(cust, MODEL_REVENUE_RATE)
    split = tt_split(cust, CUSTOMER_KEY, MODEL.test_size, MODEL.seed).persist(StorageLevel.MEMORY_AND_DISK)
    return split.where(F.col("role") == "train"), split.where(F.col("role") == "test")


MODEL_REVENUE_RATE = 0.02


def _fit_cltv(train: DataFrame, name: str) -> tuple:
    prep_ = mdl.fit_preparation(train, CLTV_NUMERIC, MODEL_CATEGORICAL, CLTV_FORBIDDEN, drop_last_level=(name == "linear"))
    return mdl.fit_candidate(train, prep_, mdl.regressors(MODEL)[name]), prep_


def _cltv_candidate(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    train, test = _cltv_data(materialized_customers(spark, data_dir))
    model, _ = _fit_cltv(train, name)
    return mdl.predict_regression(model, test)


def cltv_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares lifetime value on the holdout (one relationship indicator dropped)."""
    return _cltv_candidate(spark, data_dir, "linear")


def cltv_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """300-tree random forest lifetime value on the holdout."""
    return _cltv_candidate(spark, data_dir, "random_forest")


def cltv_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-tree, depth-3 boosted lifetime value on the holdout."""
    return _cltv_candidate(spark, data_dir, "gradient_boosting")


def cltv_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three regressors on one split, keep the best holdout R-squared, return its predictions.

    Saves the winning pipeline and writes R-squared, MAE and RMSE per
    candidate and the winner as a long metrics table.
    """
    best = _select_cltv(materialized_customers(spark, data_dir))
    return best.scored.where(F.col("model") == best.name).select(CUSTOMER_KEY, "cltv_actual", "cltv_pred")


def _select_cltv(cust: DataFrame, numeric=CLTV_NUMERIC, forbidden=CLTV_FORBIDDEN) -> Selection:
    spark = cust.sparkSession
    train, test = _cltv_data(cust)
    preds, models = None, {}
    inputs = mdl.fit_preparation(train, numeric, MODEL_CATEGORICAL, forbidden)
    for name, estimator in mdl.regressors(MODEL).items():
        models[name] = mdl.fit_candidate(train, inputs.without_last_levels() if name == "linear" else inputs, estimator)
        p = mdl.predict_regression(models[name], test).select(
            F.lit(name).alias("model"), CUSTOMER_KEY, F.col("actual").alias("cltv_actual"), F.col("pred").alias("cltv_pred")
        )
        preds = p if preds is None else preds.unionByName(p)
    out = work_path(spark, "cltv")
    write_table(preds, out + "_candidates")
    scored = read_table(spark, out + "_candidates")
    metrics = ev.regression_metrics(scored)
    order = {"linear": 0, "random_forest": 1, "gradient_boosting": 2}
    rows = metrics.collect()
    winner = max(rows, key=lambda r: (r["r2"] if r["r2"] is not None else float("-inf"), -order[r["model"]]))["model"]
    models[winner].write().overwrite().save(out + "_model")
    long = metrics.unpivot(["model"], ["r2", "mae", "rmse"], "metric", "value").select(
        F.lit("cltv").alias("track"), "model", "metric", "value"
    )
    write_table(long.unionByName(scored.sparkSession.createDataFrame([("cltv", winner, "winner", 1.0)], long.schema)), out + "_metrics")
    return Selection(winner, models[winner], scored, train.count(), test.count())


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest impurity importances of the lifetime-value forest, with input names."""
    train, _ = _cltv_data(materialized_customers(spark, data_dir))
    model, p = _fit_cltv(train, "random_forest")
    rows = mdl.feature_importance(model, p.feature_names, 10)
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


# -- inactivity ---------------------------------------------------------------------


def _churn_data(cust: DataFrame):
    split = strat_split(cust, CUSTOMER_KEY, "churn_risk", MODEL.test_size, MODEL.seed)
    train = split.where(F.col("role") == "train")
    weights = prep.balanced_weights(train, "churn_risk").select("churn_risk", F.col("weight").alias("w"))
    train = train.join(F.broadcast(weights), "churn_risk").persist(StorageLevel.MEMORY_AND_DISK)
    return train, split.where(F.col("role") == "test")


def _fit_churn(train: DataFrame, *names: str):
    """The named models, fitted on one preparation, and that preparation."""
    prep_ = mdl.fit_preparation(train, CHURN_NUMERIC, MODEL_CATEGORICAL, CHURN_FORBIDDEN)
    weight_sum = train.agg(F.sum("w")).first()[0]
    return *(mdl.fit_candidate(train, prep_, mdl.classifiers(MODEL, weight_sum)[name]) for name in names), prep_


def churn_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced L2 logistic regression, holdout probabilities."""
    train, test = _churn_data(materialized_customers(spark, data_dir))
    return mdl.predict_proba(_fit_churn(train, "logistic")[0], test)


def churn_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced 300-tree random forest, holdout probabilities."""
    train, test = _churn_data(materialized_customers(spark, data_dir))
    return mdl.predict_proba(_fit_churn(train, "random_forest")[0], test)


def churn_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both classifiers, keep the higher holdout recall (logistic on ties), return its probabilities.

    Saves the winning pipeline and writes recall, precision, F1, ROC AUC and
    the confusion counts of each candidate as a long metrics table.
    """
    best = _select_churn(materialized_customers(spark, data_dir))
    return best.scored.where(F.col("model") == best.name).select(CUSTOMER_KEY, "churn_actual", "churn_proba")


def _select_churn(cust: DataFrame) -> Selection:
    spark = cust.sparkSession
    train, test = _churn_data(cust)
    names = ("logistic", "random_forest")
    preds, models = None, dict(zip(names, _fit_churn(train, *names)))
    for name in names:
        p = mdl.predict_proba(models[name], test).withColumn("model", F.lit(name))
        preds = p if preds is None else preds.unionByName(p)
    out = work_path(spark, "churn")
    write_table(preds, out + "_candidates")
    scored = read_table(spark, out + "_candidates")
    cm = ev.classification_metrics(scored)
    order = {"logistic": 0, "random_forest": 1}
    winner = max(cm.collect(), key=lambda r: (r["recall"], -order[r["model"]]))["model"]
    models[winner].write().overwrite().save(out + "_model")
    counts = ev.confusion_counts(scored)
    auc = ev.roc_auc(scored).select("model", "auc")
    wide = cm.join(auc, "model").join(counts, "model").select(
        "model", *[F.col(c).cast("double").alias(c) for c in ("recall", "precision", "f1", "auc", "tn", "fp", "fn", "tp")]
    )
    long = wide.unpivot(["model"], ["recall", "precision", "f1", "auc", "tn", "fp", "fn", "tp"], "metric", "value")
    long = long.select(F.lit("churn").alias("track"), "model", "metric", "value")
    write_table(long.unionByName(spark.createDataFrame([("churn", winner, "winner", 1.0)], long.schema)), out + "_metrics")
    return Selection(winner, models[winner], scored, train.count(), test.count())


def customer_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment, chance of going quiet and predicted value of every customer, ranked by the value at risk.

    All models learn from one customer table, and each track's winner scores the
    whole of it. The retention team works down the ranks.
    """
    cust = materialized_customers(spark, data_dir)
    churn, value = _select_churn(cust).model, _select_cltv(cust).model
    segments = _segmented(cust).select(CUSTOMER_KEY, "segment")
    chance = mdl.predict_proba(churn, cust).select(CUSTOMER_KEY, "churn_proba")
    worth = value.transform(cust).select(CUSTOMER_KEY, F.col("prediction").alias("cltv_pred"))
    scored = segments.join(chance, CUSTOMER_KEY).join(worth, CUSTOMER_KEY)
    scored = scored.withColumn("value_at_risk", F.col("churn_proba") * F.col("cltv_pred"))
    return with_rank(scored, [F.desc("value_at_risk"), F.asc(CUSTOMER_KEY)], "risk_rank")


def training_run_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every modelling track and record what it ran with, so that its scores can be traced to a run."""
    cust = materialized_customers(spark, data_dir)
    value, churn = _select_cltv(cust), _select_churn(cust)
    months, method = book_forecast_choice(spark, data_dir)
    sizes = lambda run, inputs: {"n_features": len(inputs) + len(MODEL_CATEGORICAL), "n_train": run.n_train, "n_test": run.n_test}
    tracks = {
        "segmentation": {f"feature_{i}": name for i, name in enumerate(SEG.features)} | {"pca_components": SEG.n_components},
        "regression": {"revenue_rate": MODEL_REVENUE_RATE, **sizes(value, CLTV_NUMERIC), "best_model": value.name},
        "classification": {
            **sizes(churn, CHURN_NUMERIC),
            "positive_rate": cust.agg(F.avg("churn_risk")).first()[0],
            "best_model": {"logistic": "logistic_regression"}.get(churn.name, churn.name),
        },
        "forecasting": {
            "arima_order": "(1, 1, 1)", "ma_window": FORECAST.window, "test_months": FORECAST.test_months, "horizon": FORECAST.horizon,
            "n_months": months, "best_method": {"ma": "moving_average"}.get(method, method),
        },
    }
    rows = [
        (track, name, None if isinstance(v, str) or v is None else float(v), v if isinstance(v, str) else None)
        for track, parameters in tracks.items() for name, v in parameters.items()
    ]
    out = work_path(spark, "run_parameters")
    write_table(spark.createDataFrame(rows, "track string, parameter string, number double, text_value string").coalesce(1), out)
    return read_table(spark, out)


def churn_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that a customer goes quiet in the coming month, checked on the latest month.

    The model learns from what was known two months before the ledger's end, and
    which customers then had no row for a month. It scores all customers on what was
    known one month before the end; nothing later enters a feature. The fitted
    model is saved, with its recall, precision, F1 and ROC AUC on the scored customers.
    """
    ledger = cleaned_ledger(spark, data_dir, columns=FEATURE_INPUTS)
    as_of = F.max("txn_date")
    earlier, later = repeated_ledger(spark, data_dir).agg(F.add_months(as_of, -2), F.add_months(as_of, -1)).first()
    out = work_path(spark, "early_warning")
    write_table(features_at(ledger.where(F.col(CUSTOMER_KEY).isNotNull()), [earlier, later]), out + "_features")
    known = read_table(spark, out + "_features").withColumn("churn_risk", F.when(F.col("active_next"), 0).otherwise(1))
    train, test = known.where(F.col("snapshot") == F.lit(earlier)), known.where(F.col("snapshot") == F.lit(later))
    weights = prep.balanced_weights(train, "churn_risk").select("churn_risk", F.col("weight").alias("w"))
    train = train.join(F.broadcast(weights), "churn_risk")
    weight_sum = train.agg(F.sum("w")).first()[0]
    if weight_sum is None:
        log.info("early warning: no customer has rows before %s, so nothing can be learned", earlier)
        return test.limit(0).select(CUSTOMER_KEY, F.col("churn_risk").alias("churn_actual"), F.lit(0.0).alias("churn_proba"))
    forbidden = [c for c in CHURN_FORBIDDEN if c != "recency_days"]
    inputs = mdl.fit_preparation(train, [*CHURN_NUMERIC, "recency_days"], MODEL_CATEGORICAL, forbidden)
    model = mdl.fit_candidate(train, inputs, mdl.classifiers(MODEL, weight_sum)["logistic"])
    model.write().overwrite().save(out + "_model")
    write_table(mdl.predict_proba(model, test), out)
    scored = read_table(spark, out)
    named = scored.withColumn("model", F.lit("logistic"))
    metrics = ev.classification_metrics(named).join(ev.roc_auc(named).select("model", "auc"), "model")
    write_table(metrics.unpivot(["model"], ["recall", "precision", "f1", "auc"], "metric", "value"), out + "_metrics")
    return scored


def customer_future_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value that each customer is predicted to bring in the ledger's last three months, beside what came in.

    The models learn from what was known six months before the ledger's end and the
    value of the three months after that. The best on a holdout scores all customers on what
    was known three months before the end; nothing later enters a feature. The fitted
    model is saved, with its R-squared, MAE and RMSE on the scored customers.
    """
    ledger = cleaned_ledger(spark, data_dir, columns=FEATURE_INPUTS)
    as_of = F.max("txn_date")
    earlier, later = repeated_ledger(spark, data_dir).agg(F.add_months(as_of, -6), F.add_months(as_of, -3)).first()
    out = work_path(spark, "future_value")
    known = features_at(ledger.where(F.col(CUSTOMER_KEY).isNotNull()), [d for d in (earlier, later) if d])
    write_table(known.withColumn("cltv", MODEL_REVENUE_RATE * F.col("spend_next")), out + "_features")
    known = read_table(spark, out + "_features")
    train, test = known.where(F.col("snapshot") == F.lit(earlier)), known.where(F.col("snapshot") == F.lit(later))
    if train.isEmpty():
        log.info("future value: no customer has rows before %s, so nothing can be learned", earlier)
        return test.limit(0).select(CUSTOMER_KEY, F.col("cltv").alias("value_actual"), F.lit(0.0).alias("value_pred"))
    # Earlier spending doesn't give away the target here.
    spending = ("total_spend", "txn_count", "avg_txn_amount", "max_txn_amount")
    best = _select_cltv(train, CLTV_NUMERIC + spending, [c for c in CLTV_FORBIDDEN if c not in spending])
    best.model.write().overwrite().save(out + "_model")
    write_table(mdl.predict_regression(best.model, test), out)
    scored = read_table(spark, out)
    named = scored.select(F.lit(best.name).alias("model"), CUSTOMER_KEY, F.col("actual").alias("cltv_actual"), F.col("pred").alias("cltv_pred"))
    write_table(ev.regression_metrics(named), out + "_metrics")
    return scored.select(CUSTOMER_KEY, F.col("actual").alias("value_actual"), F.col("pred").alias("value_pred"))


def churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most negative and five most positive logistic coefficients, with input names."""
    train, _ = _churn_data(materialized_customers(spark, data_dir))
    model, p = _fit_churn(train, "logistic")
    return spark.createDataFrame(mdl.coefficient_extremes(model, p.feature_names, 5), "direction string, rank int, feature string, coefficient double")


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a fitted churn pipeline, reload it, and score every customer in one batch job."""
    cust = materialized_customers(spark, data_dir)
    train, _ = _churn_data(cust)
    model, _ = _fit_churn(train, "logistic")
    out = work_path(spark, "churn_scoring_model")
    model.write().overwrite().save(out)
    scored = mdl.predict_proba(PipelineModel.load(out), cust)
    return scored.select(CUSTOMER_KEY, "churn_proba", (F.col("churn_proba") > 0.5).alias("likely_churner"))


# ---------------------------------------------------------------------------
# SQL statements of the same rules (DuckDB), used as test oracles.

IMPUTE_MEDIAN_SQL = with_features(
    "SELECT customer_id_mask, "
    + ", ".join(f"COALESCE(CAST({c} AS DOUBLE), (SELECT median(CAST({c} AS DOUBLE)) FROM features)) AS {c}" for c in IMPUTE_COLUMNS)
    + " FROM features"
)

IMPUTE_MODE_SQL = with_features(
    "SELECT customer_id_mask, "
    + ", ".join(
        f"COALESCE({c}, (SELECT {c} FROM features WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)) AS {c}"
        for c in ("relationship", "card_type")
    )
    + " FROM features"
)

_FILLED = (
    ", filled AS (SELECT customer_id_mask, "
    + ", ".join(f"COALESCE(CAST({c} AS DOUBLE), (SELECT median(CAST({c} AS DOUBLE)) FROM features)) AS {c}" for c in IMPUTE_COLUMNS)
    + " FROM features)"
)

STANDARDIZE_FEATURES_SQL = with_features(
    _FILLED
    + " SELECT customer_id_mask, "
    + ", ".join(
        f"CASE WHEN (SELECT stddev_pop({c}) FROM filled) = 0 THEN 0.0 ELSE ({c} - (SELECT avg({c}) FROM filled)) / "
        f"(SELECT stddev_pop({c}) FROM filled) END AS {c}"
        for c in IMPUTE_COLUMNS
    )
    + " FROM filled"
)

ONE_HOT_RELATIONSHIP_SQL = with_features("""
, lv AS (SELECT relationship AS level, CAST(row_number() OVER (ORDER BY relationship) - 1 AS INTEGER) AS level_index
         FROM (SELECT DISTINCT relationship FROM features WHERE relationship IS NOT NULL))
SELECT f.customer_id_mask, f.relationship, lv.level_index, CAST((SELECT count(*) FROM lv) AS INTEGER) AS n_levels
FROM features f LEFT JOIN lv ON f.relationship = lv.level
""")

WINSORIZE_FEATURES_SQL = with_features(
    "SELECT customer_id_mask, "
    + ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL ELSE LEAST(GREATEST(CAST({c} AS DOUBLE), "
        f"(SELECT quantile_cont(CAST({c} AS DOUBLE), 0.01) FROM features)), "
        f"(SELECT quantile_cont(CAST({c} AS DOUBLE), 0.99) FROM features)) END AS {c}"
        for c in SEG.features
    )
    + " FROM features"
)
