"""Holdout evaluation of scored customers: classification and regression metrics, curves.

Inputs are long tables with a `model` column, so every model is scored in
the same pass. Curves first collapse rows to one row per distinct score,
then take running totals over score ranges (see `running_sums`), so no
single task ever orders all the scores of a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import column_quantiles, running_sums
from ledgerlens.session import checkpoint_root


def _div0(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _row(names, *values):
    return F.struct(*[v.alias(n) for n, v in zip(names, values)])


def confusion_counts(pred: DataFrame, label: str = "churn_actual", score: str = "churn_proba", threshold: float = 0.5) -> DataFrame:
    """tp, fp, fn, tn per model with the rule score > threshold."""
    p = F.col(score) > F.lit(threshold)
    y = F.col(label) == 1
    return pred.groupBy("model").agg(
        F.count_if(p & y).alias("tp"),
        F.count_if(p & ~y).alias("fp"),
        F.count_if(~p & y).alias("fn"),
        F.count_if(~p & ~y).alias("tn"),
    )


def classification_metrics(pred: DataFrame, threshold: float = 0.5, **kw) -> DataFrame:
    """Positive-class recall, precision and F1 per model, ranked by recall (ties by model name)."""
    c = confusion_counts(pred, threshold=threshold, **kw)
    recall = _div0(F.col("tp"), F.col("tp") + F.col("fn"))
    precision = _div0(F.col("tp"), F.col("tp") + F.col("fp"))
    x = c.select("model", recall.alias("recall"), precision.alias("precision"))
    x = x.withColumn("f1", _div0(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    w = Window.orderBy(F.desc("recall"), "model")
    return x.withColumn("rank", F.row_number().over(w).cast("int"))


def confusion_matrix(pred: DataFrame, threshold: float = 0.5, **kw) -> DataFrame:
    """Four (actual, predicted) cells per model, zero cells included."""
    c = confusion_counts(pred, threshold=threshold, **kw)
    names = ("actual", "predicted", "n")
    cells = F.array(
        _row(names, F.lit(0), F.lit(0), F.col("tn")),
        _row(names, F.lit(0), F.lit(1), F.col("fp")),
        _row(names, F.lit(1), F.lit(0), F.col("fn")),
        _row(names, F.lit(1), F.lit(1), F.col("tp")),
    )
    return c.select("model", F.inline(cells)).select(
        "model", F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("n").cast("bigint")
    )


def classification_report(pred: DataFrame, threshold: float = 0.5, **kw) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means, per model."""
    c = confusion_counts(pred, threshold=threshold, **kw)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))

    def f1(p, r):
        return _div0(2 * p * r, p + r)

    p1, r1 = _div0(tp, tp + fp), _div0(tp, tp + fn)
    p0, r0 = _div0(tn, tn + fn), _div0(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    acc = _div0(tp + tn, n)
    f0, f1_ = f1(p0, r0), f1(p1, r1)
    names = ("label", "precision", "recall", "f1", "support")
    rows = F.array(
        _row(names, F.lit("0"), p0, r0, f0, s0),
        _row(names, F.lit("1"), p1, r1, f1_, s1),
        _row(names, F.lit("accuracy"), acc, acc, acc, n),
        _row(names, F.lit("macro avg"), (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1_) / 2, n),
        _row(
            names,
            F.lit("weighted avg"),
            _div0(p0 * s0 + p1 * s1, n),
            _div0(r0 * s0 + r1 * s1, n),
            _div0(f0 * s0 + f1_ * s1, n),
            n,
        ),
    )
    return c.select("model", F.inline(rows)).select(
        "model", "label", "precision", "recall", "f1", F.col("support").cast("bigint")
    )


def score_counts(pred: DataFrame, label: str = "churn_actual", score: str = "churn_proba") -> DataFrame:
    """Positives and negatives per model and distinct non-NULL score, with running totals by descending score.

    `idx` numbers the distinct scores of a model from 1, highest first.
    """
    per = (
        pred.where(F.col(score).isNotNull())
        .groupBy("model", F.col(score).alias("t"))
        .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    )
    totals = per.groupBy("model").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    run = running_sums(
        per.withColumn("one", F.lit(1)), ["model"], "t", {"tp": "pos", "fp": "neg", "idx": "one"}, descending=True
    )
    # One row per model.
    return run.join(F.broadcast(totals), "model").select("model", "t", "pos", "neg", "tp", "fp", "P", "N", "idx")


def roc_auc(pred: DataFrame, **kw) -> DataFrame:
    """P(score of a random positive > that of a random negative), ties counting half; NULL if a class is absent."""
    sc = score_counts(pred, **kw)
    # Negatives ranked strictly below each score = N - fp (fp includes this score's negatives).
    contrib = F.col("pos") * ((F.col("N") - F.col("fp")) + 0.5 * F.col("neg"))
    agg = sc.groupBy("model").agg(F.sum(contrib).alias("u"), F.max("P").alias("P"), F.max("N").alias("N"))
    return agg.select(
        "model",
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("u") / (F.col("P") * F.col("N"))).alias("auc"),
        F.col("P").cast("bigint").alias("positives"),
        F.col("N").cast("bigint").alias("negatives"),
    )


def roc_curve(pred: DataFrame, **kw) -> DataFrame:
    """ROC points by descending score from (0, 0); interior points on a straight run are dropped.

    Neighbours are found by joining on the point index rather than by a
    lag/lead window, and the kept points are renumbered with running sums.
    """
    sc = score_counts(pred, **kw)
    origin = sc.groupBy("model").agg(F.max("P").alias("P"), F.max("N").alias("N")).select(
        "model",
        F.lit(None).cast("double").alias("t"),
        F.lit(0).cast("long").alias("tp"),
        F.lit(0).cast("long").alias("fp"),
        "P",
        "N",
        F.lit(0).cast("long").alias("idx"),
    )
    pts = origin.unionByName(sc.select("model", "t", "tp", "fp", "P", "N", F.col("idx").cast("long")))
    # The points are read three times (themselves and both neighbours): compute them once.
    checkpoint_root(pred.sparkSession)
    pts = pts.checkpoint(eager=True)
    prev = pts.select("model", (F.col("idx") + 1).alias("idx"), F.col("tp").alias("tp0"), F.col("fp").alias("fp0"))
    nxt = pts.select("model", (F.col("idx") - 1).alias("idx"), F.col("tp").alias("tp1"), F.col("fp").alias("fp1"))
    x = pts.join(prev, ["model", "idx"], "left").join(nxt, ["model", "idx"], "left")
    collinear = (
        F.col("tp0").isNotNull()
        & F.col("tp1").isNotNull()
        & ((F.col("tp") - F.col("tp0")) == (F.col("tp1") - F.col("tp")))
        & ((F.col("fp") - F.col("fp0")) == (F.col("fp1") - F.col("fp")))
    )
    kept = x.where(~collinear).withColumn("one", F.lit(1))
    renumbered = running_sums(kept, ["model"], "idx", {"pos_kept": "one"})
    return renumbered.select(
        "model",
        (F.col("pos_kept") - 1).cast("int").alias("idx"),
        F.col("t").alias("threshold"),
        F.try_divide(F.col("fp").cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double")).alias("tpr"),
    )


def precision_recall_curve(pred: DataFrame, **kw) -> DataFrame:
    """Precision and recall of score >= t at each distinct score, plus the (recall 0, precision 1) end point."""
    sc = score_counts(pred, **kw)
    pts = sc.select(
        "model",
        F.col("t").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double")).alias("recall"),
    )
    end = sc.select("model").distinct().select(
        "model", F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall")
    )
    return pts.unionByName(end)


def regression_metrics(pred: DataFrame, actual: str = "cltv_actual", predicted: str = "cltv_pred") -> DataFrame:
    """Holdout R-squared, MAE and RMSE per model, ranked by R-squared (ties by model name)."""
    x = pred.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    e = F.col(actual) - F.col(predicted)
    agg = x.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(e * e).alias("sse"),
        (F.var_pop(actual) * F.count(F.lit(1))).alias("sst"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )
    r2 = F.when(F.col("sst") != 0, 1 - F.col("sse") / F.col("sst"))
    out = agg.select("model", F.col("n").cast("bigint"), r2.alias("r2"), "mae", "rmse")
    w = Window.orderBy(F.desc_nulls_last("r2"), "model")
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def retention_tiers(churn: DataFrame, cltv: DataFrame, key: str = "customer_id_mask", threshold: float = 0.5) -> DataFrame:
    """Likely churners split by predicted value at their median into 'personal' and 'automated' tiers."""
    x = churn.select(key, "churn_proba").join(cltv.select(key, "cltv_pred"), key).where(F.col("churn_proba") > threshold)
    v = F.lit(column_quantiles(x, ["cltv_pred"], [0.5])["cltv_pred"][0]).cast("double")
    return x.select(
        key, "churn_proba", "cltv_pred", F.when(F.col("cltv_pred") >= v, "personal").otherwise("automated").alias("tier")
    )
