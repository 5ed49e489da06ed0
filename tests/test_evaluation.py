import math
import random

import pytest

from ledgerlens.operators import evaluation as ev


def _scores(spark, labels, probs, model="m"):
    return spark.createDataFrame([(i, model, y, p) for i, (y, p) in enumerate(zip(labels, probs))], "customer_id_mask long, model string, churn_actual int, churn_proba double")


def test_classification_metrics_example(spark):
    labels = [0] * 97 + [0] * 66 + [1] * 4 + [1] * 33
    probs = [0.1] * 97 + [0.9] * 66 + [0.1] * 4 + [0.9] * 33
    r = ev.classification_metrics(_scores(spark, labels, probs)).first()
    assert r["recall"] == pytest.approx(0.891892, abs=1e-6)
    assert r["precision"] == pytest.approx(0.333333, abs=1e-6)
    assert r["f1"] == pytest.approx(0.485294, abs=1e-6)
    cm = {(x["actual"], x["predicted"]): x["n"] for x in ev.confusion_matrix(_scores(spark, labels, probs)).collect()}
    assert cm == {(0, 0): 97, (0, 1): 66, (1, 0): 4, (1, 1): 33}


def test_precision_is_zero_when_nothing_flagged(spark):
    r = ev.classification_metrics(_scores(spark, [0, 1], [0.1, 0.2])).first()
    assert (r["recall"], r["precision"], r["f1"]) == (0.0, 0.0, 0.0)


def test_auc_ties_count_half(spark):
    r = ev.roc_auc(_scores(spark, [0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9])).first()
    assert r["auc"] == pytest.approx(0.875)


def test_auc_matches_pairwise_brute_force(spark):
    import random

    rng = random.Random(3)
    labels = [rng.randint(0, 1) for _ in range(300)]
    probs = [round(rng.random(), 1) for _ in range(300)]
    pos = [p for p, y in zip(probs, labels) if y == 1]
    neg = [p for p, y in zip(probs, labels) if y == 0]
    brute = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert ev.roc_auc(_scores(spark, labels, probs)).first()["auc"] == pytest.approx(brute)


def test_roc_curve_drops_collinear_points(spark):
    pts = ev.roc_curve(_scores(spark, [1, 1, 1, 0], [0.9, 0.8, 0.7, 0.1])).orderBy("idx").collect()
    assert [(r["fpr"], r["tpr"]) for r in pts] == [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0)]


def test_regression_metrics(spark):
    df = spark.createDataFrame([("a", 100.0, 110.0), ("a", 200.0, 180.0)], "model string, cltv_actual double, cltv_pred double")
    r = ev.regression_metrics(df).first()
    assert r["mae"] == pytest.approx(15.0) and r["rmse"] == pytest.approx(15.8113883)
    assert r["r2"] == pytest.approx(1 - 500 / 5000)


def _brute_silhouette(xy, labs):
    n, total = len(xy), 0.0
    for i in range(n):
        own = [j for j in range(n) if labs[j] == labs[i] and j != i]
        if not own:
            continue
        d = [math.dist(xy[i], xy[j]) for j in range(n)]
        a = sum(d[j] for j in own) / len(own)
        b = min(
            sum(d[j] for j in range(n) if labs[j] == other) / sum(1 for j in range(n) if labs[j] == other)
            for other in set(labs) - {labs[i]}
        )
        total += (b - a) / max(a, b) if max(a, b) > 0 else 0.0
    return total / n


def _brute_roc(labels, probs):
    P, N = sum(labels), len(labels) - sum(labels)
    pts = [(0, 0)]
    for t in sorted(set(probs), reverse=True):
        tp = sum(1 for y, p in zip(labels, probs) if p >= t and y == 1)
        fp = sum(1 for y, p in zip(labels, probs) if p >= t and y != 1)
        pts.append((fp, tp))
    kept = [
        pts[i]
        for i in range(len(pts))
        if i in (0, len(pts) - 1)
        or (pts[i][0] - pts[i - 1][0], pts[i][1] - pts[i - 1][1]) != (pts[i + 1][0] - pts[i][0], pts[i + 1][1] - pts[i][1])
    ]
    return [(fp / N, tp / P) for fp, tp in kept]


def test_roc_curve_matches_brute_force(spark):
    rng = random.Random(3)
    labels = [rng.random() < 0.3 for _ in range(400)]
    probs = [round(rng.random() * (0.5 + 0.5 * y), 2) for y in labels]
    labels = [int(y) for y in labels]
    pts = ev.roc_curve(_scores(spark, labels, probs)).orderBy("idx").collect()
    assert [r["idx"] for r in pts] == list(range(len(pts)))
    want = _brute_roc(labels, probs)
    assert len(pts) == len(want)
    for r, (fpr, tpr) in zip(pts, want):
        assert r["fpr"] == pytest.approx(fpr) and r["tpr"] == pytest.approx(tpr)
