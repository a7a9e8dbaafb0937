"""Split, scaling, model fits and metrics against small known cases."""

from __future__ import annotations

import numpy as np
import pytest

from churnlens.operators import metrics
from churnlens.plans.modeling import compare_models
from churnlens.schema import FEATURES


def _customers(spark, rows):
    """Rows of (CustomerID, Churned, f1..f5) as a customer frame."""
    cols = "CustomerID bigint, Churned int, " + ", ".join(f"{n} double" for n in FEATURES)
    return spark.createDataFrame(rows, cols)


def _newton(x, y):
    """Minimise summed log-loss + |w|^2 / 2 with an unpenalised intercept."""
    a = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(a.shape[1])
    penalty = np.eye(a.shape[1])
    penalty[0, 0] = 0.0
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-a @ beta))
        grad = a.T @ (p - y) + penalty @ beta
        hess = a.T @ (a * (p * (1 - p))[:, None]) + penalty
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_metrics_known_case(spark):
    rows = [(i, int(i < 40), 0.4) for i in range(100)] + [(100 + i, 1, 1.0) for i in range(20)]
    scored = spark.createDataFrame(rows, "CustomerID bigint, Churned int, ChurnProbability double")
    assert tuple(metrics.classification_metrics(scored).first()) == (0.667, 1.0, 0.333, 0.5)
    assert metrics.roc_auc(scored).first()["RocAuc"] == 0.667


def test_auc_is_null_with_one_class(spark):
    scored = spark.createDataFrame([(1, 1, 0.3), (2, 1, 0.6)], "CustomerID bigint, Churned int, ChurnProbability double")
    assert metrics.roc_auc(scored).first()["RocAuc"] is None


def _plain_metrics(predictions):
    """Accuracy, precision, recall, F1 and ROC AUC from (label, probability) pairs, by counting."""
    hit = sum(p > 0.5 and y for y, p in predictions)
    flagged, churned = sum(p > 0.5 for _, p in predictions), sum(y for y, _ in predictions)
    right = sum((p > 0.5) == bool(y) for y, p in predictions)
    gone, stay = ([p for y, p in predictions if y == label] for label in (1, 0))
    pairs = sum((a > b) + (a == b) / 2 for a in gone for b in stay)
    return right / len(predictions), hit / flagged, hit / churned, 2 * hit / (flagged + churned), pairs / len(gone) / len(stay)


def test_compared_metrics_follow_from_the_written_predictions(spark, data_root, out_dir):
    found = {r[0]: tuple(r)[1:] for r in compare_models(spark, f"{data_root}/sf0.01", out_dir).collect()}
    assert len(found) == 2
    for model, table in (("Logistic Regression", "logistic"), ("Decision Tree", "tree")):
        rows = spark.read.parquet(f"{out_dir}/predictions_{table}")
        held = spark.read.parquet(f"{out_dir}/split").where("IsTest")
        assert rows.count() == held.count() == rows.join(held, ["CustomerID", "Churned"]).count()
        predictions = [(r["Churned"], r["Probability"]) for r in rows.collect()]
        assert found[model] == pytest.approx(_plain_metrics(predictions), abs=0.0005001)
