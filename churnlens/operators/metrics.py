"""Evaluation of churn scores against the churn label.

All metrics come from aggregations: four confusion counts in one pass, and
for the area under the ROC curve a histogram of scores with running totals
of non-churners, ordered without a single-task window. Only a handful of
integers reach the driver, where the ratios are rounded exactly.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.rounding import exact_half_even
from churnlens.operators.ordering import running_totals


def _ratio(a: int, b: int) -> Fraction:
    return Fraction(a, b) if b else Fraction(0)


def confusion_counts(scored: DataFrame, label: str, probability: str, prediction: str | None = None) -> dict:
    """TP, FP, TN and FN; the class is 1 when the probability is above 0.5."""
    predicted = (
        F.col(prediction) == 1 if prediction else F.coalesce(F.col(probability) > F.lit(0.5), F.lit(False))
    )
    actual = F.col(label) == 1
    row = scored.agg(
        F.count_if(predicted & actual).alias("tp"),
        F.count_if(predicted & ~actual).alias("fp"),
        F.count_if(~predicted & ~actual).alias("tn"),
        F.count_if(~predicted & actual).alias("fn"),
    ).first()
    return {k: row[k] for k in ("tp", "fp", "tn", "fn")}


def metric_values(counts: dict) -> dict[str, float | None]:
    tp, fp, tn, fn = counts["tp"], counts["fp"], counts["tn"], counts["fn"]
    n = tp + fp + tn + fn
    return {
        "Accuracy": exact_half_even(_ratio(tp + tn, n), 3),
        "Precision": exact_half_even(_ratio(tp, tp + fp), 3),
        "Recall": exact_half_even(_ratio(tp, tp + fn), 3),
        "F1": exact_half_even(_ratio(2 * tp, 2 * tp + fp + fn), 3),
    }


def classification_metrics(
    scored: DataFrame,
    label: str = "Churned",
    probability: str = "ChurnProbability",
    prediction: str | None = None,
) -> DataFrame:
    """One row: Accuracy, Precision, Recall and F1 (3 decimals; 0 on an empty denominator)."""
    values = metric_values(confusion_counts(scored, label, probability, prediction))
    spark = scored.sparkSession
    return spark.createDataFrame(
        [tuple(values.values())], "Accuracy double, Precision double, Recall double, F1 double"
    )


def auc_value(
    scored: DataFrame,
    label: str = "Churned",
    probability: str = "ChurnProbability",
) -> Fraction | None:
    """Exact ROC AUC: the share of (churner, non-churner) pairs ordered right, ties half.

    Computed as a rank sum over a histogram of distinct scores, so no pair is
    ever formed. None when either class is absent.
    """
    hist = (
        scored.where(F.col(probability).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(probability).alias("score"))
        .agg(
            F.count_if(F.col(label) == 1).alias("pos"),
            F.count_if(F.col(label) != 1).alias("neg"),
        )
    ).persist()
    try:
        size = hist.agg(F.count(F.lit(1)).alias("d"), F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
        if not size["d"] or not size["p"] or not size["n"]:
            return None
        cum = running_totals(hist, ["score"], {"neg_upto": F.col("neg")})
        # Twice the count of correctly ordered pairs: 2 * pos * (negatives below) + pos * (negatives equal).
        twice = cum.agg(
            F.sum(
                F.col("pos").cast("decimal(38,0)")
                * (F.lit(2) * (F.col("neg_upto") - F.col("neg")) + F.col("neg")).cast("decimal(38,0)")
            )
        ).first()[0]
        return Fraction(int(twice), 2 * size["p"] * size["n"])
    finally:
        hist.unpersist()


def roc_auc(scored: DataFrame, label: str = "Churned", probability: str = "ChurnProbability", **kw) -> DataFrame:
    """One row: RocAuc to 3 decimals, null when a class is absent."""
    value = exact_half_even(auc_value(scored, label, probability, **kw), 3)
    return scored.sparkSession.createDataFrame([(value,)], "RocAuc double")


def model_metrics(name: str, predictions: DataFrame, label: str = "Churned") -> tuple:
    """(Model, Accuracy, Precision, Recall, F1, RocAuc) for one model's test predictions."""
    values = metric_values(confusion_counts(predictions, label, "Probability", "Prediction"))
    auc = exact_half_even(auc_value(predictions, label, "Probability"), 3)
    return (name, values["Accuracy"], values["Precision"], values["Recall"], values["F1"], auc)


def metrics_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        rows,
        "Model string, Accuracy double, Precision double, Recall double, F1 double, RocAuc double",
    )


# ------------------------------------------------- reference SQL (DuckDB)
# Metrics of the published churn probability, for the tests.

CLASSIFICATION_METRICS_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE ChurnProbability > 0.5 AND Churned = 1) AS tp,
         count(*) FILTER (WHERE ChurnProbability > 0.5 AND Churned <> 1) AS fp,
         count(*) FILTER (WHERE NOT ChurnProbability > 0.5 AND Churned <> 1) AS tn,
         count(*) FILTER (WHERE NOT ChurnProbability > 0.5 AND Churned = 1) AS fn
  FROM customer_scores
)
SELECT CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE round_even((tp + tn) * 1000.0 / (tp + tn + fp + fn), 0) / 1000 END AS Accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE round_even(tp * 1000.0 / (tp + fp), 0) / 1000 END AS Precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE round_even(tp * 1000.0 / (tp + fn), 0) / 1000 END AS Recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE round_even(2 * tp * 1000.0 / (2 * tp + fp + fn), 0) / 1000 END AS F1
FROM c
"""

ROC_AUC_SQL = """
WITH h AS (
  SELECT ChurnProbability AS s, count(*) FILTER (WHERE Churned = 1) AS pos,
         count(*) FILTER (WHERE Churned <> 1) AS neg
  FROM customer_scores GROUP BY 1
), c AS (
  SELECT pos, neg, sum(neg) OVER (ORDER BY s) - neg AS below FROM h
), t AS (
  SELECT sum(pos * (2 * below + neg)) AS twice, sum(pos) AS p, sum(neg) AS n FROM c
)
SELECT CASE WHEN p > 0 AND n > 0 THEN round_even(twice * 1000.0 / (2 * p * n), 0) / 1000 END AS RocAuc FROM t
"""
