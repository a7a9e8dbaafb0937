"""Model jobs: split, fit, predict, score and compare the churn models.

Each job that fits a model also writes the split it used (CustomerID,
Churned, IsTest) as a Parquet table under its output folder, so the held-out
customers can be audited; :func:`compare_models` writes both models' test
predictions too. Output folders default to the shared folder named by the
session (see :mod:`churnlens.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import metrics, models, reports
from churnlens.plans.customers import build_customer_segments
from churnlens.schema import CUSTOMER_COLUMNS, FEATURES
from churnlens.session import job_dir, materialize
from churnlens.sources.tables import read_customer_scores, read_invoice_lines


def prepare(customers: DataFrame, output_dir: str) -> DataFrame:
    """The customers with IsTest, written once for all the passes of a fit; the split is written for audit."""
    held = materialize(models.with_split(customers))
    held.select("CustomerID", "Churned", "IsTest").write.mode("overwrite").parquet(f"{output_dir}/split")
    return held


def train_tree(held: DataFrame) -> models.TreeFit:
    return models.fit_tree(held.where(~F.col("IsTest")))


def train_logistic(held: DataFrame) -> tuple[models.LogisticFit, DataFrame]:
    """The fitted model and the standardised customers."""
    scaled, _ = models.standardize_features(held)
    return models.fit_logistic(scaled.where(~F.col("IsTest"))), scaled


def _published(spark: SparkSession, source_dir: str, job: str, output_dir: str | None) -> DataFrame:
    out = output_dir or job_dir(spark, job, source_dir)
    return prepare(models.require_features(read_customer_scores(spark, source_dir)), out)


# ------------------------------------------------------------ jobs


def feature_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each published customer's five model features as an array, and the churn label."""
    return models.feature_matrix(read_customer_scores(spark, source_dir))


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """An exact-size, class-preserving hold-out of a quarter of the published customers."""
    return models.stratified_split(read_customer_scores(spark, source_dir))


def standardize_features(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The five features z-scored with the training rows' mean and population deviation."""
    held = _published(spark, source_dir, "standardize_features", output_dir)
    scaled, _ = models.standardize_features(held)
    return scaled.select("CustomerID", "IsTest", *FEATURES)


def fit_logistic(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Intercept and coefficients of the L2-penalised logistic churn model."""
    held = _published(spark, source_dir, "fit_logistic", output_dir)
    fit, _ = train_logistic(held)
    return fit.to_frame(spark)


def predict_logistic(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Churn probability and class from the logistic model for each held-out customer."""
    held = _published(spark, source_dir, "predict_logistic", output_dir)
    fit, scaled = train_logistic(held)
    return models.predict_logistic(fit, scaled.where(F.col("IsTest")))


def fit_tree(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The depth-5 churn tree's leaves: rule, training rows, churners and churn share."""
    held = _published(spark, source_dir, "fit_tree", output_dir)
    return train_tree(held).leaf_frame(spark)


def predict_tree(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Churn probability and class from the tree for each held-out customer."""
    held = _published(spark, source_dir, "predict_tree", output_dir)
    return models.predict_tree(train_tree(held), held.where(F.col("IsTest")))


def score_customers(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The tree's churn probability for every published customer, training rows included."""
    held = _published(spark, source_dir, "score_customers", output_dir)
    return models.score_customers(train_tree(held), held)


def feature_importances(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each feature's share of the tree's impurity reduction, largest first."""
    held = _published(spark, source_dir, "feature_importances", output_dir)
    return models.feature_importances(train_tree(held), spark)


def classification_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the published churn probability."""
    return metrics.classification_metrics(read_customer_scores(spark, source_dir))


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the published churn probability."""
    return metrics.roc_auc(read_customer_scores(spark, source_dir))


def compare_models(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Both models on one split; writes the split and both models' test predictions."""
    out = output_dir or job_dir(spark, "compare_models", source_dir)
    held = prepare(models.require_features(read_customer_scores(spark, source_dir)), out)
    fit, scaled = train_logistic(held)
    logistic = models.predict_logistic(fit, scaled.where(F.col("IsTest")))
    tree = models.predict_tree(train_tree(held), held.where(F.col("IsTest")))
    logistic.write.mode("overwrite").parquet(f"{out}/predictions_logistic")
    tree.write.mode("overwrite").parquet(f"{out}/predictions_tree")
    logistic = spark.read.parquet(f"{out}/predictions_logistic")
    tree = spark.read.parquet(f"{out}/predictions_tree")
    rows = [
        metrics.model_metrics("Logistic Regression", logistic),
        metrics.model_metrics("Decision Tree", tree),
    ]
    return metrics.metrics_frame(spark, rows)


# ------------------------------------------------- customer table


def score_segments(customers: DataFrame, output_dir: str) -> DataFrame:
    """Add ChurnProbability from a tree fitted on a stratified 75% of the customers.

    Customers with a null feature are left out of training and get a null
    probability; every other customer, training rows included, gets its
    leaf's churn share.
    """
    held = prepare(customers, output_dir)
    return models.with_churn_probability(train_tree(held), held).select(*CUSTOMER_COLUMNS)


def customer_churn_table(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The sixteen-column scored customer table built from raw lines, written and read back."""
    out = output_dir or job_dir(spark, "customer_churn_table", source_dir)
    segments = build_customer_segments(read_invoice_lines(spark, source_dir)).customers
    score_segments(segments, out).write.mode("overwrite").parquet(f"{out}/customers")
    return spark.read.parquet(f"{out}/customers")


def segment_summary_from_lines(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The segment summary of the scored customer table built from raw lines."""
    out = output_dir or job_dir(spark, "segment_summary_from_lines", source_dir)
    return reports.segment_summary(customer_churn_table(spark, source_dir, out))
