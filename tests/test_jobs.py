"""Jobs over source folders: where results go, and what bad input does."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlens.functions.parsing import parse_month_first
from churnlens.operators import reports
from churnlens.plans import modeling, publishing
from churnlens.schema import CUSTOMERS
from churnlens.sources.tables import read_customer_scores


def test_results_of_two_sources_stay_apart(spark, data_root):
    small = publishing.clean_transactions(spark, f"{data_root}/sf0.001")
    before = small.count()
    large = publishing.clean_transactions(spark, f"{data_root}/sf0.01")
    assert small.count() == before < large.count()


def test_bad_dates_fail_whatever_the_ansi_setting(spark):
    lines = spark.createDataFrame([("2011-12-09",)], "InvoiceDate string")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            with pytest.raises(Exception, match="2011-12-09"):
                lines.select(parse_month_first()).collect()
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")


def test_headline_of_an_empty_table(spark):
    row = reports.revenue_at_risk(spark.createDataFrame([], CUSTOMERS)).first()
    assert tuple(row) == (0, 0.0, None, None, None)


def test_model_jobs_reject_a_missing_feature(spark, data_root, out_dir):
    customers = read_customer_scores(spark, f"{data_root}/sf0.001")
    holed = customers.withColumn("AvgOrderValue", F.when(F.col("CustomerID") % 7 != 0, F.col("AvgOrderValue")))
    holed.write.parquet(f"{out_dir}/customer_scores.parquet")
    for job in (modeling.standardize_features, modeling.fit_tree, modeling.compare_models):
        with pytest.raises(Exception, match="null feature AvgOrderValue"):
            job(spark, out_dir).collect()


def test_model_comparison_follows_from_its_predictions(spark, data_root, out_dir):
    source = f"{data_root}/sf0.01"
    compared = {r["Model"]: r for r in modeling.compare_models(spark, source, out_dir).collect()}
    for model, folder in (("Logistic Regression", "predictions_logistic"), ("Decision Tree", "predictions_tree")):
        rows = spark.read.parquet(f"{out_dir}/{folder}").select("Churned", "Prediction").collect()
        right = sum(r["Churned"] == r["Prediction"] for r in rows)
        assert compared[model]["Accuracy"] == pytest.approx(right / len(rows), abs=0.0006)
