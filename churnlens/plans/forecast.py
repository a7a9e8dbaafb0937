"""A churn forecast: a tree trained on behaviour before a past cutoff and on what followed it.

The published churn score describes who has lapsed, from features of the same
period as the label. Here the features end at the cutoff and the label is what
happened in the 91 days after it, so the scores at the snapshot look ahead.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions import ntz_literal, parse_month_first
from churnlens.operators import metrics, models
from churnlens.operators.cleaning import compute_price_fence
from churnlens.operators.features import (
    CHURN_DAYS,
    customers_of_invoices,
    invoice_totals,
    with_avg_order_value,
    with_tenure,
)
from churnlens.schema import FEATURES
from churnlens.session import job_dir, materialize
from churnlens.sources.tables import read_invoice_lines

COLUMNS = ["AsOf", "CustomerID", *FEATURES, "Churned", "IsTest", "ChurnProbability"]


def customers_as_of(lines: DataFrame, days: int = CHURN_DAYS + 1) -> tuple[DataFrame, DataFrame]:
    """Customer features at the cutoff, ``days`` before the snapshot, and at the snapshot.

    Both come from one reduction of the lines to invoices. An invoice counts
    at every date from its own on; at the cutoff, Churned is 1 for a customer
    without a later clean line.
    """
    invoices = materialize(
        invoice_totals(lines, compute_price_fence(lines)).withColumn("InvoiceDate", parse_month_first("InvoiceDate"))
    )
    latest = invoices.where("clean_lines > 0").agg(F.max("InvoiceDate")).first()[0]
    snapshot = None if latest is None else latest + timedelta(days=1)
    cutoff = None if latest is None else snapshot - timedelta(days=days)
    dates = F.filter(F.array(ntz_literal(cutoff), ntz_literal(snapshot)), lambda date: F.col("InvoiceDate") <= date)
    customers = customers_of_invoices(invoices.withColumn("AsOf", F.explode(dates)), "AsOf")
    last = F.max("LastPurchase").over(Window.partitionBy("CustomerID"))
    featured = materialize(
        with_avg_order_value(with_tenure(customers)).withColumn("Churned", (last <= F.col("AsOf")).cast("int"))
    )
    return featured.where(F.col("AsOf") == ntz_literal(cutoff)), featured.where(F.col("AsOf") == ntz_literal(snapshot))


def forecast_churn(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each customer's chance to stay away for more than 90 days, at the cutoff and at the snapshot.

    The tree is trained on three quarters of the customers at the cutoff; how
    it does on the others is written to ``held_out_metrics`` under the output
    folder. A customer with a null feature gets no probability.
    """
    out = output_dir or job_dir(spark, "forecast_churn", source_dir)
    past, present = customers_as_of(read_invoice_lines(spark, source_dir))
    held = materialize(models.with_split(past))
    tree = models.fit_tree(held.where(~F.col("IsTest")))
    tested = models.predict_tree(tree, held.where(F.col("IsTest") & models.features_complete()))
    report = metrics.metrics_frame(spark, [metrics.model_metrics("Churn forecast", tested)])
    report.write.mode("overwrite").parquet(f"{out}/held_out_metrics")
    unknown = {"Churned": F.lit(None).cast("int"), "IsTest": F.lit(None).cast("boolean")}
    return models.with_churn_probability(tree, held.unionByName(present.withColumns(unknown))).select(*COLUMNS)
