"""Customer-level jobs built from the raw invoice lines of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import features, reports
from churnlens.operators.cleaning import clean_transactions, compute_price_fence
from churnlens.plans.customers import build_customer_segments, customer_base
from churnlens.sources.tables import read_invoice_lines
from churnlens.session import materialize


def _rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = read_invoice_lines(spark, source_dir)
    return features.customer_rollup(clean_transactions(lines, compute_price_fence(lines)))


def customer_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer of the clean lines: dates, invoices, spend, first country."""
    return _rollup(spark, source_dir)


def cancellation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's share of raw lines on cancelled invoices."""
    return features.cancellation_rate(read_invoice_lines(spark, source_dir))


def attach_cancellation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer rollup with each customer's cancellation rate (0.0 when none)."""
    base, _ = customer_base(read_invoice_lines(spark, source_dir))
    return base


def customer_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole days from each customer's last clean purchase to the snapshot."""
    rollup = materialize(_rollup(spark, source_dir))
    return features.customer_recency(rollup, features.latest_snapshot(rollup))


def customer_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole days from each customer's first to last clean purchase."""
    return features.customer_tenure(_rollup(spark, source_dir))


def avg_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend per invoice for each customer, to cents."""
    return features.avg_order_value(_rollup(spark, source_dir))


def churn_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churned = 1 for customers away more than 90 days."""
    return features.churn_label(customer_recency(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen-column customer table built from raw lines."""
    return build_customer_segments(read_invoice_lines(spark, source_dir)).customers


def assign_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's quintile scores and segment name."""
    return customer_segments(spark, source_dir).select(
        "CustomerID", "R_Score", "F_Score", "M_Score", "Segment"
    )


def win_back_list_from_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The At-Risk High Value customers of the table built from raw lines."""
    return reports.segment_members(customer_segments(spark, source_dir))


def churn_by_country_from_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn and revenue by country for customers built from raw lines."""
    return reports.churn_by_country(customer_segments(spark, source_dir))


def revenue_at_risk_from_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The At-Risk High Value headline for customers built from raw lines."""
    return reports.revenue_at_risk(customer_segments(spark, source_dir))


def recency_funnel_from_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency-band histogram of customers built from raw lines."""
    return reports.recency_funnel(customer_segments(spark, source_dir))


def rfm_matrix_from_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency by frequency score cells of customers built from raw lines."""
    return reports.rfm_matrix(customer_segments(spark, source_dir))
