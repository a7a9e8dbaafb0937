"""Jobs over a published customer table (``customer_scores`` in a source folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import reports, scoring
from churnlens.sources.tables import read_customer_scores


def _customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_customer_scores(spark, source_dir)


def churn_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate and revenue for each country with at least 20 published customers."""
    return reports.churn_by_country(_customers(spark, source_dir))


def segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, share, recency, revenue and mean churn probability per published segment."""
    return reports.segment_summary(_customers(spark, source_dir))


def revenue_at_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """The At-Risk High Value headline over the published customer table."""
    return reports.revenue_at_risk(_customers(spark, source_dir))


def recency_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published customers per recency band, most recent first."""
    return reports.recency_funnel(_customers(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Acquisition cohorts by month of first purchase and how many remain active."""
    return reports.cohort_retention(_customers(spark, source_dir))


def retention_by_customer_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of published customers still active by days since first purchase."""
    return reports.retention_by_customer_age(_customers(spark, source_dir))


def rfm_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published customers and mean spend per recency and frequency score cell."""
    return reports.rfm_matrix(_customers(spark, source_dir))


def share_of_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published customers per country and their share of all customers."""
    return reports.share_of_total(_customers(spark, source_dir))


def overall_churn_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent of published customers labelled churned."""
    return reports.overall_churn_rate(_customers(spark, source_dir))


def segment_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published At-Risk High Value customers: the win-back list."""
    return reports.segment_members(_customers(spark, source_dir))


def recency_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each published customer's recency band."""
    return scoring.recency_bucket(_customers(spark, source_dir))


def frequency_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each published customer's global rank by invoice count, ties by id."""
    return scoring.frequency_rank(_customers(spark, source_dir))


def recency_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency scores 5 to 1 from exact quintiles of the published recency values."""
    customers = _customers(spark, source_dir).select("CustomerID", "Recency")
    return scoring.recency_score(customers)


def approx_recency_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency scores from approximate quintile edges."""
    customers = _customers(spark, source_dir).select("CustomerID", "Recency")
    return scoring.approx_recency_score(customers)


def frequency_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency scores 1 to 5 from quintiles of the invoice-count rank."""
    customers = _customers(spark, source_dir).select("CustomerID", "Frequency")
    return scoring.frequency_score(customers)


def monetary_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend scores 1 to 5 from quintiles of the spend rank."""
    customers = _customers(spark, source_dir).select("CustomerID", "Monetary")
    return scoring.monetary_score(customers)
