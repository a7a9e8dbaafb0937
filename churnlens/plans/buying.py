"""How customers buy: what goes together, when they return, and what cleaning hides of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import activity, baskets, cleaning, returns, rhythm
from churnlens.plans.lines import clean_lines
from churnlens.sources.tables import read_invoice_lines


def product_bundles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every set of products that at least 1% of all baskets hold, with its support and lift."""
    return baskets.product_bundles(clean_lines(spark, source_dir))


def next_purchase_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """The share of customers who have bought again within each number of days."""
    return activity.next_purchase_curve(clean_lines(spark, source_dir))


def monthly_customer_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """New, won back and lapsed customers of every month."""
    return activity.monthly_customer_flow(clean_lines(spark, source_dir))


def price_fence_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose sales the price fence drops, and whether those are their ordinary sales."""
    return cleaning.price_fence_review(read_invoice_lines(spark, source_dir))


def net_spend_after_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's spend less the value of the goods they sent back."""
    return returns.net_spend_after_returns(clean_lines(spark, source_dir), read_invoice_lines(spark, source_dir))


def customer_value_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases and spend to expect from each customer in the next 90 days."""
    return rhythm.customer_value_forecast(clean_lines(spark, source_dir))
