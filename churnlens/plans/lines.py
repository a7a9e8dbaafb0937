"""Line-level jobs over the raw invoice lines of a source folder.

Each function takes the session and the folder holding ``invoice_lines`` and
returns a DataFrame. The price fence is computed once per job and passed to
every operator that needs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import cleaning as ops
from churnlens.operators import features
from churnlens.sources.tables import read_invoice_lines


def drop_cancelled_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines without those of cancelled invoices (upper-case C prefix; null invoices kept)."""
    return ops.drop_cancelled_invoices(read_invoice_lines(spark, source_dir))


def drop_nonpositive_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines whose quantity is above zero."""
    return ops.drop_nonpositive_quantity(read_invoice_lines(spark, source_dir))


def drop_missing_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines that name a customer (an id with a non-space character)."""
    return ops.drop_missing_customer(read_invoice_lines(spark, source_dir))


def price_fence(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exact upper price fence P75 + 3 x IQR of the candidate prices, with its quartiles."""
    return ops.price_fence(read_invoice_lines(spark, source_dir))


def approx_price_fence(spark: SparkSession, source_dir: str) -> DataFrame:
    """The price fence from approximate quartiles (bounded rank error)."""
    return ops.approx_price_fence(read_invoice_lines(spark, source_dir))


def drop_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate lines whose price is known and at most the fence."""
    return ops.drop_price_outliers(read_invoice_lines(spark, source_dir))


def parse_invoice_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines with the month-first invoice text read as a zone-less timestamp."""
    return ops.parse_invoice_date(read_invoice_lines(spark, source_dir))


def line_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines with LineTotal, quantity times price rounded half to even to cents."""
    return ops.line_total(read_invoice_lines(spark, source_dir))


def cast_customer_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines that name a customer, with the id stripped and read as bigint."""
    return ops.cast_customer_id(read_invoice_lines(spark, source_dir))


def flag_cancellation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines with IsCancel, the cancellation flag by invoice prefix alone."""
    return features.flag_cancellation(read_invoice_lines(spark, source_dir))


def country_spelling_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every country spelling on the raw lines, grouped with its other spellings."""
    return ops.country_spelling_audit(read_invoice_lines(spark, source_dir))


def cleaning_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows at the start and after each cleaning stage, and rows each stage removed."""
    return ops.cleaning_funnel(read_invoice_lines(spark, source_dir))


def clean_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean lines of the source folder (not written)."""
    return ops.clean_transactions(read_invoice_lines(spark, source_dir))


def dataset_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct customers and time span of the clean lines."""
    return ops.dataset_profile(clean_lines(spark, source_dir))


def approx_dataset_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and time span of the clean lines with an estimated customer count."""
    return ops.approx_dataset_profile(clean_lines(spark, source_dir))


def snapshot_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest clean invoice time plus one day."""
    return features.snapshot_date(clean_lines(spark, source_dir))


def sort_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean lines in ascending invoice time."""
    return ops.sort_transactions(clean_lines(spark, source_dir))
