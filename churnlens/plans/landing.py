"""Batch ingest of landed CSV export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.plans.customers import customer_segments
from churnlens.schema import RAW_LINES
from churnlens.session import job_dir
from churnlens.sources.landing import ingest
from churnlens.sources.tables import conform, read_invoice_lines, read_landing_csv


def write_ingested(landed: DataFrame, output_dir: str) -> DataFrame:
    """Parse the landed lines, write typed lines and quarantine; return the typed lines."""
    result = ingest(landed)
    result.lines.write.mode("overwrite").parquet(f"{output_dir}/lines")
    result.quarantine.write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    return landed.sparkSession.read.parquet(f"{output_dir}/lines")


def ingest_landing_csv(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed raw invoice lines parsed from the landed files of the source folder."""
    out = output_dir or job_dir(spark, "ingest_landing_csv", source_dir)
    return write_ingested(read_landing_csv(spark, source_dir), out)


def refresh_customers(lines: DataFrame, landed: DataFrame, output_dir: str) -> DataFrame:
    """Write the lines joined by the landed records, the rejected records and the customer table over both.

    Every table is replaced as a whole, so a rerun adds no file twice.
    """
    spark = lines.sparkSession
    result = ingest(landed, spanning=True, complete=True)
    result.quarantine.write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    arrived = conform(result.lines.withColumn("ReceivedAt", F.lit(None).cast("timestamp_ntz")), RAW_LINES)
    lines.unionByName(arrived).write.mode("overwrite").parquet(f"{output_dir}/lines")
    customer_segments(spark.read.parquet(f"{output_dir}/lines")).write.mode("overwrite").parquet(f"{output_dir}/customers")
    return spark.read.parquet(f"{output_dir}/customers")


def refresh_customers_from_exports(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The customer table over the history of lines and the newly landed export files."""
    out = output_dir or job_dir(spark, "refresh_customers_from_exports", source_dir)
    return refresh_customers(read_invoice_lines(spark, source_dir), read_landing_csv(spark, source_dir), out)
