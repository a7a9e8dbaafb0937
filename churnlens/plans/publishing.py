"""Jobs that write: the clean table, the customer table, catalog tables, reports and CSV exports.

Every write replaces its target (``mode("overwrite")``), so a run that stops
part way and is started again ends with the same tables and never appends to
an earlier run's output. Results are read back from what was written, which
also cuts the lineage of later stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import cleaning, reports
from churnlens.operators.features import cancellation_rate
from churnlens.plans.customers import segments_from_clean
from churnlens.plans.modeling import score_segments
from churnlens.schema import CLEAN_LINES, CUSTOMERS
from churnlens.session import job_dir, materialize
from churnlens.sources.csv_io import CUSTOMER_TIME_FORMAT, read_csv, write_csv
from churnlens.sources.tables import read_customer_scores, read_invoice_lines

TRANSACTIONS_TABLE = "transactions"
CUSTOMERS_TABLE = "customer_rfm"


def clean_with_funnel(lines: DataFrame, output_dir: str) -> DataFrame:
    """The clean lines, not yet computed; writes the cleaning funnel, whose counts also set the price fence."""
    counts = materialize(cleaning.stage_counts(lines))
    fence = cleaning.fence_of_counts(counts)
    cleaning.funnel_of_counts(counts, fence).write.mode("overwrite").parquet(f"{output_dir}/cleaning_funnel")
    return cleaning.clean_transactions(lines, fence)


def clean_transactions(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean lines of the source folder, written (with the funnel) under ``output_dir``."""
    out = output_dir or job_dir(spark, "clean_transactions", source_dir)
    clean_with_funnel(read_invoice_lines(spark, source_dir), out).write.mode("overwrite").parquet(f"{out}/transactions")
    return spark.read.parquet(f"{out}/transactions")


def replace_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Replace catalog table ``name`` (data at ``path``) with ``df``; return it as written."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def publish(lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Replace the catalog tables ``transactions`` and ``customer_rfm``; return both as written.

    The clean lines are written once, as the published table, and the
    customer table is built from there.
    """
    clean = replace_table(
        clean_with_funnel(lines, f"{output_dir}/stage"), TRANSACTIONS_TABLE, f"{output_dir}/warehouse/{TRANSACTIONS_TABLE}"
    )
    customers = score_segments(segments_from_clean(clean, cancellation_rate(lines)), f"{output_dir}/stage")
    return clean, replace_table(customers, CUSTOMERS_TABLE, f"{output_dir}/warehouse/{CUSTOMERS_TABLE}")


def publish_tables(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build clean lines and the scored customer table from raw lines, publish both and report their sizes."""
    out = output_dir or job_dir(spark, "publish_tables", source_dir)
    clean, customers = publish(read_invoice_lines(spark, source_dir), out)
    rows = [(TRANSACTIONS_TABLE, clean.count()), (CUSTOMERS_TABLE, customers.count())]
    return spark.createDataFrame(rows, "Table string, Rows bigint")


def write_reports(customers: DataFrame, output_dir: str) -> DataFrame:
    """Write the five reports as catalog tables of those names; report their sizes."""
    spark = customers.sparkSession
    rows = []
    for name, report in reports.REPORTS.items():
        rows.append((name, replace_table(report(customers), name, f"{output_dir}/{name}").count()))
    return spark.createDataFrame(rows, "Report string, Rows bigint")


LOADED_CUSTOMERS_TABLE = "customer_scores"


def load_and_report(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Register a published customer table and write the five reports over it.

    It is registered as the catalog table ``customer_scores``; the table
    ``customer_rfm`` that the nightly job publishes is left alone.
    """
    out = output_dir or job_dir(spark, "load_and_report", source_dir)
    customers = replace_table(read_customer_scores(spark, source_dir), LOADED_CUSTOMERS_TABLE, f"{out}/{LOADED_CUSTOMERS_TABLE}")
    return write_reports(customers, f"{out}/reports")


def nightly_retention_run(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole job: clean, build and score customers, publish, report; return the headline.

    Every stage replaces its output, so a rerun after a stop ends in the same
    state. The headline row is read back from the written report.
    """
    out = output_dir or job_dir(spark, "nightly_retention_run", source_dir)
    _, customers = publish(read_invoice_lines(spark, source_dir), out)
    write_reports(customers, f"{out}/reports")
    return spark.table("revenue_at_risk")


def export_clean_csv(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the clean lines as CSV in time order and read the folder back."""
    out = output_dir or job_dir(spark, "export_clean_csv", source_dir)
    clean = cleaning.sort_transactions(cleaning.clean_transactions(read_invoice_lines(spark, source_dir)))
    write_csv(clean, f"{out}/transactions_csv")
    return read_csv(spark, f"{out}/transactions_csv", CLEAN_LINES)


def export_customer_csv(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the published customer table as CSV and read it back with its schema."""
    out = output_dir or job_dir(spark, "export_customer_csv", source_dir)
    customers = read_customer_scores(spark, source_dir)
    write_csv(customers, f"{out}/customers_csv", CUSTOMER_TIME_FORMAT)
    return read_csv(spark, f"{out}/customers_csv", CUSTOMERS, CUSTOMER_TIME_FORMAT)


# ------------------------------------------------- reference SQL (DuckDB)
# What the exports read back: the published customer table as it is, and the
# clean lines (over a view named customer_scores / invoice_lines), for the tests.

EXPORT_CUSTOMER_CSV_SQL = "SELECT * FROM customer_scores"
EXPORT_CLEAN_CSV_SQL = cleaning.CLEAN_TRANSACTIONS_SQL
