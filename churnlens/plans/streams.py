"""Streaming jobs over a source folder, run until the available input is consumed.

Each job keeps its state (checkpoint, ledger, outputs) in a folder of its
own under the shared folder, keyed by the input path, so running it again
resumes where it stopped and never mixes two inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.schema import INGESTED_LINES
from churnlens.session import job_dir
from churnlens.sources.tables import INVOICE_LINES, LANDING_CSV, table_path
from churnlens.streaming import alerts, invoices, landing
from churnlens.streaming.invoices import CandidateLedger, read_if_present


# Part of every state folder's name: a change to what the jobs keep in their
# state gets a new number, so a restart never resumes from an older layout.
STATE_LAYOUT = 5


def state_dir_for(spark: SparkSession, job: str, source: str) -> str:
    """The job's own state folder for one input path."""
    return job_dir(spark, job, f"{STATE_LAYOUT}:{source}")


def _lines(spark: SparkSession, source_dir: str, files_per_batch: int | None) -> tuple[DataFrame, str]:
    path = table_path(source_dir, INVOICE_LINES)
    return invoices.read_lines_stream(spark, path, files_per_batch), path


def _output(spark: SparkSession, path: str, empty_schema) -> DataFrame:
    found = read_if_present(spark, path)
    return found if found is not None else spark.createDataFrame([], empty_schema)


def stream_clean_lines(
    spark: SparkSession, source_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    stream, path = _lines(spark, source_dir, files_per_batch)
    state = state_dir or state_dir_for(spark, "stream_clean_lines", path)
    invoices.stream_clean_lines(stream, state)
    return CandidateLedger(state).clean_lines(spark)


def stream_customer_rollup(
    spark: SparkSession, source_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    stream, path = _lines(spark, source_dir, files_per_batch)
    state = state_dir or state_dir_for(spark, "stream_customer_rollup", path)
    invoices.stream_customer_rollup(stream, state)
    return _output(
        spark,
        f"{state}/rollup",
        "CustomerID bigint, LastPurchase timestamp_ntz, FirstPurchase timestamp_ntz, "
        "Frequency bigint, Monetary decimal(28,2), Country string",
    )


def stream_cancellation_rate(
    spark: SparkSession, source_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    stream, path = _lines(spark, source_dir, files_per_batch)
    state = state_dir or state_dir_for(spark, "stream_cancellation_rate", path)
    invoices.stream_cancellation_rate(stream, state)
    return _output(spark, f"{state}/cancellation_rate", "CustomerID bigint, CancellationRate double")


def stream_cleaning_funnel(
    spark: SparkSession, source_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    stream, path = _lines(spark, source_dir, files_per_batch)
    state = state_dir or state_dir_for(spark, "stream_cleaning_funnel", path)
    invoices.stream_cleaning_funnel(stream, state)
    return _output(spark, f"{state}/cleaning_funnel", "Step int, Stage string, Rows bigint, Removed bigint")


def stream_revenue_at_risk(
    spark: SparkSession, source_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    stream, path = _lines(spark, source_dir, files_per_batch)
    state = state_dir or state_dir_for(spark, "stream_revenue_at_risk", path)
    invoices.stream_revenue_at_risk(stream, state)
    return _output(
        spark,
        f"{state}/revenue_at_risk",
        "Customers bigint, PctOfCustomerBase double, RevenueAtStake double, "
        "AvgDaysSinceLastPurchase double, AvgHistoricalOrders double",
    )


def stream_ingest_landing_csv(
    spark: SparkSession, source_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    path = table_path(source_dir, LANDING_CSV)
    state = state_dir or state_dir_for(spark, "stream_ingest_landing_csv", path)
    landing.stream_ingest(landing.read_landing_stream(spark, path, files_per_batch), state)
    found = read_if_present(spark, f"{state}/lines")
    if found is None:
        return spark.createDataFrame([], INGESTED_LINES)
    return found.drop(invoices.BATCH)


def quiet_account_alerts(
    spark: SparkSession, source_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Alerts for regular buyers who fell silent for far longer than usual."""
    stream, path = _lines(spark, source_dir, files_per_batch)
    state = state_dir or state_dir_for(spark, "quiet_account_alerts", path)
    alerts.stream_quiet_accounts(stream, state)
    return alerts.current_alerts(spark, state)
