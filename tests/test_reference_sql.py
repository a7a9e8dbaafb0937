"""Every query with a plain-SQL statement of its result matches DuckDB on the test tables.

The SQL lives beside each operator in the library; here each Spark job runs
over the same Parquet tables and the two results are compared as multisets
of rows (order is checked separately where it matters).
"""

from __future__ import annotations

import pytest

from churnlens.operators import cleaning, features, metrics, reports, scoring
from churnlens.plans import customers as customer_plans
from churnlens.plans import from_lines, lines, modeling, published, publishing, streams
from churnlens.plans.customers import build_customer_segments
from churnlens.plans import landing as landing_jobs
from churnlens.sources import landing
from churnlens.sources.tables import read_invoice_lines
from tests.helpers import duckdb_rows, rows_of

SEGMENTS = customer_plans.CUSTOMER_SEGMENTS_SQL

CASES = {
    "drop_cancelled_invoices": (lines.drop_cancelled_invoices, cleaning.DROP_CANCELLED_INVOICES_SQL),
    "drop_nonpositive_quantity": (lines.drop_nonpositive_quantity, cleaning.DROP_NONPOSITIVE_QUANTITY_SQL),
    "drop_missing_customer": (lines.drop_missing_customer, cleaning.DROP_MISSING_CUSTOMER_SQL),
    "price_fence": (lines.price_fence, cleaning.PRICE_FENCE_SQL),
    "drop_price_outliers": (lines.drop_price_outliers, cleaning.DROP_PRICE_OUTLIERS_SQL),
    "parse_invoice_date": (lines.parse_invoice_date, cleaning.PARSE_INVOICE_DATE_SQL),
    "line_total": (lines.line_total, cleaning.LINE_TOTAL_SQL),
    "cast_customer_id": (lines.cast_customer_id, cleaning.CAST_CUSTOMER_ID_SQL),
    "cleaning_funnel": (lines.cleaning_funnel, cleaning.CLEANING_FUNNEL_SQL),
    "dataset_profile": (lines.dataset_profile, cleaning.DATASET_PROFILE_SQL),
    "sort_transactions": (lines.sort_transactions, cleaning.SORT_TRANSACTIONS_SQL),
    "country_spelling_audit": (lines.country_spelling_audit, cleaning.COUNTRY_SPELLING_AUDIT_SQL),
    "snapshot_date": (lines.snapshot_date, features.SNAPSHOT_DATE_SQL),
    "flag_cancellation": (lines.flag_cancellation, features.FLAG_CANCELLATION_SQL),
    "customer_rollup": (from_lines.customer_rollup, features.CUSTOMER_ROLLUP_SQL),
    "cancellation_rate": (from_lines.cancellation_rate, features.CANCELLATION_RATE_SQL),
    "attach_cancellation_rate": (from_lines.attach_cancellation_rate, features.ATTACH_CANCELLATION_RATE_SQL),
    "customer_recency": (from_lines.customer_recency, features.CUSTOMER_RECENCY_SQL),
    "customer_tenure": (from_lines.customer_tenure, features.CUSTOMER_TENURE_SQL),
    "avg_order_value": (from_lines.avg_order_value, features.AVG_ORDER_VALUE_SQL),
    "churn_label": (from_lines.churn_label, features.CHURN_LABEL_SQL),
    "customer_segments": (from_lines.customer_segments, SEGMENTS),
    "assign_segment": (from_lines.assign_segment, customer_plans.ASSIGN_SEGMENT_SQL),
    "win_back_list_from_lines": (from_lines.win_back_list_from_lines, customer_plans.WIN_BACK_LIST_FROM_LINES_SQL),
    "churn_by_country_from_lines": (from_lines.churn_by_country_from_lines, reports.churn_by_country_sql(SEGMENTS)),
    "revenue_at_risk_from_lines": (from_lines.revenue_at_risk_from_lines, reports.revenue_at_risk_sql(SEGMENTS)),
    "recency_funnel_from_lines": (from_lines.recency_funnel_from_lines, reports.recency_funnel_sql(SEGMENTS)),
    "rfm_matrix_from_lines": (from_lines.rfm_matrix_from_lines, reports.rfm_matrix_sql(SEGMENTS)),
    "churn_by_country": (published.churn_by_country, reports.CHURN_BY_COUNTRY_SQL),
    "segment_summary": (published.segment_summary, reports.SEGMENT_SUMMARY_SQL),
    "revenue_at_risk": (published.revenue_at_risk, reports.REVENUE_AT_RISK_SQL),
    "recency_funnel": (published.recency_funnel, reports.RECENCY_FUNNEL_SQL),
    "rfm_matrix": (published.rfm_matrix, reports.RFM_MATRIX_SQL),
    "retention_by_customer_age": (published.retention_by_customer_age, reports.RETENTION_BY_CUSTOMER_AGE_SQL),
    "cohort_retention": (published.cohort_retention, reports.COHORT_RETENTION_SQL),
    "share_of_total": (published.share_of_total, reports.SHARE_OF_TOTAL_SQL),
    "overall_churn_rate": (published.overall_churn_rate, reports.OVERALL_CHURN_RATE_SQL),
    "segment_members": (published.segment_members, reports.SEGMENT_MEMBERS_SQL),
    "recency_bucket": (published.recency_bucket, reports.RECENCY_BUCKET_SQL),
    "frequency_rank": (published.frequency_rank, scoring.FREQUENCY_RANK_SQL),
    "recency_score": (published.recency_score, scoring.RECENCY_SCORE_SQL),
    "frequency_score": (published.frequency_score, scoring.FREQUENCY_SCORE_SQL),
    "monetary_score": (published.monetary_score, scoring.MONETARY_SCORE_SQL),
    "classification_metrics": (modeling.classification_metrics, metrics.CLASSIFICATION_METRICS_SQL),
    "roc_auc": (modeling.roc_auc, metrics.ROC_AUC_SQL),
}


# The odd tables (nulls, repeated rows and keys) exercise the queries whose
# results those rows can change.
ODD_CASES = [
    "country_spelling_audit",
    "price_fence",
    "cleaning_funnel",
    "customer_rollup",
    "cancellation_rate",
    "avg_order_value",
    "customer_segments",
    "churn_by_country",
    "cohort_retention",
    "retention_by_customer_age",
    "segment_summary",
    "recency_score",
    "monetary_score",
    "classification_metrics",
    "roc_auc",
]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name):
    job, sql = CASES[name]
    source = f"{data_root}/sf0.01"
    assert rows_of(job(spark, source)) == duckdb_rows(source, sql)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    job, sql = CASES[name]
    source = f"{data_root}/odd"
    assert rows_of(job(spark, source)) == duckdb_rows(source, sql)


# Jobs that write, or keep state, take a folder of their own as third argument.
WRITING_CASES = {
    "ingest_landing_csv": (landing_jobs.ingest_landing_csv, landing.INGEST_LANDING_CSV_SQL),
    "clean_transactions": (publishing.clean_transactions, cleaning.CLEAN_TRANSACTIONS_SQL),
    "export_clean_csv": (publishing.export_clean_csv, publishing.EXPORT_CLEAN_CSV_SQL),
    "export_customer_csv": (publishing.export_customer_csv, publishing.EXPORT_CUSTOMER_CSV_SQL),
    "stream_ingest_landing_csv": (streams.stream_ingest_landing_csv, landing.INGEST_LANDING_CSV_SQL),
    "stream_clean_lines": (streams.stream_clean_lines, cleaning.CLEAN_TRANSACTIONS_SQL),
    "stream_customer_rollup": (streams.stream_customer_rollup, features.CUSTOMER_ROLLUP_SQL),
    "stream_cancellation_rate": (streams.stream_cancellation_rate, features.CANCELLATION_RATE_SQL),
    "stream_cleaning_funnel": (streams.stream_cleaning_funnel, cleaning.CLEANING_FUNNEL_SQL),
    "stream_revenue_at_risk": (streams.stream_revenue_at_risk, reports.revenue_at_risk_sql(SEGMENTS)),
}


@pytest.mark.parametrize("name", sorted(WRITING_CASES))
def test_writing_jobs_match_reference_sql(spark, data_root, out_dir, name):
    job, sql = WRITING_CASES[name]
    source = f"{data_root}/sf0.01"
    assert rows_of(job(spark, source, out_dir)) == duckdb_rows(source, sql)


def test_ingest_matches_reference_sql_on_odd_rows(spark, data_root, out_dir):
    source = f"{data_root}/odd"
    got = landing_jobs.ingest_landing_csv(spark, source, out_dir)
    assert rows_of(got) == duckdb_rows(source, landing.INGEST_LANDING_CSV_SQL)


def test_segment_summary_from_lines_matches_on_model_free_columns(spark, data_root, out_dir):
    source = f"{data_root}/sf0.01"
    got = modeling.segment_summary_from_lines(spark, source, out_dir)
    probabilities = [r["AvgChurnProbability"] for r in got.collect()]
    assert all(p is not None and 0.0 <= p <= 1.0 and round(p, 3) == p for p in probabilities)
    fixed = got.drop("AvgChurnProbability")
    unscored = f"SELECT *, 0.0 AS ChurnProbability FROM ({SEGMENTS})"
    sql = f"SELECT * EXCLUDE (AvgChurnProbability) FROM ({reports.segment_summary_sql(unscored)})"
    assert rows_of(fixed) == duckdb_rows(source, sql)


def test_customer_segments_through_many_rank_ranges(spark, data_root, partitions):
    partitions(23)
    source = f"{data_root}/sf0.01"
    built = build_customer_segments(read_invoice_lines(spark, source)).customers
    assert rows_of(built) == duckdb_rows(source, SEGMENTS)
