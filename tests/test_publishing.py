"""Jobs that write: replacing tables, reports and the nightly run."""

from __future__ import annotations

import pytest

from churnlens.operators import reports
from churnlens.plans import from_lines, lines, modeling, publishing
from churnlens.schema import CUSTOMERS
from churnlens.sources.tables import read_customer_scores
from tests.helpers import duckdb_rows, rows_of


def test_publish_twice_leaves_one_copy(spark, data_root, out_dir):
    source = f"{data_root}/sf0.001"
    first = {r["Table"]: r["Rows"] for r in publishing.publish_tables(spark, source, out_dir).collect()}
    second = {r["Table"]: r["Rows"] for r in publishing.publish_tables(spark, source, out_dir).collect()}
    assert first == second
    assert first["transactions"] == spark.table("transactions").count()
    assert first["customer_rfm"] == spark.table("customer_rfm").count()
    assert len(spark.table("customer_rfm").columns) == 16


def test_nightly_headline_equals_report_from_lines(spark, data_root, out_dir):
    source = f"{data_root}/sf0.001"
    headline = rows_of(publishing.nightly_retention_run(spark, source, out_dir))
    assert headline == rows_of(from_lines.revenue_at_risk_from_lines(spark, source))
    rerun = publishing.nightly_retention_run(spark, source, out_dir)
    assert rows_of(rerun) == headline
    for name in ("churn_by_country", "segment_summary", "revenue_at_risk", "recency_funnel", "rfm_matrix"):
        assert spark.catalog.tableExists(name)


def test_nightly_run_stopped_part_way_is_completed_by_the_next(spark, data_root, out_dir, monkeypatch):
    source = f"{data_root}/sf0.001"
    headline = rows_of(publishing.nightly_retention_run(spark, source, f"{out_dir}/whole"))
    expected = {name: rows_of(spark.table(name)) for name in [*reports.REPORTS, "transactions", "customer_rfm"]}

    def stop(*_):
        raise RuntimeError("stopped")

    for step in ("score_segments", "write_reports"):
        with monkeypatch.context() as patch:
            patch.setattr(publishing, step, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                publishing.nightly_retention_run(spark, source, out_dir)
    assert rows_of(publishing.nightly_retention_run(spark, source, out_dir)) == headline
    assert {name: rows_of(spark.table(name)) for name in expected} == expected


def test_load_and_report_writes_the_reports_of_the_loaded_table(spark, data_root, out_dir):
    source = f"{data_root}/sf0.01"
    publishing.load_and_report(spark, source, out_dir)
    for name, sql in (
        ("churn_by_country", reports.CHURN_BY_COUNTRY_SQL), ("segment_summary", reports.SEGMENT_SUMMARY_SQL),
        ("revenue_at_risk", reports.REVENUE_AT_RISK_SQL), ("recency_funnel", reports.RECENCY_FUNNEL_SQL), ("rfm_matrix", reports.RFM_MATRIX_SQL),
    ):
        assert rows_of(spark.table(name)) == duckdb_rows(source, sql)


def test_load_and_report_counts_rows(spark, data_root, out_dir):
    source = f"{data_root}/sf0.01"
    got = {r["Report"]: r["Rows"] for r in publishing.load_and_report(spark, source, out_dir).collect()}
    assert got["revenue_at_risk"] == 1
    assert got["rfm_matrix"] == spark.table("rfm_matrix").count()
    assert set(got) == {"churn_by_country", "segment_summary", "revenue_at_risk", "recency_funnel", "rfm_matrix"}


def test_customer_export_round_trips(spark, data_root, out_dir):
    source = f"{data_root}/odd"
    back = publishing.export_customer_csv(spark, source, out_dir)
    assert rows_of(back) == rows_of(read_customer_scores(spark, source))


def test_clean_export_round_trips_in_time_order(spark, data_root, out_dir):
    source = f"{data_root}/odd"
    back = publishing.export_clean_csv(spark, source, out_dir)
    assert rows_of(back) == rows_of(lines.clean_lines(spark, source))


def test_churn_table_laws(spark, data_root, out_dir):
    table = modeling.customer_churn_table(spark, f"{data_root}/sf0.01", out_dir)
    assert table.schema.simpleString() == CUSTOMERS.simpleString()
    rows = table.collect()
    probs = {r["ChurnProbability"] for r in rows if r["ChurnProbability"] is not None}
    assert 1 <= len(probs) <= 32
    split = {r["CustomerID"]: r["IsTest"] for r in spark.read.parquet(f"{out_dir}/split").collect()}
    train = [r for r in rows if not split[r["CustomerID"]] and r["ChurnProbability"] is not None]
    for p in probs:
        group = [r for r in train if r["ChurnProbability"] == p]
        assert len(group) >= 20
        share = sum(r["Churned"] for r in group) / len(group)
        assert abs(share - p) <= 0.0005
