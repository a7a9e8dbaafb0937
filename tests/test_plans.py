"""Physical plans: filters reach the scan, columns are pruned, nothing runs per row in Python."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from churnlens.operators import cleaning, features
from churnlens.operators.ordering import global_rank
from churnlens.sources.tables import read_customer_scores, read_invoice_lines


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_clean_lines_push_the_fence_into_the_scan(spark, data_root):
    lines = read_invoice_lines(spark, f"{data_root}/sf0.001")
    plan = plan_text(cleaning.clean_transactions(lines))
    assert "PushedFilters" in plan and "LessThanOrEqual(UnitPrice" in plan
    # Cleaning is a filter and a projection over the scan: no shuffle at all.
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cancellation_rate_reads_only_two_columns(spark, data_root):
    lines = read_invoice_lines(spark, f"{data_root}/sf0.001")
    plan = plan_text(features.cancellation_rate(lines))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "InvoiceNo" in schema and "CustomerID" in schema
    assert "Description" not in schema and "UnitPrice" not in schema


def test_rollup_reduces_lines_by_hash_before_any_sort(spark, data_root):
    lines = read_invoice_lines(spark, f"{data_root}/sf0.001")
    plan = plan_text(features.customer_rollup(cleaning.clean_transactions(lines)))
    assert "HashAggregate" in plan and "partial_" in plan
    assert "SinglePartition" not in plan
    # Lines are scanned once and shuffled once, keyed on the invoice grain;
    # every later exchange carries invoice-grain or customer-grain rows.
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == 1
    assert re.search(r"hashpartitioning\(CustomerID#\d+L?, InvoiceNo#\d+, InvoiceDate#\d+, Country#\d+", plan)


def test_global_rank_needs_no_single_task(spark, data_root):
    customers = read_customer_scores(spark, f"{data_root}/sf0.01").select("CustomerID", "Frequency")
    ranked = global_rank(customers, ["Frequency", "CustomerID"])
    plan = plan_text(ranked)
    assert "SinglePartition" not in plan
    assert ranked.agg(F.max("Rank")).first()[0] == customers.count()


def test_sorted_lines_come_out_in_time_order(spark, data_root):
    lines = read_invoice_lines(spark, f"{data_root}/sf0.01")
    times = [r["InvoiceDate"] for r in cleaning.sort_transactions(cleaning.clean_transactions(lines)).collect()]
    assert times == sorted(times) and len(times) == cleaning.clean_transactions(lines).count()
    plan = plan_text(cleaning.sort_transactions(cleaning.clean_transactions(lines)))
    assert "rangepartitioning(InvoiceDate" in plan and "xxhash64" in plan
