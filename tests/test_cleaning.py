"""Cleaning and customer features on hand-built dirty lines."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from churnlens.operators import cleaning, features
from churnlens.plans.customers import build_customer_segments, customer_base, features_at
from churnlens.operators.features import latest_snapshot
from tests.fixtures import DIRTY_LINES, raw_lines


@pytest.fixture(scope="module")
def dirty(spark):
    return raw_lines(spark, DIRTY_LINES)


def test_funnel_counts_each_stage(dirty):
    rows = [tuple(r) for r in cleaning.cleaning_funnel(dirty).orderBy("Step").collect()]
    assert [r[2] for r in rows] == [15, 11, 9, 8]
    assert [r[3] for r in rows] == [0, 4, 2, 1]
    assert rows[0][1] == "Raw rows"


def test_fence_is_exact_and_one_sided(dirty):
    fence = cleaning.compute_price_fence(dirty)
    assert (fence.p25, fence.p75, fence.upper) == (Decimal("2"), Decimal("4"), Decimal("10"))
    kept = {r["UnitPrice"] for r in cleaning.drop_price_outliers(dirty, fence).collect()}
    assert Decimal("10.00") in kept and Decimal("10.01") not in kept
    assert Decimal("0.00") in kept


def test_clean_lines_types_and_values(dirty):
    clean = cleaning.clean_transactions(dirty)
    assert [f.simpleString() for f in clean.schema.fields] == [
        "InvoiceNo:string", "StockCode:string", "Description:string", "Quantity:bigint",
        "InvoiceDate:timestamp_ntz", "UnitPrice:decimal(18,4)", "CustomerID:bigint",
        "Country:string", "LineTotal:decimal(18,2)",
    ]
    rows = clean.collect()
    assert len(rows) == 8
    unpadded = [r for r in rows if r["InvoiceNo"] == "1006"]
    assert {r["InvoiceDate"] for r in unpadded} == {datetime(2011, 9, 10, 8, 5)}
    assert sum(r["LineTotal"] for r in rows if r["CustomerID"] == 1) == Decimal("12.00")


def test_snapshot_ignores_later_cancellations(dirty):
    snap = features.snapshot_date(cleaning.clean_transactions(dirty)).first()["Snapshot"]
    assert snap == datetime(2011, 12, 10, 12, 0)


def test_customer_table_from_dirty_lines(spark, dirty):
    base, _ = customer_base(dirty)
    snapshot = latest_snapshot(base)
    got = {r["CustomerID"]: r for r in features_at(base, snapshot).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    expect = {
        1: (2, Decimal("12.00"), "Ireland", 1, 333, 6.0, 0.4, 0),
        2: (1, Decimal("9.00"), "Spain", 90, 0, 9.0, 0.0, 0),
        3: (1, Decimal("10.00"), "Spain", 91, 0, 10.0, 0.0, 1),
        4: (1, Decimal("3.00"), "Germany", 192, 0, 3.0, 0.0, 1),
    }
    for cid, values in expect.items():
        r = got[cid]
        assert (
            r["Frequency"], r["Monetary"], r["Country"], r["Recency"], r["Tenure"],
            r["AvgOrderValue"], r["CancellationRate"], r["Churned"],
        ) == values


def test_null_invoice_is_kept_and_not_counted(spark):
    rows = [
        (None, "A1", "MUG", 1, "01/10/2011 10:00", "2.00", "7", "Ireland"),
        ("2001", "A1", "MUG", 1, "01/11/2011 10:00", "2.00", "7", "Ireland"),
    ]
    clean = cleaning.clean_transactions(raw_lines(spark, rows))
    assert clean.count() == 2
    rollup = features.customer_rollup(clean).first()
    assert rollup["Frequency"] == 1


def test_null_price_or_quantity_and_tab_id_are_dropped(spark):
    rows = [
        ("3001", "A1", "MUG", 1, "01/10/2011 10:00", None, "8", "Ireland"),
        ("3002", "A1", "MUG", None, "01/10/2011 10:00", "2.00", "8", "Ireland"),
        ("3003", "A1", "MUG", 1, "01/10/2011 10:00", "2.00", "\t", "Ireland"),
        ("3004", "A1", "MUG", 1, "01/10/2011 10:00", "2.00", "8", "Ireland"),
    ]
    clean = cleaning.clean_transactions(raw_lines(spark, rows))
    assert [r["InvoiceNo"] for r in clean.collect()] == ["3004"]


def test_non_integer_customer_id_fails(spark):
    rows = [("4001", "A1", "MUG", 1, "01/10/2011 10:00", "2.00", "12346.0", "Ireland")]
    with pytest.raises(PySparkException):
        cleaning.clean_transactions(raw_lines(spark, rows)).collect()


def test_malformed_date_fails_only_on_a_kept_line(spark):
    dropped = [
        ("5001", "A1", "MUG", 1, "01/10/2011 10:00", "2.00", "9", "Ireland"),
        ("C5002", "A1", "MUG", -1, "2011-01-10 10:00", "2.00", "9", "Ireland"),
    ]
    assert cleaning.clean_transactions(raw_lines(spark, dropped)).count() == 1
    kept = [("5003", "A1", "MUG", 1, "2011-01-10 10:00", "2.00", "9", "Ireland")]
    with pytest.raises(PySparkException):
        cleaning.clean_transactions(raw_lines(spark, kept)).collect()


def test_lower_case_c_is_not_a_cancellation(dirty):
    flagged = {r["InvoiceNo"]: r["IsCancel"] for r in features.flag_cancellation(dirty).collect()}
    assert flagged["c1007"] is False and flagged["C1003"] is True


def test_customer_table_scores_and_segments(dirty):
    table = build_customer_segments(dirty).customers
    assert len(table.columns) == 15
    got = {r["CustomerID"]: (r["R_Score"], r["F_Score"], r["M_Score"], r["Segment"]) for r in table.collect()}
    assert got == {
        1: (5, 5, 5, "Champions"),
        2: (4, 1, 2, "New / Low Engagement"),
        3: (2, 2, 4, "Hibernating"),
        4: (1, 4, 1, "Regular"),
    }
