"""Jobs that compare the published customers with what followed, against reference SQL."""

from __future__ import annotations

import pytest

from churnlens.plans import followup
from churnlens.plans.customers import CUSTOMER_SEGMENTS_SQL
from churnlens.plans.landing import refresh_customers
from churnlens.sources.landing import REASON_CUSTOMER, REASON_NO_DATE, REASON_OPEN_QUOTE
from churnlens.sources.tables import read_invoice_lines
from tests.helpers import duckdb_rows, rows_of


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_followup_jobs_match_sql(spark, data_root, scale):
    source = f"{data_root}/{scale}"
    assert rows_of(followup.published_score_backtest(spark, source)) == duckdb_rows(source, followup.PUBLISHED_SCORE_BACKTEST_SQL)
    assert rows_of(followup.segment_migration(spark, source)) == duckdb_rows(source, followup.SEGMENT_MIGRATION_SQL)
    offers = followup.win_back_offers(spark, source)
    assert rows_of(offers.drop("Description")) == duckdb_rows(source, followup.WIN_BACK_OFFERS_SQL)


def test_refresh_takes_in_valid_records_once(spark, data_root, out_dir):
    # A made-up export: a record over two text lines, ids as decimals, a missing date, a bad id, an open quote.
    source = f"{data_root}/sf0.001"
    text = [
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country",
        '9900001,A1,"BIG', 'TRAY",2,01/10/2024 10:00,1.50,99000001.0,Spain',
        "9900002,A1,MUG,1,,1.50,99000002,Spain",
        "9900003,A1,MUG,1,01/10/2024 10:00,1.50,x7,Spain",
        '9900004,A1,"MUG,1,01/10/2024 10:00,1.50,99000004,Spain',
    ]
    landed = spark.createDataFrame([("a.csv", i + 1, t) for i, t in enumerate(text)], "FileName string, LineNo bigint, Line string")
    lines = read_invoice_lines(spark, source)
    for _ in range(2):
        customers = refresh_customers(lines, landed, out_dir)
        added = [r for r in customers.where("CustomerID >= 99000000").collect()]
        assert [(r["CustomerID"], r["Frequency"], r["Monetary"]) for r in added] == [(99000001, 1, 3)]
        assert spark.read.parquet(f"{out_dir}/lines").count() == lines.count() + 1
    rejected = {r["LineNo"]: r["Reason"] for r in spark.read.parquet(f"{out_dir}/quarantine").collect()}
    assert rejected == {4: REASON_NO_DATE, 5: REASON_CUSTOMER, 6: REASON_OPEN_QUOTE}
    unchanged = refresh_customers(lines, landed.where("LineNo = 1"), out_dir)
    assert rows_of(unchanged) == duckdb_rows(source, CUSTOMER_SEGMENTS_SQL)
