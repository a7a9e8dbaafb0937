"""Alerts for quiet accounts, streamed in several batches, against reference SQL over all lines so far."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from churnlens.plans.streams import quiet_account_alerts
from churnlens.streaming import alerts
from tests.fixtures import raw_lines
from tests.helpers import duckdb_rows, rows_of


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_alerts_match_sql(spark, data_root, out_dir, scale):
    source = f"{data_root}/{scale}"
    found = rows_of(quiet_account_alerts(spark, source, out_dir))
    assert found and found == duckdb_rows(source, alerts.QUIET_ACCOUNT_ALERTS_SQL)
    assert rows_of(quiet_account_alerts(spark, source, out_dir)) == found


def test_each_batch_corrects_the_alerts(spark, data_root, out_dir):
    lines = spark.read.parquet(f"{data_root}/sf0.001/invoice_lines.parquet")
    folder = f"{out_dir}/source/invoice_lines.parquet"
    # Lines of every third customer and of some days come late.
    late = (F.crc32(F.col("CustomerID").cast("binary")) % 3 == 0) | F.col("InvoiceDate").like("%1/%")
    seen = []
    for part in (lines.where(~late), lines.where(late & (F.col("Quantity") > 5)), lines.where(late & (F.col("Quantity") <= 5))):
        part.coalesce(1).write.mode("append").parquet(folder)
        found = rows_of(quiet_account_alerts(spark, f"{out_dir}/source", f"{out_dir}/state"))
        con = duckdb.connect()
        con.execute(f"CREATE VIEW invoice_lines AS SELECT * FROM read_parquet('{folder}/*.parquet')")
        assert found == Counter(con.execute(alerts.QUIET_ACCOUNT_ALERTS_SQL).fetchall())
        seen.append(found)
    assert seen[0] - seen[1] or seen[1] - seen[2]


def test_an_alert_is_raised_by_others_and_withdrawn_by_a_late_line(spark, out_dir):
    def lines(customer, *days):
        return raw_lines(spark, [(f"{customer}{d}", "A", "MUG", 1, f"{d} 10:00", "2.00", customer, "Spain") for d in days])

    state, folder = f"{out_dir}/state", f"{out_dir}/source/invoice_lines.parquet"
    found = []
    for part in (lines("7", "1/1/2011", "1/3/2011", "1/5/2011", "1/7/2011", "1/9/2011"), lines("8", "1/15/2011"), lines("8", "1/16/2011"), lines("7", "1/12/2011")):
        part.coalesce(1).write.mode("append").parquet(folder)
        found.append([tuple(map(str, r)) for r in quiet_account_alerts(spark, f"{out_dir}/source", state).collect()])
    assert found == [[], [], [("7", "2011-01-09", "2011-01-16", "None")], []]
