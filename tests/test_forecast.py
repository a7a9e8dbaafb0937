"""The churn forecast against features and labels recomputed in SQL, and its tree's laws."""

from __future__ import annotations

import pytest

from churnlens.operators.cleaning import CLEAN_TRANSACTIONS_SQL
from churnlens.plans.forecast import forecast_churn
from tests.helpers import duckdb_rows, rows_of

FEATURES_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL}),
dates AS (
  SELECT max(InvoiceDate) + INTERVAL 1 DAY AS at, true AS now FROM clean
  UNION ALL SELECT max(InvoiceDate) - INTERVAL 90 DAY, false FROM clean
), raw AS (
  SELECT CAST(trim(CustomerID) AS BIGINT) AS id, coalesce(starts_with(InvoiceNo, 'C'), false) AS cancelled,
         strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS at
  FROM invoice_lines WHERE regexp_matches(CustomerID, '\\S')
), rates AS (
  SELECT dates.at, id, avg(CAST(cancelled AS INT)) AS rate FROM dates JOIN raw ON raw.at <= dates.at GROUP BY ALL
)
SELECT dates.at, CustomerID, count(DISTINCT InvoiceNo), CAST(sum(LineTotal) AS DECIMAL(28,2)),
       date_diff('second', min(InvoiceDate), max(InvoiceDate)) // 86400,
       round(any_value(rate), 3),
       CASE WHEN NOT now THEN CAST(CustomerID NOT IN (SELECT CustomerID FROM clean WHERE InvoiceDate > dates.at) AS INT) END
FROM dates JOIN clean ON InvoiceDate <= dates.at JOIN rates ON rates.at = dates.at AND id = CustomerID
GROUP BY dates.at, now, CustomerID
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_features_and_laws(spark, data_root, out_dir, scale):
    source = f"{data_root}/{scale}"
    found = forecast_churn(spark, source, out_dir)
    rows = found.collect()
    compared = found.selectExpr("AsOf", "CustomerID", "Frequency", "Monetary", "Tenure", "round(CancellationRate, 3)", "Churned")
    close = {(r[0], r[1]): r for r in duckdb_rows(source, FEATURES_SQL)}
    for row in rows_of(compared):
        other = close.pop(row[:2])
        assert row[2:5] + row[6:] == other[2:5] + other[6:] and abs(row[5] - other[5]) < 0.0011
    assert not close
    trained = [r for r in rows if r["IsTest"] is False and r["ChurnProbability"] is not None]
    for value in {r["ChurnProbability"] for r in rows} - {None}:
        leaf = [r["Churned"] for r in trained if r["ChurnProbability"] == value]
        assert len(leaf) >= 20 and abs(sum(leaf) / len(leaf) - value) <= 0.0005
    report = spark.read.parquet(f"{out_dir}/held_out_metrics").first()
    assert report["RocAuc"] > 0.5 and 0 <= report["F1"] <= 1
