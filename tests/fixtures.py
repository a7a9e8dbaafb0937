"""Small hand-built inputs with known answers.

All rows here are made up for the tests: invoice numbers, products,
customers and countries are invented, and several rows are deliberately
dirty (cancellations, blank ids, outlier prices, odd spacing).
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from churnlens.schema import RAW_LINES

ARRIVED = datetime(2012, 1, 1, 0, 0)

# InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
DIRTY_LINES = [
    ("1001", "A1", "MUG", 2, "01/10/2011 10:00", "2.00", "1", "Ireland"),
    ("1001", "A1", "MUG", 2, "01/10/2011 10:00", "2.00", "1", "Ireland"),
    ("1002", "B2", 'TRAY 12", ROUND', 1, "12/09/2011 12:00", "4.00", "1", "France"),
    ("C1003", "A1", "MUG", -2, "12/20/2011 09:00", "2.00", "1", "Ireland"),
    ("C1003", "B2", "TRAY", 1, "12/20/2011 09:00", "4.00", "1", "Ireland"),
    ("1004", "A1", "MUG", -1, "03/01/2011 09:00", "2.00", "2", "Spain"),
    ("1005", "C3", "BAG", 3, "09/10/2011 18:00", "3.00", "2", "Spain"),
    ("1005", "D4", "LAMP", 1, "09/10/2011 18:00", "10.01", "2", "Spain"),
    ("1006", "D4", "LAMP", 1, "9/10/2011 8:05", "10.00", "3", "Spain"),
    ("1006", "E5", None, 5, "9/10/2011 8:05", "0.00", "3", "Spain"),
    ("c1007", "B2", "TRAY", 2, "06/01/2011 12:00", "4.00", " 4 ", "Germany"),
    ("c1007", "F6", "ADJUST", 1, "06/01/2011 12:00", "-5.00", "4", "Germany"),
    ("1008", "A1", "MUG", 1, "05/05/2011 11:00", "2.00", "", "Ireland"),
    ("1008", "A1", "MUG", 1, "05/05/2011 11:00", "2.00", " ", "Ireland"),
    ("C1009", "A1", "MUG", -1, "07/07/2011 07:00", "2.00", "5", "France"),
]


def raw_lines(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Raw invoice lines from (InvoiceNo .. Country) tuples; prices as text."""
    typed = [
        (inv, code, desc, qty, date, None if price is None else Decimal(price), cust, country, ARRIVED)
        for inv, code, desc, qty, date, price, cust, country in rows
    ]
    return spark.createDataFrame(typed, RAW_LINES)


# CustomerID, Recency, Frequency, Monetary, ChurnProbability
TIED_CUSTOMERS = [
    (1, 1, 30, "3000.00", 0.010),
    (2, 30, 1, "50.00", 0.500),
    (3, 30, 5, "400.00", 0.200),
    (4, 30, 20, "900.00", 0.030),
    (5, 60, 5, "400.00", 0.300),
    (6, 61, 5, "400.00", 0.400),
    (7, 90, 5, "500.00", 0.500),
    (8, 91, 25, "2500.50", 0.800),
    (9, 180, 22, "100.00", 0.600),
    (10, 181, 1, "20.00", 0.900),
    (11, 270, 5, "1200.00", 0.700),
    (12, 271, 2, "60.00", 1.000),
]


def tied_customers(spark: SparkSession) -> DataFrame:
    rows = [(c, r, f, Decimal(m), p, int(r > 90)) for c, r, f, m, p in TIED_CUSTOMERS]
    return spark.createDataFrame(
        rows,
        "CustomerID bigint, Recency bigint, Frequency bigint, Monetary decimal(28,2), "
        "ChurnProbability double, Churned int",
    )
