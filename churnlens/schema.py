"""Declared table schemas.

Types are declared once here and kept through every stage: money is decimal
(so sums do not depend on partitioning), times are zone-less timestamps (so
day counts do not depend on the session time zone), and the customer id
becomes a bigint once it has been cleaned.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY_TYPE = T.DecimalType(18, 2)
PRICE_TYPE = T.DecimalType(18, 4)
CUSTOMER_MONEY_TYPE = T.DecimalType(28, 2)

# Raw invoice lines as they land: one row per delivered line, no key.
RAW_LINES = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", PRICE_TYPE),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("ReceivedAt", T.TimestampNTZType()),
    ]
)

# The eight columns an exported CSV file carries (no arrival time).
RAW_CSV_COLUMNS = [f.name for f in RAW_LINES.fields if f.name != "ReceivedAt"]

# Clean, typed sales lines.
CLEAN_LINES = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("UnitPrice", PRICE_TYPE),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Country", T.StringType()),
        T.StructField("LineTotal", MONEY_TYPE),
    ]
)

# One row per customer, as published.
CUSTOMERS = T.StructType(
    [
        T.StructField("CustomerID", T.LongType()),
        T.StructField("LastPurchase", T.TimestampNTZType()),
        T.StructField("FirstPurchase", T.TimestampNTZType()),
        T.StructField("Frequency", T.LongType()),
        T.StructField("Monetary", CUSTOMER_MONEY_TYPE),
        T.StructField("Country", T.StringType()),
        T.StructField("Recency", T.LongType()),
        T.StructField("Tenure", T.LongType()),
        T.StructField("AvgOrderValue", T.DoubleType()),
        T.StructField("CancellationRate", T.DoubleType()),
        T.StructField("Churned", T.IntegerType()),
        T.StructField("R_Score", T.IntegerType()),
        T.StructField("F_Score", T.IntegerType()),
        T.StructField("M_Score", T.IntegerType()),
        T.StructField("Segment", T.StringType()),
        T.StructField("ChurnProbability", T.DoubleType()),
    ]
)

CUSTOMER_COLUMNS = [f.name for f in CUSTOMERS.fields]
# The customer table before a model has scored it.
SEGMENT_COLUMNS = CUSTOMER_COLUMNS[:-1]

# Text lines of landed CSV export files.
LANDING_LINES = T.StructType(
    [
        T.StructField("FileName", T.StringType()),
        T.StructField("LineNo", T.LongType()),
        T.StructField("Line", T.StringType()),
    ]
)

# Typed raw lines parsed from landed files, keyed by their source line.
INGESTED_LINES = T.StructType(
    [
        T.StructField("FileName", T.StringType()),
        T.StructField("LineNo", T.LongType()),
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", PRICE_TYPE),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Country", T.StringType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("FileName", T.StringType()),
        T.StructField("LineNo", T.LongType()),
        T.StructField("Line", T.StringType()),
        T.StructField("Reason", T.StringType()),
    ]
)

# Model inputs, in the order the models see them. Recency defines the label
# and is deliberately not a feature.
FEATURES = ["Frequency", "Monetary", "AvgOrderValue", "Tenure", "CancellationRate"]
LABEL = "Churned"
