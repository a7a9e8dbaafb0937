"""Customer-grain features built from clean (and raw) lines.

Every aggregation here ends grouped by ``CustomerID``. Spark aggregates
partially on the map side before each exchange, so even an account holding a
tenth of all lines sends one partial row per task and invoice, not its lines,
and the exact distinct invoice count is keyed first by
``(CustomerID, InvoiceNo)``, which spreads a large account's invoices over
many tasks.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import (
    customer_id_as_long,
    has_customer_id,
    is_cancelled,
    not_cancelled,
    ntz_literal,
    parse_month_first,
    positive_quantity,
    whole_days_between,
)
from churnlens.operators.cleaning import CLEAN_TRANSACTIONS_SQL, PriceFence
from churnlens.schema import CUSTOMER_MONEY_TYPE, MONEY_TYPE

CHURN_DAYS = 90


def snapshot_date(clean: DataFrame, offset_days: int = 1) -> DataFrame:
    """One row: the latest clean invoice time plus ``offset_days`` whole days."""
    return clean.agg(
        (F.max("InvoiceDate") + F.make_dt_interval(F.lit(offset_days))).alias("Snapshot")
    )


def customer_rollup(clean: DataFrame) -> DataFrame:
    """One row per customer of the clean lines.

    LastPurchase and FirstPurchase are the latest and earliest invoice times,
    Frequency the distinct non-null invoices, Monetary the exact sum of line
    totals (repeats counted, cancellations not netted) and Country that of
    the earliest line with a country, ties going to the alphabetically first.
    """
    return rollup_of_invoices(invoice_spend(clean))


def invoice_spend(clean: DataFrame, *keys: str) -> DataFrame:
    """Clean lines reduced to one row per (customer, invoice, time, country), with their spend and count.

    A hash aggregation with map-side combining, and the only shuffle of
    line-grain data. Further ``keys`` group beside these.
    """
    return clean.groupBy("CustomerID", "InvoiceNo", "InvoiceDate", "Country", *keys).agg(
        F.sum("LineTotal").alias("spend"),
        F.count(F.lit(1)).alias("lines"),
    )


def rollup_of_invoices(per_invoice: DataFrame) -> DataFrame:
    """The customer rollup from :func:`invoice_spend`; an invoice may come in several rows.

    The minimum over (time, country) is evaluated by sorting, so only
    invoice-grain rows are ever sorted.
    """
    # The line count keeps the reduction from being folded into the minimum
    # (which ignores duplicates), so the lines are never sorted themselves.
    earliest = F.min(
        F.when(F.col("Country").isNotNull(), F.struct("InvoiceDate", "Country", "lines"))
    )
    return per_invoice.groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("LastPurchase"),
        F.min("InvoiceDate").alias("FirstPurchase"),
        F.count_distinct("InvoiceNo").alias("Frequency"),
        F.sum("spend").cast(CUSTOMER_MONEY_TYPE).alias("Monetary"),
        earliest["Country"].alias("Country"),
    )


def invoice_totals(lines: DataFrame, fence: PriceFence) -> DataFrame:
    """Lines with a customer id, reduced to one row per customer, invoice, invoice-time text and country.

    Holds the counts of lines, cancelled lines and clean lines and the clean
    spend. This is the only shuffle of line-grain data that customer features
    need.
    """
    clean = not_cancelled("InvoiceNo") & positive_quantity("Quantity") & fence.keeps("UnitPrice")
    total = F.bround(F.col("Quantity").cast("decimal(20,0)") * F.col("UnitPrice"), 2).cast(MONEY_TYPE)
    with_id = lines.where(has_customer_id("CustomerID"))
    return with_id.groupBy(
        customer_id_as_long("CustomerID").alias("CustomerID"), "InvoiceNo", "InvoiceDate", "Country"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_cancelled("InvoiceNo")).alias("cancelled"),
        F.count_if(clean).alias("clean_lines"),
        F.sum(F.when(clean, total)).alias("spend"),
    )


def customers_of_invoices(invoices: DataFrame, *keys: str) -> DataFrame:
    """Rollup columns and CancellationRate for every customer with a clean line, from :func:`invoice_totals`.

    Rates come from all rows, the rollup from those with a clean line, whose
    invoice times are parsed only here unless they are timestamps already.
    Further ``keys`` group beside the customer.
    """
    kept = F.col("clean_lines") > 0
    parsed = dict(invoices.dtypes)["InvoiceDate"] == "timestamp_ntz"
    invoiced_at = F.when(kept, F.col("InvoiceDate") if parsed else parse_month_first("InvoiceDate"))
    earliest = F.min(
        F.when(
            kept & F.col("Country").isNotNull(),
            F.struct(invoiced_at.alias("InvoiceDate"), "Country", "lines"),
        )
    )
    customers = invoices.groupBy("CustomerID", *keys).agg(
        F.max(invoiced_at).alias("LastPurchase"),
        F.min(invoiced_at).alias("FirstPurchase"),
        F.count_distinct(F.when(kept, F.col("InvoiceNo"))).alias("Frequency"),
        F.sum("spend").cast(CUSTOMER_MONEY_TYPE).alias("Monetary"),
        earliest["Country"].alias("Country"),
        F.sum("cancelled").alias("_cancelled"),
        F.sum("lines").alias("_lines"),
        F.max(kept).alias("_kept"),
    )
    ratio = F.col("_cancelled").cast("decimal(20,0)") / F.col("_lines").cast("decimal(20,0)")
    return customers.where(F.col("_kept")).select(
        "CustomerID",
        *keys,
        "LastPurchase",
        "FirstPurchase",
        "Frequency",
        "Monetary",
        "Country",
        F.bround(ratio, 4).cast("double").alias("CancellationRate"),
    )


def customer_base(lines: DataFrame, fence: PriceFence) -> DataFrame:
    """Rollup columns and CancellationRate for every customer with a clean line.

    The same result as :func:`attach_cancellation_rate` over
    :func:`customer_rollup` and :func:`cancellation_rate`, from one scan of
    the raw lines. Customers without a clean line drop out, which is the left
    join's semantics.
    """
    return customers_of_invoices(invoice_totals(lines, fence))


def flag_cancellation(lines: DataFrame, prefix: str = "C") -> DataFrame:
    """Add IsCancel: the invoice starts with the upper-case prefix."""
    return lines.withColumn("IsCancel", is_cancelled("InvoiceNo", prefix))


def cancellation_rate(raw: DataFrame, prefix: str = "C") -> DataFrame:
    """Share of each customer's raw lines that belong to cancelled invoices.

    Every raw line with a customer id counts, whatever its quantity, price
    or date; so customers with only cancellations appear too. Rounded half
    to even to 4 decimals on the exact ratio.
    """
    with_id = raw.where(has_customer_id("CustomerID"))
    rates = with_id.groupBy(customer_id_as_long("CustomerID").alias("CustomerID")).agg(
        F.count_if(is_cancelled("InvoiceNo", prefix)).alias("cancelled"),
        F.count(F.lit(1)).alias("lines"),
    )
    ratio = F.col("cancelled").cast("decimal(20,0)") / F.col("lines").cast("decimal(20,0)")
    return rates.select(
        "CustomerID",
        F.bround(ratio, 4).cast("double").alias("CancellationRate"),
    )


def attach_cancellation_rate(rollup: DataFrame, rates: DataFrame) -> DataFrame:
    """Left-join each customer's rate onto the rollup, 0.0 when it has none.

    Both sides are customer grain and both come out of an aggregation hashed
    on ``CustomerID``, so the join reuses that partitioning; neither side is
    broadcast because both grow with the customer count.
    """
    joined = rollup.join(rates, "CustomerID", "left")
    return joined.withColumn("CancellationRate", F.coalesce("CancellationRate", F.lit(0.0)))


def with_recency(customers: DataFrame, snapshot_col: str = "Snapshot") -> DataFrame:
    """Add Recency: whole 24-hour periods from LastPurchase to the snapshot."""
    return customers.withColumn("Recency", whole_days_between("LastPurchase", snapshot_col))


def with_tenure(customers: DataFrame) -> DataFrame:
    """Add Tenure: whole 24-hour periods from FirstPurchase to LastPurchase."""
    return customers.withColumn("Tenure", whole_days_between("FirstPurchase", "LastPurchase"))


def with_avg_order_value(customers: DataFrame) -> DataFrame:
    """Add AvgOrderValue = Monetary / Frequency, half to even at cents; null for 0."""
    aov = F.when(
        F.col("Frequency") > 0,
        F.bround(F.col("Monetary") / F.col("Frequency").cast("decimal(20,0)"), 2),
    )
    return customers.withColumn("AvgOrderValue", aov.cast("double")).withColumn(
        "Monetary", F.bround("Monetary", 2).cast(CUSTOMER_MONEY_TYPE)
    )


def with_churn_label(customers: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Add Churned: 1 when Recency is strictly above ``days``."""
    return customers.withColumn("Churned", (F.col("Recency") > F.lit(days)).cast("int"))


def latest_snapshot(rollup: DataFrame, offset_days: int = 1) -> datetime | None:
    """Snapshot as a value: the latest LastPurchase plus ``offset_days``.

    Read from the customer rollup, which is far smaller than the lines and
    holds the same maximum.
    """
    latest = rollup.agg(F.max("LastPurchase")).first()[0]
    return None if latest is None else latest + timedelta(days=offset_days)


def customer_recency(rollup: DataFrame, snapshot: datetime | None) -> DataFrame:
    """CustomerID, LastPurchase, Snapshot and Recency for each customer."""
    with_snapshot = rollup.select("CustomerID", "LastPurchase").withColumn(
        "Snapshot", ntz_literal(snapshot)
    )
    return with_recency(with_snapshot).select("CustomerID", "LastPurchase", "Snapshot", "Recency")


def customer_tenure(rollup: DataFrame) -> DataFrame:
    """CustomerID, FirstPurchase, LastPurchase and Tenure."""
    return with_tenure(rollup).select("CustomerID", "FirstPurchase", "LastPurchase", "Tenure")


def avg_order_value(rollup: DataFrame) -> DataFrame:
    """CustomerID, Frequency, Monetary (cents) and AvgOrderValue."""
    return with_avg_order_value(rollup).select("CustomerID", "Frequency", "Monetary", "AvgOrderValue")


def churn_label(recency: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """CustomerID, Recency and Churned."""
    return with_churn_label(recency, days).select("CustomerID", "Recency", "Churned")


# ------------------------------------------------- reference SQL (DuckDB)
# The same features as plain SQL over a view named invoice_lines, for the
# tests. Roundings are written in integer arithmetic so that neither engine's
# floating point decides a half.

CUSTOMER_ROLLUP_SQL = f"""
SELECT CustomerID,
       max(InvoiceDate) AS LastPurchase,
       min(InvoiceDate) AS FirstPurchase,
       count(DISTINCT InvoiceNo) AS Frequency,
       CAST(sum(LineTotal) AS DECIMAL(28,2)) AS Monetary,
       min(CASE WHEN Country IS NOT NULL THEN {{'d': InvoiceDate, 'c': Country}} END).c AS Country
FROM ({CLEAN_TRANSACTIONS_SQL})
GROUP BY CustomerID
"""

FLAG_CANCELLATION_SQL = """
SELECT *, coalesce(starts_with(InvoiceNo, 'C'), false) AS IsCancel FROM invoice_lines
"""

# Half to even of a / b at d places for integers (b > 0), as a double.
_HALF_EVEN = (
    "(sign({a}) * ((abs({a}) * {s}) // {b} + CASE WHEN 2 * ((abs({a}) * {s}) % {b}) > {b} "
    "OR (2 * ((abs({a}) * {s}) % {b}) = {b} AND ((abs({a}) * {s}) // {b}) % 2 = 1) "
    "THEN 1 ELSE 0 END) / {s}.0)"
)


def half_even_sql(a: str, b: str, places: int) -> str:
    return _HALF_EVEN.format(a=f"({a})", b=f"({b})", s=10**places)


CANCELLATION_RATE_SQL = rf"""
SELECT CAST(trim(CustomerID) AS BIGINT) AS CustomerID,
       {half_even_sql("count(*) FILTER (WHERE starts_with(InvoiceNo, 'C'))", "count(*)", 4)} AS CancellationRate
FROM invoice_lines
WHERE coalesce(regexp_matches(CustomerID, '\S'), false)
GROUP BY 1
"""

ATTACH_CANCELLATION_RATE_SQL = f"""
SELECT r.*, coalesce(c.CancellationRate, 0.0) AS CancellationRate
FROM ({CUSTOMER_ROLLUP_SQL}) r LEFT JOIN ({CANCELLATION_RATE_SQL}) c USING (CustomerID)
"""

SNAPSHOT_DATE_SQL = f"""
SELECT max(InvoiceDate) + INTERVAL 1 DAY AS Snapshot FROM ({CLEAN_TRANSACTIONS_SQL})
"""

CUSTOMER_RECENCY_SQL = f"""
SELECT r.CustomerID, r.LastPurchase, s.Snapshot, date_sub('day', r.LastPurchase, s.Snapshot) AS Recency
FROM ({CUSTOMER_ROLLUP_SQL}) r, ({SNAPSHOT_DATE_SQL}) s
"""

CUSTOMER_TENURE_SQL = f"""
SELECT CustomerID, FirstPurchase, LastPurchase, date_sub('day', FirstPurchase, LastPurchase) AS Tenure
FROM ({CUSTOMER_ROLLUP_SQL})
"""

AVG_ORDER_VALUE_SQL = f"""
SELECT CustomerID, Frequency, Monetary,
       CASE WHEN Frequency > 0 THEN {half_even_sql("CAST(Monetary * 100 AS BIGINT)", "Frequency * 100", 2)} END
         AS AvgOrderValue
FROM ({CUSTOMER_ROLLUP_SQL})
"""

CHURN_LABEL_SQL = f"""
SELECT CustomerID, Recency, CAST(Recency > 90 AS INTEGER) AS Churned FROM ({CUSTOMER_RECENCY_SQL})
"""
