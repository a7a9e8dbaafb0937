"""When customers come back: waits between purchases, and the monthly flow of active customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.time import ntz_literal, whole_days_between
from churnlens.operators.cleaning import CLEAN_TRANSACTIONS_SQL
from churnlens.operators.features import CHURN_DAYS, snapshot_date
from churnlens.session import materialize

# Months after a purchase in which its customer can still lapse.
_MONTHS_TO_LAPSE = CHURN_DAYS // 28 + 1


def next_purchase_curve(clean: DataFrame) -> DataFrame:
    """The chance that a customer has bought again within each number of days (Kaplan-Meier).

    Every purchase starts a wait until the customer's next one, or until the
    snapshot if there is none yet; such open waits count for as long as they
    have lasted. The lines are reduced to purchase times first, and the waits
    to one row for each number of days before they are summed up in order.
    """
    purchases = materialize(clean.select("CustomerID", "InvoiceDate").distinct())
    snapshot = ntz_literal(snapshot_date(purchases).first()["Snapshot"])
    later = F.lead("InvoiceDate").over(Window.partitionBy("CustomerID").orderBy("InvoiceDate"))
    waits = purchases.withColumn("later", later).select(
        whole_days_between(F.col("InvoiceDate"), F.coalesce("later", snapshot)).alias("Days"), F.col("later").isNotNull().alias("closed")
    )
    lengths = waits.groupBy("Days").agg(F.count(F.lit(1)).alias("waits"), F.count_if("closed").alias("Returned"))
    days = lengths.agg(F.max("Days").alias("last")).where("last is not null").select(F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("Days"))
    daily = days.join(lengths, "Days", "left").na.fill(0, ["waits", "Returned"])
    # One row for each day of trading at most.
    order = Window.orderBy("Days")
    waiting = daily.withColumn("Waiting", F.sum("waits").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    stayed = F.product(1 - F.col("Returned") / F.col("Waiting")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return waiting.select("Days", "Waiting", "Returned", (100 * (1 - stayed)).alias("BoughtAgainPct"))


def monthly_customer_flow(clean: DataFrame) -> DataFrame:
    """New, won back and lapsed customers of each month, and the spend of those who lapsed.

    The lines are reduced to one row per customer and month. Such a row tells
    whether its customer is active at the start and the end of that month and
    of the few that follow, up to their next purchase.
    """
    month = F.trunc("InvoiceDate", "month")
    months = materialize(
        clean.groupBy("CustomerID", month.alias("Bought")).agg(F.max("InvoiceDate").alias("last"), F.sum("LineTotal").alias("spend"))
    )
    span = months.agg(F.min("Bought").alias("first"), F.max("Bought").alias("last"), F.max("last").alias("latest")).first()
    snapshot = ntz_literal(snapshot_date(months.withColumnRenamed("last", "InvoiceDate")).first()["Snapshot"])
    first, final = (F.lit(span[name]).cast("date") for name in ("first", "last"))

    order = Window.partitionBy("CustomerID").orderBy("Bought")
    known = months.withColumns({
        "before": F.lag("last").over(order), "next": F.lead("Bought").over(order),
        "total": F.sum("spend").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    })
    until = F.least(F.add_months("Bought", _MONTHS_TO_LAPSE), F.add_months("next", -1), final)
    rows = known.withColumn("Month", F.explode(F.sequence("Bought", until, F.make_ym_interval(months=F.lit(1)))))
    bought = F.col("Month") == F.col("Bought")
    begin = F.col("Month").cast("timestamp_ntz")
    end = F.when(F.col("Month") == final, snapshot).otherwise(F.add_months("Month", 1).cast("timestamp_ntz"))
    since = F.when(bought, F.col("before")).otherwise(F.col("last"))
    states = rows.select(
        "Month", "total", (bought & F.col("before").isNull()).alias("new"),
        F.coalesce(whole_days_between(since, begin) <= CHURN_DAYS, F.lit(False)).alias("starts"),
        (whole_days_between(F.col("last"), end) <= CHURN_DAYS).alias("ends"),
    )
    lapsed = F.col("starts") & ~F.col("ends")
    flow = states.groupBy("Month").agg(
        F.count_if("starts").alias("ActiveAtStart"), F.count_if("new").alias("NewCustomers"),
        F.count_if(~F.col("new") & ~F.col("starts") & F.col("ends")).alias("WonBack"),
        F.count_if(lapsed).alias("Lapsed"), F.count_if("ends").alias("ActiveAtEnd"),
        F.sum(F.when(lapsed, F.col("total"))).cast("decimal(38,2)").alias("LapsedSpend"),
    )
    calendar = months.limit(1).select(F.explode(F.sequence(first, final, F.make_ym_interval(months=F.lit(1)))).alias("Month"))
    counts = [c for c in flow.columns if c != "Month"]
    return calendar.join(flow, "Month", "left").select(
        "Month", *[F.coalesce(F.col(c), F.lit(0).cast(flow.schema[c].dataType)).alias(c) for c in counts]
    )


# ------------------------------------------------- reference SQL (DuckDB)
# The same results over a view named invoice_lines, for the tests.

NEXT_PURCHASE_CURVE_SQL = f"""
WITH p AS (SELECT DISTINCT CustomerID, InvoiceDate FROM ({CLEAN_TRANSACTIONS_SQL})),
w AS (
  SELECT lead(InvoiceDate) OVER (PARTITION BY CustomerID ORDER BY InvoiceDate) AS later, InvoiceDate,
         (SELECT max(InvoiceDate) + INTERVAL 24 HOUR FROM p) AS snapshot FROM p
), d AS (
  SELECT CAST(epoch(coalesce(later, snapshot)) - epoch(InvoiceDate) AS BIGINT) // 86400 AS days, later IS NOT NULL AS closed FROM w
), c AS (
  SELECT Days, (SELECT count(*) FROM d WHERE d.days >= r.Days) AS Waiting,
         (SELECT count(*) FROM d WHERE d.days = r.Days AND closed) AS Returned
  FROM (SELECT unnest(range(0, (SELECT max(days) + 1 FROM d))) AS Days) r
)
SELECT Days, Waiting, Returned, 100 * (1 - product(1 - Returned / Waiting) OVER (ORDER BY Days)) AS BoughtAgainPct FROM c
"""

MONTHLY_CUSTOMER_FLOW_SQL = f"""
WITH l AS ({CLEAN_TRANSACTIONS_SQL}),
m AS (
  SELECT CAST(s AS DATE) AS Month, s AS a,
         CASE WHEN s = (SELECT date_trunc('month', max(InvoiceDate)) FROM l) THEN (SELECT max(InvoiceDate) + INTERVAL 24 HOUR FROM l)
              ELSE s + INTERVAL 1 MONTH END AS b
  FROM (SELECT unnest(generate_series(date_trunc('month', min(InvoiceDate)), date_trunc('month', max(InvoiceDate)), INTERVAL 1 MONTH)) AS s FROM l)
), s AS (
  SELECT Month, CustomerID, min(InvoiceDate) >= any_value(a) AS fresh,
         coalesce(epoch(any_value(a)) - epoch(max(InvoiceDate) FILTER (InvoiceDate < a)) < 91 * 86400, false) AS x,
         epoch(any_value(b)) - epoch(max(InvoiceDate)) < 91 * 86400 AS y, sum(LineTotal) AS spend
  FROM m JOIN l ON InvoiceDate < b GROUP BY Month, CustomerID
)
SELECT Month, count(*) FILTER (x) AS ActiveAtStart, count(*) FILTER (fresh) AS NewCustomers,
       count(*) FILTER (NOT fresh AND NOT x AND y) AS WonBack, count(*) FILTER (x AND NOT y) AS Lapsed,
       count(*) FILTER (y) AS ActiveAtEnd, CAST(coalesce(sum(spend) FILTER (x AND NOT y), 0) AS DECIMAL(38,2)) AS LapsedSpend
FROM s GROUP BY Month
"""
