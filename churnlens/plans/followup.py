"""Jobs that set an earlier published customer table against the lines that followed.

They need both tables: the published customers with their scores, and the raw
invoice lines up to now.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.rounding import ratio_half_up
from churnlens.operators.cleaning import CLEAN_TRANSACTIONS_SQL
from churnlens.operators.scoring import AT_RISK_HIGH_VALUE
from churnlens.plans.customers import CUSTOMER_SEGMENTS_SQL, customer_segments
from churnlens.plans.lines import clean_lines
from churnlens.sources.tables import read_customer_scores, read_invoice_lines

PUBLISHED_AT = datetime(2024, 1, 4, 10, 37)
OFFERS = 3
# Charges on invoices that are no products.
CHARGES = ("SHIP", "ADJ")


def _money(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast("decimal(38,2)")


def published_score_backtest(spark: SparkSession, source_dir: str, as_of: datetime = PUBLISHED_AT) -> DataFrame:
    """For each published segment: who bought again after ``as_of``, for how much, and the mean churn score.

    Later lines are summed per customer before they meet the published table,
    so an account with many lines is one row in the join.
    """
    later = (
        clean_lines(spark, source_dir)
        .where(F.col("InvoiceDate") > F.lit(as_of).cast("timestamp_ntz"))
        .groupBy("CustomerID")
        .agg(F.sum("LineTotal").alias("Since"))
    )
    scored = read_customer_scores(spark, source_dir).select(
        "CustomerID", "Segment", F.round(F.col("ChurnProbability") * 1000).cast("long").alias("Thousandths")
    )
    grouped = scored.join(later, "CustomerID", "left").groupBy("Segment").agg(
        F.count(F.lit(1)).alias("Customers"),
        F.count("Since").alias("Returned"),
        F.sum("Since").alias("Revenue"),
        F.sum("Thousandths").alias("Thousandths"),
    )
    return grouped.select(
        "Segment", "Customers", "Returned",
        ratio_half_up(F.lit(100) * F.col("Returned"), F.col("Customers"), 1).alias("ReturnRatePct"),
        _money(F.col("Revenue")).alias("RevenueSince"),
        ratio_half_up(F.col("Thousandths"), F.lit(1000) * F.col("Customers"), 3).alias("AvgChurnProbability"),
    )


def segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and spend by published segment and current segment; null where a customer is in one table only."""
    published = read_customer_scores(spark, source_dir).select(
        "CustomerID", F.col("Segment").alias("FromSegment"), F.col("Monetary").alias("Before")
    )
    current = customer_segments(read_invoice_lines(spark, source_dir)).select(
        "CustomerID", F.col("Segment").alias("ToSegment"), F.col("Monetary").alias("Now")
    )
    moved = published.join(current, "CustomerID", "full").groupBy("FromSegment", "ToSegment").agg(
        F.count(F.lit(1)).alias("Customers"), F.sum("Before").alias("Before"), F.sum("Now").alias("Now")
    )
    everyone = F.sum("Customers").over(Window.partitionBy("FromSegment"))
    return moved.select(
        "FromSegment", "ToSegment", "Customers",
        ratio_half_up(F.lit(100) * F.col("Customers"), everyone, 1).alias("PctOfFromSegment"),
        _money(F.col("Before")).alias("PublishedRevenue"), _money(F.col("Now")).alias("CurrentRevenue"),
    )


def win_back_offers(spark: SparkSession, source_dir: str, top: int = OFFERS) -> DataFrame:
    """The ``top`` products each win-back customer ordered most often, ties by spend, then by product code."""
    wanted = customer_segments(read_invoice_lines(spark, source_dir)).where(F.col("Segment") == AT_RISK_HIGH_VALUE)
    products = (
        clean_lines(spark, source_dir)
        .where(~F.col("StockCode").isin(*CHARGES))
        .join(wanted.select("CustomerID"), "CustomerID", "left_semi")
        .groupBy("CustomerID", "StockCode")
        .agg(
            F.count_distinct("InvoiceNo").alias("Orders"),
            F.sum("LineTotal").cast("decimal(28,2)").alias("Spend"),
            F.max("Description").alias("Description"),
        )
    )
    best = Window.partitionBy("CustomerID").orderBy(F.desc("Orders"), F.desc("Spend"), "StockCode")
    return (
        products.withColumn("Rank", F.row_number().over(best))
        .where(F.col("Rank") <= top)
        .select("CustomerID", "Rank", "StockCode", "Description", "Orders", "Spend")
    )


# ------------------------------------------------- reference SQL (DuckDB)
# The same results over views of the input tables, for the tests.

PUBLISHED_SCORE_BACKTEST_SQL = f"""
WITH later AS (
  SELECT CustomerID, sum(LineTotal) AS since FROM ({CLEAN_TRANSACTIONS_SQL})
  WHERE InvoiceDate > TIMESTAMP '2024-01-04 10:37:00' GROUP BY CustomerID
)
SELECT Segment, count(*) AS Customers, count(since) AS Returned,
       CAST(round(CAST(100 * count(since) AS DECIMAL(38,12)) / count(*), 1) AS DOUBLE) AS ReturnRatePct,
       CAST(coalesce(sum(since), 0) AS DECIMAL(38,2)) AS RevenueSince,
       (2 * sum(CAST(round(ChurnProbability * 1000) AS BIGINT)) + count(*)) // (2 * count(*)) / 1000 AS AvgChurnProbability
FROM customer_scores LEFT JOIN later USING (CustomerID) GROUP BY Segment
"""

SEGMENT_MIGRATION_SQL = f"""
WITH pairs AS (
  SELECT p.Segment AS f, c.Segment AS t, p.Monetary AS pm, c.Monetary AS cm
  FROM customer_scores p FULL JOIN ({CUSTOMER_SEGMENTS_SQL}) c ON p.CustomerID = c.CustomerID
), moved AS (
  SELECT f, t, count(*) AS n, coalesce(sum(pm), 0) AS before, coalesce(sum(cm), 0) AS after FROM pairs GROUP BY f, t
)
SELECT f AS FromSegment, t AS ToSegment, n AS Customers,
       CAST((2000 * n + sum(n) OVER (PARTITION BY f)) // (2 * sum(n) OVER (PARTITION BY f)) AS DOUBLE) / 10 AS PctOfFromSegment,
       CAST(before AS DECIMAL(38,2)) AS PublishedRevenue, CAST(after AS DECIMAL(38,2)) AS CurrentRevenue
FROM moved
"""

# Description is left out: any text carried by the customer's lines will do.
WIN_BACK_OFFERS_SQL = f"""
WITH products AS (
  SELECT CustomerID, StockCode, count(DISTINCT InvoiceNo) AS Orders, sum(LineTotal) AS Spend
  FROM ({CLEAN_TRANSACTIONS_SQL})
  WHERE StockCode NOT IN ('SHIP', 'ADJ') AND CustomerID IN (
    SELECT CustomerID FROM ({CUSTOMER_SEGMENTS_SQL}) WHERE Segment = '{AT_RISK_HIGH_VALUE}')
  GROUP BY CustomerID, StockCode
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY Orders DESC, Spend DESC, StockCode) AS place FROM products
)
SELECT CustomerID, CAST(place AS INT) AS Rank, StockCode, Orders, CAST(Spend AS DECIMAL(28,2)) AS Spend
FROM ranked WHERE place <= {OFFERS}
"""
