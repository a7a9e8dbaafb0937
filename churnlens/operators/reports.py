"""The retention reports over a customer table.

Each report is one aggregation over customer rows: partial aggregates on the
map side, an exchange of a handful of group rows, and a final sort of those
few rows. Shares of "all customers" divide by a total taken over the already
grouped rows, so no second scan of the customer table is needed.

Ratios and averages are computed exactly in integer arithmetic and rounded
half away from zero (see :func:`churnlens.functions.ratio_half_up`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import cents, ratio_half_up
from churnlens.operators.scoring import AT_RISK_HIGH_VALUE, recency_band

MIN_COUNTRY_CUSTOMERS = 20


def _share_of_all(count_col: str, places: int = 1):
    """Percent of the total over all grouped rows (a window over few rows)."""
    total = F.sum(count_col).over(Window.partitionBy())
    return ratio_half_up(F.lit(100) * F.col(count_col), total, places)


def churn_by_country(customers: DataFrame, min_customers: int = MIN_COUNTRY_CUSTOMERS) -> DataFrame:
    """Churn rate and historical revenue per country with enough customers.

    Null is one country group; text is compared exactly. Highest rate first,
    ties by country.
    """
    grouped = customers.groupBy("Country").agg(
        F.count(F.lit(1)).alias("Customers"),
        F.sum("Churned").cast("long").alias("ChurnedCustomers"),
        F.sum(cents(F.col("Monetary"))).alias("_cents"),
    )
    return (
        grouped.where(F.col("Customers") >= min_customers)
        .select(
            "Country",
            "Customers",
            "ChurnedCustomers",
            ratio_half_up(F.lit(100) * F.col("ChurnedCustomers"), F.col("Customers"), 1).alias(
                "ChurnRatePct"
            ),
            ratio_half_up(F.col("_cents"), F.lit(100), 0).alias("TotalHistoricalRevenue"),
        )
        .orderBy(F.desc("ChurnRatePct"), F.asc_nulls_last("Country"))
    )


def segment_summary(customers: DataFrame) -> DataFrame:
    """Size, share, mean recency, revenue and mean churn probability per segment.

    The probabilities are taken as the 3-decimal values they are (whole
    thousandths), so the mean is exact. Highest revenue first.
    """
    milli = F.round(F.col("ChurnProbability") * F.lit(1000)).cast("long")
    grouped = customers.groupBy("Segment").agg(
        F.count(F.lit(1)).alias("Customers"),
        F.sum("Recency").alias("_recency"),
        F.sum(cents(F.col("Monetary"))).alias("_cents"),
        F.sum(milli).alias("_milli"),
        F.count("ChurnProbability").alias("_scored"),
    )
    return grouped.select(
        "Segment",
        "Customers",
        _share_of_all("Customers").alias("PctOfCustomers"),
        ratio_half_up(F.col("_recency"), F.col("Customers"), 0).alias("AvgRecencyDays"),
        ratio_half_up(F.col("_cents"), F.lit(100), 0).alias("TotalRevenue"),
        ratio_half_up(F.col("_milli"), F.col("_scored") * F.lit(1000), 3).alias("AvgChurnProbability"),
    ).orderBy(F.desc("TotalRevenue"), F.asc_nulls_last("Segment"))


def revenue_at_risk(customers: DataFrame, segment: str = AT_RISK_HIGH_VALUE) -> DataFrame:
    """The headline: size and historical revenue of one segment; always one row."""
    hit = F.col("Segment") == F.lit(segment)
    row = customers.agg(
        F.count_if(hit).alias("Customers"),
        F.count(F.lit(1)).alias("_all"),
        F.sum(F.when(hit, cents(F.col("Monetary")))).alias("_cents"),
        F.sum(F.when(hit, F.col("Recency"))).alias("_recency"),
        F.sum(F.when(hit, F.col("Frequency"))).alias("_orders"),
    )
    return row.select(
        F.col("Customers").cast("long").alias("Customers"),
        F.coalesce(ratio_half_up(F.lit(100) * F.col("Customers"), F.col("_all"), 1), F.lit(0.0)).alias("PctOfCustomerBase"),
        ratio_half_up(F.col("_cents"), F.lit(100), 0).alias("RevenueAtStake"),
        ratio_half_up(F.col("_recency"), F.col("Customers"), 0).alias("AvgDaysSinceLastPurchase"),
        ratio_half_up(F.col("_orders"), F.col("Customers"), 1).alias("AvgHistoricalOrders"),
    )


def recency_funnel(customers: DataFrame) -> DataFrame:
    """Customers per recency band, most recent band first, with shares."""
    grouped = customers.groupBy(recency_band(F.col("Recency")).alias("RecencyBucket")).agg(
        F.count(F.lit(1)).alias("Customers"),
        F.min("Recency").alias("_first"),
    )
    return (
        grouped.select(
            "RecencyBucket",
            "Customers",
            _share_of_all("Customers").alias("PctOfCustomers"),
            "_first",
        )
        .orderBy(F.asc_nulls_last("_first"))
        .drop("_first")
    )


def retention_by_customer_age(customers: DataFrame) -> DataFrame:
    """Retention curve: share of customers still active by days since first purchase.

    A customer's age is Tenure + Recency, the whole days from the first
    purchase to the snapshot (flooring each part may make it a day short).
    Ages fall in the recency bands' upper-inclusive edges; a customer is
    still active when not labelled churned. Youngest band first; empty bands
    are absent.
    """
    age = F.col("Tenure") + F.col("Recency")
    grouped = customers.groupBy(recency_band(age).alias("AgeBucket")).agg(
        F.count(F.lit(1)).alias("Customers"),
        F.count_if(F.col("Churned") == 0).alias("ActiveCustomers"),
        F.min(age).alias("_first"),
    )
    return (
        grouped.select(
            "AgeBucket",
            "Customers",
            "ActiveCustomers",
            ratio_half_up(F.lit(100) * F.col("ActiveCustomers"), F.col("Customers"), 1).alias("RetentionPct"),
            "_first",
        )
        .orderBy(F.asc_nulls_last("_first"))
        .drop("_first")
    )


def cohort_retention(customers: DataFrame) -> DataFrame:
    """Acquisition cohorts: customers by month of first purchase, and how many remain active.

    CohortMonth is the first day of the month of FirstPurchase; a customer is
    still active when not labelled churned. Oldest cohort first.
    """
    month = F.trunc(F.col("FirstPurchase").cast("date"), "month").alias("CohortMonth")
    grouped = customers.groupBy(month).agg(
        F.count(F.lit(1)).alias("Customers"),
        F.count_if(F.col("Churned") == 0).alias("ActiveCustomers"),
        F.sum(cents(F.col("Monetary"))).alias("_cents"),
    )
    return grouped.select(
        "CohortMonth",
        "Customers",
        "ActiveCustomers",
        ratio_half_up(F.lit(100) * F.col("ActiveCustomers"), F.col("Customers"), 1).alias("RetentionPct"),
        ratio_half_up(F.col("_cents"), F.lit(100), 0).alias("CohortRevenue"),
    ).orderBy(F.asc_nulls_last("CohortMonth"))


def rfm_matrix(customers: DataFrame) -> DataFrame:
    """Customers and mean spend per (R_Score, F_Score) cell, both descending."""
    grouped = customers.groupBy("R_Score", "F_Score").agg(
        F.count(F.lit(1)).alias("Customers"),
        F.sum(cents(F.col("Monetary"))).alias("_cents"),
    )
    return grouped.select(
        "R_Score",
        "F_Score",
        "Customers",
        ratio_half_up(F.col("_cents"), F.col("Customers") * F.lit(100), 0).alias("AvgMonetary"),
    ).orderBy(F.desc("R_Score"), F.desc("F_Score"))


def share_of_total(customers: DataFrame, by: str = "Country") -> DataFrame:
    """Customers per group and their percent of all customers (1 decimal)."""
    grouped = customers.groupBy(by).agg(F.count(F.lit(1)).alias("Customers"))
    return grouped.select(
        by, "Customers", _share_of_all("Customers").alias("PctOfCustomers")
    ).orderBy(F.desc("Customers"), F.asc_nulls_last(by))


def overall_churn_rate(customers: DataFrame) -> DataFrame:
    """Percent of customers labelled churned (1 decimal); null for no customers."""
    row = customers.agg(
        F.sum("Churned").alias("_churned"), F.count(F.lit(1)).alias("_all")
    )
    return row.select(
        ratio_half_up(F.lit(100) * F.coalesce("_churned", F.lit(0)), F.col("_all"), 1).alias(
            "ChurnRatePct"
        )
    )


def segment_members(customers: DataFrame, segment: str = AT_RISK_HIGH_VALUE) -> DataFrame:
    """All customers of one segment (exact text match): the win-back list."""
    return customers.where(F.col("Segment") == F.lit(segment))


REPORTS = {
    "churn_by_country": churn_by_country,
    "segment_summary": segment_summary,
    "revenue_at_risk": revenue_at_risk,
    "recency_funnel": recency_funnel,
    "rfm_matrix": rfm_matrix,
}

__all__ = [
    "OPEN_BAND",
    "RECENCY_BANDS",
    "REPORTS",
    "churn_by_country",
    "cohort_retention",
    "overall_churn_rate",
    "recency_funnel",
    "retention_by_customer_age",
    "revenue_at_risk",
    "rfm_matrix",
    "segment_members",
    "segment_summary",
    "share_of_total",
]


# ------------------------------------------------- reference SQL (DuckDB)
# The reports as plain SQL over any customer-table subquery, for the tests.
# Rounding half away from zero is written in integer arithmetic.


def half_up_sql(a: str, b: str, places: int) -> str:
    """``a / b`` rounded half away from zero at ``places`` decimals, as a double."""
    s = 10**places
    return (
        f"(CASE WHEN ({b}) > 0 THEN sign({a}) * ((2 * abs({a}) * {s} + ({b})) // (2 * ({b}))) / {s}.0 END)"
    )


_CENTS = "CAST(Monetary * 100 AS BIGINT)"


def churn_by_country_sql(source: str) -> str:
    return f"""
SELECT Country, count(*) AS Customers, CAST(sum(Churned) AS BIGINT) AS ChurnedCustomers,
       {half_up_sql("100 * sum(Churned)", "count(*)", 1)} AS ChurnRatePct,
       {half_up_sql(f"sum({_CENTS})", "100", 0)} AS TotalHistoricalRevenue
FROM ({source}) GROUP BY Country HAVING count(*) >= 20
ORDER BY ChurnRatePct DESC, Country
"""


def segment_summary_sql(source: str) -> str:
    return f"""
SELECT Segment, count(*) AS Customers,
       {half_up_sql("100 * count(*)", f"(SELECT count(*) FROM ({source}))", 1)} AS PctOfCustomers,
       {half_up_sql("sum(Recency)", "count(*)", 0)} AS AvgRecencyDays,
       {half_up_sql(f"sum({_CENTS})", "100", 0)} AS TotalRevenue,
       {half_up_sql("sum(CAST(round(ChurnProbability * 1000) AS BIGINT))", "count(ChurnProbability) * 1000", 3)}
         AS AvgChurnProbability
FROM ({source}) GROUP BY Segment
ORDER BY TotalRevenue DESC, Segment
"""


def revenue_at_risk_sql(source: str) -> str:
    hit = "Segment = 'At-Risk High Value'"
    return f"""
SELECT count(*) FILTER (WHERE {hit}) AS Customers,
       {half_up_sql(f"100 * count(*) FILTER (WHERE {hit})", "count(*)", 1)} AS PctOfCustomerBase,
       {half_up_sql(f"sum({_CENTS}) FILTER (WHERE {hit})", "100", 0)} AS RevenueAtStake,
       {half_up_sql(f"sum(Recency) FILTER (WHERE {hit})", f"count(*) FILTER (WHERE {hit})", 0)}
         AS AvgDaysSinceLastPurchase,
       {half_up_sql(f"sum(Frequency) FILTER (WHERE {hit})", f"count(*) FILTER (WHERE {hit})", 1)}
         AS AvgHistoricalOrders
FROM ({source})
"""


RECENCY_BAND_SQL = """CASE WHEN Recency <= 30 THEN '0-30 days'
            WHEN Recency <= 60 THEN '31-60 days'
            WHEN Recency <= 90 THEN '61-90 days'
            WHEN Recency <= 180 THEN '91-180 days'
            WHEN Recency <= 270 THEN '181-270 days'
            ELSE '271+ days' END"""


def recency_funnel_sql(source: str) -> str:
    return f"""
SELECT {RECENCY_BAND_SQL} AS RecencyBucket, count(*) AS Customers,
       {half_up_sql("100 * count(*)", f"(SELECT count(*) FROM ({source}))", 1)} AS PctOfCustomers
FROM ({source}) GROUP BY 1 ORDER BY min(Recency)
"""


def rfm_matrix_sql(source: str) -> str:
    return f"""
SELECT R_Score, F_Score, count(*) AS Customers,
       {half_up_sql(f"sum({_CENTS})", "count(*) * 100", 0)} AS AvgMonetary
FROM ({source}) GROUP BY R_Score, F_Score ORDER BY R_Score DESC, F_Score DESC
"""


SHARE_OF_TOTAL_SQL = f"""
SELECT Country, count(*) AS Customers,
       {half_up_sql("100 * count(*)", "(SELECT count(*) FROM customer_scores)", 1)} AS PctOfCustomers
FROM customer_scores GROUP BY Country
"""

OVERALL_CHURN_RATE_SQL = f"""
SELECT {half_up_sql("100 * coalesce(sum(Churned), 0)", "count(*)", 1)} AS ChurnRatePct FROM customer_scores
"""

SEGMENT_MEMBERS_SQL = """
SELECT * FROM customer_scores WHERE Segment = 'At-Risk High Value'
"""

RECENCY_BUCKET_SQL = f"""
SELECT CustomerID, Recency, {RECENCY_BAND_SQL} AS RecencyBucket FROM customer_scores
"""

CHURN_BY_COUNTRY_SQL = churn_by_country_sql("SELECT * FROM customer_scores")
SEGMENT_SUMMARY_SQL = segment_summary_sql("SELECT * FROM customer_scores")
REVENUE_AT_RISK_SQL = revenue_at_risk_sql("SELECT * FROM customer_scores")
RECENCY_FUNNEL_SQL = recency_funnel_sql("SELECT * FROM customer_scores")
RFM_MATRIX_SQL = rfm_matrix_sql("SELECT * FROM customer_scores")


def retention_by_customer_age_sql(source: str) -> str:
    band = RECENCY_BAND_SQL.replace("Recency", "(Tenure + Recency)")
    return f"""
SELECT {band} AS AgeBucket, count(*) AS Customers,
       count(*) FILTER (WHERE Churned = 0) AS ActiveCustomers,
       {half_up_sql("100 * count(*) FILTER (WHERE Churned = 0)", "count(*)", 1)} AS RetentionPct
FROM ({source}) GROUP BY 1 ORDER BY min(Tenure + Recency)
"""


RETENTION_BY_CUSTOMER_AGE_SQL = retention_by_customer_age_sql("SELECT * FROM customer_scores")


COHORT_RETENTION_SQL = f"""
SELECT CAST(date_trunc('month', FirstPurchase) AS DATE) AS CohortMonth, count(*) AS Customers,
       count(*) FILTER (WHERE Churned = 0) AS ActiveCustomers,
       {half_up_sql("100 * count(*) FILTER (WHERE Churned = 0)", "count(*)", 1)} AS RetentionPct,
       {half_up_sql(f"sum({_CENTS})", "100", 0)} AS CohortRevenue
FROM customer_scores GROUP BY 1 ORDER BY 1
"""
