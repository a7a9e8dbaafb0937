"""Building the customer table from raw invoice lines.

Plan: one scan of the lines yields the price fence (a scalar); a second scan
reduces the lines with a customer id to invoice grain, from which come both
the rollup of the clean lines and every customer's cancellation rate (one
line-grain shuffle). The customer table is then written to the shared
folder: the snapshot, the quintile edges, both global ranks and (later) the
model all reread it, and none of them should replay the line scans.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import ntz_literal
from churnlens.operators import features
from churnlens.operators.cleaning import PriceFence, compute_price_fence
from churnlens.operators.features import (
    ATTACH_CANCELLATION_RATE_SQL,
    attach_cancellation_rate,
    customer_rollup,
    half_even_sql,
    latest_snapshot,
    with_avg_order_value,
    with_churn_label,
    with_recency,
    with_tenure,
)
from churnlens.operators.scoring import (
    assign_segment,
    monetary_score,
    frequency_score,
    recency_score,
)
from churnlens.schema import SEGMENT_COLUMNS
from churnlens.session import materialize


@dataclass
class CustomerBuild:
    """The customer table and the whole-table values it was built with."""

    customers: DataFrame
    fence: PriceFence
    snapshot: datetime | None
    rows: int


def customer_base(lines: DataFrame, fence: PriceFence | None = None) -> tuple[DataFrame, PriceFence]:
    """Rollup columns plus CancellationRate, one row per clean customer."""
    fence = fence if fence is not None else compute_price_fence(lines)
    return features.customer_base(lines, fence), fence


def features_at(base: DataFrame, snapshot: datetime | None) -> DataFrame:
    """Recency, tenure, order value and churn label at the given snapshot."""
    dated = base.withColumn("Snapshot", ntz_literal(snapshot))
    out = with_churn_label(with_avg_order_value(with_tenure(with_recency(dated))))
    return out.drop("Snapshot")


def score_and_segment(
    customers: DataFrame, rows: int
) -> DataFrame:
    """R, F and M scores and the segment, over all given customers."""
    scored = recency_score(customers)
    scored = frequency_score(scored, rows=rows)
    scored = monetary_score(scored, rows=rows)
    return assign_segment(scored)


def segments_from_base(
    base: DataFrame
) -> tuple[DataFrame, datetime | None, int]:
    """Features, scores and segments for a rollup that carries CancellationRate."""
    base = materialize(base)
    snapshot = latest_snapshot(base)
    featured = features_at(base, snapshot)
    rows = base.count()
    segmented = score_and_segment(featured, rows)
    return segmented.select(*SEGMENT_COLUMNS), snapshot, rows


def segments_from_clean(clean: DataFrame, rates: DataFrame | None = None) -> DataFrame:
    """The customer table from clean lines; without rates every rate is 0.0."""
    return segments_from_rollup(customer_rollup(clean), rates)


def segments_from_rollup(rollup: DataFrame, rates: DataFrame | None = None) -> DataFrame:
    """The customer table from a customer rollup; without rates every rate is 0.0."""
    if rates is None:
        base = rollup.withColumn("CancellationRate", F.lit(0.0))
    else:
        base = attach_cancellation_rate(rollup, rates)
    customers, _, _ = segments_from_base(base)
    return customers


def build_customer_segments(
    lines: DataFrame,
    *,
    fence: PriceFence | None = None,
) -> CustomerBuild:
    """The fifteen-column customer table built from raw lines.

    The output does not depend on row order or partitioning: every feature
    is an exact aggregate, and ranks break ties on the customer id.
    """
    base, fence = customer_base(lines, fence)
    customers, snapshot, rows = segments_from_base(base)
    return CustomerBuild(customers, fence, snapshot, rows)


def customer_segments(lines: DataFrame, **kw) -> DataFrame:
    """One row per customer: dates, RFM features, cancellation rate, label, scores, segment."""
    return build_customer_segments(lines, **kw).customers


# ------------------------------------------------- reference SQL (DuckDB)
# The fifteen-column customer table as plain SQL over invoice_lines, for the
# tests. The global windows here are fine for a test oracle; the Spark plan
# above computes the same ranks without them.

CUSTOMER_SEGMENTS_SQL = f"""
WITH base AS ({ATTACH_CANCELLATION_RATE_SQL}),
snap AS (SELECT max(LastPurchase) + INTERVAL 1 DAY AS s FROM base),
feat AS (
  SELECT b.CustomerID, b.LastPurchase, b.FirstPurchase, b.Frequency, b.Monetary, b.Country,
         date_sub('day', b.LastPurchase, snap.s) AS Recency,
         date_sub('day', b.FirstPurchase, b.LastPurchase) AS Tenure,
         CASE WHEN b.Frequency > 0
              THEN {half_even_sql("CAST(b.Monetary * 100 AS BIGINT)", "b.Frequency * 100", 2)} END
           AS AvgOrderValue,
         b.CancellationRate
  FROM base b, snap
),
edges AS (
  SELECT round(quantile_cont(Recency, 0.2), 6) AS e1, round(quantile_cont(Recency, 0.4), 6) AS e2,
         round(quantile_cont(Recency, 0.6), 6) AS e3, round(quantile_cont(Recency, 0.8), 6) AS e4
  FROM feat
),
ranked AS (
  SELECT feat.*,
         row_number() OVER (ORDER BY Frequency, CustomerID) AS rf,
         row_number() OVER (ORDER BY Monetary, CustomerID) AS rm,
         count(*) OVER () AS n
  FROM feat
),
scored AS (
  SELECT ranked.*,
         CAST(5 - (CAST(Recency > e1 AS INT) + CAST(Recency > e2 AS INT)
                 + CAST(Recency > e3 AS INT) + CAST(Recency > e4 AS INT)) AS INTEGER) AS R_Score,
         CAST(greatest(1, (5 * (rf - 1) + n - 2) // (n - 1)) AS INTEGER) AS F_Score,
         CAST(greatest(1, (5 * (rm - 1) + n - 2) // (n - 1)) AS INTEGER) AS M_Score
  FROM ranked, edges
)
SELECT CustomerID, LastPurchase, FirstPurchase, Frequency, Monetary, Country, Recency, Tenure,
       AvgOrderValue, CancellationRate, CAST(Recency > 90 AS INTEGER) AS Churned,
       R_Score, F_Score, M_Score,
       CASE WHEN R_Score >= 4 AND F_Score >= 4 THEN 'Champions'
            WHEN R_Score <= 2 AND F_Score >= 4 AND M_Score >= 4 THEN 'At-Risk High Value'
            WHEN R_Score <= 2 AND F_Score <= 2 THEN 'Hibernating'
            WHEN R_Score >= 4 AND F_Score <= 2 THEN 'New / Low Engagement'
            ELSE 'Regular' END AS Segment
FROM scored
"""

ASSIGN_SEGMENT_SQL = f"""
SELECT CustomerID, R_Score, F_Score, M_Score, Segment FROM ({CUSTOMER_SEGMENTS_SQL})
"""

WIN_BACK_LIST_FROM_LINES_SQL = f"""
SELECT * FROM ({CUSTOMER_SEGMENTS_SQL}) WHERE Segment = 'At-Risk High Value'
"""
