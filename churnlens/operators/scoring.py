"""Quintile scores, segments and recency bands.

Recency is scored by quintiles of its *values* (equal values share a score);
frequency and spend are scored by quintiles of their *rank* (ties broken by
customer id, so equal values may score differently). Both need whole-table
order statistics, which come from :mod:`churnlens.operators.ordering` and
never sort the customer table in one task.
"""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions import integral_div
from churnlens.operators.ordering import exact_quantiles, global_rank

QUINTILES = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]

DEFAULT_SEGMENT = "Regular"
AT_RISK_HIGH_VALUE = "At-Risk High Value"

# Recency bands, upper-inclusive, most recent first; anything above the last
# edge (and a null recency) falls in the open band.
RECENCY_BANDS = [
    (30, "0-30 days"),
    (60, "31-60 days"),
    (90, "61-90 days"),
    (180, "91-180 days"),
    (270, "181-270 days"),
]
OPEN_BAND = "271+ days"


class TooFewCustomersError(ValueError):
    """There are not enough customers to rank into quintiles."""


class RepeatedEdgeError(ValueError):
    """Two quintile edges coincide, so the bins are not well defined."""


def recency_edges(customers: DataFrame) -> list[Decimal]:
    """Exact interpolated Recency quantiles at 0, .2, .4, .6, .8 and 1 (6 decimals).

    Raises :class:`RepeatedEdgeError` when two of the six edges are equal.
    """
    raw = exact_quantiles(customers, "Recency", QUINTILES)
    if any(e is None for e in raw):
        raise RepeatedEdgeError("no Recency values to score")
    edges = [e.quantize(Decimal("0.000001"), rounding=ROUND_HALF_EVEN) for e in raw]
    if len(set(edges)) != len(edges):
        raise RepeatedEdgeError(f"repeated quintile edges: {[str(e) for e in edges]}")
    return edges


def score_by_edges(value: Column, inner_edges: list) -> Column:
    """5 minus the number of inner edges strictly below the value (right-closed bins)."""
    below = sum((value > F.lit(e)).cast("int") for e in inner_edges)
    return (F.lit(5) - below).cast("int")


def recency_score(customers: DataFrame, edges: list[Decimal] | None = None) -> DataFrame:
    """Add R_Score: 5 (most recent) to 1 by exact quintiles of Recency values."""
    edges = edges if edges is not None else recency_edges(customers)
    return customers.withColumn("R_Score", score_by_edges(F.col("Recency"), edges[1:5]))


def approx_recency_edges(customers: DataFrame, accuracy: int = 1000) -> list[float]:
    """Inner quintile edges of Recency from one sketch aggregation (rank error n / accuracy)."""
    row = customers.agg(
        F.percentile_approx("Recency", [0.2, 0.4, 0.6, 0.8], accuracy).alias("edges")
    ).first()
    return list(row["edges"] or [])


def approx_recency_score(customers: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Add R_Score from approximate quintile edges; repeated edges are allowed.

    The edges come from a mergeable sketch, so no histogram of the values is
    built; a score can differ from the exact one only for a value between an
    approximate edge and the matching exact edge.
    """
    edges = approx_recency_edges(customers, accuracy)
    if not edges:
        return customers.withColumn("R_Score", F.lit(None).cast("int"))
    return customers.withColumn("R_Score", score_by_edges(F.col("Recency"), edges))


def quintile_of_rank(rank: Column, n: int) -> Column:
    """max(1, ceil(5 (r - 1) / (n - 1))) in integer arithmetic."""
    if n < 2:
        raise TooFewCustomersError("rank quintiles need at least two customers")
    numerator = F.lit(5) * (rank - F.lit(1)) + F.lit(n - 2)
    return F.greatest(F.lit(1), integral_div(numerator, F.lit(n - 1))).cast("int")


def rank_score(
    customers: DataFrame,
    value: str,
    score_col: str,
    *,
    rows: int | None = None,
) -> DataFrame:
    """Add ``score_col``: quintile of the rank of ``value`` (ties by CustomerID)."""
    n = rows if rows is not None else customers.count()
    ranked = global_rank(
        customers, [value, "CustomerID"], "__rank"
    )
    return ranked.withColumn(score_col, quintile_of_rank(F.col("__rank"), n)).drop("__rank")


def frequency_rank(customers: DataFrame) -> DataFrame:
    """CustomerID, Frequency and its 1-based global rank, ties by CustomerID."""
    base = customers.select("CustomerID", "Frequency")
    return global_rank(base, ["Frequency", "CustomerID"], "Rank")


def frequency_score(customers: DataFrame, **kw) -> DataFrame:
    """Add F_Score: quintile of the rank in Frequency."""
    return rank_score(customers, "Frequency", "F_Score", **kw)


def monetary_score(customers: DataFrame, **kw) -> DataFrame:
    """Add M_Score: quintile of the rank in Monetary."""
    return rank_score(customers, "Monetary", "M_Score", **kw)


def segment_of(r: Column, f: Column, m: Column) -> Column:
    """The first segment rule that holds, as a ``CASE`` expression."""
    return (
        F.when((r >= 4) & (f >= 4), "Champions")
        .when((r <= 2) & (f >= 4) & (m >= 4), AT_RISK_HIGH_VALUE)
        .when((r <= 2) & (f <= 2), "Hibernating")
        .when((r >= 4) & (f <= 2), "New / Low Engagement")
        .otherwise(DEFAULT_SEGMENT)
    )


def assign_segment(scored: DataFrame) -> DataFrame:
    """Add Segment from R_Score, F_Score and M_Score."""
    return scored.withColumn(
        "Segment", segment_of(F.col("R_Score"), F.col("F_Score"), F.col("M_Score"))
    )


def recency_band(recency: Column) -> Column:
    """Upper-inclusive recency band label."""
    expr = None
    for edge, label in RECENCY_BANDS:
        test = recency <= F.lit(edge)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(OPEN_BAND))


def recency_bucket(customers: DataFrame) -> DataFrame:
    """CustomerID, Recency and RecencyBucket."""
    return customers.select(
        "CustomerID", "Recency", recency_band(F.col("Recency")).alias("RecencyBucket")
    )


# ------------------------------------------------- reference SQL (DuckDB)
# Scores over the published customer table, for the tests.

FREQUENCY_RANK_SQL = """
SELECT CustomerID, Frequency, row_number() OVER (ORDER BY Frequency, CustomerID) AS Rank
FROM customer_scores
"""

RECENCY_SCORE_SQL = """
WITH e AS (
  SELECT round(quantile_cont(Recency, 0.2), 6) AS e1, round(quantile_cont(Recency, 0.4), 6) AS e2,
         round(quantile_cont(Recency, 0.6), 6) AS e3, round(quantile_cont(Recency, 0.8), 6) AS e4
  FROM customer_scores
)
SELECT CustomerID, Recency,
       CAST(5 - (CAST(Recency > e1 AS INT) + CAST(Recency > e2 AS INT)
               + CAST(Recency > e3 AS INT) + CAST(Recency > e4 AS INT)) AS INTEGER) AS R_Score
FROM customer_scores, e
"""


def _rank_score_sql(value: str, score: str) -> str:
    return f"""
SELECT CustomerID, {value},
       CAST(greatest(1, (5 * (row_number() OVER (ORDER BY {value}, CustomerID) - 1)
                         + count(*) OVER () - 2) // (count(*) OVER () - 1)) AS INTEGER) AS {score}
FROM customer_scores
"""


FREQUENCY_SCORE_SQL = _rank_score_sql("Frequency", "F_Score")
MONETARY_SCORE_SQL = _rank_score_sql("Monetary", "M_Score")
