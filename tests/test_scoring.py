"""Quintile scores, segments and reports on hand-built tied customers."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnlens.operators import reports, scoring
from churnlens.operators.scoring import RepeatedEdgeError
from tests.fixtures import tied_customers

EXPECTED = {
    1: (5, 5, 5, "Champions"),
    2: (5, 1, 1, "New / Low Engagement"),
    3: (5, 2, 2, "New / Low Engagement"),
    4: (5, 4, 4, "Champions"),
    5: (4, 2, 3, "New / Low Engagement"),
    6: (3, 3, 3, "Regular"),
    7: (3, 3, 4, "Regular"),
    8: (2, 5, 5, "At-Risk High Value"),
    9: (2, 5, 2, "Regular"),
    10: (1, 1, 1, "Hibernating"),
    11: (1, 4, 5, "At-Risk High Value"),
    12: (1, 1, 1, "Hibernating"),
}


@pytest.fixture(scope="module")
def scored(spark):
    customers = tied_customers(spark)
    out = scoring.recency_score(customers)
    out = scoring.frequency_score(out)
    out = scoring.monetary_score(out)
    return scoring.assign_segment(out).cache()


def test_recency_edges_are_right_closed(spark):
    edges = scoring.recency_edges(tied_customers(spark))
    assert [str(e) for e in edges[1:5]] == ["30.000000", "60.400000", "90.600000", "180.800000"]


def test_scores_and_segments(scored):
    got = {r["CustomerID"]: (r["R_Score"], r["F_Score"], r["M_Score"], r["Segment"]) for r in scored.collect()}
    assert got == EXPECTED


def test_rank_quintiles_for_seven(spark):
    df = spark.createDataFrame([(i, 10) for i in range(1, 8)], "CustomerID bigint, Frequency bigint")
    got = scoring.frequency_score(df).orderBy("CustomerID").collect()
    assert [r["F_Score"] for r in got] == [1, 1, 2, 3, 4, 5, 5]


def test_repeated_edges_fail(spark):
    df = spark.createDataFrame([(i, 5) for i in range(1, 8)], "CustomerID bigint, Recency bigint")
    with pytest.raises(RepeatedEdgeError):
        scoring.recency_score(df)


def test_single_customer_cannot_be_rank_scored(spark):
    df = spark.createDataFrame([(1, 3)], "CustomerID bigint, Frequency bigint")
    with pytest.raises(ValueError):
        scoring.frequency_score(df)


def test_every_score_triple_gets_its_rule(spark):
    triples = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame(triples, "R_Score int, F_Score int, M_Score int")
    for row in scoring.assign_segment(df).collect():
        r, f, m = row["R_Score"], row["F_Score"], row["M_Score"]
        if r >= 4 and f >= 4:
            want = "Champions"
        elif r <= 2 and f >= 4 and m >= 4:
            want = "At-Risk High Value"
        elif r <= 2 and f <= 2:
            want = "Hibernating"
        elif r >= 4 and f <= 2:
            want = "New / Low Engagement"
        else:
            want = "Regular"
        assert row["Segment"] == want


def test_revenue_at_risk_rounds_half_away_from_zero(scored):
    row = tuple(reports.revenue_at_risk(scored).first())
    assert row == (2, 16.7, 3701.0, 181.0, 15.0)


def test_revenue_at_risk_of_empty_segment(scored):
    row = tuple(reports.revenue_at_risk(scored, segment="No Such Segment").first())
    assert row == (0, 0.0, None, None, None)


def test_recency_funnel_order_and_counts(scored):
    rows = reports.recency_funnel(scored).collect()
    assert [r["RecencyBucket"] for r in rows] == [
        "0-30 days", "31-60 days", "61-90 days", "91-180 days", "181-270 days", "271+ days",
    ]
    assert [r["Customers"] for r in rows] == [4, 1, 2, 2, 2, 1]


def test_rfm_matrix_cells_descending(scored):
    rows = reports.rfm_matrix(scored).collect()
    assert len(rows) == 9
    keys = [(r["R_Score"], r["F_Score"]) for r in rows]
    assert keys == sorted(keys, reverse=True)


def test_segment_summary_order_and_mean_probability(scored):
    rows = reports.segment_summary(scored).collect()
    assert [(r["Segment"], r["AvgChurnProbability"]) for r in rows] == [
        ("Champions", 0.02),
        ("At-Risk High Value", 0.75),
        ("Regular", 0.5),
        ("New / Low Engagement", 0.333),
        ("Hibernating", 0.95),
    ]


def test_churn_by_country_keeps_twenty(spark):
    rows = [(i, "Ireland" if i <= 20 else "Spain", i % 2, Decimal(10)) for i in range(1, 40)]
    df = spark.createDataFrame(rows, "CustomerID bigint, Country string, Churned int, Monetary decimal(28,2)")
    got = reports.churn_by_country(df).collect()
    assert [(r["Country"], r["Customers"], r["ChurnRatePct"]) for r in got] == [("Ireland", 20, 50.0)]


def test_share_of_total_adds_to_one_hundred(scored):
    countries = scored.withColumn("Country", F.when(F.col("CustomerID") % 3 == 0, "A").otherwise("B"))
    rows = reports.share_of_total(countries).collect()
    assert round(sum(r["PctOfCustomers"] for r in rows), 1) == 100.0
