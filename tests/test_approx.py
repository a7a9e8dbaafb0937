"""Approximate variants stay within their stated error bounds."""

from __future__ import annotations

import numpy as np

from churnlens.operators import cleaning, scoring
from churnlens.plans import lines, published
from churnlens.sources.tables import read_customer_scores, read_invoice_lines


def _rank_ok(values: np.ndarray, estimate: float, q: float, slack: float) -> bool:
    n = len(values)
    below = int(np.sum(values < estimate))
    at_or_below = int(np.sum(values <= estimate))
    return below <= q * (n - 1) + slack * n and at_or_below >= q * (n - 1) - slack * n


def test_approx_fence_quartiles_are_within_rank_error(spark, data_root):
    source = f"{data_root}/sf0.01"
    row = lines.approx_price_fence(spark, source).first()
    prices = np.array([
        float(r["UnitPrice"])
        for r in cleaning.fence_candidates(read_invoice_lines(spark, source)).select("UnitPrice").collect()
        if r["UnitPrice"] is not None
    ])
    assert _rank_ok(prices, row["P25"], 0.25, 0.001)
    assert _rank_ok(prices, row["P75"], 0.75, 0.001)
    assert row["Upper"] == row["P75"] + 3 * (row["P75"] - row["P25"])


def test_approx_recency_scores_differ_only_near_edges(spark, data_root):
    source = f"{data_root}/sf0.01"
    customers = read_customer_scores(spark, source).select("CustomerID", "Recency")
    approx_edges = scoring.approx_recency_edges(customers)
    exact_edges = [float(e) for e in scoring.recency_edges(customers)[1:5]]
    recencies = np.array([r["Recency"] for r in customers.collect()], dtype=float)
    for q, edge in zip((0.2, 0.4, 0.6, 0.8), approx_edges):
        assert _rank_ok(recencies, edge, q, 0.01)
    approx = {r["CustomerID"]: r["R_Score"] for r in published.approx_recency_score(spark, source).collect()}
    exact = {r["CustomerID"]: (r["Recency"], r["R_Score"]) for r in published.recency_score(spark, source).collect()}
    assert set(approx) == set(exact)
    for cid, (recency, score) in exact.items():
        if approx[cid] != score:
            assert abs(approx[cid] - score) == 1
            assert any(min(a, e) <= recency <= max(a, e) for a, e in zip(approx_edges, exact_edges))


def test_approx_profile_is_close_and_exact_when_small(spark, data_root):
    for scale in ("sf0.001", "sf0.01"):
        source = f"{data_root}/{scale}"
        approx = lines.approx_dataset_profile(spark, source).first()
        exact = lines.dataset_profile(spark, source).first()
        assert (approx["Rows"], approx["FirstDate"], approx["LastDate"]) == (
            exact["Rows"], exact["FirstDate"], exact["LastDate"],
        )
        assert abs(approx["Customers"] - exact["Customers"]) <= 0.05 * exact["Customers"]
        if exact["Customers"] <= 100:
            assert approx["Customers"] == exact["Customers"]


def test_approx_recency_score_allows_repeated_edges(spark):
    df = spark.createDataFrame([(i, 5) for i in range(1, 8)], "CustomerID bigint, Recency bigint")
    assert {r["R_Score"] for r in scoring.approx_recency_score(df).collect()} == {5}


def test_approx_profile_sketch_path_is_within_five_percent(spark, data_root):
    source = f"{data_root}/sf0.01"
    clean = lines.clean_lines(spark, source)
    sketch = cleaning.approx_dataset_profile(clean).first()
    exact = cleaning.dataset_profile(clean).first()
    assert sketch["Rows"] == exact["Rows"]
    assert abs(sketch["Customers"] - exact["Customers"]) <= 0.05 * exact["Customers"]
