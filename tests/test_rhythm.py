"""The purchase forecast against plain formulas for one customer at a time."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from math import exp, lgamma, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators import cleaning, rhythm
from churnlens.plans import buying
from churnlens.plans.from_lines import customer_rollup
from churnlens.plans.lines import clean_lines
from tests.fixtures import DIRTY_LINES, raw_lines


def plain_log_likelihood(parameters, repeats, active, known):
    r, alpha, a, b = parameters
    shared = lgamma(r + repeats) - lgamma(r) + r * log(alpha) + lgamma(a + b) + lgamma(b + repeats) - lgamma(b) - lgamma(a + b + repeats)
    stayed = -(r + repeats) * log(alpha + known)
    if not repeats:
        return shared + stayed
    left = log(a / (b + repeats - 1)) - (r + repeats) * log(alpha + active)
    top = max(stayed, left)
    return shared + top + log(exp(stayed - top) + exp(left - top))


def plain_forecast(parameters, repeats, active, known, horizon=90):
    """The closed form, with its hypergeometric function summed as a series."""
    r, alpha, a, b = parameters
    z, term, series, k = horizon / (alpha + known + horizon), 1.0, 0.0, 0
    while abs(term) > 1e-17 * abs(series) or k < 50:
        series += term
        term *= (r + repeats + k) * (b + repeats + k) / (a + b + repeats - 1 + k) / (k + 1) * z
        k += 1
    stayed = ((alpha + known) / (alpha + known + horizon)) ** (r + repeats)
    purchases = (a + b + repeats - 1) / (a - 1) * (1 - stayed * series)
    odds = a / (b + repeats - 1) * ((alpha + known) / (alpha + active)) ** (r + repeats) if repeats else 0
    return 1 / (1 + odds), purchases / (1 + odds)


@pytest.mark.parametrize("parameters", [(0.24, 4.4, 0.79, 2.4), (1.7, 60.0, 0.3, 0.9), (8.0, 300.0, 2.5, 40.0), (0.5, 1.0, 0.05, 0.4)])
def test_one_history_at_a_time(parameters):
    histories = [(0, 0, 1), (0, 0, 700), (1, 3, 4), (2, 200, 700), (9, 650, 700), (60, 200, 201), (150, 699, 700)]
    repeats, active, known = np.array(histories).T
    likely = rhythm.log_likelihood(np.array([parameters, parameters]), repeats, active, known)
    plain = [plain_log_likelihood(parameters, *h) for h in histories]
    assert likely.tolist() == [pytest.approx(plain, rel=1e-9)] * 2
    found = zip(*rhythm.expected_purchases(parameters, repeats, active, known))
    assert list(found) == [pytest.approx(plain_forecast(parameters, *h), rel=1e-6) for h in histories]


def test_forecast_of_every_customer(spark, data_root):
    source = f"{data_root}/sf0.001"
    days, latest = defaultdict(set), None
    for customer, at in clean_lines(spark, source).select("CustomerID", "InvoiceDate").collect():
        days[customer].add(at.date())
        latest = max(latest or at, at)
    snapshot = (latest + timedelta(days=1)).date()
    histories = {c: (len(d) - 1, (max(d) - min(d)).days, (snapshot - min(d)).days) for c, d in days.items()}
    counted = defaultdict(int)
    for history in histories.values():
        counted[history] += 1
    frame = spark.createDataFrame([(*h, n) for h, n in counted.items()], "repeats long, active_days long, known_days long, customers long")
    parameters = rhythm.fit_buying_rhythm(frame)

    def total(point):
        return sum(plain_log_likelihood(point, *h) for h in histories.values())

    # No step in any direction is likelier.
    best, steps = total(parameters), np.random.default_rng(3).normal(size=(60, 4))
    for size in (0.01, 0.1, 1.0):
        assert all(total(np.array(parameters) * np.exp(size * s)) <= best + 1e-6 for s in steps)

    money = {r["CustomerID"]: float(r["Monetary"]) for r in customer_rollup(spark, source).collect()}
    rows = buying.customer_value_forecast(spark, source).collect()
    assert len(rows) == len(histories) == len({r["CustomerID"] for r in rows})
    same = {}
    for row in rows:
        history = histories[row["CustomerID"]]
        active, purchases = plain_forecast(parameters, *history)
        spend = purchases * money[row["CustomerID"]] / (history[0] + 1)
        assert tuple(row)[1:] == pytest.approx((history[0] + 1, active, purchases, spend), rel=1e-4)
        assert same.setdefault(history, tuple(row)[2:4]) == tuple(row)[2:4]
        assert history[0] or row["ProbActive"] == 1


def test_single_purchases_and_no_lines(spark):
    clean = cleaning.clean_transactions(raw_lines(spark, DIRTY_LINES))
    assert rhythm.customer_value_forecast(clean.where("false")).collect() == []
    once = clean.limit(1)
    (row,) = rhythm.customer_value_forecast(once).collect()
    assert row["PurchaseDays"] == 1 and row["ProbActive"] == 1 and 0 <= row["ExpectedPurchases"] < 0.01
    (row,) = rhythm.customer_value_forecast(once.withColumn("InvoiceDate", F.lit(None).cast("timestamp_ntz"))).collect()
    assert tuple(row)[1:] == (0, None, None, None)
