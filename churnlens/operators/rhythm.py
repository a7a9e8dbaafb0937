"""What each customer is likely to buy next, judged by their own buying rhythm.

The BG/NBD model: a customer buys at random times at a rate of their own, and
after each purchase may leave for good, with a chance of their own. Rates
follow a gamma distribution (shape r, days alpha), chances a beta distribution
(a, b). Only a customer's repeat purchases, the days from the first to the last
of them and the days since the first matter, so the model is fitted and applied
to distinct histories, however many customers share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.schema import CUSTOMER_MONEY_TYPE
from churnlens.session import materialize

HORIZON_DAYS = 90
HISTORY = ["repeats", "active_days", "known_days"]

_NODES = 64
_MAX_STEPS = 60
_LEAST_GAIN = 1e-12
_DAMPING = (0.0, 1e-3, 1e-2, 1e-1, 1.0, 10.0)
# Largest step, and largest value either way, of a parameter's logarithm.
_STRIDE, _LIMIT = 2.0, 12.0
_PROBE = 1e-3
_AXES = np.eye(4)
_PAIRS = [(i, j) for i in range(4) for j in range(i)]
_BOTH = np.array([_AXES[i] + _AXES[j] for i, j in _PAIRS])
# Points around a place whose values give its gradient and curvature.
_AROUND = _PROBE * np.concatenate([np.zeros((1, 4)), _AXES, -_AXES, _BOTH, -_BOTH])


def _rising(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Logarithm of start (start + 1) ... over ``count`` factors; one row for each start."""
    factors = np.log(start[:, None] + np.arange(count.max(initial=0)))
    return np.concatenate([np.zeros((len(start), 1)), np.cumsum(factors, axis=1)], axis=1)[:, count]


def _left_odds(r, alpha, a, b, repeats, active_days, known_days) -> np.ndarray:
    """Logarithm of the odds that a customer has left since the last purchase; none has before a repeat."""
    again = np.maximum(repeats, 1)
    odds = np.log(a) - np.log(b + again - 1) + (r + repeats) * (np.log(alpha + known_days) - np.log(alpha + active_days))
    return np.where(repeats > 0, odds, -np.inf)


def log_likelihood(parameters: np.ndarray, repeats: np.ndarray, active_days: np.ndarray, known_days: np.ndarray) -> np.ndarray:
    """Log-likelihood of each history (columns) under each row (r, alpha, a, b) of ``parameters``."""
    r, alpha, a, b = parameters.T
    one, two, three, four = parameters.T[:, :, None]
    stays = _rising(r, repeats) + one * np.log(two) - (one + repeats) * np.log(two + known_days)
    chances = _rising(b, repeats) - _rising(a + b, repeats)
    return stays + chances + np.logaddexp(0, _left_odds(one, two, three, four, repeats, active_days, known_days))


def _mean_log_likelihoods(histories: DataFrame, parameters: np.ndarray, customers: int) -> np.ndarray:
    """Mean log-likelihood of all customers under each row of ``parameters``, in one pass."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = log_likelihood(parameters, *(batch[c].to_numpy() for c in HISTORY))
            yield pd.DataFrame({"row": np.arange(len(parameters)), "value": values @ batch["customers"].to_numpy()})

    sums = histories.mapInPandas(score, "row int, value double").groupBy("row").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(sums.collect())]) / customers


def _steps(values: np.ndarray) -> np.ndarray:
    """Uphill steps from a place, by Newton's method with different damping, from the values around it."""
    here, up, down = values[0], values[1:5], values[5:9]
    gradient = (up - down) / (2 * _PROBE)
    curvature = np.diag(up - 2 * here + down)
    for (i, j), both, neither in zip(_PAIRS, values[9:15], values[15:]):
        curvature[i, j] = curvature[j, i] = (both + neither + 2 * here - up[i] - up[j] - down[i] - down[j]) / 2
    bends, axes = np.linalg.eigh(curvature / _PROBE**2)
    steps = np.array([axes @ (axes.T @ gradient / (np.abs(bends) + damping + 1e-9)) for damping in _DAMPING])
    return steps / np.maximum(1, np.abs(steps).max(axis=1, keepdims=True) / _STRIDE)


def fit_buying_rhythm(histories: DataFrame) -> tuple[float, float, float, float] | None:
    """The parameters r, alpha, a and b under which the histories are likeliest; None without customers.

    ``histories`` has the columns of ``HISTORY`` and the number of customers
    of each. Every step is one pass over it, which tries several step lengths.
    """
    total = histories.agg(
        F.sum("customers").alias("customers"),
        F.sum(F.col("customers") * F.col("repeats")).alias("repeats"),
        F.sum(F.col("customers") * F.col("known_days")).alias("days"),
    ).first()
    if not total["customers"]:
        return None
    tried = np.log([[1.0, total["days"] / max(1, total["repeats"]), 1.0, 1.0]])
    best, place = -np.inf, tried[0]
    for _ in range(_MAX_STEPS):
        around = np.exp(tried[:, None] + _AROUND)
        values = _mean_log_likelihoods(histories, around.reshape(-1, 4), total["customers"]).reshape(len(tried), -1)
        top = values[:, 0].argmax()
        gain = values[top, 0] - best
        if gain > 0:
            best, place = values[top, 0], tried[top]
        if gain < _LEAST_GAIN:
            break
        tried = np.clip(place + _steps(values[top]), -_LIMIT, _LIMIT)
    return tuple(np.exp(place).tolist())


def _chances_of_leaving(a: float, b: float) -> tuple[np.ndarray, np.ndarray]:
    """Points and weights that give means over a beta distribution (Gauss-Jacobi quadrature)."""
    k, total = np.arange(1, _NODES), a + b - 2
    middle = np.append((a - b) / (a + b), (a - b) * total / ((2 * k + total) * (2 * k + total + 2)))
    # The first factor (k + total) / (2k + total - 1) is 1, also where both are zero.
    ratio = np.append(1.0, (k[1:] + total) / (2 * k[1:] + total - 1))
    beside = 4 * k * (k + a - 1) * (k + b - 1) * ratio / ((2 * k + total) ** 2 * (2 * k + total + 1))
    points, vectors = np.linalg.eigh(np.diag(middle) + np.diag(np.sqrt(beside), -1))
    return np.maximum((1 + points) / 2, 1e-12), vectors[0] ** 2


def expected_purchases(
    parameters: tuple[float, float, float, float],
    repeats: np.ndarray,
    active_days: np.ndarray,
    known_days: np.ndarray,
    horizon: int = HORIZON_DAYS,
) -> tuple[np.ndarray, np.ndarray]:
    """For each history, the chance to be active still and the purchases expected in the next ``horizon`` days."""
    r, alpha, a, b = parameters
    active = 1 / (1 + np.exp(_left_odds(r, alpha, a, b, repeats, active_days, known_days)))
    expected = np.zeros(len(repeats))
    for count in np.unique(repeats):
        same = repeats == count
        chance, weight = _chances_of_leaving(a, b + count)
        ahead = np.log1p(chance * (horizon / (alpha + known_days[same]))[:, None])
        expected[same] = (-np.expm1(-(r + count) * ahead) / chance) @ weight
    return active, active * expected


def customer_value_forecast(clean: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Purchases and spend to expect from each customer in the ``horizon`` days after the snapshot.

    Purchases are days with a purchase. ProbActive is the chance that the
    customer has not left for good. A customer without any dated line has no
    history and gets nulls.
    """
    days = clean.groupBy("CustomerID", F.to_date("InvoiceDate").alias("day")).agg(F.sum("LineTotal").alias("spend"))
    customers = materialize(
        days.groupBy("CustomerID").agg(
            F.count("day").alias("PurchaseDays"), F.min("day").alias("first"), F.max("day").alias("last"),
            F.sum("spend").cast(CUSTOMER_MONEY_TYPE).alias("Monetary"),
        )
    )
    snapshot = F.date_add(F.lit(customers.agg(F.max("last")).first()[0]).cast("date"), 1)
    known = customers.withColumns({
        "repeats": F.col("PurchaseDays") - 1,
        "active_days": F.date_diff("last", "first").cast("long"), "known_days": F.date_diff(snapshot, "first").cast("long"),
    })
    histories = materialize(known.where("PurchaseDays > 0").groupBy(*HISTORY).agg(F.count(F.lit(1)).alias("customers")))
    parameters = fit_buying_rhythm(histories)

    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            active, expected = expected_purchases(parameters, *(batch[c].to_numpy() for c in HISTORY), horizon)
            yield batch[HISTORY].assign(ProbActive=active, ExpectedPurchases=expected)

    columns = ", ".join(f"{c} long" for c in HISTORY)
    forecasts = histories.mapInPandas(forecast, f"{columns}, ProbActive double, ExpectedPurchases double")
    spend = F.col("ExpectedPurchases") * F.col("Monetary").cast("double") / F.col("PurchaseDays")
    return known.join(forecasts, HISTORY, "left").select(
        "CustomerID", "PurchaseDays", "ProbActive", "ExpectedPurchases", spend.alias("ExpectedSpend")
    )
