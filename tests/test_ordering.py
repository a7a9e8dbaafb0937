"""The range-based global order equals a single-task window, whatever the ranges."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnlens.operators.ordering import exact_quantiles, global_rank, running_totals


def _reference_rank(df, keys):
    return {r["CustomerID"]: r["expected"] for r in df.withColumn(
        "expected", F.row_number().over(Window.orderBy(*keys))
    ).collect()}


@pytest.mark.parametrize("count", [1, 3, 17, 300])
def test_rank_matches_window(spark, partitions, count):
    partitions(count)
    rng = np.random.default_rng(5)
    rows = [(int(i), int(v)) for i, v in zip(rng.permutation(200) + 1, rng.integers(0, 6, 200))]
    df = spark.createDataFrame(rows, "CustomerID bigint, Frequency bigint").repartition(7)
    keys = ["Frequency", "CustomerID"]
    got = {r["CustomerID"]: r["Rank"] for r in global_rank(df, keys).collect()}
    assert got == _reference_rank(df, keys)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    values=st.lists(st.decimals(min_value=-50, max_value=50, places=2), min_size=1, max_size=60),
    count=st.integers(min_value=1, max_value=20),
)
def test_rank_on_decimal_keys(spark, partitions, values, count):
    partitions(count)
    rows = [(i + 1, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "CustomerID bigint, Monetary decimal(28,2)")
    keys = ["Monetary", "CustomerID"]
    got = {r["CustomerID"]: r["Rank"] for r in global_rank(df, keys).collect()}
    assert got == _reference_rank(df, keys)


def test_running_totals_of_weights(spark):
    rows = [(v, w) for v, w in [(3, 2), (1, 5), (2, 1), (5, 4), (4, 3)]]
    df = spark.createDataFrame(rows, "value bigint, weight bigint")
    got = {r["value"]: r["upto"] for r in running_totals(df, ["value"], {"upto": F.col("weight")}).collect()}
    assert got == {1: 5, 2: 6, 3: 8, 4: 11, 5: 15}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    values=st.lists(st.integers(min_value=0, max_value=400), min_size=1, max_size=80),
    count=st.integers(min_value=1, max_value=20),
)
def test_exact_quantiles_match_numpy(spark, partitions, values, count):
    partitions(count)
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    probs = [0.0, 0.2, 0.25, 0.4, 0.6, 0.75, 0.8, 1.0]
    got = exact_quantiles(df, "x", probs)
    want = np.quantile(np.array(values, dtype=float), probs)
    assert [float(g) for g in got] == pytest.approx(list(want), abs=1e-9)


def test_exact_quantiles_are_exact_decimals(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ["1", "2", "3", "10"]], "p decimal(18,4)")
    assert exact_quantiles(df, "p", [0.25, 0.75]) == [Decimal("1.75"), Decimal("4.75")]


def test_exact_quantiles_of_nothing(spark):
    df = spark.createDataFrame([(None,)], "p decimal(18,4)")
    assert exact_quantiles(df, "p", [0.5]) == [None]
