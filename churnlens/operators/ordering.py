"""Global order without a single-task window.

Spark's window without ``partitionBy`` sends every row to one task. Here rows
are range-partitioned on their keys, sorted within partitions and written
once with their place in the partition; the totals of the partitions before
give each partition its offset. One path serves every size: the number of
partitions is the session's ``spark.sql.shuffle.partitions``, and only one row
per partition reaches the driver.

Keys must be non-null and, for ranks, unique (callers add the customer id as a
tie-break), so a heavily repeated value never forms one oversized range.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import materialize

_PLACE = "__place"
_PART = "__part"
# monotonically_increasing_id holds the partition above these bits, the row below.
_ROW_BITS = 33


def _in_order(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """The rows written in key order, with their partition and their place in it (from 0)."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(partitions, *order_by).sortWithinPartitions(*order_by)
    written = materialize(ordered.withColumn(_PLACE, F.monotonically_increasing_id()))
    return written.withColumn(_PART, F.shiftright(_PLACE, _ROW_BITS).cast("int")).withColumn(
        _PLACE, F.col(_PLACE).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )


def _offsets(placed: DataFrame, totals: dict[str, Column]) -> dict[str, list]:
    """For each total, its sum over all partitions before each partition."""
    found = {
        r[_PART]: r
        for r in placed.groupBy(_PART).agg(*[F.sum(value).alias(name) for name, value in totals.items()]).collect()
    }
    offsets: dict[str, list] = {name: [0] for name in totals}
    for part in range(max(found, default=-1) + 1):
        for name, before in offsets.items():
            before.append(before[-1] + ((found[part][name] or 0) if part in found else 0))
    return offsets


def _offset(values: list) -> Column:
    return F.get(F.array(*[F.lit(v) for v in values]), F.col(_PART))


def running_totals(df: DataFrame, order_by: Sequence[str], totals: dict[str, Column]) -> DataFrame:
    """Add inclusive running sums of ``totals`` in ascending ``order_by`` order.

    ``order_by`` must be non-null and should be unique; rows with equal keys
    get running sums in an arbitrary but consistent order.
    """
    placed = _in_order(df, order_by)
    offsets = _offsets(placed, totals)
    window = Window.partitionBy(_PART).orderBy(_PLACE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {name: _offset(offsets[name]) + F.sum(value).over(window) for name, value in totals.items()}
    return placed.withColumns(sums).drop(_PART, _PLACE)


def global_rank(df: DataFrame, order_by: Sequence[str], rank_col: str = "Rank") -> DataFrame:
    """Add a 1-based position in ascending ``order_by`` order (keys unique)."""
    placed = _in_order(df, order_by)
    before = _offsets(placed, {rank_col: F.lit(1)})[rank_col]
    return placed.withColumn(rank_col, (_offset(before) + F.col(_PLACE) + 1).cast("long")).drop(_PART, _PLACE)


def exact_quantiles(df: DataFrame, column: str, probabilities: Sequence[float]) -> list[Decimal | None]:
    """Exact linearly interpolated quantiles of a numeric column.

    The q-quantile of n sorted values sits at position ``1 + (n - 1) q``;
    between two order statistics the value is interpolated. Only a histogram
    of distinct values is ordered, and only the rows bracketing the wanted
    positions reach the driver. Values are returned as exact decimals; all
    are None when the column has no non-null value.
    """
    ones = df.select(F.col(column).alias("value"), F.lit(1).alias("weight"))
    return quantiles_of_histogram(ones, "value", "weight", probabilities)


def quantiles_of_histogram(
    counts: DataFrame, value: str, weight: str, probabilities: Sequence[float]
) -> list[Decimal | None]:
    """Exact quantiles from (value, count) rows; a value may appear in several rows."""
    known = counts.where(F.col(value).isNotNull())
    hist = known.groupBy(F.col(value).alias("value")).agg(F.sum(weight).cast("long").alias("weight"))
    placed = _in_order(hist, ["value"])
    before = _offsets(placed, {"weight": F.col("weight")})["weight"]
    n = before[-1]
    if not n:
        return [None for _ in probabilities]
    positions = _positions(n, probabilities)
    # Only partitions that hold a wanted position are summed row by row.
    wanted = [p for p in range(len(before) - 1) if any(before[p] < x <= before[p + 1] for x in positions)]
    window = Window.partitionBy(_PART).orderBy(_PLACE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = placed.where(F.col(_PART).isin(wanted)).withColumn("upto", _offset(before) + F.sum("weight").over(window))
    hit = F.lit(False)
    for p in positions:
        hit = hit | ((F.col("upto") - F.col("weight") < p) & (F.col("upto") >= p))
    rows = upto.where(hit).select("value", "weight", "upto").collect()
    return _interpolate([(r["value"], r["weight"], r["upto"]) for r in rows], n, probabilities)


def _bounds(n: int, q: float) -> tuple[int, int, Fraction]:
    exact = Fraction(1) + (n - 1) * Fraction(str(q))
    lo = math.floor(exact)
    return lo, math.ceil(exact), exact - lo


def _positions(n: int, probabilities: Sequence[float]) -> set[int]:
    positions: set[int] = set()
    for q in probabilities:
        lo, hi, _ = _bounds(n, q)
        positions.update((lo, hi))
    return positions


def _interpolate(rows: list[tuple], n: int, probabilities: Sequence[float]) -> list[Decimal]:
    """Quantiles from (value, weight, running total) rows covering the wanted positions."""

    def at(position: int) -> Decimal:
        for value, weight, upto in rows:
            if upto - weight < position <= upto:
                return value if isinstance(value, Decimal) else Decimal(value)
        raise RuntimeError(f"order statistic {position} not found")

    out = []
    for q in probabilities:
        lo, hi, frac = _bounds(n, q)
        low, high = at(lo), at(hi)
        out.append(low + (high - low) * Decimal(frac.numerator) / Decimal(frac.denominator))
    return out
