"""Buying behaviour against reference SQL and small known cases."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction
from itertools import combinations

import pytest

from churnlens.operators import activity, baskets, cleaning, returns
from churnlens.plans import buying
from churnlens.plans.from_lines import customer_segments
from churnlens.plans.lines import clean_lines
from churnlens.session import materialize
from churnlens.sources.tables import read_invoice_lines
from tests.fixtures import DIRTY_LINES, raw_lines
from tests.helpers import duckdb_rows, rows_of

JOBS = {
    "product_bundles": (buying.product_bundles, baskets.PRODUCT_BUNDLES_SQL),
    "next_purchase_curve": (buying.next_purchase_curve, activity.NEXT_PURCHASE_CURVE_SQL),
    "monthly_customer_flow": (buying.monthly_customer_flow, activity.MONTHLY_CUSTOMER_FLOW_SQL),
    "price_fence_review": (buying.price_fence_review, cleaning.PRICE_FENCE_REVIEW_SQL),
}


def rounded(rows):
    """Rows in order, with floats cut to twelve digits: sums and products may be taken in another order."""
    return sorted((tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row), n) for row, n in rows.items())


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, data_root, scale, name):
    job, sql = JOBS[name]
    source = f"{data_root}/{scale}"
    found = rounded(rows_of(job(spark, source)))
    assert found and found == rounded(duckdb_rows(source, sql))


def test_flow_adds_up_and_ends_with_the_customers_not_churned(spark, data_root):
    source = f"{data_root}/sf0.01"
    flow = sorted(buying.monthly_customer_flow(spark, source).collect(), key=lambda r: r["Month"])
    for row, after in zip(flow, [*flow[1:], None]):
        assert row["ActiveAtEnd"] == row["ActiveAtStart"] + row["NewCustomers"] + row["WonBack"] - row["Lapsed"]
        assert after is None or after["ActiveAtStart"] == row["ActiveAtEnd"]
    assert flow[-1]["ActiveAtEnd"] == customer_segments(spark, source).where("Churned = 0").count()


def test_support_limit_is_exact(spark):
    rows = [(str(i), "A", 1) for i in range(700)] + [(str(i), "B", 1) for i in range(7)] + [(str(i), "C", 1) for i in range(6)]
    clean = spark.createDataFrame([*rows, *rows, (None, "C", 1), ("0", "SHIP", 1)], "InvoiceNo string, StockCode string, Quantity int")
    assert [tuple(r) for r in baskets.product_bundles(clean).collect()] == [(["A", "B"], 7, 1.0, pytest.approx(1.0))]
    assert baskets.product_bundles(clean, Fraction(6, 700)).count() == 4


def test_common_sets_match_brute_force_and_equal_baskets_count_once(spark, monkeypatch):
    draw = random.Random(1)
    lists = [draw.sample("ABCDEFG", draw.randint(0, 7)) for _ in range(60)]
    counts = Counter(s for b in lists for n in range(1, 8) for s in combinations(sorted(b), n))
    written = []
    monkeypatch.setattr(baskets, "materialize", lambda df: written.append(materialize(df)) or written[-1])
    sizes = []
    for copies in (1, 5):
        written.clear()
        found = baskets.frequent_sets(spark.createDataFrame([(b,) for b in lists * copies], "items array<string>"), 9 * copies)
        assert {tuple(r["items"]): r["freq"] for r in found.collect()} == {s: n * copies for s, n in counts.items() if n >= 9}
        sizes.append([df.count() for df in written])
    assert sizes[0] == sizes[1]


def test_no_lines_no_rows(spark):
    empty = cleaning.clean_transactions(raw_lines(spark, DIRTY_LINES)).where("false")
    for job in (baskets.product_bundles, activity.next_purchase_curve, activity.monthly_customer_flow):
        assert job(empty).count() == 0
    assert cleaning.price_fence_review(raw_lines(spark, [])).count() == 0


def test_months_without_lines_are_listed(spark):
    row = ("1", "A", "MUG", 1, None, "2.00", "7", "Spain")
    lines = raw_lines(spark, [(*row[:4], day, *row[5:]) for day in ("01/31/2011 10:00", "06/01/2011 10:00")])
    found = [tuple(r)[:-1] for r in sorted(activity.monthly_customer_flow(cleaning.clean_transactions(lines)).collect())]
    start = [date(2011, m, 1) for m in range(1, 7)]
    assert found == [
        (start[0], 0, 1, 0, 0, 1), (start[1], 1, 0, 0, 0, 1), (start[2], 1, 0, 0, 0, 1),
        (start[3], 1, 0, 0, 0, 1), (start[4], 1, 0, 0, 1, 0), (start[5], 0, 0, 1, 0, 1),
    ]


def plain_returns(clean, lines):
    """Units are matched one at a time, by going through all of a customer's purchases for each return."""
    left, spend, found = defaultdict(list), Counter(), defaultdict(lambda: [0, Decimal(0), 0])
    for r in clean:
        left[r["CustomerID"], r["StockCode"]].append([r["InvoiceDate"], r["UnitPrice"], r["Quantity"]])
        spend[r["CustomerID"]] += r["LineTotal"]
    back = [r for r in lines if (r["InvoiceNo"] or "").startswith("C") and (r["Quantity"] or 0) < 0 and (r["CustomerID"] or "").strip()]
    for r in sorted(back, key=lambda r: datetime.strptime(r["InvoiceDate"], "%m/%d/%Y %H:%M")):
        customer, at = int(r["CustomerID"]), datetime.strptime(r["InvoiceDate"], "%m/%d/%Y %H:%M")
        for _ in range(-r["Quantity"]):
            open_ = [p for p in left[customer, r["StockCode"]] if p[2] and p[0] <= at]
            if open_:
                last = max(open_)
                last[2] -= 1
                found[customer][0] += 1
                found[customer][1] += last[1]
            else:
                found[customer][2] += 1
    cents = lambda v: v.quantize(Decimal("0.01"), ROUND_HALF_EVEN)
    return {c: (s, found[c][0], cents(found[c][1]), found[c][2], s - cents(found[c][1])) for c, s in spend.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_returns_match_a_plain_version(spark, data_root, scale):
    source = f"{data_root}/{scale}"
    found = buying.net_spend_after_returns(spark, source).collect()
    expected = plain_returns(clean_lines(spark, source).collect(), read_invoice_lines(spark, source).collect())
    assert len(found) == len(expected) and {r[0]: tuple(r)[1:] for r in found} == expected


def test_returns_take_the_latest_and_dearest_first(spark):
    rows = [
        ("1", "A", "MUG", 2, "01/01/2011 10:00", "1.00", "7", "Spain"), ("2", "A", "MUG", 1, "01/02/2011 10:00", "3.00", "7", "Spain"),
        ("3", "A", "MUG", 1, "01/02/2011 10:00", "2.00", "7", "Spain"), ("C4", "A", "MUG", -3, "01/02/2011 10:00", "9.00", " 7", "Spain"),
        ("5", "A", "MUG", 5, "01/03/2011 10:00", "4.00", "7", "Spain"), ("C6", "B", "CUP", -2, "01/03/2011 10:00", "9.00", "7", "Spain"),
        ("C7", "A", "MUG", -1, "01/03/2011 10:00", "9.00", "8", "Spain"), ("c8", "A", "MUG", -1, "01/04/2011 10:00", "9.00", "7", "Spain"),
    ]
    lines = raw_lines(spark, rows)
    found = returns.net_spend_after_returns(cleaning.clean_transactions(lines), lines).collect()
    assert [tuple(r) for r in found] == [(7, Decimal("27.00"), 3, Decimal("6.00"), 2, Decimal("21.00"))]
