"""Cancelled goods matched with the purchases they reverse."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.predicates import has_customer_id, is_cancelled
from churnlens.operators.cleaning import cast_customer_id, parse_invoice_date

_PRODUCT = ["CustomerID", "StockCode"]
# Prices are matched as whole numbers of their last decimal place.
_PRICE_STEPS = 10_000


def _matched(events: DataFrame) -> DataFrame:
    """What each return takes back; ``events`` are sorted by product, time, purchases first, and price."""

    def take_back(batches):
        """Match returns with purchases in rows sorted by product and time, the latest open purchase first.

        Only a product's purchases that are not taken back yet are held.
        """
        product, held = None, []
        for batch in batches:
            found = []
            for customer, code, price, units, returned in zip(*[c.to_pylist() for c in batch.columns]):
                if (customer, code) != product:
                    product, held = (customer, code), []
                if not returned:
                    held.append([units, price])
                    continue
                taken = worth = 0
                while held and taken < units:
                    part = min(units - taken, held[-1][0])
                    taken, worth = taken + part, worth + part * held[-1][1]
                    held[-1][0] -= part
                    if not held[-1][0]:
                        held.pop()
                found.append((customer, taken, worth, units - taken))
            columns = list(zip(*found)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["CustomerID", "taken", "worth", "unmatched"])

    return events.mapInArrow(take_back, "CustomerID long, taken long, worth long, unmatched long")


def net_spend_after_returns(clean: DataFrame, lines: DataFrame) -> DataFrame:
    """Each customer's gross spend, what their returns took back of it, and the rest.

    A return takes units from the customer's purchases of the same product, the
    latest first, at equal times the dearest first. Purchases are summed by
    minute and price before they are matched, so the rows of one product and
    customer are bounded by the time they span, however many lines there are.
    """
    returned = lines.where(is_cancelled("InvoiceNo") & (F.col("Quantity") < 0) & has_customer_id("CustomerID"))
    returns = parse_invoice_date(cast_customer_id(returned)).groupBy(*_PRODUCT, "InvoiceDate").agg(F.sum(-F.col("Quantity")).alias("units"))
    price = (F.col("UnitPrice") * _PRICE_STEPS).cast("long").alias("price")
    bought = clean.groupBy(*_PRODUCT, "InvoiceDate", price).agg(F.sum("Quantity").alias("units"))
    events = (
        bought.join(returns.select(*_PRODUCT).distinct(), _PRODUCT, "left_semi").withColumn("returned", F.lit(False))
        .unionByName(returns.withColumns({"price": F.lit(None).cast("long"), "returned": F.lit(True)}))
    )
    ordered = events.repartition(*_PRODUCT).sortWithinPartitions(*_PRODUCT, "InvoiceDate", "returned", "price")
    matched = _matched(ordered.select(*_PRODUCT, "price", "units", "returned")).groupBy("CustomerID").agg(
        F.sum("taken").alias("ReturnedUnits"), F.sum("unmatched").alias("UnmatchedUnits"),
        F.bround(F.sum(F.col("worth").cast("decimal(24,0)")) / _PRICE_STEPS, 2).cast("decimal(28,2)").alias("ReturnedValue"),
    )
    spend = clean.groupBy("CustomerID").agg(F.sum("LineTotal").cast("decimal(28,2)").alias("Monetary"))
    filled = spend.join(matched, "CustomerID", "left").withColumns({
        "ReturnedUnits": F.coalesce("ReturnedUnits", F.lit(0).cast("long")), "UnmatchedUnits": F.coalesce("UnmatchedUnits", F.lit(0).cast("long")),
        "ReturnedValue": F.coalesce("ReturnedValue", F.lit(0).cast("decimal(28,2)")),
    })
    net = (F.col("Monetary") - F.col("ReturnedValue")).cast("decimal(28,2)").alias("NetSpend")
    return filled.select("CustomerID", "Monetary", "ReturnedUnits", "ReturnedValue", "UnmatchedUnits", net)
