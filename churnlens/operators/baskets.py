"""Products that customers order together."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.cleaning import CLEAN_TRANSACTIONS_SQL
from churnlens.session import materialize

# Charges on invoices that are no products.
CHARGES = ("SHIP", "ADJ")
MIN_SUPPORT = Fraction(1, 100)


def frequent_sets(baskets: DataFrame, least: int) -> DataFrame:
    """Every set of products that at least ``least`` of the ``items`` in ``baskets`` hold, as items and freq.

    Sets grow by one product at a time, in ascending order. Each row stands for
    all baskets that hold a set and have the same common products after it, so
    they are counted and extended once.
    """
    rows = baskets.select(
        F.array().cast("array<string>").alias("held"), F.col("items").alias("rest"), F.lit(1).cast("long").alias("baskets")
    )
    found = []
    while True:
        grown = rows.select("held", F.explode("rest").alias("item"), "baskets").groupBy("held", "item")
        level = materialize(grown.agg(F.sum("baskets").alias("freq")).where(F.col("freq") >= least))
        found.append(level.select(F.concat("held", F.array("item")).alias("items"), "freq"))
        common = level.groupBy("held").agg(F.array_sort(F.collect_list("item")).alias("common")).where(F.size("common") > 1)
        if common.isEmpty():
            return reduce(DataFrame.unionAll, found)
        alike = (
            rows.join(common, "held").select("held", F.array_intersect("common", "rest").alias("rest"), "baskets")
            .where(F.size("rest") > 1).groupBy("held", "rest").agg(F.sum("baskets").alias("baskets"))
        )
        rows = materialize(
            alike.select("held", "rest", "baskets", F.posexplode("rest").alias("at", "item"))
            .where(F.col("at") < F.size("rest") - 1)
            .select(F.concat("held", F.array("item")).alias("held"), F.expr("slice(rest, at + 2, size(rest))").alias("rest"), "baskets")
        )


def product_bundles(clean: DataFrame, min_support: Fraction = MIN_SUPPORT) -> DataFrame:
    """Every set of two or more products that at least ``min_support`` of all baskets hold.

    A basket is an invoice with its distinct products. Lift compares how often a set is
    bought with how often chance would bring its products together.
    """
    products = clean.where(F.col("InvoiceNo").isNotNull() & ~F.col("StockCode").isin(*CHARGES))
    baskets = materialize(products.groupBy("InvoiceNo").agg(F.collect_set("StockCode").alias("items")).select("items"))
    total = baskets.count()
    least = max(1, -(-total * min_support.numerator // min_support.denominator))
    found = frequent_sets(baskets, least)
    share = F.col("freq") / F.lit(float(max(total, 1)))
    singles = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), share.alias("expected"))
    sets = found.where(F.size("items") > 1).select(F.col("items").alias("Products"), F.col("freq").alias("Invoices"), share.alias("share"))
    return (
        sets.withColumn("item", F.explode("Products")).join(singles, "item")
        .groupBy("Products", "Invoices", "share").agg(F.product("expected").alias("expected"))
        .select("Products", "Invoices", (100 * F.col("Invoices") / total).alias("SupportPct"), (F.col("share") / F.col("expected")).alias("Lift"))
    )


# ------------------------------------------------- reference SQL (DuckDB)
# The same sets grown product by product over a view named invoice_lines, for the tests.

PRODUCT_BUNDLES_SQL = f"""
WITH RECURSIVE basket AS (
  SELECT DISTINCT InvoiceNo, StockCode FROM ({CLEAN_TRANSACTIONS_SQL})
  WHERE InvoiceNo IS NOT NULL AND StockCode NOT IN ('SHIP', 'ADJ')
), total AS (SELECT count(DISTINCT InvoiceNo) AS n FROM basket),
single AS (SELECT StockCode, count(*) AS c FROM basket GROUP BY StockCode HAVING 100 * count(*) >= (SELECT n FROM total)),
kept AS (SELECT InvoiceNo, StockCode FROM basket JOIN single USING (StockCode)),
sets AS (
  SELECT [StockCode] AS Products, InvoiceNo FROM kept
  UNION ALL
  SELECT Products, InvoiceNo FROM (
    SELECT list_append(s.Products, k.StockCode) AS Products, s.InvoiceNo,
           count(*) OVER (PARTITION BY list_append(s.Products, k.StockCode)) AS c
    FROM sets s JOIN kept k ON k.InvoiceNo = s.InvoiceNo AND k.StockCode > s.Products[-1]
  ) WHERE 100 * c >= (SELECT n FROM total)
), counted AS (
  SELECT Products, count(*) AS Invoices FROM sets WHERE len(Products) > 1 GROUP BY Products
), expected AS (
  SELECT Products, product(c / (SELECT n FROM total)) AS e
  FROM (SELECT Products, unnest(Products) AS StockCode FROM counted) JOIN single USING (StockCode) GROUP BY Products
)
SELECT Products, Invoices, 100 * Invoices / n AS SupportPct, Invoices / n / e AS Lift
FROM counted JOIN expected USING (Products), total
"""
