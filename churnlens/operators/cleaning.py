"""Raw invoice lines to clean, typed sales lines.

The cleaning keeps a line when

1. its invoice is not a cancellation (upper-case ``C`` prefix; null kept),
2. its quantity is above zero,
3. it names a customer (an id with a non-space character), and
4. its unit price is known and at most the upper price fence,

then parses the invoice time, adds the line value and types the customer id.
Repeated lines are kept: a line delivered twice counts twice.

The fence is ``P75 + k * (P75 - P25)`` over the prices of lines passing 1-3.
It is a whole-table scalar, so it is computed first (one aggregation whose
result is a few rows) and then applied as a literal, which Spark pushes into
the Parquet scan as a filter.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.predicates import UNICODE_SPACES
from churnlens.functions import (
    customer_id_as_long,
    has_customer_id,
    not_cancelled,
    parse_month_first,
    positive_quantity,
)
from churnlens.operators.ordering import exact_quantiles, quantiles_of_histogram
from churnlens.schema import CLEAN_LINES, MONEY_TYPE
from churnlens.session import materialize

FENCE_K = 3
CLEAN_COLUMNS = [f.name for f in CLEAN_LINES.fields]


# ---------------------------------------------------------------- filters


def drop_cancelled_invoices(lines: DataFrame, prefix: str = "C") -> DataFrame:
    """Drop lines of cancelled invoices (case-sensitive prefix; null invoices stay)."""
    return lines.where(not_cancelled("InvoiceNo", prefix))


def drop_nonpositive_quantity(lines: DataFrame) -> DataFrame:
    """Drop lines whose quantity is zero, negative or missing."""
    return lines.where(positive_quantity("Quantity"))


def drop_missing_customer(lines: DataFrame) -> DataFrame:
    """Drop anonymous lines: null, empty or white-space-only customer ids."""
    return lines.where(has_customer_id("CustomerID"))


def fence_candidate_test() -> Column:
    """Tests 1-3 of the cleaning, the lines whose prices set the fence."""
    return not_cancelled("InvoiceNo") & positive_quantity("Quantity") & has_customer_id("CustomerID")


def fence_candidates(lines: DataFrame) -> DataFrame:
    """Lines passing the cancellation, quantity and customer tests."""
    return lines.where(fence_candidate_test())


# ------------------------------------------------------------ price fence


@dataclass(frozen=True)
class PriceFence:
    """Exact quartiles of the candidate prices and the upper fence."""

    p25: Decimal | None
    p75: Decimal | None
    k: int = FENCE_K

    @property
    def iqr(self) -> Decimal | None:
        return None if self.p25 is None else self.p75 - self.p25

    @property
    def upper(self) -> Decimal | None:
        return None if self.p25 is None else self.p75 + self.k * self.iqr

    def keeps(self, price: Column | str = "UnitPrice") -> Column:
        """Test 4: a known price at or below the fence; no lower fence."""
        col = F.col(price) if isinstance(price, str) else price
        if self.upper is None:
            return F.lit(False)
        return col <= F.lit(self.upper)

    def to_frame(self, spark) -> DataFrame:
        values = [self.p25, self.p75, self.iqr, self.upper]
        row = tuple(None if v is None else float(v) for v in values)
        return spark.createDataFrame([row], "P25 double, P75 double, IQR double, Upper double")


def compute_price_fence(lines: DataFrame, k: int = FENCE_K) -> PriceFence:
    """Exact, linearly interpolated quartiles of candidate prices (repeats counted)."""
    p25, p75 = exact_quantiles(fence_candidates(lines).select("UnitPrice"), "UnitPrice", [0.25, 0.75])
    return PriceFence(p25, p75, k)


def price_fence(lines: DataFrame, k: int = FENCE_K) -> DataFrame:
    """One row: P25, P75, IQR and Upper = P75 + k * IQR, all null without prices."""
    return compute_price_fence(lines, k).to_frame(lines.sparkSession)


def approx_price_fence(lines: DataFrame, k: int = FENCE_K, accuracy: int = 10_000) -> DataFrame:
    """The fence from approximate quartiles, in one streaming-friendly aggregation.

    ``percentile_approx`` keeps a bounded sketch per partition and merges the
    sketches, so it needs no histogram of distinct prices. Its rank error is
    at most ``n / accuracy``.
    """
    price = F.col("UnitPrice").cast("double")
    q = fence_candidates(lines).agg(
        F.percentile_approx(price, [0.25, 0.75], accuracy).alias("q")
    )
    p25 = F.col("q")[0]
    p75 = F.col("q")[1]
    return q.select(
        p25.alias("P25"),
        p75.alias("P75"),
        (p75 - p25).alias("IQR"),
        (p75 + F.lit(float(k)) * (p75 - p25)).alias("Upper"),
    )


def price_fence_review(lines: DataFrame, fence: PriceFence | None = None) -> DataFrame:
    """Products with lines above the price fence: their usual price, and the revenue dropped with those lines.

    Where the median price itself is above the fence, the fence removes the
    product's ordinary sales and not keying errors.
    """
    fence = fence if fence is not None else compute_price_fence(lines)
    priced = line_total(fence_candidates(lines).where(F.col("UnitPrice").isNotNull()))
    dropped = ~fence.keeps("UnitPrice")
    products = priced.groupBy("StockCode").agg(
        F.count(F.lit(1)).alias("Lines"), F.percentile("UnitPrice", F.lit(0.5)).alias("UsualPrice"),
        F.count_if(dropped).alias("DroppedLines"), F.sum(F.when(dropped, F.col("LineTotal"))).cast("decimal(38,2)").alias("DroppedRevenue"),
    )
    usual = ~fence.keeps(F.col("UsualPrice").cast("decimal(28,6)"))
    return products.where("DroppedLines > 0").withColumn("UsuallyDropped", usual)


def drop_price_outliers(lines: DataFrame, fence: PriceFence | None = None, k: int = FENCE_K) -> DataFrame:
    """Keep candidate lines whose price is known and at most the fence.

    Applied to the lines passing tests 1-3 (the fence's own population); pass
    a precomputed ``fence`` to avoid recomputing it.
    """
    candidates = fence_candidates(lines)
    fence = fence if fence is not None else compute_price_fence(lines, k)
    return candidates.where(fence.keeps("UnitPrice"))


# -------------------------------------------------------------- derive


def parse_invoice_date(lines: DataFrame) -> DataFrame:
    """Replace the month-first invoice text with a zone-less timestamp."""
    if dict(lines.dtypes).get("InvoiceDate") == "timestamp_ntz":
        return lines
    return lines.withColumn("InvoiceDate", parse_month_first("InvoiceDate"))


def line_total(lines: DataFrame) -> DataFrame:
    """Add LineTotal = Quantity x UnitPrice, rounded half to even to cents."""
    total = F.bround(F.col("Quantity").cast("decimal(20,0)") * F.col("UnitPrice"), 2)
    return lines.withColumn("LineTotal", total.cast(MONEY_TYPE))


def cast_customer_id(lines: DataFrame) -> DataFrame:
    """Keep lines with an id and read it, stripped, as a bigint."""
    return lines.where(has_customer_id("CustomerID")).withColumn(
        "CustomerID", customer_id_as_long("CustomerID")
    )


def typed_lines(kept: DataFrame) -> DataFrame:
    """Parsed dates, line totals and typed ids, for lines that passed the cleaning's tests."""
    typed = kept.select(
        "InvoiceNo",
        "StockCode",
        "Description",
        "Quantity",
        parse_month_first("InvoiceDate").alias("InvoiceDate"),
        "UnitPrice",
        customer_id_as_long("CustomerID").alias("CustomerID"),
        "Country",
    )
    return line_total(typed).select(*CLEAN_COLUMNS)


def clean_transactions(lines: DataFrame, fence: PriceFence | None = None, k: int = FENCE_K) -> DataFrame:
    """The whole cleaning: tests 1-4, parsed dates, line totals, typed ids.

    No shuffle: after the fence (a scalar), this is a filter and projection
    over the scan.
    """
    fence = fence if fence is not None else compute_price_fence(lines, k)
    return typed_lines(lines.where(fence_candidate_test() & fence.keeps("UnitPrice")))


# ------------------------------------------------------------- audits

FUNNEL_STAGES = [
    "Raw rows",
    "After removing cancellations",
    "After removing null CustomerID",
    "After removing price outliers",
]


def stage_counts(lines: DataFrame) -> DataFrame:
    """Lines reaching each stage, keyed by candidate price (a null key for all other lines).

    The rows with a price are the histogram that sets the fence, so one scan
    of the lines serves the fence and the funnel; batch and stream share it.
    """
    stage1 = not_cancelled("InvoiceNo") & positive_quantity("Quantity")
    stage2 = stage1 & has_customer_id("CustomerID")
    return lines.groupBy(F.when(stage2, F.col("UnitPrice")).alias("price")).agg(
        F.count(F.lit(1)).alias("c0"),
        F.count_if(stage1).alias("c1"),
        F.count_if(stage2).alias("c2"),
    )


def fence_of_counts(counts: DataFrame, k: int = FENCE_K) -> PriceFence:
    """The price fence from :func:`stage_counts`."""
    p25, p75 = quantiles_of_histogram(counts, "price", "c2", [0.25, 0.75])
    return PriceFence(p25, p75, k)


def funnel_of_counts(counts: DataFrame, fence: PriceFence) -> DataFrame:
    """The four funnel steps from :func:`stage_counts`."""
    kept = F.sum(F.when(fence.keeps("price"), F.col("c2"))).alias("c3")
    totals = counts.agg(*[F.sum(c).alias(c) for c in ("c0", "c1", "c2")], kept)
    return funnel_rows(totals.fillna(0))


def cleaning_funnel(lines: DataFrame, k: int = FENCE_K) -> DataFrame:
    """Rows at the start and after each filter stage, and rows each stage removed.

    A line is charged to the first stage it fails.
    """
    counts = materialize(stage_counts(lines))
    return funnel_of_counts(counts, fence_of_counts(counts, k))


def funnel_rows(counts: DataFrame) -> DataFrame:
    """Unpivot one row of cumulative counts ``c0..c3`` into the four funnel steps."""
    stack = "stack(4, " + ", ".join(
        f"{i + 1}, '{name}', c{i}, {'0L' if i == 0 else f'c{i - 1} - c{i}'}"
        for i, name in enumerate(FUNNEL_STAGES)
    ) + ") as (Step, Stage, Rows, Removed)"
    return counts.selectExpr(stack).select(
        F.col("Step").cast("int"),
        F.col("Stage"),
        F.col("Rows").cast("long"),
        F.col("Removed").cast("long"),
    )


def dataset_profile(clean: DataFrame) -> DataFrame:
    """Rows, distinct customers and the time span of the clean lines."""
    return clean.agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count_distinct("CustomerID").alias("Customers"),
        F.min("InvoiceDate").alias("FirstDate"),
        F.max("InvoiceDate").alias("LastDate"),
    )


def approx_dataset_profile(clean: DataFrame) -> DataFrame:
    """As :func:`dataset_profile` with an estimated customer count, in one pass.

    The estimate is a theta sketch, merged across partitions without a shuffle
    of ids: exact up to some ten thousand customers, with a standard error of 0.8% beyond.
    """
    return clean.agg(
        F.count(F.lit(1)).alias("Rows"),
        F.theta_sketch_estimate(F.theta_sketch_agg("CustomerID", 14)).alias("Customers"),
        F.min("InvoiceDate").alias("FirstDate"),
        F.max("InvoiceDate").alias("LastDate"),
    )


def country_spelling_audit(lines: DataFrame) -> DataFrame:
    """Each country spelling on the raw lines, grouped with its other spellings.

    The jobs keep country text as typed; this report shows where capture is
    inconsistent. NormalizedCountry is the text stripped of surrounding white
    space, in lower case; IsCanonical marks the spelling used on most lines of its group (ties
    to the alphabetically first). Lines counts every raw line, Customers the
    distinct customer ids (as stripped integers) that used the spelling.
    Null countries form one group of their own.
    """
    with_id = F.when(has_customer_id("CustomerID"), customer_id_as_long("CustomerID"))
    spellings = lines.groupBy("Country").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.count_distinct(with_id).alias("Customers"),
    )
    group = Window.partitionBy("NormalizedCountry").orderBy(F.desc("Lines"), F.asc_nulls_last("Country"))
    return (
        spellings.withColumn("NormalizedCountry", F.lower(F.btrim(F.col("Country"), F.lit(UNICODE_SPACES))))
        .withColumn("IsCanonical", F.row_number().over(group) == 1)
        .select("Country", "NormalizedCountry", "Lines", "Customers", "IsCanonical")
        .orderBy(F.asc_nulls_last("NormalizedCountry"), F.desc("Lines"), F.asc_nulls_last("Country"))
    )


def sort_transactions(clean: DataFrame) -> DataFrame:
    """Clean lines in ascending invoice time (a range-partitioned sort).

    Lines with equal times may come in any order, so a hash of the whole line
    breaks ties: the range boundaries then split even a time shared by a
    large share of the lines across partitions.
    """
    tie = F.xxhash64(*[F.col(c) for c in clean.columns])
    return clean.orderBy(F.col("InvoiceDate"), tie)


# ------------------------------------------------- reference SQL (DuckDB)
# The same cleaning written as plain SQL over a view named invoice_lines.
# The tests run it in DuckDB and compare its rows with the Spark results.
# Quartiles are exact order statistics interpolated in decimal arithmetic.

CANDIDATE_LINES_SQL = r"""
SELECT * FROM invoice_lines
WHERE NOT coalesce(starts_with(InvoiceNo, 'C'), false)
  AND coalesce(Quantity > 0, false)
  AND coalesce(regexp_matches(CustomerID, '\S'), false)
"""

FENCE_DECIMAL_SQL = f"""
WITH prices AS (
  SELECT UnitPrice AS v, row_number() OVER (ORDER BY UnitPrice) AS rn, count(*) OVER () AS n
  FROM ({CANDIDATE_LINES_SQL}) WHERE UnitPrice IS NOT NULL
), ends AS (
  SELECT
    max(CASE WHEN rn = 1 + (n - 1) // 4 THEN v END) AS a25,
    max(CASE WHEN rn = 1 + (n - 1 + 3) // 4 THEN v END) AS b25,
    max((n - 1) % 4) AS r25,
    max(CASE WHEN rn = 1 + (3 * (n - 1)) // 4 THEN v END) AS a75,
    max(CASE WHEN rn = 1 + (3 * (n - 1) + 3) // 4 THEN v END) AS b75,
    max((3 * (n - 1)) % 4) AS r75
  FROM prices
), q AS (
  SELECT a25 + (b25 - a25) * (r25 * 0.25) AS p25, a75 + (b75 - a75) * (r75 * 0.25) AS p75 FROM ends
)
SELECT p25, p75, p75 - p25 AS iqr, p75 + 3 * (p75 - p25) AS upper FROM q
"""

PRICE_FENCE_SQL = f"""
SELECT CAST(p25 AS DOUBLE) AS P25, CAST(p75 AS DOUBLE) AS P75,
       CAST(iqr AS DOUBLE) AS IQR, CAST(upper AS DOUBLE) AS Upper
FROM ({FENCE_DECIMAL_SQL})
"""

DROP_CANCELLED_INVOICES_SQL = """
SELECT * FROM invoice_lines WHERE NOT coalesce(starts_with(InvoiceNo, 'C'), false)
"""

DROP_NONPOSITIVE_QUANTITY_SQL = """
SELECT * FROM invoice_lines WHERE coalesce(Quantity > 0, false)
"""

DROP_MISSING_CUSTOMER_SQL = r"""
SELECT * FROM invoice_lines WHERE coalesce(regexp_matches(CustomerID, '\S'), false)
"""

DROP_PRICE_OUTLIERS_SQL = f"""
SELECT c.* FROM ({CANDIDATE_LINES_SQL}) c, ({FENCE_DECIMAL_SQL}) f
WHERE c.UnitPrice IS NOT NULL AND c.UnitPrice <= f.upper
"""

PRICE_FENCE_REVIEW_SQL = f"""
SELECT StockCode, count(*) AS Lines, median(CAST(UnitPrice AS DOUBLE)) AS UsualPrice,
       count(*) FILTER (UnitPrice > upper) AS DroppedLines,
       CAST(sum(round_even(Quantity * UnitPrice, 2)) FILTER (UnitPrice > upper) AS DECIMAL(38,2)) AS DroppedRevenue,
       CAST(median(CAST(UnitPrice AS DOUBLE)) AS DECIMAL(28,6)) > any_value(upper) AS UsuallyDropped
FROM ({CANDIDATE_LINES_SQL}), ({FENCE_DECIMAL_SQL}) WHERE UnitPrice IS NOT NULL
GROUP BY StockCode HAVING count(*) FILTER (UnitPrice > upper) > 0
"""

PARSE_INVOICE_DATE_SQL = """
SELECT * REPLACE (strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS InvoiceDate) FROM invoice_lines
"""

LINE_TOTAL_SQL = """
SELECT *, CAST(round_even(Quantity * UnitPrice, 2) AS DECIMAL(18,2)) AS LineTotal FROM invoice_lines
"""

CAST_CUSTOMER_ID_SQL = r"""
SELECT * REPLACE (CAST(trim(CustomerID) AS BIGINT) AS CustomerID) FROM invoice_lines
WHERE coalesce(regexp_matches(CustomerID, '\S'), false)
"""

CLEAN_TRANSACTIONS_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity,
       strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS InvoiceDate,
       UnitPrice,
       CAST(trim(CustomerID) AS BIGINT) AS CustomerID,
       Country,
       CAST(round_even(Quantity * UnitPrice, 2) AS DECIMAL(18,2)) AS LineTotal
FROM ({CANDIDATE_LINES_SQL}) c, ({FENCE_DECIMAL_SQL}) f
WHERE c.UnitPrice IS NOT NULL AND c.UnitPrice <= f.upper
"""

CLEANING_FUNNEL_SQL = rf"""
WITH f AS ({FENCE_DECIMAL_SQL}),
c AS (
  SELECT
    count(*) AS c0,
    count(*) FILTER (WHERE NOT coalesce(starts_with(InvoiceNo, 'C'), false) AND coalesce(Quantity > 0, false)) AS c1,
    count(*) FILTER (WHERE NOT coalesce(starts_with(InvoiceNo, 'C'), false) AND coalesce(Quantity > 0, false)
                     AND coalesce(regexp_matches(CustomerID, '\S'), false)) AS c2,
    count(*) FILTER (WHERE NOT coalesce(starts_with(InvoiceNo, 'C'), false) AND coalesce(Quantity > 0, false)
                     AND coalesce(regexp_matches(CustomerID, '\S'), false)
                     AND UnitPrice IS NOT NULL AND UnitPrice <= (SELECT upper FROM f)) AS c3
  FROM invoice_lines
)
SELECT 1 AS Step, 'Raw rows' AS Stage, c0 AS Rows, 0 AS Removed FROM c
UNION ALL SELECT 2, 'After removing cancellations', c1, c0 - c1 FROM c
UNION ALL SELECT 3, 'After removing null CustomerID', c2, c1 - c2 FROM c
UNION ALL SELECT 4, 'After removing price outliers', c3, c2 - c3 FROM c
"""

DATASET_PROFILE_SQL = f"""
SELECT count(*) AS Rows, count(DISTINCT CustomerID) AS Customers,
       min(InvoiceDate) AS FirstDate, max(InvoiceDate) AS LastDate
FROM ({CLEAN_TRANSACTIONS_SQL})
"""

SORT_TRANSACTIONS_SQL = f"""
SELECT * FROM ({CLEAN_TRANSACTIONS_SQL}) ORDER BY InvoiceDate
"""

# The spelling audit as plain SQL over invoice_lines, for the tests.
COUNTRY_SPELLING_AUDIT_SQL = r"""
WITH s AS (
  SELECT Country, count(*) AS Lines,
         count(DISTINCT CASE WHEN regexp_matches(CustomerID, '\S') THEN CAST(trim(CustomerID) AS BIGINT) END)
           AS Customers
  FROM invoice_lines GROUP BY Country
), n AS (
  SELECT *, lower(trim(Country)) AS NormalizedCountry FROM s
)
SELECT Country, NormalizedCountry, Lines, Customers,
       row_number() OVER (PARTITION BY NormalizedCountry ORDER BY Lines DESC, Country NULLS LAST) = 1 AS IsCanonical
FROM n
"""
