"""Alerts for regular buyers who fall silent, kept current as invoice lines arrive.

Spark's aggregation state holds each customer's purchase dates, a date at most
once, so late lines find their place whenever they come. A micro-batch gets the
customers with new lines only and works out their silences anew. It then writes
one row per customer, with those of the others taken over, and the alerts as of
the latest purchase date of anyone: so a customer's alert is raised by the
passing of time, without a line of their own, and withdrawn when a late line
disproves it. Both tables are written to a new folder for each batch, which a
replay after a restart replaces; readers take the latest one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.operators.cleaning import CANDIDATE_LINES_SQL, cast_customer_id, fence_candidates, parse_invoice_date
from churnlens.streaming.invoices import BATCH, read_if_present, run_to_end

MIN_PURCHASES = 5
# Times a customer's usual wait that a silence lasts before it is reported.
FACTOR = 3
_ALERTS = "CustomerID long, QuietSince date, AlertDate date, ReturnedOn date"


def silences(dates: Column, min_purchases: int = MIN_PURCHASES, factor: int = FACTOR) -> Column:
    """The silences among ascending purchase ``dates`` that last long enough for an alert.

    An array of QuietSince, AlertDate and ReturnedOn. The last silence is
    always in it, with ReturnedOn null: whether it lasts up to AlertDate is
    for the reader to tell.
    """

    def silence(place: Column) -> Column:
        since, following = F.get(dates, place - 1), F.get(dates, place)
        days = F.floor(factor * F.date_diff(since, F.get(dates, F.lit(0))) / (place - 1)).cast("int")
        return F.struct(since.alias("QuietSince"), F.date_add(since, days + 1).alias("AlertDate"), following.alias("ReturnedOn"))

    places = F.when(F.size(dates) >= min_purchases, F.sequence(F.lit(min_purchases), F.size(dates))).otherwise(F.array().cast("array<int>"))
    return F.filter(F.transform(places, silence), lambda s: s["ReturnedOn"].isNull() | (s["ReturnedOn"] >= s["AlertDate"]))


def _batches(accounts: DataFrame | None) -> list[int]:
    """The batches that wrote accounts, latest first."""
    return [] if accounts is None else sorted((r[0] for r in accounts.select(BATCH).distinct().collect()), reverse=True)


def stream_quiet_accounts(stream: DataFrame, state_dir: str) -> StreamingQuery:
    """Keep ``state_dir/alerts`` current until the available lines are consumed."""
    bought = parse_invoice_date(cast_customer_id(fence_candidates(stream)))
    dates = bought.groupBy("CustomerID").agg(F.array_sort(F.collect_set(F.col("InvoiceDate").cast("date"))).alias("dates"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        accounts = batch.select("CustomerID", F.element_at("dates", -1).alias("last"), silences(F.col("dates")).alias("silences"))
        written = read_if_present(spark, f"{state_dir}/accounts")
        before = [b for b in _batches(written) if b < batch_id]
        if before:
            earlier = written.where(F.col(BATCH) == before[0]).drop(BATCH)
            accounts = accounts.unionByName(earlier.join(accounts.select("CustomerID"), "CustomerID", "left_anti"))
        path = f"{state_dir}/accounts/{BATCH}={batch_id}"
        accounts.write.mode("overwrite").parquet(path)
        accounts = spark.read.parquet(path)
        today = accounts.agg(F.max("last")).first()[0]
        found = accounts.select("CustomerID", F.inline("silences"))
        raised = found.where(F.col("ReturnedOn").isNotNull() | (F.col("AlertDate") <= F.lit(today)))
        raised.write.mode("overwrite").parquet(f"{state_dir}/alerts/{BATCH}={batch_id}")

    return run_to_end(dates, handle, f"{state_dir}/checkpoint", stateful=True, changes_only=True)


def current_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The alerts as of the last finished micro-batch."""
    for batch in _batches(read_if_present(spark, f"{state_dir}/accounts")):
        found = read_if_present(spark, f"{state_dir}/alerts/{BATCH}={batch}")
        if found is not None:
            return found
    return spark.createDataFrame([], _ALERTS)


# ------------------------------------------------- reference SQL (DuckDB)
# The alerts over all lines at once, on a view named invoice_lines, for the tests.

QUIET_ACCOUNT_ALERTS_SQL = f"""
WITH d AS (
  SELECT DISTINCT CAST(trim(CustomerID) AS BIGINT) AS CustomerID, CAST(strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS DATE) AS day
  FROM ({CANDIDATE_LINES_SQL})
), s AS (
  SELECT CustomerID, day, row_number() OVER w AS place, min(day) OVER w AS first, lead(day) OVER w AS later, max(day) OVER () AS today
  FROM d WINDOW w AS (PARTITION BY CustomerID ORDER BY day)
)
SELECT CustomerID, day AS QuietSince, day + CAST({FACTOR} * (day - first) // (place - 1) + 1 AS INT) AS AlertDate, later AS ReturnedOn
FROM s WHERE place >= {MIN_PURCHASES} AND (coalesce(later, today) - day) * (place - 1) > {FACTOR} * (day - first)
"""
