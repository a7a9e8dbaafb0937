"""Structured Streaming over raw invoice lines as they arrive.

Three kinds of state are kept, all restartable from the query's checkpoint:

* **A ledger of fence candidates.** The price fence is an exact quantile of
  every candidate price seen so far, so a line dropped now may be restored
  later and the clean set cannot be decided line by line. Each micro-batch
  therefore writes its candidate lines (passing the cancellation, quantity and
  customer tests, price known), typed, and its price histogram into partitions
  named by the batch id. Writing a partition replaces it, so a batch replayed after
  a restart lands once. The current clean lines are the ledger filtered by the
  fence of the summed histograms: a filter Spark pushes into the Parquet scan.

* **Invoice sums by price band**, for the outputs at customer grain. Bands below
  the fence count by these sums, whatever arrived before; lines are read again
  only in the one band that the fence cuts through, from a copy of that band.

* **Spark's own streaming aggregation state** for outputs that never need
  the fence per line: per-customer cancellation counts, and the funnel
  counts keyed by candidate price.

Late lines are never dropped: there is no watermark, because every output
is defined over all lines that have arrived, whenever they arrive.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.functions import customer_id_as_long, has_customer_id, is_cancelled
from churnlens.operators import cleaning, features, reports
from churnlens.operators.cleaning import PriceFence
from churnlens.operators.ordering import quantiles_of_histogram
from churnlens.operators.scoring import RepeatedEdgeError, TooFewCustomersError
from churnlens.plans.customers import segments_from_rollup
from churnlens.schema import CUSTOMERS, RAW_LINES

BATCH = "batch_id"

# What a task takes in at most. The sums of so many lines fit in its memory, so a
# larger batch or a longer history means more tasks, not larger ones.
_FILE_LINES = 1_000_000
_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


# ------------------------------------------------------------ sources


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a folder or a single file.

    The source lists a folder; a single file is named through a one-name glob
    of its parent folder, which matches it whether it is a file or a folder.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}" if parent else path


def read_lines_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw invoice lines as a stream of Parquet files, oldest file first."""
    reader = spark.readStream.schema(RAW_LINES).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(stream_path(path))


def run_to_end(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    stateful: bool = False,
    changes_only: bool = False,
) -> StreamingQuery:
    """Process everything available now through ``handle`` and stop.

    ``availableNow`` splits the backlog into micro-batches (honouring the
    source's per-batch limits) and stops when it is consumed; the checkpoint
    records offsets and any aggregation state, so the next run resumes there.
    Of a ``stateful`` stream each batch gets all groups, or with
    ``changes_only`` those with new rows.
    """

    def handle_in_small_tasks(batch: DataFrame, batch_id: int) -> None:
        # A stream runs in a session of its own, so the caller's settings stay as they are.
        for setting, value in _TASK_SETTINGS.items():
            batch.sparkSession.conf.set(setting, value)
        handle(batch, batch_id)

    writer = stream.writeStream.foreachBatch(handle_in_small_tasks).option("checkpointLocation", checkpoint)
    if stateful:
        writer = writer.outputMode("update" if changes_only else "complete")
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# ------------------------------------------------------------ ledger


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None before anything was written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def price_band(price: Column) -> Column:
    """Band of a price: the number of binary digits of its whole part, negative prices counting as 0."""
    return F.length(F.bin(F.greatest(F.floor(price).cast("long"), F.lit(0))))


def band_of(price: Decimal) -> int:
    """:func:`price_band` of a single value."""
    return max(1, int(max(price, 0)).bit_length())


class CandidateLedger:
    """Fence candidates and running price histograms, one partition per micro-batch.

    ``prices/batch_id=N`` holds the histogram of every candidate price up to
    batch N (the previous total plus batch N's own prices), so the fence
    reads one small partition however many batches have run.
    """

    def __init__(self, state_dir: str):
        self.state_dir = state_dir.rstrip("/")
        self._latest: int | None = None

    @property
    def candidates_path(self) -> str:
        return f"{self.state_dir}/candidates"

    @property
    def invoices_path(self) -> str:
        return f"{self.state_dir}/invoices"

    @property
    def prices_path(self) -> str:
        return f"{self.state_dir}/prices"

    def _prices_at(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        return read_if_present(spark, f"{self.prices_path}/{BATCH}={batch_id}")

    def _latest_before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        previous = self._prices_at(spark, batch_id - 1) if batch_id > 0 else None
        if previous is not None or batch_id <= 0:
            return previous
        # The batch before was not recorded here (a restart from another
        # checkpoint); fall back to the newest total that precedes this batch.
        recorded = read_if_present(spark, self.prices_path)
        if recorded is None:
            return None
        older = recorded.where(F.col(BATCH) < batch_id).agg(F.max(BATCH)).first()[0]
        return None if older is None else self._prices_at(spark, older)

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Record one micro-batch; replaying the same batch id replaces its partitions."""
        spark = batch.sparkSession
        candidates = cleaning.fence_candidates(batch).where(F.col("UnitPrice").isNotNull())
        # In the order they arrive, lines of an invoice stay together: they compress and add up in one task.
        typed = cleaning.typed_lines(candidates).write.mode("overwrite").option("maxRecordsPerFile", _FILE_LINES)
        typed.parquet(f"{self.candidates_path}/{BATCH}={batch_id}")
        own = spark.read.parquet(f"{self.candidates_path}/{BATCH}={batch_id}").groupBy("UnitPrice").agg(
            F.count(F.lit(1)).alias("lines")
        )
        previous = self._latest_before(spark, batch_id)
        total = own if previous is None else previous.unionByName(own)
        total = total.groupBy("UnitPrice").agg(F.sum("lines").cast("long").alias("lines"))
        total.write.mode("overwrite").parquet(f"{self.prices_path}/{BATCH}={batch_id}")
        self._latest = batch_id

    def append_invoices(self, spark: SparkSession, batch_id: int) -> None:
        """Record the invoice sums by price band of a micro-batch that was appended."""
        own = spark.read.parquet(f"{self.candidates_path}/{BATCH}={batch_id}")
        sums = features.invoice_spend(own.withColumn("band", price_band(F.col("UnitPrice"))), "band")
        sums.write.mode("overwrite").parquet(f"{self.invoices_path}/{BATCH}={batch_id}")

    def _latest_prices(self, spark: SparkSession) -> DataFrame | None:
        """The histogram of every candidate price recorded so far."""
        if self._latest is not None:
            return self._prices_at(spark, self._latest)
        recorded = read_if_present(spark, self.prices_path)
        newest = None if recorded is None else recorded.agg(F.max(BATCH)).first()[0]
        return None if newest is None else self._prices_at(spark, newest)

    def spread_shuffles(self, spark: SparkSession) -> None:
        """Let ``spark`` shuffle into at least one partition for every file's worth of recorded lines.

        An aggregation cannot split a partition that is too large, so their
        number has to grow with the lines; small ones are put together again.
        """
        prices = self._latest_prices(spark)
        lines = 0 if prices is None else prices.agg(F.sum("lines")).first()[0] or 0
        fewest = -(-lines // _FILE_LINES)
        if fewest > int(spark.conf.get("spark.sql.shuffle.partitions")):
            spark.conf.set("spark.sql.shuffle.partitions", str(fewest))

    def fence(self, spark: SparkSession) -> PriceFence:
        """The fence over every candidate price recorded so far."""
        prices = self._latest_prices(spark)
        if prices is None:
            return PriceFence(None, None)
        p25, p75 = quantiles_of_histogram(prices, "UnitPrice", "lines", [0.25, 0.75])
        return PriceFence(p25, p75)

    def clean_lines(self, spark: SparkSession) -> DataFrame:
        """The current clean lines: recorded candidates at or below the current fence."""
        fence = self.fence(spark)
        if fence.upper is None:
            return spark.createDataFrame([], cleaning.CLEAN_LINES)
        return spark.read.parquet(self.candidates_path).where(fence.keeps("UnitPrice")).select(*cleaning.CLEAN_COLUMNS)

    def _lines_in_band(self, spark: SparkSession, band: int) -> DataFrame:
        """The recorded candidates of one price band, from a copy that takes in each micro-batch once."""
        path = f"{self.state_dir}/bands/{band}"
        lines = spark.read.parquet(self.candidates_path).where(price_band(F.col("UnitPrice")) == band)
        lines = lines.select("CustomerID", "InvoiceNo", "InvoiceDate", "Country", "UnitPrice", "LineTotal", BATCH)
        copied = read_if_present(spark, path)
        # The last batch copied is copied again, since it may have been replayed.
        new = lines if copied is None else lines.where(F.col(BATCH) >= copied.agg(F.max(BATCH)).first()[0])
        new.write.partitionBy(BATCH).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
        copied = read_if_present(spark, path)
        return lines.where("false") if copied is None else copied

    def customer_rollup(self, spark: SparkSession) -> DataFrame:
        """The rollup of the current clean lines, from invoice sums and the lines in the fence's own band."""
        fence = self.fence(spark)
        if fence.upper is None:
            return features.customer_rollup(spark.createDataFrame([], cleaning.CLEAN_LINES))
        band = band_of(fence.upper)
        below = spark.read.parquet(self.invoices_path).where(F.col("band") < band).drop("band", BATCH)
        cut = self._lines_in_band(spark, band).where(fence.keeps("UnitPrice"))
        return features.rollup_of_invoices(below.unionByName(features.invoice_spend(cut)))

    def publish_view(self, spark: SparkSession, name: str) -> None:
        """Point the catalog view ``name`` at the current clean lines, for every session of the catalog."""
        upper = self.fence(spark).upper
        test = "false" if upper is None else f"UnitPrice <= {upper:f}BD"
        columns = ", ".join(cleaning.CLEAN_COLUMNS)
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{self.candidates_path}` WHERE {test}")


# ------------------------------------------------------------ outputs


def _replace(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


CLEAN_LINES_VIEW = "clean_lines"


def stream_clean_lines(stream: DataFrame, state_dir: str, view: str = CLEAN_LINES_VIEW) -> StreamingQuery:
    """Keep the catalog view ``view`` equal to the clean lines of everything arrived.

    The view reads the ledger through the current fence. Each batch appends
    its candidates and replaces the view, so the work per batch does not grow
    with the lines already recorded.
    """
    ledger = CandidateLedger(state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ledger.append(batch, batch_id)
        ledger.publish_view(batch.sparkSession, view)

    return run_to_end(stream, handle, f"{state_dir}/checkpoint")


def stream_customer_rollup(stream: DataFrame, state_dir: str) -> StreamingQuery:
    """Keep ``state_dir/rollup`` equal to the customer rollup of everything arrived."""
    ledger = CandidateLedger(state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ledger.append(batch, batch_id)
        ledger.spread_shuffles(batch.sparkSession)
        ledger.append_invoices(batch.sparkSession, batch_id)
        _replace(ledger.customer_rollup(batch.sparkSession), f"{state_dir}/rollup")

    return run_to_end(stream, handle, f"{state_dir}/checkpoint")


def stream_revenue_at_risk(stream: DataFrame, state_dir: str) -> StreamingQuery:
    """Keep ``state_dir/revenue_at_risk`` equal to the headline over everything arrived.

    The headline does not use cancellation rates, so only the ledger is needed.
    While the customers so far cannot be scored the table is empty; if that is
    still so when the stream has been consumed, the reason is raised as in the
    batch job.
    """
    ledger = CandidateLedger(state_dir)
    unscored: list[ValueError] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        ledger.append(batch, batch_id)
        ledger.spread_shuffles(batch.sparkSession)
        ledger.append_invoices(batch.sparkSession, batch_id)
        unscored.clear()
        try:
            customers = segments_from_rollup(ledger.customer_rollup(batch.sparkSession))
            headline = reports.revenue_at_risk(customers)
        except (RepeatedEdgeError, TooFewCustomersError) as reason:
            unscored.append(reason)
            headline = reports.revenue_at_risk(batch.sparkSession.createDataFrame([], CUSTOMERS)).limit(0)
        _replace(headline, f"{state_dir}/revenue_at_risk")

    query = run_to_end(stream, handle, f"{state_dir}/checkpoint")
    if unscored:
        raise unscored[0]
    return query


def cancellation_counts(stream: DataFrame) -> DataFrame:
    """Streaming per-customer counts of cancelled and all lines (Spark-managed state)."""
    with_id = stream.where(has_customer_id("CustomerID"))
    return with_id.groupBy(customer_id_as_long("CustomerID").alias("CustomerID")).agg(
        F.count_if(is_cancelled("InvoiceNo")).alias("cancelled"),
        F.count(F.lit(1)).alias("lines"),
    )


def rates_from_counts(counts: DataFrame) -> DataFrame:
    ratio = F.col("cancelled").cast("decimal(20,0)") / F.col("lines").cast("decimal(20,0)")
    return counts.select("CustomerID", F.bround(ratio, 4).cast("double").alias("CancellationRate"))


def stream_cancellation_rate(stream: DataFrame, state_dir: str) -> StreamingQuery:
    """Keep ``state_dir/cancellation_rate`` current from Spark's aggregation state."""

    def handle(counts: DataFrame, batch_id: int) -> None:
        _replace(rates_from_counts(counts), f"{state_dir}/cancellation_rate")

    return run_to_end(cancellation_counts(stream), handle, f"{state_dir}/checkpoint", stateful=True)


def stream_cleaning_funnel(stream: DataFrame, state_dir: str) -> StreamingQuery:
    """Keep ``state_dir/cleaning_funnel`` current from Spark's aggregation state."""

    def handle(counts: DataFrame, batch_id: int) -> None:
        counts = counts.persist()
        try:
            _replace(cleaning.funnel_of_counts(counts, cleaning.fence_of_counts(counts)), f"{state_dir}/cleaning_funnel")
        finally:
            counts.unpersist()

    return run_to_end(cleaning.stage_counts(stream), handle, f"{state_dir}/checkpoint", stateful=True)
