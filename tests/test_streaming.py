"""Streaming jobs end equal to their batch counterparts, across a restart."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnlens.operators import cleaning, features, reports
from churnlens.plans import streams
from churnlens.plans.customers import segments_from_clean
from churnlens.sources.landing import ingest
from churnlens.sources.tables import read_invoice_lines, read_landing_csv
from churnlens.streaming import invoices
from churnlens.streaming.invoices import CandidateLedger, band_of, price_band
from churnlens.streaming.landing import read_landing_text_stream, stream_ingest
from tests.fixtures import raw_lines
from tests.helpers import rows_of


def _land_in_parts(table, folder: str, name: str, parts: int, order_by: str) -> list[str]:
    """Write ``table`` as ``parts`` Parquet files in arrival order, oldest first."""
    os.makedirs(folder, exist_ok=True)
    table = table.sort_by(order_by)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/{name}-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


@pytest.fixture()
def arrivals(data_root):
    """Invoice lines of the smallest tables, landed as three files; the last held back."""
    source = tempfile.mkdtemp(prefix="churnlens-stream-")
    folder = f"{source}/invoice_lines.parquet"
    table = pq.read_table(f"{data_root}/sf0.001/invoice_lines.parquet")
    paths = _land_in_parts(table, f"{source}/incoming", "part", 3, "ReceivedAt")
    os.makedirs(folder)
    for p in paths[:2]:
        os.rename(p, f"{folder}/{os.path.basename(p)}")
    return source, paths[2], folder


def _finish(arrivals_fixture):
    source, last, folder = arrivals_fixture
    target = f"{folder}/{os.path.basename(last)}"
    if not os.path.exists(target):
        os.rename(last, target)


@pytest.fixture(scope="module")
def batch_lines(spark, data_root):
    return read_invoice_lines(spark, f"{data_root}/sf0.001")


JOBS = {
    "clean": (streams.stream_clean_lines, lambda lines: cleaning.clean_transactions(lines)),
    "rollup": (streams.stream_customer_rollup, lambda lines: features.customer_rollup(cleaning.clean_transactions(lines))),
    "rates": (streams.stream_cancellation_rate, features.cancellation_rate),
    "funnel": (streams.stream_cleaning_funnel, cleaning.cleaning_funnel),
    "headline": (
        streams.stream_revenue_at_risk,
        lambda lines: reports.revenue_at_risk(segments_from_clean(cleaning.clean_transactions(lines))),
    ),
}


@pytest.mark.parametrize("name", list(JOBS))
def test_stream_restarts_and_ends_equal_to_batch(spark, arrivals, batch_lines, name):
    job, batch = JOBS[name]
    source = arrivals[0]
    state = tempfile.mkdtemp(prefix=f"churnlens-{name}-")
    job(spark, source, state, files_per_batch=1)
    _finish(arrivals)
    final = job(spark, source, state, files_per_batch=1)
    assert rows_of(final) == rows_of(batch(batch_lines))
    again = job(spark, source, state, files_per_batch=1)
    assert rows_of(again) == rows_of(final)


def test_clean_lines_view_follows_each_run(spark, arrivals, batch_lines, out_dir):
    source = arrivals[0]
    early = rows_of(streams.stream_clean_lines(spark, source, out_dir, files_per_batch=1))
    assert rows_of(spark.newSession().table("clean_lines")) == early
    _finish(arrivals)
    streams.stream_clean_lines(spark, source, out_dir)
    assert rows_of(spark.newSession().table("clean_lines")) == rows_of(cleaning.clean_transactions(batch_lines))


def test_landing_stream_ingests_each_file_once(spark, data_root):
    source = tempfile.mkdtemp(prefix="churnlens-landing-")
    table = pq.read_table(f"{data_root}/sf0.001/landing_csv.parquet")
    names = sorted(set(table.column("FileName").to_pylist()))
    folder = f"{source}/landing_csv.parquet"
    os.makedirs(folder)
    for i, name in enumerate(names):
        part = table.filter(pc.equal(table.column("FileName"), name))
        path = f"{folder}/file-{i:03d}.parquet"
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    state = tempfile.mkdtemp(prefix="churnlens-landing-state-")
    streams.stream_ingest_landing_csv(spark, source, state, files_per_batch=2)
    final = streams.stream_ingest_landing_csv(spark, source, state, files_per_batch=2)
    want = ingest(read_landing_csv(spark, f"{data_root}/sf0.001")).lines
    assert rows_of(final) == rows_of(want)


def test_landing_folder_of_csv_files_streams_like_the_batch_parser(spark, out_dir):
    # Made-up export files written as real CSV text, one with a byte-order
    # mark and a reordered header, one ending with an empty last line.
    folder = tempfile.mkdtemp(prefix="churnlens-csv-")
    files = {
        "a.csv": "\ufeffInvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
        '1,A1,"MUG, BIG",2,01/10/2011 10:00,2.00,7,Ireland\n'
        "2,A1,MUG,x,01/10/2011 10:00,2.00,7,Ireland\n",
        "b.csv": "Country,InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID\n"
        "Spain,3,B2,TRAY,1,2/3/2011 7:05,4.00,NA\n",
    }
    for i, (name, text) in enumerate(files.items()):
        path = f"{folder}/{name}"
        with open(path, "w", encoding="utf-8") as handle:
            handle.write(text)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    stream_ingest(read_landing_text_stream(spark, folder, files_per_batch=1), out_dir)
    got = spark.read.parquet(f"{out_dir}/lines").drop("batch_id")
    assert sorted((r["InvoiceNo"], r["Description"], r["CustomerID"], r["Country"]) for r in got.collect()) == [
        ("1", "MUG, BIG", "7", "Ireland"),
        ("3", "TRAY", None, "Spain"),
    ]
    quarantined = spark.read.parquet(f"{out_dir}/quarantine").collect()
    assert [(r["LineNo"], r["Reason"]) for r in quarantined] == [(3, "Quantity is not an integer")]


def test_rollup_from_price_bands_equals_that_of_the_clean_lines(spark, out_dir):
    # Made-up lines with prices on and around the edges of the bands.
    def lines(first: int, prices: list[str]):
        return raw_lines(
            spark,
            [(f"{first + i % 3}", "A1", "MUG", 2, f"0{1 + i % 3}/10/2011 10:00", p, str(i % 3), "Spain") for i, p in enumerate(prices)],
        )

    ledger = CandidateLedger(out_dir)
    batches = [["0.5", "1", "1.99", "2", "2.5", "300"], ["-1", "4", "7.99", "8", "8.01"], ["16", "15.99", "31", "32", "64", "20"], []]
    for batch_id, prices in enumerate(batches):
        ledger.append(lines(100 * batch_id, prices), batch_id)
        ledger.append_invoices(spark, batch_id)
        assert rows_of(ledger.customer_rollup(spark)) == rows_of(features.customer_rollup(ledger.clean_lines(spark)))
    values = [Decimal(p) for b in batches for p in b]
    bands = spark.createDataFrame([(v,) for v in values], "price decimal(18,4)").select(price_band(F.col("price")))
    assert [r[0] for r in bands.collect()] == [band_of(v) for v in values]


def test_recorded_lines_keep_their_order_of_arrival(spark, out_dir):
    # Made-up lines of two invoices whose prices alternate.
    prices = ["1", "9", "2", "8", "3", "7"]
    rows = [(str(i // 3), "A1", "MUG", 1, "01/10/2011 10:00", p, "7", "Spain") for i, p in enumerate(prices)]
    ledger = CandidateLedger(out_dir)
    ledger.append(raw_lines(spark, rows).coalesce(1), 0)
    assert [r["UnitPrice"] for r in spark.read.parquet(ledger.candidates_path).collect()] == [Decimal(p) for p in prices]


def test_a_replayed_batch_enters_the_copy_of_a_band_once(spark, out_dir):
    # Made-up lines, all in the price band that the fence cuts.
    rows = [(str(i), "A1", "MUG", 1, "01/10/2011 10:00", p, "7", "Spain") for i, p in enumerate(["8", "9", "9.5"])]
    ledger = CandidateLedger(out_dir)
    for batch_id in (0, 1, 1, 2):
        ledger.append(raw_lines(spark, rows), batch_id)
        ledger.append_invoices(spark, batch_id)
        rollup = ledger.customer_rollup(spark)
        assert rows_of(rollup) == rows_of(features.customer_rollup(ledger.clean_lines(spark)))
    copied = spark.read.parquet(f"{out_dir}/bands/{band_of(ledger.fence(spark).upper)}")
    assert sorted(r["batch_id"] for r in copied.collect()) == sorted([0, 1, 2] * 3)


@pytest.mark.parametrize("name", ["rollup", "headline"])
def test_tasks_of_a_stream_take_in_few_lines_however_many_arrive(spark, data_root, monkeypatch, name):
    monkeypatch.setattr(invoices, "_FILE_LINES", 500)
    monkeypatch.setitem(invoices._TASK_SETTINGS, "spark.sql.files.maxPartitionBytes", "1k")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    most = []

    def rollup(ledger, session):
        lines = session.read.parquet(ledger.candidates_path)
        most.append(lines.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        return customer_rollup(ledger, session)

    customer_rollup = CandidateLedger.customer_rollup
    monkeypatch.setattr(CandidateLedger, "customer_rollup", rollup)
    found = JOBS[name][0](spark, f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="churnlens-stream-"))
    assert found.count() > 0
    assert most == [500]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


@pytest.mark.parametrize("name", ["rollup", "headline"])
def test_shuffles_of_a_stream_get_more_partitions_with_more_lines(spark, data_root, monkeypatch, partitions, name):
    monkeypatch.setattr(invoices, "_FILE_LINES", 200)
    monkeypatch.setitem(invoices._TASK_SETTINGS, "spark.sql.adaptive.coalescePartitions.enabled", "false")
    partitions(4)
    state = tempfile.mkdtemp(prefix="churnlens-stream-")
    assert JOBS[name][0](spark, f"{data_root}/sf0.001", state).count() > 0
    written = spark.read.parquet(f"{state}/invoices").groupBy(F.input_file_name()).count()
    assert written.agg(F.max("count")).first()[0] <= 200
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
