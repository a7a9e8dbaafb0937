"""CSV exports read back with the same values and types."""

from __future__ import annotations

import glob
from datetime import datetime
from decimal import Decimal

from churnlens.schema import CLEAN_LINES
from churnlens.sources.csv_io import read_csv, write_csv
from churnlens.sources.landing import read_raw_csv
from tests.helpers import rows_of

# Made-up clean lines with awkward text: quotes, commas, spaces, a line break,
# accents, an empty string and nulls.
ROWS = [
    ("1", "A1", 'TRAY 12", ROUND', 2, datetime(2011, 1, 10, 10, 0), Decimal("2.0000"), 1, "Ireland", Decimal("4.00")),
    ("2", "B2", "  MUG  ", 1, datetime(2011, 1, 9, 9, 0), Decimal("1.5000"), 2, " Spain", Decimal("1.50")),
    ("3", "C3", "NOTE:\nleave at door", 1, datetime(2011, 1, 11, 8, 0), Decimal("3.0000"), 3, "Côte d'Ivoire", Decimal("3.00")),
    ("4", "D4", "", 1, datetime(2011, 1, 12, 8, 0), Decimal("0.0000"), 4, None, Decimal("0.00")),
    (None, "E5", None, 3, datetime(2011, 1, 12, 8, 0), Decimal("-5.0000"), 5, "France", Decimal("-15.00")),
]


def test_clean_lines_round_trip(spark, out_dir):
    df = spark.createDataFrame(ROWS, CLEAN_LINES).orderBy("InvoiceDate")
    write_csv(df, f"{out_dir}/csv")
    back = read_csv(spark, f"{out_dir}/csv", CLEAN_LINES)
    assert back.schema == CLEAN_LINES or [f.dataType for f in back.schema] == [f.dataType for f in CLEAN_LINES]
    assert rows_of(back) == rows_of(df)


def test_files_in_name_order_are_in_time_order(spark, out_dir):
    df = spark.createDataFrame(ROWS * 20, CLEAN_LINES).repartition(5).orderBy("InvoiceDate")
    write_csv(df, f"{out_dir}/sorted")
    times = []
    for part in sorted(glob.glob(f"{out_dir}/sorted/part-*.csv")):
        times += [r["InvoiceDate"] for r in read_csv(spark, part, CLEAN_LINES).collect()]
    assert times == sorted(times) and len(times) == 100


def test_raw_csv_binds_by_header_name(spark, out_dir):
    # A made-up raw export in two files, one with its columns in another order.
    with open(f"{out_dir}/part-a.csv", "w", encoding="utf-8") as handle:
        handle.write("InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n")
        handle.write('1002,B2,"TRAY 12"", ROUND",1,12/09/2011 12:00,4.00, 00017 ,France\n')
        handle.write("C1003,A1,MUG,-2,12/20/2011 09:00,2.00,,Ireland\n")
    with open(f"{out_dir}/part-b.csv", "w", encoding="utf-8") as handle:
        handle.write("Country,InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID\n")
        handle.write("Spain,1005,C3,BAG,3,9/10/2011 18:00,NA,12346.0\n")
    result = read_raw_csv(spark, out_dir)
    assert result.quarantine.count() == 0
    rows = {r["InvoiceNo"]: r for r in result.lines.collect()}
    assert rows["1002"]["Description"] == 'TRAY 12", ROUND' and rows["1002"]["CustomerID"] == " 00017 "
    assert rows["C1003"]["Quantity"] == -2 and rows["C1003"]["CustomerID"] is None
    assert rows["1005"]["Country"] == "Spain" and rows["1005"]["UnitPrice"] is None
    assert rows["1005"]["CustomerID"] == "12346.0" and rows["1005"]["ReceivedAt"] is None


def test_raw_csv_keeps_line_breaks_and_long_text_in_quotes(spark, out_dir):
    # A made-up export with a record over three text lines and a very long field.
    with open(f"{out_dir}/part-a.csv", "w", encoding="utf-8") as handle:
        handle.write("InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n")
        handle.write('1001,A1,"LARGE ""TRAY""\n\nROUND",1,12/09/2011 12:00,4.00,17,France\n')
        handle.write('1002,A1,"' + 'x""y,' * 20_000 + '",1,12/09/2011 12:00,4.00,17,France\n')
        handle.write('1003,A1,"NEVER CLOSED,1,12/09/2011 12:00,4.00,17,France\n')
    result = read_raw_csv(spark, out_dir)
    rows = {r["InvoiceNo"]: r["Description"] for r in result.lines.collect()}
    assert rows == {"1001": 'LARGE "TRAY"\n\nROUND', "1002": 'x"y,' * 20_000}
    assert [r["LineNo"] for r in result.quarantine.collect()] == [6]
