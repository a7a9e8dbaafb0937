"""Parsing landed CSV files held as text lines."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from churnlens.sources import landing
from churnlens.sources.landing import REASON_DATE, REASON_FIELD_COUNT, REASON_OPEN_QUOTE, REASON_QUANTITY, ingest

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
REORDERED = "Description,InvoiceNo,StockCode,Quantity,InvoiceDate,Country,CustomerID,UnitPrice"

# Made-up export files: a byte-order mark, a reordered header, quoting, null
# tokens, a short line, a year-first date, stray letters and an empty last line.
FILES = {
    "a.csv": [
        "﻿" + HEADER,
        '1001,A1,"TRAY 12"", ROUND",2,01/10/2011 10:00,2.00,1012345.0,Ireland',
        "1002,B2, MUG ,NA,2/3/2011 7:05,N/A,,France ",
        "1003,B2,MUG,3,01/10/2011",
        "1004,C3,BAG,2,2011-01-10 10:00,3.00,7,Spain",
        "1005,C3,BAG,2x,01/10/2011 10:00,3.00,7,Spain",
        "",
    ],
    "b.csv": [
        REORDERED,
        "LAMP,2001,D4,1,12/31/2011 19:59,Germany,42,10.50",
        'NULL,2002,D4,1,12/31/2011 19:59,"Germany, East",NaN,"1.25"',
    ],
}


def landed(spark):
    rows = [(name, i + 1, line) for name, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "FileName string, LineNo bigint, Line string")


def test_valid_lines_bind_by_header_name(spark):
    result = ingest(landed(spark))
    got = {(r["FileName"], r["LineNo"]): r for r in result.lines.collect()}
    assert sorted(got) == [("a.csv", 2), ("a.csv", 3), ("b.csv", 2), ("b.csv", 3)]
    first = got[("a.csv", 2)]
    assert first["Description"] == 'TRAY 12", ROUND'
    assert first["CustomerID"] == "1012345.0"
    assert first["UnitPrice"] == Decimal("2.0000")
    second = got[("a.csv", 3)]
    assert second["Description"] == " MUG "
    assert second["Quantity"] is None and second["UnitPrice"] is None and second["CustomerID"] is None
    assert second["Country"] == "France "
    moved = got[("b.csv", 2)]
    assert (moved["InvoiceNo"], moved["Description"], moved["UnitPrice"], moved["CustomerID"]) == (
        "2001", "LAMP", Decimal("10.5000"), "42",
    )
    quoted = got[("b.csv", 3)]
    assert quoted["Description"] is None and quoted["Country"] == "Germany, East" and quoted["CustomerID"] is None


def test_invalid_lines_are_quarantined_with_reasons(spark):
    result = ingest(landed(spark))
    got = {r["LineNo"]: r["Reason"] for r in result.quarantine.collect()}
    assert got == {4: REASON_FIELD_COUNT, 5: REASON_DATE, 6: REASON_QUANTITY}
    lines = {r["LineNo"]: r["Line"] for r in result.quarantine.collect()}
    assert lines[4] == "1003,B2,MUG,3,01/10/2011"


def records(lines):
    """Plain reading of a file's lines, character by character: records by first line, and lines of an unclosed one."""
    found, first, held, quoted = {}, 1, [], False
    for number, line in enumerate(lines, 1):
        if not held:
            first = number
        held.append(line)
        at, fresh = 0, not quoted
        while at < len(line):
            if quoted:
                if line[at] == '"' and line[at + 1 : at + 2] == '"':
                    at += 1
                elif line[at] == '"':
                    quoted = False
            elif fresh and line[at] == '"':
                quoted = True
            fresh = not quoted and line[at] == ","
            at += 1
        if not quoted:
            found[first] = ("\n".join(held), False)
            held = []
    return found | {first + i: (line, True) for i, line in enumerate(held)}


@pytest.mark.parametrize("piece", [10_000, 3])
def test_records_over_several_lines_match_a_plain_reader(spark, monkeypatch, piece):
    monkeypatch.setattr(landing, "PIECE_LINES", piece)
    # Lines are made up for the test, with quotes in every odd place.
    draw = random.Random(8)
    files = {f"{i}.csv": ["".join(draw.choices('ab,,"" ', k=draw.randint(0, 9))) for _ in range(draw.randint(1, 40))] for i in range(60)}
    files["stray.csv"] = ["h,i", 'TRAY 12" ROUND,1', '"over', "three", 'lines",2', 'a "b" c,3', '"open,4', "lost,5"]
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    draw.shuffle(rows)
    found = {}
    for r in landing.join_records(spark.createDataFrame(rows, "FileName string, LineNo bigint, Line string")).collect():
        assert found.setdefault((r["FileName"], r["LineNo"]), (r["Line"], r["Broken"])) == (r["Line"], r["Broken"])
    assert found == {(name, n): record for name, lines in files.items() for n, record in records(lines).items()}


def test_stray_and_open_quotes_lose_no_other_record(spark, monkeypatch):
    monkeypatch.setattr(landing, "RECORD_LINES", 4)
    fields = "1,01/10/2011 10:00,2.00,7,Spain"
    files = {
        "a.csv": [HEADER, f'1,A,12" PLATE,{fields}', f"2,A,CUP,{fields}", '3,A,"OVER', "", f'LINES",{fields}', f"4,A,MUG,{fields}", f'5,A,"OPEN,{fields}', f"6,A,JAR,{fields}"],
        "b.csv": [HEADER, '1,A,"FIVE', "b", "c", "d", f'e",{fields}', f'2,A,8" BOWL,{fields}'],
    }
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    result = ingest(spark.createDataFrame(rows, "FileName string, LineNo bigint, Line string"), spanning=True)
    good = {(r["FileName"], r["LineNo"]): r["Description"] for r in result.lines.collect()}
    assert good == {("a.csv", 2): '12" PLATE', ("a.csv", 3): "CUP", ("a.csv", 4): "OVER\n\nLINES", ("a.csv", 7): "MUG", ("b.csv", 7): '8" BOWL'}
    bad = sorted((r["FileName"], r["LineNo"], r["Reason"]) for r in result.quarantine.collect())
    assert bad == [(f, n, REASON_OPEN_QUOTE) for f, n in [("a.csv", 8), ("a.csv", 9), *(("b.csv", n) for n in range(2, 7))]]


@pytest.mark.parametrize("split", ["128m", "64"])
def test_lines_are_numbered_however_files_are_split(spark, out_dir, split):
    lines = {f"{out_dir}/{name}.csv": [f"{name}{i}" for i in range(size)] for name, size in (("a", 70), ("b", 1), ("c", 33))}
    for path, text in lines.items():
        with open(path, "w") as file:
            file.write("\n".join(text) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        found = sorted((r["FileName"].split(":", 1)[-1], r["LineNo"], r["Line"]) for r in landing.read_landed_files(spark, out_dir).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == sorted((path, i + 1, line) for path, text in lines.items() for i, line in enumerate(text))
