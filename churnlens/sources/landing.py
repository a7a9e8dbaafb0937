"""Parsing landed CSV export files held as text lines.

Input rows are (FileName, LineNo, Line). Line 1 of each file is its header
(a leading byte-order mark is dropped) and names the eight raw columns in any
order; every other non-empty line is a record whose fields bind to columns by
that header's names.

Fields are split on commas outside double quotes with one regular expression
(JVM side, no Python per row); a quoted field loses its quotes and ``""``
becomes ``"``. Empty fields and the tokens NA, N/A, NULL and NaN become null;
other text is kept exactly, spaces included.

A record goes to quarantine, with a reason, when its field count differs from
its header's, when a non-null Quantity is not an integer, a non-null
UnitPrice is not a decimal number, or a non-null InvoiceDate does not parse
month first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.parsing import INVOICE_DATE_PATTERN, strip_unicode_space
from churnlens.schema import INGESTED_LINES, PRICE_TYPE, QUARANTINE, RAW_CSV_COLUMNS
from churnlens.session import materialize

# Tokens read as a missing value (besides the empty field).
NULL_TOKENS = ["NA", "N/A", "NULL", "NaN"]
# One field and the comma that ends it; the line is given a final comma. The
# possessive repeats keep the matcher from recursing into long quoted fields.
FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*),'
BOM = "\ufeff"
# A line whose last field is quoted and not closed. Text after a closing quote
# belongs to the field, up to the next comma.
OPEN_PATTERN = r'^(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|(?!")[^,]*+),)*+"[^"]*+(?:""[^"]*+)*+\z'
# Lines that one task follows at a time, and the most that one record may have.
PIECE_LINES = 10_000
RECORD_LINES = 10_000
# A whole number written with a decimal point, spaces around it allowed.
WHOLE_NUMBER_PATTERN = r"^(\s*[+-]?[0-9]+)\.0*\s*$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

REASON_NO_HEADER = "file has no header line"
REASON_FIELD_COUNT = "field count differs from header"
REASON_OPEN_QUOTE = "quote does not close"
REASON_NO_DATE = "InvoiceDate is missing"
REASON_CUSTOMER = "CustomerID is not an integer"
REASON_QUANTITY = "Quantity is not an integer"
REASON_PRICE = "UnitPrice is not a decimal number"
REASON_DATE = "InvoiceDate does not parse month first"


@dataclass
class Ingested:
    lines: DataFrame
    quarantine: DataFrame


def split_fields(line: Column) -> Column:
    """Raw (still quoted) fields of a CSV line, as array<string>."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1)


def _unquote_all(fields: Column) -> Column:
    def one(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, 2, 1 << 30), '"$', "")
        return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(f)

    return F.transform(fields, one)


def _null_token(value: Column) -> Column:
    return F.when((value == "") | value.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)


def headers(landed: DataFrame) -> DataFrame:
    """One row per file: FileName and its column names in file order."""
    first = landed.where(F.col("LineNo") == 1)
    text = F.regexp_replace(F.col("Line"), f"^{BOM}", "")
    return first.select("FileName", _unquote_all(split_fields(text)).alias("__header"))


def _once(df: DataFrame, keep: list[str], **computed: Column) -> DataFrame:
    """Add ``computed`` columns evaluated once per row.

    The values pass through a one-element ``inline`` generator: later filters
    on them then stay above it instead of being pushed down with the whole
    parsing expression substituted into every reference.
    """
    packed = F.struct(*[col.alias(name) for name, col in computed.items()])
    return df.select(*keep, F.inline(F.array(packed)))


def ingest(landed: DataFrame, *, spanning: bool = False, complete: bool = False) -> Ingested:
    """Typed raw lines keyed by (FileName, LineNo), and the quarantined lines.

    With ``spanning``, the lines are first put together to records that may
    span several of them inside quotes. With ``complete``, a record also needs
    a date and a customer id that is blank or an integer; ids written as
    ``1012345.0`` are read as integers.
    """
    landed = join_records(landed) if spanning else landed.withColumn("Broken", F.lit(False))
    records = landed.where((F.col("LineNo") > 1) & (F.col("Line") != ""))
    with_header = records.join(headers(landed), "FileName", "left")
    base = ["FileName", "LineNo", "Line"]
    split = _once(
        with_header,
        base + ["Broken", "__header"],
        __fields=_unquote_all(split_fields(F.col("Line"))),
    )
    values = {}
    for name in RAW_CSV_COLUMNS:
        pos = F.array_position(F.col("__header"), name)
        values[name] = F.when(pos > 0, F.try_element_at(F.col("__fields"), pos.cast("int")))
    raw = _once(
        split,
        base + ["Broken"],
        __count=F.size("__fields"),
        __expected=F.size("__header"),
        __orphan=F.col("__header").isNull(),
        **values,
    )
    parsed = raw.select(
        *base,
        "Broken",
        "__count",
        "__expected",
        "__orphan",
        *[_null_token(F.col(n)).alias(n) for n in RAW_CSV_COLUMNS],
    )
    if complete:
        parsed = parsed.withColumn("CustomerID", F.regexp_replace("CustomerID", WHOLE_NUMBER_PATTERN, "$1"))
    customer = strip_unicode_space(F.col("CustomerID"))
    bad_customer = F.col("CustomerID").isNotNull() & (customer != "") & (
        ~customer.rlike(INTEGER_PATTERN) | customer.try_cast("long").isNull()
    )
    q, p, d = F.col("Quantity"), F.col("UnitPrice"), F.col("InvoiceDate")
    bad_quantity = q.isNotNull() & (~q.rlike(INTEGER_PATTERN) | q.try_cast("long").isNull())
    bad_price = p.isNotNull() & (~p.rlike(DECIMAL_PATTERN) | p.try_cast(PRICE_TYPE).isNull())
    bad_date = d.isNotNull() & F.try_to_timestamp(d, F.lit(INVOICE_DATE_PATTERN)).isNull()
    reason = (
        F.when(F.col("__orphan"), F.lit(REASON_NO_HEADER))
        .when(F.col("Broken"), F.lit(REASON_OPEN_QUOTE))
        .when(F.col("__count") != F.col("__expected"), F.lit(REASON_FIELD_COUNT))
        .when(bad_quantity, F.lit(REASON_QUANTITY))
        .when(bad_price, F.lit(REASON_PRICE))
        .when(bad_date, F.lit(REASON_DATE))
        .when(F.lit(complete) & d.isNull(), F.lit(REASON_NO_DATE))
        .when(F.lit(complete) & bad_customer, F.lit(REASON_CUSTOMER))
    )
    checked = _once(parsed, base + RAW_CSV_COLUMNS, Reason=reason)
    good = checked.where(F.col("Reason").isNull()).select(
        "FileName",
        "LineNo",
        "InvoiceNo",
        "StockCode",
        "Description",
        F.col("Quantity").cast("long").alias("Quantity"),
        "InvoiceDate",
        F.col("UnitPrice").cast(PRICE_TYPE).alias("UnitPrice"),
        "CustomerID",
        "Country",
    )
    bad = checked.where(F.col("Reason").isNotNull()).select(*[f.name for f in QUARANTINE.fields])
    return Ingested(good.select(*[f.name for f in INGESTED_LINES.fields]), bad)


def _quote_states(rows: DataFrame, group: list[str], order: str, start: Column) -> DataFrame:
    """Add ``open_before``: whether a quoted field is open where a row begins; its group begins in state ``start``.

    A row leaves the state ``from_closed`` or ``from_open``, depending on the
    one it meets. Where both are the same it settles the state, and where each
    is the other's opposite it flips it. So the state is that of the last row
    that settled it, flipped once for each flip since.
    """
    window = Window.partitionBy(*group).orderBy(order)
    earlier = window.rowsBetween(Window.unboundedPreceding, -1)
    flips = F.when(F.col("from_closed") & ~F.col("from_open"), 1).otherwise(0)
    flipped = rows.withColumn("__flips", F.sum(flips).over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    odd = F.col("__flips") % 2 == 1
    # The state that would become the settled one by all flips up to there.
    settled = flipped.withColumn("__settled", F.when(F.col("from_closed") == F.col("from_open"), F.col("from_closed") != odd))
    last = F.coalesce(F.last("__settled", ignorenulls=True).over(earlier), start)
    known = settled.withColumns({"__last": last, "__odd": F.coalesce(F.lag(odd).over(window), F.lit(False))})
    return known.withColumn("open_before", F.col("__last") != F.col("__odd")).drop("__flips", "__settled", "__last", "__odd")


def join_records(lines: DataFrame) -> DataFrame:
    """Put records that span several text lines together, under their first line's number.

    While a quoted field is open, the next line continues it after a line
    feed. Only a quote at the start of a field opens one; elsewhere it is
    ordinary text. A record whose quote never closes, or that has more than
    RECORD_LINES lines, is left in its lines, each with ``Broken`` set.

    Each line is read for both states it may begin in, so a file is worked on
    in pieces of PIECE_LINES lines, by as many tasks.
    """
    reads = [F.concat(F.lit(start), "Line").rlike(OPEN_PATTERN).alias(name) for start, name in (("", "from_closed"), ('"', "from_open"))]
    read = lines.select("FileName", "LineNo", "Line", F.floor(F.col("LineNo") / PIECE_LINES).alias("piece"), *reads)

    def step(state: Column, line: Column) -> Column:
        return F.struct(*[F.when(state[n], line["from_open"]).otherwise(line["from_closed"]).alias(n) for n in ("from_closed", "from_open")])

    in_order = F.array_sort(F.collect_list(F.struct("LineNo", "from_closed", "from_open")))
    begin = F.struct(F.lit(False).alias("from_closed"), F.lit(True).alias("from_open"))
    pieces = read.groupBy("FileName", "piece").agg(F.aggregate(in_order, begin, step).alias("whole")).select("FileName", "piece", "whole.*")
    starts = _quote_states(pieces, ["FileName"], "piece", F.lit(False)).select("FileName", "piece", F.col("open_before").alias("start"))
    states = _quote_states(read.join(starts, ["FileName", "piece"]), ["FileName", "piece"], "LineNo", F.col("start"))
    after = F.when(F.col("open_before"), F.col("from_open")).otherwise(F.col("from_closed"))
    marked = materialize(states.select("FileName", "LineNo", "Line", "open_before", after.alias("open_after")))

    whole = marked.where("not open_before and not open_after").select("FileName", "LineNo", "Line", F.lit(False).alias("Broken"))
    closed = marked.groupBy("FileName").agg(F.max(F.when(~F.col("open_after"), F.col("LineNo"))).alias("closed"))
    parts = marked.where("open_before or open_after").join(closed, "FileName")
    endless = F.coalesce(F.col("LineNo") > F.col("closed"), F.lit(True))
    # Lines of records that close: few, as most records are a single line.
    order = Window.partitionBy("FileName").orderBy("LineNo").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.last(F.when(~F.col("open_before"), F.col("LineNo")), ignorenulls=True).over(order)
    spans = parts.where(~endless).withColumn("first", first)
    spans = spans.withColumn("last", F.max("LineNo").over(Window.partitionBy("FileName", "first")))
    long = F.col("last") - F.col("first") >= RECORD_LINES
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("LineNo", "Line"))), lambda p: p["Line"]), "\n")
    joined = spans.where(~long).groupBy("FileName", F.col("first").alias("LineNo")).agg(text.alias("Line"), F.lit(False).alias("Broken"))
    broken = parts.where(endless).select("FileName", "LineNo", "Line").unionAll(spans.where(long).select("FileName", "LineNo", "Line"))
    return whole.unionAll(joined).unionAll(broken.withColumn("Broken", F.lit(True)))


def file_lines(files: DataFrame) -> DataFrame:
    """(FileName, LineNo, Line) from whole-file text rows (``path``, ``value``).

    A file that ends with a line break yields an empty last line, which the
    parser skips.
    """
    exploded = files.select(F.col("path").alias("FileName"), F.posexplode(F.split("value", "\r?\n")).alias("pos", "Line"))
    return exploded.select("FileName", (F.col("pos") + 1).cast("long").alias("LineNo"), "Line")


def read_landed_files(spark, path: str) -> DataFrame:
    """Lines of headed CSV files under ``path``, numbered from 1 in each file.

    Large files are read in parts by many tasks. A line's number is its place
    in its part plus the number of lines in the parts before.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("FileName"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("Line"),
    )
    parts = lines.groupBy("FileName", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    earlier = Window.partitionBy("FileName").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("FileName", "part", (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first") + 1).alias("offset"))
    return lines.join(offsets, ["FileName", "part"]).select("FileName", (F.col("at") + F.col("offset")).alias("LineNo"), "Line")


def read_raw_csv(spark, path: str) -> Ingested:
    """Raw invoice lines from headed CSV files, binding columns by each file's header.

    Every field stays text until it is checked (ids keep their exact form),
    the tokens NA, N/A, NULL and NaN become null, and lines that fail the
    checks are returned as quarantine instead of failing the read. The files
    carry no arrival time, so ReceivedAt is null.
    """
    parsed = ingest(read_landed_files(spark, path), spanning=True)
    lines = parsed.lines.select(
        *RAW_CSV_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("ReceivedAt")
    )
    return Ingested(lines, parsed.quarantine)


# ------------------------------------------------- reference SQL (DuckDB)
# The same parsing as plain SQL over a view named landing_csv, for the tests.

_UNQUOTE_SQL = (
    "list_transform({arr}, lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
    "THEN replace(f[2:length(f) - 1], '\"\"', '\"') ELSE f END)"
)
_SPLIT_SQL = "regexp_extract_all({line} || ',', '(\"(?:[^\"]|\"\")*\"|[^,]*),', 1)"


def _field_sql(name: str) -> str:
    pos = f"list_position(hdr, '{name}')"
    raw = f"CASE WHEN {pos} > 0 THEN fld[{pos}] END"
    return f"CASE WHEN {raw} IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN NULL ELSE {raw} END AS {name}"


INGEST_LANDING_CSV_SQL = f"""
WITH h AS (
  SELECT FileName,
         {_UNQUOTE_SQL.format(arr=_SPLIT_SQL.format(line="regexp_replace(Line, '^' || chr(65279), '')"))} AS hdr
  FROM landing_csv WHERE LineNo = 1
), r AS (
  SELECT l.FileName, l.LineNo, h.hdr, {_UNQUOTE_SQL.format(arr=_SPLIT_SQL.format(line="l.Line"))} AS fld
  FROM landing_csv l LEFT JOIN h USING (FileName)
  WHERE l.LineNo > 1 AND l.Line <> ''
), v AS (
  SELECT FileName, LineNo, hdr, fld, {", ".join(_field_sql(n) for n in RAW_CSV_COLUMNS)} FROM r
)
SELECT FileName, LineNo, InvoiceNo, StockCode, Description, CAST(Quantity AS BIGINT) AS Quantity,
       InvoiceDate, CAST(UnitPrice AS DECIMAL(18,4)) AS UnitPrice, CustomerID, Country
FROM v
WHERE hdr IS NOT NULL AND len(fld) = len(hdr)
  AND (Quantity IS NULL OR (regexp_full_match(Quantity, '[+-]?[0-9]+') AND TRY_CAST(Quantity AS BIGINT) IS NOT NULL))
  AND (UnitPrice IS NULL OR (regexp_full_match(UnitPrice, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                             AND TRY_CAST(UnitPrice AS DECIMAL(18,4)) IS NOT NULL))
  AND (InvoiceDate IS NULL OR try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') IS NOT NULL)
"""
