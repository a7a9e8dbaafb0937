"""Even shards of a corpus by sampled splitters.

Records are ordered by a hash of their text, so equal texts lie side by side.
A sample of keys, drawn in proportion to record size, gives quantile
boundaries; each range is then summed and numbered on its own, and a range
that came out too full is cut again at boundaries sampled inside it. With the
exact totals of all ranges known, every record has an exact position in bytes
and in rows, and shards are equal stretches of bytes. Everything is a
DataFrame expression; the driver holds one row per range.
"""

from __future__ import annotations

import bisect
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.rows import free_name
from churnlens.session import materialize

# Rows a range should hold; a window task sorts one range.
ROWS_PER_RANGE = 250_000
# A range this many times fuller than its share is cut again.
OVERFULL = 2.0
SAMPLES_PER_RANGE = 40
# Equal texts stay in one shard while they take at most this share of it.
WHOLE_GROUP_SHARE = 0.005


def _order_key(high: Column, low: Column) -> Column:
    """Twenty decimal digits by which records are ordered: text hash, then record hash."""
    digits = lambda c: F.lpad(F.pmod(c, F.lit(10**18)).cast("string"), 18, "0")
    return F.concat(digits(high), digits(low))


def _index(key: Column, bounds: list[str]) -> Column:
    """How many sorted bounds are at most ``key``, by binary search in one expression."""
    if not bounds:
        return F.lit(0)
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    listed = F.lit(bounds)
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda at, step: F.when(
            (at + step <= len(bounds)) & (F.get(listed, at + step - 1) <= key), at + step
        ).otherwise(at),
    )


def _sample_bounds(rows: DataFrame, size: int, ranges: int, seed: int) -> list[str]:
    """Quantile boundaries of a sample of keys that follows record sizes."""
    if ranges < 2:
        return []
    wanted = SAMPLES_PER_RANGE * ranges
    hit = F.rand(seed) * size < F.col("size") * wanted
    drawn = sorted(r["key"] for r in rows.where(hit).select("key").collect())
    return sorted({drawn[i * len(drawn) // ranges] for i in range(1, ranges)}) if drawn else []


def _totals(rows: DataFrame, bounds: list[str]) -> list[tuple[int, int]]:
    found = {
        r["part"]: (r["rows"], r["bytes"])
        for r in rows.groupBy(_index(F.col("key"), bounds).alias("part"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"))
        .collect()
    }
    return [found.get(i, (0, 0)) for i in range(len(bounds) + 1)]


def _splitters(rows: DataFrame, count: int, size: int, ranges: int) -> tuple[list[str], list[tuple[int, int]]]:
    """Boundaries and exact totals of ranges, overfull ones subdivided until none is left."""
    bounds = _sample_bounds(rows, size, ranges, seed=11)
    totals = _totals(rows, bounds)
    for attempt in range(1, 8):
        full = [i for i, (n, _) in enumerate(totals) if n > OVERFULL * count / ranges]
        if not full:
            break
        inside = rows.where(_index(F.col("key"), bounds).isin(full))
        part = sum(totals[i][1] for i in full)
        pieces = math.ceil(sum(totals[i][0] for i in full) * ranges / count) * 2
        more = _sample_bounds(inside, part, pieces, seed=11 + attempt)
        if set(more) <= set(bounds):
            break
        bounds = sorted({*bounds, *more})
        totals = _totals(rows, bounds)
    return bounds, totals


def assign_shards(
    records: DataFrame,
    shards: int,
    *,
    size: Column,
    group: Column,
    tie: Column,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shards hold nearly equal sums of ``size``, a positive integer: each ends at
    the record nearest to its equal share. Records with an equal ``group`` hash
    stay in one shard unless together they exceed half a hundredth of a
    shard, in which case a boundary may cut through them. ``tie`` is a hash
    that orders the records of a group. Repeated rows count each; an empty
    table gives no rows. Columns named shard or slot are replaced. Carry only
    narrow columns in ``records``: each row is shuffled and sorted once.
    """
    own = [c for c in records.columns if c.lower() not in ("shard", "slot")]
    packed = free_name(records, "record")
    rows = materialize(
        records.select(
            F.struct(*[F.col(f"`{c}`") for c in own]).alias(packed),
            size.cast("long").alias("size"),
            _order_key(group, tie).alias("key"),
        )
    )
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(1, math.ceil(count / rows_per_range), min(count // 1000, 4 * shards))
    bounds, totals = _splitters(rows, count, total, ranges)

    before_rows, before_bytes = [0], [0]
    for n, b in totals:
        before_rows.append(before_rows[-1] + n)
        before_bytes.append(before_bytes[-1] + b)
    run = Window.partitionBy("part").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = materialize(
        rows.withColumn("part", _index(F.col("key"), bounds)).select(
            packed,
            F.substring("key", 1, 18).alias("group"),
            "size",
            (F.get(F.lit(before_rows), "part") + F.count(F.lit(1)).over(run) - 1).alias("row"),
            (F.get(F.lit(before_bytes), "part") + F.sum("size").over(run) - F.col("size")).alias("byte"),
        )
    )
    starts = _shard_starts(placed, shards, total)
    shard = sum((F.when(F.col("row") >= s, 1).otherwise(0) for s in starts[1:]), F.lit(0))
    return placed.withColumn("shard", shard).select(
        *[F.col(f"{packed}.`{c}`").alias(c) for c in own],
        F.col("shard").cast("int").alias("shard"),
        (F.col("row") - F.get(F.lit(starts), "shard")).alias("slot"),
    )


def _shard_starts(placed: DataFrame, shards: int, total: int) -> list[int]:
    """First row of every shard: the row nearest to its equal share, or the nearest edge of a small group."""
    marks = [total * i // shards for i in range(1, shards)]
    at = F.lit(False)
    for mark in marks:
        at = at | ((F.col("byte") <= mark) & (F.col("byte") + F.col("size") > mark))
    cut = placed.where(at).select("group", "row", "byte", "size").collect()
    groups = {
        r["group"]: r
        for r in placed.where(F.col("group").isin([r["group"] for r in cut]))
        .groupBy("group")
        .agg(
            F.min("row").alias("row"), F.min("byte").alias("byte"),
            F.count(F.lit(1)).alias("rows"), F.sum("size").alias("size"),
        )
        .collect()
    } if cut else {}
    cut.sort(key=lambda r: r["byte"])
    starts = [0]
    for mark in marks:
        at_mark = cut[bisect.bisect_right([r["byte"] for r in cut], mark) - 1] if cut else None
        if at_mark is None:
            starts.append(0)
            continue
        edge, rows = at_mark, 1
        whole = groups[at_mark["group"]]
        if whole["size"] <= max(at_mark["size"], WHOLE_GROUP_SHARE * total / shards):
            edge, rows = whole, whole["rows"]
        after = mark - edge["byte"] > edge["size"] / 2
        starts.append(max(starts[-1], edge["row"] + (rows if after else 0)))
    return starts


def shard_documents(
    docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Shard and slot of every document: id, size, text_crc32, shard, slot.

    A document's size is its text's length in UTF-8 bytes plus one; a null text
    counts as empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    records = docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return assign_shards(
        records, shards, size=F.col("size"), group=F.col("text_hash"), tie=F.xxhash64("id")
    ).select(F.col("id").alias(id_column), "size", "text_crc32", "shard", "slot")


def write_shards(docs: DataFrame, path: str, shards: int = 8, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the documents, whose ids are unique, as Parquet folders ``shard=0`` and so on under ``path``."""
    name = free_name(docs, "row_id")
    places = shard_documents(docs, shards, id_column, text_column).select(F.col(id_column).alias(name), "shard")
    own = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "shard"])
    own.join(places, own[id_column].eqNullSafe(places[name])).drop(name).write.partitionBy("shard").parquet(path)
