"""Removal of repeated passages by a distributed suffix sort.

Every byte covered by a ``WINDOW``-byte string that also starts earlier in the
corpus is removed. Two steps find those strings:

1. Each text is cut into segments at content-defined anchors: windows in a row
   that share the position of their smallest hash. Equal windows have the same
   anchor and so the same bytes behind it (the core). Segments that repeat as
   a whole are settled by hash; what remains are segments that share a core
   but differ around it, at the edges of repeated passages.
2. The suffixes of those segments from the anchor on are sorted: tasks sort
   runs and front-code them, runs are exchanged by sampled ranges, and each
   range merges its runs with a loser tree that keeps common-prefix lengths
   and never compares known prefixes again. Neighbours in that order whose
   common prefix, with the bytes before the anchor, spans a window hold the
   same string.

A core that very many segments share, such as that of a common notice between
different texts, is left out of the sort: its segments are cut into windows,
which are compared as whole strings and so spread over all tasks.

Copies inside a slice of text are settled before anything is shuffled, and so
are strings that repeat after a few bytes, as in a long run of blanks.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.rows import text_slices
from churnlens.session import materialize

WINDOW = 100
# Windows that can share an anchor; a core is what all of them hold behind it.
_SPREAD = 64
_CORE = WINDOW - _SPREAD + 1
_SLICE_BYTES = 4 << 20
_RUN_ROWS = 50_000
_SAMPLES_PER_RANGE = 50
# Segments a range of the sort holds, about, and segments of one core that are compared in one task at most.
_RANGE_ROWS = 100_000
_CROWD = 1000
# Segments whose windows are compared with each other before they are shuffled.
_CUT_ROWS = 2000
# A string that starts again within so many bytes is found by comparing the text with itself.
_PERIODS = 16
_BASE = 0x5851F42D4C957F2D
_MIX, _MIX2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def recurring_windows(octets: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each byte, whether the window there also starts up to ``_PERIODS`` bytes before it in the same text."""
    found = np.zeros(len(octets), dtype=bool)
    for back in range(1, min(_PERIODS, len(octets) - WINDOW) + 1):
        same = octets[back:] == octets[:-back]
        # A window's length of equal bytes fills two aligned blocks of 32.
        blocks = same[: len(same) // 32 * 32].view(np.uint64).reshape(-1, 4)
        if not (blocks == 0x0101010101010101).all(axis=1).any():
            continue
        across = (ends[:-1, None] - np.arange(1, back + 1)).ravel()
        same[across[(across >= 0) & (across < len(same))]] = False
        breaks = np.concatenate([[-1], np.flatnonzero(~same), [len(same)]])
        for run in np.flatnonzero(np.diff(breaks) > WINDOW).tolist():
            found[breaks[run] + 1 + back : breaks[run + 1] - WINDOW + 1 + back] = True
    return found


def cut_segments(octets: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments of texts laid end to end: start, windows, anchor, hash of the core, hash of the whole.

    Recurring windows are left out: the first of their kind stands for them.
    """
    count = len(octets)
    positions = np.arange(count, dtype=np.uint64)
    padded = np.concatenate([octets, np.zeros(8, np.uint8)])
    grams = np.zeros(count, dtype=np.uint64)
    for i in range(8):
        grams |= padded[i : i + count].astype(np.uint64) << np.uint64(8 * i)
    grams = (grams ^ grams >> np.uint64(29)) * _MIX
    grams = (grams ^ grams >> np.uint64(32)) * _MIX2
    bits = np.uint64(max(24, count.bit_length()))
    least = grams >> bits << bits | positions
    width = 1
    while width < _SPREAD:
        least[:-width] = np.minimum(least[:-width], least[width:])
        width *= 2
    anchors = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)

    room = np.repeat(ends, np.diff(np.append(0, ends))) - np.arange(count)
    windows = np.flatnonzero((room >= WINDOW) & ~recurring_windows(octets, ends))
    if not len(windows):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    anchors = anchors[windows]
    first = np.flatnonzero(np.append(True, (np.diff(anchors) != 0) | (np.diff(windows) != 1)))
    starts, anchors = windows[first], anchors[first]
    sizes = np.diff(np.append(first, len(windows)))
    values = (octets.astype(np.uint64) + np.uint64(1)) * _MIX2
    values = (values ^ values >> np.uint64(31)) * _MIX
    summed = np.append(np.uint64(0), np.cumsum(values * _powers(_BASE, count)))
    back = _powers(pow(_BASE, -1, 1 << 64), count)
    core = (summed[anchors + _CORE] - summed[anchors]) * back[anchors]
    whole = (summed[starts + sizes + WINDOW - 1] - summed[starts]) * back[starts]
    return starts, sizes, anchors, core, whole


def _place(start: np.ndarray, windows: np.ndarray, before: np.ndarray) -> np.ndarray:
    """A segment's start, number of windows and bytes before the anchor in one integer that sorts by start."""
    return start << 12 | (windows - 1) << 6 | before


def _segments(texts: DataFrame) -> DataFrame:
    """Segments of all texts; of those equal within a slice all but the first are marked copies."""

    def scan(batches):
        for rows, column in text_slices(batches, "text", _SLICE_BYTES):
            lengths = np.asarray(pa.compute.binary_length(column), dtype=np.int64)
            octets = np.frombuffer("".join(column.to_pylist()).encode(), dtype=np.uint8)
            ends = np.cumsum(lengths)
            starts, sizes, anchors, core, whole = cut_segments(octets, ends)
            text = np.searchsorted(ends, starts, "right")
            docs = np.asarray(rows.column(0), dtype=np.int64)[text]
            place = _place(starts - (ends - lengths)[text], sizes, anchors - starts)
            order = np.lexsort((place, docs, whole, core))
            same = (np.diff(core[order]) == 0) & (np.diff(whole[order]) == 0)
            copy = np.zeros(len(order), dtype=bool)
            copy[order[1:][same]] = True
            # Copies need no partner any more, so their key only spreads them.
            core = np.where(copy, (docs.astype(np.uint64) * _MIX) ^ (place.astype(np.uint64) * _MIX2), core)
            yield pa.RecordBatch.from_arrays(
                [pa.array(core.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(docs), pa.array(place), pa.array(copy)],
                names=["core", "whole", "doc", "place", "copy"],
            )

    return texts.mapInArrow(scan, "core long, whole long, doc long, place long, copy boolean")


def _common(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes need no look."""
    end = min(len(a), len(b))
    while known + 16 <= end and a[known : known + 16] == b[known : known + 16]:
        known += 16
    while known < end and a[known] == b[known]:
        known += 1
    return known


def front_code(suffixes: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Sorted suffixes as common-prefix lengths, remaining lengths and remaining bytes."""
    shared, before = [], b""
    for suffix in suffixes:
        shared.append(_common(before, suffix, 0))
        before = suffix
    return bytes(shared), bytes(len(s) - n for s, n in zip(suffixes, shared)), b"".join(s[n:] for s, n in zip(suffixes, shared))


def _read_run(run: dict, number: int) -> Iterator[tuple[bytes, int, int, int]]:
    suffix, at = b"", 0
    for i, (shared, rest) in enumerate(zip(run["shared"], run["rest"])):
        suffix = suffix[:shared] + run["tails"][at : at + rest]
        at += rest
        yield suffix, shared, number, i


def merge_runs(runs: list[dict]) -> Iterator[tuple[bytes, int, int, int]]:
    """Suffixes of all runs in order: suffix, prefix shared with the one before, run, place in the run.

    A loser tree: each inner node keeps the loser of its match and the prefix
    it shares with the winner. A longer shared prefix wins without a look at
    the bytes; equal ones are compared from there on.
    """
    done = (b"", -1, -1, -1)
    readers = [_read_run(run, i) for i, run in enumerate(runs)]
    leaves = 1 << max(0, len(readers) - 1).bit_length()

    def play(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        if a[1] != b[1] or a[1] < 0:
            return (a, b) if a[1] >= b[1] else (b, a)
        shared = _common(a[0], b[0], a[1])
        low, high = (a, b) if a[0][shared : shared + 1] <= b[0][shared : shared + 1] else (b, a)
        return low, (high[0], shared, high[2], high[3])

    losers: list[tuple] = [done] * leaves
    winners = [done] * leaves + [next(r, done) for r in readers] + [done] * (leaves - len(readers))
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while best[1] >= 0:
        yield best
        node = (leaves + best[2]) // 2
        best = next(readers[best[2]], done)
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _repeats(group: list[tuple[bytes, int, bytes, tuple[int, int]]]) -> Iterator[tuple[int, int, int]]:
    """(doc, place, mask) of segments of one core whose masked windows also start earlier.

    ``group`` holds sorted suffixes with the prefix shared with the one before,
    the bytes before the anchor, and (doc, place).
    """
    masks = [0] * len(group)
    for left in range(_SPREAD):
        first: dict[bytes, tuple[tuple[int, int], int, int]] = {}
        for i, (_, shared, before, (doc, place)) in enumerate(group):
            if shared < WINDOW - left:
                first = {}
            window = len(before) - left
            if 0 <= window <= (place >> 6 & 63):
                key = before[window:]
                mine = (doc, (place >> 12) + window), i, window
                other = first.get(key)
                if other is None:
                    first[key] = mine
                elif other[0] != mine[0]:
                    early, late = (other, mine) if other[0] < mine[0] else (mine, other)
                    first[key] = early
                    masks[late[1]] |= 1 << late[2]
    for mask, (*_, (doc, place)) in zip(masks, group):
        if mask:
            yield doc, place, _signed(mask)


def _sorted_repeats(pieces: DataFrame) -> DataFrame:
    """Windows of partly equal segments that start earlier elsewhere: doc, place and a mask of windows."""
    spark = pieces.sparkSession
    count = pieces.count()
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-count // _RANGE_ROWS))
    share = min(1.0, _SAMPLES_PER_RANGE * ranges / max(1, count))
    before = F.col("place").bitwiseAND(_SPREAD - 1).cast("int")
    drawn = sorted(
        bytes(r[0]) for r in pieces.where(F.rand(5) < share).select(F.substring("piece", before + 1, F.lit(_CORE))).collect()
    )
    splitters = sorted({drawn[i * len(drawn) // ranges] for i in range(1, ranges)}) if drawn else []

    def make_runs(batches):
        held: list[tuple[bytes, int, int, bytes]] = []

        def run() -> pa.RecordBatch:
            held.sort()
            parts: dict[int, list] = {}
            for row in held:
                parts.setdefault(bisect.bisect_right(splitters, row[0][:_CORE]), []).append(row)
            columns = [list(parts), *([] for _ in range(6))]
            for rows in parts.values():
                coded = front_code([r[0] for r in rows])
                for column, value in zip(columns[1:], (*coded, b"".join(r[3] for r in rows), [r[1] for r in rows], [r[2] for r in rows])):
                    column.append(value)
            kinds = [pa.int32(), *[pa.binary()] * 4, *[pa.list_(pa.int64())] * 2]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["part", "shared", "rest", "tails", "heads", "docs", "places"]
            )

        for batch in batches:
            for doc, place, piece in zip(*(c.to_pylist() for c in batch.columns)):
                cut = place & _SPREAD - 1
                held.append((piece[cut:], doc, place, piece[:cut]))
                if len(held) == _RUN_ROWS:
                    yield run()
                    held.clear()
        if held:
            yield run()

    def merge(table: pa.Table) -> pa.Table:
        runs = table.to_pylist()
        heads = []
        for run in runs:
            ends = np.cumsum([p & _SPREAD - 1 for p in run["places"]]).tolist()
            heads.append([run["heads"][a:b] for a, b in zip([0, *ends], ends)])
        found, group = [], []
        for suffix, shared, number, i in merge_runs(runs):
            if shared < _CORE:
                found += _repeats(group) if len(group) > 1 else ()
                group = []
            group.append((suffix, shared, heads[number][i], (runs[number]["docs"][i], runs[number]["places"][i])))
        found += _repeats(group) if len(group) > 1 else ()
        columns = list(zip(*found)) if found else [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["doc", "place", "mask"])

    runs = pieces.select("doc", "place", "piece").mapInArrow(
        make_runs,
        "part int, shared binary, rest binary, tails binary, heads binary, docs array<long>, places array<long>",
    )
    return runs.groupBy("part").applyInArrow(merge, "doc long, place long, mask long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _crowded_repeats(pieces: DataFrame) -> DataFrame:
    """The same as :func:`_sorted_repeats`, by comparing every window as a whole string."""

    def cut(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, _CUT_ROWS):
                first: dict[bytes, tuple[int, int, int, int]] = {}
                masks: dict[tuple[int, int], int] = {}
                for doc, place, piece in zip(*(c.to_pylist() for c in whole.slice(at, _CUT_ROWS).columns)):
                    for window in range(len(piece) - WINDOW + 1):
                        key, mine = piece[window : window + WINDOW], (doc, (place >> 12) + window, place, window)
                        other = first.setdefault(key, mine)
                        if other[:2] != mine[:2]:
                            first[key], late = min(other, mine), max(other, mine)
                            masks[late[0], late[2]] = masks.get((late[0], late[2]), 0) | 1 << late[3]
                rows = [(key, doc, start, place, _signed(1 << window), False) for key, (doc, start, place, window) in first.items()]
                # Windows known to repeat need no partner any more, so their key only spreads them.
                rows += [(b"%d %d" % (doc, place), doc, 0, place, _signed(mask), True) for (doc, place), mask in masks.items()]
                if rows:
                    kinds = [pa.binary(), *[pa.int64()] * 4, pa.bool_()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["window", "doc", "start", "place", "mask", "settled"]
                    )

    windows = pieces.select("doc", "place", "piece").mapInArrow(
        cut, "window binary, doc long, start long, place long, mask long, settled boolean"
    )
    start = F.struct("doc", "start")
    return (
        windows.withColumn("late", start != F.min(start).over(Window.partitionBy("window")))
        .where("settled or late")
        .groupBy("doc", "place").agg(F.bit_or("mask").alias("mask"))
    )


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id, n_bytes, n_removed, n_spans and the ``kept`` bytes of every document.

    Texts are UTF-8 bytes, a null text none. "Earlier" means a smaller integer
    id, or an earlier start in the same document; documents without an id come
    last, ordered by a hash of their text. Overlapping strings count, and all
    are judged on the input. ``n_spans`` counts maximal removed runs. Rows
    that share an id must share their text: they are one document, and each
    gets its result. A cut may fall inside a character, hence bytes.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    nameless = F.xxhash64(text).bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    texts = docs.select(
        F.coalesce(F.col(id_column).cast("long"), nameless).alias("doc"), text.alias("text"), F.col(id_column).alias("id")
    )
    by_core, by_whole = Window.partitionBy("core"), Window.partitionBy("core", "whole").orderBy("doc", "place")
    marked = materialize(
        _segments(texts.select("doc", "text"))
        .withColumn("first", F.struct("doc", "place") == F.first(F.struct("doc", "place")).over(by_whole))
        .withColumn("varied", F.min("whole").over(by_core) != F.max("whole").over(by_core))
        .withColumn("repeated", F.col("copy") | ~F.col("first"))
        .withColumn("crowded", F.count(F.when(~F.col("repeated"), 1)).over(by_core) > _CROWD)
        .where("repeated or varied")
        .select("doc", "place", "repeated", "crowded")
    )
    position, windows = F.shiftright("place", 12), F.shiftright("place", 6).bitwiseAND(_SPREAD - 1) + 1
    edges = marked.where("not repeated").distinct()
    pieces = materialize(
        texts.select("doc", "text").join(edges, "doc").select(
            "doc", "place", "crowded",
            F.substring(F.col("text").cast("binary"), (position + 1).cast("int"), (windows + WINDOW - 1).cast("int")).alias("piece"),
        )
    )
    repeats = (
        marked.where("repeated").select("doc", "place", F.lit(-1).cast("long").alias("mask"))
        .unionAll(_sorted_repeats(pieces.where("not crowded")))
        .unionAll(_crowded_repeats(pieces.where("crowded")))
    )
    listed = repeats.groupBy("doc").agg(F.collect_list(F.struct("place", "mask")).alias("repeats"))

    def cut(batches):
        for rows, column in text_slices(batches, "text", _SLICE_BYTES):
            results = []
            ends = np.cumsum(np.asarray(pa.compute.binary_length(column), dtype=np.int64))
            joined = np.frombuffer("".join(column.to_pylist()).encode(), dtype=np.uint8)
            recurring = recurring_windows(joined, ends)
            recurs = recurring.any()
            for start, end, repeats in zip([0, *ends.tolist()], ends.tolist(), rows.column(2).to_pylist()):
                octets = joined[start:end]
                change = np.zeros(len(octets) + 1, dtype=np.int64)
                if recurs:
                    again = np.flatnonzero(recurring[start:end])
                    change[again] += 1
                    change[again + WINDOW] -= 1
                if repeats:
                    place = np.array([r["place"] for r in repeats])
                    mask = np.array([r["mask"] for r in repeats])
                    for window in range(_SPREAD):
                        hit = (mask >> window & 1 == 1) & (place >> 6 & _SPREAD - 1 >= window)
                        np.add.at(change, (place[hit] >> 12) + window, 1)
                        np.add.at(change, (place[hit] >> 12) + window + WINDOW, -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                results.append((len(octets), int(gone.sum()), spans, octets[~gone].tobytes()))
            kinds = [pa.int64()] * 3 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *(pa.array(c, k) for c, k in zip(zip(*results), kinds))],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    joined = texts.join(listed, "doc", "left").select("id", "text", "repeats")
    kind = docs.schema[id_column].dataType.simpleString()
    return joined.mapInArrow(cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_column)
