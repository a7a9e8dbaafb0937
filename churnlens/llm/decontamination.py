"""Benchmark items inside documents, by size-partitioned MinHash containment search.

An item is found in a document that contains at least ``threshold`` of its
distinct five-word shingles, however long the document is. Items are
partitioned by size, each partition holding those of up to twice its smallest
size; a document skips the partitions that are too large for it. Each item
keeps a MinHash sketch of its smallest shingle hashes, just large enough for
its size that a containing document must hold one of them: with n shingles and
at most (1 - threshold) n missing, that many plus one. Shingles that fewer items
hold come first, so a stem common to many questions stays out of their
sketches. A document is compared
only with items whose sketch it meets, and each such pair is verified on the
words themselves, so no qualifying pair is missed and none is reported by
chance.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.llm.rows import doc_of_word, row_key, split_words, text_slices, without_rows

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Shingles of the items searched for in one pass over the documents (about 100 bytes each in a task).
SHINGLES_PER_PASS = 500_000
_FILTER_BITS = 20


def plain_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Lower-case words of letters and digits: distinct words, the code of each word, text offsets."""
    flat, offsets = split_words(texts)
    encoded = flat.dictionary_encode()
    words = pc.replace_substring_regex(pc.utf8_lower(encoded.dictionary), r"[^\p{L}\p{N}]+", "").to_pylist()
    codes = np.asarray(encoded.indices, dtype=np.int64)
    full = np.fromiter(map(bool, words), dtype=bool, count=len(words))[codes]
    return words, codes[full], np.concatenate([[0], np.cumsum(full)])[offsets]


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words starting at each word."""
    count = max(0, len(word_hashes) - width + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(width):
        total = (total + word_hashes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def hash_words(words: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w) for w in words), dtype=np.uint64, count=len(words))


@dataclass
class _Partition:
    """Items of similar size: the fewest shingles a containing document has, sketch hashes in order, their items."""

    least: int
    hashes: np.ndarray
    items: np.ndarray

    def meets(self, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every (place in ``hashed``, item) whose sketch holds the hash there."""
        first, last = np.searchsorted(self.hashes, hashed, "left"), np.searchsorted(self.hashes, hashed, "right")
        runs = last - first
        return np.repeat(np.arange(len(hashed)), runs), self.items[np.repeat(first - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())]


class _Items:
    """A block of items: their shingles, and their sketches by shingle width and size."""

    def __init__(self, rows: list[tuple[object, str]], threshold: float):
        self.threshold = threshold
        self.ids, self.shingles, sketches = [], [], {}
        words, codes, offsets = plain_words(pa.array([text for _, text in rows], pa.string()))
        hashes = hash_words(words)
        widths = []
        for (item_id, _), start, stop in zip(rows, offsets, offsets[1:]):
            own = [words[c] for c in codes[start:stop]]
            if not own:
                continue
            width = min(SHINGLE_WORDS, len(own))
            hashed = shingle_hashes(hashes[codes[start:stop]], width)
            self.ids.append(item_id)
            self.shingles.append({tuple(own[i : i + width]): int(h) for i, h in enumerate(hashed)})
            widths.append(width)
        holders = Counter(h for shingles in self.shingles for h in set(shingles.values()))
        for item, (width, shingles) in enumerate(zip(widths, self.shingles)):
            rarest = sorted(shingles.values(), key=lambda h: (holders[h], h))
            sketch = rarest[: len(shingles) - self.needed(len(shingles)) + 1]
            sketches.setdefault((width, len(shingles).bit_length() - 1), []).extend((h, item) for h in sketch)
        # For each width, which leading bits any sketch hash has: most shingles of a text are ruled out by them.
        self.filters: dict[int, np.ndarray] = {}
        self.partitions: dict[int, list[_Partition]] = {}
        for (width, doublings), pairs in sorted(sketches.items()):
            pairs.sort()
            keys = np.array([h for h, _ in pairs], dtype=np.uint64)
            self.filters.setdefault(width, np.zeros(1 << _FILTER_BITS, dtype=bool))[keys >> np.uint64(64 - _FILTER_BITS)] = True
            part = _Partition(self.needed(1 << doublings), keys, np.array([i for _, i in pairs]))
            self.partitions.setdefault(width, []).append(part)

    def needed(self, shingles: int) -> int:
        """Shingles of an item that a document must contain."""
        return math.ceil(self.threshold * shingles - 1e-9)

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """(text, item, contained shingles) of every pair that reaches the threshold."""
        words, codes, offsets = plain_words(texts)
        if not len(codes):
            return
        word_hashes, owner = hash_words(words)[codes], doc_of_word(offsets)
        for width, partitions in self.partitions.items():
            hashed = shingle_hashes(word_hashes, width)
            at = np.flatnonzero(self.filters[width][hashed >> np.uint64(64 - _FILTER_BITS)])
            at = at[owner[at] == owner[at + width - 1]]
            room = (np.diff(offsets) - width + 1)[owner[at]]
            for part in partitions:
                large = at[room >= part.least]
                place, found = part.meets(hashed[large])
                for doc, item in np.unique(np.stack([owner[large[place]], found], 1), axis=0).tolist():
                    start, stop = offsets[doc], offsets[doc + 1] - width + 1
                    shingles = self.shingles[item]
                    if stop - start < self.needed(len(shingles)):
                        continue
                    near = start + np.flatnonzero(
                        np.isin(hashed[start:stop], np.fromiter(shingles.values(), np.uint64, len(shingles)))
                    )
                    held = {tuple(words[c] for c in codes[i : i + width]) for i in near.tolist()} & shingles.keys()
                    if len(held) >= self.needed(len(shingles)):
                        yield doc, item, len(held)


def _blocks(items: DataFrame, threshold: float) -> Iterator[_Items]:
    """The items in blocks of bounded size; the driver holds one block at a time while reading."""
    rows, held = [], 0
    for item_id, text in items.toLocalIterator():
        rows.append((item_id, text or ""))
        held += len(rows[-1][1]) // 5 + 1
        if held >= SHINGLES_PER_PASS:
            yield _Items(rows, threshold)
            rows, held = [], 0
    if rows:
        yield _Items(rows, threshold)


def find_items(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """One row per document and benchmark item it contains.

    Columns: the document's id, item_id, ``shingles`` of the item,
    ``contained`` in the document, and their ratio ``containment``. Words
    compare without case and punctuation. An item shorter than five words is
    one shingle of all its words; an item or document without words matches
    nothing. Repeated rows and items each count. Items are searched in blocks,
    one scan of the documents for each, so any number of items can be given.
    """
    id_type, item_type = docs.schema[id_column].dataType, items.schema[item_id].dataType
    schema = T.StructType(
        [
            T.StructField("doc", id_type),
            T.StructField("item_id", item_type),
            T.StructField("shingles", T.LongType()),
            T.StructField("contained", T.LongType()),
        ]
    )
    narrow = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    item_kind = items.select(item_id).limit(0).toArrow().schema.field(0).type

    def search(block: _Items) -> DataFrame:
        def scan(batches):
            for rows, texts in text_slices(batches, "text"):
                found = list(block.matches(texts))
                if found:
                    doc, item, held = (list(c) for c in zip(*found))
                    ids = pa.array([block.ids[i] for i in item], item_kind)
                    yield pa.RecordBatch.from_arrays(
                        [
                            rows.column(0).take(pa.array(doc)),
                            ids,
                            pa.array([len(block.shingles[i]) for i in item], pa.int64()),
                            pa.array(held, pa.int64()),
                        ],
                        names=schema.names,
                    )

        return narrow.mapInArrow(scan, schema)

    parts = [search(block) for block in _blocks(items.select(item_id, item_text), threshold)]
    found = reduce(DataFrame.unionAll, parts) if parts else docs.sparkSession.createDataFrame([], schema)
    return found.withColumn("containment", F.col("contained") / F.col("shingles")).withColumnRenamed("doc", id_column)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """The documents that contain no benchmark item; columns and repeated rows unchanged."""
    key = row_key(id_column, text_column)
    keyed = docs.select(key.alias("key"), F.col(text_column).alias("text"))
    found = find_items(keyed, items, id_column="key", text_column="text", **options).select("key").distinct()
    return without_rows(docs, found, key, once=False)
