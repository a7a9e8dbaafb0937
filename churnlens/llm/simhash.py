"""Near-duplicate documents by SimHash with pigeonring filtering.

A document's 64-bit fingerprint has a bit set when more than half of the
hashes of its word shingles have it set. Two documents are linked when their
fingerprints differ in at most ``max_bits`` bits. Links are found between
distinct fingerprints only: each is cut into four segments on a ring, and two
fingerprints within the distance have a segment from which every chain of
consecutive segments stays within its proportional share of the allowed
differences. The first two segments of that chain form the join key, the
longer chains and the full distance are checked inside the join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.llm.components import connected_components, joining_links
from churnlens.llm.rows import row_key, split_words, text_slices, without_rows
from churnlens.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
_SEGMENTS, _BITS = 4, 16
# Shingles whose bits are unpacked at a time.
_CHUNK = 1 << 16


def _fingerprint(text: bytes, starts: np.ndarray, ends: np.ndarray, width: int) -> int:
    """Fingerprint of the words of ``text`` between ``starts`` and ``ends``, as a signed integer."""
    count = len(starts)
    if not count:
        return 0
    width = min(width, count)
    first, last = starts[: count - width + 1].tolist(), ends[width - 1 :].tolist()
    digest, set_bits = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(first), _CHUNK):
        hashes = [digest(text[a:b], SEED) for a, b in zip(first[at : at + _CHUNK], last[at : at + _CHUNK])]
        octets = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(first)).tobytes(), "big", signed=True)


def fingerprints(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Id and 64-bit ``fingerprint`` (signed) of every document, repeated rows included.

    Words stand between ASCII white space, with A to Z lower-cased; shingles
    are joined by one space and hashed with XXH64. A text with fewer words is
    one shingle; a null text, or one without words, has fingerprint 0.
    """
    schema = T.StructType([T.StructField("doc", docs.schema[id_column].dataType), T.StructField("fingerprint", T.LongType())])

    def scan(batches):
        for rows, texts in text_slices(batches, "text"):
            words, offsets = split_words(pc.ascii_lower(texts))
            line = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
            joined = pc.binary_join(line, " ")[0].as_py().encode()
            ends = np.cumsum(np.asarray(pc.binary_length(words), dtype=np.int64) + 1) - 1
            starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
            prints = [
                _fingerprint(joined, starts[a:b], ends[a:b], shingle_words)
                for a, b in zip(offsets.tolist(), offsets[1:].tolist())
            ]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(prints, pa.int64())], names=schema.names)

    narrow = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(scan, schema).withColumnRenamed("doc", id_column)


def _turned(value: Column, segments: int) -> Column:
    """The fingerprint turned so that the given segment comes first."""
    if segments % _SEGMENTS == 0:
        return value
    bits = _BITS * (segments % _SEGMENTS)
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def _chains_hold(difference: Column, max_bits: int) -> Column:
    """Whether every chain from the first segment on stays within its share of ``max_bits``."""
    holds = F.lit(True)
    for length in range(1, _SEGMENTS + 1):
        head = F.shiftrightunsigned(difference, 64 - _BITS * length) if length < _SEGMENTS else difference
        holds = holds & (F.bit_count(head) <= length * max_bits // _SEGMENTS)
    return holds


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs a < b of the distinct fingerprints in ``prints`` that differ in at most ``max_bits`` bits.

    ``max_bits`` may be up to 3: the first segment of a chain is then equal
    and the second differs in one bit at most, which the join key spells out.
    """
    if not 0 <= max_bits < _SEGMENTS:
        raise ValueError(f"max_bits must be between 0 and {_SEGMENTS - 1}")
    value = F.col(prints.columns[0])
    turned = prints.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("start"), _turned(value, i).alias("bits")) for i in range(_SEGMENTS)])).alias("x")
    ).select("x.*")

    def key(bits: Column) -> Column:
        return F.shiftrightunsigned(bits, 64 - 2 * _BITS) * _SEGMENTS + F.col("start")

    flips = [0] + [1 << (64 - 2 * _BITS + i) for i in range(_BITS)]
    left = turned.select(key(F.col("bits")).alias("key"), F.col("bits").alias("a"))
    right = turned.select(
        F.explode(F.array(*[key(F.col("bits").bitwiseXOR(F.lit(f))) for f in flips])).alias("key"),
        F.col("bits").alias("b"), F.col("start").alias("start"),
    )
    difference = F.col("a").bitwiseXOR(F.col("b"))
    # A pair with several such segments is taken at the first of them only.
    earlier = F.lit(False)
    for back in range(1, _SEGMENTS):
        earlier = earlier | ((F.col("start") >= back) & _chains_hold(_turned(difference, _SEGMENTS - back), max_bits))
    # Spark judges both sides by their size before they are exploded, and would broadcast one by way of the driver.
    pairs = left.join(right.hint("merge"), "key").where((F.col("a") < F.col("b")) & _chains_hold(difference, max_bits) & ~earlier)
    back = F.lit(None).cast("long")
    restore = lambda c: F.coalesce(
        *[F.when(F.col("start") == i, _turned(F.col(c), _SEGMENTS - i)) for i in range(_SEGMENTS)], back
    )
    one, two = restore("a"), restore("b")
    return pairs.select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b"))


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Id, fingerprint and component_id of every document.

    ``component_id`` is the smallest id among all documents reachable over
    links, the document itself included. Copies share a fingerprint and need
    no links, so a large group of them costs one row; of the links among many
    variants of one text only those that join two groups are passed on. Rows without an id take
    part and get the component's id, null if none has one.
    """
    # The joins sort both sides, since each table here grows with the documents and the driver's memory does not.
    prints = materialize(fingerprints(docs, id_column, text_column, shingle_words))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")))
    roots = connected_components(joining_links(linked_fingerprints(distinct.select("fingerprint"), max_bits)))
    rooted = materialize(
        distinct.join(roots.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
            "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    components = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(components.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select(id_column, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id; columns unchanged.

    Rows are told apart by id and text: of repeated rows one stays, and rows
    without an id stay only where no row of their group has one.
    """
    key = row_key(id_column, text_column)
    keyed = docs.select(
        F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), key.alias("key")).alias("row"),
        F.col(text_column).alias("text"),
    )
    labelled = near_duplicates(keyed, "row", "text", **options)
    dropped = labelled.where("row != component_id").select("row.key").distinct()
    return without_rows(docs, dropped, key, once=True)
