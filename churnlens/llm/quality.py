"""Selection of good text by importance resampling.

Two generative models over hashed words and word pairs are counted: one from
texts known to be good, one from the whole corpus. A document's importance is
the ratio of its likelihoods under the two. Gumbel noise on the logarithm of
the importance, and the k largest sums, draw k documents without replacement
in proportion to their importance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.llm.rows import split_words, text_slices
from churnlens.session import materialize

BUCKETS = 1 << 14
KEEP_SHARE = 0.85
# Good texts that the target model is counted from at most, about.
MAX_TARGETS = 20_000
_FINAL_ROWS = 10_000


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of every word, mark and neighbouring pair, and the text each belongs to.

    A word's letters and digits are one token, in lower case; the marks
    attached to it are another.
    """
    flat, offsets = split_words(texts)
    encoded = flat.dictionary_encode()
    codes = np.asarray(encoded.indices, dtype=np.int64)
    low = pc.utf8_lower(encoded.dictionary)
    parts = [pc.replace_substring_regex(low, p, "").to_pylist() for p in (r"[^\p{L}\p{N}]+", r"[\p{L}\p{N}]+")]
    hashed = np.array([[xxhash.xxh64_intdigest(w) if w else 0 for w in part] for part in parts], dtype=np.uint64).T
    tokens = hashed[codes].reshape(-1)
    owner = np.repeat(np.arange(len(offsets) - 1), 2 * np.diff(offsets))
    tokens, owner = tokens[tokens != 0], owner[tokens != 0]
    together = owner[1:] == owner[:-1]
    pairs = (tokens[:-1] * np.uint64(0x9E3779B97F4A7C15) + tokens[1:])[together]
    pairs = (pairs ^ pairs >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    buckets = np.concatenate([tokens, pairs]) >> np.uint64(50)
    return buckets.astype(np.int64), np.concatenate([owner, owner[1:][together]])


def bucket_counts(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """How often each bucket occurs in all texts; each task sends one row for each bucket."""

    def scan(batches):
        total = np.zeros(BUCKETS, dtype=np.int64)
        for _, texts in text_slices(batches, "text"):
            total += np.bincount(ngram_buckets(texts)[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    counted = docs.select(F.col(text_column).alias("text")).mapInArrow(scan, "bucket long, n long")
    counts = np.zeros(BUCKETS)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def importance(
    docs: DataFrame, targets: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Id and log_importance of every document: the logarithm of its likelihood ratio, 0 without words."""
    target, raw = (bucket_counts(d, text_column) + 1.0 for d in (targets, docs))
    ratio = np.log(target / target.sum()) - np.log(raw / raw.sum())
    schema = T.StructType([T.StructField("doc", docs.schema[id_column].dataType), T.StructField("log_importance", T.DoubleType())])

    def scan(batches):
        for rows, texts in text_slices(batches, "text"):
            buckets, owner = ngram_buckets(texts)
            summed = np.bincount(owner, ratio[buckets], len(texts))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(summed, pa.float64())], names=schema.names)

    narrow = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(scan, schema).withColumnRenamed("doc", id_column)


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column without nulls, by counting ever finer ranges.

    Only counts and the last few thousand values reach the driver. The frame
    is read several times, so it should be written first.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while True:
        inside = rows.where(F.col(column).between(low, high))
        step = (high - low) / 1000
        if not step > 0 or low + step == low:
            return high
        part = F.least(F.floor((F.col(column) - low) / step), F.lit(999)).alias("part")
        for found in sorted(inside.groupBy(part).agg(F.count(F.lit(1)).alias("n"), F.min(column), F.max(column)).collect(), reverse=True):
            if above + found[1] >= k:
                break
            above += found[1]
        low, high = found[2], found[3]
        if found[1] <= _FINAL_ROWS:
            last = [r[0] for r in rows.where(F.col(column).between(low, high)).select(column).collect()]
            return sorted(last, reverse=True)[k - above - 1]


def resample(
    docs: DataFrame,
    targets: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_share: float = KEEP_SHARE,
    seed: int = 7,
) -> DataFrame:
    """Id, log_importance, draw and kept of every document, repeated rows included.

    ``draw`` is the log importance plus Gumbel noise from a hash of the id;
    ``kept`` marks the ``keep_share`` of documents with the largest draws.
    Rows that share id and text share their draw and their fate, so a tie at
    the edge can keep a few more.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = materialize(
        importance(docs, targets, id_column, text_column).withColumn("draw", F.col("log_importance") - F.log(-F.log(uniform)))
    )
    k = round(keep_share * drawn.count())
    edge = kth_largest(drawn, "draw", k) if k else float("inf")
    return drawn.withColumn("kept", F.col("draw") >= edge)
