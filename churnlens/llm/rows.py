"""Shared pieces of the corpus operators: sizes of Arrow slices, words, row keys.

Rows are told apart by a key made of their id and text, so the operators also
work on tables whose ids are missing or repeated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text one numpy step works on at a time; bounds a Python worker's memory.
SLICE_BYTES = 8 << 20


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches into runs of rows holding about ``limit`` bytes of text, nulls as empty texts.

    A single longer text is a slice of its own.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.string()), "")
        sizes = np.asarray(pc.binary_length(texts), dtype=np.int64)
        part = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
        for start, stop in zip(cuts, cuts[1:]):
            if stop > start:
                yield batch.slice(start, stop - start), texts.slice(start, stop - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space: one flat array and each text's offsets into it."""
    listed = pc.ascii_split_whitespace(texts)
    offsets = np.asarray(listed.offsets, dtype=np.int64)
    flat = listed.flatten()
    offsets = offsets - offsets[0]
    full = np.asarray(pc.binary_length(flat)) > 0
    if not full.all():
        offsets = np.concatenate([[0], np.cumsum(full)])[offsets]
        flat = flat.filter(pa.array(full))
    return flat, offsets


def doc_of_word(offsets: np.ndarray) -> np.ndarray:
    """Index of the text each word belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not use (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


def row_key(id_column: str, text_column: str) -> Column:
    """Key of a row by its id and text; rows that repeat both share it."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return F.struct(
        F.xxhash64(F.col(id_column), text).alias("a"), F.crc32(text.cast("binary")).alias("b")
    )


def without_rows(docs: DataFrame, dropped: DataFrame, key: Column, *, once: bool) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is not in the one column of ``dropped``, columns unchanged.

    With ``once``, rows that share a key come out once; that reuses the
    partitioning of the join.
    """
    name = free_name(docs, "row_key")
    keyed = docs.withColumn(name, key)
    left = keyed.join(dropped.toDF(name), name, "left_anti")
    if once:
        left = left.dropDuplicates([name])
    return left.select(*[F.col(f"`{c}`") for c in docs.columns])
