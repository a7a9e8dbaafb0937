"""Exact duplicates by progressive refinement.

Texts are equal when they are identical after lower-casing A to Z. Groups are
refined step by step: by length in bytes, then by a hash of the first
characters, and only texts that still share a group are read whole and hashed
in full. Which groups those are is told to the tasks by a bit table of fixed
size, so that no text is shuffled: only lengths and hashes are, and equal ones
are counted in each task before.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.rows import row_key, without_rows
from churnlens.session import materialize

PREFIX_CHARS = 128
# Bits of the table of groups that are read whole, in words of 64. Groups that
# share a bit cost some needless hashing, no wrong result.
_GROUP_BITS = 1 << 24


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else; null becomes the empty text."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text in UTF-8, in lower-case hex."""
    return F.sha2(ascii_lower(text), 256)


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per text that occurs more than once: text_sha256, keep_id and group_size.

    ``keep_id`` is the largest id of the group (null only if all its ids are),
    ``group_size`` counts rows, repeated ones too. Null and empty texts are
    equal. An empty table has no groups.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    size = F.octet_length(text)
    start = F.xxhash64(ascii_lower(F.substring(text, 1, PREFIX_CHARS)))

    sized = docs.select(size.alias("size"), start.alias("start"))
    heads = materialize(sized.groupBy("size", "start").count())
    lengths = heads.groupBy("size").agg(F.sum("count").alias("rows")).where("rows > 1").select("size")
    prefixes = heads.where("count > 1").join(lengths, "size", "left_semi").select("size", "start")

    bit = F.pmod(F.xxhash64("size", "start"), F.lit(_GROUP_BITS))
    word, place = F.floor(bit / 64).alias("word"), (bit % 64).cast("int").alias("place")
    marks = prefixes.select(word, place).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, place))").alias("marks"))
    whole = (
        docs.select(F.col(id_column).alias("id"), text.alias("text"), size.alias("size"), start.alias("start"))
        .select("id", "text", word, place)
        .join(F.broadcast(marks), "word").where(F.getbit("marks", "place") == 1)
    )
    return (
        whole.groupBy(text_digest(F.col("text")).alias("text_sha256"))
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
    )


def label_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the largest id is kept. Rows repeating both id
    and text carry the same values; a row without an id is kept only when no
    row of its group has one.
    """
    groups = materialize(duplicate_groups(docs, id_column, text_column))
    digests = docs.select(F.col(id_column).alias("id"), text_digest(F.col(text_column)).alias("text_sha256"))
    return digests.join(groups, "text_sha256", "left").select(
        F.col("id").alias(id_column),
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("group_size").isNull() | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with one row per distinct text, that with the largest id; columns unchanged."""
    groups = materialize(duplicate_groups(docs, id_column, text_column))
    key = row_key(id_column, text_column)
    rows = docs.select(
        key.alias("key"), F.col(id_column).alias("id"), text_digest(F.col(text_column)).alias("text_sha256")
    )
    dropped = rows.join(groups, "text_sha256").where(~F.col("id").eqNullSafe(F.col("keep_id"))).select("key")
    return without_rows(docs, dropped, key, once=True)
