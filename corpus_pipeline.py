"""From raw documents to training tokens, in five stages.

Each stage is (name, function of (spark, docs, source_dir)); it works on all
documents that the stage before it kept. ``run`` writes every stage's result
as Parquet in the shared folder and reads it back as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import decontamination, exact_dedup, language_id, queries, sentencepiece_bpe, simhash
from churnlens.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a letter or without a main language."""
    model = language_id.train(docs.where(queries.fold(4) != 2))
    return language_id.keep_identified(docs, model)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of texts equal but for case, keep the document with the largest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontamination.drop_contaminated(docs, queries.read(spark, source_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each remaining document, and whether they decode to its text."""
    encoded = sentencepiece_bpe.encode_documents(
        docs.select(F.struct("doc_id", "text").alias("row"), "text"), queries.piece_model(), "row"
    )
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return encoded.select(
        "row.doc_id", "token_ids", "n_tokens", (F.col("decoded") == F.translate(text, sentencepiece_bpe.SPACE, " ")).alias("exact")
    )


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_duplicates),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the encoded corpus."""
    docs = queries.read(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir))
    return docs
