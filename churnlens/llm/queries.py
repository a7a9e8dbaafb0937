"""Corpus jobs over the tables of one folder: ``(spark, source_dir) -> DataFrame``.

They read ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic) and ``benchmark`` (item_id, text), apply an operator to every
row and whole text, and reduce long outputs to counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import (
    decontamination,
    divergence,
    exact_dedup,
    language_id,
    quality,
    secrets,
    sentencepiece_bpe,
    sharding,
    simhash,
    suffix_dedup,
    toxicity,
)
from churnlens.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 8


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, table))


def fold(folds: int) -> Column:
    """Fold of a document by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def piece_model(folder: str | None = None) -> sentencepiece_bpe.PieceModel:
    """The piece model of a tokenizer folder, by default the one named in TOKENIZER_DIR."""
    return sentencepiece_bpe.PieceModel.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes, with each document's place in its shard."""
    placed = sharding.shard_documents(read(spark, source_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count, digest of the token ids and digest of the decoded text of every document."""
    encoded = sentencepiece_bpe.encode_documents(read(spark, source_dir, "documents"), piece_model())
    return encoded.select(
        "doc_id", "n_tokens",
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, source_dir, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is never learned from."""
    docs = read(spark, source_dir, "documents")
    model = language_id.train(docs.where(fold(4) != 2))
    found = language_id.identify(docs, model)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def find_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it."""
    return decontamination.find_items(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def label_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document: the equal document that stays, the size of its group, whether it stays."""
    labelled = exact_dedup.label_duplicates(read(spark, source_dir, "documents"))
    return labelled.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def scan_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Findings of each kind in every document, with all their places."""
    found = secrets.find_secrets(read(spark, source_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")

    def places(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(places(F.filter("findings", lambda f: f["kind"] != "literal")), 256).alias("base_sha256"),
        places(F.col("findings")).alias("spans"),
    )


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is never learned from."""
    docs, labels = read(spark, source_dir, "documents"), read(spark, source_dir, "labels")
    examples = toxicity.sample_examples(docs, labels.where(fold(3) != 1))
    found = toxicity.score_documents(docs, examples)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted", "evidence")


def select_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Importance of every document for a corpus like the texts labelled good, and whether it was drawn."""
    docs, labels = read(spark, source_dir, "documents"), read(spark, source_dir, "labels")
    good = toxicity.sample_examples(docs, labels.where("quality = 1"), label_column="quality", max_examples=quality.MAX_TARGETS)
    return quality.resample(docs, good)


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of what is left."""
    cleaned = suffix_dedup.remove_repeats(read(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def compare_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each apart."""
    return divergence.compare_sources(read(spark, source_dir, "documents"))
