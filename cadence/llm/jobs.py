"""Corpus jobs over a folder of tables: each reads what it needs and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import chat, decontaminate, embeddings, licenses, packing, pages, quality, simhash, spans, tokencount


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _tokenizer(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest document id of its group of near-duplicates."""
    return simhash.near_duplicates(_table(spark, base_dir, "documents")).drop("group", "text_key")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, up to a few edits, with the item and where it ends."""
    found = decontaminate.leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.drop("text_key")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return tokencount.token_counts(_table(spark, base_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence wordings in every document."""
    return licenses.license_scan(_table(spark, base_dir, "documents")).drop("spans")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document goes in training sequences of 4096 tokens."""
    return packing.packed_sequences(_table(spark, base_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without passages that stand in an earlier place, and how many sentences that took."""
    return (spans.without_repeats(_table(spark, base_dir, "documents").select("doc_id", "text"))
            .select("doc_id", "text", "cut_sentences"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding with its number of near-duplicates of the same label, and the one of its group that stays."""
    return embeddings.near_vectors(_table(spark, base_dir, "embeddings"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation as read back from its rendered training text."""
    return chat.read_back(chat.formatted_turns(conversations))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document. A third of all ids, by checksum, is held out: their labels are never learnt from."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality.fitted(docs, labels.where(~held_out))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality.quality_scores(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = _table(spark, base_dir, "pages")
    return pages.extracted(found, pages.learned_weights(found))
