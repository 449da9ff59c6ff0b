"""Named corpus jobs: ``job(spark, data_dir) -> DataFrame`` over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevcast.llm import (chat, decontamination, language_model, mixing, near_duplicates, personal_data, phrases, quality, repeated_passages,
                         search, secrets, sharding)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and the verdict of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    judged = quality.judge_quality(docs, read(spark, data_dir, "labels"))
    lines = judged.select("doc_id", quality.symbol_count(F.col("text")).alias("n_symbols"),
                          quality.repeated_lines(F.col("text")).alias("n_dup_lines"), f"{quality.verdict_column(docs)}.*")
    return lines.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the lowest id of its near-duplicate group."""
    found = near_duplicates.group_near_duplicates(read(spark, data_dir, "documents"), ["doc_id"])
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component.doc_id").alias("component_id"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the place and similarity of its best window."""
    docs = read(spark, data_dir, "documents")
    leaks = decontamination.benchmark_leaks(F.col("text"), read(spark, data_dir, "benchmark"))
    return docs.select("doc_id", leaks.alias("leaks")).select("doc_id", F.inline("leaks"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix of all sources takes from every document."""
    mix = mixing.mix_sources(read(spark, data_dir, "documents"), ["doc_id"])
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in 24 shards."""
    return sharding.assign_shards(read(spark, data_dir, "documents"), 24)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data, and terms that reveal it, in every document."""
    return personal_data.span_digest(personal_data.find_disclosures(read(spark, data_dir, "documents").select("doc_id", "text")))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.span_digest(secrets.find_secrets(read(spark, data_dir, "documents").select("doc_id", "text")))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and unigram log10 probability of every document; a seventh of them is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(read(spark, data_dir, "documents"), held_out)


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal conversations as chat-formatted training text."""
    return chat.render_conversations(read(spark, data_dir, "conversations"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in every language."""
    return phrases.mine_phrases(read(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search.search_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def repeat_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, those that repeat passages of earlier documents, and a digest of the rest."""
    found = repeated_passages.remove_repeats(read(spark, data_dir, "documents"))
    removed = F.aggregate("repeats", F.lit(0).cast("bigint"), lambda total, r: total + r["end"] - r["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"), "repeats")
