"""Corpus pipeline: filter, deduplicate, decontaminate, mix and shard the documents table.

``STAGES`` lists the stages in order. Each is a function (spark, docs, data_dir) -> DataFrame; its result is
written as Parquet and read again as the next stage's ``docs``. All stages but the last return the columns
of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevcast.llm import decontamination, mixing, near_duplicates, quality, sharding
from sevcast.llm.jobs import read
from sevcast.llm.text import row_hash, unused_name
from sevcast.session import new_work_dir

SHARDS = 24


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    verdict = quality.verdict_column(docs)
    return quality.judge_quality(docs, read(spark, data_dir, "labels")).where(F.col(verdict)["kept"]).drop(verdict)


def _with_row_key(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add a key under which only wholly equal rows meet: the id and a hash of all columns."""
    tie = unused_name(docs, "row_hash")
    return docs.withColumn(tie, row_hash(docs)), ["doc_id", tie]


def _join_on_key(docs: DataFrame, decisions: DataFrame, key: list[str]) -> DataFrame:
    """Join one decision per key to one row per key; null ids match each other."""
    right = decisions.select(*[F.col(c).alias(f"{c} decided") for c in key],
                             *[c for c in decisions.columns if c not in key])
    same = [F.col(f"`{c}`").eqNullSafe(F.col(f"`{c} decided`")) for c in key]
    return docs.dropDuplicates(key).join(right, same[0] & same[1]).drop(*[f"{c} decided" for c in key])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each near-duplicate group."""
    keyed, key = _with_row_key(docs)
    groups = near_duplicates.group_near_duplicates(keyed, key)
    first = groups.where(F.struct(*key) == F.col("component")).select(*key).distinct()
    return _join_on_key(keyed, first, key).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return docs.where(F.size(decontamination.benchmark_leaks(F.col("text"), read(spark, data_dir, "benchmark"))) == 0)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source comes near its target size."""
    keyed, key = _with_row_key(docs)
    copies = unused_name(docs, "copies")
    mix = mixing.mix_sources(keyed, key).groupBy(*key).agg(F.sum("copies").cast("int").alias(copies)).where(F.col(copies) > 0)
    taken = _join_on_key(keyed, mix, key)
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), copies)).alias(copies)).drop(copies)


def shard_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shard and slot of every document of the mix."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written below the shared checkpoint folder."""
    docs = read(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
