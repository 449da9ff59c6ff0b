"""Stable shards by jump consistent hashing, without a table of the ring.

A key jumps to ever higher shard numbers, each jump drawn from a hash of the key and the shard it
leaves; its shard is the last one reached below the shard count. Adding a shard therefore only
moves the keys whose next jump lands in it, and those all move there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sevcast.llm.text import number_copies

# Rows of a shard are numbered in this many hash blocks at once, so no task orders a whole shard.
BLOCKS = 4096


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of a hashed key (bigint). Null keys share one shard."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def step(at: Column, _: Column) -> Column:
        # Uniform in (0, 1], from the upper 31 bits.
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 33) + 1) / float(1 << 31)
        after = F.floor((at + 1) / draw)
        return F.when(after < shards, after).otherwise(at)

    # A jump beyond the last shard is drawn again with the same result, so further steps change nothing.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), F.lit(0).cast("bigint"), step).cast("int")


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot and grown_shard of every row.

    ``size`` is the UTF-8 length of the text plus 8 bytes, ``slot`` numbers the rows of a shard from 0
    without gaps, and ``grown_shard`` is the shard once there is one more. Only doc_id and the number of
    shards decide (law ``key``). A null text has length 0 and the checksum of an empty text; repeated
    ids share a shard, and null ids do too.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = number_copies(docs.select("doc_id", (F.octet_length(text) + F.lit(8).cast("bigint")).alias("size"),
                                      F.crc32(text).alias("text_crc32")), "copy")
    key = F.xxhash64("doc_id")
    # The rows of one key share a shard but not a block, so a frequent key is numbered by many tasks.
    block = F.pmod(F.xxhash64("doc_id", "size", "text_crc32", "copy"), F.lit(BLOCKS)).cast("int")
    placed = sized.select("*", jump_shard(key, shards).alias("shard"), block.alias("block"), jump_shard(key, shards + 1).alias("grown_shard"))
    counts = placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_slot"))
    nth = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size", "copy"))
    # There are at most shards x BLOCKS offsets, whatever the number of documents.
    return (placed.withColumn("nth", nth).join(F.broadcast(offsets), ["shard", "block"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("first_slot") + F.col("nth") - 1).cast("bigint").alias("slot"), "grown_shard"))
