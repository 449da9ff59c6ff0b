"""Hourly aggregates of live predictions, each emitted once, when no message can change it any more.

A message counts if its event time is at most ``LATE`` before its own broker time. So a window is complete once
every topic partition has been read up to ``LATE`` beyond the window's end, whatever the partitions' speeds. Each
partition is a stream of its own with a watermark on broker time; Spark's watermark is the lowest of them, and timers
close the windows by it. A message dated ahead waits in its window like any other and closes nothing.

A partition that receives nothing holds all windows open. Heartbeats, which are messages without a value, say how
far such a partition has come; at the end of a finite topic they close the remaining windows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from sevcast.operators import predictions as pred
from sevcast.operators.scoring import LEVEL_CUTS
from sevcast.sources.tables import TOPIC_MESSAGES
from sevcast.streaming.sources import read_topic, run

LATE, WINDOW = timedelta(hours=2), timedelta(hours=1)
# How far broker times may run backwards within a partition: producers' clocks differ.
DISORDER = "10 minutes"
START_OF_TOPIC, END_OF_TOPIC = (datetime(year, 1, 1, tzinfo=timezone.utc) for year in (1970, 9999))
KEYS = {"cell_lat": "int", "cell_lon": "int", "crime_type": "string"}
CELL, CRIME = ("cell_lat", "cell_lon"), ("crime_type",)
# Parts of a busy hour that different tasks hold, split by key.
GROUPS = 4
COUNTS = "reports bigint, mean_risk double, high bigint"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def key_fields(keys: Sequence[str]) -> str:
    return ", ".join(f"{k} {KEYS[k]}" for k in keys)


def hourly_schema(keys: Sequence[str]) -> str:
    return f"window_start timestamp, {key_fields(keys)}, {COUNTS}"


def on_time(messages: DataFrame) -> DataFrame:
    """Valid predictions that are not late against their own broker time, with payload ids and grid cells."""
    parsed = pred.parse_predictions(messages.withColumn("message_id", F.sha2("value", 256)), keep=("message_id", "timestamp"))
    return pred.cells(parsed.where(F.col("event_time") >= F.col("timestamp") - F.expr(f"INTERVAL {int(LATE.total_seconds())} SECONDS")))


def hourly_batch(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The aggregate of a finite set of messages: reports, mean risk and High-risk reports per hour and ``keys``."""
    return (on_time(messages).dropDuplicates(["message_id"]).groupBy(F.date_trunc("hour", "event_time").alias("window_start"), *keys)
            .agg(F.count("*").alias("reports"), F.avg("risk").alias("mean_risk"), F.count(F.when(pred.high(), 1)).alias("high")))


class OpenWindow(StatefulProcessor):
    """Holds the payloads of a window's group of keys until its timer fires; copies of a payload count once."""

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)

    def init(self, handle) -> None:
        self.handle = handle
        self.payloads = handle.getListState("payloads", f"message_id string, risk double, {key_fields(self.keys)}")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        # Registered again by later batches, the timer stays the same one.
        self.handle.registerTimer(int((key[0] + (WINDOW + LATE).total_seconds()) * 1000))
        self.payloads.appendList(list({r["message_id"]: (r["message_id"], r["risk"], *(r[k] for k in self.keys)) for r in rows}.values()))
        return iter(())

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        closed, risks = Row("hour", *self.keys, "reports", "mean_risk", "high"), defaultdict(list)
        for risk, *own in {message_id: rest for message_id, *rest in self.payloads.get()}.values():
            risks[tuple(own)].append(risk)
        self.payloads.clear()
        for own, values in risks.items():
            yield closed(key[0], *own, len(values), sum(values) / len(values), sum(r >= LEVEL_CUTS[1] for r in values))

    def close(self) -> None:
        pass


def hourly(partitions: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Closed windows of a topic whose partitions are given as one stream each; columns as in ``hourly_batch``."""
    messages = reduce(DataFrame.unionAll, [p.withWatermark("timestamp", DISORDER) for p in partitions])
    rows = on_time(messages).select(F.unix_seconds(F.date_trunc("hour", "event_time")).alias("hour"), *keys, "message_id", "risk", "timestamp")
    closed = rows.withColumn("group", F.pmod(F.xxhash64(*keys), F.lit(GROUPS))).groupBy("hour", "group").transformWithState(
        OpenWindow(keys), f"hour bigint, {key_fields(keys)}, {COUNTS}", "append", "EventTime")
    return closed.select(F.timestamp_seconds("hour").alias("window_start"), *keys, "reports", "mean_risk", "high")


def send_heartbeats(spark: SparkSession, folder: str, partitions: Sequence[int], reached: datetime) -> None:
    """Tell that all ``partitions`` have been written up to the broker time ``reached``."""
    rows = [(None, None, "heartbeat", p, -1, reached, 0) for p in partitions]
    spark.createDataFrame(rows, TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def split_topic(spark: SparkSession, location: str, heartbeats: str, partitions: Sequence[int], kafka_options: dict | None = None,
                max_files_per_trigger: int | None = None) -> list[DataFrame]:
    """One stream per partition of a topic, with its heartbeats.

    From a broker, ``kafka_options`` names the ``topic``, and each stream reads its own partition only. ``heartbeats`` is a
    folder that ``send_heartbeats`` has written to.
    """
    beats = read_topic(spark, heartbeats)
    if kafka_options:
        rest = {k: v for k, v in kafka_options.items() if k != "topic"}
        parts = [read_topic(spark, location, rest | {"assign": f'{{"{kafka_options["topic"]}":[{p}]}}'}) for p in partitions]
    else:
        landed = read_topic(spark, location, max_files_per_trigger=max_files_per_trigger)
        parts = [landed.where(F.col("partition") == p) for p in partitions]
    return [part.unionAll(beats.where(F.col("partition") == p)) for p, part in zip(partitions, parts)]


def start_hourly(partitions: Sequence[DataFrame], keys: Sequence[str], sink: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Append each closed window to a Parquet sink. The session's other streams keep their state store."""
    conf = partitions[0].sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return run(hourly(partitions, keys).writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint, trigger)
    finally:
        conf.unset(STATE_STORE) if before is None else conf.set(STATE_STORE, before)
