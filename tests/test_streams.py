"""Streams: restart safety, and stream results equal to batch results."""

import json
import os
import shutil
import tempfile
from datetime import datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import functions as F
from sevcast.sources.tables import TOPIC_MESSAGES, read_table
from sevcast.streaming import windows
from tests.conftest import normalized


def _split_topic(spark, data_dir, name, parts):
    """Copy a topic into a folder of several files ordered by broker time (one file per batch)."""
    folder = tempfile.mkdtemp(prefix="sevcast-topic-")
    df = read_table(spark, data_dir, name).withColumn("_p", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("timestamp", "partition", "offset")))
    for i in range(1, parts + 1):
        df.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(f"{folder}/part={i:03d}")
    files = []
    for i in range(1, parts + 1):
        for f in sorted(os.listdir(f"{folder}/part={i:03d}")):
            if f.endswith(".parquet"):
                dst = f"{folder}/in/{i:03d}.parquet"
                os.makedirs(f"{folder}/in", exist_ok=True)
                shutil.copy(f"{folder}/part={i:03d}/{f}", dst)
                files.append(dst)
    return folder, f"{folder}/in"


def _prediction(partition: int, offset: int, broker: datetime, event: datetime, crime: str = "THEFT", severity: float = 0.2) -> tuple:
    """A made-up message of the prediction topic."""
    value = json.dumps({"coordinates": {"lat": 34.05, "lon": -118.25}, "severity": severity, "crime_type": crime,
                        "timestamp": str(event.timestamp())})
    return None, value.encode(), "severity", partition, offset, broker, 0


def test_windows_wait_for_the_slowest_partition(spark):
    """One partition is read ten hours ahead of the other, and some messages are dated ahead; the sink alone has the batch result."""
    start, hours = datetime(2025, 1, 1, tzinfo=timezone.utc), lambda h: timedelta(hours=h)
    fast, slow = ([_prediction(p, i, start + hours(i / 2), start + hours(i / 2) - hours((i % 6) / 2), ("THEFT", "ARSON")[i % 2], i / 50)
                   for i in range(40)] for p in (0, 1))
    fast[3] = _prediction(0, 3, start + hours(1.5), start + hours(12.2))  # dated ahead, into a window that others fill later
    fast[5] = _prediction(0, 5, start + hours(2.5), start + timedelta(days=400))  # dated far ahead
    slow[7] = (*slow[6][:4], 7, slow[7][5], 0)  # a copy of the message before
    batches = [fast[:22], slow[:2], fast[22:], slow[2:20], slow[20:]]
    work = tempfile.mkdtemp(prefix="sevcast-windows-")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, TOPIC_MESSAGES).coalesce(1).write.parquet(f"{work}/{i}")
        os.makedirs(f"{work}/topic", exist_ok=True)
        shutil.copy(next(Path(f"{work}/{i}").glob("*.parquet")), f"{work}/topic/{i}.parquet")
        os.utime(f"{work}/topic/{i}.parquet", (1_700_000_000 + 60 * i,) * 2)  # files are read in this order

    def drain(reached: datetime) -> list[tuple]:
        windows.send_heartbeats(spark, f"{work}/heartbeats", [0, 1], reached)
        parts = windows.split_topic(spark, f"{work}/topic", f"{work}/heartbeats", [0, 1], max_files_per_trigger=1)
        windows.start_hourly(parts, windows.CRIME, f"{work}/sink", f"{work}/checkpoint")
        return normalized(spark.read.schema(windows.hourly_schema(windows.CRIME)).parquet(f"{work}/sink").collect())

    expected = normalized(windows.hourly_batch(spark.createDataFrame(fast + slow, TOPIC_MESSAGES), windows.CRIME).collect())
    closed = drain(windows.START_OF_TOPIC)
    assert 0 < len(closed) < len(expected) and not set(closed) - set(expected)
    # The restarted stream goes on from its checkpoint; told that the topic has ended, it closes the other windows.
    assert drain(windows.END_OF_TOPIC) == expected
