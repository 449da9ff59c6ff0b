"""Extracts and messages that once lost rows or stopped a job; all rows are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from sevcast.operators import evaluation
from sevcast.operators.incidents import upsert_latest
from sevcast.session import new_work_dir
from sevcast.sources.tables import TOPIC_MESSAGES
from sevcast.streaming import windows
from sevcast.streaming.archive import archive_batch, read_archive

MESSAGE = "value binary, timestamp timestamp, partition int, offset bigint"


def prediction(timestamp: str, lat: float = 34.05, crime: str = "THEFT") -> bytearray:
    body = {"coordinates": {"lat": lat, "lon": -118.25}, "severity": 0.25, "crime_type": crime, "timestamp": timestamp}
    return bytearray(json.dumps(body).encode())


def messages(spark, values):
    return spark.createDataFrame([(v, datetime(2025, 1, 5), 0, i) for i, v in enumerate(values)], MESSAGE)


def test_merge_keeps_records_when_columns_change(spark):
    path = new_work_dir(spark, "curated")
    rows = spark.range(400).select(F.col("id").alias("record_no"), F.lit(datetime(2025, 1, 1)).alias("exported_at"),
                                   F.lit("OPEN").alias("status"), F.lit("MAIN ST").alias("cross_street"))
    upsert_latest(spark, rows.where("record_no < 200").drop("cross_street"), path)
    upsert_latest(spark, rows.where("record_no >= 200"), path)
    newer = rows.where("record_no = 7").withColumn("exported_at", F.lit(datetime(2025, 2, 1))).drop("status").withColumn("lat", F.lit(1.5))
    merged = upsert_latest(spark, newer, path)
    got = {r.record_no: r for r in merged.collect()}
    assert set(got) == set(range(400))
    assert got[3].cross_street is None and got[300].cross_street == "MAIN ST" and got[300].status == "OPEN"
    assert got[7].lat == 1.5 and got[7].exported_at == datetime(2025, 2, 1)


def test_archive_adds_each_prediction_once_in_one_file_per_date(spark):
    path = f"{new_work_dir(spark, 'archive')}/table"
    assert read_archive(spark, path).count() == 0
    first = messages(spark, [prediction(str(1736000000 + 3600 * i)) for i in range(30)])
    archive_batch(spark, path, first, 0)
    archive_batch(spark, path, first, 0)
    archive_batch(spark, path, messages(spark, [prediction("1736000000"), prediction("1736000001")]), 1)
    archive_batch(spark, path, messages(spark, [None]), 2)
    got = read_archive(spark, path)
    assert got.count() == 31
    assert len(got.inputFiles()) <= 4
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().isEmpty()


def test_auc_of_billions_of_rows(spark):
    billions = 5_000_000_000
    counts = spark.createDataFrame([("r", 0.9, 3 * billions, billions), ("r", 0.1, billions, 3 * billions)],
                                   "run_id string, score double, pos bigint, neg bigint")
    assert evaluation.roc_auc(evaluation.running_counts(counts)).first().roc_auc == pytest.approx(0.75)


def test_a_message_dated_ahead_closes_no_window(spark):
    start, folder = datetime(2025, 1, 5, 10), new_work_dir(spark, "topic")
    epoch = int((start - datetime(1970, 1, 1)).total_seconds())
    for i in range(12):
        # Every hour one message on time and one from the first hour, which is late in the end; the second hour adds one dated a day ahead.
        times = [3600 * i + 60, 60 * min(i, 60)] + [86_400] * (i == 1)
        rows = [(None, prediction(str(epoch + t)), "t", 0, 10 * i + n, start + timedelta(hours=i, minutes=5), 0) for n, t in enumerate(times)]
        spark.createDataFrame(rows, TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(folder)
    sink, beats, checkpoint = (new_work_dir(spark, name) for name in ("trends", "heartbeats", "checkpoint"))

    def drain(reached):
        windows.send_heartbeats(spark, beats, [0], reached)
        windows.start_hourly(windows.split_topic(spark, folder, beats, [0], max_files_per_trigger=1), windows.CRIME, sink, checkpoint)
        return spark.read.parquet(sink).orderBy("window_start").collect()

    closed = {r.window_start: r.reports for r in drain(windows.START_OF_TOPIC)}
    assert len(closed) >= 6 and closed[start + timedelta(hours=4)] == 1
    expected = windows.hourly_batch(spark.read.parquet(folder), windows.CRIME).orderBy("window_start").collect()
    got = drain(windows.END_OF_TOPIC)
    assert len(got) == 13 and list(map(tuple, got)) == [(r.window_start, r.crime_type, r.reports, pytest.approx(r.mean_risk), r.high) for r in expected]
