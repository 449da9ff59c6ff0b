"""Alerts over the prediction topic: each message is decided on its own and written to its own exactly-once sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevcast.operators import predictions as pred
from sevcast.streaming.sources import run


def alerts(messages: DataFrame, cut: float | None = None) -> DataFrame:
    """One row per valid High-risk message (re-deliveries are separate rows)."""
    rows = pred.parse_predictions(messages, keep=("partition", "offset", "timestamp"))
    rows = pred.alerts(rows) if cut is None else pred.alerts(rows, cut)
    return rows.select("partition", "offset", "lat", "lon", "crime_type", "event_time", "risk",
                       F.col("timestamp").alias("broker_time"))


def start_alerts(messages: DataFrame, sink: str, checkpoint: str, trigger=None):
    writer = alerts(messages).writeStream.outputMode("append").format("parquet").option("path", sink)
    return run(writer, checkpoint, trigger)
