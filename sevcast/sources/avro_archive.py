"""Report archive under the five-field Avro record contract.

The record stores crime_type, coordinates {lat, lon}, the time as epoch
milliseconds (``timestamp-millis``), area_name and victim_age, none of them
nullable. Rows are validated before writing so no null reaches a required
field. The Avro file source is addressed by class name, which works whether
or not the short name ``avro`` is registered.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

REPORT_AVRO_SCHEMA = json.dumps({
    "type": "record", "name": "CrimeReport", "namespace": "sevcast.reports",
    "fields": [
        {"name": "crime_type", "type": "string"},
        {"name": "coordinates", "type": {"type": "record", "name": "Coordinates", "fields": [
            {"name": "lat", "type": "double"}, {"name": "lon", "type": "double"}]}},
        {"name": "timestamp", "type": {"type": "long", "logicalType": "timestamp-millis"}},
        {"name": "area_name", "type": "string"},
        {"name": "victim_age", "type": "int"},
    ],
})

REQUIRED = ("crime_type", "lat", "lon", "event_time", "area_name", "victim_age")


def write_report_archive(accepted: DataFrame, path: str, mode: str = "append") -> None:
    """Append accepted reports (typed columns of report validation) as Avro records."""
    complete = accepted
    for c in REQUIRED:
        complete = complete.where(F.col(c).isNotNull())
    millis = F.timestamp_millis(F.floor(F.unix_micros("event_time") / 1000).cast("long"))
    records = complete.select(
        "crime_type", F.struct("lat", "lon").alias("coordinates"), millis.alias("timestamp"),
        "area_name", "victim_age")
    records.write.mode(mode).format(AVRO_FORMAT).option("avroSchema", REPORT_AVRO_SCHEMA).save(path)


def read_report_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive back as flat typed columns."""
    return (spark.read.format(AVRO_FORMAT).option("avroSchema", REPORT_AVRO_SCHEMA).load(path)
            .select("crime_type", F.col("coordinates.lat").alias("lat"), F.col("coordinates.lon").alias("lon"),
                    F.col("timestamp").alias("event_time"), "area_name", "victim_age"))
