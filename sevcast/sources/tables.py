"""Declared schemas of the domain tables and a reader that never infers types.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reading with
a declared schema selects columns by name and skips the inference pass, so
the plan starts from a fixed, pruned ``ReadSchema``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INCIDENT_RECORDS = T.StructType([
    T.StructField("record_no", T.LongType()),
    T.StructField("date_rptd", T.StringType()),
    T.StructField("date_occ", T.StringType()),
    T.StructField("time_occ", T.IntegerType()),
    T.StructField("area", T.IntegerType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("rpt_dist_no", T.IntegerType()),
    T.StructField("part_1_2", T.IntegerType()),
    T.StructField("crm_cd", T.IntegerType()),
    T.StructField("crm_cd_desc", T.StringType()),
    T.StructField("mocodes", T.StringType()),
    T.StructField("vict_age", T.IntegerType()),
    T.StructField("vict_sex", T.StringType()),
    T.StructField("vict_descent", T.StringType()),
    T.StructField("premis_cd", T.IntegerType()),
    T.StructField("premis_desc", T.StringType()),
    T.StructField("weapon_used_cd", T.IntegerType()),
    T.StructField("weapon_desc", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("status_desc", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("cross_street", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("exported_at", T.TimestampType()),
])

# Broker topics (report and prediction messages) share the layout a Kafka
# source produces.
TOPIC_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

INCIDENT_SCORES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("level_probs", T.ArrayType(T.DoubleType())),
    T.StructField("scored_at", T.TimestampType()),
])

METRIC_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("step", T.LongType()),
    T.StructField("timestamp", T.LongType()),
])

MODEL_VERSIONS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("stage", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

FORM_ENTRIES = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("date_rptd", T.DateType()),
    T.StructField("date_occ", T.DateType()),
    T.StructField("vict_age", T.IntegerType()),
    T.StructField("crm_cd_desc", T.StringType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("vict_sex", T.StringType()),
    T.StructField("time_occ", T.IntegerType()),
    T.StructField("hour_occ", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

PREDICTION_WRITES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])

SCHEMAS = {
    "incident_records": INCIDENT_RECORDS,
    "report_messages": TOPIC_MESSAGES,
    "prediction_messages": TOPIC_MESSAGES,
    "incident_scores": INCIDENT_SCORES,
    "metric_log": METRIC_LOG,
    "model_versions": MODEL_VERSIONS,
    "score_requests": SCORE_REQUESTS,
    "endpoint_requests": SCORE_REQUESTS,
    "form_entries": FORM_ENTRIES,
    "prediction_writes": PREDICTION_WRITES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one domain table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
