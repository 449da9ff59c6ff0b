"""Monitoring jobs: scorer latency, feature drift, score audits and near-repeat incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevcast.functions.dates import parse_incident_date
from sevcast.operators import monitoring
from sevcast.operators.evaluation import distinct_scored
from sevcast.operators.incidents import canonical_incidents, complete_incidents, latest_versions
from sevcast.operators.near_repeats import near_repeats
from sevcast.operators.reports import validate_reports
from sevcast.session import ensure_utc
from sevcast.sources.tables import read_table


def stream_latency_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from broker time to prediction write per micro-batch, against the target of 5 seconds."""
    ensure_utc(spark)
    return monitoring.batch_latency(read_table(spark, data_dir, "prediction_writes"),
                                    read_table(spark, data_dir, "report_messages"))


STREAM_LATENCY_BY_BATCH_SQL = """
  WITH d AS (SELECT w.batch_id, epoch_us(min(w.written_at)) - epoch_us(any_value(m."timestamp")) AS micros
             FROM prediction_writes w JOIN report_messages m USING (topic, "partition", "offset")
             WHERE w.written_at IS NOT NULL GROUP BY w.batch_id, topic, "partition", "offset")
  SELECT batch_id, count(*) AS reports, avg(micros) / 1e6 AS mean_delay_s, max(micros) / 1e6 AS max_delay_s,
         count(*) FILTER (WHERE micros < 5000000) AS within_target
  FROM d GROUP BY batch_id"""


def drift_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of live reports whose numeric features fall outside the range of the training history."""
    ensure_utc(spark)
    accepted = validate_reports(read_table(spark, data_dir, "report_messages"), keep=("timestamp",)).where("accepted")
    return monitoring.feature_drift(accepted, complete_incidents(canonical_incidents(read_table(spark, data_dir, "incident_records"))))


def audit_scores_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error rates of every scoring run across areas and victim groups."""
    ensure_utc(spark)
    scores = distinct_scored(read_table(spark, data_dir, "incident_scores"))
    records = read_table(spark, data_dir, "incident_records").select("record_no", "exported_at", "area", "vict_sex", "vict_descent")
    return monitoring.score_audit(scores, latest_versions(records))


AUDIT_SCORES_BY_GROUP_SQL = """
  WITH r AS (SELECT record_no, arg_max({'area': area, 'sex': vict_sex, 'descent': vict_descent}, exported_at) AS v
             FROM incident_records GROUP BY record_no),
  s AS (SELECT DISTINCT * FROM incident_scores WHERE score IS NOT NULL),
  g AS (SELECT run_id, label, score, unnest(['area', 'vict_sex', 'vict_descent']) AS attribute,
               unnest([CAST(v.area AS VARCHAR), upper(trim(v.sex)), upper(trim(v.descent))]) AS code
        FROM s JOIN r USING (record_no))
  SELECT run_id, attribute, coalesce(nullif(code, ''), 'unrecorded') AS value, count(*) AS rows, avg(score) AS mean_score,
         avg(CASE WHEN score > 0.5 THEN 1.0 ELSE 0.0 END) FILTER (WHERE label = 0) AS part1_missed,
         avg(CASE WHEN score > 0.5 THEN 0.0 ELSE 1.0 END) FILTER (WHERE label = 1) AS part2_raised
  FROM g GROUP BY ALL"""


def near_repeat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents with others of the same crime within 500 m in the two weeks before."""
    ensure_utc(spark)
    records = read_table(spark, data_dir, "incident_records").select("record_no", "exported_at", "crm_cd", "date_occ", "lat", "lon")
    located = latest_versions(records).select("record_no", "crm_cd", F.to_date(parse_incident_date("date_occ")).alias("day"), "lat", "lon")
    known = ~F.isnan("lat") & ~F.isnan("lon") & ~((F.col("lat") == 0) & (F.col("lon") == 0))
    return near_repeats(located.where(F.col("day").isNotNull() & known))


NEAR_REPEAT_INCIDENTS_SQL = """
  WITH l AS (SELECT record_no, arg_max({'crm_cd': crm_cd, 'date_occ': date_occ, 'lat': lat, 'lon': lon}, exported_at) AS v
             FROM incident_records GROUP BY record_no),
  p AS (SELECT record_no, v.crm_cd AS crm_cd, v.lat AS lat, v.lon AS lon, CAST(coalesce(
                 try_strptime(v.date_occ, '%m/%d/%Y %I:%M:%S %p'), try_strptime(v.date_occ, '%Y-%m-%d')) AS DATE) AS day
        FROM l WHERE NOT isnan(v.lat) AND NOT isnan(v.lon) AND NOT (v.lat = 0 AND v.lon = 0))
  SELECT a.record_no, a.crm_cd, count(*) AS neighbours, CAST(min(a.day - b.day) AS INTEGER) AS days_since
  FROM p a JOIN p b ON a.crm_cd = b.crm_cd AND a.day - b.day BETWEEN 1 AND 14
    AND 2 * 6371000 * asin(sqrt(least(1, sin(radians(a.lat - b.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2))) <= 500
  GROUP BY ALL"""
