"""Jobs over the historical incident export.

Each job takes ``(spark, data_dir)``, reads ``incident_records`` (or
``form_entries``) from that folder with its declared schema and returns a
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
views named like the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevcast.functions.dates import day_ordinal, epoch_seconds, hhmm_number, hour_from_hhmm, padded_hhmm, parse_incident_date
from sevcast.operators import incident_insights as insights
from sevcast.operators.incidents import (canonical_incidents, complete_incidents, label_of, latest_versions,
                                         quarantine_reasons, range_errors, upsert_latest, weight_of)
from sevcast.session import ensure_utc, new_work_dir, read_written
from sevcast.sources.tables import INCIDENT_RECORDS, read_table

# Shared SQL fragments: the two accepted date layouts, as UTC wall time (_N) and instants.
_RPTD_N = "coalesce(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p'), try_strptime(date_rptd, '%Y-%m-%d'))"
_OCC_N = "coalesce(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p'), try_strptime(date_occ, '%Y-%m-%d'))"
_RPTD = f"timezone('UTC', {_RPTD_N})"
_OCC = f"timezone('UTC', {_OCC_N})"
_CANONICAL = f"""
  SELECT record_no AS incident_id, {_RPTD} AS reported_at, {_OCC} AS occurred_at,
         time_occ AS time_hhmm, vict_age AS victim_age, crm_cd_desc AS crime_type, area_name,
         vict_sex AS victim_sex, lat, lon, part_1_2 AS part_code, exported_at
  FROM incident_records"""
_COMPLETE = f"""
  SELECT * FROM ({_CANONICAL}) c
  WHERE reported_at IS NOT NULL AND occurred_at IS NOT NULL AND time_hhmm IS NOT NULL
    AND victim_age IS NOT NULL AND crime_type IS NOT NULL AND area_name IS NOT NULL
    AND victim_sex IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND part_code IS NOT NULL
    AND NOT isnan(lat) AND NOT isnan(lon)"""
_LATEST = """
  SELECT * FROM incident_records
  QUALIFY row_number() OVER (PARTITION BY record_no ORDER BY exported_at DESC) = 1"""


def _incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "incident_records")


def scan_incident_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export row in canonical typed columns; unparsable values become null."""
    return canonical_incidents(_incidents(spark, data_dir), keep=())


SCAN_INCIDENT_EXPORT_SQL = _CANONICAL


def drop_incomplete_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows complete in the ten modelling columns, as feature fitting requires."""
    return complete_incidents(scan_incident_export(spark, data_dir))


DROP_INCOMPLETE_INCIDENTS_SQL = _COMPLETE


def incident_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report and occurrence dates as whole UTC epoch seconds (doubles)."""
    raw = _incidents(spark, data_dir)
    return raw.select("record_no", "exported_at",
                      epoch_seconds(parse_incident_date("date_rptd")).alias("reported_epoch"),
                      epoch_seconds(parse_incident_date("date_occ")).alias("occurred_epoch"))


INCIDENT_EPOCH_SECONDS_SQL = f"""
  SELECT record_no, exported_at, CAST(epoch({_RPTD}) AS DOUBLE) AS reported_epoch,
         CAST(epoch({_OCC}) AS DOUBLE) AS occurred_epoch
  FROM incident_records"""


def time_of_day_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded HHMM text, hour number and time number, as the feature job derives them."""
    raw = _incidents(spark, data_dir).where(F.col("time_occ").isNotNull())
    text = padded_hhmm("time_occ")
    return raw.select("record_no", "exported_at", text.alias("time_text"),
                      hour_from_hhmm(text).alias("hour_number"), hhmm_number(text).alias("time_number"))


TIME_OF_DAY_PARTS_SQL = """
  SELECT record_no, exported_at, t AS time_text,
         TRY_CAST(substr(t, 1, 2) AS DOUBLE) AS hour_number, TRY_CAST(t AS DOUBLE) AS time_number
  FROM (SELECT record_no, exported_at, substr(lpad(CAST(time_occ AS VARCHAR), 4, '0'), 1, 4) AS t
        FROM incident_records WHERE time_occ IS NOT NULL)"""


def validate_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form range rules applied to every export row, with the failed rule names."""
    raw = _incidents(spark, data_dir)
    return (raw.select("record_no", "exported_at", range_errors().alias("errors"))
            .withColumn("valid", F.size("errors") == 0))


VALIDATE_VALUE_RANGES_SQL = """
  SELECT record_no, exported_at, errors, len(errors) = 0 AS valid FROM (
    SELECT record_no, exported_at, list_filter([
      CASE WHEN vict_age IS NULL OR vict_age NOT BETWEEN 0 AND 120 THEN 'vict_age' END,
      CASE WHEN time_occ IS NULL OR time_occ NOT BETWEEN 0 AND 2359 THEN 'time_occ' END,
      CASE WHEN vict_sex IS NULL OR vict_sex NOT IN ('M', 'F', 'X') THEN 'vict_sex' END],
      lambda x: x IS NOT NULL) AS errors
    FROM incident_records)"""


def quarantine_split(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write clean rows and quarantined rows (raw columns plus reasons) in one pass.

    One write partitioned by ``outcome`` gives two tables, ``outcome=clean``
    and ``outcome=quarantine``, from a single scan of the export. Returns the
    quarantine table.
    """
    tagged = raw.withColumn("reasons", quarantine_reasons()).withColumn(
        "outcome", F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine")))
    tagged.write.mode("errorifexists").partitionBy("outcome").parquet(out_dir)
    return read_written(spark, f"{out_dir}/outcome=quarantine", tagged.drop("outcome").schema)


def clean_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean rows written by ``quarantine_split`` (raw columns only)."""
    return read_written(spark, f"{out_dir}/outcome=clean", INCIDENT_RECORDS)


def quarantine_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with at least one data-quality reason; clean rows go to their own table."""
    quarantined = quarantine_split(spark, _incidents(spark, data_dir), new_work_dir(spark, "quarantine"))
    return quarantined.select("record_no", "exported_at", "reasons")


_REASONS = f"""
  SELECT record_no, exported_at, list_filter([
    CASE WHEN {_RPTD} IS NULL THEN 'date_rptd' END,
    CASE WHEN {_OCC} IS NULL THEN 'date_occ' END,
    CASE WHEN time_occ IS NULL THEN 'null_time_occ' END,
    CASE WHEN vict_age IS NULL THEN 'null_vict_age' END,
    CASE WHEN crm_cd_desc IS NULL THEN 'null_crm_cd_desc' END,
    CASE WHEN area_name IS NULL THEN 'null_area_name' END,
    CASE WHEN vict_sex IS NULL THEN 'null_vict_sex' END,
    CASE WHEN part_1_2 IS NULL THEN 'null_part_1_2' END,
    CASE WHEN lat IS NULL OR isnan(lat) THEN 'null_lat' END,
    CASE WHEN lon IS NULL OR isnan(lon) THEN 'null_lon' END,
    CASE WHEN vict_age NOT BETWEEN 0 AND 120 THEN 'vict_age' END,
    CASE WHEN time_occ NOT BETWEEN 0 AND 2359 THEN 'time_occ' END,
    CASE WHEN vict_sex NOT IN ('M', 'F', 'X') THEN 'vict_sex' END,
    CASE WHEN {_OCC} > {_RPTD} THEN 'occ_after_rptd' END], lambda x: x IS NOT NULL) AS reasons
  FROM incident_records"""

QUARANTINE_INCIDENTS_SQL = f"SELECT * FROM ({_REASONS}) WHERE len(reasons) > 0"


def incident_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per data-quality reason, plus 'total' and 'clean', in one aggregation."""
    raw = _incidents(spark, data_dir).select(quarantine_reasons().alias("reasons"))
    # Every row adds 1 to each of its reasons and to 'total', and 1 or 0 to
    # 'clean', so 'total' and 'clean' always have a row.
    tags = F.concat(
        F.transform("reasons", lambda r: F.struct(r.alias("reason"), F.lit(1).alias("n"))),
        F.array(F.struct(F.lit("total").alias("reason"), F.lit(1).alias("n")),
                F.struct(F.lit("clean").alias("reason"), (F.size("reasons") == 0).cast("int").alias("n"))))
    return (raw.select(F.explode(tags).alias("t"))
            .groupBy(F.col("t.reason").alias("reason")).agg(F.sum("t.n").cast("long").alias("rows")))


INCIDENT_QUALITY_REPORT_SQL = f"""
  WITH r AS ({_REASONS})
  SELECT reason, count(*) AS rows FROM (SELECT unnest(reasons) AS reason FROM r) GROUP BY reason
  UNION ALL SELECT 'total', count(*) FROM r
  UNION ALL SELECT 'clean', count(*) FILTER (WHERE len(reasons) = 0) FROM r"""


def form_date_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form dates as day ordinals with 0001-01-01 as day 1."""
    forms = read_table(spark, data_dir, "form_entries")
    return forms.select("entry_id", day_ordinal("date_rptd").alias("reported_ordinal"),
                        day_ordinal("date_occ").alias("occurred_ordinal"))


FORM_DATE_ORDINALS_SQL = """
  SELECT entry_id, CAST(date_diff('day', DATE '0001-01-01', date_rptd) + 1 AS INTEGER) AS reported_ordinal,
         CAST(date_diff('day', DATE '0001-01-01', date_occ) + 1 AS INTEGER) AS occurred_ordinal
  FROM form_entries"""


def encode_label_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary label and class weight of every complete incident row."""
    complete = drop_incomplete_incidents(spark, data_dir)
    return complete.select(F.col("incident_id").alias("record_no"), "exported_at",
                           label_of("part_code").alias("label")) \
        .withColumn("weight", weight_of("label"))


ENCODE_LABEL_WEIGHTS_SQL = f"""
  SELECT incident_id AS record_no, exported_at, CAST(CASE WHEN part_code = 1 THEN 0 ELSE 1 END AS INTEGER) AS label,
         CASE WHEN part_code = 1 THEN 1.0 ELSE 2.0 END::DOUBLE AS weight
  FROM ({_COMPLETE})"""


def merge_incident_updates(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert the export into a curated table holding each record's latest version."""
    raw = _incidents(spark, data_dir)
    path = table_path or new_work_dir(spark, "curated_incidents")
    return upsert_latest(spark, raw, path)


MERGE_INCIDENT_UPDATES_SQL = _LATEST


def _latest(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Latest version of each record, projected to ``cols`` before the aggregation
    so the scan reads only those columns."""
    raw = _incidents(spark, data_dir)
    keep = ["record_no", "exported_at", *[c for c in cols if c not in ("record_no", "exported_at")]]
    return latest_versions(raw.select(*keep) if cols else raw)


def top_mocodes_by_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent modus operandi codes per crime code over latest versions."""
    return insights.top_mocodes(_latest(spark, data_dir, "record_no", "crm_cd", "mocodes"))


TOP_MOCODES_BY_CRIME_SQL = f"""
  WITH codes AS (
    SELECT DISTINCT record_no, crm_cd, unnest(regexp_split_to_array(trim(mocodes, ' '), ' +')) AS mocode
    FROM ({_LATEST}) WHERE mocodes IS NOT NULL),
  counts AS (SELECT crm_cd, mocode, count(*) AS records FROM codes WHERE mocode <> '' GROUP BY ALL)
  SELECT crm_cd, CAST(rank AS INTEGER) AS rank, mocode, records FROM (
    SELECT *, row_number() OVER (PARTITION BY crm_cd ORDER BY records DESC, mocode) AS rank FROM counts)
  WHERE rank <= 5"""


def victim_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate victim-age quartiles per crime code, person victims only."""
    return insights.victim_age_quartiles(_latest(spark, data_dir, "record_no", "crm_cd", "vict_age"))


VICTIM_AGE_QUANTILES_SQL = f"""
  SELECT crm_cd, count(*) AS n,
         CAST(quantile_disc(vict_age, 0.25) AS INTEGER) AS p25,
         CAST(quantile_disc(vict_age, 0.5) AS INTEGER) AS p50,
         CAST(quantile_disc(vict_age, 0.75) AS INTEGER) AS p75
  FROM ({_LATEST}) WHERE vict_age BETWEEN 1 AND 120 GROUP BY crm_cd"""


def monthly_incident_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts and Part 1 share per area with month-over-month change."""
    latest = _latest(spark, data_dir, "record_no", "area", "date_occ", "part_1_2")
    return insights.monthly_trends(latest)


MONTHLY_INCIDENT_TRENDS_SQL = f"""
  WITH m AS (
    SELECT area, CAST(date_trunc('month', {_OCC_N}) AS DATE) AS month, count(*) AS incidents,
           count(*) FILTER (WHERE part_1_2 = 1) AS part1
    FROM ({_LATEST}) WHERE {_OCC} IS NOT NULL GROUP BY ALL)
  SELECT a.area, a.month, a.incidents, a.part1, a.part1 / a.incidents AS part1_share,
         a.incidents - coalesce(b.incidents, 0) AS change
  FROM m a LEFT JOIN m b ON a.area = b.area AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""


def reporting_lag_by_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from occurrence to report per crime code: mean, share above 30, maximum."""
    latest = _latest(spark, data_dir, "record_no", "crm_cd", "date_occ", "date_rptd")
    return insights.reporting_lag(latest)


REPORTING_LAG_BY_CRIME_SQL = f"""
  WITH l AS (
    SELECT crm_cd, date_diff('day', CAST({_OCC_N} AS DATE), CAST({_RPTD_N} AS DATE)) AS lag_days
    FROM ({_LATEST}) WHERE {_OCC} IS NOT NULL AND {_RPTD} IS NOT NULL)
  SELECT crm_cd, count(*) AS incidents, avg(lag_days)::DOUBLE AS mean_lag_days,
         (count(*) FILTER (WHERE lag_days > 30)) / count(*) AS late_share, CAST(max(lag_days) AS INTEGER) AS max_lag_days
  FROM l GROUP BY crm_cd"""


def incident_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by year, area and crime code with subtotals and a grand total."""
    latest = _latest(spark, data_dir, "record_no", "area", "crm_cd", "date_occ", "part_1_2")
    return insights.counts_rollup(latest)


INCIDENT_COUNTS_ROLLUP_SQL = f"""
  SELECT CAST(year({_OCC_N}) AS INTEGER) AS year, area, crm_cd, count(*) AS incidents,
         count(*) FILTER (WHERE part_1_2 = 1) AS part1
  FROM ({_LATEST}) WHERE {_OCC} IS NOT NULL
  GROUP BY ROLLUP (CAST(year({_OCC_N}) AS INTEGER), area, crm_cd)"""


def hourly_occurrence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per area and hour of day, with the hour's share of the area."""
    latest = _latest(spark, data_dir, "record_no", "area", "time_occ")
    return insights.hourly_profile(latest)


HOURLY_OCCURRENCE_PROFILE_SQL = f"""
  WITH c AS (
    SELECT area, CAST(time_occ // 100 AS INTEGER) AS hour, count(*) AS incidents
    FROM ({_LATEST}) WHERE time_occ BETWEEN 0 AND 2359 AND time_occ % 100 <= 59 GROUP BY ALL)
  SELECT area, hour, incidents, incidents / sum(incidents) OVER (PARTITION BY area) AS share FROM c"""


def top_locations_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five addresses with most incidents per area, after normalising blanks."""
    latest = _latest(spark, data_dir, "record_no", "area", "location")
    return insights.top_locations(latest)


TOP_LOCATIONS_BY_AREA_SQL = f"""
  WITH a AS (SELECT area, regexp_replace(trim(location, ' '), ' +', ' ', 'g') AS address FROM ({_LATEST})),
  c AS (SELECT area, address, count(*) AS incidents FROM a
        WHERE address IS NOT NULL AND address <> '' GROUP BY area, address)
  SELECT area, CAST(rank AS INTEGER) AS rank, address, incidents FROM (
    SELECT *, row_number() OVER (PARTITION BY area ORDER BY incidents DESC, address) AS rank FROM c)
  WHERE rank <= 5"""


def distinct_locations_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct addresses per area and occurrence year."""
    return insights.distinct_locations(_incidents(spark, data_dir).select("area", "date_occ", "location"))


DISTINCT_LOCATIONS_BY_AREA_SQL = f"""
  SELECT area, year, count(*) AS rows, count(DISTINCT address) AS distinct_addresses FROM (
    SELECT area, CAST(year({_OCC_N}) AS INTEGER) AS year,
           regexp_replace(trim(location, ' '), ' +', ' ', 'g') AS address
    FROM incident_records WHERE {_OCC} IS NOT NULL)
  WHERE address IS NOT NULL AND address <> '' GROUP BY ALL"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes between successive extracts of each record."""
    return insights.status_transitions(_incidents(spark, data_dir).select("record_no", "exported_at", "status"))


STATUS_TRANSITIONS_SQL = """
  WITH v AS (SELECT DISTINCT record_no, exported_at, status FROM incident_records),
  p AS (SELECT record_no, lag(status) OVER w AS from_status, status AS to_status, lag(exported_at) OVER w AS prev
        FROM v WINDOW w AS (PARTITION BY record_no ORDER BY exported_at))
  SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT record_no) AS records
  FROM p WHERE prev IS NOT NULL GROUP BY ALL"""
