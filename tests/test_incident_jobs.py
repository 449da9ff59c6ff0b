"""Incident export jobs against their DuckDB statements at sf0.01 and on odd rows."""

import pytest

from sevcast.plans import incidents as jobs
from tests.conftest import assert_same_as_sql

EXACT = [
    ("scan_incident_export", jobs.scan_incident_export, jobs.SCAN_INCIDENT_EXPORT_SQL),
    ("drop_incomplete_incidents", jobs.drop_incomplete_incidents, jobs.DROP_INCOMPLETE_INCIDENTS_SQL),
    ("incident_epoch_seconds", jobs.incident_epoch_seconds, jobs.INCIDENT_EPOCH_SECONDS_SQL),
    ("time_of_day_parts", jobs.time_of_day_parts, jobs.TIME_OF_DAY_PARTS_SQL),
    ("validate_value_ranges", jobs.validate_value_ranges, jobs.VALIDATE_VALUE_RANGES_SQL),
    ("quarantine_incidents", jobs.quarantine_incidents, jobs.QUARANTINE_INCIDENTS_SQL),
    ("incident_quality_report", jobs.incident_quality_report, jobs.INCIDENT_QUALITY_REPORT_SQL),
    ("form_date_ordinals", jobs.form_date_ordinals, jobs.FORM_DATE_ORDINALS_SQL),
    ("encode_label_weights", jobs.encode_label_weights, jobs.ENCODE_LABEL_WEIGHTS_SQL),
    ("merge_incident_updates", jobs.merge_incident_updates, jobs.MERGE_INCIDENT_UPDATES_SQL),
    ("top_mocodes_by_crime", jobs.top_mocodes_by_crime, jobs.TOP_MOCODES_BY_CRIME_SQL),
    ("monthly_incident_trends", jobs.monthly_incident_trends, jobs.MONTHLY_INCIDENT_TRENDS_SQL),
    ("reporting_lag_by_crime", jobs.reporting_lag_by_crime, jobs.REPORTING_LAG_BY_CRIME_SQL),
    ("incident_counts_rollup", jobs.incident_counts_rollup, jobs.INCIDENT_COUNTS_ROLLUP_SQL),
    ("hourly_occurrence_profile", jobs.hourly_occurrence_profile, jobs.HOURLY_OCCURRENCE_PROFILE_SQL),
    ("top_locations_by_area", jobs.top_locations_by_area, jobs.TOP_LOCATIONS_BY_AREA_SQL),
    ("status_transitions", jobs.status_transitions, jobs.STATUS_TRANSITIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_as_sql(job(spark, data_dir), data_dir, sql)


def test_upsert_laws(spark, odd_dir):
    import tempfile

    from pyspark.sql import functions as F

    from sevcast.operators.incidents import latest_versions, read_curated, upsert_latest
    from sevcast.sources.tables import read_table
    raw = read_table(spark, odd_dir, "incident_records")
    cut = raw.agg(F.expr("percentile_approx(unix_micros(exported_at), 0.5)")).first()[0]
    older = raw.where(F.unix_micros("exported_at") <= cut)
    newer = raw.where(F.unix_micros("exported_at") > cut)
    expected = latest_versions(raw)
    a = tempfile.mkdtemp(prefix="sevcast-upsert-") + "/t"
    upsert_latest(spark, older, a)
    upsert_latest(spark, newer, a)
    b = tempfile.mkdtemp(prefix="sevcast-upsert-") + "/t"
    upsert_latest(spark, newer, b)
    upsert_latest(spark, older, b)          # an older extract never replaces a newer version
    upsert_latest(spark, older, b)          # merging the same extract again changes nothing
    for path in (a, b):
        got = read_curated(spark, path).select(*raw.columns)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_age_quartiles_match_exact_ranks(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_as_sql(jobs.victim_age_quantiles(spark, data_dir), data_dir, jobs.VICTIM_AGE_QUANTILES_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_distinct_addresses_within_five_percent(spark, request, folder):
    from tests.conftest import duckdb_rows
    data_dir = request.getfixturevalue(folder)
    _, exact = duckdb_rows(data_dir, jobs.DISTINCT_LOCATIONS_BY_AREA_SQL)
    got = {(r.area, r.year): (r.rows, r.distinct_addresses) for r in jobs.distinct_locations_by_area(spark, data_dir).collect()}
    assert len(got) == len(exact)
    for area, year, rows, distinct in exact:
        assert got[(area, year)][0] == rows
        assert abs(got[(area, year)][1] - distinct) <= 0.05 * distinct


def test_quarantine_tables_partition_the_export(spark, odd_dir):
    import tempfile

    from sevcast.sources.tables import read_table
    raw = read_table(spark, odd_dir, "incident_records")
    out = tempfile.mkdtemp(prefix="sevcast-quarantine-") + "/q"
    quarantined = jobs.quarantine_split(spark, raw, out)
    clean = jobs.clean_table(spark, out)
    assert quarantined.count() + clean.count() == raw.count()
    assert quarantined.where("size(reasons) = 0").count() == 0
    assert clean.select(*raw.columns).exceptAll(raw).count() == 0


def test_upsert_rewrites_only_touched_partitions(spark, odd_dir):
    import os
    import tempfile

    from pyspark.sql import functions as F

    from sevcast.operators.incidents import record_bucket, upsert_latest
    from sevcast.sources.tables import read_table
    raw = read_table(spark, odd_dir, "incident_records")
    path = tempfile.mkdtemp(prefix="sevcast-upsert-") + "/t"
    upsert_latest(spark, raw, path)
    prefixes = sorted(r[0] for r in raw.select(record_bucket()).distinct().collect())
    assert len(prefixes) > 1
    first, other = prefixes[0], prefixes[-1]
    before = sorted(os.listdir(f"{path}/record_bucket={other}"))
    upsert_latest(spark, raw.where(record_bucket() == F.lit(first)), path)
    assert sorted(os.listdir(f"{path}/record_bucket={other}")) == before


def test_merge_writes_few_files(spark, tmp_path):
    from sevcast.operators.incidents import upsert_latest
    records = spark.range(5000).selectExpr("id as record_no", "timestamp'2024-01-01' as exported_at")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert upsert_latest(spark, records, str(tmp_path / "curated")).count() == 5000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    # One per bucket, not one per bucket and task.
    assert len(list(tmp_path.glob("curated/*/*.parquet"))) == 64
