"""Monitoring jobs: DuckDB statements on whole tables, and small rows with answers worked out by hand."""

from datetime import date, datetime

import pytest

from sevcast.operators.monitoring import batch_latency, feature_drift
from sevcast.operators.near_repeats import near_repeats
from sevcast.plans import monitoring as jobs
from tests.conftest import assert_same_as_sql

EXACT = [
    (jobs.stream_latency_by_batch, jobs.STREAM_LATENCY_BY_BATCH_SQL),
    (jobs.audit_scores_by_group, jobs.AUDIT_SCORES_BY_GROUP_SQL),
    (jobs.near_repeat_incidents, jobs.NEAR_REPEAT_INCIDENTS_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[e[0].__name__ for e in EXACT])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_as_sql(job(spark, sf001), sf001, sql, digits=7)


def test_replays_count_once_per_batch(spark):
    at = lambda s: datetime(2025, 1, 1, 12, 0, s)
    messages = spark.createDataFrame([("t", 0, 1, at(10)), ("t", 0, 2, at(10))], 'topic string, partition int, offset long, timestamp timestamp')
    writes = spark.createDataFrame(
        [(1, "t", 0, 1, at(15)), (1, "t", 0, 1, at(12)), (1, "t", 0, 2, at(15)), (2, "t", 0, 1, at(9)),
         (2, "t", 0, 2, None), (3, "canary", 0, 1, at(11))],
        "batch_id long, topic string, partition int, offset long, written_at timestamp")
    got = {tuple(r) for r in batch_latency(writes, messages).collect()}
    assert got == {(1, 2, 3.5, 5.0, 1), (2, 1, -1.0, -1.0, 1)}


def test_drift_outside_fitted_range(spark):
    day = datetime(2025, 1, 1)
    history = spark.createDataFrame([(day, day, 930, 20, 34.0, -118.0), (datetime(2025, 1, 9), day, 1800, 40, 34.5, -118.0)],
                                    "reported_at timestamp, occurred_at timestamp, time_hhmm int, victim_age int, lat double, lon double")
    live = spark.createDataFrame([(datetime(2025, 1, 2, 9, 15), datetime(2025, 1, 2, 9, 10), 41, 34.2, 0.0),
                                  (datetime(2025, 1, 2, 18, 5), datetime(2025, 1, 2, 18, 0), 40, 33.9, 0.0)],
                                 "timestamp timestamp, event_time timestamp, victim_age int, lat double, lon double")
    got = {r.feature: (r.reports, r.outside, r.outside_share) for r in feature_drift(live, history).collect()}
    half, none = (2, 1, 0.5), (2, 0, 0.0)
    # Occurrence date and longitude are constant in this history, so nothing counts as outside.
    assert got == {"date_rptd": none, "date_occ": none, "time_occ": half, "hour_occ": none, "vict_age": half, "lat": half, "lon": none}


def test_near_repeats_across_cells_and_the_date_line(spark):
    rows = [(1, 510, date(2025, 3, 1), 10.0, 179.9999), (2, 510, date(2025, 3, 15), 10.0, -179.9999),
            (3, 510, date(2025, 3, 16), 10.0, 179.9999), (4, 624, date(2025, 3, 2), 10.0, 179.9999),
            (5, 510, date(2025, 3, 15), 10.0, -179.9999), (6, 510, date(2025, 3, 17), 10.01, 179.9999),
            (7, None, date(2025, 3, 2), 10.0, 179.9999)]
    incidents = spark.createDataFrame(rows, "record_no long, crm_cd int, day date, lat double, lon double")
    assert {tuple(r) for r in near_repeats(incidents).collect()} == {(2, 510, 1, 14), (5, 510, 1, 14), (3, 510, 2, 1)}
