"""Feature encoding, exact split and network training."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from sevcast.operators.features import FeatureEncoder, category_counts, category_counts
from sevcast.plans import modeling
from tests.conftest import assert_same_as_sql, duckdb_rows

FIXTURE = [("vehicle", "Central", "M", 30), ("vehicle", "Harbor", "F", 20),
           ("burglary", "Central", "F", 60), ("assault", "Central", "X", 40)]


def test_vocabulary_and_blocks(spark):
    df = spark.createDataFrame(FIXTURE, "crime_type string, area_name string, victim_sex string, victim_age int")
    counts = {(r.column_name, r.category): r.category_index for r in category_counts(df).collect()}
    assert [c for (col, c), i in sorted(counts.items(), key=lambda kv: kv[1]) if col == "crime_type"] == \
        ["vehicle", "assault", "burglary"]
    enc = FeatureEncoder.of(spark, {"crime_type": ["vehicle", "assault", "burglary"], "area_name": ["Central", "Harbor"],
                                    "victim_sex": ["F", "M", "X"]}, [], [])
    age = (F.col("victim_age") - 20) / 40
    blocks = enc.encode_blocks(df.withColumn("at", F.monotonically_increasing_id())).orderBy("at")
    got = [list(r[0]) for r in blocks.select(F.concat(F.array(age), "crime_block", "area_block", "sex_block")).collect()]
    assert got == [[0.25, 1, 0, 1, 0, 1], [0, 1, 0, 0, 1, 0], [1, 0, 0, 1, 1, 0], [0.5, 0, 1, 1, 0, 0]]
    unseen = spark.createDataFrame([("arson", "?", "?"), (None, None, None)], "crime_type string, area_name string, victim_sex string")
    assert [list(r[0]) for r in enc.encode_blocks(unseen).select("crime_block").collect()] == [[0.0, 0.0], [0.0, 0.0]]


def test_vocabulary_of_any_size(spark):
    many = 120_000
    rows = spark.range(many).select(
        F.format_string("%07d", "id").alias("crime_type"), F.lit("x").alias("area_name"), F.lit("M").alias("victim_sex"),
        *[F.lit("2024-01-01").cast("timestamp").alias(c) for c in ("reported_at", "occurred_at")],
        *[F.lit(1).alias(c) for c in ("time_hhmm", "victim_age", "lat", "lon")])
    enc = FeatureEncoder.fit(rows)
    assert enc.width == 7 + many - 1
    slots = {r.crime_type: r.slots for r in enc.encode_compact(rows.where("id % 1000 = 0 or id = 119999")).collect()}
    assert slots["0005000"] == [7 + 5000, -1, -1] and slots["0119999"] == [-1, -1, -1]


def test_constant_slot_and_no_clipping(spark):
    enc = FeatureEncoder.of(spark, {"crime_type": ["a", "b"], "area_name": ["x"], "victim_sex": ["M", "F"]},
                         [0.0, 0.0, 10.0, 100.0, 1.0, 1.0, 1.0], [10.0, 10.0, 20.0, 200.0, 2.0, 1.0, 3.0])
    assert enc.width == 7 + 1 + 0 + 1
    row = spark.createDataFrame(
        [("1970-01-01 00:00:20", "1970-01-01 00:00:05", 2200, 40, "b", "x", "M", 1.0, 2.0)],
        "reported_at string, occurred_at string, time_hhmm int, victim_age int, crime_type string, "
        "area_name string, victim_sex string, lat double, lon double") \
        .withColumn("reported_at", F.col("reported_at").cast("timestamp")) \
        .withColumn("occurred_at", F.col("occurred_at").cast("timestamp"))
    got = enc.encode(row).select("features").first()[0]
    assert got[0] == pytest.approx(2.0)      # above the fitted maximum: not clipped
    assert got[5] == 0.5                      # constant slot
    assert got[7:] == [0.0, 1.0]


def test_index_categories_matches_sql(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_same_as_sql(modeling.index_categories(spark, d), d, modeling.INDEX_CATEGORIES_SQL)


def test_prepared_features_match_brute_force(spark, sf0001):
    got = modeling.prepare_incident_features(spark, sf0001).collect()
    _, vocab_rows = duckdb_rows(sf0001, modeling.INDEX_CATEGORIES_SQL)
    vocab = {}
    for col, cat, _, idx in sorted(vocab_rows, key=lambda r: (r[0], r[3])):
        vocab.setdefault(col, []).append(cat)
    _, raw = duckdb_rows(sf0001, """
      SELECT record_no, epoch(timezone('UTC', coalesce(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p'), try_strptime(date_rptd, '%Y-%m-%d')))),
             epoch(timezone('UTC', coalesce(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p'), try_strptime(date_occ, '%Y-%m-%d')))),
             vict_age, time_occ, lat, lon, crm_cd_desc, area_name, vict_sex, part_1_2 FROM incident_records""")
    rows = []
    for r in raw:
        if any(v is None for v in r) or math.isnan(r[5]) or math.isnan(r[6]):
            continue
        t = str(r[4]).rjust(4, "0")[:4]
        nums = [float(r[1]), float(r[2]), float(r[3]), float(t), float(t[:2]), r[5], r[6]]
        blocks = []
        for col, v in (("crm_cd_desc", r[7]), ("area_name", r[8]), ("vict_sex", r[9])):
            cats = vocab[col]
            blocks += [1.0 if cats.index(v) == j else 0.0 for j in range(len(cats) - 1)]
        rows.append((r[0], nums + blocks, r[10]))
    width = len(rows[0][1])
    lo = [min(x[1][i] for x in rows) for i in range(width)]
    hi = [max(x[1][i] for x in rows) for i in range(width)]
    expected = sorted((rid, tuple(round(0.5 if lo[i] == hi[i] else (v - lo[i]) / (hi[i] - lo[i]), 9)
                                  for i, v in enumerate(vec)), part) for rid, vec, part in rows)
    actual = sorted((r.record_no, tuple(round(v, 9) for v in r.features), r.part_1_2) for r in got)
    assert actual == expected


FEATURE_JOBS = [
    ("one_hot_encode", modeling.one_hot_encode, modeling.ONE_HOT_ENCODE_SQL),
    ("assemble_features", modeling.assemble_features, modeling.ASSEMBLE_FEATURES_SQL),
    ("minmax_scale", modeling.minmax_scale, modeling.MINMAX_SCALE_SQL),
    ("prepare_incident_features", modeling.prepare_incident_features, modeling.PREPARE_INCIDENT_FEATURES_SQL),
]


@pytest.mark.parametrize("name,job,sql", FEATURE_JOBS, ids=[f[0] for f in FEATURE_JOBS])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_feature_jobs_match_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_as_sql(job(spark, data_dir), data_dir, sql)


def test_scaled_training_features_lie_in_unit_range(spark, odd_dir):
    table = modeling.prepare_incident_features(spark, odd_dir)
    outside = table.where(F.exists("features", lambda x: (x < 0) | (x > 1) | F.isnan(x)))
    assert outside.count() == 0


def test_categories_are_ranked_by_many_tasks(spark):
    rows = spark.range(60_000).selectExpr("concat('c', id % 20000 % (id % 7 * 3000 + 1)) as crime_type", "'x' as area_name", "concat('s', id % 3) as victim_sex")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counts = category_counts(rows)
        got = counts.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({r.task for r in got if r.column_name == "crime_type"}) > 3
    for column in ("crime_type", "area_name", "victim_sex"):
        own = sorted((r for r in got if r.column_name == column), key=lambda r: (-r.rows, r.category))
        assert [r.category_index for r in own] == list(range(len(own)))
