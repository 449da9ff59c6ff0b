"""CSV export reader, feature-table reader and date helpers."""

import tempfile

from pyspark.sql import functions as F

from sevcast.functions.dates import day_ordinal, parse_incident_date, timestamp_to_epoch
from sevcast.plans import modeling
from sevcast.sources.incident_export import read_feature_table, read_incident_csv, write_incident_csv
from sevcast.sources.tables import read_table


def test_csv_export_round_trip(spark, odd_dir):
    raw = read_table(spark, odd_dir, "incident_records")
    folder = tempfile.mkdtemp(prefix="sevcast-csv-")
    write_incident_csv(raw, f"{folder}/export")
    back = read_incident_csv(spark, f"{folder}/export")
    assert back.schema == raw.schema
    # Empty text and a missing value are the same in CSV.
    expected = raw.select(*[F.when(F.col(f.name) == "", None).otherwise(F.col(f.name)).alias(f.name)
                            if f.dataType.simpleString() == "string" else F.col(f.name) for f in raw.schema.fields])
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_csv_bad_numbers_become_null(spark):
    folder = tempfile.mkdtemp(prefix="sevcast-csv-")
    # A made-up two-row export with a non-numeric age.
    with open(f"{folder}/e.csv", "w") as f:
        f.write("DR_NO,Date Rptd,Vict Age,LAT\n1,03/01/2020 12:00:00 AM,abc,34.05\n2,2020-03-01,30,x\n")
    rows = read_incident_csv(spark, f"{folder}/e.csv").orderBy("record_no").collect()
    assert rows[0].vict_age is None and rows[0].lat == 34.05
    assert rows[1].vict_age == 30 and rows[1].lat is None and rows[1].crm_cd is None


def test_feature_table_reads_back(spark, sf0001):
    prepared = modeling.prepare_incident_features(spark, sf0001)
    path = prepared.inputFiles()[0].rsplit("/", 1)[0]
    assert read_feature_table(spark, path).count() == prepared.count()


def test_date_cases(spark):
    df = spark.createDataFrame([("03/01/2020 12:00:00 AM",), ("junk",), (" 2020-03-01",)], "s string")
    got = [r[0] for r in df.select(F.unix_seconds(parse_incident_date("s"))).collect()]
    assert got == [1583020800, None, None]
    one = spark.createDataFrame([("2024-02-15", "2024-02-15 14:30:00.25")], "d string, t string")
    row = one.select(day_ordinal(F.to_date("d")), timestamp_to_epoch(F.col("t").cast("timestamp"))).first()
    assert row[0] == 738931 and row[1] == 1708007400.25
