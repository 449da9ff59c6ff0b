"""Tables replaced as a whole, and the merged prediction archive; all messages are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sevcast.plans import incidents, modeling
from sevcast.session import new_work_dir
from sevcast.sources.tables import read_table
from sevcast.sources.versions import newest_version, write_version
from sevcast.streaming import archive


def test_readers_keep_the_newest_complete_version(spark):
    table = new_work_dir(spark, "versions")
    write = lambda n: lambda folder: spark.range(n).write.parquet(f"{folder}/rows")
    count = lambda: spark.read.parquet(f"{newest_version(spark, table)}/rows").count()
    assert newest_version(spark, table) is None
    write_version(spark, table, write(3))
    assert count() == 3

    def broken(folder):
        write(5)(folder)
        assert count() == 3  # not visible while it is being written
        raise OSError("lost")

    with pytest.raises(OSError, match="lost"):
        write_version(spark, table, broken)
    assert count() == 3
    for n in range(4, 15):
        write_version(spark, table, write(n))
        assert count() == n


def message(i: int, day: int) -> tuple:
    body = {"coordinates": {"lat": 34.0, "lon": -118.0}, "severity": i / 1000, "crime_type": "THEFT", "timestamp": str(86_400 * day + i)}
    return json.dumps(body).encode(), datetime(2025, 1, 1), 0, i


def test_merging_keeps_every_row_once(spark, monkeypatch):
    path = new_work_dir(spark, "merged_archive")
    add = lambda rows: archive.archive_batch(spark, path, spark.createDataFrame(rows, "value binary, timestamp timestamp, partition int, offset bigint"), 0)
    rows = lambda: sorted(r.severity for r in archive.read_archive(spark, path).collect())
    files = lambda: {date: len(f) for date, f in archive.current_files(spark, path).items()}
    for i in range(5):
        add([message(i, 100), message(10 + i, 101)])
    add([message(20, 102)])
    expected = sorted([i / 1000 for i in range(5)] + [(10 + i) / 1000 for i in range(5)] + [0.02])
    opened = archive.read_archive(spark, path)  # a reader from before the merge
    assert rows() == expected and files() == {"1970-04-11": 5, "1970-04-12": 5, "1970-04-13": 1}

    # A merge that breaks off before its list is complete changes nothing.
    with monkeypatch.context() as patch:
        patch.setattr(archive, "LIST", "event_date string, file string, bytes bigint, replaced boolean, lost int")
        with pytest.raises(Exception):
            archive.merge_files(spark, path)
    assert rows() == expected and files()["1970-04-11"] == 5

    archive.merge_files(spark, path)
    assert rows() == expected and set(files().values()) == {1} and opened.count() == len(expected)
    before = newest_version(spark, f"{path}/_merged")
    archive.merge_files(spark, path)
    assert newest_version(spark, f"{path}/_merged") == before and archive.replaced_files(spark, path).count() == 10

    # The stream goes on: copies of merged predictions add nothing, new ones do, and the next merge takes both.
    add([message(0, 100), message(6, 100)])
    assert rows() == sorted([*expected, 0.006]) and files()["1970-04-11"] == 2
    archive.merge_files(spark, path, file_bytes=3000)  # less than the rows of a date take: several files each
    assert rows() == sorted([*expected, 0.006]) and files()["1970-04-12"] == 1


def test_refreshed_feature_table(spark, sf0001):
    raw = read_table(spark, sf0001, "incident_records").select("record_no", "exported_at").collect()
    got = {r.year: r for r in modeling.refresh_feature_table(spark, sf0001).collect()}
    held: dict = {}
    assert sorted(got) == sorted({r.exported_at.year for r in raw})
    for year in sorted(got):
        latest: dict = {}
        for r in raw:
            if r.exported_at.year == year:
                latest[r.record_no] = max(r.exported_at, latest.get(r.record_no, r.exported_at))
        new, updated = latest.keys() - held.keys(), {k for k in latest.keys() & held.keys() if latest[k] > held[k]}
        held |= {k: latest[k] for k in new | updated}
        assert (got[year].new_records, got[year].updated_records, got[year].records) == (len(new), len(updated), len(held))
    # In the end the table has the vectors of the curated records.
    curated = incidents.merge_incident_updates(spark, sf0001)
    table = new_work_dir(spark, "features")
    features = modeling.prepare_features(spark, curated, table)
    assert (got[year].feature_rows, got[year].feature_width) == features.agg(F.count("*"), F.max(F.size("features"))).first()
    newest, encoder = modeling.read_features(spark, table)
    assert newest.count() == features.count() and encoder.width == got[year].feature_width
