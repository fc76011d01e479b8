"""Enrichment semantics on hand-made readings and a small registry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sensorflow.operators.enrich import cursor_missed_rows, enriched_readings, stage_counts
from sensorflow.operators.readings import readings_since

CURSOR = "2024-01-15 12:00:00"

# Made-up registry rows and readings for the test, including bad times, bad numbers and NULL keys.
SENSORS = [
    (1, "dev-norvale-104417020", "Norvale", "active", dt.datetime(2024, 1, 15, 12, 0, 0)),
    (2, "dev-eastmere-330982114", "Eastmere", "inactive", dt.datetime(2024, 1, 15, 12, 0, 30)),
    (3, "dev-thornby-900311276", "Thornby", "active", dt.datetime(2024, 1, 1)),
]
F_OK = "landing/gw-1/fake_weather_20240115_120100.csv"
READINGS = [
    ("r1", "Norvale", "23.45", "dev-norvale-104417020", "2024-01-15T12:00:00", "landing/gw-1/fake_weather_20240115_120000.csv"),
    ("r2", "Eastmere", "40.0", "dev-eastmere-330982114", "2024-01-15T12:01:00.123456", F_OK),
    ("r3", "Norvale", "n/a", "dev-norvale-104417020", "2024-01-15T12:01:00", F_OK),
    ("r4", "Thornby", "30.5", "dev-thornby-900311276", "2024-01-15T12:01:00", F_OK),
    ("r5", "Quillan", "25.0", "dev-quillan-551200873", "2024-01-15T12:01:00", F_OK),
    ("r6", "Norvale", "21.0", "dev-norvale-104417020", "2024-01-15T11:59:59.999999", F_OK),
    ("r7", "Norvale", "22.0", "dev-norvale-104417020", "bad", F_OK),
    ("r8", "Norvale", "22.0", None, "2024-01-15T12:01:00", F_OK),
    ("r9", "Norvale", "22.0", " dev-norvale-104417020", "2024-01-15T12:01:00", F_OK),
    ("r10", "Norvale", "24.0", "dev-norvale-104417020", "2024-01-15T12:02:00", "landing/gw-1/fake_weather_20240115_115959.csv"),
    ("r2", "Eastmere", "40.0", "dev-eastmere-330982114", "2024-01-15T12:01:00.123456", F_OK),
]
RAW_DDL = "name string, city string, temperature string, device_id string, created_at string, source_file string"
SENSOR_DDL = "id bigint, device_id string, location string, status string, created_at timestamp"


def frames(spark):
    return spark.createDataFrame(READINGS, RAW_DDL), spark.createDataFrame(SENSORS, SENSOR_DDL)


def names(df):
    return sorted(r.name for r in df.collect())


def test_whole_registry_keeps_old_sensors(spark):
    raw, sensors = frames(spark)
    out = enriched_readings(raw, sensors, CURSOR, select_files=False)
    assert names(out) == ["r1", "r10", "r2", "r2", "r3", "r4"]
    r3 = out.where(F.col("name") == "r3").first()
    assert r3.temperature is None and r3.status == "active"
    assert out.where(F.col("name") == "r2").first().status == "inactive"


def test_registry_filtered_drops_sensors_registered_before_cursor(spark):
    raw, sensors = frames(spark)
    out = enriched_readings(raw, sensors, CURSOR, select_files=False, filter_registry=True)
    assert names(out) == ["r1", "r10", "r2", "r2", "r3"]


def test_file_selection_prunes_files_stamped_before_the_cursor(spark):
    raw, sensors = frames(spark)
    out = enriched_readings(raw, sensors, CURSOR, select_files=True)
    # r10 sits in a file stamped one second before the cursor, so the batch run skips it.
    assert names(out) == ["r1", "r2", "r2", "r3", "r4"]


def test_file_selection_cuts_the_cursor_to_the_second(spark):
    raw, sensors = frames(spark)
    out = enriched_readings(raw, sensors, "2024-01-15 12:00:00.5", select_files=True)
    # The file stamped 12:00:00 is still read; the row filter then drops r1 (12:00:00 < cursor).
    assert names(out) == ["r2", "r2", "r3", "r4"]


def test_until_bound_is_exclusive_and_split_runs_add_up(spark):
    raw, sensors = frames(spark)
    whole = enriched_readings(raw, sensors, CURSOR, "2024-01-15 12:03:00", select_files=False)
    a = enriched_readings(raw, sensors, CURSOR, "2024-01-15 12:01:00", select_files=False)
    b = enriched_readings(raw, sensors, "2024-01-15 12:01:00", "2024-01-15 12:03:00", select_files=False)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, a.union(b).collect()))
    assert names(a) == ["r1"]


def test_readings_since_laws(spark):
    raw, _ = frames(spark)
    whole = readings_since(raw, CURSOR, "2024-01-15 12:03:00")
    parts = readings_since(raw, CURSOR, "2024-01-15 12:01:00.5").union(
        readings_since(raw, "2024-01-15 12:01:00.5", "2024-01-15 12:03:00"))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, parts.collect()))


def test_stage_counts(spark):
    raw, sensors = frames(spark)
    got = {r.stage: r.n_rows for r in stage_counts(raw, sensors, CURSOR, "2024-01-16 00:00:00").collect()}
    # Files stamped >= cursor: r1..r9 and the repeated r2; times in range: r1-r5, r8, r9, r2 again.
    assert got == {"readings": 8, "sensors": 3, "joined": 5}


def test_cursor_missed_rows(spark):
    runs = spark.createDataFrame(
        [(1, "readings_enrich", dt.datetime(2000, 1, 1), dt.datetime(2024, 1, 15, 12), "committed",
          dt.datetime(2024, 1, 15, 12, 1)),
         (2, "readings_enrich", dt.datetime(2024, 1, 15, 12), dt.datetime(2024, 1, 15, 18), " COMMITTED ",
          dt.datetime(2024, 1, 15, 18, 1)),
         (3, "readings_enrich", dt.datetime(2024, 1, 15, 18), dt.datetime(2024, 1, 16), "failed",
          dt.datetime(2024, 1, 16, 0, 1))],
        "run_id bigint, job string, window_start timestamp, window_end timestamp, status string, started_at timestamp")
    # Made-up readings: one file seen in time, one landed after run 2 started, one stamped before
    # run 2's window although its rows fall inside it, and one inside the failed run's window.
    rows = [("a", "C", "1", "d", "2024-01-15T13:00:00", "landing/gw/fake_weather_20240115_130001.csv"),
            ("b", "C", "1", "d", "2024-01-15T13:00:00", "landing/gw/fake_weather_20240115_190001.csv"),
            ("c", "C", "1", "d", "2024-01-15T14:00:00", "landing/gw/fake_weather_20240115_190001.csv"),
            ("d", "C", "1", "d", "2024-01-15T12:30:00", "landing/gw/fake_weather_20240115_115959.csv"),
            ("e", "C", "1", "d", "2024-01-15T19:00:00", "landing/gw/fake_weather_20240116_050001.csv"),
            ("f", "C", "1", "d", "2024-01-15T11:00:00", "landing/gw/fake_weather_20240115_110001.csv")]
    raw = spark.createDataFrame(rows, RAW_DDL)
    got = sorted(tuple(r) for r in cursor_missed_rows(raw, runs).collect())
    assert got == [(2, dt.datetime(2024, 1, 15, 12), dt.datetime(2024, 1, 15, 18), 3, 2)]
    assert cursor_missed_rows(raw.limit(0), runs).count() == 0
