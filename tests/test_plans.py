"""Physical plans: filters and column pruning reach the scans, hot paths stay JVM-side."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sensorflow.operators.enrich import enriched_readings
from sensorflow.plans import message_queries as M
from sensorflow.plans import readings_queries as R
from sensorflow.sinks.files import csv_landing
from sensorflow.sources.files import csv_scan_since, landing_scan_since, read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_plan_prunes_columns_and_uses_no_python(spark, small_dir):
    readings, sensors = (read_table(spark, small_dir, name) for name in ("readings", "sensors"))
    plan = plan_of(enriched_readings(readings, sensors, "2026-03-15", "2026-03-22"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The registry scan reads only the join key and the status.
    assert "ReadSchema: struct<device_id:string,status:string>" in plan
    assert "PushedFilters: [IsNotNull(device_id)]" in plan


def test_message_plans_stay_in_the_jvm(spark, small_dir):
    for df in (M.parse_observations(spark, small_dir), M.message_parse_outcomes(spark, small_dir),
               R.rolling_device_mean_1h(spark, small_dir)):
        plan = plan_of(df)
        assert "Python" not in plan, plan


def test_time_filter_reaches_the_registry_scan(spark, small_dir):
    readings, sensors = (read_table(spark, small_dir, name) for name in ("readings", "sensors"))
    plan = plan_of(enriched_readings(readings, sensors, "2026-03-15", "2026-03-22", filter_registry=True))
    assert "GreaterThanOrEqual(created_at" in plan


def test_landed_file_names_prune_files_before_reading(spark, workdir):
    for stamp in ("20240115_115959", "20240115_120000", "20240115_120100"):
        os.makedirs(f"{workdir}/gw", exist_ok=True)
        with open(f"{workdir}/gw/fake_weather_{stamp}.csv", "w") as f:
            f.write("name,city,temperature,device_id,created_at\nA,B,1,d,2024-01-15T12:00:00\n")
    with open(f"{workdir}/gw/fake_weather_20240230_000000.csv", "w") as f:
        f.write("name,city,temperature,device_id,created_at\nA,B,1,d,2024-01-15T12:00:00\n")
    df = csv_scan_since(spark, workdir, "2024-01-15 12:00:00")
    files = sorted(os.path.basename(r.source_file) for r in df.select("source_file").distinct().collect())
    assert files == ["fake_weather_20240115_120000.csv", "fake_weather_20240115_120100.csv"]
    assert df.where(F.col("name") == "A").count() == 2


def test_required_settings_are_pinned_when_tables_are_read(spark, small_dir):
    spark.conf.set("spark.sql.json.enablePartialResults", "false")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        obs = M.parse_observations(spark, small_dir)
        assert spark.conf.get("spark.sql.json.enablePartialResults") == "true"
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        # Messages whose humidity has a fraction keep their temperature.
        kept = obs.where(F.col("main").isNotNull() & F.col("main.humidity").isNull()
                         & F.col("main.temp").isNotNull()).count()
        assert kept > 0
    finally:
        spark.conf.set("spark.sql.json.enablePartialResults", "true")
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_scan_of_a_landing_with_no_new_files_is_empty(spark, workdir):
    os.makedirs(f"{workdir}/gw", exist_ok=True)
    with open(f"{workdir}/gw/fake_weather_20240101_000000.csv", "w") as f:
        f.write("name,city,temperature,device_id,created_at\nA,B,1,d,2024-01-01T00:00:00\n")
    with open(f"{workdir}/gw/notes.txt", "w") as f:
        f.write("not a landing file\n")
    assert csv_scan_since(spark, workdir, "2024-06-01 00:00:00").count() == 0
    with pytest.raises(Exception):
        csv_scan_since(spark, f"{workdir}/missing", "2024-06-01 00:00:00").count()


def test_batch_folder_landing_is_pruned_by_partition(spark, workdir):
    # Made-up readings landed into three batch folders for the test.
    rows = [("a", "C", "20.0", "d", "2024-01-15T11:59:59", "20240115_115959"),
            ("b", "C", "21.0", "d", "2024-01-15T12:00:00", "20240115_120000"),
            ("c", "C", None, "d", "2024-01-15T12:01:00", "20240115_120100")]
    df = spark.createDataFrame(rows, "name string, city string, temperature string, device_id string, "
                                     "created_at string, batch_ts string")
    csv_landing(df, f"{workdir}/landing")
    scan = landing_scan_since(spark, f"{workdir}/landing", "2024-01-15 12:00:00.5")
    assert "PartitionFilters: [isnotnull(batch_ts" in plan_of(scan)
    got = sorted((r.name, r.temperature, r.batch_ts) for r in scan.collect())
    assert got == [("b", "21.0", "20240115_120000"), ("c", None, "20240115_120100")]
