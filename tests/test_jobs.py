"""Delivery jobs end to end: catalog table, CSV export, run log, failures and retries.

The relational sink is exercised only through its failure path (a JDBC driver that does not exist),
because these tests start no database.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from sensorflow import cli
from sensorflow.operators.enrich import ENRICHED_COLUMNS, enriched_readings
from sensorflow.plans import jobs
from sensorflow.plans.jobs import Delivery, RunLog, backfill, retry_failed_run, run_incremental_enrich
from sensorflow.sinks.files import csv_landing
from sensorflow.sources.files import csv_scan, landing_scan_since

RAW_DDL = "name string, city string, temperature string, device_id string, created_at string, source_file string"
SENSOR_DDL = "id bigint, device_id string, location string, status string, created_at timestamp"
T0 = dt.datetime(2026, 3, 1)


def landed(minutes: int, seconds_late: int = 0) -> str:
    return f"landing/gw-1/fake_weather_{T0 + dt.timedelta(minutes=minutes, seconds=seconds_late):%Y%m%d_%H%M%S}.csv"


def make_inputs(spark):
    # Made-up readings and registry rows for the test.
    rows = []
    for m in range(0, 240, 10):
        ts = (T0 + dt.timedelta(minutes=m)).strftime("%Y-%m-%dT%H:%M:%S.%f")
        for d in ("dev-a", "dev-b", "dev-x"):
            rows.append((f"p{m}", "Norvale", f"{20 + m % 7}.5", d, ts, landed(m, 1)))
    rows.append(rows[0])  # a repeated row stays repeated
    raw = spark.createDataFrame(rows, RAW_DDL)
    sensors = spark.createDataFrame([(1, "dev-a", "Norvale", "active", T0), (2, "dev-b", "Norvale", "inactive", T0)],
                                    SENSOR_DDL)
    return raw, sensors


def delivery(spark, workdir, **extra) -> Delivery:
    name = f"sensorflow_test.enriched_{uuid.uuid4().hex[:8]}"
    return Delivery(staging_root=f"{workdir}/staging", catalog_table=name,
                    catalog_location=f"{workdir}/catalog", export_path=f"{workdir}/export", **extra)


def table_rows(spark, name):
    return sorted(tuple(r) for r in spark.table(name).select(*ENRICHED_COLUMNS).collect())


def export_rows(spark, path):
    df = spark.read.schema("name string, city string, temperature float, device_id string, status string, "
                           "created_at timestamp").option("header", True) \
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").option("escape", '"').csv(path)
    return sorted(tuple(r) for r in df.collect())


def test_incremental_runs_empty_batch_and_adjacency(spark, workdir):
    raw, sensors = make_inputs(spark)
    d = delivery(spark, workdir)
    log = RunLog(spark, f"{workdir}/runlog")
    u1, u2 = T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=3)
    n1 = run_incremental_enrich(spark, raw, sensors, log, d, until=u1)
    n2 = run_incremental_enrich(spark, raw, sensors, log, d, until=u2)
    one_run = sorted(tuple(r) for r in enriched_readings(raw, sensors, "2000-01-01", u2).collect())
    assert n1 + n2 == len(one_run) and n1 == 13
    assert table_rows(spark, d.catalog_table) == one_run
    assert export_rows(spark, d.export_path) == one_run
    assert log.cursor("readings_enrich") == u2
    exported = "".join(open(p).read() for p in glob.glob(f"{d.export_path}/*.csv"))
    assert "2026-03-01T00:00:00.000000" in exported
    # An empty window writes nothing and leaves the export untouched, but is logged.
    before = sorted(os.path.getmtime(p) for p in glob.glob(f"{d.export_path}/*"))
    assert run_incremental_enrich(spark, raw, sensors, log, d, until=u2) == 0
    assert sorted(os.path.getmtime(p) for p in glob.glob(f"{d.export_path}/*")) == before
    assert table_rows(spark, d.catalog_table) == one_run
    states = log.read().groupBy("status").count().collect()
    assert {r.status: r["count"] for r in states} == {"running": 3, "committed": 3}


def test_failed_sink_keeps_cursor_and_retry_delivers_once(spark, workdir):
    raw, sensors = make_inputs(spark)
    broken = {"url": "jdbc:nosuch:memory", "driver": "org.example.NoSuchDriver"}
    d_bad = delivery(spark, workdir, jdbc_options=broken, jdbc_table="FINAL_TABLE")
    log = RunLog(spark, f"{workdir}/runlog")
    until = T0 + dt.timedelta(hours=2)
    with pytest.raises(Exception):
        run_incremental_enrich(spark, raw, sensors, log, d_bad, until=until)
    assert log.cursor("readings_enrich") == dt.datetime(2000, 1, 1)
    partial = table_rows(spark, d_bad.catalog_table)
    assert partial  # the catalog write happened before the relational sink failed
    d_fixed = Delivery(staging_root=d_bad.staging_root, catalog_table=d_bad.catalog_table,
                       catalog_location=d_bad.catalog_location, export_path=d_bad.export_path)
    n = retry_failed_run(spark, raw, sensors, log, d_fixed)
    expected = sorted(tuple(r) for r in enriched_readings(raw, sensors, "2000-01-01", until).collect())
    assert n == len(expected)
    assert table_rows(spark, d_fixed.catalog_table) == expected
    assert export_rows(spark, d_fixed.export_path) == expected
    assert log.cursor("readings_enrich") == until
    assert retry_failed_run(spark, raw, sensors, log, d_fixed) is None


def test_backfill_replaces_only_its_range_and_reruns_change_nothing(spark, workdir):
    raw, sensors = make_inputs(spark)
    d = delivery(spark, workdir)
    log = RunLog(spark, f"{workdir}/runlog")
    run_incremental_enrich(spark, raw, sensors, log, d, until=T0 + dt.timedelta(hours=4))
    full = table_rows(spark, d.catalog_table)
    a, b = T0 + dt.timedelta(minutes=30), T0 + dt.timedelta(minutes=90)
    backfill(spark, raw, sensors, d, a, b, run_id=100)
    assert table_rows(spark, d.catalog_table) == full
    # Drop a sensor: the backfilled range loses that device, rows outside the range stay.
    fewer = sensors.where(F.col("device_id") == "dev-a")
    backfill(spark, raw, fewer, d, a, b, run_id=101)
    # A session left in static overwrite mode must not turn the range replace into a full wipe.
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        backfill(spark, raw, fewer, d, a, b, run_id=102)
        assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "static"
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    after = table_rows(spark, d.catalog_table)
    inside = [r for r in full if a <= r[5] < b]
    assert len(after) == len(full) - sum(1 for r in inside if r[3] == "dev-b")
    assert [r for r in after if not (a <= r[5] < b)] == [r for r in full if not (a <= r[5] < b)]


def test_command_line_lists_and_runs_a_query(spark, small_dir, workdir):
    names = cli.available_queries()
    assert {"daily_city_temperature", "incremental_enrich_readings", "stream_dedup_messages"} <= set(names)
    assert cli.main(["query", "lookup_city_device", "--data", small_dir, "--out", f"{workdir}/lookup"]) == 0
    assert spark.read.parquet(f"{workdir}/lookup").count() > 0


def test_incremental_runs_from_landed_csv_files(spark, workdir):
    # Made-up landed reading files for the test.
    landing = f"{workdir}/landing/gw-1"
    os.makedirs(landing)
    header = "name,city,temperature,device_id,created_at\n"

    def land(stamp, rows):
        with open(f"{landing}/fake_weather_{stamp}.csv", "w") as f:
            f.write(header + "".join(",".join(r) + "\n" for r in rows))

    land("20260301_000001", [("Ann", "Norvale", "21.5", "dev-a", "2026-03-01T00:00:00"),
                             ("Bo", "Norvale", " 22 ", "dev-b", "2026-03-01T00:00:00")])
    land("20260301_010001", [("Cy", "Norvale", "n/a", "dev-a", "2026-03-01T01:00:00")])
    with open(f"{landing}/fake_weather_20260301_010001.csv.tmp", "w") as f:
        f.write(header + "Dee,Norvale,23.0,dev-a,2026-03-01T01:00:00\n")
    _, sensors = make_inputs(spark)
    d = delivery(spark, workdir)
    log = RunLog(spark, f"{workdir}/runlog")
    assert run_incremental_enrich(spark, csv_scan(spark, f"{workdir}/landing"), sensors, log, d,
                                  until=T0 + dt.timedelta(minutes=30)) == 2
    # A file landing late with rows from before the cursor is not re-read by the time cursor.
    land("20260301_020001", [("Eve", "Norvale", "20.0", "dev-a", "2026-03-01T00:10:00")])
    assert run_incremental_enrich(spark, csv_scan(spark, f"{workdir}/landing"), sensors, log, d,
                                  until=T0 + dt.timedelta(hours=2)) == 1
    got = sorted((r.name, r.temperature, r.status) for r in spark.table(d.catalog_table).collect())
    assert got == [("Ann", 21.5, "active"), ("Bo", 22.0, "inactive"), ("Cy", None, "active")]


BROKEN_JDBC = {"url": "jdbc:nosuch:memory", "driver": "org.example.NoSuchDriver"}


def fail_once(spark, workdir, until):
    """A run whose catalog write succeeded before its relational sink failed."""
    raw, sensors = make_inputs(spark)
    bad = delivery(spark, workdir, jdbc_options=BROKEN_JDBC, jdbc_table="FINAL_TABLE")
    log = RunLog(spark, f"{workdir}/runlog")
    with pytest.raises(Exception):
        run_incremental_enrich(spark, raw, sensors, log, bad, until=until)
    return raw, sensors, log, Delivery(staging_root=bad.staging_root, catalog_table=bad.catalog_table, catalog_location=bad.catalog_location)


def test_scheduled_run_after_a_failed_one_delivers_once(spark, workdir):
    raw, sensors, log, d = fail_once(spark, workdir, T0 + dt.timedelta(hours=2))
    until = T0 + dt.timedelta(hours=3)
    run_incremental_enrich(spark, raw, sensors, log, d, until=until)
    assert table_rows(spark, d.catalog_table) == sorted(tuple(r) for r in enriched_readings(raw, sensors, "2000-01-01", until).collect())
    assert retry_failed_run(spark, raw, sensors, log, d) is None


def test_retry_without_rows_removes_what_the_failed_run_left(spark, workdir):
    raw, sensors, log, d = fail_once(spark, workdir, T0 + dt.timedelta(hours=2))
    assert table_rows(spark, d.catalog_table)
    assert retry_failed_run(spark, raw, sensors.limit(0), log, d) == 0
    assert table_rows(spark, d.catalog_table) == []


def test_run_left_running_by_a_killed_process_can_be_redone(spark, workdir):
    raw, sensors = make_inputs(spark)
    d, log, until = delivery(spark, workdir), RunLog(spark, f"{workdir}/runlog"), T0 + dt.timedelta(hours=1)
    log.record(1, "readings_enrich", dt.datetime(2000, 1, 1), until, "running", None, T0, None)
    assert retry_failed_run(spark, raw, sensors, log, d) == 13
    assert log.cursor("readings_enrich") == until


def test_batch_folder_landings_with_quoted_names_are_delivered(spark, workdir):
    # Made-up names with quotes and commas for the test.
    names = ['Ann "Dot", Jr.', 'plain', '"', 'a\\b, "c"']
    rows = [(n, "Norvale", "21.5", "dev-a", "2026-03-01T00:00:00", "20260301_000001") for n in names]
    columns = "name string, city string, temperature string, device_id string, created_at string, batch_ts string"
    csv_landing(spark.createDataFrame(rows, columns), f"{workdir}/landing")
    raw = landing_scan_since(spark, f"{workdir}/landing", "2026-02-01 00:00:00")
    _, sensors = make_inputs(spark)
    d = delivery(spark, workdir)
    assert run_incremental_enrich(spark, raw, sensors, RunLog(spark, f"{workdir}/runlog"), d, until=T0 + dt.timedelta(hours=1)) == 4
    assert sorted(r[0] for r in table_rows(spark, d.catalog_table)) == sorted(names)
    assert sorted(r[0] for r in export_rows(spark, d.export_path)) == sorted(names)


def test_csv_names_with_doubled_quotes_keep_their_columns(spark, workdir):
    # A made-up landed file as a standard CSV writer leaves it.
    os.makedirs(f"{workdir}/landing")
    with open(f"{workdir}/landing/fake_weather_20260301_000001.csv", "w") as f:
        f.write('name,city,temperature,device_id,created_at\n"Ann ""Dot"", Jr.",Norvale,21.5,dev-a,2026-03-01T00:00:00\n')
    row = csv_scan(spark, f"{workdir}/landing").first()
    assert (row.name, row.city, row.device_id) == ('Ann "Dot", Jr.', "Norvale", "dev-a")


def test_scan_of_a_window_skips_older_days(spark, small_dir):
    raw, sensors = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("readings", "sensors"))
    plan = enriched_readings(raw, sensors, "2026-03-15 00:00:00", "2026-03-22 00:00:00")._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "GreaterThanOrEqual(created_at,2026-03-15)" in plan and "LessThan(created_at,2026-03-23)" in plan


@pytest.mark.parametrize("cut", ["before", "after"])
def test_missed_readings_are_delivered_once(spark, workdir, monkeypatch, cut):
    # Made-up late file, late sensor and a copy of a delivered row in a late file.
    raw, sensors = make_inputs(spark)
    late = spark.createDataFrame([("late", "Norvale", "21", "dev-a", "2026-03-01T00:30:00", landed(600)),
                                  ("p0", "Norvale", "20.5", "dev-a", "2026-03-01T00:00:00.000000", landed(601))], RAW_DDL)
    d, log, until = delivery(spark, workdir), RunLog(spark, f"{workdir}/runlog"), T0 + dt.timedelta(hours=2)
    run_incremental_enrich(spark, raw, sensors, log, d, until=until)
    started = until + dt.timedelta(minutes=1)
    moved = log.read().withColumn("started_at", F.lit(started))  # as if the run had not been started today
    log = RunLog(spark, f"{workdir}/moved", seed=moved)
    more = sensors.unionByName(spark.createDataFrame([(3, "dev-x", "Norvale", "active", T0 + dt.timedelta(days=1))], SENSOR_DDL))
    everything = raw.unionByName(late)
    expected = sorted(tuple(r) for r in enriched_readings(everything, more, "2000-01-01", until, select_files=False).collect())
    assert len(expected) > len(table_rows(spark, d.catalog_table)) + 2

    def die(*args):
        if cut == "after":
            jobs_append(*args)
        raise KeyboardInterrupt
    jobs_append = jobs.table_append
    with monkeypatch.context() as patch:
        patch.setattr(jobs, "table_append", die)
        with pytest.raises(KeyboardInterrupt):
            jobs.deliver_missed(spark, everything, more, log, d)
    assert jobs.deliver_missed(spark, everything, more, log, d) > 2
    assert table_rows(spark, d.catalog_table) == expected
    assert jobs.deliver_missed(spark, everything, more, log, d) == 0
    assert table_rows(spark, d.catalog_table) == expected
    assert export_rows(spark, d.export_path) == expected
