"""Jobs that write results: round trips through the written files, reruns and merges."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import readings as R
from sensorflow.operators.generate import generate_readings, generate_sensors
from sensorflow.operators.observations import parse_messages, stamp_responses
from sensorflow.operators.registry import registry_after_insert, upsert_latest
from sensorflow.plans import table_jobs as J
from sensorflow.plans.delivery_queries import relayout_readings_by_batch
from sensorflow.plans.jobs import RunLog
from sensorflow.sinks.files import LANDING_NULL
from sensorflow.sources.files import READINGS_RAW_SCHEMA, csv_scan, read_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_split_quarantine(spark, small_dir, workdir):
    raw = read_table(spark, small_dir, "readings")
    counts = J.split_quarantine(raw, f"{workdir}/clean", f"{workdir}/quarantine")
    clean = spark.read.parquet(f"{workdir}/clean")
    bad = spark.read.parquet(f"{workdir}/quarantine")
    assert clean.columns == R.RAW_COLUMNS and "reason" in bad.columns
    tagged = R.quarantine_reasons(raw)
    assert counts == {"clean": tagged.where("reason IS NULL").count(), "quarantined": bad.count()}
    assert rows(clean.unionByName(bad.drop("reason"))) == rows(raw)


def test_relayout_round_trip(spark, small_dir, workdir):
    raw = read_table(spark, small_dir, "readings")
    skipped = J.relayout_by_batch(raw, f"{workdir}/landing")
    back = csv_scan(spark, f"{workdir}/landing", READINGS_RAW_SCHEMA + ", batch_ts string", recursive=False,
                    null_value=LANDING_NULL).drop("source_file")
    assert rows(back) == rows(relayout_readings_by_batch(spark, small_dir))
    skipped_files = {r.source_file for r in skipped.collect()}
    all_files = {r.source_file for r in raw.select("source_file").distinct().collect()}
    assert skipped_files and skipped_files == {f for f in all_files if not landed_name(os.path.basename(f))}


def landed_name(name: str) -> bool:
    m = re.fullmatch(r"fake_weather_(\d{8}_\d{6})\.csv", name)
    if not m:
        return False
    try:
        dt.datetime.strptime(m.group(1), "%Y%m%d_%H%M%S")
        return True
    except ValueError:
        return False


def test_generated_readings_land_one_folder_per_batch(spark, small_dir, workdir):
    lookup = read_table(spark, small_dir, "city_devices")
    J.land_generated_readings(generate_readings(spark, lookup, 95, 3, dt.datetime(2026, 4, 1)), f"{workdir}/gen")
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{workdir}/gen/batch_ts=*"))
    assert folders == [f"batch_ts=20260401_{h:02d}{m:02d}00" for h, m in
                       [divmod(i, 60) for i in range(10)]]
    assert spark.read.option("header", True).csv(f"{workdir}/gen").count() == 95


def test_register_generated_sensors_only_adds_missing(spark, small_dir):
    lookup = read_table(spark, small_dir, "city_devices")
    registry = read_table(spark, small_dir, "sensors")
    gen = generate_sensors(lookup, 5, dt.datetime(2026, 3, 1))
    new = J.register_missing(registry, gen)
    known = {r.device_id for r in registry.collect()}
    new_rows = new.collect()
    assert all(r.device_id not in known for r in new_rows)
    assert len(new_rows) == len({r.device_id for r in gen.collect()} - known)
    top = registry.agg(F.max("id")).first()[0]
    assert sorted(r.id for r in new_rows) == list(range(top + 1, top + 1 + len(new_rows)))
    assert J.register_missing(registry.unionByName(new), gen).count() == 0


def test_registry_append_and_merge_are_repeatable(spark, small_dir, workdir):
    registry = read_table(spark, small_dir, "sensors")
    offers = read_table(spark, small_dir, "registry_offers")
    registry.write.parquet(f"{workdir}/registry")
    n = J.append_new_registry_rows(spark, f"{workdir}/registry", offers)
    assert n > 0 and J.append_new_registry_rows(spark, f"{workdir}/registry", offers) == 0
    assert rows(spark.read.parquet(f"{workdir}/registry")) == rows(registry_after_insert(registry, offers))
    registry.write.parquet(f"{workdir}/registry2")
    J.merge_registry(spark, f"{workdir}/registry2", offers)
    once = rows(spark.read.parquet(f"{workdir}/registry2"))
    assert once == rows(upsert_latest(registry, offers))
    J.merge_registry(spark, f"{workdir}/registry2", offers)
    assert rows(spark.read.parquet(f"{workdir}/registry2")) == once


def test_daily_merge_runs_equal_one_computation_and_skip_reruns(spark, small_dir, workdir):
    raw = read_table(spark, small_dir, "readings")
    log = RunLog(spark, f"{workdir}/runs")
    table = f"{workdir}/daily"
    a, m, b = dt.datetime(2000, 1, 1), dt.datetime(2026, 3, 15), dt.datetime(2100, 1, 1)
    assert J.merge_daily_run(spark, raw, table, log, a, m)
    assert J.merge_daily_run(spark, raw, table, log, m, b)
    assert not J.merge_daily_run(spark, raw, table, log, m, b)
    got = spark.read.parquet(table).select("city_key", "day", "n", "sum_temp", "min_temp", "max_temp", "avg_temp")
    expected = R.merge_daily_partials(R.daily_city_partials(raw), raw.sparkSession.createDataFrame(
        [], "city_key string, day date, n bigint, sum_temp double, min_temp float, max_temp float"))
    g = {(r.city_key, r.day): (r.n, r.min_temp, r.max_temp, r.sum_temp) for r in got.collect()}
    e = {(r.city_key, r.day): (r.n, r.min_temp, r.max_temp, r.sum_temp) for r in expected.collect()}
    assert g.keys() == e.keys()
    for k in e:
        assert g[k][:3] == e[k][:3] and g[k][3] == pytest.approx(e[k][3], rel=1e-12)


@pytest.mark.parametrize("step", ["windows", "log"])
def test_daily_merge_that_died_can_be_repeated(spark, small_dir, workdir, monkeypatch, step):
    raw, log, table = read_table(spark, small_dir, "readings"), RunLog(spark, f"{workdir}/runs"), f"{workdir}/daily"
    a, m, b = dt.datetime(2000, 1, 1), dt.datetime(2026, 3, 15, 12), dt.datetime(2100, 1, 1)
    J.merge_daily_run(spark, raw, table, log, a, m)

    def die(*args):
        if step == "windows" or "committed" in args:
            raise KeyboardInterrupt
    with monkeypatch.context() as patch:
        patch.setattr(*((R, "combine_daily_partials") if step == "windows" else (log, "record")), die)
        with pytest.raises(KeyboardInterrupt):
            J.merge_daily_run(spark, raw, table, log, m, b)
    assert J.merge_daily_run(spark, raw, table, log, m, b)
    counts = {(r.city_key, r.day): r.n for r in spark.read.parquet(table).collect()}
    assert counts == {(r.city_key, r.day): r.n for r in R.daily_city_partials(raw).collect()}


def test_observations_by_day_rewrite_replaces_only_that_day(spark, small_dir, workdir):
    messages = read_table(spark, small_dir, "messages")
    path = f"{workdir}/obs"
    J.write_observations_by_day(messages, path)
    before = spark.read.parquet(path)
    total = before.count()
    day = before.where("ingest_date IS NOT NULL").select("ingest_date").first()[0]
    n_day = before.where(F.col("ingest_date") == day).count()
    parsed = parse_messages(messages, keep=["value"]).where(
        F.to_date(F.to_timestamp("ingest_time")) == F.lit(day)).limit(1).select("value")
    one = messages.join(parsed, "value", "left_semi").limit(1)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        J.write_observations_by_day(one, path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    after = spark.read.parquet(path)
    assert after.where(F.col("ingest_date") == day).count() == 1
    assert after.count() == total - n_day + 1


def test_route_responses(spark, small_dir, workdir):
    responses = read_table(spark, small_dir, "api_responses")
    published = f"{workdir}/published"
    J.route_responses(responses, lambda df: df.write.parquet(published), f"{workdir}/unpublished",
                      f"{workdir}/rejected")
    pub = spark.read.parquet(published)
    assert pub.count() == stamp_responses(responses).count()
    assert all(json.loads(bytes(r.value))["ingest_time"] == r.ingest_time for r in pub.collect())
    unpub = spark.read.parquet(f"{workdir}/unpublished").count()
    assert pub.count() + unpub == responses.count()
    assert spark.read.parquet(f"{workdir}/rejected").where("outcome = 'ok'").count() == 0


def test_lookup_device_strict_and_city_report(spark, small_dir):
    lookup = read_table(spark, small_dir, "city_devices")
    city = lookup.first().city
    rows_in = spark.createDataFrame([(city,), (None,)], "city string")
    got = {r.city: r.device_id for r in J.lookup_device(rows_in, lookup).collect()}
    assert got[city] is not None and got[None] is None
    # A made-up city name the lookup does not know.
    unknown = spark.createDataFrame([("Nowhereville",)], "city string")
    with pytest.raises(Exception, match="Nowhereville"):
        J.lookup_device(unknown, lookup).collect()
    assert J.lookup_device(unknown, lookup, strict=False).first().device_id is None
    raw = read_table(spark, small_dir, "readings")
    with pytest.raises(ValueError, match="unknown cities"):
        J.check_city_lookup(raw, lookup, strict=True)
    assert J.check_city_lookup(raw, lookup, strict=False).count() > 0
