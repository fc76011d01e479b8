"""Streaming jobs: restarts neither lose nor repeat, windows close on the watermark, routing."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from sensorflow.operators.enrich import ENRICHED_DDL
from sensorflow.sinks.catalog import ensure_table
from sensorflow.sources.kafka import MESSAGE_SCHEMA, message_file_stream
from sensorflow.streaming import observations as SO
from sensorflow.streaming import readings as SR
from sensorflow.streaming.sinks import latest_per_key, run_until_done, start_file_sink

T0 = dt.datetime(2026, 3, 1, 10)
NULL = object()


def message(offset, name="Site", minutes=0, temp=290.0, raw=None):
    # Made-up observation messages for the test; raw=NULL gives a message without a value.
    if raw is NULL:
        return (None, None, "wx.observations", 0, offset, T0 + dt.timedelta(minutes=minutes, seconds=1), 0)
    body = raw if raw is not None else json.dumps({
        "main": {"temp": temp, "humidity": 50}, "name": name,
        "ingest_time": (T0 + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%S")}).encode()
    return (None, bytearray(body), "wx.observations", 0, offset,
            T0 + dt.timedelta(minutes=minutes, seconds=1), 0)


def land(spark, folder, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_observation_stream_restart_neither_loses_nor_repeats(spark, workdir):
    landing, out, ckpt = f"{workdir}/landing", f"{workdir}/out", f"{workdir}/ckpt"

    def run():
        run_until_done(SO.start_observation_ingest(message_file_stream(spark, landing), out, ckpt,
                                                   available_now=True))
        return spark.read.parquet(out).count()

    land(spark, landing, [message(0), message(1)])
    assert run() == 2
    assert run() == 2
    land(spark, landing, [message(2), message(3, raw=b"{broken")])
    assert run() == 4
    assert spark.read.parquet(out).where("name IS NULL").count() == 1


def test_hourly_site_stats_close_windows_on_the_watermark(spark, workdir):
    landing, out, ckpt = f"{workdir}/landing", f"{workdir}/out", f"{workdir}/ckpt"

    def run():
        run_until_done(SO.start_hourly_site_stats(message_file_stream(spark, landing), out, ckpt,
                                                  output_mode="append", available_now=True))
        return sorted((r.window_start, r.n_messages) for r in spark.read.parquet(out).collect()) \
            if os.path.exists(f"{out}/_spark_metadata") else []

    land(spark, landing, [message(0, minutes=5), message(1, minutes=20)])
    assert run() == []
    land(spark, landing, [message(2, minutes=150)])
    assert run() == []
    land(spark, landing, [message(3, minutes=210)])
    assert run() == [(T0, 2)]


def test_latest_per_site_and_dedup(spark, workdir):
    landing = f"{workdir}/landing"
    land(spark, landing, [message(0, "A", 5, 280.0), message(1, "A", 50, 281.0), message(2, "B", 10),
                          message(3, "A", 50, 282.0), message(4, raw=b""), message(5, raw=NULL), message(6, raw=b"")])
    out, ckpt = f"{workdir}/latest", f"{workdir}/ckpt-latest"
    run_until_done(SO.start_latest_per_site(message_file_stream(spark, landing), out, ckpt, available_now=True))
    got = {r.name: (r.temp, r.offset) for r in latest_per_key(spark, out, ["name"]).collect()}
    # Equal event times: the later log time wins (offset 3 was logged after offset 1).
    assert got == {"A": (282.0, 3), "B": (290.0, 2)}
    out2, ckpt2 = f"{workdir}/dedup", f"{workdir}/ckpt-dedup"
    run_until_done(start_file_sink(SO.dedup_messages(message_file_stream(spark, landing)), out2, ckpt2,
                                   available_now=True))
    assert spark.read.parquet(out2).count() == 6


def test_quarantine_split_routes_every_message_once(spark, workdir):
    landing = f"{workdir}/landing"
    land(spark, landing, [message(0), message(1, raw=b"[1,2]"), message(2, raw=b'{"cod":401,"message":"bad key"}'),
                          message(3, raw=NULL), message(4)])
    q_bad, q_good = SO.start_quarantine_split(message_file_stream(spark, landing), f"{workdir}/bad",
                                              f"{workdir}/good", f"{workdir}/ckpt", available_now=True)
    run_until_done(q_bad)
    run_until_done(q_good)
    bad = {r.offset: r.reason for r in spark.read.parquet(f"{workdir}/bad").collect()}
    assert bad == {1: "not_object", 2: "error_body", 3: "null_value"}
    assert spark.read.parquet(f"{workdir}/good").count() == 2


def test_enrich_reading_files_picks_up_late_files_once(spark, workdir):
    # Made-up landed reading files (names and devices invented for the test).
    landing = f"{workdir}/landing"
    os.makedirs(f"{landing}/gw-1")
    header = "name,city,temperature,device_id,created_at\n"

    def write(name, rows):
        with open(f"{landing}/gw-1/{name}", "w") as f:
            f.write(header + "".join(",".join(r) + "\n" for r in rows))

    sensors = spark.createDataFrame([(1, "dev-a", "Norvale", "active", T0)],
                                    "id bigint, device_id string, location string, status string, created_at timestamp")
    write("fake_weather_20260301_100001.csv", [("Ann", "Norvale", "21.5", "dev-a", "2026-03-01T10:00:00"),
                                               ("Bo", "Norvale", "n/a", "dev-a", "2026-03-01T10:00:00"),
                                               ("Cy", "Norvale", "22.0", "dev-z", "2026-03-01T10:00:00")])
    write("fake_weather_20260301_100001.csv.tmp", [("Dee", "Norvale", "23.0", "dev-a", "2026-03-01T10:00:00")])
    out, ckpt = f"{workdir}/out", f"{workdir}/ckpt"

    def run():
        run_until_done(SR.start_enrich_reading_files(SR.landed_csv_stream(spark, landing), sensors, out, ckpt,
                                                     available_now=True))
        return sorted(r.name for r in spark.read.parquet(out).collect())

    assert run() == ["Ann", "Bo"]
    # A file landing late, stamped long before the rows already processed, is still picked up once.
    write("fake_weather_20260301_080001.csv", [("Eve", "Norvale", "20.0", "dev-a", "2026-03-01T08:00:00")])
    assert run() == ["Ann", "Bo", "Eve"]
    assert run() == ["Ann", "Bo", "Eve"]


def test_preview_is_off_unless_asked(spark, workdir):
    landing = f"{workdir}/landing"
    land(spark, landing, [message(0, "S" * 60), message(1)])
    assert SO.start_preview(message_file_stream(spark, landing)) is None
    q = SO.start_preview(message_file_stream(spark, landing), enabled=True, available_now=True)
    run_until_done(q)
    assert "Console" in q.lastProgress["sink"]["description"]
    assert sum(p["numInputRows"] for p in q.recentProgress) == 2


def test_city_hourly_windows_close_after_the_lateness_allowance(spark, workdir):
    # Made-up landed reading files for the test.
    landing = f"{workdir}/landing"
    os.makedirs(f"{landing}/gw-1")
    header = "name,city,temperature,device_id,created_at\n"

    def write(stamp, rows):
        with open(f"{landing}/gw-1/fake_weather_{stamp}.csv", "w") as f:
            f.write(header + "".join(",".join(r) + "\n" for r in rows))

    out, ckpt = f"{workdir}/out", f"{workdir}/ckpt"

    def run():
        run_until_done(SR.start_city_hourly_readings(SR.landed_csv_stream(spark, landing), out, ckpt,
                                                     output_mode="append", available_now=True))
        if not os.path.exists(f"{out}/_spark_metadata"):
            return []
        return sorted((r.city_key, r.window_start, r.n_rows, r.avg_temp) for r in spark.read.parquet(out).collect())

    write("20260301_100001", [("a", "Norvale ", "20.0", "d", "2026-03-01T10:00:00"),
                              ("b", "NORVALE", "n/a", "d", "2026-03-01T10:30:00")])
    assert run() == []
    # Event time 13:30 is only 2.5 hours past the 10:00 window's end: still inside the allowance.
    write("20260301_133001", [("c", "Norvale", "22.0", "d", "2026-03-01T13:30:00")])
    assert run() == []
    write("20260301_140101", [("d", "Norvale", "23.0", "d", "2026-03-01T14:01:00")])
    assert run() == [("norvale", T0, 2, 20.0)]


def test_enrich_reading_files_appends_to_the_catalog_table(spark, workdir):
    # A made-up landed reading file for the test.
    landing = f"{workdir}/landing"
    os.makedirs(f"{landing}/gw-1")
    with open(f"{landing}/gw-1/fake_weather_20260301_100001.csv", "w") as f:
        f.write("name,city,temperature,device_id,created_at\nAnn,Norvale,21.5,dev-a,2026-03-01T10:00:00\n")
    sensors = spark.createDataFrame([(1, "dev-a", "Norvale", "active", T0)],
                                    "id bigint, device_id string, location string, status string, created_at timestamp")
    table = f"sensorflow_test.stream_{uuid.uuid4().hex[:8]}"
    ensure_table(spark, table, ENRICHED_DDL, f"{workdir}/table")
    for _ in range(2):
        run_until_done(SR.start_enrich_reading_files(SR.landed_csv_stream(spark, landing), sensors, None,
                                                     f"{workdir}/ckpt", available_now=True, table=table))
    rows = spark.table(table).collect()
    assert [(r.name, r.status, str(r.created_date)) for r in rows] == [("Ann", "active", "2026-03-01")]


def test_stream_queries_read_a_folder_of_part_files(spark, small_dir, workdir):
    from sensorflow.streaming import queries
    for table in ("messages", "readings", "sensors"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{workdir}/{table}.parquet")
    for query in (queries.stream_dedup_messages, queries.stream_enrich_reading_files):
        assert query(spark, workdir).count() == query(spark, small_dir).count() > 0


def test_devices_registered_between_batches_are_joined(spark, workdir):
    # Made-up landed reading files and registry rows for the test.
    landing, registry = f"{workdir}/landing", f"{workdir}/sensors"
    os.makedirs(landing)

    def register(number, device):
        spark.createDataFrame([(number, device, "Norvale", "active", T0)], "id bigint, device_id string, location string, "
                              "status string, created_at timestamp").write.mode("append").parquet(registry)

    def write(stamp):
        with open(f"{landing}/fake_weather_20260301_{stamp}.csv", "w") as f:
            f.write("name,city,temperature,device_id,created_at\n"
                    f"{stamp},Norvale,21.5,dev-a,2026-03-01T10:00:00\n{stamp},Norvale,21.5,dev-b,2026-03-01T10:00:00\n")

    register(1, "dev-a")
    write("100001")
    query = SR.start_enrich_with_current_registry(
        SR.landed_csv_stream(spark, landing), lambda session: session.read.parquet(registry), f"{workdir}/out",
        f"{workdir}/ckpt", trigger="1 second")
    try:
        query.processAllAvailable()
        register(2, "dev-b")
        write("100101")
        query.processAllAvailable()
    finally:
        query.stop()
    rows = spark.read.parquet(f"{workdir}/out").select("name", "device_id").collect()
    assert sorted(map(tuple, rows)) == [("100001", "dev-a"), ("100101", "dev-a"), ("100101", "dev-b")]
