"""The scheduled flow: late files, late registrations and cycles that died. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os
import uuid

import pytest

from sensorflow.cli import main
from sensorflow.plans import schedule
from sensorflow.plans.jobs import Delivery, RunLog
from sensorflow.plans.schedule import CYCLE_COLUMN, run_cycle
from sensorflow.sinks.files import csv_landing

LANDED = "name string, city string, temperature string, device_id string, created_at string, batch_ts string"
OFFERS = "offer_id long, device_id string, location string, status string, offered_at timestamp"
DAY = [dt.datetime(2026, 3, day) for day in range(1, 6)]


@pytest.fixture
def flow(spark, workdir):
    def land(*rows):
        csv_landing(spark.createDataFrame([(name, None, "21.5", device, created, batch) for name, device, created, batch in rows], LANDED),
                    f"{workdir}/landing")
    land(("a", "dev-1", "2026-03-01T10:00:00", "20260301_100001"), ("b", "dev-2", "2026-03-01T10:00:00", "20260301_100001"),
         ("c", None, "2026-03-01T10:00:00", "20260301_100001"), ("d", "dev-1", "no time", "20260301_100001"),
         ("e", "dev-1", "2026-03-01T11:00:00", "20260302_110001"), ("a", "dev-1", "2026-03-01T10:00:00", "20260301_100001"))
    spark.createDataFrame([(2, "dev-1", "X", "inactive", DAY[0]), (1, "dev-1", "X", None, DAY[0]), (3, "dev-1", "X", "active", DAY[1]),
                           (4, "dev-2", "X", "active", DAY[1]), (5, None, "X", "active", DAY[0])], OFFERS).write.parquet(f"{workdir}/offers")
    table = f"flow_{uuid.uuid4().hex[:8]}"
    delivery = Delivery(f"{workdir}/staging", catalog_table=table, catalog_location=f"{workdir}/table", export_path=f"{workdir}/export")

    def run(until):
        return run_cycle(spark, f"{workdir}/landing", spark.read.parquet(f"{workdir}/offers"), f"{workdir}/registry", f"{workdir}/state",
                         RunLog(spark, f"{workdir}/log"), delivery, until)

    def held():
        return sorted((r.name, r.device_id, r.status, r[CYCLE_COLUMN].day) for r in spark.table(table).collect())
    return run, held, land, table


def test_late_files_and_registrations_are_delivered_once(spark, flow, workdir):
    run, held, land, table = flow
    assert run(DAY[1]) == 2 and held() == [("a", "dev-1", None, 2)] * 2
    land(("late", "dev-1", "2026-03-01T10:00:00", "20260301_100001"))  # into a folder that was already read
    assert run(DAY[1]) == 0
    assert run(DAY[2]) == 3
    expected = [("a", "dev-1", None, 2)] * 2 + [("b", "dev-2", "active", 3), ("e", "dev-1", None, 3), ("late", "dev-1", None, 3)]
    assert held() == expected
    args = ["cycle", *(x for name in ("landing", "offers", "registry", "state", "export") for x in (f"--{name}", f"{workdir}/{name}"))]
    assert main([*args, "--run-log", f"{workdir}/log", "--table", table, "--until", "2026-03-04"]) == 0
    assert held() == expected and spark.read.option("header", True).csv(f"{workdir}/export").count() == 5


@pytest.mark.parametrize("step", ["csv_export", "append_new_registry_rows"])
def test_a_cycle_that_died_is_repeated_as_a_whole(flow, monkeypatch, step):
    run, held, *_ = flow
    run(DAY[1])
    real = getattr(schedule, step)

    def die(*args):
        real(*args)
        raise KeyboardInterrupt
    with monkeypatch.context() as patch:
        patch.setattr(schedule, step, die)
        with pytest.raises(KeyboardInterrupt):
            run(DAY[2])
    assert run(DAY[2]) == 2
    assert held() == [("a", "dev-1", None, 2)] * 2 + [("b", "dev-2", "active", 3), ("e", "dev-1", None, 3)]


def test_export_holds_the_whole_table_but_writes_only_the_new_cycle(spark, flow, workdir):
    run, held, land, table = flow
    files = lambda: {path: os.path.getmtime(path) for path in glob.glob(f"{workdir}/export/*/*.csv.gz")}
    run(DAY[1])
    first = files()
    run(DAY[2])
    assert first and first.items() < files().items()
    columns = ["name", "device_id", "status", CYCLE_COLUMN]
    exported = spark.read.option("header", True).csv(f"{workdir}/export").select(*columns)
    assert sorted(map(str, exported.collect())) == sorted(map(str, spark.table(table).select(*columns).collect()))


def test_compressed_landings_are_read(spark, flow, workdir):
    run, held, *_ = flow
    late = [("packed", None, "21.5", "dev-1", "2026-03-01T10:00:00", "20260301_100001")]
    csv_landing(spark.createDataFrame(late, LANDED), f"{workdir}/landing", compressed=True)
    assert run(DAY[1]) == 3 and ("packed", "dev-1", None, 2) in held()
