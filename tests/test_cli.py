"""The command line: argument checks, and an enrichment run on landed CSV files."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from sensorflow.cli import main
from sensorflow.sinks.files import csv_landing
from sensorflow.sources.files import READINGS_RAW_SCHEMA, landed_since

RUN = ["enrich", "--run-log", "log", "--staging", "s", "--table", "t", "--until", "2026-03-02"]


@pytest.mark.parametrize("args", [
    RUN, [*RUN, "--landing", "l"], [*RUN, "--data", "d", "--jdbc-table", "x"], ["publish", "--topic", "t"], ["ingest"]])
def test_incomplete_arguments_stop_before_spark_starts(args):
    with pytest.raises(SystemExit):
        main(args)


def test_enrich_from_landed_files(spark, workdir):
    # A made-up landed reading file and registry; the name holds quotes and a comma.
    os.makedirs(f"{workdir}/landing/gw-1")
    with open(f"{workdir}/landing/gw-1/fake_weather_20260301_100001.csv", "w") as f:
        f.write('name,city,temperature,device_id,created_at\n"Ann ""A"", B",Norvale,21.5,dev-a,2026-03-01T10:00:00\n')
    spark.createDataFrame([(1, "dev-a", "Norvale", "active", dt.datetime(2026, 2, 1))], "id bigint, device_id string, "
                          "location string, status string, created_at timestamp").write.parquet(f"{workdir}/sensors.parquet")
    table = f"sensorflow_test.cli_{uuid.uuid4().hex[:8]}"
    args = ["enrich", "--data", workdir, "--landing", f"{workdir}/landing", "--run-log", f"{workdir}/log",
            "--staging", f"{workdir}/staging", "--table", table, "--table-location", f"{workdir}/table",
            "--until", "2026-03-02T00:00:00"]
    for _ in range(2):
        assert main(args) == 0
        assert [(r.name, r.status) for r in spark.table(table).collect()] == [('Ann "A", B', "active")]
    # Batches landed in folders are delivered too, beside files named by their stamp or alone.
    batch = [("Bo", "Norvale", "22", "dev-a", "2026-03-02T10:00:00", "20260302_100001")]
    csv_landing(spark.createDataFrame(batch, READINGS_RAW_SCHEMA + ", batch_ts string"), f"{workdir}/landing")
    assert main([*args[:-1], "2026-03-03T00:00:00"]) == 0
    assert sorted(r.name for r in spark.table(table).collect()) == ['Ann "A", B', "Bo"]
    csv_landing(spark.createDataFrame(batch, READINGS_RAW_SCHEMA + ", batch_ts string"), f"{workdir}/batches")
    assert [r.name for r in landed_since(spark, f"{workdir}/batches", "2026-03-02").collect()] == ["Bo"]
