"""Readings that runs passed over. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from sensorflow.operators.enrich import missed_readings
from sensorflow.operators.readings import RAW_COLUMNS

RAW_DDL = ", ".join(f"{column} string" for column in RAW_COLUMNS)


def test_a_repair_after_a_repair_reads_no_readings_unless_a_sensor_is_new(spark):
    raw = spark.createDataFrame([("n", "c", "1", "d", "2026-03-01T10:00:00", "l/g/fake_weather_20260301_100001.csv")], RAW_DDL)
    runs = spark.sql("""SELECT * FROM VALUES
        (1L, 'readings_enrich', timestamp'2026-03-01', timestamp'2026-03-02', 'committed', timestamp'2026-03-01 09:00:00'),
        (2L, 'readings_repair', timestamp'2020-01-01', timestamp'2026-03-02', 'committed', timestamp'2026-03-03')
        AS t(run_id, job, window_start, window_end, status, started_at)""")
    as_of = spark.sql("SELECT timestamp'2026-03-05'").first()[0]
    for registered, n in (("2026-03-01", 0), ("2026-03-04", 1)):
        sensors = spark.createDataFrame([("d", "active", registered)], "device_id string, status string, at string").select(
            "device_id", "status", F.col("at").cast("timestamp").alias("created_at"))
        missed = missed_readings(raw, sensors, runs, as_of)
        assert missed.count() == n
        assert ("Join" in missed._jdf.queryExecution().optimizedPlan().toString()) == bool(n)
    assert missed_readings(raw, sensors, runs.where("run_id = 1"), as_of).count() == 1
