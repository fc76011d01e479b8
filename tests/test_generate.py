"""Seeded generation is repeatable whatever the partitioning, and honours its value domains."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from sensorflow.operators.generate import generate_readings, generate_sensors
from sensorflow.sources.files import read_table

START = dt.datetime(2026, 4, 1)


def test_generate_readings_repeatable_and_balanced(spark, small_dir):
    lookup = read_table(spark, small_dir, "city_devices")
    a = generate_readings(spark, lookup, 40000, 7, START)
    rows = sorted(map(tuple, a.collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(map(tuple, generate_readings(spark, lookup.repartition(5), 40000, 7, START).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert rows == b
    other = sorted(map(tuple, generate_readings(spark, lookup, 40000, 8, START).collect()))
    assert other != rows
    devices = {r.city: r.device_id for r in lookup.collect()}
    counts = Counter(r[2] for r in rows)
    assert set(counts) == set(devices)
    for city, c in counts.items():
        assert abs(c - 40000 / 40) <= 0.05 * 40000 / 40 * 3
    for idx, name, city, temp, device, created in rows[:2000]:
        assert name and device == devices[city]
        assert 20.0 <= float(temp) <= 40.0 and re.fullmatch(r"\d{2}\.\d{2}", temp)
        assert created == (START + dt.timedelta(minutes=idx // 10)).strftime("%Y-%m-%dT%H:%M:%S")


def test_generate_sensors(spark, small_dir):
    lookup = read_table(spark, small_dir, "city_devices")
    rows = sorted(map(tuple, generate_sensors(lookup, 7, dt.datetime(2026, 3, 1)).collect()))
    cities = sorted(r.city for r in lookup.collect())
    assert [r[0] for r in rows] == list(range(1, len(cities) + 1))
    assert [r[2] for r in rows] == cities
    assert {r[3] for r in rows} <= {"active", "inactive"}
    assert rows == sorted(map(tuple, generate_sensors(lookup.repartition(3), 7, dt.datetime(2026, 3, 1)).collect()))
