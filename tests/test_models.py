"""Learned views: the anomaly model against a direct computation, k-means on separable profiles."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from sensorflow.operators import models

RAW_DDL = "name string, city string, temperature string, device_id string, created_at string, source_file string"
T0 = dt.datetime(2026, 3, 1)


def readings(rows):
    return [("n", "c", f"{v:.2f}", dev, (T0 + dt.timedelta(minutes=m)).strftime("%Y-%m-%dT%H:%M:%S"),
             "landing/gw-1/fake_weather_20260301_000001.csv") for dev, m, v in rows]


def test_anomaly_model_matches_median_and_mad_and_flags_spikes(spark):
    rnd = random.Random(11)
    # Made-up readings: two devices with steady temperatures, then a few spikes after the split.
    train = [(d, m, base + rnd.uniform(-1, 1)) for d, base in (("a", 25.0), ("b", 31.0)) for m in range(0, 600, 10)]
    score = [("a", 700, 25.3), ("a", 710, 45.0), ("b", 700, 30.8), ("b", 720, 10.0)]
    raw = spark.createDataFrame(readings(train + score), RAW_DDL)
    split = T0 + dt.timedelta(minutes=650)
    model = {r.device_id: r for r in models.fit_anomaly_model(raw, split).collect()}
    for dev in ("a", "b"):
        vals = [float(f"{v:.2f}") for d, m, v in train if d == dev]
        med = statistics.median_low(vals)
        mad = statistics.median_low([abs(v - med) for v in vals])
        assert abs(model[dev].median - med) < 1e-3 and abs(model[dev].mad - mad) < 0.02
    scored_rows = models.score_readings(raw, models.fit_anomaly_model(raw, split), split).collect()
    scored = {(r.device_id, round(r.temperature, 2)): r.is_anomaly for r in scored_rows}
    assert scored == {("a", 25.3): False, ("a", 45.0): True, ("b", 30.8): False, ("b", 10.0): True}


def test_kmeans_separates_distinct_daily_profiles(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(12):
        warm_day = i % 2 == 0
        for m in range(0, 3 * 24 * 60, 30):
            hour = (m // 60) % 24
            shape = (8 if 10 <= hour <= 16 else 0) if warm_day else (8 if hour < 6 else 0)
            rows.append((f"dev{i:02d}", m, 20 + shape + rnd.uniform(-0.5, 0.5)))
    out = models.kmeans_profiles(spark.createDataFrame(readings(rows), RAW_DDL), k=2, seed=3).collect()
    clusters = {r.device_id: r.cluster for r in out}
    assert len(clusters) == 12 and all(r.distance >= 0 for r in out)
    even = {clusters[f"dev{i:02d}"] for i in range(0, 12, 2)}
    odd = {clusters[f"dev{i:02d}"] for i in range(1, 12, 2)}
    assert len(even) == 1 and len(odd) == 1 and even != odd


def test_devices_with_few_readings_get_a_cluster_and_their_citys_model(spark):
    rows = [("busy", m, 25 + m % 3) for m in range(0, 600, 10)] + [("rare", 5, 26.0), ("rare", 700, 60.0), ("busy", 700, 25.0)]
    raw = spark.createDataFrame(readings(rows), RAW_DDL)
    assert {r.device_id for r in models.kmeans_profiles(raw, k=2).collect()} == {"busy", "rare"}
    split = T0 + dt.timedelta(minutes=650)
    own, city = models.fit_anomaly_model(raw, split), models.fit_anomaly_model(raw, split, "city_key")
    got = {r.device_id: (r.scored_by, r.is_anomaly) for r in models.score_readings(raw, own, split, city).collect()}
    assert got == {"busy": ("device", False), "rare": ("city", True)}
    alone = {r.device_id: (r.scored_by, r.is_anomaly) for r in models.score_readings(raw, own, split).collect()}
    assert alone == {"busy": ("device", False), "rare": ("none", None)}  # nothing to judge it by


def test_equal_temperatures_are_counted_before_the_model_sorts_them(spark):
    # Made-up readings: one device repeats two temperatures, so that the model needs two rows of it only.
    raw = spark.createDataFrame(readings([("hot", m, 20.0 if m % 3 else 26.0) for m in range(900)]), RAW_DDL)
    model = models.fit_anomaly_model(raw, T0 + dt.timedelta(days=9))
    assert [tuple(row) for row in model.collect()] == [("hot", 900, 20.0, 0.0)]
    plan = model._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "partial_count" in plan
