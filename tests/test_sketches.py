"""Approximate answers stay inside their stated error bounds; the sample obeys its laws."""

from __future__ import annotations

import math
import os
from collections import Counter

from pyspark.sql import functions as F

from sensorflow.operators.readings import valid_readings
from sensorflow.operators.sketches import heavy_hitters
from sensorflow.plans import readings_queries as R
from sensorflow.sources.files import read_table


def test_heavy_hitters_bounds(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.01"), "readings")
    n = raw.count()
    true = {r.device_id: r.c for r in raw.groupBy("device_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.device_id: r.est_count for r in heavy_hitters(raw.repartition(6)).collect()}
    assert None not in got
    for dev, c in true.items():
        if dev is not None and c >= 0.01 * n:
            assert dev in got
    for dev, est in got.items():
        assert true[dev] >= 0.005 * n
        assert abs(est - true[dev]) <= 0.001 * n


def test_heavy_hitters_small_summary_still_bounded(spark):
    # Made-up device ids: one hot device and a long tail of rare ones.
    rows = [("hot",)] * 3000 + [(f"d{i % 4000}",) for i in range(8000)] + [(None,)] * 500
    df = spark.createDataFrame(rows, "device_id string").repartition(5)
    n = len(rows)
    got = {r.device_id: r.est_count for r in heavy_hitters(df, k=50).collect()}
    assert "hot" in got and abs(got["hot"] - 3000) <= n / 51


def test_approx_quantiles_within_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r.city_key: r for r in R.approx_city_temperature_quantiles(spark, data_dir).collect()}
    values = {}
    for r in valid_readings(read_table(spark, data_dir, "readings"), need_city=True).select("city_key", "v").collect():
        values.setdefault(r.city_key, []).append(r.v)
    for city, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[city].n == n
        for p in (50, 90, 99):
            target = math.ceil(p / 100 * n)
            tol = math.ceil(0.01 * n)
            v = getattr(got[city], f"p{p}")
            positions = [i + 1 for i, x in enumerate(vs) if x == v]
            assert positions and min(abs(pos - target) for pos in positions) <= tol


def test_approx_distinct_within_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {(r.city_key, r.day): r.n_devices for r in R.approx_distinct_devices_per_city_day(spark, data_dir).collect()}
    raw = read_table(spark, data_dir, "readings")
    exact = (valid_readings(raw, need_device=True, need_city=True, need_value=False)
             .groupBy("city_key", F.to_date("t").alias("day")).agg(F.countDistinct("device_id").alias("n")))
    exact = {(r.city_key, r.day): r.n for r in exact.collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (3 if n < 30 else 0.1 * n)


def test_stratified_sample_laws(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    a = R.stratified_reading_sample(spark, data_dir)
    rows_a = sorted(map(tuple, a.collect()), key=repr)
    rows_b = sorted(map(tuple, R.stratified_reading_sample(spark, data_dir).collect()), key=repr)
    assert rows_a == rows_b
    valid = valid_readings(read_table(spark, data_dir, "readings"), need_city=True)
    pool = Counter(tuple(r) for r in valid.select(*R.R.RAW_COLUMNS, "city_key").collect())
    picked = Counter(rows_a)
    assert all(pool[r] >= c for r, c in picked.items())
    per_city = Counter(r[-1] for r in pool.elements())
    got_city = Counter(r[-1] for r in picked.elements())
    for city, n in per_city.items():
        assert abs(got_city.get(city, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
