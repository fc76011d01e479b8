"""Property tests on generated inputs: ordered context, interval splits, registry idempotence."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorflow.operators import registry as G
from sensorflow.operators import sequences
from sensorflow.operators.readings import readings_since

T0 = dt.datetime(2026, 3, 1)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

events = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
              st.integers(min_value=0, max_value=6 * 24 * 60),
              st.integers(min_value=1, max_value=4),
              st.sampled_from(["x", "y", None])),
    min_size=1, max_size=60)


@SETTINGS
@given(events)
def test_context_matches_brute_force(spark, rows):
    seen, data = set(), []
    for k, m, w, v in rows:
        if (k, m) not in seen:
            seen.add((k, m))
            data.append((k, T0 + dt.timedelta(minutes=m), w, v))
    df = spark.createDataFrame(data, "k string, t timestamp, w long, v string").repartition(3)
    got = {(r.k, r.t): (r.prev_v, r.pos, r.total)
           for r in sequences.with_context(df, ["k"], ["t"], F.to_date("t"), ["v"], weight="w").collect()}
    expected = {}
    for key in {d[0] for d in data}:
        seq = sorted((d for d in data if d[0] == key), key=lambda d: d[1])
        total, running = sum(d[2] for d in seq), 0
        for i, d in enumerate(seq):
            running += d[2]
            expected[(key, d[1])] = (seq[i - 1][3] if i else None, running, total)
    assert got == expected


times = st.lists(st.integers(min_value=0, max_value=3 * 24 * 60), min_size=1, max_size=40)


@SETTINGS
@given(times, st.integers(min_value=0, max_value=3 * 24 * 60))
def test_split_intervals_unite_to_the_whole(spark, minutes, cut):
    raw = spark.createDataFrame(
        [("n", "c", "20.5", "d", (T0 + dt.timedelta(minutes=m)).strftime("%Y-%m-%dT%H:%M:%S"), "f")
         for m in minutes] + [("n", "c", "1", "d", "bad", "f")],
        "name string, city string, temperature string, device_id string, created_at string, source_file string")
    a, b, m = T0, T0 + dt.timedelta(days=3), T0 + dt.timedelta(minutes=cut)
    whole = sorted(map(tuple, readings_since(raw, a, b).collect()))
    parts = sorted(map(tuple, readings_since(raw, a, m).union(readings_since(raw, m, b)).collect()))
    inside = sum(1 for x in minutes if a <= T0 + dt.timedelta(minutes=x) < b)
    assert whole == parts and len(whole) == inside


offers = st.lists(st.tuples(st.sampled_from(["A", "B", "C", None]), st.integers(0, 50),
                            st.sampled_from(["active", "inactive", None])), min_size=1, max_size=30)


@SETTINGS
@given(offers)
def test_insert_if_absent_is_idempotent_and_keeps_devices_unique(spark, rows):
    sensors = spark.createDataFrame([(1, "A", "L", "active", T0)],
                                    "id bigint, device_id string, location string, status string, created_at timestamp")
    offer_df = spark.createDataFrame(
        [(i + 1, d, "L", s, T0 + dt.timedelta(minutes=m)) for i, (d, m, s) in enumerate(rows)],
        "offer_id bigint, device_id string, location string, status string, offered_at timestamp")
    once = G.registry_after_insert(sensors, offer_df)
    once_rows = sorted(map(tuple, once.collect()))
    twice = sorted(map(tuple, G.registry_after_insert(spark.createDataFrame(once_rows, sensors.schema),
                                                      offer_df).collect()))
    assert once_rows == twice
    devices = [r[1] for r in once_rows]
    assert len(devices) == len(set(devices))
    assert sorted(r[0] for r in once_rows) == list(range(1, len(once_rows) + 1))
