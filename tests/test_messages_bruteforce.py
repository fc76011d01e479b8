"""Message-log queries against a plain-Python reading of the same rules (the json module).

Runs over the smallest scale and the table copy full of odd rows; every row must match.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
import re

import pytest

from sensorflow.operators.observations import field_inventory, hourly_series
from sensorflow.plans import message_queries as M
from sensorflow.session import use_required_settings
from sensorflow.streaming import queries as S
from tests.helpers import duck

ISO_T = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")


def num(x):
    return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None


def i32(x):
    return x if isinstance(x, int) and not isinstance(x, bool) and -2 ** 31 <= x < 2 ** 31 else None


def text(x):
    return x if isinstance(x, str) else None


def as_object(value):
    if value is None or len(value) == 0:
        return None
    try:
        o = json.loads(bytes(value).decode("utf-8", errors="replace"))
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def parse(value):
    o = as_object(value)
    if o is None:
        return (None,) * 5
    c, m, w = o.get("coord"), o.get("main"), o.get("weather")
    coord = (num(c.get("lon")), num(c.get("lat"))) if isinstance(c, dict) else None
    main = (num(m.get("temp")), i32(m.get("humidity"))) if isinstance(m, dict) else None
    weather = tuple((i32(e.get("id")), text(e.get("main")), text(e.get("description")), text(e.get("icon")))
                    if isinstance(e, dict) else None for e in w) if isinstance(w, list) else None
    return coord, main, weather, text(o.get("name")), text(o.get("ingest_time"))


def event_time(s):
    if s is None or not ISO_T.match(s):
        return None
    try:
        return dt.datetime.fromisoformat(s)
    except ValueError:
        return None


def outcome(value):
    if value is None:
        return "null_value"
    if len(value) == 0:
        return "empty"
    try:
        o = json.loads(bytes(value).decode("utf-8", errors="replace").strip(" \t\r\n"))
    except ValueError:
        return "malformed"
    if not isinstance(o, dict):
        return "not_object"
    return "error_body" if "message" in o and "main" not in o else "observation"


def plain(x):
    if x is None:
        return None
    if hasattr(x, "asDict") or isinstance(x, (list, tuple)):
        return tuple(plain(y) for y in x)
    if isinstance(x, dt.datetime):
        return x.replace(tzinfo=None)
    if isinstance(x, float):
        return round(x, 9)
    return x


def same(got_rows, expected_rows):
    assert collections.Counter(plain(tuple(r)) for r in got_rows) == collections.Counter(
        plain(tuple(r)) for r in expected_rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def log(request, data_root):
    data_dir = os.path.join(data_root, request.param)
    rows = duck(data_dir).execute('SELECT value, topic, "partition", "offset", timestamp FROM messages').fetchall()
    return data_dir, [(v, t, p, o, ts.replace(tzinfo=None)) for v, t, p, o, ts in rows]


def test_parse_observations(spark, log):
    data_dir, msgs = log
    same(M.parse_observations(spark, data_dir).collect(), [(t, p, o) + parse(v) for v, t, p, o, _ in msgs])
    same(S.stream_observations_to_parquet(spark, data_dir).collect(), [parse(v) for v, *_ in msgs])


def test_flatten_conditions(spark, log):
    data_dir, msgs = log
    expected = []
    for v, t, p, o, _ in msgs:
        c = parse(v)
        for i, e in enumerate(c[2] or ()):
            expected.append((t, p, o, i + 1, c[3], c[4]) + (e or (None,) * 4))
    same(M.flatten_observation_conditions(spark, data_dir).collect(), expected)


def test_site_daily_summary_and_hourly_stream(spark, log):
    data_dir, msgs = log
    daily, hourly = collections.defaultdict(list), collections.defaultdict(list)
    for v, *_ in msgs:
        c = parse(v)
        et = event_time(c[4])
        if c[3] is not None and et is not None:
            daily[(c[3], et.date())].append(c[1])
            hourly[(c[3], et.replace(minute=0, second=0, microsecond=0))].append(c[1])

    def stats(mains):
        temps = [m[0] for m in mains if m and m[0] is not None]
        hums = [m[1] for m in mains if m and m[1] is not None]
        return temps, hums
    exp_daily = []
    for (n, d), mains in daily.items():
        temps, hums = stats(mains)
        exp_daily.append((n, d, len(mains), len(temps), sum(temps) / len(temps) if temps else None,
                          min(temps, default=None), max(temps, default=None),
                          sum(hums) / len(hums) if hums else None))
    same(M.observation_site_daily_summary(spark, data_dir).collect(), exp_daily)
    exp_hourly = []
    for (n, w), mains in hourly.items():
        temps, hums = stats(mains)
        exp_hourly.append((n, w, len(mains), sum(temps) / len(temps) if temps else None, max(hums, default=None)))
    same(S.stream_hourly_site_stats(spark, data_dir).collect(), exp_hourly)


def test_condition_counts(spark, log):
    data_dir, msgs = log
    counts = collections.defaultdict(lambda: [0, set()])
    for v, *_ in msgs:
        c = parse(v)
        et = event_time(c[4])
        if et is None or c[2] is None:
            continue
        for e in c[2]:
            k = (et.date(), e[1] if e else None)
            counts[k][0] += 1
            if c[3] is not None:
                counts[k][1].add(c[3])
    same(M.observation_condition_counts(spark, data_dir).collect(),
         [(d, m, a, len(b)) for (d, m), (a, b) in counts.items()])


def test_late_messages(spark, log):
    data_dir, msgs = log
    expected = []
    for v, t, p, o, ts in msgs:
        c = parse(v)
        it = event_time(c[4])
        if it is not None and (ts - it).total_seconds() > 600:
            expected.append((t, p, o, c[3], it, ts, (ts - it).total_seconds()))
    same(M.late_message_report(spark, data_dir).collect(), expected)


def test_outcomes_and_quarantine(spark, log):
    data_dir, msgs = log
    per_day = collections.Counter((ts.date(), outcome(v)) for v, t, p, o, ts in msgs)
    same(M.message_parse_outcomes(spark, data_dir).collect(), [(d, k, n) for (d, k), n in per_day.items()])
    same([(r[0], r[1], r[2], r[3], bytes(r[4]) if r[4] is not None else None)
          for r in S.stream_quarantine_bad_messages(spark, data_dir).collect()],
         [(t, p, o, outcome(v), bytes(v) if v is not None else None)
          for v, t, p, o, _ in msgs if outcome(v) != "observation"])


def test_dedup_and_latest_per_site(spark, log):
    data_dir, msgs = log
    got = collections.Counter(bytes(r.value) if r.value is not None else None
                              for r in S.stream_dedup_messages(spark, data_dir).collect())
    assert set(got) == {bytes(v) if v is not None else None for v, *_ in msgs} and max(got.values()) == 1
    best = {}
    for v, t, p, o, ts in msgs:
        c = parse(v)
        et = event_time(c[4])
        if c[3] is None or et is None:
            continue
        key = (et, ts, p, o)
        if c[3] not in best or key > best[c[3]][0]:
            best[c[3]] = (key, (c[3], c[4], c[1][0] if c[1] else None, c[1][1] if c[1] else None, p, o))
    same(S.stream_latest_observation_per_site(spark, data_dir).collect(), [b[1] for b in best.values()])


def test_response_validation_and_publishing(spark, log):
    data_dir, _ = log
    responses = duck(data_dir).execute(
        "SELECT response_id, fetched_at, http_status, body FROM api_responses").fetchall()
    expected_outcomes, expected_values = [], {}
    for rid, fetched, status, body in responses:
        o = None
        if body is not None:
            try:
                o = json.loads(body.strip(" \t\r\n"))
            except ValueError:
                o = None
            o = o if isinstance(o, dict) else None
        kind = ("no_body" if body is None else "error_status" if status != 200 else "not_json" if o is None
                else "no_observation" if o.get("main") is None or o.get("name") is None else "ok")
        expected_outcomes.append((rid, kind, o is not None and "ingest_time" in o))
        if o is not None:
            f = fetched.replace(tzinfo=None)
            stamp = f.strftime("%Y-%m-%dT%H:%M:%S") + (f".{f.microsecond:06d}" if f.microsecond else "")
            expected_values[rid] = (stamp, {**o, "ingest_time": stamp})
    same(M.api_response_validation(spark, data_dir).collect(), expected_outcomes)
    got = {r.response_id: (r.ingest_time, json.loads(bytes(r.value).decode("utf-8")))
           for r in M.publish_observations(spark, data_dir).collect()}
    assert got == expected_values


def test_observation_gaps(spark, log):
    data_dir, msgs = log
    times = collections.defaultdict(set)
    for v, *_ in msgs:
        c = parse(v)
        et = event_time(c[4])
        if c[3] is not None and et is not None:
            times[c[3]].add(et)
    expected = []
    for name, ts in times.items():
        ordered = sorted(ts)
        for a, b in zip(ordered, ordered[1:]):
            if (b - a).total_seconds() > 7200:
                expected.append((name, a, b, (b - a).total_seconds() / 60))
    same(M.observation_gap_report(spark, data_dir).collect(), expected)


def test_hourly_series(spark, log):
    data_dir, messages = log
    temps = collections.defaultdict(lambda: collections.defaultdict(list))
    for value, *_ in messages:
        _, main, _, name, stamp = parse(value)
        t = event_time(stamp)
        if name is not None and t is not None and main and main[0] is not None:
            temps[name][t.replace(minute=0, second=0, microsecond=0)].append(main[0])
    expected = []
    for name, hours in temps.items():
        means = {h: sum(v) / len(v) for h, v in hours.items()}
        ordered = sorted(means)
        for a, b in zip(ordered, [*ordered[1:], None]):
            expected.append((name, a, len(hours[a]), means[a], False))
            steps = int((b - a).total_seconds()) // 3600 if b else 1
            expected += [(name, a + dt.timedelta(hours=i), 0, means[a] + (means[b] - means[a]) * i / steps, True)
                         for i in range(1, steps)]
    same(M.site_hourly_series(spark, data_dir).collect(), expected)


def test_hourly_series_over_a_long_gap(spark):
    # Made-up observations, 2,500 hours apart.
    first, last = dt.datetime(2026, 1, 1, 5, 30), dt.datetime(2026, 1, 1, 5, 10) + dt.timedelta(hours=2500)
    values = [(json.dumps({"name": "Far", "main": {"temp": temp}, "ingest_time": t.isoformat()}).encode(),)
              for t, temp in ((first, 0), (last, 250))]
    got = sorted(hourly_series(spark.createDataFrame(values, "value binary")).collect(), key=lambda r: r.hour_start)
    assert [round(r.temp, 6) for r in got] == [round(i / 10, 6) for i in range(2501)]
    assert [r.n_observations for r in got if not r.filled] == [1, 1]


def field_kinds(value, path=""):
    """Distinct (path, kind) pairs of all values inside a parsed JSON value."""
    children = [(f"{path}.{k}" if path else k, v) for k, v in value.items()] if isinstance(value, dict) else [
        (path + "[]", v) for v in value] if isinstance(value, list) else []
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    return {(p, names.get(type(v), "number")) for p, v in children}.union(*(field_kinds(v, p) for p, v in children))


def test_field_inventory(spark, log):
    data_dir, messages = log
    seen = collections.defaultdict(list)
    for value, *_, logged in messages:
        for field in field_kinds(as_object(value)):
            seen[field].append(logged)
    declared = {"coord", "coord.lon", "coord.lat", "main", "main.temp", "main.humidity", "weather", "weather[]", "weather[].id",
                "weather[].main", "weather[].description", "weather[].icon", "name", "ingest_time"}
    got = M.observation_field_inventory(spark, data_dir).collect()
    assert {(r.path, r.kind): tuple(r)[2:] for r in got} == {
        field: (len(times), min(times), max(times), field[0] in declared) for field, times in seen.items()}


def test_field_inventory_of_deep_and_mixed_values(spark):
    # Made-up values: deep nesting, arrays of mixed kinds, repeated keys and keys that look like paths.
    texts = ['{"a": [[{"b": [1, "x", null, {"c": true}]}], []], "a.b": 1, "d": {}}', '{"a": 1, "a": {"b": 2}, "": {"": 3}}',
             "[1]", '{"n": ' + '{"n": ' * 30 + "1.5" + "}" * 31, '{"e": "[[[{{{"}', '{"f": [' + "{\"g\": 1}," * 5000 + "1]}"]
    stamp = dt.datetime(2026, 3, 1)
    messages = spark.createDataFrame([(t.encode(), stamp) for t in texts] + [(None, stamp)], "value binary, timestamp timestamp")
    use_required_settings(spark)
    expected = collections.Counter(f for t in texts if isinstance(json.loads(t), dict) for f in field_kinds(json.loads(t)))
    assert {(r.path, r.kind): r.n_messages for r in field_inventory(messages).collect()} == expected


def test_weather_feed_stores_every_published_response_once(spark, log):
    data_dir, _ = log
    bodies = duck(data_dir).execute("SELECT body, strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f') FROM api_responses").fetchall()
    published = [{**body, "ingest_time": at.removesuffix(".000000")} for text, at in bodies if (body := as_object(text and text.encode())) is not None]
    same(S.weather_feed_end_to_end(spark, data_dir).collect(), [parse(json.dumps(body).encode()) for body in published])
