"""Edge cases of the scalar column functions: times, numbers, file names and JSON payloads."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sensorflow.functions import (
    encode_payload,
    filename_timestamp,
    format_timestamp,
    message_outcome,
    parse_payload,
    parse_temperature,
    parse_timestamp,
    round_measure,
    stamp_ingest_time,
    decode_value,
)
from sensorflow.functions.payloads import is_json_object, json_variant
from sensorflow.operators.observations import expand_struct
from sensorflow.session import use_required_settings


def one(spark, value, fn, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(fn(F.col(schema.split()[0])).alias("x")).first().x


@pytest.mark.parametrize("text,expected", [
    ("2024-01-15T12:00:00", dt.datetime(2024, 1, 15, 12)),
    ("2024-01-15 12:00:00", dt.datetime(2024, 1, 15, 12)),
    ("2024-01-15T12:01:00.123456", dt.datetime(2024, 1, 15, 12, 1, 0, 123456)),
    ("2024-01-15T12:01:00.5", dt.datetime(2024, 1, 15, 12, 1, 0, 500000)),
    ("2026-02-30T10:00:00", None),
    ("15/03/2026 10:00", None),
    ("bad", None),
    ("", None),
    (None, None),
    ("2024-01-15T12:01:00.1234567", None),
    ("2024-01-15T12:01:00Z", None),
])
def test_parse_timestamp(spark, text, expected):
    assert one(spark, text, parse_timestamp) == expected


def test_parse_timestamp_t_only(spark):
    assert one(spark, "2024-01-15 12:00:00", lambda c: parse_timestamp(c, allow_space=False)) is None
    assert one(spark, "2024-01-15T12:00:00", lambda c: parse_timestamp(c, allow_space=False)) is not None


@pytest.mark.parametrize("text,expected", [
    ("23.45", 23.45), (" 27.5 ", 27.5), ("1e2", 100.0), ("-3", -3.0), (".5", 0.5), ("40.0", 40.0),
    ("n/a", None), ("", None), (None, None), ("31,4", None), ("-", None), ("abc", None), ("Infinity", None),
])
def test_parse_temperature(spark, text, expected):
    got = one(spark, text, parse_temperature)
    assert (got is None and expected is None) or got == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize("text", ["NaN", "nan", " NAN "])
def test_parse_temperature_nan(spark, text):
    got = one(spark, text, parse_temperature)
    assert got is not None and got != got


@pytest.mark.parametrize("name,expected", [
    ("fake_weather_20240115_115959.csv", dt.datetime(2024, 1, 15, 11, 59, 59)),
    ("landing/gw-1/fake_weather_20240115_120000.csv", dt.datetime(2024, 1, 15, 12)),
    ("fake_weather_20240230_000000.csv", None),
    ("fake_weather_latest.csv", None),
    ("other_20240115_120100.csv", None),
    ("fake_weather_20240115_120100.csv.tmp", None),
    ("fake_weather_20240115_120100.CSV", None),
    ("FAKE_WEATHER_20240115_120100.csv", None),
])
def test_filename_timestamp(spark, name, expected):
    assert one(spark, name, filename_timestamp) == expected


def test_format_timestamp(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 15, 12, 0, 0),), (dt.datetime(2024, 1, 15, 12, 0, 0, 120000),)],
                               "t timestamp")
    got = [r.x for r in df.select(format_timestamp("t").alias("x")).collect()]
    assert got == ["2024-01-15T12:00:00", "2024-01-15T12:00:00.120000"]
    assert df.select(format_timestamp("t", "stamp").alias("x")).first().x == "20240115_120000"


# Made-up message bodies for the test, including broken ones.
PAYLOADS = [
    (b'{"coord":{"lon":1.5,"lat":2},"main":{"temp":300,"humidity":55},"weather":[{"id":1,"main":"Clear",'
     b'"description":"sky","icon":"01d"}],"name":"X","ingest_time":"2024-01-15T12:00:00","extra":1}',
     ((1.5, 2.0), (300.0, 55), ((1, "Clear", "sky", "01d"),), "X", "2024-01-15T12:00:00"), "observation"),
    (b'{"error":"unavailable","ingest_time":"2024-01-15T12:00:00"}',
     (None, None, None, None, "2024-01-15T12:00:00"), "observation"),
    (b'{"main":{"temp":300,"humidity":55},"weather":[]}', (None, (300.0, 55), (), None, None), "observation"),
    (b'{"main":{"temp":300.5,"humidity":55.5},"name":"X"}', (None, (300.5, None), None, "X", None), "observation"),
    (b'{"main":{"temp":"300.5","humidity":5},"name":7}', (None, (None, 5), None, None, None), "observation"),
    (b'{"cod":"404","message":"city not found"}', (None, None, None, None, None), "error_body"),
    (b'{broken', (None, None, None, None, None), "malformed"),
    (b'[{"name":"a"}]', (None, None, None, None, None), "not_object"),
    (b'  42 ', (None, None, None, None, None), "not_object"),
    (b'', (None, None, None, None, None), "empty"),
    (None, (None, None, None, None, None), "null_value"),
    (b'{"name":"ab\xff\xfe"}', (None, None, None, "ab��", None), "observation"),
]


@pytest.mark.parametrize("value,fields,outcome", PAYLOADS)
def test_parse_payload_and_outcome(spark, value, fields, outcome):
    df = spark.createDataFrame([(bytearray(value) if value is not None else None,)], "value binary")
    row = df.select(parse_payload(decode_value("value")).alias("o"), message_outcome("value").alias("k")).first()
    got = tuple(row.o) if row.o is not None else (None,) * 5

    def plain(x):
        if x is None:
            return None
        if hasattr(x, "asDict") or isinstance(x, (list, tuple)):
            return tuple(plain(y) for y in x)
        return x
    assert tuple(plain(x) for x in got) == fields
    assert row.k == outcome


def test_stamp_ingest_time(spark):
    # Made-up response bodies for the test.
    bodies = ['{"a":1.50,"b":null,"ingest_time":"old","c":{"x":[1,2]}}', '{"a":1}', '<html>oops</html>', None]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r.x for r in df.select(stamp_ingest_time("body", F.lit("2026-03-01T00:00:00")).alias("x")).collect()]
    assert json.loads(got[0]) == {"a": 1.5, "b": None, "c": {"x": [1, 2]}, "ingest_time": "2026-03-01T00:00:00"}
    assert json.loads(got[1]) == {"a": 1, "ingest_time": "2026-03-01T00:00:00"}
    assert got[2] is None and got[3] is None


def test_encode_payload_keeps_nulls_and_round_trips(spark):
    df = spark.createDataFrame([("X", None, 1.5)], "name string, city string, temp double")
    value = df.select(encode_payload("name", "city", "temp").alias("v")).first().v
    assert json.loads(bytes(value).decode("utf-8")) == {"name": "X", "city": None, "temp": 1.5}


def test_round_measure_half_even(spark):
    df = spark.createDataFrame([(2.675,), (2.665,), (31.456,)], "v double")
    got = [r.x for r in df.select(round_measure("v").alias("x")).collect()]
    assert got[2] == 31.46 and all(len(str(x).split(".")[1]) <= 2 for x in got)


def test_expand_struct(spark):
    df = spark.createDataFrame([(1, (2.0, 3.0))], "id int, coord struct<lon: double, lat: double>")
    assert expand_struct(df, "coord").columns == ["id", "lon", "lat"]


def test_one_json_value_and_nothing_else(spark):
    # Made-up texts: text after the value, repeated keys, outer white space and other kinds.
    texts = ['{"a": 1} trailing', '{"a": 1}{"b": 2}', '{"a": 1}, 2', '{"a": 1}] x', ' {"a": 1} \n', '{"a": 1, "a": 2}', '[1]', 'null', '', None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    use_required_settings(spark)
    rows = df.select("i", is_json_object("t"), stamp_ingest_time("t", F.lit("now")), json_variant("t").isNotNull()).collect()
    got = [tuple(r)[1:] for r in sorted(rows)]
    assert [g[0] for g in got] == [False] * 4 + [True, True] + [False] * 4
    assert [g[1] and json.loads(g[1]) for g in got] == (
        [None] * 4 + [{"a": 1, "ingest_time": "now"}, {"a": 2, "ingest_time": "now"}] + [None] * 4)
    assert [g[2] for g in got] == [False] * 4 + [True] * 4 + [False] * 2
