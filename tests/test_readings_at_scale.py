"""Readings operators that must not shuffle more than they need. All rows are made up for the tests."""

from __future__ import annotations

from sensorflow.operators.readings import RAW_COLUMNS, duplicate_rows, rolling_device_mean

RAW_DDL = ", ".join(f"{column} string" for column in RAW_COLUMNS)


def exchanges(df):
    df.collect()
    return [line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line or "Repartition" in line]


def test_duplicates_are_told_by_all_columns_and_single_rows_stay(spark):
    twice = [("a", None, "1", "d", "t", "f"), (None, "a", "1", "d", "t", "f")]
    single = [(f"n{i}", "c", "1", "d", "t", "f") for i in range(500)]
    found = duplicate_rows(spark.createDataFrame(twice * 2 + twice[:1] + single, RAW_DDL))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(*twice[0], 3), (*twice[1], 2)], key=str)
    assert any("Join" in line for line in exchanges(found))  # marked rows only are brought together


def test_rolling_mean_shuffles_readings_once_and_keeps_repeats(spark):
    rows = [("n", "c", value, "d", f"2026-03-01T{at}", "f") for value, at in (
        ("10", "07:00:00"), ("20", "07:30:00"), ("20", "07:30:00"), ("40", "08:00:00"), ("50", "09:30:00"))]
    out = rolling_device_mean(spark.createDataFrame(rows, RAW_DDL))
    got = sorted((r.created_at.strftime("%H:%M"), r.temperature, r.rolling_n, round(r.rolling_avg, 6)) for r in out.collect())
    assert got == [("07:00", 10.0, 1, 10.0), ("07:30", 20.0, 3, 16.666667), ("07:30", 20.0, 3, 16.666667),
                   ("08:00", 40.0, 3, 26.666667), ("09:30", 50.0, 1, 50.0)]
    assert not any("Join" in line for line in exchanges(out))
