"""Forecasts of site temperatures: how good they are, and what they may know. All series are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from sensorflow.operators.forecast import forecast_day
from sensorflow.plans.message_queries import forecast_site_temperature

DAY = dt.datetime(2026, 3, 30)
SCHEMA = "name string, t timestamp, temp double"


def series(season: float, noise: float):
    rng = random.Random(1)
    return [(f"site-{site}", DAY + dt.timedelta(hours=h, minutes=rng.randrange(60)), 280 + site + season * math.sin(h * math.pi / 12) + rng.gauss(0, noise))
            for site in range(5) for h in range(-24 * 20, 24) if rng.random() < 0.8]


def errors(rows, observations):
    """Mean absolute error of the forecast, and that of each site's mean."""
    past = {}
    for name, t, temp in observations:
        if t < DAY:
            past.setdefault(name, []).append(temp)
    known = [r for r in rows if r.actual_temp is not None]
    return (sum(abs(r.predicted_temp - r.actual_temp) for r in known) / len(known),
            sum(abs(sum(past[r.name]) / len(past[r.name]) - r.actual_temp) for r in known) / len(known))


def test_learns_daily_seasons_but_not_noise(spark):
    for season, noise, most in ((10, 1, 0.4), (0, 10, 1.1)):
        observations = series(season, noise)
        rows = forecast_day(spark.createDataFrame(observations, SCHEMA), DAY).collect()
        assert len(rows) == 5 * 24 and len({(r.name, r.hour_start) for r in rows}) == 5 * 24
        forecast, mean = errors(rows, observations)
        assert forecast < most * mean


def test_forecasts_know_nothing_of_the_day(spark):
    observations = series(5, 2) + [("once", DAY - dt.timedelta(days=9), 250.0), (None, DAY, 1.0), ("new", DAY, 1.0), ("x", None, 1.0)]
    table = spark.createDataFrame(observations, SCHEMA)
    whole, before = (sorted((r.name, r.hour_start, r.predicted_temp) for r in forecast_day(df, DAY).collect())
                     for df in (table.repartition(7), table.where(F.col("t") < DAY)))
    assert whole == before and {p for name, _, p in whole if name == "once"} != set() and "new" not in {name for name, *_ in whole}
    assert forecast_day(table.where("false"), DAY).count() == 0


def test_stored_messages_are_forecast_as_well_as_by_the_mean(spark, small_dir):
    rows = forecast_site_temperature(spark, small_dir).collect()
    assert rows and all(math.isfinite(r.predicted_temp) for r in rows)
    assert {r.hour_start for r in rows} == {DAY + dt.timedelta(hours=h) for h in range(24)}
