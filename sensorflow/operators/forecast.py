"""Seasonal forecasts for many sites at once, from grouped sums only."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Observations that a seasonal effect needs to count half. Effects seen less often shrink towards zero.
HALF_WEIGHT = 30


def forecast_day(observations: DataFrame, day: datetime, half_weight: float = HALF_WEIGHT) -> DataFrame:
    """Forecast the hourly temperature of the 24 hours from ``day`` on, and set it against what came.

    ``observations`` has ``name``, ``t`` and ``temp``. A forecast is the site's mean, plus the effect of the hour
    of the day over all sites, plus what the site's own hours add to that; both effects shrink with the
    number of observations behind them, so a site with few is forecast by its mean. Only observations before
    ``day`` are learned from. Returns one row for each site observed before ``day`` and hour: ``name``,
    ``hour_start``, ``predicted_temp`` and ``actual_temp``, the mean observed in that hour or null.
    """
    start = F.lit(day).cast("timestamp")
    usable = observations.where(F.col("name").isNotNull() & F.col("temp").isNotNull() & F.col("t").isNotNull())
    cells = usable.where(F.col("t") < start).groupBy("name", F.hour("t").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("temp").alias("total"))
    sites = cells.groupBy("name").agg((F.sum("total") / F.sum("n")).alias("level"))
    surplus = cells.join(sites, "name").select("name", "hour", "n", (F.col("total") - F.col("n") * F.col("level")).alias("surplus"))
    shared = surplus.groupBy("hour").agg((F.sum("surplus") / (F.sum("n") + half_weight)).alias("shared"))
    hours = sites.select("name", "level", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    effects = hours.join(shared, "hour", "left").join(surplus, ["name", "hour"], "left").na.fill(0, ["shared", "n", "surplus"])
    own = (F.col("surplus") - F.col("n") * F.col("shared")) / (F.col("n") + half_weight)
    # Sums of floats depend on the order of rows in their last digits; rounding makes reruns agree.
    predicted = F.round(F.col("level") + F.col("shared") + own, 6)
    seen = usable.where((F.col("t") >= start) & (F.col("t") < start + F.expr("INTERVAL 1 DAY"))).groupBy(
        "name", F.hour("t").alias("hour")).agg(F.avg("temp").alias("actual_temp"))
    return effects.join(seen, ["name", "hour"], "left").select(
        "name", (start + F.make_dt_interval(hours=F.col("hour"))).alias("hour_start"), predicted.alias("predicted_temp"), "actual_temp")
