"""Seeded, distributed generation of synthetic readings and registries of any size.

Every random choice is a hash of (seed, row, field), so the same seed and parameters give the same
rows however Spark splits the work; ``rand(seed)`` would change with partitioning. The city lookup
is numbered in city order; the planner broadcasts it after checking its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.functions.columns import format_timestamp, hash_uniform, round_measure

# Invented given names and family names for synthetic readers.
GIVEN_NAMES = [
    "Ada", "Bram", "Cleo", "Dario", "Elin", "Fenna", "Gus", "Hale", "Ines", "Joss",
    "Kira", "Lorne", "Mika", "Nell", "Odo", "Pia", "Quin", "Rhea", "Soren", "Tamsin",
    "Ulla", "Vero", "Wren", "Xavi", "Yara", "Zeno",
]
FAMILY_NAMES = [
    "Ashby", "Brandt", "Corrin", "Dalby", "Eastwick", "Falk", "Garrow", "Hollis", "Ibsen", "Jarrett",
    "Kessler", "Lindqvist", "Marlowe", "Norberg", "Okafor", "Penrose", "Quayle", "Rourke", "Sayer",
    "Thorne", "Underhill", "Vance", "Whitlock", "Yates", "Zeller",
]


def _indexed_lookup(city_devices: DataFrame) -> DataFrame:
    # A fixed-size lookup (one row per city): a global ordering over it is a handful of rows.
    w = Window.orderBy("city")
    return city_devices.select("city", "device_id", (F.row_number().over(w) - 1).alias("city_idx"))


def _pick(words: list[str], draw: F.Column) -> F.Column:
    arr = F.array(*[F.lit(w) for w in words])
    return F.element_at(arr, (F.floor(draw * len(words)) + 1).cast("int"))


def generate_readings(spark: SparkSession, city_devices: DataFrame, n: int, seed: int, start,
                      batch_size: int = 10) -> DataFrame:
    """``n`` raw readings: batches of ``batch_size`` rows share one creation time, a minute apart.

    City is uniform over the lookup, the device is the city's device, the temperature is uniform in
    [20, 40] rounded to two decimals, and every value is written as text, like a landed file.
    """
    lookup = _indexed_lookup(city_devices)
    n_cities = lookup.count()
    rows = spark.range(n).withColumnRenamed("id", "row_index")
    idx = F.col("row_index")
    draws = rows.select(
        "row_index",
        F.floor(hash_uniform(F.lit(seed), F.lit("city"), idx) * n_cities).cast("int").alias("city_idx"),
        (F.lit(20.0) + hash_uniform(F.lit(seed), F.lit("temperature"), idx) * 20.0).alias("_temp"),
        F.concat_ws(" ", _pick(GIVEN_NAMES, hash_uniform(F.lit(seed), F.lit("given"), idx)),
                    _pick(FAMILY_NAMES, hash_uniform(F.lit(seed), F.lit("family"), idx))).alias("name"),
        (F.lit(start).cast("timestamp")
         + F.make_dt_interval(mins=F.floor(idx / batch_size).cast("int"))).alias("_created"))
    out = draws.join(lookup, "city_idx")
    return out.select("row_index", "name", "city",
                      round_measure("_temp", 2).cast("decimal(4,2)").cast("string").alias("temperature"),
                      "device_id", format_timestamp("_created", "iso").alias("created_at"))


def generate_sensors(city_devices: DataFrame, seed: int, clock) -> DataFrame:
    """One registry row per city of the lookup, with a seeded 'active'/'inactive' status."""
    lookup = _indexed_lookup(city_devices)
    status = F.when(hash_uniform(F.lit(seed), F.lit("status"), F.col("city")) < 0.5, F.lit("active")) \
        .otherwise(F.lit("inactive"))
    return lookup.select((F.col("city_idx") + 1).cast("long").alias("id"), "device_id",
                         F.col("city").alias("location"), status.alias("status"),
                         F.lit(clock).cast("timestamp").alias("created_at"))
