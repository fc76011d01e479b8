"""Learned views of device behaviour: k-means profiles and a per-device anomaly model.

Features are built with DataFrame aggregates; clustering uses Spark ML's distributed k-means, whose
iterations run on the executors and only move k centroids through the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators.readings import valid_readings
from sensorflow.session import checkpoint_root

HOURS = list(range(24))


def daily_profiles(raw: DataFrame) -> DataFrame:
    """Each device's mean temperature per hour of day (24 columns h00..h23).

    Hours a device never reported take the device's overall mean, so profiles compare shapes.
    """
    v = valid_readings(raw, need_device=True)
    per_hour = v.groupBy("device_id", F.hour("t").alias("hour")).agg(
        F.sum(F.col("v").cast("double")).alias("s"), F.count(F.lit(1)).alias("c"))
    wide = per_hour.groupBy("device_id").pivot("hour", HOURS).agg(
        (F.sum("s") / F.sum("c")).alias("m"))
    totals = per_hour.groupBy("device_id").agg((F.sum("s") / F.sum("c")).alias("mean_temp"),
                                                F.sum("c").alias("n_readings"))
    prof = wide.join(totals, "device_id")
    return prof.select("device_id", "n_readings", "mean_temp",
                       *[F.coalesce(F.col(str(h)), F.col("mean_temp")).alias(f"h{h:02d}") for h in HOURS])


def kmeans_profiles(raw: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Cluster devices by their standardised hourly temperature profile with k-means.

    The profile table (one row per device) is checkpointed to the shared checkpoint folder, so
    scaling, the k-means iterations and the final assignment read it instead of re-aggregating
    the readings, and a lost executor does not replay the aggregation.
    """
    checkpoint_root(raw.sparkSession)
    prof = daily_profiles(raw).checkpoint(eager=True)
    features = VectorAssembler(inputCols=[f"h{h:02d}" for h in HOURS], outputCol="raw_features").transform(prof)
    scaled = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True) \
        .fit(features).transform(features)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(scaled)
    out = model.transform(scaled)
    centers = model.clusterCenters()
    # Distance to the assigned centroid, computed JVM-side from the centroid literals.
    center_arr = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    arr = vector_to_array(F.col("features"))
    chosen = F.element_at(center_arr, F.col("cluster") + 1)
    dist = F.sqrt(F.aggregate(F.zip_with(arr, chosen, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                              lambda acc, x: acc + x))
    return out.select("device_id", F.col("cluster").cast("int"), "n_readings", "mean_temp",
                      dist.alias("distance"))


def fit_anomaly_model(raw: DataFrame, train_until, key: str = "device_id", min_readings: int = 30) -> DataFrame:
    """Learn the normal temperature of each device, or of each ``city_key``, from readings before ``train_until``.

    The model is robust: the (lower) median and the median absolute deviation (MAD) of the key's valid
    temperatures. Equal temperatures of a key are counted before anything is sorted, so a key that holds a
    large share of the readings takes little more room than others. Keys with fewer than ``min_readings``
    readings get no model of their own; readings without a city share one.
    """
    v = valid_readings(raw, need_device=True).where(F.col("t") < F.lit(train_until).cast("timestamp")).select(
        F.coalesce(key, F.lit("")).alias(key), "v")
    counts = v.groupBy(key, "v").agg(F.count(F.lit(1)).alias("n")).withColumn("at", F.col("v").cast("double"))
    whole = Window.partitionBy(key)
    up_to = F.sum("n").over(whole.orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    upper = F.when(F.col("up_to") * 2 >= F.col("n_train"), F.col("at"))
    placed = counts.withColumn("up_to", up_to).withColumn("n_train", F.sum("n").over(whole)).withColumn(
        "median", F.min(upper).over(whole)).where(F.col("n_train") >= min_readings)
    away = placed.withColumn("at", F.abs(F.col("at") - F.col("median"))).withColumn("up_to", up_to)
    # Rebalanced, the model has a shuffle of its own: joins with it know its real size and can split a hot key's readings.
    return away.groupBy(key).agg(F.first("n_train").alias("n_train"), F.first("median").alias("median"),
                                 F.min(upper).alias("mad")).hint("rebalance")


def score_readings(raw: DataFrame, model: DataFrame, score_from, city_model: DataFrame | None = None,
                   threshold: float = 3.5) -> DataFrame:
    """Score valid readings from ``score_from`` on with the robust z-score 0.6745 * |v - median| / MAD.

    Devices without a model are held against their city's in ``city_model``. ``scored_by`` says which
    model was used: ``device``, ``city`` or ``none``; without one, ``is_anomaly`` is null.
    """
    v = valid_readings(raw, need_device=True).where(F.col("t") >= F.lit(score_from).cast("timestamp"))
    own = model.select("device_id", F.struct(F.lit("device").alias("scored_by"), "median", "mad").alias("own"))
    scored, used = v.join(own, "device_id", "left"), F.col("own")
    if city_model is not None:
        pooled = city_model.select("city_key", F.struct(F.lit("city").alias("scored_by"), "median", "mad").alias("pooled"))
        scored = scored.withColumn("city_key", F.coalesce("city_key", F.lit(""))).join(pooled, "city_key", "left")
        used = F.coalesce("own", "pooled")
    scored = scored.withColumn("used", used).select("*", "used.median", "used.mad", F.coalesce("used.scored_by", F.lit("none")).alias("scored_by"))
    dev = F.col("v").cast("double") - F.col("median")
    score = F.when(F.col("mad") > 0, F.lit(0.6745) * dev / F.col("mad"))
    return scored.select("device_id", F.col("t").alias("created_at"), F.col("v").alias("temperature"),
                         "median", "mad", score.alias("score"),
                         F.when(F.col("scored_by") != "none", F.coalesce(F.abs(score) > threshold, F.lit(False))).alias("is_anomaly"), "scored_by")
