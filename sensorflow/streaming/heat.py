"""Heat alerts from landed reading files, kept right as late files arrive.

Times of a device are gathered into runs, first within each day and then across days, so a batch works
out only the days it brings readings for. Folders under the alert store, one for each batch id:

- ``peaks``: the highest temperature of every device and time in the batch;
- ``runs``: all runs of the devices and days that the batch touched; the newest version of a day counts.

A batch that is done again after a failure replaces its own folders, so nothing is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.operators.enrich import select_landed_files
from sensorflow.operators.readings import valid_readings
from sensorflow.streaming.sinks import DEFAULT_TRIGGER, latest_per_key

HEAT_LIMIT = 35.0
MIN_TIMES = 3


def _peaks(readings: DataFrame) -> DataFrame:
    return readings.groupBy("device_id", "day", "t").agg(F.max("v").alias("v"))


def _joined_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Join neighbouring runs of ``keys`` that are both hot or both not."""
    in_time = Window.partitionBy(*keys).orderBy("started_at")
    turns = runs.withColumn("turn", (F.col("hot") != F.lag("hot").over(in_time)).cast("int"))
    return turns.withColumn("run", F.coalesce(F.sum("turn").over(in_time), F.lit(0))).groupBy(*keys, "run", "hot").agg(
        F.min("started_at").alias("started_at"), F.sum("n_times").alias("n_times"), F.max("peak").alias("peak")).drop("run")


def start_heat_alerts(raw: DataFrame, path: str, checkpoint: str, limit: float = HEAT_LIMIT,
                      trigger: str = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Watch a stream of landed readings for devices above ``limit`` and keep the store at ``path`` current."""
    path = path.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        readings = valid_readings(select_landed_files(batch), need_device=True).withColumn("day", F.to_date("t"))
        _peaks(readings).write.mode("overwrite").parquet(f"{path}/peaks/_batch_id={batch_id}")
        new = spark.read.parquet(f"{path}/peaks/_batch_id={batch_id}")
        first, last = new.agg(F.min("day"), F.max("day")).first()
        known = spark.read.parquet(f"{path}/peaks").where(F.col("day").between(F.lit(first), F.lit(last)))
        touched = known.join(new.select("device_id", "day").distinct(), ["device_id", "day"], "left_semi")
        times = _peaks(touched).select("device_id", "day", F.col("t").alias("started_at"), (F.col("v") > limit).alias("hot"),
                                       F.lit(1).alias("n_times"), F.col("v").alias("peak"))
        _joined_runs(times, ["device_id", "day"]).write.mode("overwrite").parquet(f"{path}/runs/_batch_id={batch_id}")

    writer = raw.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def current_heat_alerts(spark: SparkSession, path: str, min_times: int = MIN_TIMES) -> DataFrame:
    """Every alert as the files landed so far show it: ``min_times`` or more consecutive hot times of a device.

    ``ended_at`` is the device's next time after the alert, null while the alert is open.
    """
    runs = _joined_runs(latest_per_key(spark, f"{path.rstrip('/')}/runs", ["device_id", "day"]), ["device_id"])
    following = F.lead("started_at").over(Window.partitionBy("device_id").orderBy("started_at"))
    return runs.withColumn("ended_at", following).where(F.col("hot") & (F.col("n_times") >= min_times)).select(
        "device_id", "started_at", "ended_at", "n_times", F.col("peak").alias("peak_temperature"))
