"""A message log kept in files, with the rows that a Kafka topic gives, for sites without a broker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.registry import assign_sequential_ids
from sensorflow.session import path_exists
from sensorflow.sources.kafka import MESSAGE_SCHEMA


def log_append(messages: DataFrame, folder: str, topic: str, order: str) -> None:
    """Append messages (``value``) without key to the log in ``folder``, in the order of a column.

    Offsets go on from the last one; one writer appends at a time. Spark adds the files in one step once all
    are written, so a stream that reads the folder sees a message once or not yet.
    """
    spark = messages.sparkSession
    last = spark.read.schema(MESSAGE_SCHEMA).parquet(folder).agg(F.max("offset")).first()[0] if path_exists(spark, folder) else None
    numbered = assign_sequential_ids(messages, [order], -1 if last is None else last, name="offset")
    numbered.select(F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"), F.lit(0).alias("partition"), "offset",
                    F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType")).write.mode("append").parquet(folder)
