"""The message log as a stream: a Kafka topic, or landed copies of its rows for replays and tests.

Both give Spark's Kafka row shape (``key, value, topic, partition, offset, timestamp,
timestampType``), so every downstream plan is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.session import use_required_settings

MESSAGE_SCHEMA = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                  "timestamp TIMESTAMP, timestampType INT")


def kafka_source(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
                 max_offsets_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Subscribe to one topic. Without a checkpoint a new query starts at the latest offsets.

    Needs the spark-sql-kafka connector on the classpath.
    """
    use_required_settings(spark)
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def message_file_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream message-log rows landed as Parquet files in ``folder`` (a replay of the topic).

    ``file_glob`` limits the stream to matching file names in the folder.
    """
    use_required_settings(spark)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
