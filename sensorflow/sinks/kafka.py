"""Publishing to a Kafka topic (needs the spark-sql-kafka connector on the classpath)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def kafka_sink(df: DataFrame, servers: str, topic: str, options: dict | None = None) -> None:
    """Publish ``value`` (bytes) as unkeyed messages. The batch write returns only after every
    task's producer has flushed, so the call ends with everything delivered."""
    writer = (df.select("value").write.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("topic", topic))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
