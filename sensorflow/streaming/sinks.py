"""Streaming sinks and triggers shared by the stream jobs.

File sinks are exactly-once: Spark records committed files in the output's ``_spark_metadata`` log
and offsets in the checkpoint, so readers of the folder see only committed batches and a restart
continues where the last committed batch ended. Aggregations that must publish open windows run in
update mode into a changelog folder (one sub-folder per batch id, overwritten if a batch is redone);
``latest_per_key`` materialises the current state from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.session import session_setting

DEFAULT_TRIGGER = "300 seconds"


def _with_trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)


def start_with_state_partitions(writer, spark: SparkSession, state_partitions: int | None) -> StreamingQuery:
    """Start a stream whose state (aggregates, de-duplication) is split into ``state_partitions``.

    A stream fixes its shuffle partitions, and with them its number of state stores, when it first
    starts, and adaptive execution does not coalesce them; a session default meant for large batch
    shuffles would make every micro-batch touch that many stores. The default is the cluster's
    parallelism. The setting is applied only while the query starts (it takes a copy of the
    session's settings then), so the caller's session is left as it was.
    """
    n = state_partitions or spark.sparkContext.defaultParallelism
    with session_setting(spark, "spark.sql.shuffle.partitions", str(n)):
        return writer.start()


def start_file_sink(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                    trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
                    partition_by: str | None = None, query_name: str | None = None,
                    state_partitions: int | None = None) -> StreamingQuery:
    """Append a stream to files with a checkpoint; every ``trigger`` or once over what is available."""
    writer = (stream.writeStream.format(fmt).outputMode("append").option("path", path)
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return start_with_state_partitions(_with_trigger(writer, trigger, available_now), stream.sparkSession,
                                       state_partitions)


def start_changelog_sink(stream: DataFrame, path: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                         available_now: bool = False, output_mode: str = "update",
                         state_partitions: int | None = None) -> StreamingQuery:
    """Write each micro-batch's changed rows to ``path/_batch_id=<id>``.

    A redone batch overwrites its own folder, so the changelog holds each batch once.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .parquet(f"{path.rstrip('/')}/_batch_id={batch_id}")

    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return start_with_state_partitions(_with_trigger(writer, trigger, available_now), stream.sparkSession,
                                       state_partitions)


def latest_per_key(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """The newest version of every key in a changelog folder (by batch id).

    A key changes at most once per batch, so the newest batch id identifies one row per key.
    """
    reader = spark.read
    if schema:
        reader = reader.schema(schema + ", _batch_id BIGINT")
    log = reader.parquet(path)
    newest = log.groupBy(*keys).agg(F.max("_batch_id").alias("_batch_id"))
    return log.join(newest, [*keys, "_batch_id"]).drop("_batch_id")


def run_until_done(query: StreamingQuery) -> StreamingQuery:
    """Block until an available-now query has processed everything and stopped."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def run_until_stopped(query: StreamingQuery) -> None:
    """Keep a long-running stream in the foreground until it is stopped or fails."""
    query.awaitTermination()


def newest_batch_rows(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """Same as ``latest_per_key`` for an already loaded changelog DataFrame."""
    w = Window.partitionBy(*keys)
    return (changelog.withColumn("_newest", F.max("_batch_id").over(w))
            .where(F.col("_batch_id") == F.col("_newest")).drop("_newest", "_batch_id"))
