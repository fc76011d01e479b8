"""Streaming jobs over the weather message log.

Sources are either ``sources.kafka_source`` (production) or ``sources.message_file_stream`` (a
replay of landed log rows); both yield Spark's Kafka row shape. The parsing transforms are the
batch ones from ``operators.observations``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.operators.observations import (
    parse_messages,
    preview_columns,
    quarantined_messages,
    with_event_time,
    with_outcome,
)
from sensorflow.streaming.sinks import (
    DEFAULT_TRIGGER,
    start_changelog_sink,
    start_file_sink,
)

PREVIEW_TRIGGER = "120 seconds"
PREVIEW_ROWS = 2_000_000_000  # the console sink needs a limit; this one shows whole batches


def observations(messages: DataFrame) -> DataFrame:
    """One nested observation row per message (coord, main, weather, name, ingest_time)."""
    return parse_messages(messages, keep=[])


def start_observation_ingest(messages: DataFrame, path: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER,
                             available_now: bool = False) -> StreamingQuery:
    """Append parsed observations to unpartitioned Parquet every ``trigger`` until stopped.

    Restarting on the same checkpoint continues from the saved offsets without losing or repeating
    a message; ``available_now`` processes what is there and stops (backfills, tests).
    """
    return start_file_sink(observations(messages), path, checkpoint, trigger=trigger,
                           available_now=available_now)


def start_preview(messages: DataFrame, enabled: bool = False, trigger: str = PREVIEW_TRIGGER,
                  available_now: bool = False) -> StreamingQuery | None:
    """Print site, temperature, humidity and ingest time of each batch, untruncated, every
    ``trigger``. Off unless ``enabled``; it prints on the driver, so it is for inspection only."""
    if not enabled:
        return None
    writer = (preview_columns(observations(messages)).writeStream.format("console")
              .option("truncate", "false").option("numRows", PREVIEW_ROWS).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def start_quarantine_split(messages: DataFrame, quarantine_path: str, observation_path: str,
                           checkpoint_root: str, trigger: str = DEFAULT_TRIGGER,
                           available_now: bool = False) -> tuple[StreamingQuery, StreamingQuery]:
    """Route messages without an observation to a quarantine folder with their reason, and good
    messages on to the observation sink. Two exactly-once file-sink queries, each checkpointed."""
    bad = quarantined_messages(messages)
    good = with_outcome(messages).where(F.col("outcome") == "observation")
    q_bad = start_file_sink(bad, quarantine_path, f"{checkpoint_root}/quarantine", trigger=trigger,
                            available_now=available_now)
    q_good = start_file_sink(observations(good), observation_path, f"{checkpoint_root}/observations",
                             trigger=trigger, available_now=available_now)
    return q_bad, q_good


def dedup_messages(messages: DataFrame, retry_window: str | None = None) -> DataFrame:
    """Let each distinct value (raw bytes; NULL and empty are values too) pass once.

    State keeps a 32-byte SHA-256 digest per distinct value rather than the value. Without
    ``retry_window`` every digest is kept, so no value is lost whatever the arrival order; with it,
    state is bounded by a watermark on the log time and only retries within the window are caught.
    """
    keyed = messages.select("value", "partition", "offset", "timestamp",
                            F.sha2(F.col("value"), 256).alias("_digest"))
    if retry_window:
        keyed = keyed.withWatermark("timestamp", retry_window)
        out = keyed.dropDuplicatesWithinWatermark(["_digest"])
    else:
        out = keyed.dropDuplicates(["_digest"])
    return out.drop("_digest")


def hourly_site_stats(messages: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Hourly per-site message counts, mean temperature and peak humidity in event time."""
    obs = with_event_time(observations(messages)).where(
        F.col("name").isNotNull() & F.col("event_time").isNotNull())
    agg = (obs.withWatermark("event_time", lateness)
           .groupBy(F.window("event_time", "1 hour").alias("w"), "name")
           .agg(F.count(F.lit(1)).alias("n_messages"), F.avg("main.temp").alias("avg_temp"),
                F.max("main.humidity").alias("max_humidity")))
    return agg.select("name", F.col("w.start").alias("window_start"), "n_messages", "avg_temp", "max_humidity")


def start_hourly_site_stats(messages: DataFrame, path: str, checkpoint: str, output_mode: str = "append",
                            trigger: str = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Run ``hourly_site_stats``. In append mode a window is written once the watermark passes its
    end plus the lateness; in update mode every change goes to a changelog (see ``latest_per_key``)."""
    stats = hourly_site_stats(messages)
    if output_mode == "append":
        return start_file_sink(stats, path, checkpoint, trigger=trigger, available_now=available_now)
    return start_changelog_sink(stats, path, checkpoint, trigger=trigger, available_now=available_now)


def latest_observation_per_site(messages: DataFrame) -> DataFrame:
    """One row of state per site: its observation with the greatest (event time, log time,
    partition, offset)."""
    obs = with_event_time(parse_messages(messages, keep=["partition", "offset", "timestamp"])).where(
        F.col("name").isNotNull() & F.col("event_time").isNotNull())
    rec = F.struct("event_time", "timestamp", "partition", "offset", "ingest_time",
                   F.col("main.temp").alias("temp"), F.col("main.humidity").alias("humidity"))
    latest = obs.groupBy("name").agg(F.max(rec).alias("r"))
    return latest.select("name", "r.ingest_time", "r.temp", "r.humidity", "r.partition", "r.offset")


def start_latest_per_site(messages: DataFrame, path: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER,
                          available_now: bool = False) -> StreamingQuery:
    """Keep the latest observation per site current as messages arrive (update-mode changelog)."""
    return start_changelog_sink(latest_observation_per_site(messages), path, checkpoint, trigger=trigger,
                                available_now=available_now)
