"""Stream queries run over the stored message log and landed readings as replays.

Each function streams a table of ``data_dir`` with an available-now trigger into a fresh folder
under the shared checkpoint root, waits for it to finish and returns what the sink holds. The same
jobs run continuously against Kafka or a landing folder with a processing-time trigger.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.payloads import OBSERVATION_SCHEMA
from sensorflow.operators.observations import preview_columns
from sensorflow.plans.readings_queries import SQL_STAMP, SQL_TYPED, SQL_VALID
from sensorflow.plans.table_jobs import route_responses
from sensorflow.session import scratch_dir, use_required_settings
from sensorflow.sinks.compaction import merge_small_files, read_merged
from sensorflow.sinks.message_log import log_append
from sensorflow.sources.files import read_table, stream_table
from sensorflow.sources.kafka import MESSAGE_SCHEMA, message_file_stream
from sensorflow.streaming import observations as SO
from sensorflow.streaming import readings as SR
from sensorflow.streaming.heat import current_heat_alerts, start_heat_alerts
from sensorflow.streaming.sinks import latest_per_key, run_until_done, start_file_sink

SMALL_FILES = 24
FEED_SPLIT = datetime(2026, 3, 15)
OBSERVATION_TOPIC = "wx.observations"
READINGS_STREAM_SCHEMA = ("name STRING, city STRING, temperature STRING, device_id STRING, "
                          "created_at STRING, source_file STRING")


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "messages", MESSAGE_SCHEMA)


def _readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "readings", READINGS_STREAM_SCHEMA)


def stream_observations_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the message log through the observation ingest stream; return the Parquet output."""
    work = scratch_dir(spark, "observations")
    run_until_done(SO.start_observation_ingest(_messages(spark, data_dir), f"{work}/out", f"{work}/ckpt",
                                               available_now=True))
    return spark.read.parquet(f"{work}/out")


def compact_observation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the message log through the observation stream in many small files, merge them, let the
    stream go on, and return all rows of the store."""
    work = scratch_dir(spark, "compaction")
    store = (spark, f"{work}/out", f"{work}/merged", OBSERVATION_SCHEMA)

    def ingest() -> None:
        small = SO.observations(_messages(spark, data_dir)).repartition(SMALL_FILES)
        run_until_done(start_file_sink(small, f"{work}/out", f"{work}/ckpt", available_now=True))

    ingest()
    merge_small_files(*store)
    ingest()
    return read_merged(*store)


def weather_feed_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stamped weather responses to a message log in two runs, stream the log into stored observations
    after each, continuing from the checkpoint, and return what is stored."""
    work, responses = scratch_dir(spark, "feed"), read_table(spark, data_dir, "api_responses")
    later = F.col("fetched_at") >= F.lit(FEED_SPLIT)
    for run, part in enumerate((responses.where(~later), responses.where(later))):
        route_responses(part, lambda rows: log_append(rows, f"{work}/log", OBSERVATION_TOPIC, order="response_id"),
                        f"{work}/unpublished-{run}")
        stored = stream_observations_resume_from(spark, f"{work}/log", f"{work}/out", f"{work}/ckpt")
    return stored


def stream_preview_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The preview columns of every streamed observation (what the console preview prints)."""
    work = scratch_dir(spark, "preview")
    stream = preview_columns(SO.observations(_messages(spark, data_dir)))
    run_until_done(start_file_sink(stream, f"{work}/out", f"{work}/ckpt", available_now=True))
    return spark.read.parquet(f"{work}/out")


def stream_quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log through the quarantine split; return the quarantine folder."""
    work = scratch_dir(spark, "quarantine")
    q_bad, q_good = SO.start_quarantine_split(_messages(spark, data_dir), f"{work}/quarantine",
                                              f"{work}/observations", f"{work}/ckpt", available_now=True)
    run_until_done(q_bad)
    run_until_done(q_good)
    return spark.read.parquet(f"{work}/quarantine")


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log through value de-duplication; return the distinct values passed on."""
    work = scratch_dir(spark, "dedup")
    run_until_done(start_file_sink(SO.dedup_messages(_messages(spark, data_dir)), f"{work}/out",
                                   f"{work}/ckpt", available_now=True))
    return spark.read.parquet(f"{work}/out")


def stream_hourly_site_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-site statistics maintained by the stream; returns the current value of every window."""
    work = scratch_dir(spark, "site-hourly")
    run_until_done(SO.start_hourly_site_stats(_messages(spark, data_dir), f"{work}/out", f"{work}/ckpt",
                                              output_mode="update", available_now=True))
    return latest_per_key(spark, f"{work}/out", ["name", "window_start"])


def stream_latest_observation_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest observation of every site, as kept by the stream's state."""
    work = scratch_dir(spark, "latest-site")
    run_until_done(SO.start_latest_per_site(_messages(spark, data_dir), f"{work}/out", f"{work}/ckpt",
                                            available_now=True))
    return latest_per_key(spark, f"{work}/out", ["name"])


def stream_city_hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-city readings maintained from landed files; the current value of every window."""
    work = scratch_dir(spark, "city-hourly")
    run_until_done(SR.start_city_hourly_readings(_readings_stream(spark, data_dir), f"{work}/out",
                                                 f"{work}/ckpt", output_mode="update", available_now=True))
    return latest_per_key(spark, f"{work}/out", ["city_key", "window_start"])


STREAM_CITY_HOURLY_READINGS_SQL = f"""
SELECT city_key, date_trunc('hour', t) AS window_start, count(*) AS n_rows,
       avg(CASE WHEN isfinite(v) THEN CAST(v AS DOUBLE) END) AS avg_temp
FROM {SQL_TYPED} r WHERE {SQL_STAMP} IS NOT NULL AND t IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2
"""


def stream_heat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a device stays above 35 degrees, from a stream over the landed files."""
    work = scratch_dir(spark, "heat-alerts")
    run_until_done(start_heat_alerts(_readings_stream(spark, data_dir), f"{work}/alerts", f"{work}/ckpt", available_now=True))
    return current_heat_alerts(spark, f"{work}/alerts")


STREAM_HEAT_ALERTS_SQL = f"""
WITH p AS (SELECT device_id, t, max(v) AS v FROM {SQL_VALID} r
           WHERE {SQL_STAMP} IS NOT NULL AND device_id IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT *, lead(t) OVER (PARTITION BY device_id ORDER BY t) AS following,
                  row_number() OVER (PARTITION BY device_id ORDER BY t)
                  - row_number() OVER (PARTITION BY device_id, v > 35 ORDER BY t) AS run FROM p)
SELECT device_id, min(t) AS started_at, last(following ORDER BY t) AS ended_at, count(*) AS n_times, max(v) AS peak_temperature
FROM r WHERE v > 35 GROUP BY device_id, run HAVING count(*) >= 3
"""


def stream_enrich_reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files enriched as they arrive; returns what the stream appended."""
    work = scratch_dir(spark, "enrich-files")
    run_until_done(SR.start_enrich_with_current_registry(
        _readings_stream(spark, data_dir), lambda session: read_table(session, data_dir, "sensors"),
        f"{work}/out", f"{work}/ckpt", available_now=True))
    return spark.read.parquet(f"{work}/out").drop("_batch_id")


STREAM_ENRICH_READING_FILES_SQL = f"""
SELECT r.name, r.city, r.v AS temperature, r.device_id, g.status, r.t AS created_at
FROM {SQL_TYPED} r JOIN sensors g ON r.device_id = g.device_id
WHERE {SQL_STAMP} IS NOT NULL AND r.t IS NOT NULL
"""


def stream_observations_resume_from(spark: SparkSession, landing: str, out: str, checkpoint: str) -> DataFrame:
    """Run the observation stream once more over ``landing`` on an existing checkpoint and output.

    Offsets already committed in ``checkpoint`` are skipped, so the output gains only new messages.
    """
    use_required_settings(spark)
    run_until_done(SO.start_observation_ingest(message_file_stream(spark, landing), out, checkpoint,
                                               available_now=True))
    return spark.read.parquet(out)
