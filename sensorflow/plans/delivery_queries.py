"""Query plans of the batch delivery jobs: the rows a run delivers, cursors, layouts, generators.

Queries of delivery jobs run the job into new tables and folders and return what its sinks then hold.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.columns import filename_stamp_text, filename_timestamp
from sensorflow.operators import generate as GEN
from sensorflow.operators import models as M
from sensorflow.operators.enrich import ENRICHED_COLUMNS, cursor_missed_rows
from sensorflow.plans.jobs import (
    Delivery,
    RunLog,
    backfill,
    cursors,
    deliver_missed,
    ensure_targets,
    retry_failed_run,
    run_incremental_enrich,
)
from sensorflow.plans.readings_queries import SQL_STAMP, SQL_TYPED
from sensorflow.plans.schedule import CYCLE_COLUMN, run_cycle
from sensorflow.plans.table_jobs import relayout_by_batch, write_observations_by_day
from sensorflow.session import scratch_dir
from sensorflow.sources.files import read_table

ENRICH_JOB = "readings_enrich"
UNTIL = datetime(2026, 3, 22)
BACKFILL_START = datetime(2026, 3, 8)
BACKFILL_END = datetime(2026, 3, 15)
GENERATE_ROWS = 1_000_000
GENERATE_SEED = 42
GENERATE_START = datetime(2026, 4, 1)
SENSOR_CLOCK = datetime(2026, 3, 1)
ANOMALY_SPLIT = datetime(2026, 3, 22)
CYCLE_ENDS = [datetime(2026, 3, 8) + timedelta(weeks=week) for week in range(5)]


def read_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch job's high-water mark from the run log."""
    return cursors(read_table(spark, data_dir, "etl_runs"), (ENRICH_JOB,))


READ_CURSOR_SQL = """
WITH jobs AS (SELECT DISTINCT job FROM etl_runs UNION SELECT 'readings_enrich')
SELECT j.job,
       coalesce(max(CAST(r.window_end AS TIMESTAMP)) FILTER (WHERE lower(trim(r.status)) = 'committed'),
                TIMESTAMP '2000-01-01 00:00:00') AS since,
       count(r.run_id) FILTER (WHERE lower(trim(r.status)) = 'committed') AS n_committed
FROM jobs j LEFT JOIN etl_runs r ON r.job = j.job GROUP BY 1
"""


def _delivery(spark: SparkSession, data_dir: str, purpose: str) -> tuple[RunLog, Delivery]:
    """A run log with the stored runs, and an empty catalog table and export, in a new shared folder."""
    work = scratch_dir(spark, purpose)
    table = work.rsplit("/", 1)[1].replace("-", "_")
    return (RunLog(spark, f"{work}/runs", seed=read_table(spark, data_dir, "etl_runs")),
            Delivery(f"{work}/staging", catalog_table=table, catalog_location=f"{work}/table", export_path=f"{work}/export"))


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "sensors")


def incremental_enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the next enrichment, from the run log's cursor to 2026-03-22 with the whole registry, into a new
    catalog table and export, and return what the table holds."""
    log, delivery = _delivery(spark, data_dir, "enrich")
    run_incremental_enrich(spark, *_inputs(spark, data_dir), log, delivery, UNTIL)
    return spark.table(delivery.catalog_table).select(*ENRICHED_COLUMNS)


def _enriched_sql(bounds: str, registry_filter: str = "") -> str:
    """Enriched rows over a one-row ``bounds`` relation with columns s (since) and u (until)."""
    return f"""
SELECT r.name, r.city, r.v AS temperature, r.device_id, g.status, r.t AS created_at
FROM {SQL_TYPED} r JOIN sensors g ON r.device_id = g.device_id, {bounds} b
WHERE {SQL_STAMP} >= date_trunc('second', b.s) AND r.t >= b.s AND r.t < b.u {registry_filter}
"""


_SQL_NEXT_RUN = f"""(SELECT coalesce(max(CAST(window_end AS TIMESTAMP)) FILTER (
    WHERE job = 'readings_enrich' AND lower(trim(status)) = 'committed'),
    TIMESTAMP '2000-01-01 00:00:00') AS s, TIMESTAMP '{UNTIL:%Y-%m-%d %H:%M:%S}' AS u FROM etl_runs)"""
_SQL_FAILED_RUN = """(SELECT CAST(window_start AS TIMESTAMP) AS s, CAST(window_end AS TIMESTAMP) AS u
    FROM etl_runs WHERE job = 'readings_enrich' AND lower(trim(status)) = 'failed'
    ORDER BY run_id DESC LIMIT 1)"""
_SQL_BACKFILL = (f"(SELECT TIMESTAMP '{BACKFILL_START:%Y-%m-%d %H:%M:%S}' AS s, "
                 f"TIMESTAMP '{BACKFILL_END:%Y-%m-%d %H:%M:%S}' AS u)")

INCREMENTAL_ENRICH_READINGS_SQL = _enriched_sql(_SQL_NEXT_RUN)
INCREMENTAL_ENRICH_READINGS_REGISTRY_FILTERED_SQL = _enriched_sql(
    _SQL_NEXT_RUN, "AND CAST(g.created_at AS TIMESTAMP) >= b.s")
ENRICH_READINGS_RETRY_FAILED_RUN_SQL = _enriched_sql(_SQL_FAILED_RUN)
ENRICH_READINGS_BACKFILL_SQL = _enriched_sql(_SQL_BACKFILL)


def incremental_enrich_readings_registry_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same run where registry rows created before the cursor take no part in the join."""
    log, delivery = _delivery(spark, data_dir, "enrich-filtered")
    run_incremental_enrich(spark, *_inputs(spark, data_dir), log, delivery, UNTIL, filter_registry=True)
    return spark.table(delivery.catalog_table).select(*ENRICHED_COLUMNS)


def enrich_readings_retry_failed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redo the latest failed enrichment run twice with the bounds it logged, and return what the catalog
    table holds; the second time changes nothing."""
    log, delivery = _delivery(spark, data_dir, "retry")
    ensure_targets(spark, delivery)
    for _ in range(2):
        retry_failed_run(spark, *_inputs(spark, data_dir), log, delivery, states=("failed",))
    return spark.table(delivery.catalog_table).select(*ENRICHED_COLUMNS)


def enrich_readings_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the enriched rows of the past week [2026-03-08, 2026-03-15) twice in a catalog table, and
    return what it holds."""
    _, delivery = _delivery(spark, data_dir, "backfill")
    for run_id in (1, 2):
        backfill(spark, *_inputs(spark, data_dir), delivery, BACKFILL_START, BACKFILL_END, run_id)
    return spark.table(delivery.catalog_table).select(*ENRICHED_COLUMNS)


def relayout_readings_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of correctly landed files with their batch second, ready to land one folder per batch."""
    raw = read_table(spark, data_dir, "readings")
    landed = raw.where(filename_timestamp("source_file").isNotNull())
    return landed.select("name", "city", "temperature", "device_id", "created_at",
                         filename_stamp_text("source_file").alias("batch_ts"))


RELAYOUT_READINGS_BY_BATCH_SQL = f"""
SELECT name, city, temperature, device_id, created_at,
       regexp_extract(regexp_extract(source_file, '[^/]*$'), '\\d{{8}}_\\d{{6}}') AS batch_ts
FROM readings WHERE {SQL_STAMP} IS NOT NULL
"""


def skipped_files(raw: DataFrame) -> DataFrame:
    """Files left out of a relayout because their name is not a landed name with a real stamp."""
    return (raw.where(filename_timestamp("source_file").isNull())
            .groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows")))


def skipped_reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The files a relayout skips (bad names or impossible stamps), with their row counts."""
    return skipped_files(read_table(spark, data_dir, "readings"))


SKIPPED_READING_FILES_SQL = f"""
SELECT source_file, count(*) AS n_rows FROM readings WHERE {SQL_STAMP} IS NULL GROUP BY 1
"""


def observations_partitioned_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store parsed observations partitioned by ingest day and return the store."""
    path = scratch_dir(spark, "observations-by-day")
    write_observations_by_day(read_table(spark, data_dir, "messages"), path)
    return spark.read.parquet(path)


def generate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A million seeded synthetic readings from the city lookup, as raw text."""
    return GEN.generate_readings(spark, read_table(spark, data_dir, "city_devices"), GENERATE_ROWS,
                                 GENERATE_SEED, GENERATE_START)


def generate_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded registry with one sensor per city of the lookup."""
    return GEN.generate_sensors(read_table(spark, data_dir, "city_devices"), GENERATE_SEED, SENSOR_CLOCK)


def kmeans_device_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices clustered by their hourly temperature profile."""
    return M.kmeans_profiles(read_table(spark, data_dir, "readings"))


def temperature_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust temperature models learned before 2026-03-22 score the readings after it: the device's own,
    or its city's where the device has too few readings."""
    raw = read_table(spark, data_dir, "readings")
    model = M.fit_anomaly_model(raw, ANOMALY_SPLIT)
    return M.score_readings(raw, model, ANOMALY_SPLIT, M.fit_anomaly_model(raw, ANOMALY_SPLIT, "city_key"))


def cursor_missed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per committed enrichment run, the readings it could not deliver because their file landed
    after the run started: the loss a time cursor causes, and the case for the file stream."""
    return cursor_missed_rows(read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "etl_runs"))


def deliver_missed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver what committed enrichment runs passed over to a new catalog table and export, repeat the
    repair, which adds nothing, and return what the table holds."""
    log, delivery = _delivery(spark, data_dir, "missed")
    for _ in range(2):
        deliver_missed(spark, *_inputs(spark, data_dir), log, delivery)
    return spark.table(delivery.catalog_table).select(*ENRICHED_COLUMNS)


DELIVER_MISSED_READINGS_SQL = f"""
WITH runs AS (SELECT CAST(window_start AS TIMESTAMP) AS s, CAST(window_end AS TIMESTAMP) AS u, CAST(started_at AS TIMESTAMP) AS st
              FROM etl_runs WHERE job = 'readings_enrich' AND lower(trim(status)) = 'committed'),
     r AS (SELECT *, {SQL_STAMP} AS stamp FROM {SQL_TYPED} x)
SELECT r.name, r.city, r.v AS temperature, r.device_id, g.status, r.t AS created_at
FROM r JOIN sensors g ON r.device_id = g.device_id
WHERE r.stamp IS NOT NULL AND r.t < (SELECT max(u) FROM runs) AND NOT EXISTS (
    SELECT 1 FROM runs WHERE r.t >= runs.s AND r.t < runs.u AND r.stamp >= date_trunc('second', runs.s) AND r.stamp <= runs.st
    AND (g.created_at IS NULL OR CAST(g.created_at AS TIMESTAMP) <= runs.st))
"""


def scheduled_batch_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all readings as CSV files by day, run the weekly cycles over them and the offers to a new registry,
    and return what the catalog table holds."""
    work = scratch_dir(spark, "schedule")
    relayout_by_batch(read_table(spark, data_dir, "readings"), f"{work}/landing", unit="day", compressed=True)
    log, offers = RunLog(spark, f"{work}/runs"), read_table(spark, data_dir, "registry_offers")
    delivery = Delivery(f"{work}/staging", catalog_table=work.rsplit("/", 1)[1].replace("-", "_"),
                        catalog_location=f"{work}/table", export_path=f"{work}/export")
    for end in CYCLE_ENDS:
        run_cycle(spark, f"{work}/landing", offers, f"{work}/registry", f"{work}/state", log, delivery, end)
    return spark.table(delivery.catalog_table).select(*ENRICHED_COLUMNS, CYCLE_COLUMN)


SCHEDULED_BATCH_FLOW_SQL = f"""
WITH devices AS (SELECT device_id, arg_min(coalesce(status, '\0'), (offered_at, offer_id)) AS status, min(offered_at) AS offered_at
                 FROM registry_offers WHERE device_id IS NOT NULL GROUP BY 1),
     cycles AS (SELECT unnest([{", ".join(f"TIMESTAMP '{end}'" for end in CYCLE_ENDS)}]) AS cycle_end)
SELECT r.name, r.city, r.v AS temperature, r.device_id, nullif(d.status, '\0') AS status, r.t AS created_at,
       (SELECT min(cycle_end) FROM cycles WHERE cycle_end > r.stamp AND cycle_end > CAST(d.offered_at AS TIMESTAMP)) AS cycle_end
FROM (SELECT *, {SQL_STAMP} AS stamp FROM {SQL_TYPED} x) r JOIN devices d ON r.device_id = d.device_id
WHERE r.t IS NOT NULL AND r.stamp < TIMESTAMP '{CYCLE_ENDS[-1]}' AND d.offered_at < TIMESTAMP '{CYCLE_ENDS[-1]}'
"""


CURSOR_MISSED_READINGS_SQL = f"""
WITH runs AS (SELECT run_id, CAST(window_start AS TIMESTAMP) AS s, CAST(window_end AS TIMESTAMP) AS u,
                     CAST(started_at AS TIMESTAMP) AS st
              FROM etl_runs WHERE job = 'readings_enrich' AND lower(trim(status)) = 'committed'),
     r AS (SELECT source_file, t, {SQL_STAMP} AS stamp FROM {SQL_TYPED} x)
SELECT run_id, s AS window_start, u AS window_end, count(*) AS n_missed_rows,
       count(DISTINCT source_file) AS n_missed_files
FROM r JOIN runs ON r.t >= runs.s AND r.t < runs.u
WHERE r.stamp IS NOT NULL AND NOT (r.stamp >= date_trunc('second', runs.s) AND r.stamp <= runs.st)
GROUP BY 1, 2, 3
"""
