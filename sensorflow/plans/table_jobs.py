"""Jobs that write the results of the registered questions to storage.

Each job takes its inputs as DataFrames and its targets as paths or writer functions, writes with
Spark's writers, and is safe to rerun: outputs are replaced by partition or staged and swapped, and
run-logged merges skip windows already committed.
"""

from __future__ import annotations

from datetime import datetime
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.columns import filename_timestamp, format_timestamp
from sensorflow.operators import observations as O
from sensorflow.operators import readings as R
from sensorflow.operators import registry as G
from sensorflow.plans.jobs import RunLog, committed, now_utc
from sensorflow.session import scratch_dir
from sensorflow.sinks.files import csv_landing, write_partitioned_parquet


def format_stamp(at: datetime) -> str:
    """A time as digits that can stand in a folder's name."""
    return f"{at:%Y%m%d%H%M%S%f}"


LANDED_COLUMNS = ["name", "city", "temperature", "device_id", "created_at"]


def split_quarantine(raw: DataFrame, clean_path: str, quarantine_path: str) -> dict[str, int]:
    """Write clean readings and quarantined readings (with their reason) to separate tables.

    The tagged rows are staged once in a new folder under the shared checkpoint root, so both
    outputs come from the same single pass over the input.
    """
    spark = raw.sparkSession
    tagged = R.quarantine_reasons(raw)
    staged_path = scratch_dir(spark, "quarantine-stage")
    tagged.write.mode("errorifexists").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    staged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    staged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    counts = {r.reason: r["count"] for r in staged.groupBy("reason").count().collect()}
    return {"clean": counts.pop(None, 0), "quarantined": sum(counts.values())}


def relayout_by_batch(raw: DataFrame, landing_dir: str, unit: str = "second", compressed: bool = False) -> DataFrame:
    """Land rows of correctly named files as headed CSV, one folder per batch second.

    A larger ``unit``, such as an hour or a day, cuts the folders' stamps to it and gives fewer, larger files.
    Returns the files that were skipped (bad names, impossible stamps) with their row counts.
    """
    landed = raw.where(filename_timestamp("source_file").isNotNull()).select(
        *LANDED_COLUMNS, format_timestamp(F.date_trunc(unit, filename_timestamp("source_file")), "stamp").alias("batch_ts"))
    csv_landing(landed, landing_dir, mode="overwrite", compressed=compressed)
    return (raw.where(filename_timestamp("source_file").isNull())
            .groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows")))


def land_generated_readings(generated: DataFrame, landing_dir: str) -> None:
    """Land generated readings as headed CSV, one folder per batch, named by its time to the second."""
    stamped = generated.withColumn(
        "batch_ts", format_timestamp(F.col("created_at").cast("timestamp"), "stamp"))
    csv_landing(stamped.select(*LANDED_COLUMNS, "batch_ts"), landing_dir)


def with_row_defaults(rows: DataFrame, order: list[str], last_id: int, now: datetime,
                      id_col: str = "id", ts_col: str = "created_at") -> DataFrame:
    """Give new registry rows increasing ids after ``last_id`` and, where missing, a creation time."""
    numbered = G.assign_sequential_ids(rows, order, last_id, name=id_col)
    return numbered.withColumn(ts_col, F.coalesce(F.col(ts_col), F.lit(now).cast("timestamp")))


def register_missing(registry: DataFrame, candidates: DataFrame, now: datetime | None = None) -> DataFrame:
    """Registry rows to append for candidate devices the registry lacks (like an insert that
    ignores known keys). Existing rows never change; new ids follow the candidates' own order."""
    known = registry.where(F.col("device_id").isNotNull()).select("device_id").distinct()
    fresh = candidates.where(F.col("device_id").isNotNull()).join(known, "device_id", "left_anti")
    last = registry.agg(F.max("id")).first()[0] or 0
    out = with_row_defaults(fresh.withColumnRenamed("id", "_candidate_id"), ["_candidate_id"], int(last),
                            now or datetime(1970, 1, 1))
    return out.select(*G.REGISTRY_COLUMNS)


def append_new_registry_rows(spark: SparkSession, registry_path: str, offers: DataFrame) -> int:
    """Append to a stored registry only the devices it lacks, first offer winning.

    One writer at a time: the new rows are computed against the registry as stored and appended;
    running it again with the same offers appends nothing.
    """
    registry = spark.read.parquet(registry_path)
    new_rows = G.insert_if_absent(registry, offers)
    staged = scratch_dir(spark, "registry-new")
    new_rows.write.mode("errorifexists").parquet(staged)
    new_rows = spark.read.parquet(staged)
    n = new_rows.count()
    if n:
        new_rows.select(*registry.columns).write.mode("append").parquet(registry_path)
    return n


def merge_registry(spark: SparkSession, registry_path: str, offers: DataFrame) -> None:
    """Update matched registry rows from their latest offer and insert new devices, in one merge.

    The merged registry is first written to a new folder under the shared checkpoint root and then
    replaces the stored one, so the stored table is never read and overwritten by the same job.
    """
    registry = spark.read.parquet(registry_path)
    staging_path = scratch_dir(spark, "registry-merge")
    G.upsert_latest(registry, offers).write.mode("errorifexists").parquet(staging_path)
    spark.read.parquet(staging_path).write.mode("overwrite").parquet(registry_path)


def merge_daily_run(spark: SparkSession, raw: DataFrame, table_path: str, log: RunLog, start: datetime,
                    end: datetime, job: str = "daily_city_temperature") -> bool:
    """Merge the valid readings of [start, end) into the daily city table, partitioned by day.

    The window's own statistics are stored first, next to the table in ``<table_path>_windows``, one folder
    for each day and window; a window that is run again replaces its own. Every touched day of the table is
    then built from the statistics of all its windows, so a run that died at any point can be repeated. Other
    days stay, and a window already committed for this job is skipped. Returns whether the run merged.
    """
    runs = log.read()
    done = runs.where((F.col("job") == job) & committed() & (F.col("window_start") == F.lit(start))
                      & (F.col("window_end") == F.lit(end))).limit(1).count()
    if done:
        return False
    started, run_id = now_utc(), log.next_run_id()
    log.record(run_id, job, start, end, "running", None, started, None)
    typed = R.with_types(raw)
    window = typed.where((F.col("t") >= F.lit(start)) & (F.col("t") < F.lit(end))).select(*R.RAW_COLUMNS)
    name = f"{format_stamp(start)}-{format_stamp(end)}"
    staged = scratch_dir(spark, "daily-window")
    R.daily_city_partials(window).withColumn("run_window", F.lit(name)).write.mode("errorifexists").parquet(staged)
    own, windows = spark.read.parquet(staged), f"{table_path.rstrip('/')}_windows"
    n = own.count()
    if n:
        write_partitioned_parquet(own, windows, ["day", "run_window"])
        touched = spark.read.schema(own.schema).parquet(windows).join(own.select("day").distinct(), "day", "left_semi")
        write_partitioned_parquet(R.combine_daily_partials(touched), table_path, "day")
    log.record(run_id, job, start, end, "committed", n, started, now_utc())
    return True


def write_observations_by_day(messages: DataFrame, path: str) -> None:
    """Store parsed observations as Parquet partitioned by ingest day; rewriting a day replaces
    only that day's partition."""
    obs = O.with_ingest_date(O.parse_messages(messages, keep=[]))
    write_partitioned_parquet(obs, path, "ingest_date")


def route_responses(responses: DataFrame, publish: Callable[[DataFrame], None], unpublished_path: str,
                    rejected_path: str | None = None) -> None:
    """Publish stamped responses and keep the rest apart.

    ``publish`` receives ``response_id, ingest_time, value`` (for Kafka:
    ``lambda df: kafka_sink(df, servers, topic)``, which returns after producers flushed). Responses
    that cannot be published are written to ``unpublished_path``; with ``rejected_path`` the
    validation outcome of every response that is not a usable observation is written there too.
    """
    publish(O.stamp_responses(responses))
    O.unpublished_responses(responses).write.mode("overwrite").parquet(unpublished_path)
    if rejected_path:
        O.validate_responses(responses).where(F.col("outcome") != "ok").write.mode("overwrite").parquet(
            rejected_path)


def lookup_device(rows: DataFrame, city_devices: DataFrame, strict: bool = True) -> DataFrame:
    """Give each row its city's primary device; with ``strict`` an unknown city fails the job.

    The lookup has one row per city; the planner broadcasts it after checking its size.
    """
    out = rows.join(city_devices.select("city", F.col("device_id").alias("_device")), "city", "left")
    if strict:
        device = F.when(F.col("_device").isNull() & F.col("city").isNotNull(),
                        F.raise_error(F.concat(F.lit("unknown city: "), F.col("city")))).otherwise(F.col("_device"))
    else:
        device = F.col("_device")
    return out.withColumn("device_id", device.cast("string")).drop("_device")


def check_city_lookup(raw: DataFrame, city_devices: DataFrame, strict: bool) -> DataFrame:
    """The city lookup report; in strict mode, raise naming the unknown cities when there are any."""
    report = R.lookup_city_devices(raw, city_devices)
    if strict:
        message = R.unknown_cities_error(report)
        if message:
            raise ValueError(message)
    return report


__all__ = [
    "append_new_registry_rows", "check_city_lookup", "land_generated_readings",
    "lookup_device", "merge_daily_run", "merge_registry", "register_missing", "relayout_by_batch",
    "route_responses", "split_quarantine", "with_row_defaults", "write_observations_by_day",
]
