"""The scheduled batch flow: register offered devices, enrich landed readings and deliver them, cycle by cycle.

No time cursor decides what is new, but ledgers do: the files that earlier cycles read and the devices that
they knew. A file that lands late is read by the next cycle, whatever times it holds. A reading whose device
isn't registered yet waits, and is delivered by the cycle that registers the device. Each cycle writes its
part of the ledgers, its waiting readings and its result to folders named by its run, which count once the
run is logged as committed. A cycle that died is repeated as a whole: it replaces its own rows in every sink.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.columns import DEFAULT_CURSOR, LANDED_STAMP_FORMAT, filename_stamp_text
from sensorflow.operators.enrich import ENRICHED_COLUMNS, ENRICHED_DDL, enrich_join, typed_for_enrichment
from sensorflow.operators.registry import REGISTRY_DDL
from sensorflow.plans.jobs import Delivery, RunLog, committed, now_utc
from sensorflow.plans.table_jobs import append_new_registry_rows
from sensorflow.session import path_exists, session_setting
from sensorflow.sinks.catalog import ensure_table
from sensorflow.sinks.files import LANDING_NULL, csv_export
from sensorflow.sinks.jdbc import ensure_jdbc_table, jdbc_append, jdbc_delete_range
from sensorflow.sources.files import csv_scan

JOB = "scheduled_flow"
CYCLE_COLUMN = "cycle_end"
WAITING_DDL = "name STRING, city STRING, temperature FLOAT, device_id STRING, created_at TIMESTAMP"


class Ledger:
    """What committed cycles left in a folder: a part of each named table for every run."""

    def __init__(self, spark: SparkSession, path: str, runs: list[int]):
        self.spark, self.path, self.runs = spark, path.rstrip("/"), runs

    def read(self, name: str, schema: str) -> DataFrame:
        """The parts of all committed runs together."""
        parts = [f"{self.path}/{name}-{run}" for run in self.runs]
        return self.spark.read.schema(schema).parquet(*parts) if parts else self.spark.createDataFrame([], schema)

    def write(self, name: str, run: int, rows: DataFrame) -> DataFrame:
        """Store a run's part and return it as stored."""
        rows.write.mode("errorifexists").parquet(f"{self.path}/{name}-{run}")
        return self.spark.read.schema(rows.schema).parquet(f"{self.path}/{name}-{run}")


def landed_files(spark: SparkSession, landing: str, until: datetime) -> DataFrame:
    """Files (``path``) stamped before ``until``, by their own name or that of their batch folder."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.{csv,csv.gz}").load(landing)
    folder = F.regexp_extract("path", r"/batch_ts=(\d{8}_\d{6})/[^/]*$", 1)
    stamp = F.try_to_timestamp(F.coalesce(filename_stamp_text("path"), folder), F.lit(LANDED_STAMP_FORMAT))
    return files.select("path").where(stamp < F.lit(until))


def run_cycle(spark: SparkSession, landing: str, offers: DataFrame, registry: str, state: str, log: RunLog,
              d: Delivery, until: datetime) -> int:
    """Run the cycle that ends at ``until`` and return the number of readings it delivered.

    Devices offered before ``until`` join the stored ``registry``; their first offer sets their status for
    good. Every reading of a file landed before ``until`` is then delivered once with its device's status, as
    soon as both are there. Readings without a readable time or a device are left out. ``state`` is the folder
    of the ledgers. A cycle that ends no later than one already committed does nothing.
    """
    done = log.read().where((F.col("job") == JOB) & committed()).select("run_id", "window_end").collect()
    since = max((row.window_end for row in done), default=datetime.fromisoformat(DEFAULT_CURSOR))
    if until <= since:
        return 0
    ledger, run, started = Ledger(spark, state, [row.run_id for row in done]), log.next_run_id(), now_utc()
    log.record(run, JOB, since, until, "running", None, started, None)
    try:
        if not path_exists(spark, registry):
            spark.createDataFrame([], REGISTRY_DDL).write.parquet(registry)
        append_new_registry_rows(spark, registry, offers.where(F.col("offered_at") < F.lit(until)))
        devices = spark.read.schema(REGISTRY_DDL).parquet(registry).select("device_id", "status")
        added = ledger.write("devices", run, devices.select("device_id").join(
            ledger.read("devices", "device_id STRING"), "device_id", "left_anti"))
        files = ledger.write("files", run, landed_files(spark, landing, until).join(
            ledger.read("files", "path STRING"), "path", "left_anti"))
        names = [row.path for row in files.collect()]
        fresh = spark.createDataFrame([], WAITING_DDL)
        if names:
            readings = typed_for_enrichment(csv_scan(spark, names, recursive=False, glob=None, null_value=LANDING_NULL))
            fresh = readings.where(F.col("created_at").isNotNull() & F.col("device_id").isNotNull())
        due = ledger.read("waiting", WAITING_DDL).join(added, "device_id", "left_semi")
        rows = ledger.write("rows", run, enrich_join(fresh.unionByName(due), devices).select(*ENRICHED_COLUMNS))
        ledger.write("waiting", run, fresh.join(devices, "device_id", "left_anti").select(*fresh.columns))
        deliver_cycle(spark, rows, d, until)
        n = rows.count()
    except Exception:
        log.record(run, JOB, since, until, "failed", None, started, now_utc())
        raise
    log.record(run, JOB, since, until, "committed", n, started, now_utc())
    return n


def deliver_cycle(spark: SparkSession, rows: DataFrame, d: Delivery, until: datetime) -> None:
    """Write a cycle's rows to every sink, replacing what an attempt at the same cycle left there."""
    rows = rows.withColumn(CYCLE_COLUMN, F.lit(until))
    ensure_table(spark, d.catalog_table, ENRICHED_DDL, d.catalog_location, CYCLE_COLUMN, "TIMESTAMP")
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        rows.select(*spark.table(d.catalog_table).columns).write.insertInto(d.catalog_table, overwrite=True)
    if d.jdbc_options and d.jdbc_table:
        if d.jdbc_create_sql:
            ensure_jdbc_table(spark, d.jdbc_options, d.jdbc_table, d.jdbc_create_sql)
        jdbc_delete_range(spark, d.jdbc_options, d.jdbc_table, until, until + timedelta(microseconds=1), ts=CYCLE_COLUMN)
        jdbc_append(rows, d.jdbc_options, d.jdbc_table)
    if d.export_path:
        csv_export(spark.table(d.catalog_table), d.export_path, (), CYCLE_COLUMN, until)
