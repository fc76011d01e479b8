"""Batch jobs that deliver enriched readings: incremental runs, retries and backfills.

A run works on a fixed half-open window [since, until): ``since`` is the end of the job's last
committed run (the cursor) and ``until`` is fixed before anything is read, so files landing during
the run are picked up by the next one. The run's rows are written once to a staging folder in the
shared checkpoint area; every sink then reads the staged rows, so a lost executor or a failed sink
never recomputes the join, and a retry redoes exactly the logged bounds. The run is logged as
committed only after every sink succeeded; any error is logged as a failed run and raised.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.columns import DEFAULT_CURSOR
from sensorflow.operators.enrich import ENRICHED_COLUMNS, ENRICHED_DDL, REPAIR_JOB, enriched_readings, missed_readings
from sensorflow.session import path_exists
from sensorflow.sinks.catalog import PARTITION_COLUMN, ensure_table, replace_range, table_append
from sensorflow.sinks.files import csv_export
from sensorflow.sinks.jdbc import ensure_jdbc_table, jdbc_append, jdbc_delete_range

RUN_LOG_SCHEMA = ("run_id BIGINT, job STRING, window_start TIMESTAMP, window_end TIMESTAMP, status STRING, "
                  "rows_written BIGINT, started_at TIMESTAMP, finished_at TIMESTAMP")


UNCOMMITTED = ("failed", "running")


def committed(col: str = "status") -> F.Column:
    return F.lower(F.trim(F.col(col))) == "committed"


def cursors(run_log: DataFrame, jobs: tuple[str, ...] = ("readings_enrich",), default: str = DEFAULT_CURSOR) -> DataFrame:
    """Each job's high-water mark: the latest window end of its committed runs, else ``default``.

    Jobs named in ``jobs`` get a row even when the log has never seen them.
    """
    spark = run_log.sparkSession
    per_job = run_log.groupBy("job").agg(
        F.max(F.when(committed(), F.col("window_end"))).alias("_last"),
        F.count(F.when(committed(), F.lit(1))).alias("n_committed"))
    wanted = spark.createDataFrame([(j,) for j in jobs], "job STRING")
    allj = per_job.join(wanted, "job", "full")
    return allj.select("job", F.coalesce("_last", F.lit(default).cast("timestamp")).alias("since"),
                       F.coalesce("n_committed", F.lit(0)).cast("long").alias("n_committed"))


def latest_failed_run(run_log: DataFrame, job: str, states: tuple[str, ...] = ("failed",)) -> DataFrame:
    """The job's run with the highest id whose latest logged state is still one of ``states``."""
    return _open_runs(run_log, job, states).orderBy(F.col("run_id").desc()).limit(1)


def _open_runs(run_log: DataFrame, job: str, states: tuple[str, ...]) -> DataFrame:
    runs = run_log.where(F.col("job") == job)
    state = F.struct(F.coalesce("finished_at", "started_at").alias("at"),
                     committed().cast("int").alias("done"), "status", "window_start", "window_end")
    latest = runs.groupBy("run_id").agg(F.max(state).alias("s"))
    return latest.where(F.lower(F.trim(F.col("s.status"))).isin(*states)).select(
        "run_id", F.col("s.window_start").alias("window_start"), F.col("s.window_end").alias("window_end"))


class RunLog:
    """An append-only log of run states kept as a Parquet table in a shared folder."""

    def __init__(self, spark: SparkSession, path: str, seed: DataFrame | None = None):
        self.spark = spark
        self.path = path
        if seed is not None and not self._exists():
            seed.select(*[c.split()[0] for c in RUN_LOG_SCHEMA.split(", ")]).write.mode("append").parquet(path)

    def _exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self._exists():
            return self.spark.createDataFrame([], RUN_LOG_SCHEMA)
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.path)

    def cursor(self, job: str, default: str = DEFAULT_CURSOR) -> datetime:
        return cursors(self.read(), (job,), default).where(F.col("job") == job).first()["since"]

    def next_run_id(self) -> int:
        m = self.read().agg(F.max("run_id")).first()[0]
        return (m or 0) + 1

    def record(self, run_id: int, job: str, start: datetime, end: datetime, status: str,
               rows_written: int | None, started_at: datetime, finished_at: datetime | None) -> None:
        row = [(run_id, job, start, end, status, rows_written, started_at, finished_at)]
        self.spark.createDataFrame(row, RUN_LOG_SCHEMA).write.mode("append").parquet(self.path)


@dataclass
class Delivery:
    """Where enriched rows go. Any sink left as None is skipped."""

    staging_root: str
    catalog_table: str | None = None
    catalog_location: str | None = None
    jdbc_options: dict | None = None
    jdbc_table: str | None = None
    jdbc_create_sql: str | None = None
    export_path: str | None = None


def now_utc() -> datetime:
    """The current time as a naive UTC timestamp (the session time zone is UTC)."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def ensure_targets(spark: SparkSession, d: Delivery) -> None:
    """Create missing target tables, keeping existing data."""
    if d.catalog_table:
        ensure_table(spark, d.catalog_table, ENRICHED_DDL, d.catalog_location)
    if d.jdbc_options and d.jdbc_table and d.jdbc_create_sql:
        ensure_jdbc_table(spark, d.jdbc_options, d.jdbc_table, d.jdbc_create_sql)


def _new_folder(d: Delivery, purpose: str) -> str:
    """A folder under the staging root that no earlier attempt used."""
    return f"{d.staging_root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def stage(rows: DataFrame, d: Delivery, run_id: int) -> tuple[DataFrame, int]:
    """Write a run's rows once to a new staging folder and read them back (cuts lineage).

    The row count is observed while the rows are written, so counting costs no extra pass.
    """
    path = _new_folder(d, f"run-{run_id}")
    seen = Observation(f"staged_{run_id}")
    rows.select(*ENRICHED_COLUMNS).observe(seen, F.count(F.lit(1)).alias("rows")) \
        .write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.parquet(path), int(seen.get["rows"])


def deliver(spark: SparkSession, staged: DataFrame, d: Delivery, start: datetime, end: datetime,
            replace: bool) -> None:
    """Write staged rows to every configured sink, in order: catalog, JDBC, CSV export.

    With ``replace`` the window's rows are first removed from the catalog table and the JDBC table,
    so a redone run leaves each row exactly once.
    """
    if d.catalog_table:
        if replace:
            replace_range(spark, d.catalog_table, staged, start, end, _new_folder(d, "replace"))
        else:
            table_append(staged, d.catalog_table)
    if d.jdbc_options and d.jdbc_table:
        if replace:
            jdbc_delete_range(spark, d.jdbc_options, d.jdbc_table, start, end)
        jdbc_append(staged, d.jdbc_options, d.jdbc_table)
    if d.export_path and d.catalog_table:
        csv_export(spark.table(d.catalog_table), d.export_path)


def _run_window(spark: SparkSession, raw: DataFrame, sensors: DataFrame, log: RunLog, d: Delivery,
                job: str, run_id: int, start: datetime, end: datetime, replace_until: datetime | None = None,
                filter_registry: bool = False) -> int:
    """Deliver [start, end); with ``replace_until`` the sinks' rows from ``start`` up to there are removed first."""
    started = now_utc()
    log.record(run_id, job, start, end, "running", None, started, None)
    try:
        ensure_targets(spark, d)
        rows = enriched_readings(raw, sensors, start, end, select_files=True, filter_registry=filter_registry)
        staged, n = stage(rows, d, run_id)
        if n > 0 or replace_until:
            deliver(spark, staged, d, start, replace_until or end, replace=bool(replace_until))
    except Exception:
        log.record(run_id, job, start, end, "failed", None, started, now_utc())
        raise
    log.record(run_id, job, start, end, "committed", n, started, now_utc())
    return n


def run_incremental_enrich(spark: SparkSession, raw: DataFrame, sensors: DataFrame, log: RunLog,
                           d: Delivery, until: datetime, job: str = "readings_enrich",
                           filter_registry: bool = False) -> int:
    """Enrich and deliver readings created since the job's cursor and before ``until``.

    Rows that an uncommitted run left at or after the cursor are replaced, so that each reading is
    delivered once. Returns the number of delivered rows; when it is zero and no such run is logged,
    nothing is written to the sinks.
    """
    start = log.cursor(job)
    left = _open_runs(log.read(), job, UNCOMMITTED).where(F.col("window_end") > F.lit(start)).agg(F.max("window_end")).first()[0]
    return _run_window(spark, raw, sensors, log, d, job, log.next_run_id(), start, until,
                       replace_until=max(left, until) if left else None, filter_registry=filter_registry)


def retry_failed_run(spark: SparkSession, raw: DataFrame, sensors: DataFrame, log: RunLog, d: Delivery,
                     job: str = "readings_enrich", states: tuple[str, ...] = UNCOMMITTED) -> int | None:
    """Redo the job's latest failed run with the bounds it logged (not the clock).

    What the failed attempt left for those bounds is removed first, so every sink holds each row
    exactly once; retrying again changes nothing. A run still logged as running counts as failed: only
    one run of a job is active at a time, so its process was killed. Returns None when no such run is
    left, or when a later run has committed its window; ``states`` names the states that count as failed.
    """
    failed = latest_failed_run(log.read(), job, states).first()
    if failed is None or failed["window_end"] <= log.cursor(job):
        return None
    return _run_window(spark, raw, sensors, log, d, job, failed["run_id"], failed["window_start"],
                       failed["window_end"], replace_until=failed["window_end"])


def backfill(spark: SparkSession, raw: DataFrame, sensors: DataFrame, d: Delivery, start: datetime,
             end: datetime, run_id: int) -> int:
    """Rebuild the enriched rows of [start, end) and replace that range in the catalog table."""
    ensure_targets(spark, d)
    rows = enriched_readings(raw, sensors, start, end, select_files=True)
    staged, n = stage(rows, d, run_id)
    replace_range(spark, d.catalog_table, staged, start, end, _new_folder(d, "replace"))
    if d.export_path:
        csv_export(spark.table(d.catalog_table), d.export_path)
    return n


# Earlier than every reading: a repair takes in all that runs before it passed over. Python reads no times of year 1 back.
ALL_TIME = datetime(2, 1, 1)


def _rows_by_day(rows: DataFrame) -> dict[date, int]:
    """Number of rows for each day of their creation."""
    return {row.day: row["count"] for row in rows.groupBy(F.to_date("created_at").alias("day")).count().collect()}


def deliver_missed(spark: SparkSession, raw: DataFrame, sensors: DataFrame, log: RunLog, d: Delivery,
                   job: str = "readings_enrich") -> int:
    """Append the enriched readings that committed runs passed over, because their file landed or their
    sensor was registered only after the run, and return their number.

    The repair is logged as a run over all time up to the last committed window, so the next repair finds
    nothing of it. A repair that was killed is finished first: it staged its rows, and how many rows each
    day of the catalog table held, before it appended anything. Days that have grown since by their staged
    rows are done, unchanged ones are appended, and any other count stops the job for a backfill.
    """
    left = _open_runs(log.read(), REPAIR_JOB, UNCOMMITTED).orderBy(F.col("run_id").desc()).first()
    if left:
        run_id, end = left["run_id"], left["window_end"]
        started = log.read().where((F.col("run_id") == run_id) & (F.col("job") == REPAIR_JOB)).agg(F.min("started_at")).first()[0]
    else:
        run_id, end, started = log.next_run_id(), log.cursor(job), now_utc()
        log.record(run_id, REPAIR_JOB, ALL_TIME, end, "running", None, started, None)
    ensure_targets(spark, d)
    folder = f"{d.staging_root.rstrip('/')}/repair-{run_id}"
    if not path_exists(spark, f"{folder}/rows/_SUCCESS"):
        missed_readings(raw, sensors, log.read(), started, job).write.mode("overwrite").parquet(f"{folder}/rows")
    staged = spark.read.parquet(f"{folder}/rows")
    missed = _rows_by_day(staged)
    held = spark.table(d.catalog_table).where(F.col(PARTITION_COLUMN).isin(list(missed)) & (F.col("created_at") < F.lit(end)))
    has = _rows_by_day(held)
    if not path_exists(spark, f"{folder}/before/_SUCCESS"):
        spark.createDataFrame(list(has.items()), "day date, n long").write.mode("overwrite").parquet(f"{folder}/before")
    had = {row.day: row.n for row in spark.read.parquet(f"{folder}/before").collect()}
    grown = {day: has.get(day, 0) - had.get(day, 0) for day in missed}
    if any(grown[day] not in (0, n) for day, n in missed.items()):
        raise RuntimeError(f"repair {run_id} was cut off within a day, or another job wrote to it: backfill up to {end}")
    todo = [day for day in missed if grown[day] == 0]
    if todo:
        table_append(staged.where(F.to_date("created_at").isin(todo)), d.catalog_table)
    if missed and d.jdbc_options and d.jdbc_table:
        if left:
            jdbc_delete_range(spark, d.jdbc_options, d.jdbc_table, ALL_TIME, end)
            staged = spark.table(d.catalog_table).where(F.col("created_at") < F.lit(end)).select(*ENRICHED_COLUMNS)
        jdbc_append(staged, d.jdbc_options, d.jdbc_table)
    if missed and d.export_path:
        csv_export(spark.table(d.catalog_table), d.export_path)
    n = sum(missed.values())
    log.record(run_id, REPAIR_JOB, ALL_TIME, end, "committed", n, started, now_utc())
    return n
