"""Enrichment of readings with their sensor's registry status.

The registry is a dimension table: the join is an inner equi-join on ``device_id``, which drops
NULL and unknown devices and keeps repeated readings and inactive sensors. Join strategy is left to
Catalyst and adaptive execution: a registry under the broadcast threshold is broadcast after its
size is measured at runtime, a larger one is shuffled and hot devices are split by the skew-join
rule. Nothing about the registry's size is assumed.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.columns import LANDED_STAMP_FORMAT, filename_timestamp, parse_temperature, parse_timestamp

REPAIR_JOB = "readings_repair"
ENRICHED_COLUMNS = ["name", "city", "temperature", "device_id", "status", "created_at"]
ENRICHED_DDL = ("name STRING, city STRING, temperature FLOAT, device_id STRING, status STRING, "
                "created_at TIMESTAMP")


def select_landed_files(raw: DataFrame, since=None) -> DataFrame:
    """Rows of correctly named landed files, optionally only those stamped at/after ``since``. Landings
    in one folder per batch second carry the stamp in ``batch_ts`` instead of the file name.

    The comparison is against ``since`` cut to the whole second, because file stamps have no
    fraction; the row-level time filter decides the rest.
    """
    stamp = F.try_to_timestamp("batch_ts", F.lit(LANDED_STAMP_FORMAT)) if "batch_ts" in raw.columns else filename_timestamp("source_file")
    if since is None:
        return raw.where(stamp.isNotNull())
    return raw.where(stamp >= F.date_trunc("second", F.lit(since).cast("timestamp")))


def filter_since(df: DataFrame, ts: str, since, until=None) -> DataFrame:
    """Keep since <= ts < until; NULL times never qualify."""
    cond = F.col(ts) >= F.lit(since).cast("timestamp")
    if until is not None:
        cond = cond & (F.col(ts) < F.lit(until).cast("timestamp"))
    return df.where(cond)


def created_between_days(raw: DataFrame, since, until=None) -> DataFrame:
    """Drop rows whose ``created_at`` text can't fall in [since, until), so that the scan skips old data.

    Every time that can be read starts with its date, so texts sort by day; the exact bounds stay with
    the typed column.
    """
    rows = raw.where(F.col("created_at") >= str(since)[:10])
    if until is None:
        return rows
    return rows.where(F.col("created_at") < (date.fromisoformat(str(until)[:10]) + timedelta(days=1)).isoformat())


def enrich_join(readings: DataFrame, sensors: DataFrame, key: str = "device_id") -> DataFrame:
    """Inner join of typed readings to registry status on ``key``."""
    return readings.join(sensors.select(key, "status"), key, "inner")


def project_enriched(joined: DataFrame) -> DataFrame:
    """The six delivered columns, in the delivered order."""
    return joined.select(*ENRICHED_COLUMNS)


def typed_for_enrichment(raw: DataFrame) -> DataFrame:
    return raw.select("name", "city", parse_temperature("temperature").alias("temperature"),
                      "device_id", parse_timestamp("created_at").alias("created_at"))


def enriched_readings(raw: DataFrame, sensors: DataFrame, since, until=None,
                      select_files: bool = True, filter_registry: bool = False) -> DataFrame:
    """Readings created in [since, until) with their sensor status.

    ``select_files`` reads only correctly named files stamped at/after ``since`` (the batch job's
    file selection); ``filter_registry`` also drops registry rows created before ``since``, which
    loses every reading of sensors registered earlier and is therefore off by default.
    """
    src = select_landed_files(raw, since) if select_files else raw
    typed = filter_since(typed_for_enrichment(created_between_days(src, since, until)), "created_at", since, until)
    registry = filter_since(sensors, "created_at", since) if filter_registry else sensors
    return project_enriched(enrich_join(typed, registry))


def stage_counts(raw: DataFrame, sensors: DataFrame, since, until) -> DataFrame:
    """Rows at each stage of one enrichment run: new readings, registry rows, joined rows.

    One scan and one join produce all three counts in a single aggregate.
    """
    src = select_landed_files(raw, since)
    typed = filter_since(typed_for_enrichment(created_between_days(src, since, until)), "created_at", since, until)
    # Count readings and joined rows in one pass: a left join keeps every reading once when it has
    # no match, and the matched flag counts one joined row per matching registry row.
    reg = sensors.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("_matches"))
    both = typed.select("device_id").join(reg, "device_id", "left")
    counts = both.agg(F.count(F.lit(1)).alias("readings"),
                      F.coalesce(F.sum("_matches"), F.lit(0)).cast("long").alias("joined"))
    reading_rows = counts.select(F.explode(F.array(
        F.struct(F.lit("readings").alias("stage"), F.col("readings").cast("long").alias("n_rows")),
        F.struct(F.lit("joined").alias("stage"), F.col("joined").alias("n_rows")))).alias("s")).select("s.*")
    sensor_rows = sensors.agg(F.lit("sensors").alias("stage"), F.count(F.lit(1)).cast("long").alias("n_rows"))
    return reading_rows.unionByName(sensor_rows)


def _committed(runs: DataFrame, *jobs: str) -> DataFrame:
    return runs.where(F.col("job").isin(*jobs) & (F.lower(F.trim(F.col("status"))) == "committed"))


def _window_hours(runs: DataFrame, lo: datetime, hi: datetime) -> DataFrame:
    """A row for each hour between ``lo`` and ``hi`` that a run's window touches, as ``_hour``."""
    first = F.greatest(F.date_trunc("hour", "window_start"), F.date_trunc("hour", F.lit(lo)))
    last = F.least(F.date_trunc("hour", F.col("window_end") - F.expr("INTERVAL 1 MICROSECOND")), F.date_trunc("hour", F.lit(hi)))
    return runs.where(first <= last).select("run_id", "window_start", "window_end", "started_at", F.explode(
        F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("_hour"))


def _unsettled(raw: DataFrame, as_of: datetime, end: datetime | None, sensors: DataFrame, repairs: DataFrame) -> tuple[datetime | None, int]:
    """The first creation time before ``end`` in files landed by ``as_of``, and how many times of files the last
    repair left open. It left none that it could read, unless a sensor was registered after it.

    A file's rows share few creation times, so each is parsed once, not once a row.
    """
    times = raw.groupBy("source_file", "created_at").agg(F.count(F.lit(1)).alias("n")).select(
        F.when(F.col("n") > 0, parse_timestamp("created_at")).alias("t"),
        F.when(F.col("n") > 0, filename_timestamp("source_file")).alias("landed"))
    due = times.where((F.col("landed") <= F.lit(as_of)) & (F.col("t") < F.lit(end).cast("timestamp")))
    registered = sensors.agg(F.max("created_at")).first()[0]
    last = repairs.orderBy(F.col("started_at").desc()).limit(1).where(F.lit(registered).isNull() | (F.col("started_at") >= F.lit(registered)))
    settled = ((F.col("t") >= F.col("window_start")) & (F.col("t") < F.col("window_end"))
               & (F.col("landed") >= F.date_trunc("second", "window_start")) & (F.col("landed") <= F.col("started_at")))
    found = due.join(F.broadcast(last.select("run_id", "window_start", "window_end", "started_at")), settled, "left").agg(
        F.min("t").alias("first"), F.count(F.when(F.col("run_id").isNull(), F.lit(1))).alias("n_open")).first()
    return found["first"], found["n_open"]


def missed_readings(raw: DataFrame, sensors: DataFrame, runs: DataFrame, as_of: datetime,
                    job: str = "readings_enrich", repair_job: str = REPAIR_JOB) -> DataFrame:
    """Enriched readings that committed runs of ``job`` passed over and no committed repair delivered.

    A run delivers a reading with a sensor's status if the reading was created in its window and, when the
    run started, the file had landed (stamped within or after the window) and the sensor was registered.
    What no run delivered is missed, up to the end of the last window: later readings are the next run's.
    Files that land and sensors registered after ``as_of``, the start of the repair, are left to the next one.
    Every reading and sensor with equal device ids count as one pair, so repeats are kept.
    """
    end = _committed(runs, job).agg(F.max("window_end")).first()[0]
    typed = raw.select(
        "name", "city", parse_temperature("temperature").alias("temperature"), "device_id",
        parse_timestamp("created_at").alias("created_at"), filename_timestamp("source_file").alias("_landed"))
    due = typed.where((F.col("_landed") <= F.lit(as_of)) & (F.col("created_at") < F.lit(end).cast("timestamp")))
    known = sensors.where(F.col("created_at").isNull() | (F.col("created_at") <= F.lit(as_of)))
    pairs = due.join(known.select("device_id", "status", F.col("created_at").alias("_registered")), "device_id")
    first, n_open = _unsettled(raw, as_of, end, known, _committed(runs, repair_job))
    if not n_open:
        return project_enriched(pairs.where(F.lit(False)))
    hours = _window_hours(_committed(runs, job, repair_job), first, end)
    delivered = (
        (F.date_trunc("hour", "created_at") == F.col("_hour"))
        & (F.col("created_at") >= F.col("window_start")) & (F.col("created_at") < F.col("window_end"))
        & (F.col("_landed") >= F.date_trunc("second", "window_start")) & (F.col("_landed") <= F.col("started_at"))
        & (F.col("_registered").isNull() | (F.col("_registered") <= F.col("started_at"))))
    return project_enriched(pairs.join(hours, delivered, "left_anti"))


def cursor_missed_rows(raw: DataFrame, runs: DataFrame, job: str = "readings_enrich") -> DataFrame:
    """Per committed run of ``job``: readings created inside its window that the run could not
    select because their file was not there yet (stamped after the run started) or was stamped
    before the window. Later runs start after the window, so a time cursor never delivers them.

    The range condition "created_at in [window_start, window_end)" becomes an equi-join on the hour:
    each run window, clipped to the span of the readings' times, expands to the hours it covers
    (a table bounded by that span), each reading carries its hour, and the exact bounds are checked
    after the join. No reading is paired with every run.
    """
    # A file's rows share few creation times. Conditions name the count so that they stay above the
    # grouping and each time and stamp is parsed once.
    times = raw.groupBy("source_file", "created_at").agg(F.count(F.lit(1)).alias("n"))
    r = (times.select("source_file", F.when(F.col("n") > 0, parse_timestamp("created_at")).alias("t"),
                      F.when(F.col("n") > 0, filename_timestamp("source_file")).alias("stamp"), "n")
         .where(F.col("t").isNotNull() & F.col("stamp").isNotNull()))
    span = r.agg(F.min("t").alias("lo"), F.max("t").alias("hi")).first()
    if span["lo"] is None:
        return r.sparkSession.createDataFrame(
            [], "run_id BIGINT, window_start TIMESTAMP, window_end TIMESTAMP, n_missed_rows BIGINT, "
                "n_missed_files BIGINT")
    hours = _window_hours(_committed(runs, job), span["lo"], span["hi"])
    joined = r.withColumn("_hour", F.date_trunc("hour", "t")).join(hours, "_hour")
    selectable = (F.col("stamp") >= F.date_trunc("second", "window_start")) & (F.col("stamp") <= F.col("started_at"))
    missed = joined.where((F.col("t") >= F.col("window_start")) & (F.col("t") < F.col("window_end")) & ~selectable)
    per_file = missed.groupBy("run_id", "window_start", "window_end", "source_file").agg(
        F.sum("n").alias("n"))
    return per_file.groupBy("run_id", "window_start", "window_end").agg(
        F.sum("n").alias("n_missed_rows"), F.count(F.lit(1)).alias("n_missed_files"))
