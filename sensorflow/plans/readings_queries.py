"""Query plans over the landed readings table (and the registry where needed).

Each function takes (spark, data_dir), reads the tables it needs from ``data_dir`` and returns a
DataFrame; those of jobs run the job into new folders first. The SQL constants are independent DuckDB formulations of the same questions over
tables registered under their own names; tests compare the two.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import readings as R
from sensorflow.operators import registry as G
from sensorflow.operators.enrich import enriched_readings, stage_counts as _stage_counts
from sensorflow.operators.sketches import heavy_hitters
from sensorflow.plans.jobs import ALL_TIME, RunLog
from sensorflow.plans.table_jobs import merge_daily_run, split_quarantine
from sensorflow.session import scratch_dir
from sensorflow.sources.files import read_table

# Parameters of the standard runs.
CURSOR = "2026-03-15 00:00:00"
UNTIL = "2026-03-22 00:00:00"
AS_OF = "2026-03-31 00:00:00"
SAMPLE_SEED = 20260301
SAMPLE_FRACTION = 0.01

# DuckDB building blocks: ISO local time parsing and number parsing with the same rules.
SQL_T = ("CASE WHEN regexp_full_match(created_at, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?') "
         "THEN try_cast(replace(created_at, 'T', ' ') AS TIMESTAMP) END")
SQL_V = ("CASE WHEN regexp_full_match(trim(temperature), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
         "THEN try_cast(trim(temperature) AS FLOAT) WHEN lower(trim(temperature)) = 'nan' THEN 'NaN'::FLOAT END")
SQL_TYPED = f"(SELECT *, {SQL_T} AS t, {SQL_V} AS v, lower(trim(city)) AS city_key FROM readings)"
SQL_VALID = f"(SELECT * FROM {SQL_TYPED} WHERE t IS NOT NULL AND v IS NOT NULL AND isfinite(v))"
SQL_STAMP = ("CASE WHEN regexp_full_match(regexp_extract(source_file, '[^/]*$'), 'fake_weather_\\d{8}_\\d{6}\\.csv') "
             "THEN try_strptime(regexp_extract(regexp_extract(source_file, '[^/]*$'), '\\d{8}_\\d{6}'), "
             "'%Y%m%d_%H%M%S') END")


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def _sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensors")


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading typed: creation time as a timestamp, temperature as a float, bad text NULL."""
    return R.parse_readings(_readings(spark, data_dir))


PARSE_READINGS_SQL = f"""
SELECT name, city, {SQL_V} AS temperature, device_id, {SQL_T} AS created_at, source_file FROM readings
"""


def readings_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings created in the week [2026-03-15, 2026-03-22)."""
    return R.readings_since(_readings(spark, data_dir), CURSOR, UNTIL)


READINGS_SINCE_SQL = f"""
SELECT name, city, {SQL_V} AS temperature, device_id, {SQL_T} AS created_at, source_file FROM readings
WHERE {SQL_T} >= TIMESTAMP '{CURSOR}' AND {SQL_T} < TIMESTAMP '{UNTIL}'
"""


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings created since 2026-03-15, from every file, with their sensor's status."""
    return enriched_readings(_readings(spark, data_dir), _sensors(spark, data_dir), CURSOR,
                             select_files=False)


ENRICH_READINGS_SQL = f"""
SELECT r.name, r.city, r.v AS temperature, r.device_id, s.status, r.t AS created_at
FROM {SQL_TYPED} r JOIN sensors s ON r.device_id = s.device_id
WHERE r.t >= TIMESTAMP '{CURSOR}'
"""


def daily_city_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count, extremes and mean of valid temperatures per city."""
    return R.daily_city_temperature(_readings(spark, data_dir))


DAILY_CITY_TEMPERATURE_SQL = f"""
SELECT city_key, CAST(t AS DATE) AS day, count(*) AS n, min(v) AS min_temp, max(v) AS max_temp,
       avg(CAST(v AS DOUBLE)) AS avg_temp
FROM {SQL_VALID} WHERE city IS NOT NULL GROUP BY 1, 2
"""


def daily_city_temperature_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily city table as two merge runs leave it: readings before 2026-03-15, then the rest."""
    work = scratch_dir(spark, "daily")
    log = RunLog(spark, f"{work}/runs")
    bounds = [ALL_TIME, datetime.fromisoformat(CURSOR), datetime(9999, 1, 1)]
    for start, end in zip(bounds, bounds[1:]):
        merge_daily_run(spark, _readings(spark, data_dir), f"{work}/table", log, start, end)
    columns = ["city_key", "day", "n", "sum_temp", "min_temp", "max_temp", "avg_temp"]
    return spark.read.parquet(f"{work}/table").select(*columns)


DAILY_CITY_TEMPERATURE_INCREMENTAL_MERGE_SQL = f"""
SELECT city_key, CAST(t AS DATE) AS day, count(*) AS n, sum(CAST(v AS DOUBLE)) AS sum_temp,
       min(v) AS min_temp, max(v) AS max_temp, sum(CAST(v AS DOUBLE)) / count(*) AS avg_temp
FROM {SQL_VALID} WHERE city IS NOT NULL GROUP BY 1, 2
"""


def device_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly count and temperature range per device."""
    return R.device_hourly_rollup(_readings(spark, data_dir))


DEVICE_HOURLY_ROLLUP_SQL = f"""
SELECT device_id, date_trunc('hour', t) AS hour_start, count(*) AS n, min(v) AS min_temp,
       max(v) AS max_temp, avg(CAST(v AS DOUBLE)) AS avg_temp
FROM {SQL_VALID} WHERE device_id IS NOT NULL GROUP BY 1, 2
"""


def city_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched counts and mean temperature by city and status, with subtotals and a total."""
    return R.city_status_rollup(_readings(spark, data_dir), _sensors(spark, data_dir))


CITY_STATUS_ROLLUP_SQL = f"""
WITH j AS (
  SELECT r.city_key, s.status, CASE WHEN isfinite(r.v) THEN CAST(r.v AS DOUBLE) END AS v
  FROM {SQL_TYPED} r JOIN sensors s ON r.device_id = s.device_id WHERE r.t IS NOT NULL)
SELECT CASE grouping(city_key, status) WHEN 0 THEN 'city_status' WHEN 1 THEN 'city' ELSE 'all' END AS level,
       city_key, status, count(*) AS n_rows, avg(v) AS avg_temp
FROM j GROUP BY ROLLUP (city_key, status)
"""


def exact_city_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile temperature per city."""
    return R.exact_city_percentiles(_readings(spark, data_dir))


EXACT_CITY_TEMPERATURE_PERCENTILES_SQL = f"""
SELECT city_key, count(*) AS n,
       quantile_disc(v, 0.5) AS p50, quantile_disc(v, 0.9) AS p90, quantile_disc(v, 0.99) AS p99
FROM {SQL_VALID} WHERE city IS NOT NULL GROUP BY 1
"""


def approx_city_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile temperature per city from quantile sketches."""
    return R.approx_city_quantiles(_readings(spark, data_dir))


def approx_distinct_devices_per_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting devices per city and day (HyperLogLog++)."""
    return R.approx_distinct_devices(_readings(spark, data_dir))


def approx_heavy_hitter_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices sending at least 1% of all readings, from one pass of Misra-Gries summaries."""
    return heavy_hitters(_readings(spark, data_dir))


def stratified_reading_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 1% Bernoulli sample of valid readings, drawn independently per row."""
    raw = read_table(spark, data_dir, "readings", row_ids=True)
    return R.stratified_sample(raw, SAMPLE_FRACTION, SAMPLE_SEED, ["_row_file", "_row_index"])


def top_devices_by_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five devices with most valid readings in each city."""
    return R.top_devices(_readings(spark, data_dir), 5)


TOP_DEVICES_BY_READINGS_SQL = f"""
SELECT city_key, rank, device_id, n FROM (
  SELECT city_key, device_id, n,
         CAST(row_number() OVER (PARTITION BY city_key ORDER BY n DESC, device_id) AS INTEGER) AS rank
  FROM (SELECT city_key, device_id, count(*) AS n FROM {SQL_VALID}
        WHERE device_id IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5
"""


def latest_reading_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's most recent valid reading."""
    return R.latest_reading_per_device(_readings(spark, data_dir))


LATEST_READING_PER_DEVICE_SQL = f"""
WITH v AS (SELECT device_id, t, v FROM {SQL_VALID} WHERE device_id IS NOT NULL),
     last AS (SELECT device_id, max(t) AS last_seen FROM v GROUP BY 1)
SELECT v.device_id, last.last_seen, max(v.v) AS temperature, count(*) AS n_at_last
FROM v JOIN last ON v.device_id = last.device_id AND v.t = last.last_seen GROUP BY 1, 2
"""


def temperature_outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than three standard deviations from their device's mean."""
    return R.zscore_outliers(_readings(spark, data_dir))


TEMPERATURE_OUTLIERS_ZSCORE_SQL = f"""
WITH v AS (SELECT device_id, t, v FROM {SQL_VALID} WHERE device_id IS NOT NULL),
     s AS (SELECT device_id, count(*) AS c, avg(CAST(v AS DOUBLE)) AS mean, stddev_pop(CAST(v AS DOUBLE)) AS stddev
           FROM v GROUP BY 1 HAVING count(*) >= 30 AND stddev_pop(CAST(v AS DOUBLE)) > 0)
SELECT v.device_id, v.t AS created_at, v.v AS temperature, s.mean, s.stddev, (v.v - s.mean) / s.stddev AS z
FROM v JOIN s ON v.device_id = s.device_id WHERE abs(v.v - s.mean) > 3 * s.stddev
"""


def rolling_device_mean_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid reading with its device's mean temperature over the preceding hour."""
    return R.rolling_device_mean(_readings(spark, data_dir), 3600)


ROLLING_DEVICE_MEAN_1H_SQL = f"""
WITH v AS (SELECT device_id, t, v FROM {SQL_VALID} WHERE device_id IS NOT NULL),
     p AS (SELECT device_id, t, count(*) AS c, sum(CAST(v AS DOUBLE)) AS s FROM v GROUP BY 1, 2),
     r AS (SELECT a.device_id, a.t, sum(b.c) AS rolling_n, sum(b.s) / sum(b.c) AS rolling_avg
           FROM p a JOIN p b ON a.device_id = b.device_id AND b.t <= a.t AND b.t > a.t - INTERVAL 1 HOUR
           GROUP BY 1, 2)
SELECT v.device_id, v.t AS created_at, v.v AS temperature, r.rolling_n, r.rolling_avg
FROM v JOIN r ON v.device_id = r.device_id AND v.t = r.t
"""


def temperature_change_between_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in each device's mean temperature from one reading time to the next."""
    return R.temperature_changes(_readings(spark, data_dir))


TEMPERATURE_CHANGE_BETWEEN_READINGS_SQL = f"""
WITH p AS (SELECT device_id, t, avg(CAST(v AS DOUBLE)) AS avg_temp FROM {SQL_VALID}
           WHERE device_id IS NOT NULL GROUP BY 1, 2)
SELECT device_id, t AS created_at, avg_temp,
       lag(t) OVER (PARTITION BY device_id ORDER BY t) AS prev_created_at,
       avg_temp - lag(avg_temp) OVER (PARTITION BY device_id ORDER BY t) AS delta
FROM p
"""


def device_outage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods over two hours in which a device sent no reading."""
    return R.outage_gaps(_readings(spark, data_dir), 7200)


DEVICE_OUTAGE_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT device_id, t FROM {SQL_TYPED} WHERE device_id IS NOT NULL AND t IS NOT NULL),
     g AS (SELECT device_id, lag(t) OVER (PARTITION BY device_id ORDER BY t) AS gap_start, t AS gap_end FROM d)
SELECT device_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes
FROM g WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 7200000000
"""


def lookup_city_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city text in readings with its primary device, flagging cities the lookup lacks."""
    return R.lookup_city_devices(_readings(spark, data_dir), read_table(spark, data_dir, "city_devices"))


LOOKUP_CITY_DEVICE_SQL = """
SELECT r.city, c.device_id, c.device_id IS NOT NULL AS known, count(*) AS n_rows
FROM readings r LEFT JOIN city_devices c ON r.city = c.city
WHERE r.city IS NOT NULL GROUP BY 1, 2, 3
"""


def duplicate_reading_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings rows occurring more than once with all six columns equal."""
    return R.duplicate_rows(_readings(spark, data_dir))


DUPLICATE_READING_ROWS_SQL = """
SELECT name, city, temperature, device_id, created_at, source_file, count(*) AS n_copies
FROM readings GROUP BY ALL HAVING count(*) > 1
"""


def relanded_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose rows are the same multiset as another file's."""
    return R.relanded_files(_readings(spark, data_dir))


RELANDED_FILE_DETECTION_SQL = """
WITH rows AS (SELECT source_file, name, city, temperature, device_id, created_at, count(*) AS c
              FROM readings GROUP BY ALL),
     content AS (SELECT source_file,
                        string_agg(concat_ws('|', coalesce('v' || name, 'n'), coalesce('v' || city, 'n'),
                                   coalesce('v' || temperature, 'n'), coalesce('v' || device_id, 'n'),
                                   coalesce('v' || created_at, 'n'), c::VARCHAR), chr(10)
                                   ORDER BY name, city, temperature, device_id, created_at, c) AS body,
                        sum(c) AS n_rows
                 FROM rows GROUP BY 1),
     groups AS (SELECT body, min(source_file) AS copy_of, count(*) AS group_size FROM content GROUP BY 1
                HAVING count(*) >= 2)
SELECT c.source_file, g.copy_of, g.group_size, c.n_rows FROM content c JOIN groups g ON c.body = g.body
"""


def select_new_reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file with the time in its name and whether a run from the cursor reads it."""
    return R.select_new_files(_readings(spark, data_dir), CURSOR)


SELECT_NEW_READING_FILES_SQL = f"""
SELECT source_file, regexp_extract(source_file, '[^/]*$') AS file_name, {SQL_STAMP} AS stamp,
       coalesce({SQL_STAMP} >= TIMESTAMP '{CURSOR}', false) AS selected, count(*) AS n_rows
FROM readings GROUP BY 1
"""


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files stamped more than an hour after the newest reading they hold."""
    return R.late_files(_readings(spark, data_dir), 3600)


LATE_FILE_REPORT_SQL = f"""
WITH f AS (SELECT source_file, {SQL_STAMP} AS stamp, max({SQL_T}) AS max_created_at FROM readings GROUP BY 1)
SELECT source_file, stamp, max_created_at,
       CAST(floor((epoch_us(stamp) - epoch_us(max_created_at)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM f WHERE stamp IS NOT NULL AND max_created_at IS NOT NULL
  AND epoch_us(stamp) - epoch_us(max_created_at) > 3600000000
"""


def file_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: row count, distinct creation times, bad times and missing devices."""
    return R.file_consistency(_readings(spark, data_dir))


FILE_CONSISTENCY_CHECK_SQL = f"""
SELECT source_file, count(*) AS n_rows, count(DISTINCT created_at) AS n_times,
       count(*) FILTER (WHERE {SQL_T} IS NULL) AS n_bad_time,
       count(*) FILTER (WHERE device_id IS NULL) AS n_null_device,
       count(DISTINCT created_at) <= 1 AND count(*) FILTER (WHERE {SQL_T} IS NULL) = 0 AS consistent
FROM readings GROUP BY 1
"""


def landing_throughput_by_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and rows landed per gateway and hour."""
    return R.landing_throughput(_readings(spark, data_dir))


LANDING_THROUGHPUT_BY_GATEWAY_SQL = f"""
WITH f AS (SELECT source_file, {SQL_STAMP} AS stamp, count(*) AS n FROM readings GROUP BY 1)
SELECT split_part(source_file, '/', 2) AS gateway, date_trunc('hour', stamp) AS hour_start,
       count(*) AS n_files, sum(n) AS n_rows
FROM f WHERE stamp IS NOT NULL GROUP BY 1, 2
"""


def quarantine_bad_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the readings into a clean and a quarantine store, and return both: every reading with the first
    reason it fails, NULL for clean rows."""
    work = scratch_dir(spark, "quarantine")
    split_quarantine(_readings(spark, data_dir), f"{work}/clean", f"{work}/quarantine")
    return spark.read.parquet(f"{work}/quarantine").unionByName(spark.read.parquet(f"{work}/clean"), allowMissingColumns=True)


QUARANTINE_BAD_READINGS_SQL = f"""
SELECT name, city, temperature, device_id, created_at, source_file,
       CASE WHEN {SQL_STAMP} IS NULL THEN 'bad_file_name'
            WHEN nullif(trim(device_id), '') IS NULL THEN 'null_device'
            WHEN nullif(trim(created_at), '') IS NULL OR {SQL_T} IS NULL THEN 'bad_time'
            WHEN nullif(trim(temperature), '') IS NOT NULL
                 AND NOT regexp_full_match(trim(temperature), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
                 AND lower(trim(temperature)) <> 'nan' THEN 'bad_temperature'
       END AS reason
FROM readings
"""


def unregistered_device_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices that send readings but have no registry row, with volume and time range."""
    return R.unregistered_devices(_readings(spark, data_dir), _sensors(spark, data_dir))


UNREGISTERED_DEVICE_REPORT_SQL = f"""
SELECT device_id, count(*) AS n_rows, count(DISTINCT source_file) AS n_files, min(t) AS first_seen,
       max(t) AS last_seen
FROM {SQL_TYPED} r
WHERE device_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sensors s WHERE s.device_id = r.device_id)
GROUP BY 1
"""


def silent_registered_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows whose device never appears in any reading."""
    return R.silent_sensors(_readings(spark, data_dir), _sensors(spark, data_dir))


SILENT_REGISTERED_SENSORS_SQL = """
SELECT id, device_id, location, status, created_at FROM sensors s
WHERE device_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM readings r WHERE r.device_id = s.device_id)
"""


def stale_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered devices silent for the day before 2026-03-31, or never heard from."""
    return R.stale_sensors(_readings(spark, data_dir), _sensors(spark, data_dir), AS_OF, 24)


STALE_DEVICES_SQL = f"""
WITH last AS (SELECT device_id, max(t) AS last_seen FROM {SQL_TYPED}
              WHERE device_id IS NOT NULL AND t < TIMESTAMP '{AS_OF}' GROUP BY 1)
SELECT s.id, s.device_id, s.status, l.last_seen,
       (epoch_us(TIMESTAMP '{AS_OF}') - epoch_us(l.last_seen)) / 3600000000.0 AS hours_silent
FROM sensors s LEFT JOIN last l ON s.device_id = l.device_id
WHERE s.device_id IS NOT NULL AND (l.last_seen IS NULL OR l.last_seen < TIMESTAMP '{AS_OF}' - INTERVAL 24 HOUR)
"""


def city_location_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose city differs from their registered device's location."""
    return R.city_location_mismatch(_readings(spark, data_dir), _sensors(spark, data_dir))


CITY_LOCATION_MISMATCH_SQL = """
SELECT r.device_id, lower(trim(r.city)) AS city_key, lower(trim(s.location)) AS location_key, count(*) AS n_rows
FROM readings r JOIN sensors s ON r.device_id = s.device_id
WHERE r.city IS NOT NULL AND s.location IS NOT NULL AND lower(trim(r.city)) <> lower(trim(s.location))
GROUP BY 1, 2, 3
"""


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each stage of the next enrichment run (cursor from the run log, until 2026-03-22)."""
    from sensorflow.plans.jobs import cursors
    runs = read_table(spark, data_dir, "etl_runs")
    since = cursors(runs).where(F.col("job") == "readings_enrich").first()["since"]
    return _stage_counts(_readings(spark, data_dir), _sensors(spark, data_dir), since, UNTIL)


STAGE_COUNTS_SQL = f"""
WITH cur AS (SELECT coalesce(max(CAST(window_end AS TIMESTAMP)) FILTER (
                 WHERE job = 'readings_enrich' AND lower(trim(status)) = 'committed'),
                 TIMESTAMP '2000-01-01 00:00:00') AS s FROM etl_runs),
     r AS (SELECT t.device_id FROM {SQL_TYPED} t, cur
           WHERE {SQL_STAMP} >= date_trunc('second', cur.s) AND t.t >= cur.s AND t.t < TIMESTAMP '{UNTIL}')
SELECT 'readings' AS stage, count(*) AS n_rows FROM r
UNION ALL SELECT 'sensors', count(*) FROM sensors
UNION ALL SELECT 'joined', count(*) FROM r JOIN sensors s ON r.device_id = s.device_id
"""


def readings_asof_registry_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with the status its device was last offered with at the reading's time."""
    typed = R.with_types(_readings(spark, data_dir))
    return G.asof_status(typed, read_table(spark, data_dir, "registry_offers"))


READINGS_ASOF_REGISTRY_STATUS_SQL = f"""
WITH r AS (SELECT device_id, t FROM {SQL_TYPED} WHERE device_id IS NOT NULL AND t IS NOT NULL),
     o AS (SELECT device_id, CAST(offered_at AS TIMESTAMP) AS offered_at, offer_id, status
           FROM registry_offers WHERE device_id IS NOT NULL),
     d AS (SELECT DISTINCT device_id, t FROM r),
     c AS (SELECT d.device_id, d.t, o.offer_id, o.status,
                  row_number() OVER (PARTITION BY d.device_id, d.t ORDER BY o.offered_at DESC, o.offer_id DESC) AS rn
           FROM d JOIN o ON d.device_id = o.device_id AND o.offered_at <= d.t)
SELECT r.device_id, r.t AS created_at, c.offer_id, c.status AS status_asof
FROM r LEFT JOIN c ON r.device_id = c.device_id AND r.t = c.t AND c.rn = 1
"""


def registry_coverage_by_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each city's daily readings whose device is in the registry, to catch registry gaps."""
    return R.registry_coverage(_readings(spark, data_dir), _sensors(spark, data_dir))


REGISTRY_COVERAGE_BY_CITY_DAY_SQL = f"""
SELECT city_key, CAST(t AS DATE) AS day, count(*) AS n_readings,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM sensors s WHERE s.device_id = r.device_id)) AS n_registered,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM sensors s WHERE s.device_id = r.device_id)) / count(*)
           AS registered_share
FROM {SQL_TYPED} r WHERE t IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2
"""


def device_daily_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each device's hourly temperature profile moved from one week to the next."""
    return R.profile_drift(_readings(spark, data_dir), AS_OF)


DEVICE_DAILY_PROFILE_DRIFT_SQL = f"""
WITH p AS (SELECT device_id, hour(t) AS h,
                  avg(CAST(v AS DOUBLE)) FILTER (WHERE t >= TIMESTAMP '{AS_OF}' - INTERVAL 7 DAY) AS now,
                  avg(CAST(v AS DOUBLE)) FILTER (WHERE t < TIMESTAMP '{AS_OF}' - INTERVAL 7 DAY) AS before
           FROM {SQL_VALID} WHERE device_id IS NOT NULL AND t >= TIMESTAMP '{AS_OF}' - INTERVAL 14 DAY AND t < TIMESTAMP '{AS_OF}'
           GROUP BY 1, 2)
SELECT device_id, CAST(count(now - before) AS INTEGER) AS n_hours, sqrt(avg((now - before) ** 2)) AS drift FROM p GROUP BY 1
"""


def sensor_peer_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much warmer or colder each device reads than the other devices of its city."""
    return R.peer_bias(_readings(spark, data_dir))


SENSOR_PEER_BIAS_SQL = f"""
WITH l AS (SELECT device_id, city_key, date_trunc('hour', t) AS h, avg(CAST(v AS DOUBLE)) AS level
           FROM {SQL_VALID} WHERE device_id IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2, 3),
     p AS (SELECT a.device_id, a.city_key, a.h, a.level, median(b.level) AS peers
           FROM l a JOIN l b ON a.city_key = b.city_key AND a.h = b.h AND a.device_id <> b.device_id GROUP BY 1, 2, 3, 4)
SELECT device_id, city_key, count(*) AS n_hours, avg(level - peers) AS bias FROM p GROUP BY 1, 2
"""
