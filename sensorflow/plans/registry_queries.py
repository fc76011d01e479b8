"""Query plans over the sensor registry and the offers made to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import registry as G
from sensorflow.plans.timeline import merge_offers
from sensorflow.session import scratch_dir
from sensorflow.sources.files import read_table

LATEST_DAY = "2026-03-30"


def _sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensors")


def _offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_offers")


def registry_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry after adding every offered device it lacks (first offer wins)."""
    return G.registry_after_insert(_sensors(spark, data_dir), _offers(spark, data_dir))


REGISTRY_INSERT_IF_ABSENT_SQL = """
WITH firsts AS (
  SELECT device_id, location, status, offered_at, offer_id FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY offered_at, offer_id) AS rn
    FROM registry_offers WHERE device_id IS NOT NULL) WHERE rn = 1),
fresh AS (
  SELECT f.* FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM sensors s WHERE s.device_id = f.device_id))
SELECT id, device_id, location, status, created_at FROM sensors
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM sensors) + row_number() OVER (ORDER BY offered_at, offer_id) AS id,
       device_id, location, status, offered_at AS created_at
FROM fresh
"""


def registry_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry after merging offers: each offered device carries its latest offer's values."""
    return G.upsert_latest(_sensors(spark, data_dir), _offers(spark, data_dir))


REGISTRY_UPSERT_LATEST_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY offered_at DESC, offer_id DESC) AS rl,
                  row_number() OVER (PARTITION BY device_id ORDER BY offered_at, offer_id) AS rf
           FROM registry_offers WHERE device_id IS NOT NULL),
latest AS (SELECT device_id, location, status FROM o WHERE rl = 1),
firsts AS (SELECT device_id, offered_at, offer_id FROM o WHERE rf = 1),
fresh AS (SELECT l.device_id, l.location, l.status, f.offered_at, f.offer_id
          FROM latest l JOIN firsts f ON l.device_id = f.device_id
          WHERE NOT EXISTS (SELECT 1 FROM sensors s WHERE s.device_id = l.device_id))
SELECT s.id, s.device_id, coalesce(l.location, s.location) AS location, coalesce(l.status, s.status) AS status,
       s.created_at
FROM sensors s LEFT JOIN latest l ON s.device_id = l.device_id
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM sensors) + row_number() OVER (ORDER BY offered_at, offer_id) AS id,
       device_id, location, status, offered_at AS created_at
FROM fresh
"""


def registry_conflicting_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices offered with more than one distinct status, with their first and last status."""
    return G.conflicting_offers(_offers(spark, data_dir))


REGISTRY_CONFLICTING_OFFERS_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY offered_at, offer_id) AS rf,
                  row_number() OVER (PARTITION BY device_id ORDER BY offered_at DESC, offer_id DESC) AS rl
           FROM registry_offers WHERE device_id IS NOT NULL)
SELECT device_id, count(*) AS n_offers,
       count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS n_statuses,
       max(CASE WHEN rf = 1 THEN status END) AS first_status, max(CASE WHEN rl = 1 THEN status END) AS last_status
FROM o GROUP BY 1
HAVING count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) >= 2
"""


def registry_duplicate_device_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device ids held by more than one registry row; empty when the registry is sound."""
    return G.duplicate_devices(_sensors(spark, data_dir))


REGISTRY_DUPLICATE_DEVICE_CHECK_SQL = """
SELECT device_id, count(*) AS n_rows, list(CAST(id AS BIGINT) ORDER BY id) AS ids
FROM sensors WHERE device_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def registry_status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's offered status as periods with a start, an end and an offer count."""
    return G.status_timeline(_offers(spark, data_dir))


REGISTRY_STATUS_TIMELINE_SQL = """
WITH o AS (SELECT device_id, offer_id, status, offered_at,
                  lag(status) OVER w AS prev_status, row_number() OVER w AS pos
           FROM registry_offers WHERE device_id IS NOT NULL
           WINDOW w AS (PARTITION BY device_id ORDER BY offered_at, offer_id)),
s AS (SELECT *, sum(CASE WHEN pos = 1 OR status IS DISTINCT FROM prev_status THEN 1 ELSE 0 END)
                OVER (PARTITION BY device_id ORDER BY offered_at, offer_id) AS period FROM o),
p AS (SELECT device_id, period, arg_min(offer_id, pos) AS first_offer_id, arg_min(status, pos) AS status,
             min(offered_at) AS valid_from, count(*) AS n_offers FROM s GROUP BY 1, 2)
SELECT device_id, first_offer_id, status, valid_from,
       lead(valid_from) OVER (PARTITION BY device_id ORDER BY period) AS valid_to, n_offers,
       lead(valid_from) OVER (PARTITION BY device_id ORDER BY period) IS NULL AS is_current
FROM p
"""


def registry_status_timeline_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the status history of all offers before the latest day, merge that day into it twice, and return
    the periods that the day changed."""
    offers, path = _offers(spark, data_dir), scratch_dir(spark, "timeline")
    day = F.col("offered_at") >= F.lit(LATEST_DAY).cast("timestamp")
    merge_offers(spark, path, "0-earlier", offers.where(~day))
    for _ in range(2):
        changed = merge_offers(spark, path, LATEST_DAY, offers.where(day))
    return changed


REGISTRY_STATUS_TIMELINE_INCREMENTAL_SQL = f"""
SELECT t.* FROM ({REGISTRY_STATUS_TIMELINE_SQL}) t
JOIN (SELECT device_id, max(offered_at) AS latest FROM registry_offers GROUP BY 1) d ON t.device_id = d.device_id
WHERE t.valid_to >= TIMESTAMP '{LATEST_DAY}' OR (t.is_current AND d.latest >= TIMESTAMP '{LATEST_DAY}')
"""
