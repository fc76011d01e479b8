"""Sensor registry maintenance: inserts, merges, status history and validation.

Offers (``offer_id, device_id, location, status, offered_at``) are proposals to add or change a
registry row. A device's offers are ordered by (offered_at, offer_id). Per-device summaries are
hash aggregates over structs (min/max of a struct picks the first/last offer), so a device with
a large share of offers does not become a straggler; ordered per-device history goes through the
bucketed operators in ``sequences``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators import sequences
from sensorflow.session import checkpoint_root

REGISTRY_COLUMNS = ["id", "device_id", "location", "status", "created_at"]
REGISTRY_DDL = "id BIGINT, device_id STRING, location STRING, status STRING, created_at TIMESTAMP"


def assign_sequential_ids(df: DataFrame, order: list[str], start: F.Column | int, name: str = "id",
                          partitions: int | None = None) -> DataFrame:
    """Number rows start+1, start+2, ... in ``order`` without a single-partition window.

    Rows are range-partitioned by ``order``; each partition numbers its own rows, and a tiny table
    of per-partition counts (one row per partition) gives each partition its offset. The numbered rows
    are checkpointed, because a second run of the range partitioning could draw other bounds.
    """
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranged = df.repartitionByRange(int(n), *order).withColumn("_pid", F.spark_partition_id())
    local = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    checkpoint_root(df.sparkSession)
    local = local.checkpoint()
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (start_col + F.col("_offset") + F.col("_rn")).cast("long")) \
        .drop("_pid", "_rn", "_offset")


def _max_id(sensors: DataFrame) -> int:
    m = sensors.agg(F.max("id")).first()[0]
    return int(m) if m is not None else 0


def offer_summary(offers: DataFrame) -> DataFrame:
    """Per offered device: its first and latest offer (by offered_at, offer_id)."""
    o = offers.where(F.col("device_id").isNotNull())
    rec = F.struct("offered_at", "offer_id", "location", "status")
    return o.groupBy("device_id").agg(F.min(rec).alias("first"), F.max(rec).alias("latest"))


def insert_if_absent(sensors: DataFrame, offers: DataFrame) -> DataFrame:
    """New registry rows for offered devices the registry lacks; the first offer wins."""
    summary = offer_summary(offers)
    registered = sensors.where(F.col("device_id").isNotNull()).select("device_id").distinct()
    fresh = summary.join(registered, "device_id", "left_anti").select(
        "device_id", F.col("first.location").alias("location"), F.col("first.status").alias("status"),
        F.col("first.offered_at").alias("created_at"), F.col("first.offer_id").alias("_offer_id"))
    numbered = assign_sequential_ids(fresh, ["created_at", "_offer_id"], _max_id(sensors))
    return numbered.select(*REGISTRY_COLUMNS)


def registry_after_insert(sensors: DataFrame, offers: DataFrame) -> DataFrame:
    """The whole registry after inserting absent devices; existing rows never change."""
    return sensors.select(*REGISTRY_COLUMNS).unionByName(insert_if_absent(sensors, offers))


def upsert_latest(sensors: DataFrame, offers: DataFrame) -> DataFrame:
    """The registry after merging offers: matched rows take the latest offer's non-NULL values,
    unmatched offered devices are inserted with ids after the largest existing id."""
    summary = offer_summary(offers)
    s = sensors.select(*REGISTRY_COLUMNS)
    matched = s.join(summary, "device_id", "left").select(
        "id", "device_id",
        F.coalesce(F.col("latest.location"), F.col("location")).alias("location"),
        F.coalesce(F.col("latest.status"), F.col("status")).alias("status"),
        "created_at")
    registered = s.where(F.col("device_id").isNotNull()).select("device_id").distinct()
    fresh = summary.join(registered, "device_id", "left_anti").select(
        "device_id", F.col("latest.location").alias("location"), F.col("latest.status").alias("status"),
        F.col("first.offered_at").alias("created_at"), F.col("first.offer_id").alias("_offer_id"))
    numbered = assign_sequential_ids(fresh, ["created_at", "_offer_id"], _max_id(sensors))
    return matched.unionByName(numbered.select(*REGISTRY_COLUMNS))


def conflicting_offers(offers: DataFrame) -> DataFrame:
    """Devices offered with two or more distinct statuses (NULL counts as a status)."""
    o = offers.where(F.col("device_id").isNotNull())
    rec = F.struct("offered_at", "offer_id", "status")
    per_status = o.groupBy("device_id", "status").agg(
        F.count(F.lit(1)).alias("n"), F.min(rec).alias("first"), F.max(rec).alias("last"))
    per_device = per_status.groupBy("device_id").agg(
        F.sum("n").alias("n_offers"), F.count(F.lit(1)).alias("n_statuses"),
        F.min("first").alias("first"), F.max("last").alias("last"))
    return per_device.where(F.col("n_statuses") >= 2).select(
        "device_id", "n_offers", "n_statuses", F.col("first.status").alias("first_status"),
        F.col("last.status").alias("last_status"))


def duplicate_devices(sensors: DataFrame) -> DataFrame:
    """Device ids held by more than one registry row, with the rows' ids in ascending order."""
    s = sensors.where(F.col("device_id").isNotNull())
    dupes = s.groupBy("device_id").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= 2)
    # Only the duplicated devices are collected, each into a list of its few registry ids.
    ids = s.join(dupes.select("device_id"), "device_id").groupBy("device_id").agg(
        F.sort_array(F.collect_list(F.col("id").cast("long"))).alias("ids"))
    return dupes.join(ids, "device_id").select("device_id", "n_rows", "ids")


def status_periods(events: DataFrame, weight: str | None = None) -> DataFrame:
    """Collapse ordered status events into maximal periods of equal status (NULL equals NULL).

    ``events`` has device_id, offer_id, status, offered_at and optionally a ``weight`` (the
    number of offers an event stands for). Returns one row per period.
    """
    day = F.to_date("offered_at")
    order = ["offered_at", "offer_id"]
    e = sequences.with_context(events, ["device_id"], order, day, ["status"], weight=weight)
    own = F.col(weight) if weight else F.lit(1)
    is_start = (F.col("pos") == own) | ~F.col("status").eqNullSafe(F.col("prev_status"))
    starts = e.where(is_start).select("device_id", "offer_id", "status", "offered_at", "total",
                                      (F.col("pos") - own).alias("start_pos"))
    starts = sequences.with_next(starts, ["device_id"], order, day, ["offered_at", "start_pos"])
    n_offers = F.coalesce(F.col("next_start_pos"), F.col("total")) - F.col("start_pos")
    return starts.select("device_id", F.col("offer_id").alias("first_offer_id"), "status",
                         F.col("offered_at").alias("valid_from"), F.col("next_offered_at").alias("valid_to"),
                         n_offers.cast("long").alias("n_offers"),
                         F.col("next_offered_at").isNull().alias("is_current"))


def status_timeline(offers: DataFrame) -> DataFrame:
    """History of each device's offered status as periods (a slowly changing dimension)."""
    o = offers.where(F.col("device_id").isNotNull()).select("device_id", "offer_id", "status", "offered_at")
    return status_periods(o)


def merge_status_timeline(history: DataFrame, new_offers: DataFrame) -> DataFrame:
    """Merge offers newer than the stored history into it.

    Closed periods stay as stored. A device's open period re-enters as one event weighted by its
    offer count, followed by the device's new offers; periods are rebuilt from there, so the open
    period is extended when the status stays and closed when it changes.
    """
    changed = changed_periods(history.where(F.col("is_current")), new_offers)
    kept = history.join(changed.select("device_id", "first_offer_id"), ["device_id", "first_offer_id"], "left_anti")
    return kept.select(*history.columns).unionByName(changed.select(*history.columns))


def changed_periods(open_periods: DataFrame, new_offers: DataFrame) -> DataFrame:
    """The periods that ``new_offers`` add or change, as they stand afterwards."""
    o = new_offers.where(F.col("device_id").isNotNull())
    reopened = open_periods.join(o.select("device_id").distinct(), "device_id", "left_semi").select(
        "device_id", F.col("first_offer_id").alias("offer_id"), "status",
        F.col("valid_from").alias("offered_at"), F.col("n_offers").alias("_w"))
    events = reopened.unionByName(o.select("device_id", "offer_id", "status", "offered_at",
                                           F.lit(1).cast("long").alias("_w")))
    return status_periods(events, weight="_w")


def asof_status(raw_typed: DataFrame, offers: DataFrame) -> DataFrame:
    """Each reading with the status its device was last offered with at the reading's time.

    The lookup runs once per distinct (device, time), so a hot device's window holds its distinct
    times, not all its rows; the answers then join back to the readings on (device, time).
    """
    r = raw_typed.where(F.col("device_id").isNotNull() & F.col("t").isNotNull()).select("device_id", "t")
    o = offers.where(F.col("device_id").isNotNull())
    looked = sequences.asof_last(r.distinct(), o, "device_id", "t", "offered_at", "offer_id",
                                 ["offer_id", "status"], lambda c: F.to_date(c))
    return (r.join(looked, ["device_id", "t"])
            .select("device_id", F.col("t").alias("created_at"),
                    F.col("asof.offer_id").alias("offer_id"), F.col("asof.status").alias("status_asof")))
