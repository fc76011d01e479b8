"""Typing, validation and analysis of landed sensor readings.

Input is the raw readings table: ``name, city, temperature, device_id, created_at`` as text plus
the ``source_file`` each row was landed in. Every aggregation here is a hash aggregate with a
map-side partial step, so a device or city holding a large share of rows costs no more than any
other; ordered operations go through ``sequences`` for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.columns import (
    blank_to_null,
    city_key,
    filename_stamp_text,
    filename_timestamp,
    gateway_of,
    hash_uniform,
    is_finite,
    is_number_text,
    parse_temperature,
    parse_timestamp,
    seconds_between,
    base_name,
)
from sensorflow.operators.enrich import created_between_days
from sensorflow.operators import sequences

RAW_COLUMNS = ["name", "city", "temperature", "device_id", "created_at", "source_file"]
DATA_COLUMNS = ["name", "city", "temperature", "device_id", "created_at"]


def with_types(raw: DataFrame) -> DataFrame:
    """Add ``t`` (parsed creation time), ``v`` (parsed temperature) and ``city_key``."""
    return raw.withColumns({
        "t": parse_timestamp("created_at"),
        "v": parse_temperature("temperature"),
        "city_key": city_key("city"),
    })


def parse_readings(raw: DataFrame) -> DataFrame:
    """Type every reading; bad text becomes NULL and no row is dropped."""
    return raw.select("name", "city", parse_temperature("temperature").alias("temperature"),
                      "device_id", parse_timestamp("created_at").alias("created_at"), "source_file")


def valid_readings(raw: DataFrame, need_device: bool = False, need_city: bool = False,
                   need_value: bool = True) -> DataFrame:
    """Readings with a parsed time and (by default) a finite temperature; adds t, v, city_key."""
    df = with_types(raw)
    cond = F.col("t").isNotNull()
    if need_value:
        cond = cond & is_finite("v")
    if need_device:
        cond = cond & F.col("device_id").isNotNull()
    if need_city:
        cond = cond & F.col("city").isNotNull()
    return df.where(cond)


def readings_since(raw: DataFrame, since, until=None) -> DataFrame:
    """Typed readings with since <= created_at < until (no upper bound when ``until`` is None)."""
    typed = parse_readings(created_between_days(raw, since, until))
    cond = F.col("created_at") >= F.lit(since).cast("timestamp")
    if until is not None:
        cond = cond & (F.col("created_at") < F.lit(until).cast("timestamp"))
    return typed.where(cond)


def daily_city_temperature(raw: DataFrame) -> DataFrame:
    """Per city and day: count, extremes and mean of valid temperatures."""
    v = valid_readings(raw, need_city=True)
    return (v.groupBy("city_key", F.to_date("t").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("min_temp"), F.max("v").alias("max_temp"),
                 F.avg(F.col("v").cast("double")).alias("avg_temp")))


def daily_city_partials(raw: DataFrame) -> DataFrame:
    """Mergeable daily city statistics: n, sum, min and max, so runs can be combined exactly."""
    v = valid_readings(raw, need_city=True)
    return (v.groupBy("city_key", F.to_date("t").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("v").cast("double")).alias("sum_temp"),
                 F.min("v").alias("min_temp"), F.max("v").alias("max_temp")))


def merge_daily_partials(current: DataFrame, increment: DataFrame) -> DataFrame:
    """Merge new daily partials into the current table by (city_key, day).

    Touched days are updated (counts and sums add, extremes combine) and new days inserted;
    untouched days pass through unchanged. ``avg_temp`` is recomputed as sum_temp / n.
    """
    cols = ["city_key", "day", "n", "sum_temp", "min_temp", "max_temp"]
    return combine_daily_partials(current.select(*cols).unionByName(increment.select(*cols)))


def combine_daily_partials(partials: DataFrame) -> DataFrame:
    """One row per city and day from any number of partial statistics of it."""
    merged = (partials.groupBy("city_key", "day")
              .agg(F.sum("n").alias("n"), F.sum("sum_temp").alias("sum_temp"),
                   F.min("min_temp").alias("min_temp"), F.max("max_temp").alias("max_temp")))
    return merged.withColumn("avg_temp", F.col("sum_temp") / F.col("n"))


def device_hourly_rollup(raw: DataFrame) -> DataFrame:
    """Per device and hour: count and temperature range, the base of device dashboards."""
    v = valid_readings(raw, need_device=True)
    return (v.groupBy("device_id", F.date_trunc("hour", "t").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("min_temp"), F.max("v").alias("max_temp"),
                 F.avg(F.col("v").cast("double")).alias("avg_temp")))


def profile_drift(raw: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Distance between each device's hourly temperature profiles of the last two periods of ``days`` days.

    A profile is the mean temperature for each hour of the day. ``drift`` is the root of the mean squared
    difference over the ``n_hours`` hours that both periods have, null without any. Hours are averaged
    before devices are brought together, so a device has at most 24 rows by then.
    """
    end = F.lit(as_of).cast("timestamp")
    turn = end - F.expr(f"INTERVAL {days} DAYS")
    valid = valid_readings(raw, need_device=True).where((F.col("t") >= turn - F.expr(f"INTERVAL {days} DAYS")) & (F.col("t") < end))
    value = F.col("v").cast("double")
    profiles = valid.groupBy("device_id", F.hour("t").alias("hour")).agg(
        (F.avg(F.when(F.col("t") >= turn, value)) - F.avg(F.when(F.col("t") < turn, value))).alias("change"))
    return profiles.groupBy("device_id").agg(F.count("change").cast("int").alias("n_hours"),
                                             F.sqrt(F.avg(F.col("change") * F.col("change"))).alias("drift"))


def peer_bias(raw: DataFrame) -> DataFrame:
    """How much warmer each device reads than the median of the other devices of its city, hour by hour.

    A device's level is its mean in an hour. The median without a device follows from its position among
    the levels of its city and the (up to) three levels in the middle, so devices are never paired.
    Returns ``n_hours`` with both levels and their mean difference ``bias``, for devices with any.
    """
    group = ["city_key", "hour"]
    levels = (valid_readings(raw, need_device=True, need_city=True)
              .groupBy("city_key", F.date_trunc("hour", "t").alias("hour"), "device_id")
              .agg(F.avg(F.col("v").cast("double")).alias("level")))
    placed = sequences.with_context(levels, group, ["level", "device_id"], F.floor("level"), []).where("total > 1").withColumn(
        "from_middle", F.col("pos") - F.floor(F.col("total") / 2) - 1)
    below, middle, above = (F.max(F.when(F.col("from_middle") == i, F.col("level"))) for i in (-1, 0, 1))
    middles = placed.where("from_middle BETWEEN -1 AND 1").groupBy(*group).agg(
        below.alias("below"), middle.alias("middle"), above.alias("above"))
    peers = F.expr("""CASE WHEN total % 2 = 0 THEN IF(from_middle < 0, middle, below)
                           WHEN from_middle < 0 THEN (middle + above) / 2
                           WHEN from_middle = 0 THEN (below + above) / 2
                           ELSE (below + middle) / 2 END""")
    return placed.join(middles, group).groupBy("device_id", "city_key").agg(
        F.count(F.lit(1)).alias("n_hours"), F.avg(F.col("level") - peers).alias("bias"))


def city_status_rollup(raw: DataFrame, sensors: DataFrame) -> DataFrame:
    """Enriched reading counts and mean temperature by city and status, with subtotals."""
    value = F.when(is_finite("v"), F.col("v").cast("double"))
    per_device = (with_types(raw).where(F.col("t").isNotNull()).groupBy("device_id", "city_key")
                  .agg(F.count(F.lit(1)).alias("n"), F.count(value).alias("n_temp"), F.sum(value).alias("sum_temp")))
    joined = per_device.join(sensors.select("device_id", "status"), "device_id")
    agg = (joined.rollup("city_key", "status")
           .agg(F.grouping_id().alias("_gid"), F.sum("n").alias("n_rows"),
                F.try_divide(F.sum("sum_temp"), F.sum("n_temp")).alias("avg_temp")))
    level = (F.when(F.col("_gid") == 0, F.lit("city_status"))
             .when(F.col("_gid") == 1, F.lit("city")).otherwise(F.lit("all")))
    return agg.select(level.alias("level"), "city_key", "status", "n_rows", "avg_temp")


def exact_city_percentiles(raw: DataFrame, percents=(50, 90, 99)) -> DataFrame:
    """Exact nearest-rank percentiles per city.

    Values are first counted per (city, value); running counts over a city's distinct values are
    then computed per (city, whole-degree bucket) with the buckets' totals carried in, so no task
    sorts all values of a city. The percentile is the least value whose running count reaches
    ceil(p/100 * n).
    """
    v = valid_readings(raw, need_city=True)
    counts = v.groupBy("city_key", "v").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = sequences.with_context(counts, ["city_key"], ["v"], F.floor("v"), [], weight="cnt")
    ranked = ranked.withColumnsRenamed({"pos": "cum", "total": "n"})
    aggs = [F.max("n").alias("n")]
    for p in percents:
        target = F.floor((F.col("n") * p + 99) / 100)
        aggs.append(F.min(F.when(F.col("cum") >= target, F.col("v"))).alias(f"p{p}"))
    return ranked.groupBy("city_key").agg(*aggs)


def approx_city_quantiles(raw: DataFrame, percents=(50, 90, 99), accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles per city from a mergeable quantile sketch (rank error n/accuracy)."""
    v = valid_readings(raw, need_city=True)
    qs = F.percentile_approx("v", [p / 100 for p in percents], accuracy)
    agg = v.groupBy("city_key").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return agg.select("city_key", "n", *[F.col("_q")[i].alias(f"p{p}") for i, p in enumerate(percents)])


def approx_distinct_devices(raw: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct devices per city and day from HyperLogLog++ sketches."""
    r = with_types(raw).where(F.col("t").isNotNull() & F.col("device_id").isNotNull()
                              & F.col("city").isNotNull())
    return (r.groupBy("city_key", F.to_date("t").alias("day"))
            .agg(F.approx_count_distinct("device_id", rsd).alias("n_devices")))


def top_devices(raw: DataFrame, k: int = 5, spread: int = 64) -> DataFrame:
    """The k devices with most valid readings per city; ties broken by device id (byte order).

    Two-phase top-k: a city's devices are first split into ``spread`` hash buckets and only each
    bucket's top k survive, so the final per-city ranking sorts at most ``spread * k`` rows even
    for a city with millions of devices. The order is total, so the result is exact.
    """
    v = valid_readings(raw, need_device=True, need_city=True)
    counts = v.groupBy("city_key", "device_id").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("device_id")]
    bucket = F.pmod(F.xxhash64("device_id"), F.lit(spread))
    local = (counts.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("city_key", "_b").orderBy(*order)))
             .where(F.col("_r") <= k))
    w = Window.partitionBy("city_key").orderBy(*order)
    return (local.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("city_key", F.col("rank").cast("int"), "device_id", "n"))


def latest_reading_per_device(raw: DataFrame) -> DataFrame:
    """Each device's most recent valid reading time, its highest temperature then, and its count."""
    v = valid_readings(raw, need_device=True)
    per_time = v.groupBy("device_id", "t").agg(F.count(F.lit(1)).alias("n"), F.max("v").alias("mx"))
    last = per_time.groupBy("device_id").agg(F.max(F.struct("t", "mx", "n")).alias("l"))
    return last.select("device_id", F.col("l.t").alias("last_seen"), F.col("l.mx").alias("temperature"),
                       F.col("l.n").alias("n_at_last"))


def zscore_outliers(raw: DataFrame, min_readings: int = 30, threshold: float = 3.0) -> DataFrame:
    """Valid readings more than ``threshold`` population standard deviations from the device mean."""
    v = valid_readings(raw, need_device=True).select("device_id", "t", "v")
    stats = (v.groupBy("device_id")
             .agg(F.count(F.lit(1)).alias("cnt"), F.avg(F.col("v").cast("double")).alias("mean"),
                  F.stddev_pop(F.col("v").cast("double")).alias("stddev"))
             .where((F.col("cnt") >= min_readings) & (F.col("stddev") > 0)))
    joined = v.join(stats, "device_id")
    dev = F.col("v").cast("double") - F.col("mean")
    return (joined.where(F.abs(dev) > threshold * F.col("stddev"))
            .select("device_id", F.col("t").alias("created_at"), F.col("v").alias("temperature"),
                    "mean", "stddev", (dev / F.col("stddev")).alias("z")))


def rolling_device_mean(raw: DataFrame, span_seconds: int = 3600) -> DataFrame:
    """Attach to each valid reading its device's mean temperature over (t - span, t].

    Readings are shuffled once, by device and some hours. There they are gathered per time, as rows landed
    together share one, so the window runs over a device's distinct times, never over all rows of a hot device.
    """
    v = valid_readings(raw, need_device=True).select("device_id", "t", "v")
    per_time = (sequences.overlapping(v, ["device_id"], "t", span_seconds).groupBy("device_id", sequences.BUCKET, "t")
                .agg(F.count(F.lit(1)).alias("cnt"), F.sum(F.col("v").cast("double")).alias("sv"), F.collect_list("v").alias("values")))
    rolled = sequences.rolling_over(per_time, ["device_id"], "t", span_seconds, ["cnt", "sv"])
    return rolled.select("device_id", F.col("t").alias("created_at"), F.explode("values").alias("temperature"),
                         F.col("rolling_cnt").cast("long").alias("rolling_n"),
                         (F.col("rolling_sv") / F.col("rolling_cnt")).alias("rolling_avg"))


def temperature_changes(raw: DataFrame) -> DataFrame:
    """Per device and distinct reading time: mean temperature and change since the previous time."""
    v = valid_readings(raw, need_device=True)
    per_time = v.groupBy("device_id", "t").agg(F.avg(F.col("v").cast("double")).alias("avg_temp"))
    out = sequences.with_previous(per_time, ["device_id"], ["t"], F.to_date("t"), ["t", "avg_temp"])
    return out.select("device_id", F.col("t").alias("created_at"), "avg_temp",
                      F.col("prev_t").alias("prev_created_at"),
                      (F.col("avg_temp") - F.col("prev_avg_temp")).alias("delta"))


def outage_gaps(raw: DataFrame, min_gap_seconds: int = 7200) -> DataFrame:
    """Silent periods longer than ``min_gap_seconds`` between consecutive reading times of a device."""
    r = with_types(raw).where(F.col("t").isNotNull() & F.col("device_id").isNotNull())
    times = r.select("device_id", "t").distinct()
    out = sequences.with_previous(times, ["device_id"], ["t"], F.to_date("t"), ["t"])
    gap = seconds_between("t", "prev_t")
    return (out.where(F.col("prev_t").isNotNull() & (gap > min_gap_seconds))
            .select("device_id", F.col("prev_t").alias("gap_start"), F.col("t").alias("gap_end"),
                    (gap / 60.0).alias("gap_minutes")))


def stratified_sample(raw: DataFrame, fraction: float, seed: int, id_cols: list[str]) -> DataFrame:
    """Keep each valid reading with probability ``fraction``, decided by the seed and row identity.

    The draw hashes (seed, row identity), so it does not depend on how rows are split into tasks,
    every city gets its proportional share, and repeated rows are drawn independently.
    """
    v = valid_readings(raw, need_city=True)
    draw = hash_uniform(F.lit(seed), *[F.col(c) for c in id_cols])
    return v.where(draw < fraction).select(*RAW_COLUMNS, "city_key")


def lookup_city_devices(raw: DataFrame, city_devices: DataFrame) -> DataFrame:
    """Each distinct city text of readings with its primary device, or NULL when unknown.

    The lookup has one row per city; the planner broadcasts it after checking its size.
    """
    cities = raw.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("n_rows"))
    out = cities.join(city_devices.select("city", "device_id"), "city", "left")
    return out.select("city", "device_id", F.col("device_id").isNotNull().alias("known"), "n_rows")


def unknown_cities_error(lookup: DataFrame) -> str | None:
    """A message naming all unknown cities, or None when every city is known."""
    unknown = [r.city for r in lookup.where(~F.col("known")).select("city").orderBy("city").collect()]
    if not unknown:
        return None
    return "unknown cities in readings: " + ", ".join(repr(c) for c in unknown)


# Marks for row hashes: at most 32 MB, however many rows repeat.
MARKS = 1 << 28


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Groups of readings rows equal in all six columns (NULL equal to NULL) with 2+ members.

    Only hashes of the rows are brought together at first. Those that repeat set marks in small bitmaps, which
    every task gets; rows without a mark are single and stay where they are. The marked ones are compared in full.
    """
    row = F.xxhash64(*RAW_COLUMNS)
    repeated = raw.groupBy(row.alias("row")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    mark = F.pmod("row", F.lit(MARKS))
    marks = repeated.groupBy(F.bitmap_bucket_number(mark).alias("bitmap")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("bits"))
    placed = raw.withColumn("row", row).withColumns({"bitmap": F.bitmap_bucket_number(mark), "bit": F.bitmap_bit_position(mark)})
    marked = placed.join(F.broadcast(marks), "bitmap").where(F.expr(
        "getbit(CAST(conv(hex(substring(bits, CAST(bit DIV 8 AS INT) + 1, 1)), 16, 10) AS INT), CAST(bit % 8 AS INT)) = 1"))
    return (marked.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") > 1))


def _row_hash(seed: str) -> F.Column:
    parts = []
    for c in DATA_COLUMNS:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.xxhash64(F.lit(seed), *parts).cast("decimal(20,0)")


def relanded_files(raw: DataFrame) -> DataFrame:
    """Files whose multiset of rows equals another file's.

    Each file gets an order-independent fingerprint: its row count and two sums of independent
    64-bit row hashes (NULL-aware). Files sharing a fingerprint form a group; no file pairs are
    formed, so a file copied many times costs one aggregate.
    """
    prints = (raw.groupBy("source_file")
              .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(_row_hash("a")).alias("h1"),
                   F.sum(_row_hash("b")).alias("h2")))
    groups = (prints.groupBy("n_rows", "h1", "h2")
              .agg(F.min("source_file").alias("copy_of"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") >= 2))
    return prints.join(groups, ["n_rows", "h1", "h2"]).select("source_file", "copy_of", "group_size", "n_rows")


def landed_files(raw: DataFrame) -> DataFrame:
    """Per distinct file: name, stamp (NULL for bad names) and row count."""
    per_file = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    return per_file.select("source_file", base_name("source_file").alias("file_name"),
                           filename_timestamp("source_file").alias("stamp"), "n_rows")


def select_new_files(raw: DataFrame, cursor) -> DataFrame:
    """Landed files with their name stamp and whether a run with ``cursor`` reads them."""
    files = landed_files(raw)
    since = F.date_trunc("second", F.lit(cursor).cast("timestamp"))
    selected = F.coalesce(F.col("stamp") >= since, F.lit(False))
    return files.select("source_file", "file_name", "stamp", selected.alias("selected"), "n_rows")


def late_files(raw: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Landed files stamped more than ``max_lag_seconds`` after the newest reading they hold."""
    # A file's rows share few creation times: each is parsed once. The lag also drops files without
    # a stamp or a readable time.
    times = raw.groupBy("source_file", "created_at").agg(F.count(F.lit(1)).alias("n"))
    per_file = (times.groupBy("source_file").agg(F.max(parse_timestamp("created_at")).alias("max_created_at"))
                .withColumn("stamp", filename_timestamp("source_file")))
    lag = seconds_between("stamp", "max_created_at")
    return (per_file.where(lag > max_lag_seconds)
            .select("source_file", "stamp", "max_created_at", F.floor(lag).cast("long").alias("lag_seconds")))


def file_consistency(raw: DataFrame) -> DataFrame:
    """Per file: rows, distinct creation texts, unparsable times and missing devices."""
    per_time = (raw.groupBy("source_file", "created_at")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.col("device_id").isNull().cast("long")).alias("null_dev")))
    per_time = per_time.withColumn("bad", parse_timestamp("created_at").isNull())
    out = (per_time.groupBy("source_file")
           .agg(F.sum("n").alias("n_rows"), F.count("created_at").alias("n_times"),
                F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("n_bad_time"),
                F.sum("null_dev").alias("n_null_device")))
    return out.withColumn("consistent", (F.col("n_times") <= 1) & (F.col("n_bad_time") == 0))


def landing_throughput(raw: DataFrame) -> DataFrame:
    """Files and rows landed per gateway and hour of the file stamp."""
    # The condition names the row count so that it stays above the grouping: one stamp is parsed a file.
    files = landed_files(raw).where(F.when(F.col("n_rows") > 0, F.col("stamp")).isNotNull())
    return (files.groupBy(gateway_of("source_file").alias("gateway"),
                          F.date_trunc("hour", "stamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("n_rows").alias("n_rows")))


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Tag each reading with the first reason it fails, or NULL when clean."""
    device = blank_to_null("device_id")
    created = blank_to_null("created_at")
    temp = blank_to_null("temperature")
    reason = (F.when(filename_stamp_text("source_file").isNull()
                     | filename_timestamp("source_file").isNull(), F.lit("bad_file_name"))
              .when(device.isNull(), F.lit("null_device"))
              .when(created.isNull() | parse_timestamp(created).isNull(), F.lit("bad_time"))
              .when(temp.isNotNull() & ~is_number_text(temp), F.lit("bad_temperature")))
    return raw.select(*RAW_COLUMNS, reason.alias("reason"))


def unregistered_devices(raw: DataFrame, sensors: DataFrame) -> DataFrame:
    """Devices sending readings that no registry row holds, with volume and time range."""
    r = with_types(raw).where(F.col("device_id").isNotNull())
    per_file = r.groupBy("device_id", "source_file").agg(
        F.count(F.lit(1)).alias("n"), F.min("t").alias("first_seen"), F.max("t").alias("last_seen"))
    per_device = per_file.groupBy("device_id").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_files"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    registered = sensors.where(F.col("device_id").isNotNull()).select("device_id").distinct()
    return per_device.join(registered, "device_id", "left_anti") \
        .select("device_id", "n_rows", "n_files", "first_seen", "last_seen")


def silent_sensors(raw: DataFrame, sensors: DataFrame) -> DataFrame:
    """Registry rows whose device never appears in any reading."""
    seen = raw.where(F.col("device_id").isNotNull()).select("device_id").distinct()
    return sensors.where(F.col("device_id").isNotNull()).join(seen, "device_id", "left_anti") \
        .select("id", "device_id", "location", "status", "created_at")


def stale_sensors(raw: DataFrame, sensors: DataFrame, as_of, silence_hours: int = 24) -> DataFrame:
    """Registered devices with no reading in the ``silence_hours`` before ``as_of``, or none at all."""
    as_of_ts = F.lit(as_of).cast("timestamp")
    r = with_types(raw).where(F.col("device_id").isNotNull() & (F.col("t") < as_of_ts))
    last = r.groupBy("device_id").agg(F.max("t").alias("last_seen"))
    s = sensors.where(F.col("device_id").isNotNull()).join(last, "device_id", "left")
    cutoff = as_of_ts - F.expr(f"INTERVAL {silence_hours} HOURS")
    hours = seconds_between(as_of_ts, "last_seen") / 3600.0
    return (s.where(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff))
            .select("id", "device_id", "status", "last_seen", hours.alias("hours_silent")))


def city_location_mismatch(raw: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings whose city differs from their registered device's location, per pair of keys.

    Readings are first counted per (device, city key), so the join to the registry carries one
    row per pair instead of one per reading.
    """
    r = (raw.where(F.col("device_id").isNotNull() & F.col("city").isNotNull())
         .groupBy("device_id", city_key("city").alias("city_key")).agg(F.count(F.lit(1)).alias("n")))
    s = sensors.where(F.col("location").isNotNull()).select("device_id", city_key("location").alias("location_key"))
    joined = r.join(s, "device_id").where(F.col("city_key") != F.col("location_key"))
    return joined.groupBy("device_id", "city_key", "location_key").agg(F.sum("n").alias("n_rows"))


def registry_coverage(raw: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per city and day: readings with a parsed time, how many have a registered device, and the
    registered share. Readings are pre-counted per (city, day, device) before the registry join."""
    r = with_types(raw).where(F.col("t").isNotNull() & F.col("city").isNotNull())
    per_device = r.groupBy("city_key", F.to_date("t").alias("day"), "device_id").agg(
        F.count(F.lit(1)).alias("n"))
    registered = sensors.where(F.col("device_id").isNotNull()).select("device_id").distinct() \
        .withColumn("_registered", F.lit(True))
    flagged = per_device.join(registered, "device_id", "left")
    out = flagged.groupBy("city_key", "day").agg(
        F.sum("n").alias("n_readings"),
        F.coalesce(F.sum(F.when(F.col("_registered"), F.col("n"))), F.lit(0)).alias("n_registered"))
    return out.withColumn("registered_share", F.col("n_registered") / F.col("n_readings"))
