"""Weather observations parsed from the message log, and reports over them.

All plans here are stateless row transforms or hash aggregates, so the same functions serve the
batch log and a stream. Messages keep their identity (topic, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.columns import parse_timestamp, seconds_between
from sensorflow.operators import sequences
from sensorflow.functions.payloads import (
    OBSERVATION_FIELDS,
    OBSERVATION_SCHEMA,
    decode_value,
    has_key,
    has_non_null_key,
    ingest_time_text,
    is_json_object,
    json_kind,
    json_variant,
    message_outcome,
    observation_record,
    parse_record,
    schema_paths,
    stamp_ingest_time,
)

IDENTITY = ["topic", "partition", "offset"]


def parse_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One observation row per message: the declared fields, NULL where absent or ill-typed."""
    keep = keep if keep is not None else IDENTITY
    # Parse once into its own column; the record's fields then read that column.
    parsed = messages.select(*keep, parse_record(decode_value("value")).alias("_p"))
    return parsed.select(*keep, observation_record("_p").alias("o")).select(
        *keep, *[F.col("o." + f).alias(f) for f in OBSERVATION_FIELDS])


def expand_struct(df: DataFrame, col: str) -> DataFrame:
    """Lift a struct column's fields to top-level columns (one level only)."""
    return df.select(*[c for c in df.columns if c != col], f"{col}.*")


def with_event_time(obs: DataFrame) -> DataFrame:
    """Add ``event_time``: the ingest time text parsed as an ISO local date-time."""
    return obs.withColumn("event_time", parse_timestamp("ingest_time", allow_space=False))


def preview_columns(obs: DataFrame) -> DataFrame:
    """Site, temperature, humidity and ingest time of each observation."""
    return obs.select("name", F.col("main.temp").alias("temp"), F.col("main.humidity").alias("humidity"),
                      "ingest_time")


def flatten_conditions(messages: DataFrame) -> DataFrame:
    """One row per weather condition of each message, with its 1-based position."""
    obs = parse_messages(messages)
    exploded = obs.select(*IDENTITY, "name", "ingest_time", F.posexplode("weather").alias("pos", "w"))
    return exploded.select(*IDENTITY, (F.col("pos") + 1).cast("int").alias("position"), "name", "ingest_time",
                           F.col("w.id").alias("condition_id"), F.col("w.main").alias("condition_main"),
                           F.col("w.description").alias("description"), F.col("w.icon").alias("icon"))


def hourly_series(messages: DataFrame) -> DataFrame:
    """Complete hourly temperature series of every site, from its first observed hour to its last.

    An hour holds the mean of its observations; hours without any lie on the straight line between the
    nearest observed ones and are marked ``filled``. Long gaps are filled in pieces of 1,000 hours.
    """
    obs = with_event_time(parse_messages(messages, keep=[])).where("name IS NOT NULL AND event_time IS NOT NULL AND main.temp IS NOT NULL")
    hours = obs.groupBy("name", F.unix_timestamp(F.date_trunc("hour", "event_time")).alias("start")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("main.temp").alias("level"))
    by_hour = Window.partitionBy("name").orderBy("start")
    spans = hours.withColumns({
        "steps": F.coalesce(F.floor((F.lead("start").over(by_hour) - F.col("start")) / 3600), F.lit(1)),
        "rise": F.coalesce(F.lead("level").over(by_hour) - F.col("level"), F.lit(0.0))})
    pieces = spans.withColumn("piece", F.explode(F.expr("sequence(0L, steps - 1, 1000L)")))
    each = pieces.withColumn("step", F.explode(F.expr("sequence(piece, least(piece + 999, steps - 1))")))
    filled = F.col("step") > 0
    return each.select("name", F.timestamp_seconds(F.col("start") + 3600 * F.col("step")).alias("hour_start"),
                       F.when(filled, F.lit(0)).otherwise(F.col("n")).alias("n_observations"),
                       (F.col("level") + F.col("rise") * F.col("step") / F.col("steps")).alias("temp"), filled.alias("filled"))


def site_daily_summary(messages: DataFrame) -> DataFrame:
    """Per site and day of event time: message count and temperature/humidity statistics."""
    obs = with_event_time(parse_messages(messages, keep=[]))
    obs = obs.where(F.col("name").isNotNull() & F.col("event_time").isNotNull())
    temp = F.col("main.temp")
    return (obs.groupBy("name", F.to_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_messages"), F.count(temp).alias("n_temp"),
                 F.avg(temp).alias("avg_temp"), F.min(temp).alias("min_temp"), F.max(temp).alias("max_temp"),
                 F.avg(F.col("main.humidity").cast("double")).alias("avg_humidity")))


def condition_counts(messages: DataFrame) -> DataFrame:
    """Per day and condition: reports and distinct reporting sites (two-level aggregate)."""
    obs = with_event_time(parse_messages(messages, keep=[])).where(F.col("event_time").isNotNull())
    ex = obs.select(F.to_date("event_time").alias("day"), "name", F.explode("weather").alias("w"))
    per_site = ex.groupBy("day", F.col("w.main").alias("condition_main"), "name").agg(
        F.count(F.lit(1)).alias("n"))
    return per_site.groupBy("day", "condition_main").agg(
        F.sum("n").alias("n_reports"), F.count("name").alias("n_sites"))


def late_messages(messages: DataFrame, max_delay_seconds: int = 600) -> DataFrame:
    """Messages logged more than ``max_delay_seconds`` after their ingest time."""
    obs = parse_messages(messages, keep=[*IDENTITY, "timestamp"])
    obs = obs.withColumn("ingest_ts", parse_timestamp("ingest_time", allow_space=False))
    delay = seconds_between("timestamp", "ingest_ts")
    return (obs.where(F.col("ingest_ts").isNotNull() & (delay > max_delay_seconds))
            .select(*IDENTITY, "name", "ingest_ts", F.col("timestamp").alias("log_time"),
                    delay.alias("delay_seconds")))


def with_outcome(messages: DataFrame) -> DataFrame:
    """Add ``outcome``; the value is decoded and parsed once, in its own projection."""
    staged = messages.withColumn("_text", decode_value("value")).withColumn("_v", json_variant("_text"))
    return staged.withColumn("outcome", message_outcome("value", F.col("_text"), F.col("_v"))).drop("_text", "_v")


def parse_outcomes(messages: DataFrame) -> DataFrame:
    """Messages per day of log time and outcome, to watch the feed's health."""
    return (with_outcome(messages).groupBy(F.to_date("timestamp").alias("day"), "outcome")
            .agg(F.count(F.lit(1)).alias("n_messages")))


def quarantined_messages(messages: DataFrame) -> DataFrame:
    """Messages that carry no observation, with the first reason that applies."""
    return (with_outcome(messages).where(F.col("outcome") != "observation")
            .select(*IDENTITY, F.col("outcome").alias("reason"), "value"))


def offset_audit(messages: DataFrame) -> DataFrame:
    """Per log partition: counts, offset range, missing offsets and null/empty values."""
    per_offset = messages.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("value").isNull().cast("long")).alias("nulls"),
        F.sum((F.length("value") == 0).cast("long")).alias("empties"))
    out = per_offset.groupBy("topic", "partition").agg(
        F.sum("n").alias("n_messages"), F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("_distinct"), F.sum("nulls").alias("n_null_values"),
        F.coalesce(F.sum("empties"), F.lit(0)).alias("n_empty_values"))
    missing = F.col("max_offset") - F.col("min_offset") + 1 - F.col("_distinct")
    return out.select("topic", "partition", "n_messages", "min_offset", "max_offset",
                      missing.alias("n_missing"), "n_null_values", "n_empty_values")


def json_fields(v: F.Column, text: F.Column) -> F.Column:
    """Every value inside a JSON object, as distinct texts ``kind:path``, at any depth.

    ``v`` is the object as a variant, ``text`` its text. One step lists the children of all containers of
    the step before. The nesting can't be deeper than the text has opening brackets, which bounds the steps;
    those below the deepest value have nothing to do.
    """
    def child(path: F.Column, value: F.Column) -> F.Column:
        return F.struct(path.alias("path"), json_kind(value).alias("kind"), value.alias("value"))

    def children(parent: F.Column) -> F.Column:
        path, value = parent["path"], parent["value"]
        fields = F.transform(F.map_entries(F.try_variant_get(value, "$", "map<string,variant>")), lambda field: child(
            F.concat(path, F.when(path != "", ".").otherwise(""), field["key"]), field["value"]))
        items = F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda item: child(F.concat(path, F.lit("[]")), item))
        return F.coalesce(F.when(parent["kind"] == "object", fields).otherwise(items), none)

    def step(state: F.Column, _: F.Column) -> F.Column:
        below = F.flatten(F.transform(state["open"], children))
        found = F.transform(below, lambda c: F.concat(c["kind"], F.lit(":"), c["path"]))
        return F.struct(F.array_distinct(F.concat(state["found"], found)).alias("found"),
                        F.filter(below, lambda c: c["kind"].isin("object", "array")).alias("open"))

    none = F.array().cast("array<struct<path:string,kind:string,value:variant>>")
    start = F.struct(F.array().cast("array<string>").alias("found"), F.array(F.struct(
        F.lit("").alias("path"), F.lit("object").alias("kind"), v.alias("value"))).alias("open"))
    brackets = F.length(text) - F.length(F.translate(text, "{[", ""))
    return F.reduce(F.sequence(F.lit(1), F.greatest(brackets, F.lit(1))), start, step)["found"]


def field_inventory(messages: DataFrame) -> DataFrame:
    """Every path and kind of value in messages that hold one JSON object, with the number of messages and
    the first and last log time. Each message names a field once, so counting needs no second grouping."""
    staged = messages.select("timestamp", decode_value("value").alias("_text")).withColumn("_v", json_variant("_text"))
    fields = staged.where(is_json_object("_text", F.col("_v"))).select(
        "timestamp", F.explode(json_fields(F.col("_v"), F.col("_text"))).alias("_field"))
    counted = fields.groupBy("_field").agg(F.count(F.lit(1)).alias("n_messages"), F.min("timestamp").alias("first_seen"),
                                           F.max("timestamp").alias("last_seen"))
    path = F.expr("substring(_field, instr(_field, ':') + 1)")
    return counted.select(path.alias("path"), F.substring_index("_field", ":", 1).alias("kind"), "n_messages", "first_seen",
                          "last_seen", path.isin(schema_paths(OBSERVATION_SCHEMA)).alias("in_schema"))


def with_ingest_date(obs: DataFrame) -> DataFrame:
    """Add ``ingest_date``, the date part of the parsed ingest time, for partitioned storage."""
    return obs.withColumn("ingest_date", F.to_date(parse_timestamp("ingest_time", allow_space=False)))


def validate_responses(responses: DataFrame) -> DataFrame:
    """Classify raw weather-service responses before publishing."""
    body, v = F.col("body"), F.col("_v")
    outcome = (F.when(body.isNull(), F.lit("no_body"))
               .when(F.col("http_status") != 200, F.lit("error_status"))
               .when(~is_json_object(body, v), F.lit("not_json"))
               .when(~(has_non_null_key(body, "main", v) & has_non_null_key(body, "name", v)),
                     F.lit("no_observation"))
               .otherwise(F.lit("ok")))
    staged = responses.select("response_id", "http_status", "body", json_variant("body").alias("_v"))
    return staged.select("response_id", outcome.alias("outcome"),
                         has_key(body, "ingest_time", v).alias("had_ingest_time"))


def stamp_responses(responses: DataFrame) -> DataFrame:
    """Responses whose body is one JSON object, stamped with their fetch time as ``ingest_time``.

    Returns ``response_id, ingest_time, value`` (UTF-8 JSON bytes), ready to publish unkeyed.
    """
    staged = responses.select("response_id", "body", "fetched_at", json_variant("body").alias("_v"))
    stamped = staged.where(is_json_object("body", F.col("_v"))).withColumn(
        "ingest_time", ingest_time_text("fetched_at"))
    return stamped.select("response_id", "ingest_time",
                          stamp_ingest_time("body", "ingest_time", F.col("_v")).cast("binary").alias("value"))


def unpublished_responses(responses: DataFrame) -> DataFrame:
    """Responses that cannot be published (no body, or a body that is not a JSON object)."""
    staged = responses.withColumn("_v", json_variant("body"))
    return staged.where(~is_json_object("body", F.col("_v"))).select(
        "response_id", "city", "fetched_at", "http_status",
        F.when(F.col("body").isNull(), F.lit("no_body")).otherwise(F.lit("not_json_object")).alias("reason"))


def site_gaps(messages: DataFrame, min_gap_seconds: int = 7200) -> DataFrame:
    """Per site, periods longer than ``min_gap_seconds`` between consecutive observation times.

    Uses the distinct event times of each site; the previous time comes from the day-bucketed
    ordered operator, so a site with a large share of messages is never windowed in one task.
    """
    obs = with_event_time(parse_messages(messages, keep=[])).where(
        F.col("name").isNotNull() & F.col("event_time").isNotNull())
    times = obs.select("name", F.col("event_time").alias("t")).distinct()
    out = sequences.with_previous(times, ["name"], ["t"], F.to_date("t"), ["t"])
    gap = seconds_between("t", "prev_t")
    return (out.where(F.col("prev_t").isNotNull() & (gap > min_gap_seconds))
            .select("name", F.col("prev_t").alias("gap_start"), F.col("t").alias("gap_end"),
                    (gap / 60.0).alias("gap_minutes")))
