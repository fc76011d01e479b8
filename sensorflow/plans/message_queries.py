"""Query plans over the weather message log and the raw weather-service responses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators import observations as O
from sensorflow.operators.forecast import forecast_day
from sensorflow.sources.files import read_table

FORECAST_DAY = datetime(2026, 3, 30)


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def parse_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message parsed into the nested observation fields, with its identity."""
    return O.parse_messages(_messages(spark, data_dir))


def flatten_observation_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per weather condition reported in a message."""
    return O.flatten_conditions(_messages(spark, data_dir))


def observation_site_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather summary per observation site."""
    return O.site_daily_summary(_messages(spark, data_dir))


def observation_condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each weather condition was reported per day, and by how many sites."""
    return O.condition_counts(_messages(spark, data_dir))


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages logged more than ten minutes after their ingest time."""
    return O.late_messages(_messages(spark, data_dir), 600)


def message_parse_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of messages by what they hold."""
    return O.parse_outcomes(_messages(spark, data_dir))


def stream_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log partition: counts, offset range, gaps and null or empty values."""
    return O.offset_audit(_messages(spark, data_dir))


STREAM_OFFSET_AUDIT_SQL = """
SELECT topic, "partition", count(*) AS n_messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS n_missing,
       count(*) FILTER (WHERE value IS NULL) AS n_null_values,
       count(*) FILTER (WHERE octet_length(value) = 0) AS n_empty_values
FROM messages GROUP BY 1, 2
"""


def api_response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw weather response classified as usable or by what is wrong with it."""
    return O.validate_responses(_responses(spark, data_dir))


def publish_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses holding a JSON object, stamped with their ingest time, as message values."""
    return O.stamp_responses(_responses(spark, data_dir))


def unpublished_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses a publishing run leaves out (no body, or a body that is not a JSON object)."""
    return O.unpublished_responses(_responses(spark, data_dir))


def observation_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, periods over two hours with no observation, to spot sites that went quiet."""
    return O.site_gaps(_messages(spark, data_dir), 7200)


def observation_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that occurs in the messages, with its kinds, how often, and whether the ingest schema has it."""
    return O.field_inventory(_messages(spark, data_dir))


def forecast_site_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly temperature forecast of every site for one day, learned from the days before, beside what came."""
    observed = O.with_event_time(O.parse_messages(_messages(spark, data_dir), keep=[]))
    return forecast_day(observed.selectExpr("name", "event_time AS t", "main.temp AS temp"), FORECAST_DAY)


def site_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly temperatures of every site without holes, missing hours filled between their neighbours."""
    return O.hourly_series(_messages(spark, data_dir))
