"""Scalar column functions: parsing, formatting and classification of raw text and bytes."""

from sensorflow.functions.columns import (
    DEFAULT_CURSOR,
    base_name,
    blank_to_null,
    city_key,
    filename_stamp_text,
    filename_timestamp,
    format_timestamp,
    gateway_of,
    hash_uniform,
    is_finite,
    is_number_text,
    parse_temperature,
    parse_timestamp,
    round_measure,
    seconds_between,
    truncate_to_second,
)
from sensorflow.functions.payloads import (
    OBSERVATION_FIELDS,
    OBSERVATION_SCHEMA,
    decode_value,
    encode_payload,
    ingest_time_text,
    message_outcome,
    parse_payload,
    stamp_ingest_time,
)

__all__ = [
    "DEFAULT_CURSOR", "OBSERVATION_FIELDS", "OBSERVATION_SCHEMA", "base_name", "blank_to_null",
    "city_key", "decode_value", "encode_payload", "filename_stamp_text", "filename_timestamp",
    "format_timestamp", "gateway_of", "hash_uniform", "ingest_time_text", "is_finite",
    "is_number_text", "message_outcome", "parse_payload", "parse_temperature", "parse_timestamp",
    "round_measure", "seconds_between", "stamp_ingest_time", "truncate_to_second",
]
