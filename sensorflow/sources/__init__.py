"""Readers: Parquet tables, landed CSV files, JDBC tables, catalog tables and the message log."""

from sensorflow.sources.files import (
    READINGS_RAW_SCHEMA,
    csv_scan,
    csv_scan_since,
    landing_scan_since,
    read_table,
)
from sensorflow.sources.jdbc import jdbc_scan
from sensorflow.sources.catalog import table_scan
from sensorflow.sources.kafka import kafka_source, message_file_stream

__all__ = [
    "READINGS_RAW_SCHEMA", "csv_scan", "csv_scan_since", "landing_scan_since", "jdbc_scan", "kafka_source",
    "message_file_stream", "read_table", "table_scan",
]
