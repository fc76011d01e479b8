"""Writers: catalog tables, JDBC tables, CSV exports and landings, partitioned Parquet, Kafka."""

from sensorflow.sinks.catalog import ensure_table, replace_range, table_append
from sensorflow.sinks.files import csv_export, csv_landing, write_partitioned_parquet
from sensorflow.sinks.jdbc import ensure_jdbc_table, jdbc_append, jdbc_delete_range
from sensorflow.sinks.kafka import kafka_sink

__all__ = [
    "csv_export", "csv_landing", "ensure_jdbc_table", "ensure_table", "jdbc_append", "jdbc_delete_range",
    "kafka_sink", "replace_range", "table_append", "write_partitioned_parquet",
]
