"""JDBC sink for enriched readings. The database assigns ids; Spark never numbers fact rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorflow.sources.jdbc import jdbc_execute, jdbc_table_exists


def ensure_jdbc_table(spark: SparkSession, options: dict, table: str, create_sql: str) -> None:
    """Create the target table from the caller's DDL (identity column and defaults included)
    once; an existing table and its data are kept."""
    if not jdbc_table_exists(spark, options, table):
        jdbc_execute(spark, options, [create_sql])


def jdbc_append(df: DataFrame, options: dict, table: str, batch_size: int = 10000,
                num_partitions: int | None = None) -> None:
    """Append rows; columns absent from ``df`` (such as the id) are filled by the database.

    ``num_partitions`` caps concurrent connections to the database.
    """
    writer = df.write.format("jdbc").options(**options).option("dbtable", table) \
        .option("batchsize", str(batch_size)).mode("append")
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.save()


def jdbc_delete_range(spark: SparkSession, options: dict, table: str, start: datetime, end: datetime,
                      ts: str = "created_at") -> None:
    """Delete the rows of one time range, before a redone run appends them again."""
    jdbc_execute(spark, options, [
        f"DELETE FROM {table} WHERE {ts} >= TIMESTAMP('{start:%Y-%m-%d %H:%M:%S.%f}') "
        f"AND {ts} < TIMESTAMP('{end:%Y-%m-%d %H:%M:%S.%f}')"])
