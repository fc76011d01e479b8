"""Catalog table sink for enriched readings.

The table is Parquet, partitioned by the reading's date (``created_date``), so replacing a time
range rewrites only the days it touches (dynamic partition overwrite) and readers prune by date.
Appends match columns by name, never by position.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.session import session_setting

PARTITION_COLUMN = "created_date"


def ensure_table(spark: SparkSession, name: str, ddl: str, location: str | None = None,
                 partition_by: str | None = PARTITION_COLUMN, partition_type: str = "DATE") -> None:
    """Create the database and the table if absent; existing data is kept."""
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    cols = ddl + (f", {partition_by} {partition_type}" if partition_by else "")
    sql = f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet"
    if partition_by:
        sql += f" PARTITIONED BY ({partition_by})"
    if location:
        sql += f" LOCATION '{location}'"
    spark.sql(sql)


def _with_partition(df: DataFrame, ts: str = "created_at") -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, F.to_date(F.col(ts)))


def table_append(df: DataFrame, name: str) -> None:
    """Append rows to an existing catalog table, matching columns by name."""
    spark = df.sparkSession
    target = spark.table(name).columns
    src = _with_partition(df) if PARTITION_COLUMN in target and PARTITION_COLUMN not in df.columns else df
    src.select(*target).write.insertInto(name)


def replace_range(spark: SparkSession, name: str, rows: DataFrame, start: datetime, end: datetime,
                  staging_path: str, ts: str = "created_at") -> None:
    """Replace the table's rows with ``start <= ts < end`` by ``rows``; rows outside stay.

    Only the date partitions the range touches are rewritten. Their new content (old rows outside
    the range plus ``rows``) is first written to ``staging_path``, a new folder, so the table is
    never read and overwritten by the same job; touched days left with no rows are dropped.
    """
    target = spark.table(name).columns
    first, last = start.date().isoformat(), (end - timedelta(microseconds=1)).date().isoformat()
    held = [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]
    days = [day for day in held if first <= day <= last]
    start_l, end_l = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    existing = spark.table(name).where(F.col(PARTITION_COLUMN).between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    kept = existing.where(~((F.col(ts) >= start_l) & (F.col(ts) < end_l)))
    new = _with_partition(rows).select(*target)
    kept.select(*target).unionByName(new).write.mode("errorifexists").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    # Only the partitions present in the staged rows are replaced, whatever the session's default.
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        staged.select(*target).write.insertInto(name, overwrite=True)
    written = {str(r[0]) for r in staged.select(PARTITION_COLUMN).distinct().collect()}
    for day in days:
        if day not in written:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({PARTITION_COLUMN} = DATE'{day}')")
    spark.catalog.refreshTable(name)
