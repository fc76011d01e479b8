"""File sources: the Parquet tables of a data folder and landed, headed CSV reading files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.columns import filename_stamp_text, filename_timestamp, truncate_to_second
from sensorflow.session import glob_paths, path_exists, table_path, use_required_settings

# Landed readings are text until typed; the header names the columns.
# Quotes inside a quoted field are doubled, as standard CSV writers do.
CSV_ESCAPE = '"'
BATCH_FOLDERS = "batch_ts=*"
READINGS_RAW_SCHEMA = ("name STRING, city STRING, temperature STRING, device_id STRING, "
                       "created_at STRING")


def read_table(spark: SparkSession, root: str, name: str, row_ids: bool = False) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``.

    With ``row_ids`` the file name and the row's index inside its file are added as
    ``_row_file``/``_row_index``: a stable identity for rows that are otherwise identical, the
    same however the scan is split into tasks.
    """
    use_required_settings(spark)
    df = spark.read.parquet(table_path(root, name))
    if row_ids:
        df = df.select("*", F.col("_metadata.file_name").alias("_row_file"),
                       F.col("_metadata.row_index").alias("_row_index"))
    return df


def stream_table(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """Stream the rows of one Parquet table, whether it is a single file or a folder of part files."""
    use_required_settings(spark)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if files.getFileStatus(path).isDirectory():
        return reader.parquet(table_path(root, name))
    return reader.option("pathGlobFilter", path.getName()).parquet(root)


def csv_scan(spark: SparkSession, paths: str | list[str], schema: str = READINGS_RAW_SCHEMA,
             recursive: bool = True, glob: str | None = "*.csv", null_value: str | None = None) -> DataFrame:
    """Read headed CSV files as one table of strings, with the file each row came from.

    The schema is always given, so Spark never infers one; ``source_file`` carries the full path.
    Text is read untrimmed. By default an empty field is NULL; with ``null_value`` only that token
    is NULL and empty fields stay empty strings (as written by ``sinks.csv_landing``).
    """
    use_required_settings(spark)
    reader = (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("escape", CSV_ESCAPE))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.csv(paths)
    return df.select("*", F.col("_metadata.file_path").alias("source_file"))


def csv_scan_since(spark: SparkSession, landing_dir: str, since: datetime | str,
                   schema: str = READINGS_RAW_SCHEMA) -> DataFrame:
    """Read only landed files whose name stamp is at or after ``since`` cut to the second.

    Files with a wrong prefix or suffix, or an impossible stamp, are skipped without error. The
    filter is on ``_metadata.file_name``, so Spark prunes whole files before reading them; the
    row-level time filter is applied later by the caller, so a stamp later than its rows is safe.
    """
    df = csv_scan(spark, landing_dir, schema, glob="fake_weather_*.csv")
    stamp = filename_timestamp(F.col("_metadata.file_name"))
    return df.where(stamp >= truncate_to_second(F.lit(since).cast("timestamp")))


def landing_scan_since(spark: SparkSession, landing_dir: str, since: datetime | str,
                       schema: str = READINGS_RAW_SCHEMA, null_value: str | None = "\\N",
                       batches: str | None = None) -> DataFrame:
    """Read a landing laid out as one folder per batch second (``batch_ts=yyyyMMdd_HHmmss``),
    keeping only batches at or after ``since`` cut to the second.

    The stamp sorts as text, so the condition is a partition filter: folders before ``since`` are
    never read. ``null_value`` is the NULL token ``sinks.csv_landing`` writes. ``batches`` is a pattern of the
    batch folders, for a landing that also holds other files.
    """
    use_required_settings(spark)
    stamp = F.date_format(F.date_trunc("second", F.lit(since).cast("timestamp")), "yyyyMMdd_HHmmss")
    reader = (spark.read.schema(f"{schema}, batch_ts STRING").option("header", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("escape", CSV_ESCAPE))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    df = reader.option("basePath", landing_dir).csv(batches or landing_dir).where(F.col("batch_ts") >= stamp)
    return df.select("*", F.col("_metadata.file_path").alias("source_file"))


def landed_since(spark: SparkSession, landing_dir: str, since: datetime | str,
                 schema: str = READINGS_RAW_SCHEMA) -> DataFrame:
    """Read a landing that holds files named by their stamp, folders named by it, or both.

    ``batch_ts`` has the stamp of every row, whichever of the two it came from.
    """
    named = csv_scan_since(spark, landing_dir, since, schema).withColumn("batch_ts", filename_stamp_text("source_file"))
    batches = f"{landing_dir.rstrip('/')}/{BATCH_FOLDERS}"
    if not path_exists(spark, landing_dir) or not glob_paths(spark, batches):
        return named
    return named.unionByName(landing_scan_since(spark, landing_dir, since, schema, batches=batches))
