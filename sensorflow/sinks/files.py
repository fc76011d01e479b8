"""File sinks: a headed CSV export, CSV landing by batch second, and date-partitioned Parquet."""

from __future__ import annotations

from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.columns import format_timestamp
from sensorflow.session import glob_paths, session_setting
from sensorflow.sources.files import CSV_ESCAPE

# Six fraction digits and no trimming, so the export holds exactly what the table holds.
CSV_EXPORT_OPTIONS = {
    "escape": CSV_ESCAPE,
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# A compressed file is read by one task, so it holds a bounded number of rows.
COMPRESSED = {"compression": "gzip", "maxRecordsPerFile": "1000000"}


def csv_export(df: DataFrame, path: str, drop: tuple[str, ...] = ("created_date",), part: str | None = None,
               changed: datetime | None = None) -> None:
    """Replace a headed CSV snapshot of a whole table.

    With ``part``, a column of times, the snapshot has one folder of compressed files for each of its values.
    Only the ``changed`` part and parts that the snapshot lacks are written then: the others hold the table's
    rows already. A snapshot without such folders is replaced as a whole.
    """
    rows = df.select(*[c for c in df.columns if c not in drop])
    if part is None:
        rows.write.mode("overwrite").options(**CSV_EXPORT_OPTIONS).csv(path)
        return
    held = [datetime.fromisoformat(unquote(folder.rsplit("=", 1)[1]))
            for folder in glob_paths(df.sparkSession, f"{path.rstrip('/')}/{part}=*")]
    (rows.where(~F.col(part).isin([at for at in held if at != changed])).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if held else "static").partitionBy(part)
     .options(**CSV_EXPORT_OPTIONS, **COMPRESSED).csv(path))


# Landed text keeps NULL apart from the empty string: NULL is written as \N, '' as "".
LANDING_NULL = "\\N"


def csv_landing(df: DataFrame, path: str, ts_col: str | None = None, stamp_col: str = "batch_ts",
                mode: str = "append", null_value: str = LANDING_NULL, compressed: bool = False) -> None:
    """Land rows as headed CSV in one folder per batch second (``batch_ts=yyyyMMdd_HHmmss``).

    The stamp moves from the file name into the folder, so readers select batches by partition
    filters instead of parsing file names. Pass ``ts_col`` to derive the stamp from a time column.
    Text is written unchanged (no trimming); read it back with ``csv_scan(..., null_value=...)``.
    ``compressed`` files end in ``.csv.gz``.
    """
    out = df if ts_col is None else df.withColumn(stamp_col, format_timestamp(F.col(ts_col), "stamp"))
    (out.write.mode(mode).partitionBy(stamp_col)
     .options(header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
              nullValue=null_value, escape=CSV_ESCAPE, **(COMPRESSED if compressed else {}))
     .csv(path))


def write_partitioned_parquet(df: DataFrame, path: str, partition_col: str | list[str], mode: str = "overwrite") -> None:
    """Write Parquet partitioned by one column or several; overwriting replaces only the partitions
    present in ``df`` (dynamic partition overwrite)."""
    with session_setting(df.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        (df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(path))
