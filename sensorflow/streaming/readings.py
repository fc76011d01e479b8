"""Streaming jobs over landed reading files.

A file stream reads each landed file exactly once, tracked in its checkpoint, so a file that lands
hours late is still enriched (a time cursor would miss it). ``landed_csv_stream`` reads the CSV
landing folder; any stream with the raw readings columns and ``source_file`` works the same.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.functions.columns import is_finite
from sensorflow.operators.enrich import enrich_join, project_enriched, select_landed_files, typed_for_enrichment
from sensorflow.operators.readings import with_types
from sensorflow.session import session_setting, use_required_settings
from sensorflow.sources.files import CSV_ESCAPE, READINGS_RAW_SCHEMA
from sensorflow.streaming.sinks import DEFAULT_TRIGGER, start_changelog_sink, start_file_sink

CITY_LATENESS = "3 hours"


def landed_csv_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream headed CSV reading files as they land, with the file each row came from."""
    use_required_settings(spark)
    reader = (spark.readStream.schema(READINGS_RAW_SCHEMA).option("header", True)
              .option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").option("escape", CSV_ESCAPE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.csv(landing_dir)
    return df.select("*", F.col("_metadata.file_path").alias("source_file"))


def enriched_stream(raw: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings of correctly named files with a parsed time, joined to the registry (a static table)."""
    typed = typed_for_enrichment(select_landed_files(raw)).where(F.col("created_at").isNotNull())
    return project_enriched(enrich_join(typed, sensors))


def start_enrich_with_current_registry(raw: DataFrame, registry: Callable[[SparkSession], DataFrame], path: str,
                                       checkpoint: str, trigger: str = DEFAULT_TRIGGER,
                                       available_now: bool = False) -> StreamingQuery:
    """Enrich each newly landed file with the registry as it stands when the file is read.

    ``registry`` reads the registry anew for every batch, so devices registered while the stream runs
    are joined. Each batch fills its own folder ``path/_batch_id=<id>``; a redone batch replaces it.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        enriched_stream(batch, registry(batch.sparkSession)).write.mode("overwrite").parquet(
            f"{path.rstrip('/')}/_batch_id={batch_id}")

    writer = raw.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def start_enrich_reading_files(raw: DataFrame, sensors: DataFrame, path: str, checkpoint: str,
                               trigger: str = DEFAULT_TRIGGER, available_now: bool = False,
                               table: str | None = None) -> StreamingQuery:
    """Append enriched rows of each newly landed file to a Parquet folder or a catalog table.

    The registry's files are those found at the start: for one that grows while the stream runs, use
    ``start_enrich_with_current_registry``."""
    out = enriched_stream(raw, sensors)
    if table:
        # Match the catalog table's columns by name (it may carry the reading-date partition).
        target = raw.sparkSession.table(table).columns
        if "created_date" in target:
            out = out.withColumn("created_date", F.to_date("created_at"))
        out = out.select(*target)
        writer = out.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
        with session_setting(raw.sparkSession, "spark.sql.shuffle.partitions",
                             str(raw.sparkSession.sparkContext.defaultParallelism)):
            return writer.toTable(table)
    return start_file_sink(out, path, checkpoint, trigger=trigger, available_now=available_now)


def city_hourly_readings(raw: DataFrame, lateness: str = CITY_LATENESS) -> DataFrame:
    """Hourly per-city reading counts and mean temperature in event time (reading creation time)."""
    r = with_types(select_landed_files(raw)).where(F.col("t").isNotNull() & F.col("city").isNotNull())
    value = F.when(is_finite("v"), F.col("v").cast("double"))
    agg = (r.withWatermark("t", lateness)
           .groupBy("city_key", F.window("t", "1 hour").alias("w"))
           .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(value).alias("avg_temp")))
    return agg.select("city_key", F.col("w.start").alias("window_start"), "n_rows", "avg_temp")


def start_city_hourly_readings(raw: DataFrame, path: str, checkpoint: str, output_mode: str = "append",
                               trigger: str = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Run ``city_hourly_readings``: append mode writes a window once the watermark passes its end
    plus ``CITY_LATENESS``; update mode keeps a changelog of every change."""
    stats = city_hourly_readings(raw)
    if output_mode == "append":
        return start_file_sink(stats, path, checkpoint, trigger=trigger, available_now=available_now)
    return start_changelog_sink(stats, path, checkpoint, trigger=trigger, available_now=available_now)
