"""Merging the small files that a stream leaves, while the stream writes on and readers read.

The stream's own folder is never touched. A merge writes the rows of many small files to a new folder
``run-<number>``: first ``files``, the names of what it replaces, then ``rows``. Spark marks ``rows`` as
complete in one step, and from then on ``read_merged`` takes the large files instead of the small ones. A
reader that planned before goes on with the small files, and a merge that dies leaves no trace in what is
read. Names of files are all that the driver holds.
"""

from __future__ import annotations

import re
from contextlib import ExitStack
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.session import glob_paths, session_setting

TARGET_BYTES = 256 * 1024 * 1024


def _names(df: DataFrame) -> set[str]:
    """The files a table reads, written as the file source's ``path`` column writes them."""
    return {re.sub("^file:/+", "file:/", unquote(name)) for name in df.inputFiles()}


def _finished_runs(spark: SparkSession, merged: str) -> list[str]:
    return [mark.rsplit("/", 2)[0] for mark in glob_paths(spark, f"{merged}/run-*/rows/_SUCCESS")]


def replaced_files(spark: SparkSession, merged: str) -> DataFrame:
    """Files (``file``) whose rows stand in a larger one. Their owner may remove them once no reader that
    started before the merge is left; from then on the store must be read with ``read_merged``."""
    runs = _finished_runs(spark, merged)
    if not runs:
        return spark.createDataFrame([], "file string")
    return spark.read.schema("file string").parquet(*[f"{run}/files" for run in runs])


def current_files(spark: SparkSession, path: str, merged: str, schema: T.StructType) -> list[str]:
    """The files that hold each row of the store once: the stream's in ``path`` and the merged ones."""
    # The merges come first: a file that one of them replaces is then sure to be seen with it.
    runs = _finished_runs(spark, merged)
    replaced = {row.file for row in replaced_files(spark, merged).collect()} if runs else set()
    files = _names(spark.read.schema(schema).parquet(path))
    for run in runs:
        files |= _names(spark.read.schema(schema).parquet(f"{run}/rows"))
    return sorted(files - replaced)


def read_merged(spark: SparkSession, path: str, merged: str, schema: T.StructType) -> DataFrame:
    """All rows of a store whose stream writes to ``path`` and whose merges go to ``merged``."""
    files = current_files(spark, path, merged, schema)
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def merge_small_files(spark: SparkSession, path: str, merged: str, schema: T.StructType,
                      target_bytes: int = TARGET_BYTES) -> int:
    """Merge the store's files of less than half of ``target_bytes`` into files of about that size.

    Each task reads its share of small files and writes one large file, so no row is shuffled. Returns the
    number of files replaced; with fewer than two small files nothing is done. One merge runs at a time: a
    second one that starts meanwhile fails, because it would write to the same folder.
    """
    files = current_files(spark, path, merged, schema)
    if len(files) < 2:
        return 0
    small = [row.path for row in spark.read.format("binaryFile").load(files).where(
        F.col("length") < target_bytes // 2).select("path").collect()]
    if len(small) < 2:
        return 0
    taken = [int(name.rsplit("-", 1)[1]) for name in glob_paths(spark, f"{merged}/run-*")]
    run = f"{merged}/run-{max(taken, default=0) + 1:09d}"
    spark.createDataFrame([(name,) for name in small], "file string").coalesce(1).write.parquet(f"{run}/files")
    packing = {"maxPartitionBytes": target_bytes, "openCostInBytes": 0, "minPartitionNum": 1}
    with ExitStack() as settings:
        for key, value in packing.items():
            settings.enter_context(session_setting(spark, f"spark.sql.files.{key}", str(value)))
        spark.read.schema(schema).parquet(*small).write.parquet(f"{run}/rows")
    return len(small)
