"""Session helpers: a tuned builder for jobs, required settings and a shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every sensorflow job expects. AQE re-plans joins and coalesces shuffle partitions at
# runtime, and splits skewed join partitions (one device or city can hold a large share of rows).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "sensorflow", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session configured for sensorflow jobs.

    On a cluster leave ``master`` unset so spark-submit decides. ``shuffle_partitions`` should be
    sized so a shuffle partition holds roughly 100-200 MB at the target data volume.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Settings the library's results depend on: every time in the data is a UTC instant or UTC text,
# and a JSON field of the wrong kind must become NULL alone rather than blank its whole record.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.json.enablePartialResults": "true",
    # A JSON object that repeats a key keeps the last value instead of counting as malformed.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def use_required_settings(spark: SparkSession) -> None:
    """Pin the settings in ``REQUIRED_SETTINGS`` on the session (they are read at execution time)."""
    for key, value in REQUIRED_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs in local mode (tests, laptops) a private folder is
    created and registered; on a cluster a missing setting is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="sensorflow-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the store that its path names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a pattern, in order of their names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be handed to local tools."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def table_path(root: str, name: str) -> str:
    """Path of one Parquet table in a folder of tables."""
    return os.path.join(root, f"{name}.parquet")


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set a session setting for the duration of a block and restore the caller's value."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
