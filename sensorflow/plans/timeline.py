"""A stored history of registry statuses that takes in new offers and reports the periods they changed.

Every merge writes only the periods it added or changed to a folder of its own, named by the merge. The
history is the newest version of each period over all finished merges. So a merge becomes visible in one
step, one that died is written again, and a repeated one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.registry import changed_periods
from sensorflow.session import glob_paths, path_exists

PERIOD_DDL = ("device_id STRING, first_offer_id BIGINT, status STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, "
              "n_offers BIGINT, is_current BOOLEAN")
PERIOD_COLUMNS = [column.split()[0] for column in PERIOD_DDL.split(", ")]


def _versions(spark: SparkSession, path: str) -> DataFrame:
    """All versions of all periods, with the name of their merge in ``merge``."""
    finished = [mark.rsplit("/", 1)[0] for mark in glob_paths(spark, f"{path}/merge=*/_SUCCESS")]
    schema = f"{PERIOD_DDL}, merge STRING"
    return spark.read.schema(schema).option("basePath", path).parquet(*finished) if finished else spark.createDataFrame([], schema)


def _newest(versions: DataFrame, *keys: str) -> DataFrame:
    newest = versions.groupBy(*keys).agg(F.max(F.struct("merge", F.struct(*PERIOD_COLUMNS).alias("period"))).alias("last"))
    return newest.select("last.period.*")


def stored_timeline(spark: SparkSession, path: str) -> DataFrame:
    """The history as it stands: one row for each period of each device."""
    return _newest(_versions(spark, path), "device_id", "first_offer_id")


def merge_offers(spark: SparkSession, path: str, name: str, offers: DataFrame) -> DataFrame:
    """Merge ``offers`` into the history at ``path`` and return the periods that were added or changed.

    Merges are ordered by ``name``, such as a date, and each holds newer offers than those before it. A
    device's open period is the only one that new offers can change, so no closed period is read. A name
    that was merged before returns the same periods and leaves the history as it is.
    """
    folder = f"{path.rstrip('/')}/merge={name}"
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        # A device has one open period at a time, the newest that was ever written as open.
        open_ = _newest(_versions(spark, path).where("is_current"), "device_id")
        changed_periods(open_, offers).select(*PERIOD_COLUMNS).write.mode("overwrite").parquet(folder)
    return spark.read.schema(PERIOD_DDL).parquet(folder)
