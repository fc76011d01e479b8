"""One-pass frequency sketches for readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(readings: DataFrame, share: float = 0.01, k: int = 2000) -> DataFrame:
    """Devices sending at least ``share`` of all readings, with counts too high by at most N/(k+1).

    N counts every row, those without a device included. Every device at or above the share is
    reported, and no device below share - 1/(k+1) of the rows can be. The sketch's error is 3.5
    divided by its slots, of which it uses three quarters, so 4k tracked devices keep the bound.
    """
    tracked = 4 * k
    top = readings.agg(F.count(F.lit(1)).alias("n"),
                       F.expr(f"approx_top_k(device_id, {tracked}, {tracked})").alias("top"))
    return (top.select("n", F.explode("top").alias("d"))
            .where(F.col("d.item").isNotNull() & (F.col("d.count") >= F.col("n") * share))
            .select(F.col("d.item").alias("device_id"), F.col("d.count").alias("est_count")))
