"""Catalog tables, read through SQL names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a whole catalog table by name."""
    return spark.table(name)
