"""Rows that repeat another row's content, found by digest."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_copies(signed: DataFrame, keep: Callable[[str], Column] = F.min) -> DataFrame:
    """Return every row of ``signed`` (``id``, ``digest``) that isn't the one its group keeps.

    Rows with equal digests form a group, and ``keep`` (``F.min`` or ``F.max``) picks the id that stays.
    Returns ``id``, ``digest`` and ``keep_id``, once for repeated rows; null ids and digests are left out.
    A group's rows are dealt to many tasks by id and only each share's pick is brought together, so a
    digest that a third of all rows have is no single task's work. ``signed`` is read more than once.
    """
    shares = int(signed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = signed.select("id", "digest", F.pmod(F.xxhash64("id"), F.lit(shares)).alias("share")).dropna().distinct()
    picks = dealt.groupBy("digest", "share").agg(keep("id").alias("pick"), F.count("*").alias("members"))
    groups = picks.groupBy("digest").agg(keep("pick").alias("keep_id"), F.sum("members").alias("members")).where("members > 1")
    known = picks.select("digest", "share").join(groups.select("digest", "keep_id"), "digest")
    return dealt.join(known, ["digest", "share"]).where("id <> keep_id").select("id", "digest", "keep_id")
