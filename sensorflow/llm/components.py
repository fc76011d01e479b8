"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.batches import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with the smallest node it can reach.

    Each pass hangs every node's neighbours on its smallest neighbour, first the larger ones and then
    the smaller ones, until only stars are left; the passes grow with the logarithm of the longest
    path. Only minima are kept for each node, so a node with very many edges is no single task's work.
    Nodes without an edge to another node are left out. Returns (``id``, ``component``).
    """
    stars = materialise(edges.where("a <> b").select(
        F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).distinct())
    seen = None
    while (state := _fingerprint(stars)) != seen:
        seen = state
        both = stars.unionByName(stars.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = both.groupBy("id").agg(F.least(F.min("to"), F.col("id")).alias("least"))
        large = both.where("to > id").join(least, "id").select(F.col("to").alias("id"), F.col("least").alias("to"))
        large = large.unionByName(least.where("least < id").select("id", F.col("least").alias("to"))).distinct()
        least = large.groupBy("id").agg(F.min("to").alias("least"))
        small = large.join(least, "id").where("to <> least").select(F.col("to").alias("id"), F.col("least").alias("to"))
        stars = materialise(small.unionByName(least.select("id", F.col("least").alias("to"))).distinct())
    return stars.select("id", F.col("to").alias("component"))


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first())
