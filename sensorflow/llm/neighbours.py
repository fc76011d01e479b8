"""Approximate nearest neighbours by cosine, over several space-filling curves.

A Hilbert curve passes through space so that points close on the curve are close in space; the reverse
holds only mostly, so vectors are projected to a few dimensions in many random ways and ordered along a
shifted curve in each. Every ordering is cut into ranges of about equal numbers of vectors. A query is
compared with its own range and both neighbouring ones, and the best of all orderings are merged.
Vectors that are nearly equal share a place on every curve, where no bound parts them; such a range is
dealt out to several groups by id, and its queries go to each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.batches import materialise

CURVES = 32
DIMENSIONS = 8
BITS = 6
SAMPLE = 50_000
RANGE_FACTOR = 2.5
GROUP_VECTORS = 20_000


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each row of integer coordinates below ``2 ** bits`` on the Hilbert curve through them."""
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            upper = (x[i] >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[i] ^= swapped
            x[0] ^= np.where(upper, low, swapped)
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    keys = np.zeros(len(cells), dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << 1 | (row >> bit & 1)
    return keys


class Curves:
    """Random projections and shifts, the same for a seed on every machine."""

    def __init__(self, width: int, curves: int, seed: int):
        rng = np.random.default_rng(seed)
        self.directions = rng.normal(size=(curves, width, min(width, DIMENSIONS)))
        self.directions /= np.linalg.norm(self.directions, axis=1, keepdims=True)
        self.shifts = rng.random((curves, min(width, DIMENSIONS)))
        self.span = 4 / np.sqrt(width)

    def keys(self, units: np.ndarray) -> np.ndarray:
        """Curve keys of unit vectors, one row for each curve."""
        top = (1 << BITS) - 1
        places = [(units @ d / self.span + 0.5 + s / 8) * top for d, s in zip(self.directions, self.shifts)]
        return np.stack([hilbert_keys(np.clip(p, 0, top).astype(np.int64)) for p in places])


def _units(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), dtype=np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def range_groups(keys: np.ndarray, bounds: np.ndarray, weight: float, most: int) -> np.ndarray:
    """Into how many groups of about ``most`` vectors each range of one curve is dealt, from the keys of a
    sample in which each stands for ``weight`` vectors."""
    held = np.bincount(np.searchsorted(bounds, keys), minlength=len(bounds) + 1) * weight
    return np.maximum(1, np.ceil(held / most)).astype(np.int64)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, curves: int = CURVES, seed: int = 11,
                       group_vectors: int = GROUP_VECTORS) -> DataFrame:
    """Find the ``k`` nearest other vectors of every query among all vectors.

    Reads ``vec_id`` (unique) and ``embedding``, an array of numbers; other columns are ignored. Rows whose
    vector is null, empty, zero or holds a null or non-finite number take no part, nor do those of another
    length than the most frequent one. ``is_query`` is a condition on ``vec_id``. Ranges hold a multiple of
    the square root of the number of vectors, and their bounds come from at most ``SAMPLE`` vectors.
    Ranges of more than about ``group_vectors`` are searched in several groups.

    Equal vectors have equal neighbours, so each distinct one is searched once, and only its ``k + 1`` first
    ids are candidates. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine of
    the original vectors in double precision; ties go to the smaller id.
    """
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        "vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)")
    widths = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = "query_id long, rank int, vec_id long, score double"
    spark = vectors.sparkSession
    if widths is None:
        return spark.createDataFrame([], schema)
    usable = usable.where(F.size("vector") == widths.width)
    by_vector = Window.partitionBy("vector").orderBy("vec_id")
    indexed = usable.withColumn("place", F.row_number().over(by_vector)).where(F.col("place") <= k + 1).drop("place")
    queries = usable.where(is_query)
    first = queries.groupBy("vector").agg(F.min("vec_id").alias("first_id"))
    asked = materialise(queries.join(first, "vector").select("vec_id", "first_id", "vector"))

    model = Curves(widths.width, curves, seed)
    share = min(1.0, SAMPLE / widths["count"])
    sample = usable.where(F.pmod(F.xxhash64(F.lit(3), "vec_id"), F.lit(1_000_000)) < int(1_000_000 * share)).limit(2 * SAMPLE).toPandas()
    ranges = max(1, int(widths["count"] / (RANGE_FACTOR * widths["count"] ** 0.5)))
    keys = model.keys(_units(sample["vector"])) if len(sample) else np.zeros((curves, 1))
    bounds = np.quantile(keys, np.arange(1, ranges) / ranges, axis=1, method="nearest").T
    # Of equal vectors only the first few are candidates.
    single = sample.groupby(sample["vector"].map(lambda v: hash(np.asarray(v).tobytes()))).cumcount().to_numpy() <= k if len(sample) else np.ones(1, dtype=bool)
    groups = [range_groups(own[single], b, widths["count"] / max(1, len(sample)), group_vectors) for own, b in zip(keys, bounds)]
    shared = spark.sparkContext.broadcast((model, bounds, groups))

    def place(batches: Iterator[pd.DataFrame], reach: int) -> Iterator[pd.DataFrame]:
        model, bounds, groups = shared.value
        for batch in batches:
            for curve, keys in enumerate(model.keys(_units(batch["vector"]))):
                own = np.searchsorted(bounds[curve], keys)
                for step in range(-reach, reach + 1):
                    rows = np.flatnonzero((own + step >= 0) & (own + step <= len(bounds[curve])))
                    part, ids = own[rows] + step, batch["vec_id"].to_numpy()[rows]
                    parted = groups[curve][part]
                    dealt = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) % parted
                    # Vectors go to one group of their range, queries to each.
                    for group in range(parted.max(initial=0)) if reach else [dealt]:
                        to = np.flatnonzero(parted > group)
                        yield pd.DataFrame({"curve": curve, "part": part[to], "dealt": group if reach else dealt, "asked": reach > 0,
                                            "vec_id": ids[to], "vector": batch["vector"].to_numpy()[rows[to]]})

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        asked = rows["asked"].to_numpy(dtype=bool)
        ids, units = rows["vec_id"].to_numpy(), _units(rows["vector"])
        held = np.flatnonzero(~asked)[np.argsort(ids[~asked])]
        found = []
        for block in np.array_split(np.flatnonzero(asked), 1 + asked.sum() // 1000) if len(held) else []:
            near = np.argsort(-np.round(units[block] @ units[held].T, 12), axis=1, kind="stable")[:, :k + 1]
            found.append(pd.DataFrame({"first_id": np.repeat(ids[block], near.shape[1]), "vec_id": ids[held[near]].ravel(),
                                       "score": np.einsum("qd,qkd->qk", units[block], units[held[near]]).ravel()}))
        return pd.concat(found) if found else pd.DataFrame({"first_id": [], "vec_id": [], "score": []})

    columns = "curve int, part int, dealt int, asked boolean, vec_id long, vector array<double>"
    placed = indexed.mapInPandas(lambda b: place(b, 0), columns).unionByName(
        asked.where("vec_id = first_id").select("vec_id", "vector").mapInPandas(lambda b: place(b, 1), columns))
    found = placed.groupBy("curve", "part", "dealt").applyInPandas(search, "first_id long, vec_id long, score double").distinct()
    best = Window.partitionBy("first_id").orderBy(F.desc("score"), "vec_id")
    near = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    pairs = asked.select(F.col("vec_id").alias("query_id"), "first_id").join(near, "first_id").where("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("place"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
