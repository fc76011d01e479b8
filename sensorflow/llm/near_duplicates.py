"""Exact similarity join of documents on the Jaccard distance of their word shingles.

The Jaccard distance is a metric, so documents can be joined region by region: a pivot document is
compared with its whole region, documents near it are linked to it, and the triangle inequality tells
which of the others can still have a partner near it. Only those boundary documents are compared with
the near ones; the rest forms a region of its own and is joined the same way.

Unrelated texts all lie at distance one from each other, where pivots tell nothing apart. Two exact
filters therefore come first. They follow from a simple fact: a document with a partner shares most of
its shingles with it, so it must share enough of its smallest hashes, and one of its rarest shingles.
The first drops every document that shares too little with all others, the second puts the rest into
regions outside which no partner can lie. Where a large region holds many small groups, so that its pivot
ties few documents, it is parted further into the holders of each single rare shingle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.batches import keep_marked, materialise
from sensorflow.llm.components import connected_components
from sensorflow.llm.shingles import shingle_sets

MIN_PERCENT = 75
REGION_SHINGLES = 4_000_000
RANGE_HASHES = 1_000_000


def near_duplicates(documents: DataFrame, percent: int = MIN_PERCENT, region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """Group documents that are linked, directly or through others, by near-equal shingle sets.

    Two documents link when their sets' intersection is at least ``percent`` hundredths of the union.
    Reads ``doc_id`` (unique) and ``text``; other columns are ignored. Null, empty and blank texts have
    no shingles and link with nothing; texts of under five words are one shingle and link when equal.
    Regions of more than ``region_shingles`` shingles are never gathered in one task.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest reachable
    id) and ``copies`` (documents with the same set, this one included).
    """
    signed = materialise(documents.select("doc_id", "text").mapInPandas(
        _sign, "doc_id long, n int, digest binary"))
    copies = signed.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    held = (signed.agg(F.sum("n")).first()[0] or 0) // 3
    ranges = 1 << max(4, min(20, (held // RANGE_HASHES).bit_length()))
    likely = materialise(copies.select(F.col("first_id").alias("doc_id")).join(
        _likely(_shared_hashes(documents, percent, ranges), ranges), "doc_id", "left_semi"))
    sets = materialise(keep_marked(documents.select("doc_id", "text"), likely, ["doc_id"]).join(likely, "doc_id", "left_semi").mapInPandas(
        _with_sets, "doc_id long, n int, shingles array<long>"))
    found = connected_components(_links(sets, percent, region_shingles))
    groups = (copies.join(found.withColumnRenamed("id", "first_id"), "first_id", "left")
              .where("copies > 1 or component is not null")
              .select("digest", "copies", F.coalesce("component", "first_id").alias("component")))
    return signed.select("doc_id", "n", "digest").join(groups, "digest", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"), F.coalesce("copies", F.lit(1)).alias("copies"))


def _floor(n, percent: int):
    """Shingles that a set of ``n`` shares at least with any partner: also the partner's smallest size."""
    return F.ceil(n * percent / 100) if not isinstance(n, int) else -(-n * percent // 100)


def _spare(n: int) -> int:
    """How many hashes two partners share at least among their smallest ones, if each set gives this
    many more than it could miss."""
    return max(1, n // 12)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest()) for s in shingle_sets(batch["text"].tolist())]
        out = pd.DataFrame(rows, columns=["n", "digest"])
        out.insert(0, "doc_id", batch["doc_id"].to_numpy())
        yield out


def _with_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [s.view(np.int64) for s in shingle_sets(batch["text"].tolist())]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n": [len(s) for s in sets], "shingles": sets})


def _shared_hashes(documents: DataFrame, percent: int, ranges: int) -> DataFrame:
    """Mark for each batch of documents which of their smallest hashes are among another document's smallest ones.

    Hashes travel packed, one array for each batch and hash range, and are answered by one bit each, however many
    ranges a document's hashes fall in. A hash that several documents of a batch hold is counted there and sent
    once, so a passage in very many documents stays cheap. The batch's own row passes by the ranges, in parts
    of its own. Hashes are shortened on the way, which can only mark more of them. They are worked out from
    the texts again, which costs less than keeping them.
    """
    packed = documents.select("doc_id", "text").mapInPandas(
        partial(_pack, percent=percent, ranges=ranges), "batch long, part int, hashes binary, met binary, docs binary, parts binary")
    return packed.groupBy("part").applyInPandas(_mark_shared, "batch long, part int, shared binary, docs binary, parts binary")


def _likely(marked: DataFrame, ranges: int) -> DataFrame:
    """The documents (``doc_id``) that share as many of their smallest hashes as they would with a partner."""
    return marked.groupBy("batch").applyInPandas(partial(_count_marks, ranges=ranges), "doc_id long")


def _by_range(hashes_part: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Order that puts hashes range by range, and where each range begins and ends in it."""
    return np.argsort(hashes_part, kind="stable"), np.append(0, np.cumsum(np.bincount(hashes_part, minlength=ranges)))


def _pack(batches: Iterator[pd.DataFrame], percent: int, ranges: int) -> Iterator[pd.DataFrame]:
    task = TaskContext.get().partitionId()
    for number, batch in enumerate(batches):
        sets = list(shingle_sets(batch["text"].tolist()))
        needed = [_spare(_floor(len(s), percent)) for s in sets]
        prefixes = [s[:len(s) - _floor(len(s), percent) + _spare(len(s))] for s in sets]
        hashes = np.concatenate(prefixes)
        owner = np.repeat(np.arange(len(sets)), [len(p) for p in prefixes])
        order = np.argsort(hashes)
        same = hashes[order[1:]] == hashes[order[:-1]]
        met = np.zeros(len(hashes), dtype=bool)
        met[order[1:][same]] = met[order[:-1][same]] = True
        sent = []
        for own in (hashes[~met], np.unique(hashes[met])):
            parts = (own & np.uint64(ranges - 1)).astype(np.min_scalar_type(ranges - 1))
            order, ends = _by_range(parts, ranges)
            short = (own[order] >> np.uint64(28)).astype(np.uint32)
            sent.append((parts, [short[a:b].tobytes() for a, b in zip(ends, ends[1:])]))
        (parts, alone), (_, several) = sent
        docs = np.column_stack([batch["doc_id"].to_numpy(dtype=np.int64), np.bincount(owner[~met], minlength=len(sets)),
                                np.bincount(owner[met], minlength=len(sets)), needed])
        rows = [(r, alone[r], several[r], b"", b"") for r in range(ranges) if alone[r] or several[r]]
        rows.append((ranges + (task + number) % ranges, b"", b"", docs.astype(np.int64).tobytes(), parts.tobytes()))
        out = pd.DataFrame(rows, columns=["part", "hashes", "met", "docs", "parts"])
        out.insert(0, "batch", (task << 32) + number)
        yield out


def _joined(column: pd.Series, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=kind)


def _mark_shared(rows: pd.DataFrame) -> pd.DataFrame:
    alone, met = _joined(rows["hashes"], np.uint32), np.unique(_joined(rows["met"], np.uint32))
    values, inverse, times = np.unique(alone, return_inverse=True, return_counts=True)
    shared = ((times > 1) | np.isin(values, met, assume_unique=True))[inverse]
    ends = np.cumsum(rows["hashes"].str.len() // 4)
    marks = [np.packbits(x).tobytes() for x in np.split(shared, ends[:-1])]
    return rows[["batch", "part"]].assign(shared=marks, docs=rows["docs"], parts=rows["parts"])


def _count_marks(rows: pd.DataFrame, ranges: int) -> pd.DataFrame:
    *marked, own = rows.sort_values("part").itertuples()
    ids, alone, met, needed = np.frombuffer(own.docs, dtype=np.int64).reshape(-1, 4).T
    order, ends = _by_range(np.frombuffer(own.parts, dtype=np.min_scalar_type(ranges - 1)), ranges)
    shared = np.zeros(len(order), dtype=bool)
    for row in marked:
        here = order[ends[row.part]:ends[row.part + 1]]
        shared[here] = np.unpackbits(np.frombuffer(row.shared, dtype=np.uint8), count=len(here))
    counts = met + np.bincount(np.repeat(np.arange(len(ids)), alone), weights=shared, minlength=len(ids))
    return pd.DataFrame({"doc_id": ids[counts >= needed]})


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of every document within its ``region``, as (``region``, ``shingle``, ``doc_id``, ``short``).

    Two partners share at least one of them, whatever the order among equally rare ones, and for the
    smaller partner one marked ``short``: it must share more of its set than the larger. A shingle
    that only one document holds links nothing but takes its place in that order.
    """
    held = sets.select("region", "doc_id", "n", F.explode("shingles").alias("shingle"))
    common = held.groupBy("region", "shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    alone = F.col("n") - F.size("rising")
    return (held.join(common, ["region", "shingle"]).groupBy("region", "doc_id", "n")
            .agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("rising"))
            .withColumn("take", F.col("n") - _floor(F.col("n"), percent) + 1 - alone)
            .withColumn("few", F.col("n") - F.ceil(F.col("n") * 2 * percent / (100 + percent)) + 1 - alone)
            .where("take > 0").select("region", "doc_id", "few", F.posexplode(F.slice("rising", 1, F.col("take").cast("int"))).alias("at", "s"))
            .select("region", F.col("s.shingle").alias("shingle"), "doc_id", (F.col("at") < F.col("few")).alias("short")))


def _regions(sets: DataFrame, percent: int) -> DataFrame:
    """Give every document that can have a partner a ``region`` that holds all of its partners."""
    rare = materialise(_rarest(sets.withColumn("region", F.lit(0)), percent))
    first = rare.groupBy("shingle").agg(F.min("doc_id").alias("b"), F.count("*").alias("holders"), F.bool_or("short").alias("short")).where(
        "holders > 1 and short")
    roots = connected_components(rare.join(first, "shingle").select(F.col("doc_id").alias("a"), "b"))
    both = roots.unionByName(roots.select(F.col("component").alias("id"), "component")).distinct()
    return sets.join(both.select(F.col("id").alias("doc_id"), F.col("component").alias("region")), "doc_id")


def _links(sets: DataFrame, percent: int, limit: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect exactly the documents connected by links."""
    edges = []
    while True:
        placed = materialise(_regions(sets, percent))
        sizes = placed.groupBy("region").agg(F.sum("n").alias("size"))
        placed = placed.join(sizes, "region")
        edges.append(_joined_here(placed.where(F.col("size") <= limit).select("region", "doc_id", "shingles", F.lit(None).cast("boolean").alias("near")),
                                  ["region"], percent))
        large = placed.where(F.col("size") > limit)
        before = large.count()
        if not before:
            return reduce(DataFrame.unionByName, edges)
        new, sets = _around_pivots(large.drop("size"), percent, limit)
        edges += new
        if sets.count() > 0.9 * before:
            return reduce(DataFrame.unionByName, [*edges, _by_shingle(sets, percent, limit)])
        sets = sets.drop("region")


def _by_shingle(sets: DataFrame, percent: int, limit: int) -> DataFrame:
    """Compare within each region the documents that share a rare shingle, the smaller partner by its short ones.

    Shingles with the same holders, as in a group of near copies, count as one.
    """
    rare = materialise(_rarest(sets, percent))
    holders = rare.groupBy("region", "shingle").agg(
        F.count("*").alias("holders"), F.bool_or("short").alias("short"), F.bit_xor(F.xxhash64("doc_id", "short")).alias("x"),
        F.bit_xor(F.xxhash64("short", "doc_id")).alias("y")).where("holders > 1 and short")
    once = holders.groupBy("region", "holders", "x", "y").agg(F.min("shingle").alias("shingle")).select("region", "shingle")
    placed = rare.join(once, ["region", "shingle"]).select(F.xxhash64("region", "shingle").alias("cell"), "doc_id", "short")
    placed = placed.join(sets.select("doc_id", "n", "shingles"), "doc_id").withColumnRenamed("cell", "region")
    return _in_blocks(placed.where("short").withColumn("near", F.lit(True)), placed.withColumn("near", F.lit(False)), percent, limit)


def _around_pivots(large: DataFrame, percent: int, limit: int) -> tuple[list[DataFrame], DataFrame]:
    """Link each large region's documents near its pivot, compare boundary documents with those of
    them that the triangle inequality allows, and return what is left to be joined among itself."""
    reach = 1 - percent / 100
    pivots = large.groupBy("region").agg(F.min_by(F.struct("doc_id", "n", "shingles"), F.xxhash64("doc_id")).alias("pivot"))
    met = large.join(pivots, "region").withColumn("common", F.size(F.array_intersect("shingles", "pivot.shingles")))
    total = F.col("n") + F.col("pivot.n") - F.col("common")
    met = materialise(met.select("region", "doc_id", "n", "shingles", F.col("pivot.doc_id").alias("pivot_id"),
                                 (1 - F.col("common") / total).alias("distance"),
                                 (100 * F.col("common") >= percent * total).alias("near")))
    rest = met.where("not near")
    nearest = rest.groupBy("region").agg(F.min("distance").alias("nearest"))
    inner = met.where("near").join(nearest, "region").where(F.col("distance") >= F.col("nearest") - reach - 1e-9)
    edge = rest.where(F.col("distance") <= 2 * reach + 1e-9)
    columns = ["region", "doc_id", "n", "shingles", "near"]
    return ([met.where("near").select(F.col("doc_id").alias("a"), F.col("pivot_id").alias("b")),
             _in_blocks(inner.select(columns), edge.select(columns), percent, limit)],
            rest.select("region", "doc_id", "n", "shingles"))


def _in_blocks(inner: DataFrame, edge: DataFrame, percent: int, limit: int) -> DataFrame:
    """Compare the ``inner`` documents of each region with its ``edge`` documents, in blocks that a task can hold."""
    cut = {}
    for side, df in (("i", inner), ("e", edge)):
        cut[side] = df.groupBy("region").agg(F.ceil(2 * F.sum("n") / limit).alias(side))
    parts = cut["i"].join(cut["e"], "region")
    inner = inner.join(parts, "region").withColumn("i", F.pmod(F.xxhash64("doc_id"), F.col("i"))).withColumn(
        "e", F.explode(F.sequence(F.lit(0), F.col("e") - 1)))
    edge = edge.join(parts, "region").withColumn("e", F.pmod(F.xxhash64("doc_id"), F.col("e"))).withColumn(
        "i", F.explode(F.sequence(F.lit(0), F.col("i") - 1)))
    both = [df.select("region", "i", "e", "doc_id", "shingles", "near") for df in (inner, edge)]
    return _joined_here(both[0].unionByName(both[1]), ["region", "i", "e"], percent)


def _joined_here(placed: DataFrame, keys: list[str], percent: int) -> DataFrame:
    return placed.groupBy(*keys).applyInPandas(partial(_join_region, percent=percent), "a long, b long")


def _join_region(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Join one region in memory. With ``near`` set, only near and other documents are compared."""
    rows = rows.sort_values("doc_id", kind="stable")
    region = _Region(list(rows["shingles"]), percent)
    if rows["near"].isna().all():
        region.join(np.arange(len(rows)))
    else:
        near = rows["near"].to_numpy(dtype=bool)
        region.compare(np.flatnonzero(~near), np.flatnonzero(near))
    ids = rows["doc_id"].to_numpy()
    linked = np.flatnonzero(region.root != np.arange(len(rows)))
    return pd.DataFrame({"a": ids[linked], "b": ids[region.root[linked]]})


class _Region:
    """Documents compared in memory; ``root`` names each one's group by its first member."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        universe, self.codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(len(universe), dtype=bool)
        self.root = np.arange(len(sets))
        self.percent = percent

    def measure(self, pivot: int, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distance from the pivot to each row, and whether they link."""
        own = self.codes[self.starts[pivot]:self.starts[pivot + 1]]
        self.marked[own] = True
        sizes = self.sizes[rows]
        offsets = np.cumsum(sizes) - sizes
        at = np.repeat(self.starts[rows] - offsets, sizes) + np.arange(sizes.sum())
        common = np.add.reduceat(self.marked[self.codes[at]].astype(np.int64), offsets)
        self.marked[own] = False
        total = self.sizes[pivot] + sizes - common
        return 1 - common / total, 100 * common >= self.percent * total

    def link(self, pivot: int, rows: np.ndarray) -> None:
        old = np.unique(self.root[np.append(rows, pivot)])
        if len(old) > 1:
            self.root[np.isin(self.root, old)] = old[0]

    def join(self, rows: np.ndarray) -> None:
        reach = 1 - self.percent / 100
        while len(rows) > 1 and (self.root[rows] != self.root[rows[0]]).any():
            pivot, rows = rows[0], rows[1:]
            distance, near = self.measure(pivot, rows)
            self.link(pivot, rows[near])
            rest = rows[~near]
            edge = rest[distance[~near] <= 2 * reach + 1e-9]
            if len(edge) and near.any():
                self.compare(edge, rows[near & (distance >= distance[~near].min() - reach - 1e-9)])
            rows = rest

    def compare(self, edge: np.ndarray, inner: np.ndarray) -> None:
        for x in edge:
            other = inner[self.root[inner] != self.root[x]]
            if len(other):
                self.link(x, other[self.measure(x, other)[1]])
